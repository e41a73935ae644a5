"""The core consolidation jobs against their reference SQL at sf0.01."""

from __future__ import annotations

import pytest

from medrecon.plans import core, core_sql
from tests.conftest import as_multiset, duck_views

CORE = [
    "clean_patients",
    "clean_addresses",
    "clean_registry",
    "clean_opt_outs",
    "build_crosswalk",
    "resolve_identifiers",
    "select_survivors",
    "roll_up_addresses",
    "roll_up_opt_outs",
    "consolidate_patients",
    "export_fhir_patients",
    "export_fhir_patients_strict",
]


@pytest.fixture(scope="module")
def con(sf001):
    return duck_views(sf001)


@pytest.mark.parametrize("name", CORE)
def test_matches_reference_sql(spark, sf001, con, name):
    got = as_multiset(getattr(core, name)(spark, sf001).collect())
    want = as_multiset(con.sql(getattr(core_sql, name.upper() + "_SQL")).fetchall())
    assert len(got) == len(want)
    assert got == want


def test_one_row_per_person_and_cleaning_keeps_rows(spark, sf001):
    from pyspark.sql import functions as F

    cons = core.consolidate_patients(spark, sf001)
    assert cons.count() == cons.select("patient_id").distinct().count()
    assert cons.where(F.col("patient_id").isNull()).count() <= 1
    for name, table in [("clean_patients", "patient_feed"), ("clean_addresses", "address_feed"),
                        ("clean_registry", "ipp_registry"), ("clean_opt_outs", "optout_feed")]:
        raw = spark.read.parquet(f"{sf001}/{table}.parquet").count()
        assert getattr(core, name)(spark, sf001).count() == raw
