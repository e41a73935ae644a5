"""Single steps of the job write what they return and replace what an earlier run wrote."""

from __future__ import annotations

import tempfile

import pytest

from medrecon.plans import core, reports, tables
from tests.conftest import as_multiset

STEPS = {
    "ingest_patient_files": "landing/patients",
    "ingest_address_files": "landing/adresses",
    "ingest_registry_files": "landing/identifiants_ipp",
    "ingest_optout_files": "landing/opposition_recherche",
    "clean_patients": "cleaned/patients",
    "clean_addresses": "cleaned/adresses",
    "clean_registry": "cleaned/identifiants_ipp",
    "clean_opt_outs": "cleaned/opposition_recherche",
    "consolidate_patients": "consolidated/patients",
    "delivery_reconciliation": "delivery_reconciliation",
}


@pytest.mark.parametrize("name", STEPS)
def test_step_replaces_its_table(spark, sf001, sf0001, name):
    dest, step = tempfile.mkdtemp(prefix="tables-"), getattr(tables, name)
    step(spark, sf001, dest)
    got = step(spark, sf0001, dest)
    plain = getattr(core, name, None) or getattr(reports, name)
    want = plain(spark, sf0001)
    assert got.columns == want.columns
    assert as_multiset(got.collect()) == as_multiset(want.collect())
    assert as_multiset(spark.read.parquet(f"{dest}/{STEPS[name]}").select(*got.columns).collect()) == as_multiset(want.collect())


@pytest.mark.parametrize("name", ["export_fhir_patients", "export_fhir_patients_strict"])
def test_export_replaces_its_lines(spark, sf001, sf0001, name):
    dest = tempfile.mkdtemp(prefix="tables-")
    getattr(tables, name)(spark, sf001, dest)
    got = getattr(tables, name)(spark, sf0001, dest).collect()
    assert as_multiset(got) == as_multiset(getattr(core, name)(spark, sf0001).collect())


def test_quarantine_splits_every_feed(spark, sf001):
    dest = tempfile.mkdtemp(prefix="tables-")
    got = tables.quarantine_bad_ids(spark, sf001, dest).collect()
    assert as_multiset(got) == as_multiset(reports.quarantine_bad_ids(spark, sf001).collect())
    cleaned = spark.read.parquet(f"{dest}/cleaned/patients")
    aside = spark.read.parquet(f"{dest}/quarantine/patients")
    assert cleaned.where("ipp is null").isEmpty()
    assert cleaned.count() + aside.count() == spark.read.parquet(f"{sf001}/patient_feed.parquet").count()
