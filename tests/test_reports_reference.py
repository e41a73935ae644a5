"""Reports against their reference SQL, on sf0.01 and on the odd-row tables."""

from __future__ import annotations

import os

import pytest

from medrecon.plans import reports, reports_sql
from tests.conftest import as_multiset, duck_views

EXACT = [
    "identifier_lookup", "identity_groups", "research_exclusion_ids", "dropped_persons",
    "candidate_duplicate_persons", "unregistered_identifiers", "orphan_child_rows",
    "retired_id_usage", "survivor_conflicts", "opt_out_conflicts", "activity_after_death",
    "resolve_identifier_chains", "identity_components", "consolidate_transitive",
    "layer_row_counts", "null_profile", "unparsed_values_report", "quarantine_bad_ids",
    "date_coherence_anomalies", "exact_duplicate_rows", "registry_anomalies",
    "fhir_document_checks", "heavy_identifiers", "code_vocabulary_report",
    "site_quality_scorecard", "late_deliveries", "patient_summary_counts", "research_cohort",
    "current_address", "patients_per_city", "age_band_counts", "deaths_by_year",
    "site_contribution", "shared_addresses", "malformed_id_repair", "delivery_drift", "address_timeline",
    "document_provenance", "vocabulary_change_preview",
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} missing")
    return path


@pytest.fixture(scope="module")
def con(root):
    return duck_views(root)


@pytest.mark.parametrize("name", EXACT)
def test_report_matches_reference_sql(spark, root, con, name):
    got = as_multiset(getattr(reports, name)(spark, root).collect())
    want = as_multiset(con.sql(getattr(reports_sql, name.upper() + "_SQL")).fetchall())
    assert len(got) == len(want)
    assert got == want


@pytest.mark.parametrize("block", [1, 2, 3, 4096])
def test_late_deliveries_any_block_size(spark, block):
    import datetime

    from medrecon.operators.quality import late_deliveries

    t = datetime.datetime(2024, 1, 1)
    # Made-up deliveries: ids out of arrival order within and across blocks, two groups.
    rows = [(i, "patients", "parsed", t + datetime.timedelta(seconds=s))
            for i, s in [(1, 50), (2, 10), (3, 70), (4, 20), (5, 90), (6, 5), (9, 1)]]
    rows += [(7, "adresses", "parsed", t), (8, "adresses", "parsed", t + datetime.timedelta(days=1))]
    df = spark.createDataFrame(rows, "delivery_id long, feed string, stored_as string, received_at timestamp_ntz")
    got = sorted(tuple(r) for r in late_deliveries(df, block).collect())
    want = []
    for i, f, st, r in rows:
        later = [r2 for i2, f2, st2, r2 in rows if f2 == f and st2 == st and i2 > i]
        if later and min(later) < r:
            want.append((i, f, int((r - min(later)).total_seconds())))
    assert got == sorted(want)


def test_document_checks_tell_line_forms_apart(spark, data_dir):
    from medrecon.operators.quality import fhir_document_checks
    from medrecon.plans import core

    # Made-up documents: a string line that starts with a bracket, an array line, and
    # documents breaking each other rule once.
    docs = spark.createDataFrame(
        [('{"id":"1","address":[{"line":"[12] rue"},{"line":["x"]}]}',),
         ('{"id":"2","address":[{"line":["a"]}]}',),
         ('{"address":[{"postalCode":"1"}],"name":[{"family":"","given":["UNKNOWN"]}],"gender":"unknown"}',),
         ('{"id":"3","active":true,"deceasedDateTime":"2020-01-01"}',)],
        "json string",
    )
    assert dict(tuple(r) for r in fhir_document_checks(docs).collect()) == {
        "missing_id": 1, "empty_family": 1, "unknown_gender": 1, "deceased_but_active": 1,
        "address_line_not_array": 1, "given_placeholder": 1,
    }
    strict = core.export_fhir_patients_strict(spark, os.path.join(data_dir, "sf0.01"))
    counts = dict(tuple(r) for r in fhir_document_checks(strict).collect())
    assert counts["address_line_not_array"] == 0
