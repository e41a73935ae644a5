"""Stored documents after refreshes, stream batches and withdrawals, and their history, against full exports."""

from __future__ import annotations

import datetime
import json
import os
import tempfile
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from medrecon.operators.bundles import update_bundles
from medrecon.operators.consolidate import Cleaned, consolidate, resolve_all
from medrecon.operators.fhir import patient_documents
from medrecon.plans import core, incremental_sql
from medrecon.plans import incremental as I
from medrecon.plans.context import Layers
from medrecon.sources.storage import stored
from tests.conftest import as_multiset, duck_views


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def documents(cleaned):
    return as_multiset(patient_documents(consolidate(resolve_all(cleaned)), keep_id=True).collect())


def files(folder):
    return sorted(os.path.join(d, f) for d, _, names in os.walk(folder) for f in names if f.endswith(".parquet"))


def test_refreshes_and_stream_batches_equal_a_full_export(spark, sf001):
    dest, layers = tempfile.mkdtemp(prefix="stored-"), Layers(spark, sf001)
    assert I.refresh(layers, dest, "2025-01-01 00:00:00")
    assert as_multiset(I.current_documents(spark, dest).collect()) == documents(I.clean_window(layers, None, "2025-01-01 00:00:00"))
    batch = I.clean_window(layers, "2025-01-01 00:00:00", "2025-06-01 00:00:00")
    for _ in range(2):  # the second time as if the first had failed
        I.add_rows(spark, dest, "stream batch 0", batch)
    assert I.refresh(layers, dest)
    everything = documents(layers.cleaned)
    assert as_multiset(I.current_documents(spark, dest).collect()) == everything
    before = files(dest)
    assert not I.refresh(layers, dest)
    assert files(dest) == before
    last = spark.read.parquet(f"{dest}/documents").where("place = 3").count()
    assert 0 < last < len(everything)


#: Columns of cleaned feeds, for made-up rows.
CLEANED = {
    "patients": "ipp long, nom_naissance string, nom_usuel string, prenoms array<string>, date_naissance string, sexe string, date_deces string, date_fin_validite string, received_at timestamp_ntz",
    "addresses": "ipp long, ligne_adresse string, code_postal string, ville string, pays string, type_adresse string, received_at timestamp_ntz",
    "registry": "ipp long, ipp_principal long, is_deprecated boolean, received_at timestamp_ntz",
    "opt_outs": "ipp long, opposition string, received_at timestamp_ntz",
}


def made_up_rows(spark):
    """Three people, of whom the second took over the number of the first; one row has no number."""
    t = datetime.datetime(2024, 1, 1)
    rows = {
        "patients": [(i, name, None, None, None, None, None, None, t) for i, name in ((1, "A"), (2, "B"), (3, "C"), (None, "D"))],
        "addresses": [(1, "x", None, None, None, None, t)],
        "registry": [(1, 2, True, t)],
        "opt_outs": [(3, "O", t)],
    }
    return Cleaned(**{n: stored(spark.createDataFrame(rows[n], schema), "made-up") for n, schema in CLEANED.items()})


def test_people_are_never_broadcast(spark, capsys):
    cleaned = made_up_rows(spark)
    people = I.affected_people(cleaned, cleaned, cleaned)
    people.explain()
    found = I.documents_of(people, cleaned)
    found.explain()
    plans = capsys.readouterr().out
    assert "SortMergeJoin" in plans and "Broadcast" not in plans
    assert as_multiset(found.collect()) == documents(cleaned)


def test_new_rows_are_made_only_once(spark):
    made = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def count(name):
        made.add(1)
        return name

    rows = made_up_rows(spark)
    new = replace(rows, patients=rows.patients.withColumn("nom_naissance", count("nom_naissance")))
    dest = tempfile.mkdtemp(prefix="stored-")
    I.add_rows(spark, dest, "first", new)
    assert made.value == 4
    assert as_multiset(I.current_documents(spark, dest).collect()) == documents(rows)


def test_withdrawn_site_leaves_no_trace(spark, root):
    dest, layers = tempfile.mkdtemp(prefix="stored-"), Layers(spark, root)
    I.refresh(layers, dest, "2025-03-01 00:00:00")
    I.refresh(layers, dest)
    assert I.withdraw(spark, dest, "S05", layers.deliveries)
    gone = layers.deliveries.where("site = 'S05'").select("delivery_id")
    rest = I.clean_rows({n: t.join(gone, "delivery_id", "left_anti") for n, t in layers.raw.items()})
    assert as_multiset(I.current_documents(spark, dest).collect()) == documents(rest)
    for layer in ("landing", "cleaned"):
        for feed, table in zip(I.FEEDS.values(), layers.raw.values(), strict=True):
            rows = spark.read.parquet(f"{dest}/{layer}/{feed}")
            assert rows.join(gone, "delivery_id", "left_semi").isEmpty()
            assert rows.count() == table.join(gone, "delivery_id", "left_anti").count()
    before = files(dest)
    assert not I.withdraw(spark, dest, "S05", layers.deliveries)
    assert files(dest) == before


def test_history_gives_every_past_state(spark, root):
    layers = Layers(spark, root)
    history = [tuple(r) for r in I.document_history(spark, root).collect()]
    times = sorted({r[0] for t in layers.raw.values() for r in t.select("received_at").distinct().collect()})
    for at in (times[0], times[len(times) // 3], times[len(times) // 2], times[-1]):
        until = str(at + datetime.timedelta(microseconds=1))
        valid = [(person, json) for person, start, end, json in history if start <= at and (end is None or end > at)]
        assert as_multiset(valid) == documents(I.clean_window(layers, None, until))
    by_person = {}
    for person, start, end, json in sorted(history, key=lambda r: (r[0] or -1, r[1])):
        last = by_person.get(person)
        assert end is None or start < end
        assert last is None or (last[0] <= start and (last[0] < start or last[1] != json))
        by_person[person] = (end, json)


def test_history_of_a_merge(spark):
    """A made-up person whose own number is registered late, merged away, and comes back."""
    t = [datetime.datetime(2024, 1, d) for d in range(1, 9)]
    patients = "ipp long, nom_naissance string, nom_usuel string, prenoms array<string>, date_naissance string, sexe string, date_deces string, date_fin_validite string, received_at timestamp_ntz"
    rows = [(1, "A", None, None, None, None, None, None, t[0]), (2, "B", None, None, None, None, None, None, t[1])]
    addresses = "ipp long, ligne_adresse string, code_postal string, ville string, pays string, type_adresse string, received_at timestamp_ntz"
    registry = "ipp long, ipp_principal long, is_deprecated boolean, received_at timestamp_ntz"
    cleaned = Cleaned(
        patients=spark.createDataFrame(rows, patients),
        addresses=spark.createDataFrame([(1, "x", None, None, None, None, t[3])], addresses),
        registry=spark.createDataFrame([(1, 2, True, t[2]), (1, None, False, t[5])], registry),
        opt_outs=spark.createDataFrame([(1, "O", t[4])], "ipp long, opposition string, received_at timestamp_ntz"),
    )
    got = sorted((r.patient_id, r.valid_from.day, r.valid_to and r.valid_to.day) for r in I.document_periods(cleaned).collect())
    assert got == [(1, 1, 3), (1, 6, None), (2, 2, 4), (2, 4, 5), (2, 5, None)]


def test_empty_tables(spark):
    empty = {f"{t}": spark.createDataFrame([], s) for t, s in {
        "patient_feed": "ipp string, nom_naissance string, nom_usuel string, prenoms string, date_naissance string, sexe string, date_deces string, date_fin_validite string, received_at timestamp_ntz",
        "address_feed": "ipp string, ligne_adresse string, code_postal string, ville string, pays string, type_adresse string, date_debut string, date_fin string, received_at timestamp_ntz",
        "ipp_registry": "ipp string, statut string, ipp_principal string, date_modification string, received_at timestamp_ntz",
        "optout_feed": "ipp string, opposition string, date_recueil string, received_at timestamp_ntz",
    }.items()}
    assert I.document_periods(I.clean_rows(empty)).count() == 0
    assert core.patient_documents(consolidate(resolve_all(I.clean_rows(empty)))).count() == 0


def test_update_bundles_match_reference_sql(spark, root):
    got = I.fhir_update_bundles(spark, root).collect()
    assert as_multiset(got) == as_multiset(duck_views(root).sql(incremental_sql.FHIR_UPDATE_BUNDLES_SQL).fetchall())


def test_bundles_are_full_and_ordered(spark):
    # Made-up changes: every third person is gone, and one has no id.
    rows = [(i * 7 - 20, "{}", None if i % 3 == 0 else '{"id":"x"}') for i in range(23)] + [(None, None, "{}")]
    changes = spark.createDataFrame(rows[::-1], "patient_id long, before string, after string").repartition(5)
    got = sorted(update_bundles(changes, size=5).collect())
    assert [(r.bundle_no, r.entries) for r in got] == [(1, 5), (2, 5), (3, 5), (4, 5), (5, 3)]
    entries = [e for r in got for e in json.loads(r.json)["entry"]]
    assert [e["request"]["url"] for e in entries] == [f"Patient/{i}" for i, _, _ in rows[:-1]]
    assert [e["request"]["method"] for e in entries] == ["PUT" if after else "DELETE" for _, _, after in rows[:-1]]
    assert all(("resource" in e) == (e["request"]["method"] == "PUT") for e in entries)
    assert update_bundles(changes.limit(0)).count() == 0


def test_bundle_file_replaces_the_previous_one(spark, sf0001, tmp_path):
    for _ in range(2):
        bundles = I.write_update_bundles(Layers(spark, sf0001), str(tmp_path / "updates"), "2025-01-01 00:00:00")
    written = [r.value for r in spark.read.text(str(tmp_path / "updates")).collect()]
    assert sorted(written) == sorted(r.json for r in bundles.collect())
