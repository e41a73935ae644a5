"""Streaming jobs on invented arrivals: restart from recorded progress, no duplicates, and
the final state equal to the batch job over the same rows."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from medrecon.operators.clean import clean_opt_outs, clean_patients, clean_registry
from medrecon.operators.identity import build_crosswalk, resolve_identifiers
from medrecon.operators.rollup import roll_up_opt_outs
from medrecon.streaming import jobs
from tests.conftest import as_multiset

PATIENTS = (
    "ipp string, nom_naissance string, nom_usuel string, prenoms string, date_naissance string, "
    "sexe string, date_deces string, date_fin_validite string, _c8 string, delivery_id long, "
    "received_at timestamp_ntz"
)
OPT_OUTS = "ipp string, opposition string, date_recueil string, delivery_id long, received_at timestamp_ntz"


def _drop(spark, folder, rows, schema, n):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, f"d{n:03d}"))


def _ts(_spark, s):
    import datetime

    return datetime.datetime.fromisoformat(s)


def test_clean_patients_stream_restarts_without_duplicates(spark):
    work = tempfile.mkdtemp(prefix="stream-")
    src = os.path.join(work, "in")
    schema = spark.createDataFrame([], PATIENTS).schema
    t = _ts(spark, "2024-05-01 10:00:00")
    batch1 = [("1", "dupont", None, '["léa"]', "01/02/1990", "F", None, None, None, 1, t),
              ("1", "dupont", None, '["léa"]', "01/02/1990", "F", None, None, None, 1, t)]
    batch2 = [(" 2 ", "Martin", None, None, "1990-02-31", "h", None, None, None, 2, t),
              (None, None, None, "[]", None, None, None, None, None, 2, t)]
    _drop(spark, src, batch1, PATIENTS, 1)
    sink, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    jobs.clean_patients_stream(jobs.feed_stream(spark, src + "/*", schema), sink, ckpt).awaitTermination()
    _drop(spark, src, batch2, PATIENTS, 2)
    jobs.clean_patients_stream(jobs.feed_stream(spark, src + "/*", schema), sink, ckpt).awaitTermination()
    jobs.clean_patients_stream(jobs.feed_stream(spark, src + "/*", schema), sink, ckpt).awaitTermination()
    got = as_multiset(spark.read.parquet(sink).select(*clean_patients(spark.createDataFrame(batch1 + batch2, PATIENTS)).columns).collect())
    want = as_multiset(clean_patients(spark.createDataFrame(batch1 + batch2, PATIENTS)).collect())
    assert got == want


def test_opt_out_flags_stream_never_turns_back(spark):
    work = tempfile.mkdtemp(prefix="stream-")
    src = os.path.join(work, "in")
    schema = spark.createDataFrame([], OPT_OUTS).schema
    t = _ts(spark, "2024-05-01 10:00:00")
    registry = clean_registry(spark.createDataFrame(
        [("10", "DEPRECIE", "20", None)], "ipp string, statut string, ipp_principal string, date_modification string"))
    crosswalk = build_crosswalk(registry)
    batches = [
        [("10", "O", None, 1, t), ("30", "n", None, 1, t)],
        [("20", "N", None, 2, t), ("30", "non", None, 2, t), (None, "O", None, 2, t)],
        [("30", "oui", None, 3, t), ("40", "?", None, 3, t)],
    ]
    changes, ckpt = os.path.join(work, "changes"), os.path.join(work, "ckpt")
    for i, rows in enumerate(batches):
        _drop(spark, src, rows, OPT_OUTS, i)
        jobs.opt_out_flags_stream(
            jobs.feed_stream(spark, src + "/*", schema), crosswalk, changes, ckpt
        ).awaitTermination()
    got = as_multiset(jobs.read_flags(spark, changes).collect())
    every = spark.createDataFrame([r for b in batches for r in b], OPT_OUTS)
    want = as_multiset(roll_up_opt_outs(resolve_identifiers(clean_opt_outs(every), crosswalk)).collect())
    assert got == want
    log = spark.read.parquet(changes).where(F.col("patient_id") == 20).orderBy("batch_id").collect()
    assert [r["hasOpposition"] for r in log] == [True]


def test_decisions_by_day_sets_late_rows_aside(spark):
    work = tempfile.mkdtemp(prefix="stream-")
    src = os.path.join(work, "in")
    schema = spark.createDataFrame([], OPT_OUTS).schema
    t = _ts(spark, "2024-05-01 10:00:00")
    rows = [("1", "O", "2024-04-30", 1, t), ("2", "N", "2024-04-30", 1, t),
            ("3", "O", "2024-01-01", 1, t), ("4", None, "2024-04-30", 1, t),
            ("5", "N", None, 1, t), ("6", "N", "2024-04-01", 1, t)]
    _drop(spark, src, rows, OPT_OUTS, 1)
    counts, late, ckpt = (os.path.join(work, x) for x in ("counts", "late", "ckpt"))
    jobs.opt_out_decisions_by_day_stream(jobs.feed_stream(spark, src + "/*", schema), counts, late, ckpt).awaitTermination()
    got = sorted((str(r["day"]), r["opposition"], r["rows"]) for r in jobs.read_decision_counts(spark, counts).collect())
    assert got == [("2024-04-01", "N", 1), ("2024-04-30", "N", 1), ("2024-04-30", "O", 1)]
    assert spark.read.parquet(late).count() == 3


def test_daily_volume_stream_counts_late_rows(spark):
    from medrecon.operators.analytics import daily_volume

    work = tempfile.mkdtemp(prefix="stream-")
    src = os.path.join(work, "in")
    schema = spark.createDataFrame([], OPT_OUTS).schema
    early, late = _ts(spark, "2024-05-01 23:59:59"), _ts(spark, "2024-05-02 00:00:00")
    first = [("1", "O", None, 1, late), ("2", "N", None, 1, late)]
    second = [("3", "O", None, 2, early)]
    result, ckpt = os.path.join(work, "volume"), os.path.join(work, "ckpt")
    for i, rows in enumerate([first, second]):
        _drop(spark, src, rows, OPT_OUTS, i)
        jobs.daily_volume_stream(
            {"optout_feed": jobs.feed_stream(spark, src + "/*", schema)}, result, ckpt
        ).awaitTermination()
    got = as_multiset(spark.read.parquet(result).select("table_name", "day", "rows").collect())
    want = as_multiset(daily_volume({"optout_feed": spark.createDataFrame(first + second, OPT_OUTS)}).collect())
    assert got == want


def test_daily_volume_stream_adds_to_the_last_totals_without_a_state_store(spark):
    work = tempfile.mkdtemp(prefix="stream-")
    src = os.path.join(work, "in")
    schema = spark.createDataFrame([], OPT_OUTS).schema
    days = [_ts(spark, f"2024-05-0{d} 12:00:00") for d in (1, 2)]
    result, ckpt = os.path.join(work, "volume"), os.path.join(work, "ckpt")

    def run():
        feed = jobs.feed_stream(spark, src + "/*", schema, files_per_batch=1)
        query = jobs.daily_volume_stream({"optout_feed": feed}, result, ckpt)
        query.awaitTermination()
        rows = spark.read.parquet(result).orderBy("day").collect()
        return query.lastProgress, [(r["table_name"], r["day"].day, r["rows"]) for r in rows]

    _drop(spark, src, [("1", "O", None, 1, days[0]), ("1", "O", None, 1, days[0])], OPT_OUTS, 0)
    progress, rows = run()
    assert not progress["stateOperators"]
    assert rows == [("optout_feed", 1, 2)]
    _drop(spark, src, [("2", "N", None, 2, days[1]), ("3", "N", None, 2, days[0])], OPT_OUTS, 1)
    assert run()[1] == [("optout_feed", 1, 3), ("optout_feed", 2, 1)]
    # The last batch is repeated as if it had failed before its end.
    last = max((f for f in os.listdir(f"{ckpt}/commits") if f.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        os.remove(f"{ckpt}/commits/{name}")
    assert run()[1] == [("optout_feed", 1, 3), ("optout_feed", 2, 1)]


def test_moves_are_reported_once_across_restarts(spark):
    """Made-up merges: a chain, one repeated in a later file, and one of an unknown person."""
    from medrecon.plans.incremental import clean_rows

    work = tempfile.mkdtemp(prefix="stream-")
    src = os.path.join(work, "in")
    registry = "ipp string, statut string, ipp_principal string, date_modification string, delivery_id long, received_at timestamp_ntz"
    addresses = "ipp string, ligne_adresse string, code_postal string, ville string, pays string, type_adresse string, date_debut string, date_fin string, delivery_id long, received_at timestamp_ntz"
    t = [_ts(spark, f"2024-05-0{d} 10:00:00") for d in range(1, 4)]
    people = [(str(i), f"n{i}", None, None, None, None, None, None, None, 1, t[0]) for i in (1, 2, 3)]
    others = clean_rows({
        "patient_feed": spark.createDataFrame(people, PATIENTS), "address_feed": spark.createDataFrame([], addresses),
        "ipp_registry": spark.createDataFrame([], registry), "optout_feed": spark.createDataFrame([], OPT_OUTS),
    })
    store, ckpt = os.path.join(work, "store"), os.path.join(work, "ckpt")
    schema = spark.createDataFrame([], registry).schema
    batches = [
        [("1", "DEPRECIE", "2", None, 5, t[0]), ("9", "DEPRECIE", "3", None, 5, t[0])],
        [("1", "DEPRECIE", "2", None, 6, t[1]), ("2", "DEPRECIE", "3", None, 6, t[1]), ("3", "ACTIF", "3", None, 6, t[1])],
    ]
    for i, rows in enumerate(batches):
        _drop(spark, src, rows, registry, i)
        for _ in range(2):
            stream = jobs.feed_stream(spark, src + "/*", schema)
            jobs.registry_changes_stream(stream, others, store, ckpt).awaitTermination()
    assert spark.read.parquet(f"{store}/moves").count() == 3
    got = sorted(tuple(r) for r in jobs.read_registry_changes(spark, store).collect())
    assert got == [(1, 2, t[0], False, True), (2, 3, t[1], True, True)]
