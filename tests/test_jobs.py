"""Staged job, incremental store and snapshot diffs: resumable and equal to a full run."""

from __future__ import annotations

import csv
import io
import os
import re
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from medrecon.config import FEED_COLUMNS, FEED_TABLES
from medrecon.plans import core, staged
from medrecon.plans.core_sql import EXPORT_FHIR_PATIENTS_SQL
from medrecon.plans.context import Layers
from tests.conftest import duck_views


def _with_raw_files(root: str) -> str:
    """A copy of the feed tables with the raw files' records appended, read by csv module."""
    out = tempfile.mkdtemp(prefix="feeds-")
    lines = pq.read_table(os.path.join(root, "feed_lines.parquet")).to_pylist()
    deliveries = pq.read_table(os.path.join(root, "deliveries.parquet")).to_pylist()
    feed_of = {(d["delivery_id"], d["file_name"]): d for d in deliveries}
    files = {}
    for r in lines:
        files.setdefault((r["delivery_id"], r["file_name"]), []).append((r["line_no"], r["line"]))
    extra = {feed: [] for feed in FEED_COLUMNS}
    for key, rows in files.items():
        d = feed_of.get(key)
        if d is None:
            continue
        text = "\n".join(re.sub("\r$", "", line) for _, line in sorted(rows))
        records = [rec for rec in csv.reader(io.StringIO(text)) if rec]
        header = [records[0][0].lstrip("\ufeff")] + records[0][1:]
        for rec in records[1:]:
            row = {}
            for col in FEED_COLUMNS[d["feed"]]:
                pos = header.index(col) if col in header else -1
                v = rec[pos] if 0 <= pos < len(rec) else None
                row[col] = v if v != "" else None
            row["delivery_id"] = d["delivery_id"]
            extra[d["feed"]].append(row)
    for name in os.listdir(root):
        table = name[: -len(".parquet")]
        t = pq.read_table(os.path.join(root, name))
        feed = next((f for f, tb in FEED_TABLES.items() if tb == table), None)
        if feed is not None and extra[feed]:
            add = {c: [r.get(c) for r in extra[feed]] for c in t.column_names if c in extra[feed][0]}
            n = len(extra[feed])
            cols = {c: add.get(c, [None] * n) for c in t.column_names}
            t = pa.concat_tables([t, pa.table(cols, schema=t.schema)])
        pq.write_table(t, os.path.join(out, name))
    return out


def test_staged_job_resumes_and_matches_full_run(spark, sf001):
    dest = tempfile.mkdtemp(prefix="layers-")
    staged.run_landing(spark, sf001, dest)
    staged.run_cleaning(spark, dest)
    first = sorted(r[0] for r in staged.run_all(spark, sf001, dest, resume=True).collect())
    again = sorted(r[0] for r in staged.run_all(spark, sf001, dest, resume=False).collect())
    assert first == again
    con = duck_views(_with_raw_files(sf001))
    want = sorted(r[0] for r in con.sql(EXPORT_FHIR_PATIENTS_SQL).fetchall())
    assert first == want


@pytest.mark.parametrize("name", ["document_changes_between_cutoffs"])
def test_changes_are_consistent(spark, sf001, name):
    from medrecon.plans import incremental

    rows = getattr(incremental, name)(spark, sf001).collect()
    ids = [r["patient_id"] for r in rows]
    assert len(ids) == len(set(ids))
    assert {r["change"] for r in rows} <= {"added", "removed", "changed"}


def test_quarantine_sets_bad_ids_aside(spark, sf001):
    dest = tempfile.mkdtemp(prefix="layers-")
    staged.run_landing(spark, sf001, dest)
    staged.run_cleaning(spark, dest, quarantine=True)
    for feed in FEED_COLUMNS:
        landed = spark.read.parquet(f"{dest}/landing/{feed}").count()
        cleaned = spark.read.parquet(f"{dest}/cleaned/{feed}")
        aside = spark.read.parquet(f"{dest}/quarantine/{feed}")
        assert cleaned.count() + aside.count() == landed
        assert cleaned.where("ipp IS NULL").count() == 0
        assert set(r[0] for r in aside.select("reason").distinct().collect()) <= {"missing", "malformed"}
