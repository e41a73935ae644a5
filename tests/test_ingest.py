"""Raw CSV landing against Python's csv module (a brute-force reading of each whole file)."""

from __future__ import annotations

import csv
import io
import os
import re

import pyarrow.parquet as pq
import pytest

from medrecon.config import FEED_COLUMNS, FEED_EXTRA_COLUMNS
from medrecon.plans import core, reports
from medrecon.sources.csv_lines import parse_feed_files, parse_lines
from tests.conftest import as_multiset

UNNAMED = re.compile(r"^_c\d+$")


def brute_force(lines_rows, deliveries_rows, feed):
    """Expected landing rows of one feed, read file by file with the csv module."""
    wanted = {
        (d["delivery_id"], d["file_name"]) for d in deliveries_rows if d["feed"] == feed
    }
    files = {}
    for r in lines_rows:
        if (r["delivery_id"], r["file_name"]) in wanted:
            files.setdefault(r["file_name"], []).append((r["line_no"], r["line"]))
    columns = FEED_COLUMNS[feed] + FEED_EXTRA_COLUMNS.get(feed, ())
    out = []
    for name, lines in files.items():
        text = "\n".join(re.sub("\r$", "", line) for _, line in sorted(lines))
        records = [rec for rec in csv.reader(io.StringIO(text)) if rec]
        header = records[0]
        if header:
            header[0] = header[0].lstrip("\ufeff")
        for rec in records[1:]:
            row = [name]
            for col in columns:
                pos = header.index(col) if col in header else -1
                value = rec[pos] if 0 <= pos < len(rec) else None
                row.append(value if value != "" else None)
            out.append(tuple(row))
    return sorted(out, key=repr)


def _table(root, name):
    return pq.read_table(os.path.join(root, f"{name}.parquet")).to_pylist()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.mark.parametrize(
    "job,feed",
    [
        ("ingest_patient_files", "patients"),
        ("ingest_address_files", "adresses"),
        ("ingest_registry_files", "identifiants_ipp"),
        ("ingest_optout_files", "opposition_recherche"),
    ],
)
def test_landing_matches_csv_module(spark, root, job, feed):
    got = as_multiset(getattr(core, job)(spark, root).collect())
    want = brute_force(_table(root, "feed_lines"), _table(root, "deliveries"), feed)
    assert len(got) == len(want)
    assert got == want


def test_delivery_reconciliation_counts(spark, root):
    deliveries = _table(root, "deliveries")
    lines = _table(root, "feed_lines")
    tables = {
        "patients": "patient_feed", "adresses": "address_feed",
        "identifiants_ipp": "ipp_registry", "opposition_recherche": "optout_feed",
    }
    parsed = {}
    for feed, table in tables.items():
        for r in pq.read_table(os.path.join(root, f"{table}.parquet"), columns=["delivery_id"]).to_pylist():
            parsed[(feed, r["delivery_id"])] = parsed.get((feed, r["delivery_id"]), 0) + 1
    raw = {}
    for feed in tables:
        for row in brute_force(lines, deliveries, feed):
            raw[row[0]] = raw.get(row[0], 0) + 1
    want = []
    for d in deliveries:
        if d["stored_as"] == "parsed":
            actual = parsed.get((d["feed"], d["delivery_id"]), 0)
        elif d["stored_as"] == "raw_lines":
            actual = raw.get(d["file_name"], 0)
        else:
            actual = 0
        matches = None if d["declared_rows"] is None else d["declared_rows"] == actual
        want.append((d["delivery_id"], d["feed"], d["site"], d["declared_rows"], actual, matches))
    got = as_multiset(reports.delivery_reconciliation(spark, root).collect())
    assert got == sorted(want, key=repr)


def test_header_validation(spark, root):
    rows = reports.validate_file_headers(spark, root).collect()
    names = {r["file_name"] for r in _table(root, "feed_lines")}
    assert {r["file_name"] for r in rows} == names
    for r in rows:
        assert r["valid"] == (len(r["missing"]) == 0)
        assert r["missing"] == sorted(r["missing"])


# Invented file lines covering quoted line breaks across blocks, doubled quotes, a byte-order
# mark, carriage returns, blank lines, short and long records and an unnamed column.
ODD_LINES = [
    "\ufeffipp,nom,\"note\",,_c9,_code",
    "1,\"Dupont",
    "",
    "Martin\",\"a \"\"b\"\", c\",x,y,z,extra",
    "2,  spaced  ,,\r",
    "",
    "3,\"multi",
    "line",
    "value\"",
    "4",
]


def test_parser_on_odd_lines(spark):
    lines = spark.createDataFrame(
        [("f.csv", 9, i + 1, line) for i, line in enumerate(ODD_LINES)],
        "file_name string, delivery_id long, line_no long, line string",
    )
    deliveries = spark.createDataFrame(
        [(9, "f.csv", "patients")], "delivery_id long, file_name string, feed string"
    )
    for block in (1, 2, 3, 4096):
        got = parse_feed_files(
            lines, deliveries, "patients", ["ipp", "nom", "note", "_code", "absent"], block
        ).collect()
        got = sorted((r["ipp"], r["nom"], r["note"], r["_code"], r["absent"]) for r in got)
        assert got == [
            ("1", "Dupont\n\nMartin", 'a "b", c', "z", None),
            ("2", "  spaced  ", None, None, None),
            ("3", "multi\nline\nvalue", None, None, None),
            ("4", None, None, None, None),
        ], block


def test_files_missing_expected_columns_are_not_landed(spark):
    # Made-up file whose header lacks the identifier column.
    lines = spark.createDataFrame(
        [("bad.csv", 5, 1, "nom,prenoms"), ("bad.csv", 5, 2, "x,y"),
         ("good.csv", 6, 1, "ipp,nom"), ("good.csv", 6, 2, "1,a")],
        "file_name string, delivery_id long, line_no long, line string",
    )
    deliveries = spark.createDataFrame(
        [(5, "bad.csv", "patients"), (6, "good.csv", "patients")],
        "delivery_id long, file_name string, feed string",
    )
    rows = parse_feed_files(lines, deliveries, "patients", ["ipp", "nom"], require_columns=["ipp"]).collect()
    assert [(r["file_name"], r["ipp"], r["nom"]) for r in rows] == [("good.csv", "1", "a")]


def _random_file(rng, n_records):
    """A made-up CSV file as lines: quoted fields with commas, doubled quotes and line
    breaks, blank lines, carriage returns, short and long records."""
    pieces = ["a", "b c", "", " x ", "q\"q", "l1\nl2", "m,n", "\n", "é"]
    out = ["ipp,nom,note"]
    for i in range(n_records):
        fields = []
        for _ in range(rng.choice([1, 2, 3, 3, 3, 4])):
            v = rng.choice(pieces)
            if any(ch in v for ch in ',"\n') or rng.random() < 0.2:
                v = '"' + v.replace('"', '""') + '"'
            fields.append(v)
        fields[0] = str(i)
        out.append(",".join(fields) + ("\r" if rng.random() < 0.1 else ""))
        if rng.random() < 0.1:
            out.append("")
    return "\n".join(out).split("\n")


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_random_files_match_csv_module(spark, seed):
    import random

    rng = random.Random(seed)
    rows, files = [], {}
    for f in range(3):
        name = f"f{f}.csv"
        lines = _random_file(rng, rng.randint(5, 40))
        files[name] = lines
        rows += [(name, f, i + 1, line) for i, line in enumerate(lines)]
    lines_df = spark.createDataFrame(rows, "file_name string, delivery_id long, line_no long, line string")
    deliveries = spark.createDataFrame(
        [(f, f"f{f}.csv", "patients") for f in range(3)], "delivery_id long, file_name string, feed string"
    )
    want = []
    for name, lines in files.items():
        text = "\n".join(re.sub("\r$", "", line) for line in lines)
        recs = [r for r in csv.reader(io.StringIO(text)) if r]
        for rec in recs[1:]:
            vals = [(rec[i] if i < len(rec) else None) for i in range(3)]
            want.append((name, *[v if v != "" else None for v in vals]))
    want.sort(key=repr)
    for block in (1, 2, 5, 4096):
        got = parse_feed_files(lines_df, deliveries, "patients", ["ipp", "nom", "note"], block)
        got = sorted((tuple(r) for r in got.drop("delivery_id").collect()), key=repr)
        assert got == want, block


def test_rejected_files_are_reported_and_not_landed(spark, tmp_path):
    import datetime

    import pyarrow as pa

    from medrecon.plans import staged

    # Made-up tables: one good and one bad raw patient file, empty parsed feeds.
    t = datetime.datetime(2024, 1, 1)
    pq.write_table(pa.table({
        "file_name": ["good.csv", "good.csv", "bad.csv", "bad.csv"],
        "line_no": [1, 2, 1, 2],
        "line": ["ipp,nom_naissance,nom_usuel,prenoms,date_naissance,sexe,date_deces,date_fin_validite,",
                 "1,dupont,,,,,,,", "nom_naissance,prenoms", "martin,"],
        "delivery_id": [1, 1, 2, 2],
    }), tmp_path / "feed_lines.parquet")
    pq.write_table(pa.table({
        "delivery_id": [1, 2], "feed": ["patients", "patients"], "site": ["S1", "S2"],
        "file_name": ["good.csv", "bad.csv"], "received_at": [t, t], "declared_rows": [1, 1],
        "stored_as": ["raw_lines", "raw_lines"],
    }), tmp_path / "deliveries.parquet")
    for table, cols in [("patient_feed", FEED_COLUMNS["patients"]), ("address_feed", FEED_COLUMNS["adresses"]),
                        ("ipp_registry", FEED_COLUMNS["identifiants_ipp"]),
                        ("optout_feed", FEED_COLUMNS["opposition_recherche"])]:
        data = {c: pa.array([], pa.string()) for c in cols}
        data["delivery_id"] = pa.array([], pa.int64())
        data["received_at"] = pa.array([], pa.timestamp("us"))
        pq.write_table(pa.table(data), tmp_path / f"{table}.parquet")
    root = str(tmp_path)
    rejected = staged.rejected_files(spark, root).collect()
    assert [(r["file_name"], r["missing"]) for r in rejected] == [("bad.csv", ["date_deces", "date_fin_validite", "date_naissance", "ipp", "nom_usuel", "sexe"])]
    landed = staged.landing_table(spark, root, "patients").collect()
    assert [(r["ipp"], r["nom_naissance"]) for r in landed] == [("1", "dupont")]


@pytest.mark.parametrize("block_lines", [1, 2, 3, 4096])
def test_only_a_quote_at_the_start_of_a_field_opens_it(spark, block_lines):
    # Made-up lines with literal quotes, doubled quotes, quoted line breaks and an unclosed quote.
    lines = ['a,b', '1,O" x', '2,"y', '"', '3,"p,""q', '","r', '",s"', '4,"k"l,m"n', '"""",5', '', '6,', ',"z', 'end']
    df = spark.createDataFrame(
        [("f", 1, i, line) for i, line in enumerate(lines)],
        "file_name string, delivery_id long, line_no long, line string",
    )
    got = [(r["a"], r["b"]) for r in parse_lines(df, ["a", "b"], block_lines).collect()]
    records = [r + [None] for r in csv.reader(io.StringIO("\n".join(lines))) if r][1:]
    assert as_multiset(got) == as_multiset([(r[0] or None, r[1] or None) for r in records])
