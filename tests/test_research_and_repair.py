"""Research extracts, identifier repair, drift, address periods and publishing on made-up rows."""

from __future__ import annotations

import hashlib
import hmac
import json
import os
import random
import tempfile
from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from medrecon.operators.drift import delivery_drift
from medrecon.operators.repair import repair_identifiers
from medrecon.operators.research import TRAITS, pseudonym
from medrecon.operators.timeline import address_timeline
from medrecon.plans import core_sql, reports, reports_sql, staged
from medrecon.plans.context import Layers
from tests.conftest import as_multiset, duck_views


@pytest.mark.parametrize("secret", ["a secret made up for the test", "é" * 70])
def test_pseudonym_is_an_hmac(spark, secret):
    got = spark.range(5).select("id", pseudonym(F.col("id"), secret)).collect()
    assert all(p == hmac.new(secret.encode(), str(i).encode(), hashlib.sha256).hexdigest() for i, p in got)


def test_research_extract_hides_small_groups(spark, sf001):
    extract = reports.deidentified_research_extract(spark, sf001, "made-up secret").collect()
    again = reports.deidentified_research_extract(spark, sf001, "made-up secret").collect()
    assert as_multiset(extract) == as_multiset(again)
    assert len({r.pseudonym for r in extract}) == len(extract)
    traits = [tuple(r[t] for t in TRAITS) for r in extract]
    assert min(Counter(traits).values()) >= 5
    assert as_multiset(traits) == as_multiset(duck_views(sf001).sql(reports_sql.RESEARCH_TRAITS_SQL).fetchall())


def test_repair_proposes_the_only_near_identifier(spark):
    known = ["123456789", " 0042 ", "500000001", "500000002", "-7", "88"]
    broken = {
        "x123456789": 123456789, "123456789.0": 123456789, "12345678,": 123456789, "1234567890.": 123456789,
        "12345 6788": 123456789, "50000000?": None, "5000000.01": 500000001, "abc": None, "12..7": None,
        "4.2": 42, "9" * 40 + "x": None, "8x": None, "88.": 88,
    }
    frame = spark.createDataFrame([(x,) for x in [*known, *broken, "abc", None, " "]], "ipp string")
    got = {r.raw_ipp: (r.proposed_ipp, r.rows) for r in repair_identifiers({"a": frame, "b": frame.limit(0)}).collect()}
    # "8x" is one digit from 88 alone, so it is repaired too.
    assert got == {raw: (88 if raw == "8x" else want, 2 if raw == "abc" else 1) for raw, want in broken.items()}


def test_planted_drift_is_flagged(spark):
    rng = random.Random(1)
    rows = [(d, rng.choice("MF"), f"{rng.randrange(1950, 2000)}-01-02") for d in range(5) for _ in range(400)]
    rows += [(9, rng.choice(["male", None]), f"02/01/{rng.randrange(1950, 2000)}") for _ in range(300)]
    frame = spark.createDataFrame(rows, "delivery_id long, sexe string, date_naissance string")
    got = {(r.delivery_id, r.column_name): r for r in delivery_drift({"patient_feed": frame}).collect()}
    assert {k for k, r in got.items() if r.drifted} == {(9, "sexe"), (9, "date_naissance")}
    assert got[9, "sexe"].distance == pytest.approx(1)
    only = delivery_drift({"patient_feed": frame.where("delivery_id = 9")}).collect()
    assert {(r.distance, r.drifted) for r in only} == {(None, False)}


def test_address_periods_equal_every_single_day(spark):
    rng, rows, start = random.Random(3), [], date(2019, 11, 1)
    for person in range(12):
        for _ in range(person * 3):
            begin = start + timedelta(rng.randrange(900))
            end = rng.choice([None, begin + timedelta(rng.randrange(-5, 400)), begin + timedelta(30)])
            rows.append((person, rng.choice("ab"), None, "C", None, rng.choice(["actuelle", "domicile", None]), str(begin), end and str(end)))
    rows += rows[:40] + [(1, "x", None, None, None, None, None, "2020-01-01"), (None, "x", None, None, None, None, "2020-01-01", None)]
    schema = "patient_id long, ligne_adresse string, code_postal string, ville string, pays string, type_adresse string, date_debut string, date_fin string"
    periods = address_timeline(spark.createDataFrame(rows, schema), spark.range(11).toDF("patient_id")).collect()
    ranks = {"actuelle": 1, "domicile": 2}
    for day in map(str, (start + timedelta(i) for i in range(-3, 1500))):
        want = {}
        for p, line, _, _, _, kind, begin, end in sorted(
            (r for r in rows if r[6] and r[0] is not None and r[0] < 11 and r[6] <= day <= (r[7] or "9") and r[6] <= (r[7] or "9")),
            key=lambda r: (r[6], -ranks.get(r[5], 3), [-ord(c) for c in r[1].upper()]),
        ):
            want[p] = line.upper()
        got = [(r.patient_id, r.line) for r in periods if r.valid_from <= day <= (r.valid_to or "9")]
        assert len(got) == len(dict(got))
        assert dict(got) == want


def test_each_document_is_published_or_set_aside(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    people = Layers(spark, root).consolidated
    dest = tempfile.mkdtemp(prefix="published-")
    for _ in range(2):
        every = staged.publish_documents(people, dest, staged.ExportOptions(line_as_array=True))
    assert as_multiset(every.collect()) == as_multiset(duck_views(root).sql(core_sql.PUBLISH_VALID_DOCUMENTS_SQL).fetchall())
    published = [r.value for r in spark.read.text(f"{dest}/published").collect()]
    aside = spark.read.parquet(f"{dest}/set_aside").collect()
    assert sorted(published) == sorted(r.json for r in every.collect() if not r.errors)
    assert as_multiset(aside) == as_multiset(r for r in every.collect() if r.errors)
    assert aside and all("id" in json.loads(x) for x in published)
