"""Identifier resolution with hot and unreadable ids against a brute-force join."""

from __future__ import annotations

import pytest

from medrecon.operators.identity import resolve_identifiers

# Made-up rows: a hot id (with two registry rows), unreadable ids, unregistered ids and
# repeated rows.
ROWS = [(999999999, f"r{i % 5}") for i in range(300)] + [(None, f"n{i % 3}") for i in range(50)]
ROWS += [(1, "a"), (1, "a"), (2, "b"), (3, "c"), (4, "d")]
CROSSWALK = [(999999999, 999999999, False), (999999999, 5, True), (1, 10, True), (2, 2, False),
             (None, 7, None)]


def brute(rows, crosswalk):
    out = []
    for ipp, payload in rows:
        matches = [c for c in crosswalk if ipp is not None and c[0] == ipp]
        if not matches:
            out.append((ipp, payload, ipp, None))
        for _, target, flag in matches:
            out.append((ipp, payload, target, flag))
    return sorted(out, key=repr)


@pytest.mark.parametrize("spread", [1, 3, 64])
def test_spread_join_equals_plain_join(spark, spread):
    df = spark.createDataFrame(ROWS, "ipp long, payload string")
    cw = spark.createDataFrame(CROSSWALK, "source_ipp long, patient_id long, is_deprecated boolean")
    got = resolve_identifiers(df, cw, hot_ids=(999999999,), spread=spread)
    rows = sorted((tuple(r) for r in got.select("ipp", "payload", "patient_id", "is_deprecated").collect()), key=repr)
    assert rows == brute(ROWS, CROSSWALK)


def test_frequent_ids_find_the_placeholder(spark, sf001):
    from pyspark.sql import functions as F

    from medrecon.operators.consolidate import resolve_all
    from medrecon.operators.identity import frequent_ids
    from medrecon.plans.context import Layers

    layers = Layers(spark, sf001)
    hot = frequent_ids(layers.cleaned.addresses, 0.01)
    assert 999999999 in hot and len(hot) <= 100
    spread = resolve_all(layers.cleaned, hot_ids=hot).addresses
    plain = resolve_all(layers.cleaned, hot_ids=()).addresses
    cols = ["ipp", "ligne_adresse", "patient_id", "is_deprecated"]
    assert sorted(map(tuple, spread.select(*cols).collect()), key=repr) == sorted(
        map(tuple, plain.select(*cols).collect()), key=repr
    )
    assert spread.where(F.col("ipp") == 999999999).count() > 0
