"""Sketch-based reports against exact answers, within their stated error bounds."""

from __future__ import annotations

from pyspark.sql import functions as F

from medrecon.operators import analytics as A
from medrecon.plans import reports
from medrecon.plans.context import Layers


def test_distinct_persons_within_five_percent(spark, sf001):
    tagged = Layers(spark, sf001).tagged_rows()
    exact = {
        r["site"]: r["n"]
        for r in tagged.groupBy("site").agg(F.count_distinct("patient_id").alias("n")).collect()
    }
    approx = {r["site"]: r["approx_persons"] for r in reports.approx_distinct_persons_per_site(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    for site, n in exact.items():
        assert abs(approx[site] - n) <= 0.05 * n


def test_birth_year_quartiles_rank(spark, sf001):
    cons = Layers(spark, sf001).consolidated
    years = sorted(
        int(r[0][:4]) for r in cons.where(F.col("date_naissance").isNotNull()).select("date_naissance").collect()
    )
    n = len(years)
    got = {r["quantile"]: r["birth_year"] for r in reports.approx_birth_year_quantiles(spark, sf001).collect()}
    assert set(got) == {0.25, 0.5, 0.75}
    for q, y in got.items():
        assert y in years
        lo = years.index(y)
        hi = n - 1 - years[::-1].index(y)
        target = q * n
        assert lo - 0.01 * n <= target <= hi + 1 + 0.01 * n


def test_top_cities_thresholds(spark, sf001):
    current = A.current_address(Layers(spark, sf001).consolidated)
    exact = {
        r["city"]: r["persons"]
        for r in A.patients_per_city(current).where(F.col("city").isNotNull()).collect()
    }
    total = sum(exact.values())
    got = {r["city"]: r["approx_persons"] for r in reports.approx_top_cities(spark, sf001).collect()}
    for city, n in exact.items():
        if n >= 0.01 * total:
            assert city in got
        if n < 0.005 * total:
            assert city not in got
    for city, est in got.items():
        assert abs(est - exact[city]) <= 0.001 * total
