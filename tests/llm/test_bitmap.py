"""The filter of values stays selective however many values it holds."""

from pyspark.sql import functions as F

from medrecon.llm.bitmap import bitmap, contains


def test_filter_stays_selective_with_millions_of_values(spark):
    hashes = spark.range(5_100_000).select("id", F.xxhash64("id").alias("value"))
    held = bitmap(hashes.where("id < 5000000"), "value")
    values = hashes.where("id >= 4900000").orderBy("id").toArrow()["value"].to_numpy()
    found = contains(held, values)
    assert found[:100_000].all()
    assert found[100_000:].mean() < 0.01


def test_filter_of_nothing_holds_nothing(spark):
    values = spark.range(100).select(F.xxhash64("id").alias("value"))
    held = bitmap(values.limit(0), "value")
    assert not contains(held, values.toArrow()["value"].to_numpy()).any()
