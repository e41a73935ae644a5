"""Intermediate tables are removed once the result they served is written."""

from __future__ import annotations

from medrecon.sources.storage import exists, stored, stored_alone


def test_only_the_result_stays(spark):
    before = stored(spark.range(3), "earlier")
    paths = []

    def double():
        step = stored(before.selectExpr("id * 2 as id"), "step")
        paths.extend(step.inputFiles())
        return step.where("id > 0")

    result = stored_alone(spark, double, "result")
    assert sorted(r.id for r in result.collect()) == [2, 4]
    assert paths and not any(exists(spark, p) for p in paths)
    assert before.count() == 3
