"""Physical-plan properties that matter at scale."""

from __future__ import annotations

from medrecon.plans import core, reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_does_not_shuffle_and_prunes(spark, sf001):
    plan = _plan(core.clean_addresses(spark, sf001))
    assert "Exchange" not in plan
    plan = _plan(core.clean_patients(spark, sf001).select("ipp"))
    assert "nom_naissance" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_survivor_choice_limits_rows_before_the_shuffle(spark, sf001):
    plan = core.select_survivors(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_no_cartesian_products_or_python_in_batch_jobs(spark, sf001):
    for df in [core.export_fhir_patients(spark, sf001), reports.candidate_duplicate_persons(spark, sf001),
               reports.probable_duplicate_persons(spark, sf001), reports.heavy_identifiers(spark, sf001),
               reports.layer_row_counts(spark, sf001), reports.null_profile(spark, sf001),
               reports.fhir_document_checks(spark, sf001), reports.approx_top_cities(spark, sf001)]:
        plan = _plan(df)
        assert "CartesianProduct" not in plan
        assert "BroadcastNestedLoopJoin" not in plan
        assert "Python" not in plan and "ArrowEval" not in plan


def test_results_do_not_depend_on_partitioning(spark, sf001):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            docs = core.export_fhir_patients(spark, sf001)
            results.append(sorted(r[0] for r in docs.repartition(int(n) + 2).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert results[0] == results[1]
