"""Command line: run a job or a stage of the end-to-end job.

    python -m medrecon job NAME --input ROOT --output PATH [--format parquet|json|csv]
    python -m medrecon stage landing|cleaning|consolidation --input ROOT --dest LAYERS
    python -m medrecon csv --input CSV_FOLDER --dest LAYERS

Jobs are the functions of :mod:`medrecon.plans.core`, :mod:`medrecon.plans.reports` and
:mod:`medrecon.plans.incremental` taking ``(spark, root)``.  The session comes from
``spark-submit`` (or a local one when run directly); set ``spark.checkpoint.dir`` to shared
storage for jobs that keep work tables.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from medrecon.plans import core, incremental, reports, staged


def find_job(name: str):
    for module in (core, reports, incremental, staged):
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="medrecon")
    sub = parser.add_subparsers(dest="command", required=True)
    job = sub.add_parser("job")
    job.add_argument("name")
    job.add_argument("--input", required=True)
    job.add_argument("--output", required=True)
    job.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    stage = sub.add_parser("stage")
    stage.add_argument("name", choices=["landing", "cleaning", "consolidation"])
    stage.add_argument("--input")
    stage.add_argument("--dest", required=True)
    stage.add_argument("--resume", action="store_true", help="skip tables that an interrupted run has written")
    csv = sub.add_parser("csv")
    csv.add_argument("--input", required=True)
    csv.add_argument("--dest", required=True)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"medrecon-{args.command}").getOrCreate()
    if args.command == "job":
        df = find_job(args.name)(spark, args.input)
        if args.name.startswith("export") or list(df.columns) == ["json"]:
            df.select("json").write.mode("overwrite").text(args.output)
        else:
            df.write.mode("overwrite").format(args.format).save(args.output)
    elif args.command == "stage":
        resume = args.resume
        if args.name == "landing":
            staged.run_landing(spark, args.input, args.dest, resume)
        elif args.name == "cleaning":
            staged.run_cleaning(spark, args.dest, resume)
        else:
            staged.run_consolidation(spark, args.dest, resume)
    else:
        staged.run_from_csv_files(spark, args.input, args.dest)
    return 0


if __name__ == "__main__":
    sys.exit(main())
