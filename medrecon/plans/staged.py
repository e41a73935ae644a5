"""The end-to-end job in three separately launched stages: landing, cleaning, consolidation.

Stages communicate only through tables under ``dest``:

- ``landing/<feed>``: string-typed rows of each feed, from its parsed feed table plus the
  records of its raw delivered CSV files;
- ``cleaned/<feed>``: the cleaned feeds;
- ``consolidated/patients``: the master table, and ``documents/patients_fhir``: one FHIR
  Patient document per line.

Every write replaces its target and is published by Spark's commit protocol (``_SUCCESS``),
so a stage that stopped half-way left no committed table.  With ``resume=True`` a stage
skips the tables already committed and redoes the rest; with ``resume=False`` it rewrites
everything.  Either way the layers equal those of one uninterrupted run.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medrecon.config import FEED_COLUMNS, FEED_TABLES, ExportOptions
from medrecon.operators import clean as C
from medrecon.operators.consolidate import Cleaned, consolidate, resolve_all
from medrecon.operators.fhir import document_errors, patient_documents, patient_resource, serialize
from medrecon.sources.csv_lines import assemble_records, parse_feed_files, parse_records, read_lines
from medrecon.sources.sinks import write_json_lines, write_layer
from medrecon.plans import reports
from medrecon.plans.context import Layers
from medrecon.sources.storage import is_complete, new_work_folder, stored
from medrecon.sources.tables import read_table

CLEANERS = {
    "patients": C.clean_patients,
    "adresses": C.clean_addresses,
    "identifiants_ipp": C.clean_registry,
    "opposition_recherche": C.clean_opt_outs,
}


def landing_table(spark: SparkSession, source: str, feed: str) -> DataFrame:
    """One feed's landing rows: its feed table plus its raw files, as strings.

    Only the feed's named columns and ``delivery_id`` are kept; unnamed and sender-specific
    extra columns are not carried into the landing layer.  Raw files whose header lacks an
    expected column are rejected before landing (see :func:`rejected_files`).
    """
    cols = list(FEED_COLUMNS[feed])
    parsed = read_table(spark, source, FEED_TABLES[feed]).select(*cols, "delivery_id")
    raw = parse_feed_files(
        read_table(spark, source, "feed_lines"), read_table(spark, source, "deliveries"), feed,
        columns=cols, require_columns=cols,
    ).select(*cols, "delivery_id")
    return parsed.unionByName(raw)


def rejected_files(spark: SparkSession, source: str) -> DataFrame:
    """Raw files not landed because their header misses expected columns."""
    from medrecon.operators.quality import validate_headers
    from medrecon.sources.csv_lines import file_headers

    deliveries = read_table(spark, source, "deliveries")
    checked = validate_headers(file_headers(read_table(spark, source, "feed_lines"), deliveries), deliveries)
    return checked.where(~F.col("valid"))


def csv_landing_table(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    """One feed's landing rows from delivered CSV files ``<folder>/<feed>*.csv``.

    Every file is mapped by its own header, as text, permissively (short records padded with nulls,
    surplus fields dropped), with quoted line breaks and doubled quotes; a column missing from a
    file is null in its rows.  Such files carry no delivery id.

    Finding the records takes several passes over the lines, and mapping them two over the records.
    Both are stored, so that the delivered files, often many small ones, are read only once.
    """
    lines = stored(read_lines(spark, f"{folder.rstrip('/')}/{feed}*.csv"), "csv-lines")
    records = stored(assemble_records(lines), "csv-records")
    return parse_records(records, FEED_COLUMNS[feed]).drop("file_name")


def land_csv_files(spark: SparkSession, folder: str, dest: str, resume: bool = False) -> None:
    """Stage 1 for feeds delivered as CSV files in one folder: write ``landing/<feed>``."""
    _run(
        spark,
        [
            (f"{dest}/landing/{feed}", lambda p, f=feed: write_layer(csv_landing_table(spark, folder, f), p))
            for feed in FEED_COLUMNS
        ],
        resume,
    )


def run_from_csv_files(spark: SparkSession, folder: str, dest: str, resume: bool = False) -> DataFrame:
    """CSV files to documents: landing, cleaning and consolidation; returns the documents."""
    land_csv_files(spark, folder, dest, resume)
    run_cleaning(spark, dest, resume)
    run_consolidation(spark, dest, resume)
    return read_documents(spark, dest)


def _run(spark: SparkSession, jobs: Iterable[tuple[str, callable]], resume: bool) -> None:
    """Runs the writes of one stage; the tables are independent, so their Spark jobs are
    submitted together and share the cluster instead of queueing one after another."""
    from concurrent.futures import ThreadPoolExecutor

    todo = [(p, build) for p, build in jobs if not (resume and is_complete(spark, p))]
    if not todo:
        return
    with ThreadPoolExecutor(max_workers=len(todo)) as pool:
        for future in [pool.submit(build, p) for p, build in todo]:
            future.result()


def run_landing(spark: SparkSession, source: str, dest: str, resume: bool = False) -> None:
    """Stage 1: write ``landing/<feed>`` for the four feeds, ``rejected_files``, and which deliveries
    lack announced records (``delivery_reconciliation``), to be read before cleaning."""
    jobs = [
        (f"{dest}/rejected_files", lambda p: write_layer(rejected_files(spark, source), p)),
        (f"{dest}/delivery_reconciliation", lambda p: write_layer(reports.delivery_reconciliation(spark, source), p)),
    ]
    jobs += [
        (f"{dest}/landing/{feed}", lambda p, f=feed: write_layer(landing_table(spark, source, f), p))
        for feed in FEED_COLUMNS
    ]
    _run(spark, jobs, resume)


def run_cleaning(
    spark: SparkSession, dest: str, resume: bool = False, quarantine: bool = False
) -> None:
    """Stage 2: write ``cleaned/<feed>`` from the landing tables.

    With ``quarantine``, rows whose identifier is missing or malformed are written to
    ``quarantine/<feed>`` (with a ``reason``) and only identifiable rows are cleaned; by
    default every row is cleaned and unreadable ids form the null-id group.
    """
    from medrecon.operators.quality import split_bad_ids

    def landing(feed):
        return spark.read.parquet(f"{dest}/landing/{feed}")

    def identifiable(feed):
        return split_bad_ids(landing(feed))[1]

    def set_aside(feed):
        return split_bad_ids(landing(feed))[0]

    source = identifiable if quarantine else landing
    jobs = []
    for feed in FEED_COLUMNS:
        if quarantine:
            jobs.append((f"{dest}/quarantine/{feed}", lambda p, f=feed: write_layer(set_aside(f), p)))
        jobs.append(
            (f"{dest}/cleaned/{feed}", lambda p, f=feed: write_layer(CLEANERS[f](source(f)), p))
        )
    _run(spark, jobs, resume)


def read_cleaned(spark: SparkSession, dest: str) -> Cleaned:
    return Cleaned(
        patients=spark.read.parquet(f"{dest}/cleaned/patients"),
        addresses=spark.read.parquet(f"{dest}/cleaned/adresses"),
        registry=spark.read.parquet(f"{dest}/cleaned/identifiants_ipp"),
        opt_outs=spark.read.parquet(f"{dest}/cleaned/opposition_recherche"),
    )


def run_consolidation(
    spark: SparkSession, dest: str, resume: bool = False, options: ExportOptions = ExportOptions()
) -> None:
    """Stage 3: write the master table, then the documents from it."""
    master = f"{dest}/consolidated/patients"
    docs = f"{dest}/documents/patients_fhir"
    _run(
        spark,
        [(master, lambda p: write_layer(consolidate(resolve_all(read_cleaned(spark, dest))), p))],
        resume,
    )
    _run(spark, [(docs, lambda p: export_documents(spark.read.parquet(master), p, options))], resume)


def export_documents(
    consolidated: DataFrame, dest: str, options: ExportOptions = ExportOptions()
) -> None:
    """Writes one FHIR Patient document per consolidated row as JSON Lines at ``dest``."""
    write_json_lines(patient_documents(consolidated, options), dest)


def publish_documents(consolidated: DataFrame, dest: str, options: ExportOptions = ExportOptions()) -> DataFrame:
    """Publishes valid documents and sets the others aside with their errors.

    Documents are built and checked once, in ``checked``; the valid ones then replace the JSON Lines
    in ``published``, the others the table ``set_aside``.  Returns all of them as ``patient_id,
    json, errors``.
    """
    spark = consolidated.sparkSession
    document = serialize(patient_resource(options)).alias("json")
    write_layer(consolidated.select("patient_id", document, document_errors().alias("errors")), f"{dest}/checked")
    checked = spark.read.parquet(f"{dest}/checked")
    valid = F.size("errors") == 0
    _run(
        spark,
        [
            (f"{dest}/published", lambda p: write_json_lines(checked.where(valid), p)),
            (f"{dest}/set_aside", lambda p: write_layer(checked.where(~valid), p)),
        ],
        resume=False,
    )
    return checked


def publish_valid_documents(spark: SparkSession, root: str) -> DataFrame:
    """Checks the documents of all people, with address lines as arrays, before publishing them."""
    dest = new_work_folder(spark, "published-documents")
    return publish_documents(Layers(spark, root).consolidated, dest, ExportOptions(line_as_array=True))


def run_all(spark: SparkSession, source: str, dest: str, resume: bool = False) -> DataFrame:
    """Runs the three stages in order and returns the written documents."""
    run_landing(spark, source, dest, resume)
    run_cleaning(spark, dest, resume)
    run_consolidation(spark, dest, resume)
    return read_documents(spark, dest)


def read_documents(spark: SparkSession, dest: str) -> DataFrame:
    return spark.read.text(f"{dest}/documents/patients_fhir").select(F.col("value").alias("json"))


def feeds_to_fhir_documents(spark: SparkSession, root: str) -> DataFrame:
    """The whole job from feed tables and raw files to documents, in a fresh work folder
    under the session's shared checkpoint folder."""
    return run_all(spark, root, new_work_folder(spark, "feeds-to-fhir"))
