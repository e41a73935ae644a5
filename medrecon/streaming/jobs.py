"""Streaming versions of cleaning, opt-out flags, documents and arrival statistics."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from medrecon.operators import clean as C
from medrecon.operators.consolidate import Cleaned
from medrecon.operators.identity import resolve_identifiers
from medrecon.plans.incremental import add_rows, batch_documents, clean_rows, current_documents
from medrecon.sources.storage import exists


def feed_stream(
    spark: SparkSession, folder: str, schema: StructType, files_per_batch: int | None = None
) -> DataFrame:
    """Parquet files landing in ``folder`` as a stream, oldest files first."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _write_batch_partition(df: DataFrame, path: str, batch_id: int) -> None:
    """Writes ``df`` as the ``batch_id`` partition of ``path``, replacing a previous attempt."""
    (
        df.withColumn("batch_id", F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


# Cleaning ---------------------------------------------------------------------------------

def clean_patients_stream(
    patients: DataFrame, sink: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Cleans patient rows as they arrive and appends them to the Parquet table ``sink``.

    The file sink's commit log makes each row land exactly once, however often the job is
    stopped and restarted.
    """
    cleaned = C.clean_patients(patients)
    writer = cleaned.writeStream.format("parquet").outputMode("append").option("path", sink)
    return _start(writer, checkpoint, available_now)


# Opt-out flags ----------------------------------------------------------------------------

#: Columns of the log of opt-out flags, besides its batches.
FLAGS = "patient_id bigint, hasOpposition boolean"


def opt_out_flags_stream(
    opt_outs: DataFrame,
    crosswalk: DataFrame,
    changes: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Keeps each person's research opt-out flag as decisions arrive.

    Decisions are resolved against the (static) crosswalk; per person, the state store keeps
    one boolean that turns on at the first ``O`` and never turns off.  New people and flags that
    turned on go into the ``changes`` log partitioned by batch, so :func:`read_flags` is the
    latest entry per person.  Decisions are combined before the shuffle, so a person with very many
    of them reaches the state as one row per input partition.
    """
    flags = (
        resolve_identifiers(C.clean_opt_outs(opt_outs), crosswalk)
        .groupBy("patient_id")
        .agg(F.bool_or(F.col("opposition").eqNullSafe("O")).alias("hasOpposition"))
    )

    def emit(batch: DataFrame, batch_id: int) -> None:
        # Earlier batches only, so a repeated batch writes the same rows again.
        log = _read_log(batch.sparkSession, changes, FLAGS)
        known = _latest_flags(log.where(F.col("batch_id") < batch_id)).alias("known")
        same = F.expr("flags.patient_id <=> known.patient_id and flags.hasOpposition = known.hasOpposition")
        batch = batch.alias("flags").join(known, same, "left_anti")
        _write_batch_partition(batch, changes, batch_id)

    writer = flags.writeStream.outputMode("update").foreachBatch(emit)
    return _start(writer, checkpoint, available_now)


def _read_log(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A batch-partitioned log, empty (with its schema) when no batch wrote to it yet."""
    full = schema + ", batch_id int"
    if not exists(spark, path):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(path)


def read_flags(spark: SparkSession, changes: str) -> DataFrame:
    """Current flag per person from the change log."""
    return _latest_flags(_read_log(spark, changes, FLAGS))


def _latest_flags(log: DataFrame) -> DataFrame:
    return log.groupBy("patient_id").agg(
        F.max_by("hasOpposition", "batch_id").alias("hasOpposition")
    )


# Arrival statistics -----------------------------------------------------------------------

def daily_volume_stream(
    feeds: Mapping[str, DataFrame], result: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Rows received per feed table and calendar day, counting every row however late.

    No watermark: a late delivery still updates its day.  Each batch adds its own counts to the
    totals of the batch before, which lie in ``checkpoint``, and rewrites the small complete result
    table.  A batch repeated after a failure starts from the same totals again.
    """
    union = None
    for table, df in feeds.items():
        part = df.select(
            F.lit(table).alias("table_name"), F.to_date(F.col("received_at")).alias("day")
        )
        union = part if union is None else union.unionByName(part)
    schema = "table_name string, day date, rows bigint"

    def emit(batch: DataFrame, batch_id: int) -> None:
        reader = batch.sparkSession.read.schema(schema)
        rows = batch.groupBy("table_name", "day").agg(F.count(F.lit(1)).alias("rows"))
        if batch_id > 0:
            rows = rows.unionByName(reader.parquet(f"{checkpoint}/totals/{batch_id - 1}"))
            rows = rows.groupBy("table_name", "day").agg(F.sum("rows").alias("rows"))
        rows.write.mode("overwrite").parquet(f"{checkpoint}/totals/{batch_id}")
        reader.parquet(f"{checkpoint}/totals/{batch_id}").write.mode("overwrite").parquet(result)

    return _start(union.writeStream.foreachBatch(emit), checkpoint, available_now)


def opt_out_decisions_by_day_stream(
    opt_outs: DataFrame,
    counts: str,
    late: str,
    checkpoint: str,
    max_days_late: int = 30,
    available_now: bool = True,
) -> StreamingQuery:
    """Counts research decisions per collection day and decision, setting aside rows that
    are undated, undecided, or collected more than ``max_days_late`` days before the day
    they arrived; set-aside rows go to the ``late`` side table.

    Each batch writes its partial counts and its set-aside rows under its own batch id, so
    :func:`read_decision_counts` sums partial counts without double counting a replay.
    """
    cleaned = C.clean_opt_outs(opt_outs).withColumn("day", F.to_date(F.col("date_recueil")))
    too_old = F.datediff(F.to_date(F.col("received_at")), F.col("day")) > max_days_late
    aside = F.col("day").isNull() | F.col("opposition").isNull() | too_old

    def emit(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn("aside", aside)
        _write_batch_partition(batch.where(F.col("aside")).drop("aside"), late, batch_id)
        partial = (
            batch.where(~F.col("aside"))
            .groupBy("day", "opposition")
            .agg(F.count(F.lit(1)).alias("rows"))
        )
        _write_batch_partition(partial, counts, batch_id)

    writer = cleaned.writeStream.foreachBatch(emit)
    return _start(writer, checkpoint, available_now)


def read_decision_counts(spark: SparkSession, counts: str) -> DataFrame:
    return (
        _read_log(spark, counts, "day date, opposition string, rows bigint")
        .groupBy("day", "opposition")
        .agg(F.sum("rows").cast("long").alias("rows"))
    )


# Documents --------------------------------------------------------------------------------

def patient_documents_stream(
    feeds: Mapping[str, DataFrame],
    store: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Keeps the FHIR document set current while the four feeds stream in.

    The four streams are unioned into one (each row tagged with its table; columns a feed
    lacks are null).  Each micro-batch is cleaned and added to the tables in ``store``
    (:func:`~medrecon.plans.incremental.add_rows`), which rebuilds only the people it can affect.
    A batch repeated after a failure replaces itself.
    """
    union = None
    for table, df in feeds.items():
        part = df.withColumn("_table", F.lit(table))
        union = part if union is None else union.unionByName(part, allowMissingColumns=True)
    columns = {t: df.columns for t, df in feeds.items()}

    def emit(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            raw = {t: batch.where(F.col("_table") == t).select(*columns[t]) for t in feeds}
            add_rows(batch.sparkSession, store, f"stream batch {batch_id}", clean_rows(raw))
        finally:
            batch.unpersist()

    writer = union.writeStream.foreachBatch(emit)
    return _start(writer, checkpoint, available_now)


# Registry changes -------------------------------------------------------------------------

#: The batch that holds all people before the first registry row.
UNREGISTERED = "before the registry"
#: Columns of the log of people who moved, besides its batches.
MOVES = "from_id bigint, to_id bigint, moved_at timestamp_ntz"


def registry_changes_stream(
    registry: DataFrame, others: Cleaned, store: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Applies registry rows as they arrive and logs each person who moves to another one.

    ``others`` holds the cleaned rows of the other feeds; its registry is ignored.  At first every
    identifier is a person of its own.  Each micro-batch brings the documents of both persons of
    a merge up to date in ``store`` and then logs the merges that no earlier batch has seen, so a
    move is reported once, when it is applied, also after a restart.
    """
    spark = registry.sparkSession
    if not exists(spark, checkpoint):
        none = C.clean_registry(spark.createDataFrame([], registry.schema))
        add_rows(spark, store, UNREGISTERED, Cleaned(others.patients, others.addresses, none, others.opt_outs))

    def emit(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        batch = C.clean_registry(batch).persist()
        try:
            new = Cleaned(others.patients.limit(0), others.addresses.limit(0), batch, others.opt_outs.limit(0))
            add_rows(session, store, f"registry batch {batch_id}", new)
            merges = batch.where("ipp <> ipp_principal").groupBy(
                F.col("ipp").alias("from_id"), F.col("ipp_principal").alias("to_id")
            )
            known = _read_log(session, f"{store}/moves", MOVES).where(F.col("batch_id") < batch_id)
            moves = merges.agg(F.min("received_at").alias("moved_at"))
            fresh = moves.join(known.hint("merge"), ["from_id", "to_id"], "left_anti")
            _write_batch_partition(fresh, f"{store}/moves", batch_id)
        finally:
            batch.unpersist()

    return _start(registry.writeStream.foreachBatch(emit), checkpoint, available_now)


def read_registry_changes(spark: SparkSession, store: str) -> DataFrame:
    """People with a document of their own who moved: ``from_id, to_id, moved_at``, and whether
    each of the two has a document now.

    All tables grow with the number of people, so none is broadcast."""
    moves = _read_log(spark, f"{store}/moves", MOVES).drop("batch_id")
    first = batch_documents(spark, store, UNREGISTERED).select(F.col("patient_id").alias("from_id")).hint("merge")
    now = current_documents(spark, store).where("patient_id is not null")
    has = lambda c: now.select(F.col("patient_id").alias(f"{c}_id"), F.lit(True).alias(f"{c}_found")).hint("merge")
    found = moves.join(first, "from_id", "left_semi").join(has("from"), "from_id", "left").join(has("to"), "to_id", "left")
    flag = lambda c: F.coalesce(f"{c}_found", F.lit(False)).alias(f"{c}_has_document")
    return found.select("from_id", "to_id", "moved_at", flag("from"), flag("to"))
