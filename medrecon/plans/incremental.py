"""Keeping stored documents up to date: new rows, withdrawn sites, and what changed when.

A folder holds plain Parquet tables:

- ``landing/<feed>`` and ``cleaned/<feed>``: the rows received so far, partitioned by ``batch``;
- ``documents``: the documents that each batch changed (``patient_id``, ``json``, null for a
  person who lost theirs), partitioned by ``batch``, with its ``place`` in the order of batches.

A person's current document is their last row.  For each change of the rows only the people it can
affect are rebuilt, from the rows of their identifiers, and only documents that differ are written.
A batch writes its documents before its rows and ignores what an earlier attempt at the same batch
left, so a batch that failed half-way is simply repeated.
"""

from __future__ import annotations

import functools
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medrecon.config import FEED_TABLES, ExportOptions
from medrecon.operators import clean as C
from medrecon.operators.bundles import update_bundles
from medrecon.operators.consolidate import Cleaned, consolidate, resolve_all
from medrecon.operators.fhir import changed_documents, patient_documents
from medrecon.operators.history import document_periods
from medrecon.operators.identity import build_crosswalk, resolve_identifiers
from medrecon.plans.context import Layers
from medrecon.sources.sinks import write_json_lines
from medrecon.sources.storage import exists, new_work_folder, stored

#: Fields of ``Cleaned``, and the feeds in the same order.
FEEDS = dict(zip([f.name for f in fields(Cleaned)], FEED_TABLES, strict=True))
_CLEANERS = dict(zip(FEEDS, (C.clean_patients, C.clean_addresses, C.clean_registry, C.clean_opt_outs), strict=True))
_DOCUMENTS = "patient_id bigint, json string, place int, batch string"


def _window(df: DataFrame, since: str | None, before: str | None) -> DataFrame:
    if since is not None:
        df = df.where(F.col("received_at") >= F.lit(since).cast("timestamp_ntz"))
    if before is not None:
        df = df.where(F.col("received_at") < F.lit(before).cast("timestamp_ntz"))
    return df


def clean_rows(raw: dict[str, DataFrame]) -> Cleaned:
    """Cleaned feeds from feed rows by table name."""
    return Cleaned(**{name: _CLEANERS[name](raw[FEED_TABLES[feed]]) for name, feed in FEEDS.items()})


def clean_window(layers: Layers, since: str | None, before: str | None) -> Cleaned:
    """Cleaned rows received from ``since`` on and before ``before``."""
    return clean_rows({n: _window(t, since, before) for n, t in layers.raw.items()})


def _matching(df: DataFrame, column: str, values: DataFrame) -> DataFrame:
    """Rows whose ``column`` is among the values of a one-column table, nulls being equal.

    The values grow with the rows, so they are never broadcast: stored ids are so well compressed
    that Spark takes millions of them for a small table."""
    wanted = values.toDF("_wanted").hint("merge")
    return df.join(wanted, df[column].eqNullSafe(wanted["_wanted"]), "left_semi")


def _each(first: Cleaned, second: Cleaned, combine) -> Cleaned:
    return Cleaned(**{n: combine(getattr(first, n), getattr(second, n)) for n in FEEDS})


# Documents of affected people ---------------------------------------------------------------


def _crosswalk(cleaned: Cleaned) -> DataFrame:
    """The crosswalk of some rows, not to be broadcast (see ``_matching``)."""
    return build_crosswalk(cleaned.registry).hint("merge")


def affected_people(changed: Cleaned, before: Cleaned, after: Cleaned) -> DataFrame:
    """``patient_id`` of everyone whose document added or removed rows can change.

    These are the people to whom the rows' identifiers belong before or after the change."""
    ids = functools.reduce(DataFrame.unionByName, [getattr(changed, n).select("ipp") for n in FEEDS]).distinct()
    owners = [resolve_identifiers(ids, _crosswalk(c)).select("patient_id") for c in (before, after)]
    return owners[0].unionByName(owners[1]).distinct()


def documents_of(people: DataFrame, cleaned: Cleaned) -> DataFrame:
    """Documents (``patient_id, json``) of some people, from the rows of their identifiers."""
    held = _matching(build_crosswalk(cleaned.registry), "patient_id", people).select("source_ipp")
    # Every feed is searched for them, so they are gathered only once.
    ids = stored(held.union(people).distinct(), "affected-ids")
    rows = Cleaned(**{n: _matching(getattr(cleaned, n), "ipp", ids) for n in FEEDS})
    return _matching(patient_documents(consolidate(resolve_all(rows, _crosswalk(rows))), keep_id=True), "patient_id", people)


def differing_documents(old: DataFrame, new: DataFrame) -> DataFrame:
    """New documents of some people that differ from their old ones, with a null ``json`` for those
    that are gone."""
    known = old.toDF("old_id", "old")
    both = known.join(new, known["old_id"].eqNullSafe(new["patient_id"]), "full_outer")
    person = F.when(F.col("json").isNull(), F.col("old_id")).otherwise(F.col("patient_id"))
    return both.where(~F.col("old").eqNullSafe(F.col("json"))).select(person.alias("patient_id"), "json")


# Stored tables ------------------------------------------------------------------------------


def _read(spark: SparkSession, path: str, schema, leave_out: str | None = None) -> DataFrame:
    """A table partitioned by batch, empty if nothing wrote to it yet."""
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).parquet(path)
    return rows if leave_out is None else rows.where(F.col("batch") != leave_out)


def _write(rows: DataFrame, path: str, batch: str) -> None:
    """Writes one batch of a table, replacing an earlier attempt at it."""
    writer = rows.withColumn("batch", F.lit(batch)).write.mode("overwrite").partitionBy("batch")
    writer.option("partitionOverwriteMode", "dynamic").parquet(path)


def stored_rows(spark: SparkSession, dest: str, like: Cleaned, leave_out: str | None = None) -> Cleaned:
    """The cleaned rows stored in a folder, with the columns of ``like``."""
    return Cleaned(
        **{
            n: _read(spark, f"{dest}/cleaned/{feed}", getattr(like, n).withColumn("batch", F.lit("")).schema, leave_out).drop("batch")
            for n, feed in FEEDS.items()
        }
    )


def _latest(log: DataFrame) -> DataFrame:
    last = log.groupBy("patient_id").agg(F.max_by(F.struct("json"), "place")["json"].alias("json"))
    return last.where("json is not null")


def current_documents(spark: SparkSession, dest: str) -> DataFrame:
    """``patient_id, json`` of everyone who has a document now."""
    return _latest(_read(spark, f"{dest}/documents", _DOCUMENTS))


def batch_documents(spark: SparkSession, dest: str, batch: str) -> DataFrame:
    """``patient_id, json`` of the documents that one batch added or replaced."""
    log = _read(spark, f"{dest}/documents", _DOCUMENTS)
    return log.where((F.col("batch") == batch) & F.col("json").isNotNull()).select("patient_id", "json")


def _write_documents(spark: SparkSession, dest: str, batch: str, changed: Cleaned, before: Cleaned, after: Cleaned) -> None:
    log = _read(spark, f"{dest}/documents", _DOCUMENTS, leave_out=batch)
    place = (log.agg(F.max("place")).first()[0] or 0) + 1
    people = stored(affected_people(changed, before, after), "affected-people")
    # Other people's documents are left out before the last ones are chosen.
    old = _latest(_matching(log, "patient_id", people))
    changes = differing_documents(old, documents_of(people, after))
    _write(changes.withColumn("place", F.lit(place)), f"{dest}/documents", batch)


def add_rows(spark: SparkSession, dest: str, batch: str, new: Cleaned) -> None:
    """Adds newly received cleaned rows and brings the documents up to date.

    ``batch`` names them; a batch that is added again replaces itself."""
    # Cleaned once, as several steps read them.
    new = Cleaned(**{n: stored(getattr(new, n), "new-rows") for n in FEEDS})
    before = stored_rows(spark, dest, new, leave_out=batch)
    _write_documents(spark, dest, batch, new, before, _each(before, new, DataFrame.unionByName))
    for name, feed in FEEDS.items():
        _write(getattr(new, name), f"{dest}/cleaned/{feed}", batch)


def refresh(layers: Layers, dest: str, before: str | None = None) -> bool:
    """Adds all feed rows that arrived after the stored ones (and before a time, if given).

    Only new rows are read from the feed tables.  Returns whether there were any; if not, nothing
    is written."""
    spark, new = layers.spark, {}
    like = clean_window(layers, None, None)
    known = stored_rows(spark, dest, like)
    for name, feed in FEEDS.items():
        last = getattr(known, name).agg(F.max("received_at")).first()[0]
        rows = _window(layers.raw[FEED_TABLES[feed]], None, before)
        new[FEED_TABLES[feed]] = rows if last is None else rows.where(F.col("received_at") > F.lit(last))
    ends = [t.agg(F.max("received_at").alias("t")) for t in new.values()]
    end = functools.reduce(DataFrame.unionByName, ends).agg(F.max("t").cast("string")).first()[0]
    if end is None:
        return False
    batch = f"received until {end}"
    add_rows(spark, dest, batch, clean_rows(new))
    for feed, table in FEED_TABLES.items():
        _write(new[table], f"{dest}/landing/{feed}", batch)
    return True


def withdraw(spark: SparkSession, dest: str, site: str, deliveries: DataFrame) -> bool:
    """Takes all rows that a site delivered out of a folder's tables and documents.

    Documents come first: people known only through the site lose theirs, merges that only it
    reported are undone, and whatever it contributed no longer counts.  Then its rows are
    deleted from the stored tables; tables without any stay as they are.  Rows of unknown
    deliveries stay.  Returns whether there was anything to withdraw.
    """
    withdrawn = deliveries.where(F.col("site") == site).select("delivery_id").distinct()
    tables = [f"{dest}/{layer}/{feed}" for layer in ("landing", "cleaned") for feed in FEEDS.values()]
    kept = {p: spark.read.parquet(p).join(withdrawn, "delivery_id", "left_anti") for p in tables}
    gone = {p: spark.read.parquet(p).join(withdrawn, "delivery_id", "left_semi") for p in tables}
    touched = [p for p in tables if not gone[p].isEmpty()]
    if not touched:
        return False
    of = lambda source: Cleaned(**{n: source[f"{dest}/cleaned/{feed}"].drop("batch") for n, feed in FEEDS.items()})
    before = _each(of(kept), of(gone), DataFrame.unionByName)
    _write_documents(spark, dest, f"without {site}", of(gone), before, of(kept))
    for path in touched:
        # A table can't be replaced while it is read, so the rows that stay are written aside first.
        columns = spark.read.parquet(path).columns
        rest = stored(kept[path].select(*columns), "remaining-rows")
        rest.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("batch").parquet(path)
    return True


# Jobs ---------------------------------------------------------------------------------------


def incremental_document_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Stores the documents of all rows received before 2025-07-01, then brings them up to date
    with the later rows, and returns them."""
    dest, layers = new_work_folder(spark, "stored-documents"), Layers(spark, root)
    refresh(layers, dest, "2025-07-01 00:00:00")
    refresh(layers, dest)
    return current_documents(spark, dest).select("json")


def withdraw_site(spark: SparkSession, root: str, site: str = "S05") -> DataFrame:
    """Stores the rows and documents of all sites, takes one site out again, and returns the
    documents that are left."""
    dest, layers = new_work_folder(spark, "stored-documents"), Layers(spark, root)
    refresh(layers, dest)
    withdraw(spark, dest, site, layers.deliveries)
    return current_documents(spark, dest)


def document_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each person's document with the period in which it was current."""
    return document_periods(Layers(spark, root).cleaned)


def document_changes_between_cutoffs(spark: SparkSession, root: str) -> DataFrame:
    """People whose document appeared, disappeared or changed between the state of rows
    received before 2025-01-01 and the state of all rows."""
    return document_changes(Layers(spark, root), "2025-01-01 00:00:00", None)


def changes_between(
    layers: Layers, first_before: str, second_before: str | None, options: ExportOptions = ExportOptions()
) -> DataFrame:
    """``patient_id, before, after``: documents that differ between two arrival cutoffs."""
    snapshots = [
        patient_documents(consolidate(resolve_all(clean_window(layers, None, end))), options, keep_id=True)
        for end in (first_before, second_before)
    ]
    return changed_documents(*snapshots)


def document_changes(layers: Layers, first_before: str, second_before: str | None) -> DataFrame:
    """``patient_id, change`` between two arrival cutoffs (``added``, ``removed``,
    ``changed``); the null id is a value like any other."""
    change = F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed")
    return changes_between(layers, first_before, second_before).select(
        "patient_id", change.otherwise("changed").alias("change")
    )


def write_update_bundles(layers: Layers, dest: str, first_before: str, second_before: str | None = None) -> DataFrame:
    """Writes the changes between two arrival cutoffs to ``dest`` as transaction bundles, one per
    line, replacing what was there, and returns them (``bundle_no, entries, json``)."""
    changes = changes_between(layers, first_before, second_before, ExportOptions(line_as_array=True))
    bundles = stored(update_bundles(changes), "update-bundles")
    write_json_lines(bundles, dest)
    return bundles


def fhir_update_bundles(spark: SparkSession, root: str) -> DataFrame:
    """Requests that bring a FHIR server from the state before 2025-01-01 to that of all rows."""
    dest = new_work_folder(spark, "fhir-updates")
    return write_update_bundles(Layers(spark, root), dest, "2025-01-01 00:00:00")
