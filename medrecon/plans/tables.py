"""The stages of the consolidation job as single steps, each of which writes its table.

Every job takes the folder of the feed tables and, as ``dest``, the folder of the tables it writes
(by default a new one in the shared work folder).  It replaces the table of an earlier run and
returns what it wrote.  :mod:`medrecon.plans.core` has the same steps without writing.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medrecon.config import FEED_TABLES
from medrecon.operators.quality import split_bad_ids
from medrecon.plans import core, reports
from medrecon.plans.staged import CLEANERS
from medrecon.sources.sinks import write_json_lines, write_layer
from medrecon.sources.storage import new_work_folder
from medrecon.sources.tables import read_table


def _written(rows: DataFrame, dest: str | None, table: str) -> DataFrame:
    spark = rows.sparkSession
    path = f"{dest or new_work_folder(spark, 'tables')}/{table}"
    write_layer(rows, path)
    return spark.read.schema(rows.schema).parquet(path)


def _published(documents: DataFrame, dest: str | None) -> DataFrame:
    spark = documents.sparkSession
    path = f"{dest or new_work_folder(spark, 'tables')}/documents/patients_fhir"
    write_json_lines(documents, path)
    return spark.read.text(path).select(F.col("value").alias("json"))


def ingest_patient_files(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Lands the raw delivered patient files."""
    return _written(core.ingest_patient_files(spark, root), dest, "landing/patients")


def ingest_address_files(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Lands the raw delivered address files."""
    return _written(core.ingest_address_files(spark, root), dest, "landing/adresses")


def ingest_registry_files(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Lands the raw delivered registry files."""
    return _written(core.ingest_registry_files(spark, root), dest, "landing/identifiants_ipp")


def ingest_optout_files(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Lands the raw delivered opt-out files."""
    return _written(core.ingest_optout_files(spark, root), dest, "landing/opposition_recherche")


def clean_patients(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Writes the cleaned patient records."""
    return _written(core.clean_patients(spark, root), dest, "cleaned/patients")


def clean_addresses(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Writes the cleaned address records."""
    return _written(core.clean_addresses(spark, root), dest, "cleaned/adresses")


def clean_registry(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Writes the cleaned registry."""
    return _written(core.clean_registry(spark, root), dest, "cleaned/identifiants_ipp")


def clean_opt_outs(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Writes the cleaned research decisions."""
    return _written(core.clean_opt_outs(spark, root), dest, "cleaned/opposition_recherche")


def consolidate_patients(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Writes the master table."""
    return _written(core.consolidate_patients(spark, root), dest, "consolidated/patients")


def export_fhir_patients(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Writes the documents as JSON Lines."""
    return _published(core.export_fhir_patients(spark, root), dest)


def export_fhir_patients_strict(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Writes the documents with address lines as arrays, as JSON Lines."""
    return _published(core.export_fhir_patients_strict(spark, root), dest)


def quarantine_bad_ids(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Writes rows without a readable identifier to ``quarantine`` and cleans the others.

    Returns the quarantined rows of all feeds."""
    dest = dest or new_work_folder(spark, "tables")
    aside = []
    for feed, table in FEED_TABLES.items():
        bad, good = split_bad_ids(read_table(spark, root, table))
        kept = _written(bad, dest, f"quarantine/{feed}")
        _written(CLEANERS[feed](good), dest, f"cleaned/{feed}")
        aside.append(kept.select(F.lit(table).alias("table_name"), F.col("ipp").alias("raw_ipp"), "reason", "delivery_id"))
    return functools.reduce(DataFrame.unionByName, aside)


def delivery_reconciliation(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Writes announced against received record counts, to be read before cleaning."""
    return _written(reports.delivery_reconciliation(spark, root), dest, "delivery_reconciliation")
