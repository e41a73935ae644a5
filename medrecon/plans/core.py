"""The consolidation job, stage by stage: landing, cleaning, identity, roll-ups, documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medrecon.config import ExportOptions
from medrecon.operators import clean as C
from medrecon.operators import identity as I
from medrecon.operators import rollup as R
from medrecon.operators.consolidate import Cleaned, Resolved, consolidate, resolve_all
from medrecon.operators.fhir import patient_documents
from medrecon.sources.csv_lines import parse_feed_files
from medrecon.sources.tables import read_table


# Landing ---------------------------------------------------------------------------------

def _ingest(spark: SparkSession, root: str, feed: str) -> DataFrame:
    parsed = parse_feed_files(
        read_table(spark, root, "feed_lines"), read_table(spark, root, "deliveries"), feed
    )
    return parsed.drop("delivery_id")


def ingest_patient_files(spark: SparkSession, root: str) -> DataFrame:
    """Raw delivered patient CSV files parsed into the string-typed landing layout."""
    return _ingest(spark, root, "patients")


def ingest_address_files(spark: SparkSession, root: str) -> DataFrame:
    """Raw delivered address CSV files parsed into the string-typed landing layout."""
    return _ingest(spark, root, "adresses")


def ingest_registry_files(spark: SparkSession, root: str) -> DataFrame:
    """Raw delivered registry CSV files parsed into the string-typed landing layout."""
    return _ingest(spark, root, "identifiants_ipp")


def ingest_optout_files(spark: SparkSession, root: str) -> DataFrame:
    """Raw delivered opt-out CSV files parsed into the string-typed landing layout."""
    return _ingest(spark, root, "opposition_recherche")


# Cleaning --------------------------------------------------------------------------------

def load_cleaned(spark: SparkSession, root: str) -> Cleaned:
    """The four feed tables under ``root``, cleaned."""
    return Cleaned(
        patients=C.clean_patients(read_table(spark, root, "patient_feed")),
        addresses=C.clean_addresses(read_table(spark, root, "address_feed")),
        registry=C.clean_registry(read_table(spark, root, "ipp_registry")),
        opt_outs=C.clean_opt_outs(read_table(spark, root, "optout_feed")),
    )


def load_resolved(spark: SparkSession, root: str) -> Resolved:
    """Cleaned child feeds resolved through the one-hop crosswalk."""
    return resolve_all(load_cleaned(spark, root))


def clean_patients(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned patient records, one per delivered row."""
    return C.clean_patients(read_table(spark, root, "patient_feed"))


def clean_addresses(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned address records, one per delivered row."""
    return C.clean_addresses(read_table(spark, root, "address_feed"))


def clean_registry(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned registry rows, one per delivered row."""
    return C.clean_registry(read_table(spark, root, "ipp_registry"))


def clean_opt_outs(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned opt-out decisions, one per delivered row."""
    return C.clean_opt_outs(read_table(spark, root, "optout_feed"))


# Identity --------------------------------------------------------------------------------

def build_crosswalk(spark: SparkSession, root: str) -> DataFrame:
    """Every registry row as ``source_ipp -> patient_id`` (one hop)."""
    return I.build_crosswalk(clean_registry(spark, root))


def tag_feeds(resolved: Resolved, *cols: str) -> DataFrame:
    """The three resolved child feeds in one table with a ``feed`` label."""
    parts = [
        (resolved.patients, "patients"),
        (resolved.addresses, "addresses"),
        (resolved.opt_outs, "opt_outs"),
    ]
    out = None
    for df, name in parts:
        part = df.select(F.lit(name).alias("feed"), *cols)
        out = part if out is None else out.unionByName(part)
    return out


def resolve_identifiers(spark: SparkSession, root: str) -> DataFrame:
    """Owning person of every cleaned patient, address and opt-out row."""
    return tag_feeds(
        load_resolved(spark, root), "ipp", "patient_id", "is_deprecated", "delivery_id"
    )


def select_survivors(spark: SparkSession, root: str) -> DataFrame:
    """The record each person keeps."""
    cleaned = load_cleaned(spark, root)
    crosswalk = I.build_crosswalk(cleaned.registry)
    return I.select_survivors(I.resolve_identifiers(cleaned.patients, crosswalk))


def roll_up_addresses(spark: SparkSession, root: str) -> DataFrame:
    """Ordered, duplicate-free address entries per person."""
    cleaned = load_cleaned(spark, root)
    crosswalk = I.build_crosswalk(cleaned.registry)
    return R.roll_up_addresses(I.resolve_identifiers(cleaned.addresses, crosswalk))


def roll_up_opt_outs(spark: SparkSession, root: str) -> DataFrame:
    """Whether each person ever opted out of research."""
    cleaned = load_cleaned(spark, root)
    crosswalk = I.build_crosswalk(cleaned.registry)
    return R.roll_up_opt_outs(I.resolve_identifiers(cleaned.opt_outs, crosswalk))


# Consolidation and documents -------------------------------------------------------------

def consolidate_patients(spark: SparkSession, root: str) -> DataFrame:
    """The master table: one row per person."""
    return consolidate(load_resolved(spark, root))


def export_fhir_patients(spark: SparkSession, root: str) -> DataFrame:
    """One FHIR R4 Patient document per person, address lines as plain strings."""
    return patient_documents(consolidate_patients(spark, root))


def export_fhir_patients_strict(spark: SparkSession, root: str) -> DataFrame:
    """FHIR R4 Patient documents with each address line as a one-element array."""
    return patient_documents(
        consolidate_patients(spark, root), ExportOptions(line_as_array=True)
    )
