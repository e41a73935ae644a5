"""Quality, identity and population reports, each a job over the feed tables under ``root``."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medrecon.operators import analytics as A
from medrecon.operators import graph as G
from medrecon.operators import identity as I
from medrecon.operators import matching as M
from medrecon.operators import quality as Q
from medrecon.operators import drift, provenance, repair, research, timeline, vocabulary
from medrecon.operators.consolidate import consolidate, resolve_all
from medrecon.operators.fhir import changed_documents, patient_documents
from medrecon.plans.context import Layers
from medrecon.sources.csv_lines import count_file_records, file_headers

#: Tokens that sites send but no vocabulary holds yet: vocabulary, raw value, code.
PROPOSED_CODES = (
    ("sexe", "masculin", "H"),
    ("sexe", "féminin", "F"),
    ("statut", "déprecié", "DEPRECIE"),
    ("statut", "deprecated", "DEPRECIE"),
    ("opposition", "oppose", "O"),
    ("opposition", "refus", "O"),
    ("type_adresse", "Ancienne", "old"),
)


# Identity ---------------------------------------------------------------------------------

def identifier_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Every identifier seen in any feed, the person it resolves to, and whether that person
    has a document."""
    L = Layers(spark, root)
    c = L.cleaned
    ids = (
        c.patients.select("ipp")
        .unionByName(c.addresses.select("ipp"))
        .unionByName(c.opt_outs.select("ipp"))
        .unionByName(c.registry.select("ipp"))
        .unionByName(c.registry.select(F.col("ipp_principal").alias("ipp")))
        .where(F.col("ipp").isNotNull())
        .distinct()
    )
    resolved = I.resolve_identifiers(ids, L.crosswalk).select("ipp", "patient_id").distinct()
    docs = L.consolidated.where(F.col("patient_id").isNotNull()).select(
        F.col("patient_id").alias("doc_id")
    )
    joined = resolved.join(docs, resolved["patient_id"] == docs["doc_id"], "left")
    return joined.select("ipp", "patient_id", F.col("doc_id").isNotNull().alias("has_document"))


def _person_ids(L: Layers) -> DataFrame:
    """Distinct ``(patient_id, ipp)`` links from resolved rows and the crosswalk."""
    r = L.resolved
    links = (
        r.patients.select("patient_id", "ipp")
        .unionByName(r.addresses.select("patient_id", "ipp"))
        .unionByName(r.opt_outs.select("patient_id", "ipp"))
        .unionByName(L.crosswalk.select("patient_id", F.col("source_ipp").alias("ipp")))
    )
    return links.where(F.col("patient_id").isNotNull() & F.col("ipp").isNotNull()).distinct()


def _identity_groups(L: Layers) -> DataFrame:
    docs = L.consolidated.where(F.col("patient_id").isNotNull()).select("patient_id")
    groups = (
        _person_ids(L)
        .join(docs, "patient_id", "left_semi")
        .groupBy("patient_id")
        .agg(F.sort_array(F.collect_list("ipp")).alias("source_ids"))
    )
    out = docs.join(groups, "patient_id", "left").select(
        "patient_id", F.coalesce(F.col("source_ids"), F.array().cast("array<bigint>")).alias("source_ids")
    )
    return out.select("patient_id", "source_ids", F.size("source_ids").cast("int").alias("id_count"))


def identity_groups(spark: SparkSession, root: str) -> DataFrame:
    """Per documented person, every identifier their rows or registry entries arrived under."""
    return _identity_groups(Layers(spark, root))


def research_exclusion_ids(spark: SparkSession, root: str) -> DataFrame:
    """Every identifier under which an opted-out person may appear."""
    L = Layers(spark, root)
    opted = L.consolidated.where(
        F.col("hasOpposition") & F.col("patient_id").isNotNull()
    ).select("patient_id")
    links = _person_ids(L).join(opted, "patient_id", "left_semi")
    return links.select("ipp", "patient_id")


def dropped_persons(spark: SparkSession, root: str) -> DataFrame:
    """People without a document because their kept record has no birth surname."""
    L = Layers(spark, root)
    kept = L.survivor_candidates.where(F.col("nom_naissance").isNull()).select(
        F.col("patient_id").alias("pid")
    )
    stats = L.resolved.patients.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count("nom_naissance").alias("named"),
    )
    joined = kept.join(stats, kept["pid"].eqNullSafe(stats["patient_id"]))
    return joined.select(
        F.col("pid").alias("patient_id"),
        (F.col("named") > 0).alias("named_elsewhere"),
        F.col("records").cast("long").alias("records"),
    )


def unregistered_identifiers(spark: SparkSession, root: str) -> DataFrame:
    """Well-formed ids used in the child feeds that the registry has never seen."""
    L = Layers(spark, root)
    c = L.cleaned
    used = (
        c.patients.select("ipp", F.lit(1).alias("p"), F.lit(0).alias("a"), F.lit(0).alias("o"))
        .unionByName(c.addresses.select("ipp", F.lit(0).alias("p"), F.lit(1).alias("a"), F.lit(0).alias("o")))
        .unionByName(c.opt_outs.select("ipp", F.lit(0).alias("p"), F.lit(0).alias("a"), F.lit(1).alias("o")))
        .where(F.col("ipp").isNotNull())
        .groupBy("ipp")
        .agg(
            F.sum("p").cast("long").alias("patient_rows"),
            F.sum("a").cast("long").alias("address_rows"),
            F.sum("o").cast("long").alias("optout_rows"),
        )
    )
    registered = c.registry.where(F.col("ipp").isNotNull()).select("ipp")
    return used.join(registered, "ipp", "left_anti")


def orphan_child_rows(spark: SparkSession, root: str) -> DataFrame:
    """Address and opt-out rows that attach to no documented person."""
    L = Layers(spark, root)
    r = L.resolved
    rows = r.addresses.select(F.lit("addresses").alias("feed"), "patient_id").unionByName(
        r.opt_outs.select(F.lit("opt_outs").alias("feed"), "patient_id")
    )
    counts = rows.groupBy("feed", "patient_id").agg(F.count(F.lit(1)).alias("rows"))
    docs = L.consolidated.where(F.col("patient_id").isNotNull()).select(
        F.col("patient_id").alias("doc_id")
    )
    return counts.join(docs, counts["patient_id"] == docs["doc_id"], "left_anti")


def retired_id_usage(spark: SparkSession, root: str) -> DataFrame:
    """Rows still sent under retired identifiers, per site and feed."""
    L = Layers(spark, root)
    r = L.resolved
    rows = (
        r.patients.select(F.lit("patients").alias("feed"), "is_deprecated", "delivery_id")
        .unionByName(r.addresses.select(F.lit("addresses").alias("feed"), "is_deprecated", "delivery_id"))
        .unionByName(r.opt_outs.select(F.lit("opt_outs").alias("feed"), "is_deprecated", "delivery_id"))
        .where(F.col("is_deprecated"))
    )
    per_delivery = rows.groupBy("feed", "delivery_id").agg(F.count(F.lit(1)).alias("n"))
    d = L.deliveries.select("delivery_id", "site")
    return (
        per_delivery.join(d, "delivery_id", "left")
        .groupBy("site", "feed")
        .agg(F.sum("n").cast("long").alias("rows"))
    )


def survivor_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Documented people whose records disagree on a key field."""
    L = Layers(spark, root)
    return A.survivor_conflicts(L.resolved.patients, L.consolidated)


def opt_out_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """People with both a yes and a no research decision."""
    return A.opt_out_conflicts(Layers(spark, root).resolved.opt_outs)


def activity_after_death(spark: SparkSession, root: str) -> DataFrame:
    """Decisions and addresses dated after the person's death."""
    L = Layers(spark, root)
    return A.activity_after_death(L.consolidated, L.resolved.opt_outs, L.resolved.addresses)


# Registry graph ---------------------------------------------------------------------------

def resolve_identifier_chains(spark: SparkSession, root: str) -> DataFrame:
    """Every registered id followed through merges to its final id."""
    return G.resolve_chains(Layers(spark, root).cleaned.registry)


def identity_components(spark: SparkSession, root: str) -> DataFrame:
    """Connected clusters of ids linked by any merge."""
    return G.connected_components(Layers(spark, root).cleaned.registry)


def transitive_layers(spark: SparkSession, root: str) -> Layers:
    """Layers whose crosswalk follows merge chains to their end."""
    base = Layers(spark, root)
    chains = G.resolve_chains(base.cleaned.registry)
    return Layers(spark, root, crosswalk=G.transitive_crosswalk(base.crosswalk, chains))


def consolidate_transitive(spark: SparkSession, root: str) -> DataFrame:
    """The master table with merge chains followed to their end."""
    return transitive_layers(spark, root).consolidated


# Data quality ------------------------------------------------------------------------------

def layer_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per feed before and after cleaning."""
    return Q.layer_row_counts(Layers(spark, root).raw)


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Missing values per column, raw and cleaned."""
    out = None
    for table, df in Layers(spark, root).raw.items():
        part = Q.null_profile(table, df)
        out = part if out is None else out.unionByName(part)
    return out


def unparsed_values_report(spark: SparkSession, root: str) -> DataFrame:
    """Raw values that cleaning could not read, with their frequency."""
    return Q.unparsed_values(Layers(spark, root).raw)


def quarantine_bad_ids(spark: SparkSession, root: str) -> DataFrame:
    """Feed rows set aside because their identifier is missing or malformed."""
    return Q.quarantine_bad_ids(Layers(spark, root).raw)


def date_coherence_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose dates contradict each other or their delivery."""
    c = Layers(spark, root).cleaned
    return Q.date_coherence_anomalies(c.patients, c.addresses)


def exact_duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    """Exactly repeated rows per feed table."""
    return Q.exact_duplicate_rows(Layers(spark, root).raw)


def registry_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Structural problems of the identifier registry."""
    return Q.registry_anomalies(Layers(spark, root).raw["ipp_registry"])


def validate_file_headers(spark: SparkSession, root: str) -> DataFrame:
    """Header check of every raw delivered file."""
    L = Layers(spark, root)
    headers = file_headers(L.table("feed_lines"), L.deliveries)
    return Q.validate_headers(headers, L.deliveries)


def fhir_document_checks(spark: SparkSession, root: str) -> DataFrame:
    """Exported documents breaking basic FHIR R4 rules, per rule."""
    return Q.fhir_document_checks(Layers(spark, root).documents)


def heavy_identifiers(spark: SparkSession, root: str) -> DataFrame:
    """Raw identifiers carrying an outsized share of a feed."""
    return Q.heavy_identifiers(Layers(spark, root).raw)


def code_vocabulary_report(spark: SparkSession, root: str) -> DataFrame:
    """Raw coded tokens mapped through the vocabulary table, with frequencies."""
    L = Layers(spark, root)
    return Q.code_vocabulary_report(L.raw, L.table("code_map"))


def site_quality_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Per-site quality of what each hospital sends."""
    L = Layers(spark, root)
    return Q.site_quality_scorecard(L.raw, L.deliveries)


def delivery_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Announced against received record counts, per delivery."""
    L = Layers(spark, root)
    raw_records = count_file_records(L.table("feed_lines"), L.deliveries)
    return Q.delivery_reconciliation(L.raw, L.deliveries, raw_records)


def late_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries that arrived after later-numbered ones."""
    return Q.late_deliveries(Layers(spark, root).deliveries)


# Population --------------------------------------------------------------------------------

def patient_summary_counts(spark: SparkSession, root: str) -> DataFrame:
    """Headline totals of the consolidated population."""
    return A.patient_summary_counts(Layers(spark, root).consolidated)


def research_cohort(spark: SparkSession, root: str) -> DataFrame:
    """Documents of everyone who did not opt out of research."""
    L = Layers(spark, root)
    return patient_documents(
        L.consolidated.where(~F.col("hasOpposition")), keep_id=True
    )


def current_address(spark: SparkSession, root: str) -> DataFrame:
    """Each person's preferred address."""
    return A.current_address(Layers(spark, root).consolidated)


def patients_per_city(spark: SparkSession, root: str) -> DataFrame:
    """People per city of their preferred address."""
    return A.patients_per_city(A.current_address(Layers(spark, root).consolidated))


def age_band_counts(spark: SparkSession, root: str) -> DataFrame:
    """Living people by ten-year age band on 2026-01-01."""
    return A.age_band_counts(Layers(spark, root).consolidated, "2026-01-01")


def deaths_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Deceased people per year of death."""
    return A.deaths_by_year(Layers(spark, root).consolidated)


def site_contribution(spark: SparkSession, root: str) -> DataFrame:
    """Rows and distinct people per site and feed."""
    return A.site_contribution(Layers(spark, root).tagged_rows())


def shared_addresses(spark: SparkSession, root: str) -> DataFrame:
    """Addresses held by several people."""
    return A.shared_addresses(Layers(spark, root).consolidated)


def approx_distinct_persons_per_site(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct people per site, from mergeable sketches."""
    layers = Layers(spark, root)
    return A.approx_distinct_persons_per_site(layers.person_rows(), layers.deliveries)


def approx_birth_year_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Estimated birth-year quartiles."""
    return A.approx_birth_year_quantiles(Layers(spark, root).consolidated)


def approx_top_cities(spark: SparkSession, root: str) -> DataFrame:
    """Cities with the most documented people, from a frequent-items sketch."""
    return A.approx_top_cities(A.current_address(Layers(spark, root).consolidated))


# Matching ----------------------------------------------------------------------------------

def candidate_duplicate_persons(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of people sharing surname, first given name and birth date."""
    return M.candidate_duplicate_persons(Layers(spark, root).consolidated)


def probable_duplicate_persons(spark: SparkSession, root: str) -> DataFrame:
    """Scored pairs of people that are probably the same person."""
    return M.probable_duplicate_persons(Layers(spark, root).consolidated)


def address_variant_matching(spark: SparkSession, root: str) -> DataFrame:
    """Written forms of addresses with the canonical address they stand for."""
    L = Layers(spark, root)
    return M.address_variants(L.raw["address_feed"], L.table("address_words"))


# Repair, drift, history and research ------------------------------------------------------

def malformed_id_repair(spark: SparkSession, root: str) -> DataFrame:
    """The known identifier that each malformed one was probably meant to be."""
    return repair.repair_identifiers(Layers(spark, root).raw)


def delivery_drift(spark: SparkSession, root: str) -> DataFrame:
    """How far the codes and date layouts of each delivery are from the rest of its feed."""
    return drift.delivery_drift(Layers(spark, root).raw)


def address_timeline(spark: SparkSession, root: str) -> DataFrame:
    """The address of every documented person on any day, as periods without overlaps."""
    L = Layers(spark, root)
    return timeline.address_timeline(L.resolved.addresses, L.consolidated)


def deidentified_research_extract(spark: SparkSession, root: str, secret: str | None = None) -> DataFrame:
    """Research dataset of everyone who didn't opt out, with pseudonyms and coarse values.

    ``secret`` defaults to the environment variable ``PSEUDONYM_SECRET``.  Without either, the
    pseudonyms are good for this release only: nobody can link them to those of another one.
    """
    secret = secret or os.environ.get("PSEUDONYM_SECRET") or secrets.token_hex(32)
    return research.research_extract(Layers(spark, root).consolidated, secret)


# Sources and codes of documents -----------------------------------------------------------

def document_provenance(spark: SparkSession, root: str) -> DataFrame:
    """The deliveries, files and sites that each person's document came from."""
    L = Layers(spark, root)
    return provenance.document_provenance(L.resolved, L.cleaned.registry, L.deliveries)


def vocabulary_change_preview(spark: SparkSession, root: str, added: DataFrame | None = None) -> DataFrame:
    """Documents that would change if rows were added to the vocabulary table, before and after.

    ``added`` has ``vocabulary, raw_value, code`` and defaults to ``PROPOSED_CODES``."""
    L = Layers(spark, root)
    codes = L.table("code_map")
    if added is None:
        added = spark.createDataFrame(PROPOSED_CODES, "vocabulary string, raw_value string, code string")
    documents = [
        patient_documents(consolidate(resolve_all(vocabulary.clean_with_vocabulary(L.raw, c))), keep_id=True)
        for c in (codes, vocabulary.extend_vocabulary(codes, added))
    ]
    return changed_documents(*documents)
