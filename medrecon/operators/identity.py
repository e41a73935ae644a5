"""Identifier resolution and survivor choice."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from medrecon.config import HOT_IDS, OPEN_ENDED_VALIDITY
from medrecon.functions import default_given_names

SURVIVOR_COLUMNS = (
    "patient_id", "nom_naissance", "prenoms", "date_naissance", "sexe", "date_deces",
)


def build_crosswalk(registry: DataFrame) -> DataFrame:
    """Cleaned registry to ``source_ipp, patient_id, is_deprecated``.

    The target is the merge target when one is given, else the id itself, whatever the
    status.  Merges are followed by one hop only; repeated and conflicting registry rows stay,
    so callers see exactly what the registry says.
    """
    return registry.select(
        F.col("ipp").alias("source_ipp"),
        F.coalesce(F.col("ipp_principal"), F.col("ipp")).alias("patient_id"),
        F.col("is_deprecated"),
    )


# Buckets over which rows of a hot identifier (or without a readable id) are spread.
HOT_ID_SPREAD = 64


def resolve_identifiers(
    df: DataFrame,
    crosswalk: DataFrame,
    id_col: str = "ipp",
    hot_ids: Sequence[int] = HOT_IDS,
    spread: int = HOT_ID_SPREAD,
) -> DataFrame:
    """Adds ``patient_id`` and ``is_deprecated`` to cleaned rows through the crosswalk.

    A row appears once per crosswalk row of its id; an unregistered id maps to itself with a
    null flag, and a null id keeps a null ``patient_id``.  This is a left equi-join, so Spark
    picks a broadcast or a sort-merge join from the crosswalk's measured size.

    Skew: the join key is the id plus a spread bucket.  Rows of the known hot ids (the
    placeholder for unidentified admissions) take a bucket from a hash of the whole row and
    their few crosswalk rows are copied once per bucket, so those rows spread over
    ``spread`` partitions; rows without a readable id, which can match nothing, are spread
    the same way.  Every other row has bucket 0.  Adaptive execution still splits partitions
    made hot by ids not on the list.
    """
    hot = F.col(id_col).isin(*hot_ids) if hot_ids else F.lit(False)
    row_bucket = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(spread))
    keyed = df.withColumn(
        "_spread",
        F.when(F.col(id_col).isNull() | hot, row_bucket).otherwise(F.lit(0)).cast("int"),
    )
    cw_hot = F.col("source_ipp").isin(*hot_ids) if hot_ids else F.lit(False)
    cw = crosswalk.where(F.col("source_ipp").isNotNull()).select(
        F.col("source_ipp"),
        F.explode(
            F.when(cw_hot, F.sequence(F.lit(0), F.lit(spread - 1))).otherwise(F.array(F.lit(0)))
        ).alias("_cw_spread"),
        F.col("patient_id").alias("_target"),
        F.col("is_deprecated").alias("_retired"),
    )
    joined = keyed.join(
        cw,
        (keyed[id_col] == cw["source_ipp"]) & (keyed["_spread"] == cw["_cw_spread"]),
        "left",
    )
    return joined.withColumns(
        {
            "patient_id": F.coalesce(F.col("_target"), F.col(id_col)),
            "is_deprecated": F.col("_retired"),
        }
    ).drop("source_ipp", "_cw_spread", "_spread", "_target", "_retired")


def frequent_ids(df: DataFrame, min_share: float = 0.01, id_col: str = "ipp") -> list[int]:
    """Identifiers holding at least ``min_share`` of the rows of ``df``.

    At most ``1 / min_share`` ids can qualify, so the list brought to the driver is bounded
    whatever the data size; the row count is a scalar subquery and the per-id counts a
    partial aggregation.  Feeding the result to :func:`resolve_identifiers` as ``hot_ids``
    spreads those ids when they are not known in advance.
    """
    total = df.select(F.count(F.lit(1))).scalar()
    counts = df.where(F.col(id_col).isNotNull()).groupBy(id_col).agg(F.count(F.lit(1)).alias("n"))
    hot = counts.where(F.col("n") >= F.lit(min_share) * total).select(id_col)
    return [r[0] for r in hot.limit(int(1 / min_share) + 1).collect()]


def survivor_order() -> list:
    """Total order in which a person's records compete: registered-active ids first (null
    status, then false, then true), then the latest validity end with open-ended records
    first, then content tie-breakers so the choice never depends on row order."""
    status_rank = (
        F.when(F.col("is_deprecated").isNull(), 0)
        .when(~F.col("is_deprecated"), 1)
        .otherwise(2)
    )
    return [
        status_rank.asc(),
        F.coalesce(F.col("date_fin_validite"), F.lit(OPEN_ENDED_VALIDITY)).desc(),
        F.col("ipp").asc_nulls_last(),
        F.col("nom_naissance").asc_nulls_last(),
        F.array_join(F.col("prenoms"), ",").asc_nulls_last(),
        F.col("date_naissance").asc_nulls_last(),
        F.col("sexe").asc_nulls_last(),
        F.col("date_deces").asc_nulls_last(),
    ]


def rank_records(resolved_patients: DataFrame) -> DataFrame:
    """Adds ``survivor_rank`` (1 for the record each person keeps)."""
    w = Window.partitionBy("patient_id").orderBy(*survivor_order())
    return resolved_patients.withColumn("survivor_rank", F.row_number().over(w))


def pick_survivors(resolved_patients: DataFrame) -> DataFrame:
    """The record each ``patient_id`` keeps, before the surname filter.

    ``row_number() == 1`` lets Spark insert a partial window group limit before the shuffle,
    so a hot person (a placeholder id) sends at most one row per input partition.
    """
    ranked = rank_records(resolved_patients).where(F.col("survivor_rank") == 1)
    return ranked.select(
        *[F.col(c) for c in SURVIVOR_COLUMNS if c != "prenoms"],
        default_given_names(F.col("prenoms")).alias("prenoms"),
    ).select(*SURVIVOR_COLUMNS)


def select_survivors(resolved_patients: DataFrame) -> DataFrame:
    """One record per person from resolved cleaned patient rows.

    The surname filter runs after the choice: a person whose kept record has no birth surname
    is dropped even when another record has one, and fields are never merged across records.
    A blank surname (``""``) is kept.
    """
    return pick_survivors(resolved_patients).where(F.col("nom_naissance").isNotNull())
