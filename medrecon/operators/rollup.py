"""Per-person roll-ups of child rows: addresses and research opt-outs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medrecon.config import ADDRESS_TYPE_RANKS, OLD_ADDRESS_TYPE, OTHER_ADDRESS_RANK
from medrecon.functions import upper_collapsed

ADDRESS_FIELDS = ("line", "postalCode", "city", "country", "use")


def address_rank(type_col: Column) -> Column:
    """Preference rank of a raw address type, matched exactly (so ``Ancienne`` ranks 3)."""
    out = None
    for value, rank in ADDRESS_TYPE_RANKS.items():
        cond = type_col == value
        out = F.when(cond, F.lit(rank)) if out is None else out.when(cond, F.lit(rank))
    return out.otherwise(F.lit(OTHER_ADDRESS_RANK))


def address_use(type_col: Column) -> Column:
    """FHIR address use: ``old`` exactly for the former-address type, else ``home``."""
    return F.when(type_col.eqNullSafe(OLD_ADDRESS_TYPE), F.lit("old")).otherwise(F.lit("home"))


def address_entries(resolved_addresses: DataFrame) -> DataFrame:
    """One FHIR address entry per resolved cleaned address row, with its rank."""
    known = "use" in resolved_addresses.columns
    return resolved_addresses.select(
        "patient_id",
        address_rank(F.col("type_adresse")).alias("rank"),
        upper_collapsed(F.col("ligne_adresse")).alias("line"),
        F.col("code_postal").alias("postalCode"),
        F.col("ville").alias("city"),
        F.col("pays").alias("country"),
        F.col("use") if known else address_use(F.col("type_adresse")).alias("use"),
    )


def first_of_runs(entries: Column, fields: Sequence[str]) -> Column:
    """An array of structs sorted, with only the first of the entries that agree in ``fields``.

    ``fields`` must be the leading ones of the struct, so that such entries are neighbours; the
    cost is that of the sort, where ``array_distinct`` compares every pair of structs.
    """

    def key(e):
        return F.struct(*[e[f].alias(f) for f in fields])

    # The one-element array names the sorted entries, so that they are sorted once.
    return F.flatten(
        F.transform(
            F.array(F.sort_array(entries)),
            lambda s: F.filter(s, lambda e, i: (i == 0) | ~key(e).eqNullSafe(key(F.get(s, i - 1)))),
        )
    )


def ordered_addresses(entries: Column) -> Column:
    """Address entries by rank, then by their fields (nulls first); of entries equal in all five
    fields only the best-ranked one stays.  Takes structs of the five fields, then ``rank``."""
    by_rank = F.transform(
        first_of_runs(entries, ADDRESS_FIELDS),
        lambda e: F.struct(e["rank"].alias("rank"), *[e[f].alias(f) for f in ADDRESS_FIELDS]),
    )
    return F.transform(
        F.sort_array(by_rank), lambda e: F.struct(*[e[f].alias(f) for f in ADDRESS_FIELDS])
    )


def roll_up_addresses(resolved_addresses: DataFrame) -> DataFrame:
    """Each person's ordered, duplicate-free list of address entries.

    One aggregation per person gathers the set of distinct (rank, entry) pairs; its partial
    phase builds the set map-side, so a placeholder id holding a large share of all rows only
    ships its few distinct addresses through the single shuffle.  :func:`ordered_addresses`
    then orders the set and drops places repeated under a worse rank.  Null ids form one group.
    """
    entries = address_entries(resolved_addresses)
    gathered = entries.groupBy("patient_id").agg(
        F.collect_set(F.struct(*ADDRESS_FIELDS, "rank")).alias("entries")
    )
    return gathered.select("patient_id", ordered_addresses(F.col("entries")).alias("address"))


def roll_up_opt_outs(resolved_opt_outs: DataFrame) -> DataFrame:
    """``hasOpposition`` per person: true when any decision under any of the person's ids is
    ``O``; never null.  Order does not matter, so a later ``N`` never undoes an ``O``."""
    return resolved_opt_outs.groupBy("patient_id").agg(
        F.bool_or(F.col("opposition").eqNullSafe("O")).alias("hasOpposition")
    )
