"""Master-table consolidation from cleaned feeds."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medrecon.operators.identity import build_crosswalk, resolve_identifiers, select_survivors
from medrecon.operators.rollup import roll_up_addresses, roll_up_opt_outs

CONSOLIDATED_COLUMNS = (
    "patient_id", "nom_naissance", "prenoms", "date_naissance", "sexe", "date_deces",
    "address", "hasOpposition", "active",
)


@dataclass(frozen=True)
class Cleaned:
    """The four cleaned feeds."""

    patients: DataFrame
    addresses: DataFrame
    registry: DataFrame
    opt_outs: DataFrame


@dataclass(frozen=True)
class Resolved:
    """Cleaned patient, address and opt-out rows with their owning ``patient_id``."""

    patients: DataFrame
    addresses: DataFrame
    opt_outs: DataFrame


def resolve_all(
    cleaned: Cleaned,
    crosswalk: DataFrame | None = None,
    hot_ids: Sequence[int] | None = None,
) -> Resolved:
    """Resolves the three child feeds through one crosswalk (one hop by default).

    ``hot_ids`` replaces the configured list of identifiers whose rows are spread in the
    joins, for example with :func:`~medrecon.operators.identity.frequent_ids` of a feed.
    """
    cw = build_crosswalk(cleaned.registry) if crosswalk is None else crosswalk
    extra = {} if hot_ids is None else {"hot_ids": tuple(hot_ids)}
    return Resolved(
        patients=resolve_identifiers(cleaned.patients, cw, **extra),
        addresses=resolve_identifiers(cleaned.addresses, cw, **extra),
        opt_outs=resolve_identifiers(cleaned.opt_outs, cw, **extra),
    )


def attach_children(survivors: DataFrame, addresses: DataFrame, opt_outs: DataFrame) -> DataFrame:
    """Joins the roll-ups to the surviving records.

    No address stays null, no opt-out row means false, and child rows of people without a
    surviving record are discarded.  All three inputs are already hash-partitioned on
    ``patient_id`` by their own aggregations, so these joins add no shuffle of the big sides.
    """
    # Without the hint, Spark may still gather a side that seems small and send it to every task.
    out = survivors.join(addresses.hint("merge"), "patient_id", "left")
    out = out.join(opt_outs.hint("merge"), "patient_id", "left")
    return out.select(
        *[F.col(c) for c in CONSOLIDATED_COLUMNS[:7]],
        F.coalesce(F.col("hasOpposition"), F.lit(False)).alias("hasOpposition"),
        F.col("date_deces").isNull().alias("active"),
    )


def consolidate(resolved: Resolved) -> DataFrame:
    """One row per person: survivor columns, ordered addresses, opt-out and active flags.

    Opted-out people are flagged, not removed; consumers that must exclude them filter on
    ``hasOpposition``.
    """
    return attach_children(
        select_survivors(resolved.patients),
        roll_up_addresses(resolved.addresses),
        roll_up_opt_outs(resolved.opt_outs),
    )
