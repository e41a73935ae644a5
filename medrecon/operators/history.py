"""Every version of each person's document, with the period in which it was current.

A person's document depends on rows that only ever add something: a record that competes to be
the surviving one, an address, a research opt-out.  One thing is taken away again: an identifier
that the registry doesn't know yet stands for a person of its own, and its rows leave that person
when its first registry row arrives.  So each contribution is dated from the later of its row and
the registry row that assigns it, a person's time line is cut at the first registration of their own
identifier, and within either part the state at any time is a running minimum, union and or.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from medrecon.config import OPEN_ENDED_VALIDITY, ExportOptions
from medrecon.functions import default_given_names
from medrecon.operators.consolidate import Cleaned
from medrecon.operators.fhir import patient_resource, serialize
from medrecon.operators.rollup import ADDRESS_FIELDS, address_entries, ordered_addresses

_RECORD = ("nom_naissance", "prenoms", "date_naissance", "sexe", "date_deces")


def _nulls_last(c: Column) -> Column:
    return F.struct(c.isNull().alias("n"), c.alias("v"))


def record_key() -> Column:
    """A struct whose ascending order is the survivor order after the registry status.

    The validity end sorts latest first: ISO dates have a fixed width, so mapping each digit
    d to 9 - d reverses their text order.
    """
    validity = F.coalesce(F.col("date_fin_validite"), F.lit(OPEN_ENDED_VALIDITY))
    return F.struct(
        F.translate(validity, "0123456789", "9876543210").alias("validity"),
        _nulls_last(F.col("ipp")).alias("ipp"),
        _nulls_last(F.col("nom_naissance")).alias("nom"),
        _nulls_last(F.array_join(F.col("prenoms"), ",")).alias("given"),
        _nulls_last(F.col("date_naissance")).alias("birth"),
        _nulls_last(F.col("sexe")).alias("sex"),
        _nulls_last(F.col("date_deces")).alias("death"),
        F.struct(*[F.col(c) for c in _RECORD]).alias("record"),
    )


def _contributions(cleaned: Cleaned) -> DataFrame:
    """``ipp, since`` and one of ``key``, ``entry`` and ``yes``: what each identifier's rows add.

    Only the best record of each arrival and the first arrival of everything else are kept, so an
    identifier with very many rows sends few of them on.
    """
    first = F.min("received_at").alias("since")
    records = cleaned.patients.select("ipp", "received_at", record_key().alias("key"))
    records = records.groupBy("ipp", F.col("received_at").alias("since")).agg(F.min("key").alias("key"))
    placed = cleaned.addresses.where("ipp is not null")
    entries = address_entries(placed.withColumn("patient_id", F.struct("ipp", "received_at")))
    entries = (
        entries.select("patient_id.*", F.struct(*ADDRESS_FIELDS, "rank").alias("entry"))
        .groupBy("ipp", "entry")
        .agg(first)
    )
    refused = cleaned.opt_outs.where("ipp is not null and opposition = 'O'").groupBy("ipp").agg(first)
    return records.unionByName(entries, allowMissingColumns=True).unionByName(
        refused.withColumn("yes", F.lit(True)), allowMissingColumns=True
    )


def _assigned(rows: DataFrame, registry: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Contributions per person (``patient_id, since, until, status``, and what they add), and the
    first registration of every identifier."""
    known = registry.where("ipp is not null").groupBy(
        "ipp", F.coalesce("ipp_principal", "ipp").alias("target"), "is_deprecated"
    ).agg(F.min("received_at").alias("known"))
    first = known.groupBy("ipp").agg(F.min("known").alias("until"))
    what = ["key", "entry", "yes"]
    alone = rows.join(first, "ipp", "left").where("until is null or since < until")
    alone = alone.select(F.col("ipp").alias("patient_id"), "since", "until", F.lit(0).alias("status"), *what)
    joined = rows.join(known, "ipp").select(
        F.col("target").alias("patient_id"),
        F.greatest("since", "known").alias("since"),
        F.lit(None).cast("timestamp_ntz").alias("until"),
        F.when(F.col("is_deprecated"), 2).otherwise(1).alias("status"),
        *what,
    )
    return alone.unionByName(joined), first


def _events(rows: DataFrame, first: DataFrame) -> DataFrame:
    """``patient_id, part, at`` with all that comes in at that time.

    Part 1 begins when the person's own identifier is registered.  It takes over what was assigned
    before, apart from the rows of the identifier while it stood alone.
    """
    parts = rows.join(first.select(F.col("ipp").alias("patient_id"), F.col("until").alias("turn")), "patient_id", "left")
    # Rows of an identifier that is never registered have no end; neither has their time line.
    early = F.when(F.col("turn").isNull() | (F.col("since") < F.col("turn")), F.struct(F.lit(0).alias("part"), F.col("since").alias("at")))
    late = F.when(F.col("turn").isNotNull(), F.struct(F.lit(1).alias("part"), F.greatest("since", "turn").alias("at")))
    # What ended leaves an empty mark, so that the time at which it ends is looked at.
    stays = (F.col("until").isNull()) | (F.col("w.part") == 0)
    return (
        parts.withColumn("w", F.explode(F.array_compact(F.array(early, late))))
        .select(
            "patient_id",
            "w.*",
            F.when(stays & F.col("key").isNotNull(), F.struct("status", "key")).alias("best"),
            F.when(stays, F.col("entry")).alias("entry"),
            F.when(stays, F.col("yes")).alias("yes"),
        )
        .groupBy("patient_id", "part", "at")
        .agg(F.min("best").alias("best"), F.collect_set("entry").alias("entries"), F.bool_or("yes").alias("yes"))
    )


def _states(events: DataFrame) -> DataFrame:
    """The master-table row of every person after each event that may have changed it.

    ``nom_naissance`` is null while the person has no document.
    """
    order = Window.partitionBy("patient_id", "part").orderBy("at")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    running = events.withColumns(
        {
            "old": F.struct(F.min("best").over(before).alias("best"), F.bool_or("yes").over(before).alias("yes")),
            "new": F.struct(F.min("best").over(so_far).alias("best"), F.bool_or("yes").over(so_far).alias("yes")),
            "place": F.row_number().over(order),
        }
    )
    # Most records of a person with very many never win, so they go before addresses are gathered.
    telling = running.where((F.col("place") == 1) | (F.size("entries") > 0) | ~F.col("old").eqNullSafe(F.col("new")))
    entries = F.flatten(F.collect_list("entries").over(so_far))
    record = F.col("new.best.key.record")
    return telling.withColumn("entries", entries).select(
        "patient_id",
        "at",
        record["nom_naissance"].alias("nom_naissance"),
        default_given_names(record["prenoms"]).alias("prenoms"),
        record["date_naissance"].alias("date_naissance"),
        record["sexe"].alias("sexe"),
        record["date_deces"].alias("date_deces"),
        F.when(F.size("entries") > 0, ordered_addresses(F.col("entries"))).alias("address"),
        F.coalesce("new.yes", F.lit(False)).alias("hasOpposition"),
        record["date_deces"].isNull().alias("active"),
    )


def document_periods(cleaned: Cleaned, options: ExportOptions = ExportOptions()) -> DataFrame:
    """``patient_id, valid_from, valid_to, json``: each unbroken period of an unchanged document.

    At any time the rows valid then are the documents of all feed rows received by then: a
    document is valid from ``valid_from`` up to, but not at, ``valid_to``, which is null for a
    current one.  Rows received at the same time take effect together.  The person without a
    readable identifier (null) is one like any other.
    """
    rows, first = _assigned(_contributions(cleaned), cleaned.registry)
    states = _states(_events(rows, first))
    document = F.when(F.col("nom_naissance").isNotNull(), serialize(patient_resource(options)))
    texts = states.select("patient_id", "at", document.alias("json"))
    line = Window.partitionBy("patient_id").orderBy("at")
    changes = texts.withColumn("old", F.lag("json").over(line)).where(~F.col("json").eqNullSafe(F.col("old")))
    periods = changes.withColumn("valid_to", F.lead("at").over(line)).where("json is not null")
    return periods.select("patient_id", F.col("at").alias("valid_from"), "valid_to", "json")
