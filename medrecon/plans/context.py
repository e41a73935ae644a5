"""Lazily built layers of one job run, so a job that needs several of them shares plans."""

from __future__ import annotations

import functools
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medrecon.operators import identity as I
from medrecon.operators.consolidate import Cleaned, Resolved, consolidate, resolve_all
from medrecon.operators.fhir import patient_documents
from medrecon.operators.identity import build_crosswalk
from medrecon.sources.tables import FEED_TABLE_NAMES, read_table


class Layers:
    """Raw, cleaned, resolved and consolidated views of the feed tables under ``root``.

    Nothing is computed until an action runs; properties only build (and share) plans.
    ``crosswalk`` may be replaced to consolidate with another identity mapping.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        crosswalk: DataFrame | None = None,
        received_before: str | None = None,
    ):
        self.spark = spark
        self.root = root
        self._crosswalk = crosswalk
        self.received_before = received_before

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def raw(self) -> dict[str, DataFrame]:
        """The four feed tables, restricted to rows received before the cutoff if one is set
        (the filter reaches the Parquet scan as a pushed predicate)."""
        tables = {name: self.table(name) for name in FEED_TABLE_NAMES}
        if self.received_before is not None:
            cutoff = F.lit(self.received_before).cast("timestamp_ntz")
            tables = {n: t.where(F.col("received_at") < cutoff) for n, t in tables.items()}
        return tables

    @cached_property
    def deliveries(self) -> DataFrame:
        return self.table("deliveries")

    @cached_property
    def cleaned(self) -> Cleaned:
        from medrecon.operators import clean as C

        return Cleaned(
            patients=C.clean_patients(self.raw["patient_feed"]),
            addresses=C.clean_addresses(self.raw["address_feed"]),
            registry=C.clean_registry(self.raw["ipp_registry"]),
            opt_outs=C.clean_opt_outs(self.raw["optout_feed"]),
        )

    @cached_property
    def crosswalk(self) -> DataFrame:
        if self._crosswalk is not None:
            return self._crosswalk
        return build_crosswalk(self.cleaned.registry)

    @cached_property
    def resolved(self) -> Resolved:
        return resolve_all(self.cleaned, self.crosswalk)

    @cached_property
    def consolidated(self) -> DataFrame:
        return consolidate(self.resolved)

    @cached_property
    def documents(self) -> DataFrame:
        return patient_documents(self.consolidated)

    @cached_property
    def survivor_candidates(self) -> DataFrame:
        """Each person's kept record before the surname filter."""
        return I.pick_survivors(self.resolved.patients)

    def person_rows(self) -> DataFrame:
        """``delivery_id, patient_id`` of every row of the four feeds, per person it resolves to.
        Registry rows resolve by their own id."""
        registry = I.resolve_identifiers(self.cleaned.registry, self.crosswalk)
        feeds = (self.resolved.patients, self.resolved.addresses, self.resolved.opt_outs, registry)
        return functools.reduce(
            DataFrame.unionByName, [f.select("delivery_id", "patient_id") for f in feeds]
        )

    def tagged_rows(self) -> DataFrame:
        """``site, feed, patient_id, rows``: what the four feed tables hold per delivery site
        and feed: its number of rows (with a null person), and each resolved person (with no
        rows, since a row may resolve to several people).

        Rows and people are reduced per delivery before meeting the deliveries table, which
        gives site and feed.
        """
        d = self.deliveries.select("delivery_id", "site", "feed")
        people = self.person_rows().distinct().withColumn("rows", F.lit(0).cast("long"))
        received = functools.reduce(
            DataFrame.unionByName, [t.select("delivery_id") for t in self.raw.values()]
        )
        counted = received.groupBy("delivery_id").agg(
            F.lit(None).cast("long").alias("patient_id"), F.count(F.lit(1)).alias("rows")
        ).unionByName(people)
        return counted.join(d, "delivery_id", "left").select("site", "feed", "patient_id", "rows")

