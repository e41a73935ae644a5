"""Deliveries whose codes or date layouts differ from the rest of their feed."""

from __future__ import annotations

import functools
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medrecon.functions.codes import token_key

CODED_COLUMNS = ("sexe", "statut", "opposition", "type_adresse")


def _histograms(table: str, rows: DataFrame) -> DataFrame:
    """``table_name, delivery_id, column_name, value, n``: codes without case and outer spaces, dates
    with every digit as 9, so that only their layout counts."""
    columns = [c for c in rows.columns if c in CODED_COLUMNS or c.startswith("date_")]
    shape = lambda c: token_key(F.col(c)) if c in CODED_COLUMNS else F.regexp_replace(c, "[0-9]", "9")
    values = F.array(*[F.struct(F.lit(c).alias("column_name"), shape(c).alias("value")) for c in columns])
    return (
        rows.select(F.lit(table).alias("table_name"), "delivery_id", F.explode(values).alias("v"))
        .groupBy("table_name", "delivery_id", "v.column_name", "v.value")
        .agg(F.count("*").alias("n"))
    )


def delivery_drift(raw: Mapping[str, DataFrame]) -> DataFrame:
    """``delivery_id, column_name, rows, distance, drifted`` for every coded or date column of
    every delivery.

    ``distance`` is half the sum of the differences between each value's share of the delivery
    and its share of the table's other rows: 0 for equal shares, 1 without a common value, null
    without other rows.  ``drifted`` allows for chance in small deliveries.  The feeds are reduced
    to one histogram per delivery first; everything else is computed from those.
    """
    counts = functools.reduce(DataFrame.unionByName, [_histograms(t, df) for t, df in raw.items()])
    column = ["table_name", "column_name"]
    in_table = counts.groupBy(*column, "value").agg(F.sum("n").alias("n_all")).withColumn("value", F.struct("value"))
    size = counts.groupBy(*column, "delivery_id").agg(F.sum("n").alias("rows"))
    total = counts.groupBy(*column).agg(F.sum("n").alias("total"))
    both = (
        counts.withColumn("value", F.struct("value"))
        .join(in_table, [*column, "value"])
        .join(size, [*column, "delivery_id"])
        .join(total, column)
    )
    others = F.col("total") - F.col("rows")
    elsewhere = F.col("n_all") - F.col("n")
    # Values that the delivery lacks differ by their whole share of the other rows.
    apart = F.sum(F.abs(F.col("n") / F.col("rows") - elsewhere / others)) + 1 - F.sum(elsewhere) / F.max(others)
    found = both.where(others > 0).groupBy(*column, "delivery_id").agg((apart / 2).alias("distance"))
    limit = 0.1 + 2 / F.sqrt("rows")
    return size.join(found, [*column, "delivery_id"], "left").select(
        "delivery_id", "column_name", "rows", "distance", F.coalesce(F.col("distance") > limit, F.lit(False)).alias("drifted")
    )
