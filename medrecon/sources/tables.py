"""Readers for the feed tables and for delivered CSV files."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

FEED_TABLE_NAMES = ("patient_feed", "address_feed", "ipp_registry", "optout_feed")

_UNNAMED = re.compile(r"^_c\d+$")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Reads the Parquet table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def drop_unnamed_columns(df: DataFrame) -> DataFrame:
    """Drops the ``_c<N>`` columns Spark's CSV reader makes for blank header cells.

    Only that exact pattern is dropped, so a real column such as ``_code`` or ``_commentaire``
    survives.
    """
    return df.drop(*[c for c in df.columns if _UNNAMED.match(c)])

