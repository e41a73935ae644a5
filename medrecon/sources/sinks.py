"""Writers for layer tables and document files."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_layer(df: DataFrame, path: str) -> None:
    """Replaces the Parquet table at ``path``; a rerun never appends.

    Spark's commit protocol only publishes the ``_SUCCESS`` marker once every task has
    committed, which is what staged jobs check to resume.
    """
    df.write.mode("overwrite").parquet(path)


def write_json_lines(df: DataFrame, path: str, column: str = "json") -> None:
    """Replaces ``path`` with one already-serialised document per line.

    Written as text rather than through the JSON writer, which would wrap and re-escape the
    document string.
    """
    df.select(column).write.mode("overwrite").text(path)
