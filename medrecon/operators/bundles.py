"""FHIR transaction bundles that carry document changes to a server."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from medrecon.sources.storage import stored

#: Requests in one bundle.
BUNDLE_SIZE = 500


def add_places(rows: DataFrame, key: str) -> DataFrame:
    """Adds ``place``, counted from 0 in ascending order of a unique key.

    Rows are dealt to ranges of the key and numbered within each, so no task holds all of them;
    only the sizes of the ranges are added up in one place.
    """
    ranges = stored(rows.repartitionByRange(key).withColumn("_range", F.spark_partition_id()), "ranges")
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.groupBy("_range").agg(F.count("*").alias("_n")).select(
        "_range", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start")
    )
    within = F.row_number().over(Window.partitionBy("_range").orderBy(key)) - 1
    placed = ranges.withColumn("_within", within).join(starts, "_range")
    return placed.select(*rows.columns, (F.col("_start") + F.col("_within")).alias("place"))


def update_bundles(changes: DataFrame, size: int = BUNDLE_SIZE) -> DataFrame:
    """``bundle_no, entries, json``: requests that apply document changes to a FHIR server.

    ``changes`` has ``patient_id, before, after``, one row per person.  A person with a document
    afterwards is put, one without is deleted; people without an id can't be addressed and are left
    out.  Requests go by ascending ``patient_id``, and only the last bundle may be short.
    """
    url = F.concat(F.lit("Patient/"), F.col("patient_id").cast("string"))
    request = lambda method: F.to_json(F.struct(F.struct(F.lit(method).alias("method"), url.alias("url")).alias("request")))
    put = F.concat(F.lit('{"resource":'), "after", F.lit(","), F.substring(request("PUT"), 2, 1 << 20))
    entry = F.when(F.col("after").isNull(), request("DELETE")).otherwise(put)
    entries = changes.where("patient_id is not null").select("patient_id", entry.alias("entry"))
    ordered = F.array_join(F.sort_array(F.collect_list(F.struct("patient_id", "entry")))["entry"], ",")
    return (
        add_places(entries, "patient_id")
        .groupBy((F.floor(F.col("place") / size) + 1).alias("bundle_no"))
        .agg(
            F.count("*").alias("entries"),
            F.concat(F.lit('{"resourceType":"Bundle","type":"transaction","entry":['), ordered, F.lit("]}")).alias("json"),
        )
    )
