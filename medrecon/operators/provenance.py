"""Which deliveries each part of a person's document came from."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from medrecon.operators.consolidate import Resolved
from medrecon.operators.identity import survivor_order


def document_provenance(resolved: Resolved, registry: DataFrame, deliveries: DataFrame) -> DataFrame:
    """``patient_id, part, delivery_id, site, file_name`` of every document with an id.

    Parts are the kept ``record`` (all deliveries that sent the same one), each ``address``, each
    ``opt_out`` that counts, and each ``merge`` of another identifier into the person's.  Site and
    file are null for unknown deliveries.
    """
    # Repeated rows go before the ranking, so that a person's ties are no more than their deliveries.
    fields = ["patient_id", "is_deprecated", "date_fin_validite", "ipp", "nom_naissance", "prenoms",
              "date_naissance", "sexe", "date_deces", "delivery_id"]
    records = resolved.patients.where("patient_id is not null").select(*fields).distinct()
    best = F.rank().over(Window.partitionBy("patient_id").orderBy(*survivor_order()))
    kept = records.withColumn("_rank", best).where("_rank = 1 and nom_naissance is not null")
    merges = registry.where("ipp != ipp_principal").withColumn("patient_id", F.col("ipp_principal"))
    children = {"address": resolved.addresses, "opt_out": resolved.opt_outs.where("opposition = 'O'"), "merge": merges}

    def part(name: str, rows: DataFrame) -> DataFrame:
        return rows.select("patient_id", F.lit(name).alias("part"), "delivery_id").distinct()

    sent = functools.reduce(DataFrame.unionByName, [part(name, rows) for name, rows in children.items()])
    people = kept.select("patient_id").distinct()
    parts = part("record", kept).unionByName(sent.join(people, "patient_id", "left_semi"))
    files = deliveries.select("delivery_id", "site", "file_name")
    return parts.join(files, "delivery_id", "left").select("patient_id", "part", "delivery_id", "site", "file_name")
