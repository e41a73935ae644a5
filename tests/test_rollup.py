"""Address lists: order, repeats and people with very many addresses."""

from __future__ import annotations

from pyspark.sql import functions as F

from medrecon.operators.rollup import roll_up_addresses

COLUMNS = "patient_id long, type_adresse string, ligne_adresse string, code_postal string, ville string, pays string"


def test_order_and_repeats(spark):
    # Made-up addresses: one place under two types, one without any field, one repeated.
    rows = [
        (1, "domicile", "2 RUE B", "1", "X", None),
        (1, "actuelle", "2 rue b", "1", "X", None),
        (1, "actuelle", "2 rue b", "1", "X", None),
        (1, "ancienne", "1 RUE A", "1", "X", None),
        (1, "actuelle", None, None, None, None),
        (None, "actuelle", "9 RUE Z", "1", "X", None),
    ]
    got = {
        r["patient_id"]: [(a["line"], a["use"]) for a in r["address"]]
        for r in roll_up_addresses(spark.createDataFrame(rows, COLUMNS)).collect()
    }
    assert got == {
        1: [(None, "home"), ("2 RUE B", "home"), ("1 RUE A", "old")],
        None: [("9 RUE Z", "home")],
    }


def test_many_addresses_of_one_person(spark):
    """Comparing every pair of 100,000 entries would take many minutes."""
    rows = spark.range(100_000).select(
        F.lit(1).cast("long").alias("patient_id"),
        F.lit("actuelle").alias("type_adresse"),
        F.concat_ws(" ", "id", F.lit("RUE A")).alias("ligne_adresse"),
        F.lit("75001").alias("code_postal"),
        F.lit("PARIS").alias("ville"),
        F.lit("FRANCE").alias("pays"),
    )
    assert roll_up_addresses(rows).select(F.size("address")).first()[0] == 100_000
