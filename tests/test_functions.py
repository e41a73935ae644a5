"""Column expressions on small invented rows, odd values included."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from medrecon.config import OPT_OUT_TOKENS, SEX_TOKENS
from medrecon.functions import (
    code_tokens,
    default_given_names,
    normalize_date,
    parse_given_names,
    parse_identifier,
    registry_status,
    upper_collapsed,
    upper_trimmed,
)


def _apply(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r["x"] for r in df.select("i", fn(F.col("v")).alias("x")).orderBy("i").collect()]


def test_identifiers(spark):
    values = ["123", " 123 ", "\t42\n", "+5", "-7", "0012", "12.7", "x1", "", None,
              "9223372036854775807", "9223372036854775808", "1 2", "１２", "12 "]
    assert _apply(spark, values, parse_identifier) == [
        123, 123, 42, 5, -7, 12, None, None, None, None,
        9223372036854775807, None, None, None, None,
    ]


def test_dates(spark):
    values = ["2020-01-05", "05/01/2020", "05-01-2020", "2020/01/05", "31/02/2020", "5/6/2001",
              " 2020-01-05", "2020-01-05 10:00", "20200105", "n/a", "", None, "29/02/2024",
              "29/02/2023", "00/00/0000", "05/01/20", "2020-13-01"]
    assert _apply(spark, values, normalize_date) == [
        "2020-01-05", "2020-01-05", "2020-01-05", "2020-01-05", None, None, None, None, None,
        None, None, None, "2024-02-29", None, None, None, None,
    ]


def test_text(spark):
    values = ["  de  la\tFONTAINE ", "léa", "élise", "a b ", "   ", "", None, "a\nb"]
    assert _apply(spark, values, upper_collapsed) == [
        "DE LA FONTAINE", "LÉA", "ÉLISE", "A B", "", "", None, "A B",
    ]
    assert _apply(spark, [" france  ", "Fr  ance", None], upper_trimmed) == [
        "FRANCE", "FR  ANCE", None,
    ]


def test_codes(spark):
    sexes = ["M", " h ", "Homme", "MALE", "1", "F", "  Femme ", "female", "2", "X", "", None,
             "Masculin", "\th"]
    assert _apply(spark, sexes, lambda c: code_tokens(c, SEX_TOKENS)) == [
        "H", "H", "H", "H", "H", "F", "F", "F", "F", None, None, None, None, None,
    ]
    opts = ["O", " oui ", "TRUE", "1", "Opposé", "OPPOSÉ", "oppose", "N", "non", "false", "0",
            "refus", "?", "", None]
    assert _apply(spark, opts, lambda c: code_tokens(c, OPT_OUT_TOKENS)) == [
        "O", "O", "O", "O", "O", "O", None, "N", "N", "N", "N", None, None, None, None,
    ]
    statuses = ["ACTIF", "  Actif ", "inactif", "DEPRECIE", "déprécié", "DÉPRÉCIÉ", "déprecié",
                "ACTIVE", "DEPRECATED", "", None]
    assert _apply(spark, statuses, registry_status) == [
        "ACTIF", "ACTIF", "ACTIF", "DEPRECIE", "DEPRECIE", "DEPRECIE", None, None, None, None,
        None,
    ]


def test_given_names(spark):
    values = ['["Noé"]', '[" léa ","LÉA"]', '["marc-ANTOINE","Zoé"]', '["ana maria"]', "[]",
              None, "Hugo", '["Inès","hugo","inès"]', '[""Jade""]', '["Nora, Nora"]',
              "denis,anaïs,denis"]
    assert _apply(spark, values, parse_given_names) == [
        ["Noé"], ["Léa"], ["Marc-Antoine", "Zoé"], ["Ana maria"], [""], None, ["Hugo"],
        ["Inès", "Hugo"], ["Jade"], ["Nora"], ["Denis", "Anaïs"],
    ]


def test_default_given_names(spark):
    df = spark.createDataFrame([(None,), ([],), ([""],), (["A"],)], "v array<string>")
    got = [r[0] for r in df.select(default_given_names(F.col("v"))).collect()]
    assert got == [["UNKNOWN"], ["UNKNOWN"], [""], ["A"]]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_cleaning_never_fails_under_either_ansi_mode(spark, ansi):
    old = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        assert _apply(spark, ["31/02/2020", "x", "12.7"], normalize_date) == [None, None, None]
        assert _apply(spark, ["31/02/2020", "x", "12.7"], parse_identifier) == [None, None, None]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", old)
