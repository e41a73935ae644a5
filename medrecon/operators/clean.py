"""Cleaning of the four feeds: one projection per table, every row kept.

Each function standardises the feed's columns in a single ``select`` so that Catalyst fuses
the work into one whole-stage-generated projection next to the Parquet scan; there is no
shuffle.  Columns the function does not know are dropped, delivery columns are kept when
present.  Codes come from the built-in vocabularies unless the caller gives a column of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medrecon.config import OPT_OUT_TOKENS, RETIRED, SEX_TOKENS
from medrecon.functions import (
    code_tokens,
    normalize_date,
    parse_given_names,
    parse_identifier,
    registry_status,
    upper_collapsed,
    upper_trimmed,
)

DELIVERY_COLUMNS = ("delivery_id", "received_at")


def _delivery(df: DataFrame) -> list[Column]:
    return [F.col(c) for c in DELIVERY_COLUMNS if c in df.columns]


def clean_patients(df: DataFrame, sex: Column | None = None) -> DataFrame:
    """Patient records: numeric id, upper-case collapsed surnames, coded sex, ISO dates and a
    parsed given-name list.  The unnamed trailing field is dropped."""
    return df.select(
        parse_identifier(F.col("ipp")).alias("ipp"),
        upper_collapsed(F.col("nom_naissance")).alias("nom_naissance"),
        upper_collapsed(F.col("nom_usuel")).alias("nom_usuel"),
        parse_given_names(F.col("prenoms")).alias("prenoms"),
        normalize_date(F.col("date_naissance")).alias("date_naissance"),
        (code_tokens(F.col("sexe"), SEX_TOKENS) if sex is None else sex).alias("sexe"),
        normalize_date(F.col("date_deces")).alias("date_deces"),
        normalize_date(F.col("date_fin_validite")).alias("date_fin_validite"),
        *_delivery(df),
    )


def clean_addresses(df: DataFrame, use: Column | None = None) -> DataFrame:
    """Address records: numeric id, upper-case city and country, ISO dates.  Street line,
    postcode and type stay as delivered; they are standardised when addresses roll up.
    A ``use`` given here becomes a column, which the roll-up takes instead of the type's."""
    return df.select(
        parse_identifier(F.col("ipp")).alias("ipp"),
        F.col("ligne_adresse"),
        F.col("code_postal"),
        upper_collapsed(F.col("ville")).alias("ville"),
        upper_trimmed(F.col("pays")).alias("pays"),
        F.col("type_adresse"),
        normalize_date(F.col("date_debut")).alias("date_debut"),
        normalize_date(F.col("date_fin")).alias("date_fin"),
        *([] if use is None else [use.alias("use")]),
        *_delivery(df),
    )


def clean_registry(df: DataFrame, status: Column | None = None) -> DataFrame:
    """Identifier registry: numeric ids, coded status, ``is_deprecated`` (never null) and an
    ISO change date."""
    status = registry_status(F.col("statut")) if status is None else status
    return df.select(
        parse_identifier(F.col("ipp")).alias("ipp"),
        status.alias("statut"),
        parse_identifier(F.col("ipp_principal")).alias("ipp_principal"),
        normalize_date(F.col("date_modification")).alias("date_modification"),
        status.eqNullSafe(F.lit(RETIRED)).alias("is_deprecated"),
        *_delivery(df),
    )


def clean_opt_outs(df: DataFrame, decision: Column | None = None) -> DataFrame:
    """Research opt-out decisions: numeric id, decision ``O``/``N``/null, ISO collection
    date.  Unknown tokens (``oppose`` without its accent included) are null."""
    return df.select(
        parse_identifier(F.col("ipp")).alias("ipp"),
        (code_tokens(F.col("opposition"), OPT_OUT_TOKENS) if decision is None else decision).alias("opposition"),
        normalize_date(F.col("date_recueil")).alias("date_recueil"),
        *_delivery(df),
    )
