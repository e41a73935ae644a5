"""Codes from a vocabulary table (``vocabulary, raw_value, code``) instead of the built-in lists."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medrecon.config import ACTIVE, ACTIVE_STATUS_FRAGMENT
from medrecon.functions.codes import token_key
from medrecon.operators import clean as C
from medrecon.operators.consolidate import Cleaned


def extend_vocabulary(code_map: DataFrame, added: DataFrame) -> DataFrame:
    """The vocabulary table with further rows, which replace its rows for the same raw value."""
    kept = code_map.join(added, ["vocabulary", "raw_value"], "left_anti")
    return kept.select(*added.columns).unionByName(added)


def _with_code(rows: DataFrame, vocabulary: str, code_map: DataFrame, key: Column) -> DataFrame:
    """Adds the ``_code`` that a vocabulary gives to ``key`` (null if none); every row stays once."""
    codes = (
        code_map.where(F.col("vocabulary") == vocabulary)
        .groupBy(F.col("raw_value").alias("_token"))
        .agg(F.min("code").alias("_code"))
    )
    return rows.join(codes, key == F.col("_token"), "left")


def clean_with_vocabulary(raw: Mapping[str, DataFrame], code_map: DataFrame) -> Cleaned:
    """The four feeds cleaned with the codes of a vocabulary table.

    Values are looked up trimmed and in lower case, address types as delivered; the code of an
    address type is the address's use.  Values without a row have no code, except that a status
    containing the active fragment is active and an address is a home.
    """
    coded = lambda table, column: _with_code(raw[table], column, code_map, token_key(F.col(column)))
    code, status = F.col("_code"), token_key(F.col("statut"))
    addresses = _with_code(raw["address_feed"], "type_adresse", code_map, F.col("type_adresse"))
    active = F.when(status.contains(ACTIVE_STATUS_FRAGMENT), F.lit(ACTIVE))
    return Cleaned(
        patients=C.clean_patients(coded("patient_feed", "sexe"), sex=code),
        addresses=C.clean_addresses(addresses, use=F.coalesce(code, F.lit("home"))),
        registry=C.clean_registry(coded("ipp_registry", "statut"), status=F.coalesce(code, active)),
        opt_outs=C.clean_opt_outs(coded("optout_feed", "opposition"), decision=code),
    )
