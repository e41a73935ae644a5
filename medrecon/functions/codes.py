"""Coded-value standardisation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from medrecon.config import ACTIVE, ACTIVE_STATUS_FRAGMENT, RETIRED, RETIRED_STATUS_TOKENS


def token_key(c: Column) -> Column:
    """Comparison key of a raw token: outer spaces removed, lower case."""
    return F.lower(F.trim(c))


def code_tokens(c: Column, vocabulary: Mapping[str, Sequence[str]]) -> Column:
    """Maps a raw token to its code through ``vocabulary`` (code -> accepted tokens).

    Tokens are compared after trimming spaces and lower-casing; unknown tokens give null.
    """
    key = token_key(c)
    out = None
    for code, tokens in vocabulary.items():
        cond = key.isin(*tokens)
        out = F.when(cond, F.lit(code)) if out is None else out.when(cond, F.lit(code))
    return out


def registry_status(
    c: Column,
    retired_tokens: Sequence[str] = RETIRED_STATUS_TOKENS,
    active_fragment: str = ACTIVE_STATUS_FRAGMENT,
) -> Column:
    """Registry status: exact retired tokens give ``DEPRECIE``, else any token containing the
    active fragment gives ``ACTIF`` (so ``inactif`` is active), else null."""
    key = token_key(c)
    return F.when(key.isin(*retired_tokens), F.lit(RETIRED)).when(
        key.contains(active_fragment), F.lit(ACTIVE)
    )
