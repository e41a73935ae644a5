"""Identifier parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A signed decimal integer surrounded by optional ASCII white space.
_INTEGER_TEXT = r"^[ \t\n\r\f\x0B]*[+-]?[0-9]+[ \t\n\r\f\x0B]*$"


def parse_identifier(c: Column) -> Column:
    """Raw identifier text to a 64-bit integer; malformed or out-of-range values give null.

    Only ASCII white space around the digits is tolerated, so ``12.7``, ``x1`` and values with
    no-break spaces are null; leading zeros vanish.  ``try_cast`` keeps the job alive under
    ANSI mode and turns 64-bit overflow into null.
    """
    return F.when(c.rlike(_INTEGER_TEXT), F.trim(c, F.lit(" \t\n\r\f\x0B")).try_cast("long"))


def is_bad_identifier(c: Column) -> Column:
    """True when the raw identifier cleans to null (missing or malformed)."""
    return parse_identifier(c).isNull()
