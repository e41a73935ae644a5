"""Given-name list parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from medrecon.config import UNKNOWN_GIVEN_NAME


def _capitalise(part: Column) -> Column:
    lowered = F.lower(part)
    return F.concat(F.upper(F.substring(lowered, 1, 1)), F.substring(lowered, 2, 1 << 30))


def parse_given_names(c: Column) -> Column:
    """List-like given-name text to an array of capitalised names.

    Brackets and double quotes are deleted, the text is split on commas (so a comma inside a
    quoted name splits it), each name is trimmed of spaces and each hyphen-separated part gets
    an upper-case first character and lower-case rest; later duplicates are dropped.  Null
    stays null and ``[]`` gives ``[""]``.  Everything runs as JVM higher-order functions.
    """
    stripped = F.regexp_replace(c, r'[\[\]"]', "")
    names = F.transform(
        F.split(stripped, ","),
        lambda name: F.concat_ws("-", F.transform(F.split(F.trim(name), "-"), _capitalise)),
    )
    return F.array_distinct(names)


def default_given_names(c: Column, placeholder: str = UNKNOWN_GIVEN_NAME) -> Column:
    """A null or empty given-name array becomes ``[placeholder]``."""
    return F.when(c.isNull() | (F.size(c) == 0), F.array(F.lit(placeholder))).otherwise(c)
