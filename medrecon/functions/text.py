"""Free-text standardisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs of space, tab, line feed, vertical tab, form feed or carriage return.
WHITESPACE_RUN = r"[ \t\n\x0B\f\r]+"


def collapse_whitespace(c: Column) -> Column:
    """Turns every run of white space (space, tab, line break) into one space and trims.

    No-break spaces are not white space here and stay.  Blank input gives ``""``, not null.
    """
    return F.trim(F.regexp_replace(c, WHITESPACE_RUN, " "))


def upper_collapsed(c: Column) -> Column:
    """Collapsed white space, then upper case; accents, precomposed or not, are kept."""
    return F.upper(collapse_whitespace(c))


def upper_trimmed(c: Column) -> Column:
    """Outer spaces removed, then upper case; inner spacing is kept."""
    return F.upper(F.trim(c))
