"""Date standardisation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from medrecon.config import DATE_FORMATS


def _layout_regex(fmt: str) -> str:
    """Anchored regex accepting exactly the digit widths of a date layout."""
    body = fmt.replace("yyyy", r"\d{4}").replace("MM", r"\d{2}").replace("dd", r"\d{2}")
    return "^" + body + "$"


def normalize_date(c: Column, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """Raw date text to an ISO ``yyyy-MM-dd`` string, or null.

    The untrimmed value must match one layout exactly (four-digit year, two-digit month and
    day) and be a real calendar date; the first matching layout wins.  The regex guard keeps
    near-misses such as ``5/6/2001`` away from the parser, and ``try_to_date`` returns null
    for impossible dates such as ``31/02/2020`` instead of failing the job.
    """
    parsed = [F.when(c.rlike(_layout_regex(f)), F.try_to_date(c, f)) for f in formats]
    return F.date_format(F.coalesce(*parsed), "yyyy-MM-dd")
