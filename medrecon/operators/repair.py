"""Proposals for malformed identifiers: the known one that was probably meant."""

from __future__ import annotations

import functools
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medrecon.functions import parse_identifier
from medrecon.operators.quality import bad_id_reason

#: Digits of the largest 64-bit number.
MOST_DIGITS = 19


def one_edit_away(digits: Column) -> Column:
    """All strings that inserting, deleting or replacing one digit makes of a string of digits."""
    size = F.length(digits)
    before = lambda i: F.substring(digits, F.lit(1), i)
    after = lambda i: F.substring(digits, i + 1, size)
    each = F.array(*[F.lit(str(d)) for d in range(10)])
    inserted = F.transform(F.sequence(F.lit(0), size), lambda i: F.transform(each, lambda d: F.concat(before(i), d, after(i))))
    places = F.when(size > 0, F.sequence(F.lit(0), size - 1)).otherwise(F.array().cast("array<int>"))
    replaced = F.transform(places, lambda i: F.transform(each, lambda d: F.concat(before(i), d, after(i + 1))))
    deleted = F.transform(places, lambda i: F.concat(before(i), after(i + 1)))
    return F.array_distinct(F.concat(F.flatten(inserted), F.flatten(replaced), deleted))


def repair_identifiers(raw: Mapping[str, DataFrame]) -> DataFrame:
    """``raw_ipp, proposed_ipp, rows`` for every distinct malformed identifier of the feeds.

    Of a malformed value only its digits count, without a ``.0`` at the end.  The proposal is the
    known identifier they spell or, if there is none, the only one that is a digit inserted,
    deleted or replaced away; it is null if several are, or none.  Known are all readable identifiers
    of the same feeds from 0 up.  Only malformed values are spelled out in all ways, and they
    meet the known ones in a join on equality.
    """
    ids = functools.reduce(DataFrame.unionByName, [t.select("ipp") for t in raw.values()])
    counted = ids.groupBy(F.col("ipp").alias("raw_ipp")).agg(F.count("*").alias("rows"))
    number = parse_identifier(F.col("raw_ipp"))
    known = counted.where(number >= 0).select(number.alias("known")).distinct()
    known = known.withColumn("spelling", F.col("known").cast("string"))

    broken = counted.where(bad_id_reason(F.col("raw_ipp")) == "malformed")
    digits = F.regexp_replace(F.regexp_replace("raw_ipp", r"\.0$", ""), "[^0-9]", "")
    broken = broken.withColumn("digits", digits)
    # A longer value has no known identifier near it.
    near = F.when(F.length("digits").between(1, MOST_DIGITS + 1), one_edit_away(F.col("digits")))
    exact = broken.select("raw_ipp", F.col("digits").alias("spelling"), F.lit(0).alias("edits"))
    tried = exact.unionByName(broken.select("raw_ipp", F.explode(near).alias("spelling"), F.lit(1).alias("edits")))
    found = tried.join(known, "spelling").groupBy("raw_ipp").agg(
        F.min(F.when(F.col("edits") == 0, F.col("known"))).alias("same"),
        F.min("known").alias("least"),
        F.max("known").alias("most"),
    )
    proposed = F.coalesce("same", F.when(F.col("least") == F.col("most"), F.col("least")))
    return broken.join(found, "raw_ipp", "left").select("raw_ipp", proposed.alias("proposed_ipp"), "rows")
