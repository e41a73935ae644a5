"""Document fingerprints: the smallest hashes of a text's shingles.

The ``k`` smallest distinct hashes of a set are a random sample of it, the same one wherever a
shingle occurs.  So two fingerprints tell how much their sets overlap, one tells how many distinct
shingles there are, and those of the parts of a text or corpus merge into that of the whole.
All functions here are built from Spark's own expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Hashes in a fingerprint, and words in a shingle.
K, SIZE = 128, 5


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often it occurs there."""
    return F.transform(F.array(value), body)[0]


def _smallest(hashes: Column, k: int) -> Column:
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, k)


def fingerprint(text: Column, k: int = K, size: int = SIZE) -> Column:
    """The ``k`` smallest hashes of a text's runs of ``size`` words, ascending.

    Words are lower-cased and split at white space.  A text with fewer words has one shingle, the
    whole sequence; null and texts without words have none.
    """
    space = " \t\n\x0b\f\r"
    bare = F.btrim(F.lower(F.coalesce(text, F.lit(""))), F.lit(space))

    def shingles(words: Column) -> Column:
        run = lambda i: F.xxhash64(*[F.get(words, i + n) for n in range(size)])
        return F.transform(F.sequence(F.lit(0), F.greatest(F.size(words) - size, F.lit(0))), run)

    hashes = _let(F.split(bare, f"[{space}]+"), shingles)
    return F.when(bare == "", F.array().cast("array<long>")).otherwise(_smallest(hashes, k))


def merge(a: Column, b: Column, k: int = K) -> Column:
    """The fingerprint of two sets together."""
    return _smallest(F.concat(a, b), k)


def merge_groups(parts: DataFrame, key: str, column: str = "fingerprint", k: int = K) -> DataFrame:
    """``key`` and the fingerprint of all rows that share it, null keys being equal.

    Each task first drops what can't be among a key's smallest hashes, so a key that holds
    most rows sends little, and no list grows beyond ``k``.
    """
    hashes = parts.select(key, F.explode(column).alias("hash")).distinct()
    place = F.row_number().over(Window.partitionBy(key).orderBy("hash"))
    kept = hashes.withColumn("place", place).where(F.col("place") <= k)
    return kept.groupBy(key).agg(F.sort_array(F.collect_list("hash")).alias(column))


def resemblance(a: Column, b: Column, k: int = K) -> Column:
    """Estimated share of all shingles of two sets that both hold; 1 for two empty sets."""
    both = F.array_intersect(a, b)
    found = _let(merge(a, b, k), lambda u: F.size(F.array_intersect(u, both)) / F.greatest(F.size(u), F.lit(1)))
    return F.when(a == b, 1.0).otherwise(found)


def distinct_shingles(a: Column, k: int = K) -> Column:
    """Estimated number of distinct shingles; exact while there are fewer than ``k``."""
    share = (F.element_at(a, -1).cast("double") + 2.0**63) / 2.0**64
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise((k - 1) / share)


def containment(a: Column, b: Column, k: int = K) -> Column:
    """Estimated share of the shingles of ``a`` that ``b`` holds; 1 if ``a`` has none."""
    alike = resemblance(a, b, k)
    shared = alike / (alike + 1) * (distinct_shingles(a, k) + distinct_shingles(b, k))
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), shared / distinct_shingles(a, k)))


def as_text(a: Column) -> Column:
    """A fingerprint as one string, 16 hexadecimal digits for each hash."""
    return F.lower(F.array_join(F.transform(a, lambda h: F.lpad(F.hex(h), 16, "0")), ""))


def revision_report(revisions: DataFrame, k: int = K) -> DataFrame:
    """How alike each text is to its revision and to another text.

    ``revisions`` has ``doc_id``, ``text``, its ``fingerprint``, the ``edited`` text and the
    ``next_fingerprint`` of another text.  Returns one row for each.
    """
    own, new = F.col("own"), F.col("new")
    known = revisions.withColumnRenamed("fingerprint", "own").withColumn("new", fingerprint(F.col("edited"), k))
    return known.select(
        "doc_id",
        F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("n_chars"),
        F.sha2(F.coalesce("edited", F.lit("")), 256).alias("edited_sha256"),
        as_text(own).alias("fingerprint"),
        as_text(new).alias("edited_fingerprint"),
        resemblance(own, new, k).alias("near_edited"),
        resemblance(own, F.col("next_fingerprint"), k).alias("near_next"),
        distinct_shingles(own, k).alias("n_shingles"),
        containment(own, new, k).alias("kept_share"),
    )
