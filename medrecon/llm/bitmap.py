"""A filter that tells which values may occur in a column, sized by the number of its values.

It lets a scan drop most rows before a join.  The filter never misses a value; fewer than one in
a hundred others pass by chance, however many values there are, and the join that follows
removes them.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medrecon.sources.storage import stored

#: Bits for each value, at least, and for a whole filter; where in a value the places of its bits are read.
BITS, LEAST_BITS, SHIFTS = 16, 1 << 16, (0, 17, 34)


def bitmap(values: DataFrame, column: str) -> np.ndarray:
    """The filter of a column of 64-bit hashes, as 64-bit words."""
    values = stored(values.select(F.col(column).alias("value")).where("value is not null"), "filter-values")
    distinct = values.agg(F.approx_count_distinct("value")).first()[0]
    size = max(LEAST_BITS, 1 << (distinct * BITS - 1).bit_length()) if distinct else LEAST_BITS
    places = F.array(*[F.shiftrightunsigned("value", n).bitwiseAND(F.lit(size - 1)) for n in SHIFTS])
    words = (
        values.select(F.explode(places).alias("place"))
        .select(F.shiftright("place", 6).cast("int").alias("word"), F.expr("shiftleft(1L, int(place & 63))").alias("bit"))
        .groupBy("word")
        .agg(F.bit_or("bit").alias("bits"))
        .toArrow()
    )
    out = np.zeros(size // 64, np.int64)
    out[words["word"].to_numpy()] = words["bits"].to_numpy()
    return out.view(np.uint64)


def contains(words: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Whether each of the 64-bit values may be in the column."""
    values = values.view(np.uint64)
    out = np.zeros(len(values), bool)
    left = np.arange(len(values))
    for n in SHIFTS:
        at = (values[left] >> np.uint64(n)) & np.uint64(len(words) * 64 - 1)
        left = left[(words[(at >> np.uint64(6)).astype(np.int64)] >> (at & np.uint64(63))) & np.uint64(1) == 1]
    out[left] = True
    return out
