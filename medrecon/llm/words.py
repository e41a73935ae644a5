"""Words of whole text columns as 64-bit hashes, computed column-wise with numpy.

Arrow hands a column of texts over as one byte buffer with offsets, so splitting and hashing
work on that buffer at once instead of word by word.  Equal words always get equal hashes;
two different words share one with a probability of about 2**-60.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text hashed at once; one longer text still forms a slice of its own.  A task holds
#: some forty times as much in arrays.
SLICE_BYTES = 1 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: White space: the space and the control characters tab to carriage return.
WHITE_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


@dataclass
class Words:
    """Words of a slice of texts: row ``i`` owns the words ``rows[i]:rows[i + 1]`` and the bytes
    ``bounds[i]:bounds[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    rows: np.ndarray
    bounds: np.ndarray

    def text(self, i: int) -> str:
        return self.data[self.starts[i] : self.ends[i]].tobytes().decode("utf-8", "replace")


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class _Tables:
    forward = _powers(_BASE, 1 << 10)
    backward = _powers(_INVERSE, 1 << 10)


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_Tables.forward) < n:
        _Tables.forward, _Tables.backward = _powers(_BASE, n), _powers(_INVERSE, n)
    return _Tables.forward[:n], _Tables.backward[:n]


def split_words(texts: pa.Array, gaps: np.ndarray = WHITE_SPACE) -> Words:
    """Splits texts at the bytes marked in ``gaps`` after lower-casing A-Z; null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    first, last = int(bounds[0]), int(bounds[-1])
    raw = np.frombuffer(data, np.uint8)[first:last] if last > first else np.zeros(0, np.uint8)
    data, bounds = _LOWER[raw], bounds - first
    n = len(data)
    filled = ~gaps[data]
    edge = np.zeros(n + 1, bool)
    edge[bounds] = True
    edge[1:n] |= ~filled[:-1]
    starts = np.flatnonzero(filled & edge[:n])
    edge = np.zeros(n + 1, bool)
    edge[bounds] = True
    edge[1:n] |= ~filled[1:]
    ends = np.flatnonzero(filled & edge[1:]) + 1
    if len(starts):
        forward, backward = _tables(n)
        values = (data.astype(np.uint64) + np.uint64(1)) * forward
        values[~filled] = 0
        hashes = mix(np.add.reduceat(values, starts) * backward[starts])
    else:
        hashes = np.zeros(0, np.uint64)
    return Words(data, starts, ends, hashes, np.searchsorted(starts, bounds), bounds)


def slices(
    batch: pa.RecordBatch, column: str = "text", most: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cuts a batch into runs of rows of at most ``most`` bytes of text, whole rows each."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    total = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    at = 0
    while at < batch.num_rows:
        end = int(np.searchsorted(total, total[at] + most, side="right")) - 1
        end = max(at + 1, end)
        yield batch.slice(at, end - at)
        at = end


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words; fewer words give the whole sequence as one."""
    if not len(hashes):
        return hashes
    size = min(size, len(hashes))
    out = np.zeros(len(hashes) - size + 1, np.uint64)
    for k in range(size):
        out = mix(out * _BASE + hashes[k : k + len(out)] + np.uint64(size))
    return out


def lists(values: np.ndarray, lengths: np.ndarray | list[int]) -> pa.ListArray:
    """A list column from concatenated 64-bit values and the length of each row."""
    offsets = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, pa.array(values.view(np.int64)))
