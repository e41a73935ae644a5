"""Exact k-means over whole numbers, on dictionaries of subvectors.

Vectors are cut into blocks of neighbouring dimensions, and each chunk of vectors keeps the
distinct subvectors of every block once, with a code per vector.  Blocks are as wide as leaves
them with few distinct subvectors.  A round then computes the distance from every subvector to
every centroid once per chunk, and a vector's distance is the sum of those its codes point to.
Nothing is rounded, so results don't depend on how the rows are dealt.

The encoded chunks are written once and read by every round; only sums per centroid are shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medrecon.sources.storage import stored

#: Components have to be below this, so that squared distances fit 64 bits.
LARGEST = 1 << 17
#: Two blocks merge while their distinct subvectors are at most one in so many vectors.
REPEATS = 8

_CHUNK = "ids array<long>, widths array<int>, sizes array<int>, subvectors array<long>, codes array<int>"


@dataclass
class Chunk:
    """Vectors as codes (``codes[b][i]``) into the subvectors of each block (``blocks[b]``)."""

    ids: pa.Array
    blocks: list[np.ndarray]
    codes: list[np.ndarray]

    @classmethod
    def encode(cls, ids: pa.Array, vectors: np.ndarray) -> Chunk:
        """The last axis of a block is its dimensions; neighbours merge pair by pair."""
        blocks, codes = [], []
        for column in vectors.T:
            values, code = np.unique(column, return_inverse=True)
            blocks.append(values[:, None])
            codes.append(code)
        merged = True
        while merged:
            merged, old, old_codes, blocks, codes = False, blocks, codes, [], []
            while old:
                block, code = old.pop(0), old_codes.pop(0)
                if old:
                    pairs, code_of_pair = np.unique(code * len(old[0]) + old_codes[0], return_inverse=True)
                    if len(pairs) * REPEATS <= len(vectors):
                        right = old.pop(0)
                        block = np.hstack([block[pairs // len(right)], right[pairs % len(right)]])
                        code, merged = code_of_pair, True
                        old_codes.pop(0)
                blocks.append(block)
                codes.append(code)
        return cls(ids, blocks, codes)

    def to_row(self) -> dict:
        return {
            "ids": self.ids.to_pylist(),
            "widths": [b.shape[1] for b in self.blocks],
            "sizes": [len(b) for b in self.blocks],
            "subvectors": np.concatenate([b.ravel() for b in self.blocks]),
            "codes": np.concatenate(self.codes).astype(np.int32),
        }

    @classmethod
    def from_batch(cls, batch: pa.RecordBatch, row: int) -> Chunk:
        read = lambda c: batch.column(c)[row].values
        widths, sizes = (read(c).to_numpy() for c in ("widths", "sizes"))
        parts = np.split(read("subvectors").to_numpy(), np.cumsum(widths * sizes)[:-1])
        blocks = [p.reshape(-1, w) for p, w in zip(parts, widths, strict=True)]
        return cls(read("ids"), blocks, list(read("codes").to_numpy().reshape(len(blocks), -1)))

    def nearest(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Closest centroid of every vector (the first of equals) and its squared distance."""
        total, at = np.zeros((len(self.ids), len(centroids)), np.int64), 0
        for block, code in zip(self.blocks, self.codes, strict=True):
            part = centroids[:, at : at + block.shape[1]]
            total += ((block[:, None, :] - part[None]) ** 2).sum(axis=2)[code]
            at += block.shape[1]
        cluster = total.argmin(axis=1)
        return cluster, total[np.arange(len(total)), cluster]

    def sums(self, cluster: np.ndarray, k: int) -> np.ndarray:
        """Componentwise sums of the vectors of each of ``k`` clusters."""
        out = []
        for block, code in zip(self.blocks, self.codes, strict=True):
            times = np.bincount(cluster * len(block) + code, minlength=k * len(block))
            out.append(times.reshape(k, len(block)) @ block)
        return np.hstack(out)


def _whole_numbers(vectors: pa.Array | pa.ChunkedArray, dimensions: int, scale: int) -> np.ndarray:
    flat = vectors.flatten().to_numpy(zero_copy_only=False) if len(vectors) else np.zeros(0)
    return np.floor(flat.astype(np.float64) * scale).astype(np.int64).reshape(-1, dimensions)


def _encode(dimensions: int, scale: int):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                chunk = Chunk.encode(batch.column("vec_id"), _whole_numbers(batch.column("embedding"), dimensions, scale))
                yield pa.RecordBatch.from_pylist([chunk.to_row()], schema)

    longs, ints = pa.list_(pa.int64()), pa.list_(pa.int32())
    schema = pa.schema([("ids", longs), ("widths", ints), ("sizes", ints), ("subvectors", longs), ("codes", ints)])
    return encode


def _totals(centroids: np.ndarray):
    """Per chunk and cluster: the sum of each component, then of squared distances, then the count."""

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k, columns = len(centroids), centroids.shape[1] + 2
        for batch in batches:
            out = np.zeros((k, columns), np.int64)
            for row in range(batch.num_rows):
                chunk = Chunk.from_batch(batch, row)
                cluster, distance = chunk.nearest(centroids)
                out[:, :-2] += chunk.sums(cluster, k)
                np.add.at(out[:, -2], cluster, distance)
                out[:, -1] += np.bincount(cluster, minlength=k)
            at = np.arange(k * columns)
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(out.ravel())], ["at", "total"])

    return totals


def _gathered(chunks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """``_totals`` of all chunks: a table whose size depends on the centroids alone."""
    parts = chunks.mapInArrow(_totals(centroids), "at long, total long")
    found = parts.groupBy("at").agg(F.sum("total").alias("total")).toArrow()
    out = np.zeros((len(centroids), centroids.shape[1] + 2), np.int64)
    out.ravel()[found["at"].to_numpy()] = found["total"].to_numpy()
    return out


def _members(centroids: np.ndarray, inertia: np.ndarray):
    """Every vector with its cluster and what is known of that."""
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                chunk = Chunk.from_batch(batch, row)
                cluster, distance = chunk.nearest(centroids)
                columns = {
                    "vec_id": chunk.ids,
                    "cluster": pa.array(cluster, pa.int32()),
                    "distance": pa.array(distance),
                    "cluster_inertia": pa.array(inertia[cluster]),
                    "inertia": pa.array(np.full(len(cluster), inertia.sum())),
                    "centroid_sha256": pa.array(names).take(pa.array(cluster)),
                }
                yield pa.RecordBatch.from_pydict(columns)

    return members


def cluster_vectors(
    vectors: DataFrame, k: int = 8, dimensions: int = 64, scale: int = 1024, rounds: int = 10, seed: int = 3
) -> DataFrame:
    """Assigns each vector to one of ``k`` centroids by Lloyd's algorithm.

    ``vectors`` has ``vec_id`` (long) and ``embedding``; other columns are ignored.  Each component x
    becomes floor(``scale`` * x).  Left out are vectors that are null, don't have exactly
    ``dimensions`` components, or hold one that is null, not finite or of a size of ``LARGEST`` or
    more after scaling.

    The ``k`` vectors with the smallest SHA-256 of ``seed:vec_id`` are the first centroids (a null
    ``vec_id`` counts as empty text).  A round assigns every vector to the nearest centroid, the
    first of equals, and moves each centroid to the floor of its vectors' mean; one without
    vectors stays.  Returns ``vec_id, cluster, distance`` (squared), ``cluster_inertia`` and
    ``inertia`` (its sum over the cluster and over all) and ``centroid_sha256``, the digest of the
    centroid's comma-joined components.  Repeated rows are clustered one by one; fewer than ``k``
    vectors give fewer centroids, and none give an empty result.
    """
    usable = F.forall("embedding", lambda x: F.abs(x) < LARGEST / scale)
    kept = vectors.select("vec_id", "embedding").where((F.size("embedding") == dimensions) & usable)
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = kept.orderBy(drawn, "embedding").limit(k).select("embedding").toArrow()["embedding"]
    centroids = _whole_numbers(first.combine_chunks(), dimensions, scale)
    chunks = stored(kept.mapInArrow(_encode(dimensions, scale), _CHUNK), "subvectors")
    if len(centroids):
        for _ in range(rounds):
            found = _gathered(chunks, centroids)
            count = found[:, -1:]
            centroids = np.where(count > 0, found[:, :-2] // np.maximum(count, 1), centroids)
        inertia = _gathered(chunks, centroids)[:, -2]
    else:
        inertia = np.zeros(0, np.int64)
    schema = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
    return chunks.mapInArrow(_members(centroids, inertia), schema)
