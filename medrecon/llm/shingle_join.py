"""Exact Jaccard join of documents on word shingles, through parity sketches.

Every shingle of a document flips one position of a very wide bit vector.  Two vectors differ in
at most as many places as the two sets do, so for a size band the threshold gives a number
``k`` of differing places that a linked pair can't exceed.  The vector is cut into ``k + 1``
segments or a few more; by the pigeonhole principle a linked pair agrees on a whole segment.
A segment's set positions are XOR-ed into one 64-bit key, and documents join on those keys.

Groups of near copies are large, so their pairs are never listed.  First every document is
compared with a few members of its keys, and links that hold merge into components.  After that,
only documents outside the largest component of a key still need comparing with the others.
Most of those pairs fall to a folded sketch of 512 bits, whose Hamming distance also bounds the
difference; the rest are verified on the whole shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medrecon.llm.bitmap import bitmap, contains
from medrecon.llm.components import connected_components
from medrecon.llm.words import lists, mix, shingles, slices, split_words
from medrecon.sources.storage import stored

#: Longs in a folded sketch; ways of cutting tried for a document with many empty segments.
FOLDED, CUTS = 8, 3
#: Bytes of text whose shingles and keys are held at once.
SLICE_BYTES = 512 << 10


def size_bands(percent: int, largest: int) -> list[int]:
    """Smallest set size of each band, so that linked sets lie in the same or neighbouring bands."""
    out = [1]
    while out[-1] <= largest:
        out.append(max(out[-1] + 1, -(-out[-1] * 100 // percent)))
    return [*out, -(-out[-1] * 100 // percent)]


def _keys(found: np.ndarray, low: int, differing: int) -> list[np.ndarray]:
    """Keys of one set in the band that begins at ``low``; linked sets share at least one.

    Empty segments say little, so ``spare`` more segments are cut than needed: a set with at
    most that many empty ones is found without them.  A set with more is also cut another way;
    only the last cut keys its empty segments as well.  Spare segments cost less than another
    cut, so there are as many as the smallest sets of the band are likely to leave empty.
    """
    empty = (differing + 1) * math.exp(-low / (differing + 1)) if differing else 0.0
    spare = int(empty + 2 * math.sqrt(empty))
    segments = differing + 1 + spare
    out = []
    for cut in range(CUTS):
        placed = found if cut == 0 else np.sort(mix(found + np.uint64(cut)))
        segment = ((placed >> np.uint64(32)) * np.uint64(segments)) >> np.uint64(32)
        begins = np.flatnonzero(np.concatenate([[True], segment[1:] != segment[:-1]]))
        names = segment[begins]
        place = np.uint64((low * CUTS + cut) << 32)
        out.append(mix(np.bitwise_xor.reduceat(placed, begins) + mix(names + place)))
        if segments - len(begins) <= spare:
            return out
    empty = np.setdiff1d(np.arange(segments, dtype=np.uint64), names)
    return [*out, mix(mix(empty + place))]


def _sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Sorted shingle hashes of every text."""
    for batch in batches:
        for piece in slices(batch, most=SLICE_BYTES):
            words = split_words(piece.column("text"))
            every = shingles(words.hashes, size)
            found = []
            for a, b in zip(words.rows[:-1], words.rows[1:], strict=True):
                found.append(np.unique(every[a : b - size + 1] if b - a >= size else shingles(words.hashes[a:b], size)))
            yield piece, found


def _name(found: np.ndarray) -> int:
    """One 64-bit name for a whole set: equal sets have equal names."""
    return int(mix(np.array([mix(found).sum() + np.uint64(len(found))]))[0].view(np.int64))


def _named(size: int):
    """Size and name of every document's set; an empty one has no name."""

    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, sets in _sets(batches, size):
            names = pa.array([_name(x) if len(x) else None for x in sets], pa.int64())
            columns = [piece.column("doc_id"), pa.array(list(map(len, sets)), pa.int64()), names]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "name"])

    return named


def _set_keys(sets: list[np.ndarray], percent: int) -> list[np.ndarray]:
    """All keys of each set, which is not empty."""
    bands = size_bands(percent, max(map(len, sets)))
    most = [(a - 1 + b - 1) * (100 - percent) // (100 + percent) for a, b in zip(bands[1:], bands[2:], strict=False)]
    out = []
    for found in sets:
        band = int(np.searchsorted(bands, len(found), side="right")) - 1
        out.append(np.concatenate([k for b in range(max(0, band - 1), band + 1) for k in _keys(found, bands[b], most[b])]))
    return out


def _tagged_keys(size: int, percent: int):
    """Every key of a slice of texts with a tag of each set that has it.

    Equal sets have equal tags.  Different ones are told apart by other tags at every key."""

    def tagged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, sets in _sets(batches, size):
            if sets := list({_name(x): x for x in sets if len(x)}.items()):
                every = _set_keys([x for _, x in sets], percent)
                names = np.repeat(np.array([n for n, _ in sets], np.int64).view(np.uint64), list(map(len, every)))
                keys = np.concatenate(every)
                tags = mix(keys + mix(names)).astype(np.uint32).view(np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(tags)], ["key", "tag"])

    return tagged


def _chosen_keys(size: int, percent: int, wanted: np.ndarray):
    """Name, size, folded sketch and wanted keys of every set that has any.

    Keys are made anew from the texts, which costs less than keeping them all."""

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, sets in _sets(batches, size):
            if sets := [x for x in sets if len(x)]:
                keys = [k[contains(wanted, k)] for k in _set_keys(sets, percent)]
                both = [(x, k) for x, k in zip(sets, keys, strict=True) if len(k)]
                flips = [np.packbits((np.bincount((x & np.uint64(511)).astype(np.int64), minlength=512) & 1).astype(np.uint8)) for x, _ in both]
                columns = [
                    pa.array([_name(x) for x, _ in both], pa.int64()),
                    pa.array([len(x) for x, _ in both], pa.int64()),
                    lists(np.concatenate([np.zeros(0, np.uint8), *flips]).view(np.uint64), [FOLDED] * len(both)),
                    lists(np.concatenate([np.zeros(0, np.uint64), *[k for _, k in both]]), [len(k) for _, k in both]),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["name", "n", "folded", "keys"])

    return chosen


def _whole_sets(size: int, wanted: np.ndarray):
    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, sets in _sets(batches, size):
            sets = [x for x in sets if len(x)]
            names = np.array([_name(x) for x in sets], np.int64)
            chosen = contains(wanted, names)
            sets = [x for x, ok in zip(sets, chosen, strict=True) if ok]
            found = lists(np.concatenate([np.zeros(0, np.uint64), *sets]), list(map(len, sets)))
            yield pa.RecordBatch.from_arrays([pa.array(names[chosen]), found], ["name", "found"])

    return whole


def _may_link(x: str, y: str, percent: int) -> Column:
    """Whether the folded sketches of two sets allow a link."""
    differing = F.aggregate(
        F.zip_with(f"{x}.folded", f"{y}.folded", lambda p, q: F.bit_count(p.bitwiseXOR(q))), F.lit(0), lambda s, v: s + v
    )
    return differing * (100 + percent) <= (F.col(f"{x}.n") + F.col(f"{y}.n")) * (100 - percent)


def _verified(texts: DataFrame, pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """Pairs ``a, b`` of names whose whole sets reach the threshold."""
    compared = bitmap(pairs.select(F.explode(F.array("a", "b")).alias("name")), "name")
    sets = (
        texts.mapInArrow(_whole_sets(size, compared), "name long, found array<long>")
        .groupBy("name")
        .agg(F.first("found").alias("found"))
    )
    side = lambda n: sets.select(F.col("name").alias(n), F.col("found").alias(f"{n}_found"))
    both = pairs.join(side("a"), "a").join(side("b"), "b")
    shared = F.size(F.array_intersect("a_found", "b_found"))
    union = F.size("a_found") + F.size("b_found") - shared
    return both.where(shared * 100 >= union * percent).select("a", "b")


def link_documents(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Components of documents linked by a Jaccard similarity of at least ``percent`` / 100.

    ``docs`` has ``doc_id`` (long) and ``text``.  The set of a document holds its distinct runs of
    ``size`` words (A-Z lower-cased, split at white space), or the whole sequence if it has fewer
    words.  Returns one row per input row: ``doc_id, n_shingles, component_id``, the smallest
    ``doc_id`` reachable by links, itself included.  Null texts and texts without words link with
    nothing.  Equal sets are handled as one, so exact copies cost a row each; no link is lost.
    """
    texts = docs.select("doc_id", "text")
    signed = stored(texts.mapInArrow(_named(size), "doc_id long, n_shingles long, name long"), "shingle-names")
    # Most keys belong to one set only, however many copies it has, and are dropped right here.
    tagged = texts.mapInArrow(_tagged_keys(size, percent), "key long, tag int").repartition("key")
    again = bitmap(tagged.groupBy("key").agg(F.min("tag").alias("low"), F.max("tag").alias("high")).where("low < high"), "key")
    held = stored(
        texts.mapInArrow(_chosen_keys(size, percent, again), "name long, n long, folded array<long>, keys array<long>")
        .groupBy("name")
        .agg(*[F.first(c).alias(c) for c in ("n", "folded", "keys")]),
        "repeated-keys",
    )
    keyed = held.select("name", F.explode("keys").alias("key")).distinct()
    # Keys held by the same documents tell the same, so one of them is enough.  Sums of short
    # hashes stand for the documents of a key; they stay far below the limit of a long.
    part = lambda seed: F.sum(F.pmod(F.xxhash64("name", F.lit(seed)), F.lit(1 << 28)))
    ends = (F.min("name").alias("low"), F.max("name").alias("high"))
    holders = keyed.groupBy("key").agg(*ends, part(1).alias("one"), part(2).alias("two")).where("low < high")
    chosen = stored(holders.groupBy("low", "high", "one", "two").agg(F.min("key").alias("key")), "chosen-keys")
    shared = stored(keyed.join(chosen.select("key", "low", "high"), "key"), "shared-keys")
    sketches = held.select("name", "n", "folded")

    # The member whose keys are the most common is closest to the others of its group.
    weight = shared.join(shared.groupBy("key").agg(F.count("*").alias("n")), "key").groupBy("name").agg(F.sum("n").alias("n"))
    central = shared.select("key", "name").join(weight, "name").groupBy("key").agg(F.max(F.struct("n", "name")).alias("c"))
    leaders = (
        shared.join(central, "key")
        .groupBy("name")
        .agg(F.array(F.max("c")["name"], F.min("low"), F.max("high")).alias("met"))
    )
    ordered = lambda x, y: (F.least(x, y).alias("a"), F.greatest(x, y).alias("b"))
    first = leaders.select("name", F.explode("met").alias("met")).select(*ordered("name", "met")).where("a < b").distinct()
    x, y = sketches.alias("x"), sketches.alias("y")
    near = first.join(x, F.col("a") == F.col("x.name")).join(y, F.col("b") == F.col("y.name")).where(_may_link("x", "y", percent))
    near = stored(near.select("a", "b"), "first-pairs")
    links = stored(_verified(texts, near, size, percent), "links")

    groups = connected_components(links).withColumnRenamed("node", "name")
    placed = (
        shared.select("key", "name")
        .join(groups, "name", "left")
        .select("key", "name", F.coalesce("component", "name").alias("part"))
    )
    largest = (
        placed.groupBy("key", "part")
        .count()
        .groupBy("key")
        .agg(F.max(F.struct("count", "part"))["part"].alias("main"), F.count("*").alias("parts"))
        .where("parts > 1")
    )
    apart = stored(
        placed.join(largest.select("key", "main"), "key").join(sketches, "name"),
        "open-keys",
    )
    x, y = apart.where("part <> main").alias("x"), apart.alias("y")
    rest = (
        x.join(
            y,
            (F.col("x.key") == F.col("y.key"))
            & (F.col("x.part") != F.col("y.part"))
            & ((F.col("y.part") == F.col("y.main")) | (F.col("x.name") < F.col("y.name")))
            & _may_link("x", "y", percent),
        )
        .select(*ordered("x.name", "y.name"))
        .distinct()
        .join(near, ["a", "b"], "left_anti")
    )
    rest = stored(rest, "more-pairs")
    groups = connected_components(links.unionByName(_verified(texts, rest, size, percent)))
    members = signed.select("doc_id", "n_shingles", "name").join(groups, F.col("name") == F.col("node"), "left")
    members = members.select("doc_id", "n_shingles", F.coalesce("component", "name").alias("part"))
    smallest = members.where("part is not null").groupBy("part").agg(F.min("doc_id").alias("least"))
    return members.join(smallest, "part", "left").select(
        "doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id")
    )
