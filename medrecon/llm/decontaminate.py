"""Benchmark items that stand in documents, also with some words changed.

A window of a document that lies within the allowed edits of an item shares at least one run of
three words with it, so such runs tell where item-sized windows may begin.  Each window and its
item are embedded by CGK random walks (Chakraborty, Goldenberg and Koucky, 2016): a shared source
of random bits decides after every output whether the walk moves on, which turns a small edit
distance into a small Hamming distance.  Sampling a few places of the output is then a
locality-sensitive hash; it is repeated until nearly all true matches collide once.  Windows that
collide are verified by exact edit distance on words.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medrecon.llm.words import Words, mix, shingles, slices, split_words

GRAM = 3
#: Shorter items can't be told from common phrases and are not searched.
LEAST_WORDS = 6
#: Random walks per window, and places sampled from each: at a Hamming distance of half the
#: output, 1 - (1 - 0.5**2)**24 = 99.9 % of the matches still collide.
WALKS, SAMPLES = 24, 2
#: Items that travel to the tasks at once; more items are searched in several passes.
BLOCK = 20_000


@dataclass
class Items:
    """Benchmark items of one block, and where each run of three words stands in them."""

    ids: np.ndarray
    words: list[np.ndarray]
    edits: np.ndarray
    grams: np.ndarray
    owner: np.ndarray
    offset: np.ndarray


def _split(texts: pa.Array) -> Words:
    return split_words(pc.utf8_lower(texts.cast(pa.large_string())))


def allowed_edits(n: int, similarity: float) -> int:
    """Most edits for an item of ``n`` words that leave a run of three words whole."""
    most = int(n * (1 - similarity) + 1e-9)
    return min(most, max(0, (n - GRAM) // GRAM))


def prepare(ids: np.ndarray, texts: pa.Array, similarity: float) -> Items:
    words = _split(texts)
    own = [words.hashes[a:b] for a, b in zip(words.rows[:-1], words.rows[1:], strict=True)]
    kept = [i for i, x in enumerate(own) if len(x) >= LEAST_WORDS]
    own = [own[i] for i in kept]
    grams = [shingles(x, GRAM) for x in own]
    owner = np.repeat(np.arange(len(own)), [len(x) for x in grams]).astype(np.int64)
    offset = np.concatenate([np.zeros(0, np.int64), *(np.arange(len(x)) for x in grams)])
    grams = np.concatenate([np.zeros(0, np.uint64), *grams])
    order = np.argsort(grams, kind="stable")
    edits = np.array([allowed_edits(len(x), similarity) for x in own], np.int64)
    return Items(np.asarray(ids)[kept], own, edits, grams[order], owner[order], offset[order])


def embed(windows: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hash of the sampled places of every walk: one row per window, one column per walk.

    ``windows`` holds word hashes, padded with zeros behind each window's own size.
    """
    n = len(windows)
    walk = np.arange(WALKS, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93 % 2**64)
    share = (mix(np.arange(1, WALKS * SAMPLES + 1, dtype=np.uint64)) >> np.uint64(11)).astype(float) / 2**53
    wanted = (share.reshape(SAMPLES, 1, WALKS) * (2 * sizes)[None, :, None]).astype(np.int64)
    at = np.zeros((n, WALKS), np.int64)
    out = np.zeros((n, WALKS), np.uint64)
    rows = np.arange(n)[:, None]
    last = windows.shape[1] - 1
    for step in range(int(wanted.max(initial=-1)) + 1):
        seen = windows[rows, np.minimum(at, last)]
        for k in range(SAMPLES):
            out += np.where(wanted[k] == step, mix(seen + np.uint64(k + 1)), np.uint64(0))
        at += (mix(seen + walk + np.uint64(step)) & np.uint64(1)).astype(np.int64)
    return out


def edit_distance_within(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """Fewest word edits between ``item`` and any run of words of ``text``, and that run's end."""
    steps = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, np.int64)
    for i, word in enumerate(item):
        new = np.minimum(row + 1, np.concatenate([[i + 1], row[:-1] + (text != word)]))
        row = np.minimum.accumulate(new - steps) + steps
    end = int(np.argmin(row))
    return int(row[end]), end


def _windows(items: Items, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text row, item and first word of every item-sized window worth comparing."""
    every = shingles(words.hashes, GRAM) if len(words.hashes) >= GRAM else np.zeros(0, np.uint64)
    low, high = np.searchsorted(items.grams, every, "left"), np.searchsorted(items.grams, every, "right")
    hits = np.flatnonzero(high > low)
    row = np.searchsorted(words.rows, hits, side="right") - 1
    hits, row = hits[hits + GRAM <= words.rows[row + 1]], row[hits + GRAM <= words.rows[row + 1]]
    count = high[hits] - low[hits]
    entry = np.repeat(low[hits] - np.cumsum(count) + count, count) + np.arange(count.sum())
    row, item = np.repeat(row, count), items.owner[entry]
    start = np.maximum(np.repeat(hits, count) - items.offset[entry], words.rows[row])
    found = np.unique(np.stack([row, item, start]), axis=1)
    return found[0], found[1], found[2]


def _search(items: Items, similarity: float):
    sizes = np.array([len(x) for x in items.words], np.int64)
    longest = int(sizes.max(initial=1))
    padded = np.zeros((len(sizes), longest), np.uint64)
    for i, x in enumerate(items.words):
        padded[i, : len(x)] = x

    def matches(piece: pa.RecordBatch) -> Iterator[tuple[int, int, int, int, int]]:
        words = _split(piece.column("text"))
        row, item, start = _windows(items, words)
        for a in range(0, len(row), 4096):
            r, i, s = row[a : a + 4096], item[a : a + 4096], start[a : a + 4096]
            place = s[:, None] + np.arange(longest)
            inside = (np.arange(longest) < sizes[i][:, None]) & (place < words.rows[r + 1][:, None])
            windows = np.where(inside, words.hashes[np.minimum(place, len(words.hashes) - 1)], np.uint64(0))
            close = (embed(windows, sizes[i]) == signatures[i]).any(1)
            done = (-1, -1, -1)
            for r1, i1, s1 in zip(r[close].tolist(), i[close].tolist(), s[close].tolist(), strict=True):
                if (r1, i1) == done[:2] and s1 < done[2]:
                    continue
                slack, own = int(items.edits[i1]), items.words[i1]
                first, end = max(words.rows[r1], s1 - slack), min(words.rows[r1 + 1], s1 + len(own) + slack)
                text = words.hashes[first:end]
                edits, stop = edit_distance_within(own, text)
                if edits <= slack:
                    back = edit_distance_within(own[::-1], text[:stop][::-1])[1]
                    yield r1, i1, int(first + stop - back - words.rows[r1]), int(first + stop - words.rows[r1]), edits
                    done = (r1, i1, first + stop)

    signatures = embed(padded, sizes)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch):
                found = np.array(list(matches(piece)), np.int64).reshape(-1, 5)
                similar = 1 - found[:, 4] / sizes[found[:, 1]] if len(found) else np.zeros(0)
                columns = [piece.column("doc_id").take(pa.array(found[:, 0])), pa.array(items.ids[found[:, 1]], pa.int64())]
                columns += [pa.array(found[:, k]) for k in (2, 3, 4)]
                names = ["doc_id", "item_id", "first_word", "end_word", "edits", "similarity"]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(similar)], names)

    return search


def find_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Places where an item of ``benchmark`` (``item_id``, ``text``) stands in a document.

    Returns ``doc_id, item_id, first_word, end_word, edits, similarity``: the words from
    ``first_word`` up to ``end_word`` (from 0, split at white space, without regard to case) differ from
    the item by ``edits`` inserted, missing or other words, at most ``1 - similarity`` of the
    item's words.  Documents without a match have no row; one with several has several, and so
    have repeated rows.  Null texts match nothing, and items under six words are not searched.
    """
    texts, items = docs.select("doc_id", "text"), benchmark.where("text is not null").select("item_id", "text")
    blocks = max(1, -(-items.count() // BLOCK))
    kind = dict(docs.dtypes)["doc_id"]
    schema = f"doc_id {kind}, item_id long, first_word long, end_word long, edits long, similarity double"
    passes = []
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).distinct().toArrow()
        text = part["text"].combine_chunks() if part.num_rows else pa.array([], pa.string())
        prepared = prepare(part["item_id"].to_numpy(), text, similarity)
        passes.append(texts.mapInArrow(_search(prepared, similarity), schema))
    return functools.reduce(DataFrame.unionByName, passes)
