"""Passages that repeat across documents, found by MinHash on small paragraphs.

A passage may be pasted anywhere, so paragraphs can't follow line breaks: they end where a hash of
two neighbouring words is smallest among the words around it.  Copies of a passage are then cut
alike, whatever stands before and after them.  Paragraphs are banded by MinHash; those that share
a band are compared with one member of it by exact Jaccard similarity, and links merge into
components.  Then the members of a band that are still in different components are compared with
each other; a sketch of 64 bits rules out most of these pairs.  Of each component the first place
is kept.  Neighbouring removals are the core of a passage: from both of its ends the text is followed
word by word, across single changed words, as long as it equals the text around the kept place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from medrecon.llm.bitmap import bitmap, contains
from medrecon.llm.components import connected_components
from medrecon.llm.words import Words, lists, mix, shingles, slices, split_words
from medrecon.sources.storage import stored

#: Words of a shingle; words on either side among which a paragraph's border has the least hash.
SHINGLE, REACH = 5, 4
#: Bands of one MinHash value each: 1 - (1 - 0.8)**2 = 96 % of the pairs at 0.8 share one.
BANDS = 2
#: Words that a whole passage needs.
LEAST_WORDS = 40
#: Words read on either side of repeated paragraphs, several times the usual length of a paragraph,
#: and equal words that have to follow a changed one.
AROUND, AGAIN = 32, 4
#: Paragraphs of one band that a task compares with all others of it.
DEALT = 1000
#: Bytes of text whose paragraphs are held at once.
SLICE_BYTES = 1 << 20


def borders(words: Words) -> np.ndarray:
    """First words of all paragraphs of a slice; no paragraph crosses from one text to the next."""
    n = len(words.hashes)
    row = np.repeat(np.arange(len(words.rows) - 1), np.diff(words.rows))
    value = mix(words.hashes + np.roll(words.hashes, 1) * np.uint64(3))
    first = np.zeros(n, bool)
    first[words.rows[:-1][np.diff(words.rows) > 0]] = True
    value[first] = np.uint64(2**64 - 1)
    least = np.ones(n, bool)
    for k in range(1, REACH + 1):
        same = row[k:] == row[:-k]
        least[k:] &= ~same | (value[k:] < value[:-k])
        least[:-k] &= ~same | (value[:-k] <= value[k:])
    return np.flatnonzero(least | first)


def _signed(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Begin, end, name and band keys of every paragraph, and the shingle at every word."""
    begins = borders(words)
    n = len(words.hashes)
    ends = np.append(begins[1:], n)
    every = np.zeros(n, np.uint64)
    if n >= SHINGLE:
        every[: n - SHINGLE + 1] = shingles(words.hashes, SHINGLE)
    inside = np.arange(n) + SHINGLE <= np.repeat(ends, ends - begins)
    for i in np.flatnonzero(ends - begins < SHINGLE):
        every[begins[i]] = shingles(words.hashes[begins[i] : ends[i]], SHINGLE)[0]
        inside[begins[i]] = True
    name = mix(np.add.reduceat(np.where(inside, mix(every), np.uint64(0)), begins) + (ends - begins).astype(np.uint64))
    keys = np.empty((len(begins), BANDS), np.uint64)
    for band in range(BANDS):
        value = np.where(inside, mix(every + np.uint64(band + 1)), np.uint64(2**64 - 1))
        keys[:, band] = mix(np.minimum.reduceat(value, begins) + np.uint64(band))
    every[~inside] = 0
    return begins, ends, name, keys, every


def _sketches(every: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of distinct shingles of each paragraph, and 64 bits of which each shingle flips one."""
    lengths = ends - begins
    owner = np.repeat(np.arange(len(begins)), lengths)
    found = every[np.arange(len(owner)) + np.repeat(begins - np.cumsum(lengths) + lengths, lengths)]
    owner, found = owner[found != 0], found[found != 0]
    order = np.lexsort((found, owner))
    owner, found = owner[order], found[order]
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (found[1:] != found[:-1])
    owner, found = owner[new], found[new]
    sketch = np.zeros(len(begins), np.uint64)
    if len(owner):
        at = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
        sketch[owner[at]] = np.bitwise_xor.reduceat(np.uint64(1) << (found & np.uint64(63)), at)
    return np.bincount(owner, minlength=len(begins)), sketch


def _count_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in slices(batch, most=SLICE_BYTES):
            words = split_words(piece.column("text"))
            if len(words.hashes):
                keys, n = np.unique(_signed(words)[3], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], ["key", "n"])


def _shared_paragraphs(wanted: np.ndarray):
    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, most=SLICE_BYTES):
                words = split_words(piece.column("text"))
                if not len(words.hashes):
                    continue
                begins, ends, name, keys, every = _signed(words)
                hit = contains(wanted, keys.ravel()).reshape(keys.shape).any(1)
                begins, ends, name, keys = begins[hit], ends[hit], name[hit], keys[hit]
                n_shingles, sketch = _sketches(every, begins, ends)
                row = np.searchsorted(words.rows, begins, side="right") - 1
                first = words.rows[row]
                letters = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
                origin = words.bounds[row]
                columns = [piece.column(c).take(pa.array(row)) for c in ("row", "doc_id", "text_key")]
                columns += [pa.array(x) for x in (begins - first, ends - first)]
                columns += [
                    pa.array(letters[words.starts[begins]] - letters[origin]),
                    pa.array(letters[words.ends[ends - 1]] - letters[origin]),
                    pa.array(name.view(np.int64)),
                    pa.array(n_shingles),
                    pa.array(sketch.view(np.int64)),
                    lists(keys.ravel(), [BANDS] * len(keys)),
                ]
                names = ["row", "doc_id", "text_key", "first_word", "end_word", "start", "end", "name", "n_shingles", "sketch", "keys"]
                yield pa.RecordBatch.from_arrays(columns, names)

    return shared


def _shingle_sets(wanted: np.ndarray):
    """Shingles of the paragraphs whose names are wanted."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, most=SLICE_BYTES):
                words = split_words(piece.column("text"))
                if len(words.hashes):
                    begins, ends, name, _, every = _signed(words)
                    _, once = np.unique(name, return_index=True)
                    once = once[contains(wanted, name[once])]
                    found = [np.unique(x[x != 0]) for x in (every[begins[i] : ends[i]] for i in once)]
                    found_lists = lists(np.concatenate([np.zeros(0, np.uint64), *found]), list(map(len, found)))
                    yield pa.RecordBatch.from_arrays([pa.array(name[once].view(np.int64)), found_lists], ["name", "found"])

    return sets


def _surroundings(wanted: np.ndarray):
    """Words next to each wanted border, the nearest first, and the characters where they end.

    A border is named by its text, its word and the side of it that is read."""

    def around(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, most=SLICE_BYTES):
                words = split_words(piece.column("text"))
                if not len(words.hashes):
                    continue
                begins = borders(words)
                ends = np.append(begins[1:], len(words.hashes))
                row = np.searchsorted(words.rows, begins, side="right") - 1
                first, last = words.rows[row], words.rows[row + 1]
                text = piece.column("text_key").to_numpy()[row]
                letters = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
                sides = ((begins, begins - first, -1, words.starts), (ends, last - ends, 1, words.ends))
                for side, (at, sizes, step, edge) in enumerate(sides):
                    names, once = np.unique(text ^ ((at - first) * 2 + side), return_index=True)
                    hit = contains(wanted, names) & (sizes[once] > 0)
                    names, once = names[hit], once[hit]
                    size = np.minimum(sizes[once], AROUND)
                    nth = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
                    found = np.repeat(at[once] - (side == 0), size) + step * nth
                    offsets = pa.array(np.concatenate([[0], np.cumsum(size)]).astype(np.int32))
                    places = letters[edge[found]] - np.repeat(letters[words.bounds[row[once]]], size)
                    values = (words.hashes[found].astype(np.uint32).view(np.int32), places.astype(np.int32))
                    columns = [pa.ListArray.from_arrays(offsets, pa.array(x)) for x in values]
                    yield pa.RecordBatch.from_arrays([pa.array(names), *columns], ["border", "words", "places"])

    return around


def followed(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """How many words at the start of each row of ``one`` repeat in the same row of ``other``.

    A word that is changed, added or missing is passed over if ``AGAIN`` equal words follow.  Both
    arrays end in ``AGAIN + 1`` columns that equal nothing."""
    i, j, reached = (np.zeros(len(one), np.int64) for _ in range(3))
    going = np.arange(len(one))
    while len(going):
        same = one[going, i[going]] == other[going, j[going]]
        on, stuck = going[same], going[~same]
        i[on] += 1
        j[on] += 1
        reached[on] = i[on]
        going = [on]
        for a, b in ((1, 1), (1, 0), (0, 1)):
            again = np.ones(len(stuck), bool)
            for k in range(AGAIN):
                again &= one[stuck, i[stuck] + a + k] == other[stuck, j[stuck] + b + k]
            i[stuck[again]] += a
            j[stuck[again]] += b
            going.append(stuck[again])
            stuck = stuck[~again]
        going = np.concatenate(going)
    return reached


def _padded(column: pa.ListArray, empty: int) -> np.ndarray:
    sizes = column.value_lengths().to_numpy()
    out = np.full((len(column), AROUND + AGAIN + 1), empty, np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = column.flatten().to_numpy()
    return out


def _continuations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words by which repeated paragraphs go on at one side."""
    for batch in batches:
        n = followed(_padded(batch.column("words"), 1 << 40), _padded(batch.column("kept_words"), 1 << 41))
        rows = np.flatnonzero(n)
        n, batch = n[rows], batch.take(pa.array(rows))
        at, after = batch.column("at").to_numpy(), batch.column("side").to_numpy() == 1
        place = pa.array(_padded(batch.column("places"), 0)[np.arange(len(n)), n - 1])
        columns = [batch.column(c) for c in ("row", "doc_id", "text_key", "kept_doc_id")]
        columns += [pa.array(np.where(after, at, at - n)), pa.array(np.where(after, at + n, at)), place, place]
        yield pa.RecordBatch.from_arrays(columns, ["row", "doc_id", "text_key", "kept_doc_id", "first_word", "end_word", "start", "end"])


def _joined(spans: DataFrame, *more: Column) -> DataFrame:
    """Touching and overlapping spans of each text as one."""
    order = Window.partitionBy("row").orderBy("first_word", "end_word")
    reached = F.max("end_word").over(order.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans.withColumn("opens", F.when(reached >= F.col("first_word"), 0).otherwise(1))
        .withColumn("passage", F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("row", "doc_id", "text_key", "passage")
        .agg(
            F.min("first_word").alias("first_word"),
            F.max("end_word").alias("end_word"),
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.min("kept_doc_id").alias("kept_doc_id"),
            *more,
        )
        .drop("passage")
    )


def _continued(docs: DataFrame, cores: DataFrame) -> DataFrame:
    """What repeats before and after each core, as further spans that touch it."""
    border = lambda text, word, side: F.col(text).bitwiseXOR(F.col(word) * 2 + side)
    side = lambda n, word, kept, kept_word: F.struct(
        F.lit(n).alias("side"),
        F.col(word).alias("at"),
        border("text_key", word, n).alias("border"),
        border(f"{kept}.text_key", f"{kept}.{kept_word}", n).alias("kept_border"),
        F.ceil(F.col(f"{kept}.copies") / DEALT).alias("tasks"),
    )
    both = F.array(side(0, "first_word", "head", "first_word"), side(1, "end_word", "tail", "end_word"))
    ends = cores.select("row", "doc_id", "text_key", "kept_doc_id", F.inline(both))
    ends = ends.withColumn("task", F.pmod(F.xxhash64("row"), "tasks"))
    wanted = bitmap(ends.select(F.explode(F.array("border", "kept_border")).alias("border")), "border")
    around = stored(
        docs.select("text", F.xxhash64("text").alias("text_key"))
        .mapInArrow(_surroundings(wanted), "border long, words array<int>, places array<int>")
        .groupBy("border")
        .agg(F.first("words").alias("words"), F.first("places").alias("places")),
        "paragraph-surroundings",
    )
    # The text around a place with very many copies is handed to several tasks.
    tasks = ends.groupBy(F.col("kept_border").alias("border")).agg(F.max("tasks").alias("tasks"))
    kept = around.join(tasks, "border").select(
        F.col("border").alias("kept_border"),
        F.col("words").alias("kept_words"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("tasks") - 1)).alias("task"),
    )
    kind = dict(docs.dtypes)["doc_id"]
    return (
        ends.join(around, "border")
        .join(kept, ["kept_border", "task"])
        .mapInArrow(
            _continuations,
            f"row long, doc_id {kind}, text_key long, kept_doc_id {kind}, first_word long, end_word long, start long, end long",
        )
    )


def _alike(texts: DataFrame, pairs: DataFrame, similarity: float) -> DataFrame:
    """Pairs ``name, other`` of paragraphs whose shingles reach the similarity, as links ``a, b``."""
    compared = bitmap(pairs.select(F.explode(F.array("name", "other")).alias("name")), "name")
    sets = (
        texts.select("text")
        .mapInArrow(_shingle_sets(compared), "name long, found array<long>")
        .groupBy("name")
        .agg(F.first("found").alias("found"))
    )
    others = sets.select(F.col("name").alias("other"), F.col("found").alias("other_found"))
    shared = F.size(F.array_intersect("found", "other_found"))
    union = F.size("found") + F.size("other_found") - shared
    links = pairs.join(sets, "name").join(others, "other").where(shared >= union * similarity)
    return links.select(F.col("name").alias("a"), F.col("other").alias("b"))


def _still_apart(keyed: DataFrame, groups: DataFrame, similarity: float) -> DataFrame:
    """Pairs of paragraphs that share a key, lie in different components and may be similar.

    Members of a key's largest component are compared with the others only.  The members of a
    large key are dealt to several tasks.
    """
    placed = keyed.join(groups, F.col("name") == F.col("node"), "left").withColumn("part", F.coalesce("component", "name"))
    mains = (
        placed.groupBy("key", "part")
        .count()
        .groupBy("key")
        .agg(
            F.max(F.struct("count", "part"))["part"].alias("main"),
            F.count("*").alias("parts"),
            F.ceil(F.sum("count") / DEALT).alias("tasks"),
        )
        .where("parts > 1")
    )
    apart = stored(
        placed.join(mains, "key").select("key", "name", "n_shingles", "sketch", "part", "main", "tasks"), "open-paragraphs"
    )
    x = apart.where("part <> main").withColumn("task", F.pmod(F.xxhash64("name"), "tasks")).alias("x")
    y = apart.withColumn("task", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tasks") - 1))).alias("y")
    both = F.col("x.n_shingles") + F.col("y.n_shingles")
    differing = F.bit_count(F.col("x.sketch").bitwiseXOR(F.col("y.sketch")))
    return x.join(
        y,
        (F.col("x.key") == F.col("y.key"))
        & (F.col("x.task") == F.col("y.task"))
        & (F.col("x.part") != F.col("y.part"))
        & ((F.col("y.part") == F.col("y.main")) | (F.col("x.name") < F.col("y.name")))
        & ((both - differing) / 2 >= (both + differing) / 2 * similarity),
    ).select(F.col("x.name").alias("name"), F.col("y.name").alias("other")).distinct()


def repeated_paragraphs(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Paragraphs of ``docs`` that a document with a smaller ``doc_id`` holds as well.

    Returns their places and, as ``kept``, the text and words of the first copy and the number of copies.
    """
    texts = docs.select("doc_id", "text")
    counted = texts.select("text").mapInArrow(_count_keys, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    wanted = bitmap(counted.where("n > 1"), "key")
    kind = dict(docs.dtypes)["doc_id"]
    pieces = stored(
        texts.withColumns({"row": F.monotonically_increasing_id(), "text_key": F.xxhash64("text")}).mapInArrow(
            _shared_paragraphs(wanted),
            f"row long, doc_id {kind}, text_key long, first_word long, end_word long, start long, end long, name long, "
            "n_shingles long, sketch long, keys array<long>",
        ),
        "shared-paragraphs",
    )
    keyed = pieces.select("name", "n_shingles", "sketch", F.explode("keys").alias("key")).distinct()
    leaders = keyed.groupBy("key").agg(F.min("name").alias("other"), F.max("name").alias("most")).where("other < most")
    # Exact copies have one name; only pairs of different names need their shingles.
    keyed = stored(keyed.join(leaders.drop("most"), "key"), "paragraph-keys")
    pairs = stored(keyed.where("name <> other").select("name", "other").distinct(), "paragraph-pairs")
    links = stored(_alike(texts, pairs, similarity), "paragraph-links")
    rest = stored(_still_apart(keyed, connected_components(links), similarity), "more-paragraph-pairs")
    groups = connected_components(links.unionByName(_alike(texts, rest, similarity)))
    placed = pieces.drop("keys").join(groups, F.col("name") == F.col("node"), "left")
    placed = placed.withColumn("part", F.coalesce("component", "name")).drop("name", "n_shingles", "sketch", "node", "component")
    place = F.struct("doc_id", "text_key", "first_word", "end_word")
    kept = placed.groupBy("part").agg(
        F.min(F.when(F.col("doc_id").isNotNull(), place)).alias("first"), F.count("*").alias("copies")
    )
    return (
        placed.join(kept, "part")
        .where("doc_id <> first.doc_id")
        .withColumns({"kept_doc_id": F.col("first.doc_id"), "kept": F.struct("first.*", "copies")})
        .drop("part", "first", "copies")
    )


def repeated_passages(docs: DataFrame, similarity: float = 0.8, least_words: int = LEAST_WORDS) -> DataFrame:
    """Passages of ``docs`` (``doc_id``, ``text``) that an earlier document holds as well.

    Returns ``doc_id, text_key, first_word, end_word, start, end, kept_doc_id``: a hash of the text,
    which tells texts under one ``doc_id`` apart, the words (from 0, split
    at white space) and characters (from 0) that repeat, end excluded, and a document in which
    the first copy stays.  The first copy is in the document with the smallest ``doc_id``; a
    passage repeated only inside one document is left alone, as are passages of
    fewer than ``least_words`` words.  Null and empty texts have no passages.
    """
    cores = stored(
        _joined(
            repeated_paragraphs(docs, similarity),
            F.min_by("kept", "first_word").alias("head"),
            F.max_by("kept", "end_word").alias("tail"),
        ),
        "repeated-paragraphs",
    )
    spans = cores.drop("head", "tail").unionByName(_continued(docs, cores))
    return _joined(spans).where(F.col("end_word") - F.col("first_word") >= least_words).drop("row")


def cut_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """``docs`` with the characters ``start`` to ``end`` of each passage taken out of ``text``.

    Documents without a passage stay as they are, and all columns stay.
    """
    spans = passages.groupBy("doc_id", "text_key").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("cuts"))
    text = F.col("doc.text")
    left = F.aggregate(
        "cuts",
        F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("text")),
        lambda s, x: F.struct(
            x["end"].alias("at"),
            F.concat(s["text"], F.substring(text, (s["at"] + 1).cast("int"), (x["start"] - s["at"]).cast("int"))).alias("text"),
        ),
        lambda s: F.concat(s["text"], F.substring(text, (s["at"] + 1).cast("int"), F.length(text))),
    )
    # Packed into one column, so that no name among those of ``docs`` matters.
    packed = docs.select(F.struct(*docs.columns).alias("doc")).withColumn("key", F.xxhash64("doc.text"))
    joined = packed.join(spans, F.expr("doc.doc_id <=> doc_id and key = text_key"), "left")
    whole = [F.col("doc")[c].alias(c) for c in docs.columns if c != "text"]
    cut = joined.select(*whole, F.when(F.col("cuts").isNull(), text).otherwise(left).alias("text"))
    return cut.select(*docs.columns)
