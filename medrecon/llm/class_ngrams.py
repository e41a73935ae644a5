"""Class-based bigram language model (Brown et al., 1992) over a whole corpus.

Words fall into classes; a text's probability is the product of class transitions and of the
probabilities with which classes emit words.  Classes come from exchange clustering: a word
moves to the class that raises the likelihood of the corpus most, until few words move.

The most frequent words are clustered first, one by one, while all others stand in groups by
their last two bytes.  Then each of the others, however rare, moves to the class that the words
beside it fit best.  Only words that no training text holds get the class of their ending.
Counts are taken over all training texts with Spark; only tables of a fixed size (counts of
neighbouring types, a dictionary of frequent words) reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medrecon.llm.words import Words, lists, mix, slices, split_words
from medrecon.sources.storage import stored

#: Words clustered first, endings that stand for the others meanwhile, and the number of classes.
TOP_WORDS, ENDINGS, CLASSES = 1023, 256, 48
#: Words whose counts and classes travel to every task; those of all others are joined.
DICTIONARY = 200_000
TYPES = TOP_WORDS + ENDINGS + 1
END = TYPES - 1
#: Tokens counted at once in a task.
BUFFER = 4_000_000


def _endings(words: Words) -> np.ndarray:
    last = words.data[words.ends - 1].astype(np.uint64)
    second = words.data[np.maximum(words.ends - 2, words.starts)].astype(np.uint64)
    return (mix(last * np.uint64(256) + second) % np.uint64(ENDINGS)).astype(np.int64)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def counted(parts: list[np.ndarray]) -> pa.RecordBatch:
        word, n = np.unique(np.concatenate(parts), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(n)], ["word", "n"])

    parts, held = [], 0
    for batch in batches:
        for piece in slices(batch):
            words = split_words(piece.column("text"))
            parts.append(words.hashes)
            held += len(words.hashes)
            if held >= BUFFER:
                yield counted(parts)
                parts, held = [], 0
    if held:
        yield counted(parts)


@dataclass
class Lookup:
    """Frequent words, sorted by hash, with their counts and a type or class (-1: none)."""

    words: np.ndarray
    counts: np.ndarray
    types: np.ndarray

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count (-1 if not in the dictionary) and type (-1 if none) of every word."""
        if not len(self.words):
            return np.full(len(hashes), -1), np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        known = self.words[at] == hashes
        return np.where(known, self.counts[at], -1), np.where(known, self.types[at], -1)


def _sequence(words: Words, types: np.ndarray, end: int) -> np.ndarray:
    """Types of all texts of a slice, each followed by the end."""
    n = len(words.rows) - 1
    out = np.full(len(types) + n, end)
    out[np.arange(len(types)) + np.repeat(np.arange(n), np.diff(words.rows))] = types
    return out


def _typed(lookup: Lookup, words: Words) -> np.ndarray:
    types = lookup.find(words.hashes)[1]
    return _sequence(words, np.where(types < 0, TOP_WORDS + _endings(words), types), END)


def _count_neighbours(lookup: Lookup):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(TYPES * TYPES, np.int64)
        for batch in batches:
            for piece in slices(batch):
                line = _typed(lookup, split_words(piece.column("text")))
                before = np.concatenate([[END], line[:-1]])
                total += np.bincount(before * TYPES + line, minlength=len(total))
        pair = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(total[pair])], ["pair", "n"])

    return count


def exchange(neighbours: np.ndarray, classes: int, sweeps: int = 8) -> np.ndarray:
    """Class of every type, from the matrix of how often one type follows another.

    Starts with the most frequent types dealt out in turn.  Every sweep takes each type out of
    its class and puts it where the likelihood of the corpus is highest; ties keep the lower
    class.  Stops early when fewer than one type in 200 moves.
    """
    log = lambda x: x * np.log(np.maximum(x, 1.0))
    counts = neighbours.astype(float)
    order = np.argsort(-counts.sum(0), kind="stable")
    of = np.empty(len(counts), np.int64)
    of[order] = np.arange(len(order)) % classes
    member = np.eye(classes)[of]
    after, before = counts @ member, counts.T @ member
    table = member.T @ after
    for _ in range(sweeps):
        moved = 0
        for w in order:
            old, own = of[w], counts[w, w]
            right, left = after[w].copy(), before[w].copy()
            right[old] -= own
            left[old] -= own
            table[old] -= right
            table[:, old] -= left
            table[old, old] -= own
            # Steps to and from the type stay in the totals of the other classes wherever it goes.
            rows, columns = table.sum(1) + left, table.sum(0) + right
            gain = (log(table + right) - log(table)).sum(1) + (log(table.T + left) - log(table.T)).sum(1)
            here = np.diag(table)
            gain += log(here + right + left + own) - log(here + right) - log(here + left) + log(here)
            gain -= log(rows + right.sum() + own) - log(rows) + log(columns + left.sum() + own) - log(columns)
            new = int(np.argmax(gain))
            table[new] += right
            table[:, new] += left
            table[new, new] += own
            if new != old:
                of[w] = new
                after[:, old] -= counts[:, w]
                after[:, new] += counts[:, w]
                before[:, old] -= counts[w]
                before[:, new] += counts[w]
                moved += 1
        if moved * 200 < len(order):
            break
    return of


def _count_beside(lookup: Lookup, classes: np.ndarray):
    """For every word without a type of its own: how often each class stands before and after it.

    A count ``n`` of class ``c`` is the number ``n * 2 * CLASSES + c``, plus ``CLASSES`` if after."""

    def counted(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        hashes, before, after = (np.concatenate(x) for x in zip(*parts, strict=True))
        word, row = np.unique(hashes, return_inverse=True)
        row *= 2 * CLASSES
        place, n = np.unique(np.concatenate([row + before, row + CLASSES + after]), return_counts=True)
        lengths = np.bincount(place // (2 * CLASSES), minlength=len(word))
        beside = lists(n * 2 * CLASSES + place % (2 * CLASSES), lengths)
        return pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), beside], ["word", "beside"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch in batches:
            for piece in slices(batch):
                words = split_words(piece.column("text"))
                line = _typed(lookup, words)
                kinds = classes[line].astype(np.uint8)
                at = np.flatnonzero((line >= TOP_WORDS) & (line != END))
                # The end closes every text, so the first word of the next one follows it.
                before = np.where(at > 0, kinds[at - 1], classes[END]).astype(np.uint8)
                hashes = words.hashes[lookup.find(words.hashes)[1] < 0]
                parts.append((hashes, before, kinds[at + 1]))
                held += len(at)
                if held >= BUFFER // 2:
                    yield counted(parts)
                    parts, held = [], 0
        if held:
            yield counted(parts)

    return count


def _choose(table: np.ndarray):
    """Puts every word where its neighbours are most probable, given how often class follows class."""
    steps = np.log(_smoothed(table))
    fits = np.concatenate([steps, steps.T])
    size = np.log(table.sum(0) + 1)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            beside = batch.column("beside")
            values = beside.flatten().to_numpy(zero_copy_only=False)
            row = np.repeat(np.arange(batch.num_rows), beside.value_lengths().to_numpy(zero_copy_only=False))
            place = row * 2 * CLASSES + values % (2 * CLASSES)
            counts = np.bincount(place, values // (2 * CLASSES), batch.num_rows * 2 * CLASSES)
            counts = counts.reshape(-1, 2 * CLASSES)
            n = counts[:, :CLASSES].sum(1)
            best = np.argmax(counts @ fits - n[:, None] * size, 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("word"), pa.array(n.astype(np.int64)), pa.array(best)], ["word", "n", "class"]
            )

    return choose


def _smoothed(table: np.ndarray) -> np.ndarray:
    """Probability of every class after every other, from the counts of such steps."""
    share = (table.sum(0) + 1) / (table.sum() + CLASSES)
    return (table + 10 * share) / (table.sum(1, keepdims=True) + 10)


@dataclass
class WordClasses:
    """The classes of all words, and what else scoring needs besides the steps between classes.

    ``words`` holds every training word (``word, n, class``), ``lookup`` the frequent ones.
    ``endings`` are the classes of unseen words and ``end`` that of a text's end.  A word seen
    ``n`` times has the share ``(n + 1) / 10 ** sizes[class]`` of its class, and so has the end;
    unseen words of one ending share that of a word seen zero times.
    """

    words: DataFrame
    lookup: Lookup
    endings: np.ndarray
    end: int
    sizes: np.ndarray
    texts: int
    tokens: int
    distinct: int


def _dictionary(words: DataFrame, least: int, column: str) -> Lookup:
    """Words from a step of counts on, with one of their columns."""
    frequent = words.where(_step() >= least).select("word", "n", F.col(column).alias("type")).toArrow()
    hashes = frequent["word"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    return Lookup(hashes[order], frequent["n"].to_numpy()[order], frequent["type"].to_numpy()[order])


def _step() -> Column:
    """Counts in steps of an eighth of a power of two."""
    return F.floor(F.log2("n") * 8)


def cluster_words(texts: DataFrame) -> WordClasses:
    """Classes of all words of ``texts`` (column ``text``)."""
    counts = stored(
        texts.select("text")
        .mapInArrow(_count_words, "word long, n long")
        .groupBy("word")
        .agg(F.sum("n").alias("n")),
        "word-counts",
    )
    # The lowest step that keeps the dictionary small.
    sizes = counts.groupBy(_step().alias("step")).agg(F.count("*").alias("size")).collect()
    least, size = 0, sum(r["size"] for r in sizes)
    for r in sorted(sizes, key=lambda r: r["step"]):
        if size <= DICTIONARY:
            break
        least, size = r["step"] + 1, size - r["size"]
    lookup = _dictionary(counts, least, "n")
    top = np.lexsort((lookup.words, -lookup.counts))[:TOP_WORDS]
    lookup.types = np.full(len(lookup.words), -1)
    lookup.types[top] = np.arange(len(top))

    pairs = (
        texts.select("text")
        .mapInArrow(_count_neighbours(lookup), "pair long, n long")
        .groupBy("pair")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    neighbours = np.zeros(TYPES * TYPES, np.int64)
    neighbours[pairs["pair"].to_numpy()] = pairs["n"].to_numpy()
    neighbours = neighbours.reshape(TYPES, TYPES)
    classes = exchange(neighbours, CLASSES)
    member = np.eye(CLASSES)[classes]

    first = pa.table(
        {"word": lookup.words[top].view(np.int64), "n": lookup.counts[top], "class": classes[: len(top)]}
    )
    words = stored(
        texts.select("text")
        .mapInArrow(_count_beside(lookup, classes), "word long, beside array<long>")
        .groupBy("word")
        .agg(F.flatten(F.collect_list("beside")).alias("beside"))
        .mapInArrow(_choose(member.T @ neighbours @ member), "word long, n long, class long")
        .unionByName(texts.sparkSession.createDataFrame(first)),
        "word-classes",
    )
    endings, end = classes[TOP_WORDS:END], int(classes[END])
    ends, tokens = int(neighbours[:, END].sum()), int(neighbours.sum())
    shares = np.bincount(endings, minlength=CLASSES)
    shares[end] += ends + 1
    for kind, n in words.groupBy("class").agg(F.sum(F.col("n") + 1)).collect():
        shares[kind] += n
    return WordClasses(
        words,
        _dictionary(words, least, "class"),
        endings,
        end,
        np.log10(np.maximum(shares, 1)),
        ends,
        tokens,
        sum(r["size"] for r in sizes) + (tokens > 0),
    )


# Texts as classes -------------------------------------------------------------------------------


def _binary(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data.astype(np.uint8))]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def _bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All values of a binary column in one array, and where each starts and the last one ends."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def _classify(lookup: Lookup, by_ending: np.ndarray, end: int):
    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch):
                words = split_words(piece.column("text"))
                counts, kinds = lookup.find(words.hashes)
                missing = counts < 0
                line = _sequence(words, np.where(missing, by_ending[_endings(words)], kinds), end)
                lengths = np.diff(words.rows)
                row = np.repeat(np.arange(piece.num_rows), lengths)
                per_row = lambda x, row=row, n=piece.num_rows: np.bincount(row, x, minlength=n)
                at = np.flatnonzero(missing)
                offsets = np.concatenate([[0], np.cumsum(per_row(missing))]).astype(np.int32)
                rare = pa.StructArray.from_arrays(
                    [pa.array((at - words.rows[row[at]]).astype(np.int32)), pa.array(words.hashes[at].view(np.int64))],
                    ["at", "word"],
                )
                columns = [piece.column(c) for c in ("row", "doc_id", "held_out")]
                columns += [pa.array(per_row(counts > 0).astype(np.int64)), pa.array(per_row(np.log10(np.maximum(counts, 0) + 1.0)))]
                columns += [_binary(line, lengths + 1), pa.ListArray.from_arrays(pa.array(offsets), rare)]
                yield pa.RecordBatch.from_arrays(
                    columns, ["row", "doc_id", "held_out", "n_known", "own", "line", "rare"]
                )

    return classify


def _fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Puts the classes of rare words, ``256 * place + class`` each, into the lines."""
    for batch in batches:
        line, bounds = _bytes(batch.column("line"))
        found = batch.column("found")
        values = found.flatten().to_numpy(zero_copy_only=False)
        lengths = pc.fill_null(found.value_lengths(), 0).to_numpy(zero_copy_only=False)
        line = line.copy()
        line[np.repeat(bounds[:-1], lengths) + values // 256] = values % 256
        names = ["doc_id", "held_out", "n_known", "own"]
        columns = [*(batch.column(c) for c in names), _binary(line, np.diff(bounds))]
        yield pa.RecordBatch.from_arrays(columns, [*names, "line"])


def class_lines(docs: DataFrame, model: WordClasses) -> DataFrame:
    """Every text of ``docs`` (``doc_id, held_out, text``) as the classes of its words and its end.

    ``line`` has one byte for each.  ``n_known`` counts words seen in training, and ``own`` sums
    the logarithms of all words' counts plus one."""
    kind = dict(docs.dtypes)["doc_id"]
    columns = f"doc_id {kind}, held_out boolean, n_known long, own double, line binary"
    lines = stored(
        docs.withColumn("row", F.monotonically_increasing_id()).mapInArrow(
            _classify(model.lookup, model.endings, model.end),
            f"row long, {columns}, rare array<struct<at: int, word: long>>",
        ),
        "frequent-words",
    )
    # Words outside the dictionary are each too rare to make a hot key.
    rare = (
        lines.select("row", F.inline("rare"))
        .join(model.words, "word")
        .groupBy("row")
        .agg(
            F.collect_list(F.col("at").cast("long") * 256 + F.col("class")).alias("found"),
            F.sum(F.log10(F.col("n") + 1)).alias("more"),
        )
    )
    whole = lines.join(rare, "row", "left").select(
        "doc_id",
        "held_out",
        (F.col("n_known") + F.coalesce(F.size("found"), F.lit(0))).alias("n_known"),
        (F.col("own") + F.coalesce("more", F.lit(0.0))).alias("own"),
        "line",
        F.coalesce("found", F.array().cast("array<long>")).alias("found"),
    )
    return stored(whole.mapInArrow(_fill, columns), "class-lines")


def class_steps(lines: DataFrame, end: int) -> np.ndarray:
    """Probability of every class after every other, learned from lines of classes."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES * CLASSES, np.int64)
        for batch in batches:
            line = _bytes(batch.column("line"))[0].astype(np.int64)
            total += np.bincount(np.concatenate([[end], line])[:-1] * CLASSES + line, minlength=len(total))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["pair", "n"])

    table = np.zeros(CLASSES * CLASSES)
    counts = lines.select("line").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n"))
    for pair, n in counts.collect():
        table[pair] = n
    return _smoothed(table.reshape(CLASSES, CLASSES))


def _score(steps: np.ndarray, model: WordClasses):
    values = np.log10(steps) - model.sizes
    end, ends = model.end, model.texts
    unit = np.log10(model.tokens + model.distinct + 1.0)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            line, bounds = _bytes(batch.column("line"))
            n_tokens = np.diff(bounds)
            own = batch.column("own").to_numpy() + np.log10(ends + 1.0)
            total = own + np.add.reduceat(values[np.concatenate([[end], line])[:-1], line], bounds[:-1])
            known = batch.column("n_known").to_numpy() + (ends > 0)
            columns = [batch.column("doc_id"), batch.column("held_out")]
            columns += [pa.array(x) for x in (n_tokens, known, own - unit * n_tokens, total)]
            yield pa.RecordBatch.from_arrays(
                columns, ["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score"]
            )

    return score


def score_texts(docs: DataFrame, held_out: str) -> DataFrame:
    """Scores the whole text of every document with a model of those that are not held out.

    ``docs`` has ``doc_id`` and ``text``; ``held_out`` is a SQL condition (null counts as false).
    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score,
    perplexity``: tokens are words (A-Z lower-cased, split at white space) and one end;
    ``base_score`` is the log10 probability under add-one word counts, ``score`` under the class
    model, whose perplexity per token follows.  Null text is empty, and repeated rows are
    scored one by one.
    """
    marked = docs.select("doc_id", "text", F.coalesce(F.expr(held_out), F.lit(False)).alias("held_out"))
    model = cluster_words(marked.where("not held_out"))
    lines = class_lines(marked, model)
    steps = class_steps(lines.where("not held_out"), model.end)
    kind = dict(docs.dtypes)["doc_id"]
    scored = lines.mapInArrow(
        _score(steps, replace(model, words=None)),
        f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, base_score double, score double",
    )
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")).alias("perplexity"),
    )
