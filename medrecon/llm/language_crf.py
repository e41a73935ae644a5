"""Language of whole texts by a linear-chain conditional random field over their words.

Every word gets a score per language from its spelling: the word itself, its first and last
letters, and all runs of three bytes.  Learned transitions tie neighbouring words together, and
forward-backward gives each word's posterior, so a passage in another language is told apart
from the text around it.  The language of a text is the one with the highest mean posterior.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from medrecon.llm.words import Words, mix, slices, split_words

#: Rows of the weight table that features are hashed to.
FEATURES = 1 << 16
#: Labelled texts per language that the weights are fitted on.
TEXTS_PER_LANGUAGE = 150
UNKNOWN = "und"
_GAPS = ~((np.arange(256) >= 128) | ((np.arange(256) >= 97) & (np.arange(256) <= 122)))
_CHAIN = 64


def _split(texts: pa.Array) -> Words:
    return split_words(pc.utf8_lower(texts.cast(pa.large_string())), _GAPS)


def _features(words: Words, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of the chosen words, one after the other, and where each word begins."""
    starts, ends, data = words.starts[chosen], words.ends[chosen], words.data.astype(np.uint64)
    at = lambda i: data[np.clip(i, starts, ends - 1)]
    first, last = at(starts), at(ends - 1)
    fixed = [words.hashes[chosen], first * 256 + at(starts + 1), last * 256 + at(ends - 2)]
    fixed += [fixed[1] * 256 + at(starts + 2), fixed[2] * 256 + at(ends - 3)]
    grams = np.maximum(ends - starts - 2, 0)
    sizes = grams + len(fixed)
    begins = np.cumsum(sizes) - sizes
    out = np.empty(sizes.sum(), np.uint64)
    for k, value in enumerate(fixed):
        out[begins + k] = mix(value + np.uint64(k * 0x9E3779B97F4A7C15 % 2**64))
    owner = np.repeat(np.arange(len(starts)), grams)
    step = np.arange(len(owner)) - np.repeat(np.cumsum(grams) - grams, grams)
    byte = starts[owner] + step
    run = (data[byte] * 256 + data[byte + 1]) * 256 + data[byte + 2] if len(byte) else byte.astype(np.uint64)
    out[begins[owner] + len(fixed) + step] = mix(run + np.uint64(1 << 40))
    return (out % np.uint64(FEATURES)).astype(np.int64), begins


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray

    def word_scores(self, words: Words) -> np.ndarray:
        """Score of every word for every language; equal words are scored once."""
        if not len(words.hashes):
            return np.zeros((0, len(self.languages)))
        _, chosen, back = np.unique(words.hashes, return_index=True, return_inverse=True)
        numbers, begins = _features(words, chosen)
        return np.add.reduceat(self.weights[numbers], begins)[back]


def _posteriors(
    scores: np.ndarray, rows: np.ndarray, transitions: np.ndarray, pairs: np.ndarray | None = None
) -> np.ndarray:
    """Forward-backward over all texts at once, longest first, one word of each per step.

    Adds the expected number of each transition between neighbouring words to ``pairs``."""
    size = np.diff(rows)
    order = np.argsort(-size, kind="stable")
    start, size = rows[:-1][order], size[order]
    active = len(size) - np.searchsorted(size[::-1], np.arange(size[0] if len(size) else 0), side="right")
    factor = np.exp(scores - scores.max(1, keepdims=True))
    step = np.exp(transitions)
    forward = np.empty_like(factor)
    state = np.ones((len(size), factor.shape[1]))
    for t, n in enumerate(active):
        at = start[:n] + t
        state = (state[:n] @ step if t else state[:n]) * factor[at]
        state /= state.sum(1, keepdims=True)
        forward[at] = state
    state = np.ones((len(size), factor.shape[1]))
    for t in range(len(active) - 1, -1, -1):
        n = active[t]
        at = start[:n] + t
        both = forward[at] * state[:n]
        forward[at] = both / both.sum(1, keepdims=True)
        coming = state[:n] * factor[at]
        if pairs is not None and t:
            gone = forward[at - 1]  # not yet combined with what follows
            chance = ((gone @ step) * coming).sum(1, keepdims=True)
            pairs += (gone / chance).T @ coming * step
        back = coming @ step.T
        state[:n] = back / back.sum(1, keepdims=True)
    return forward


def fit(texts: list[str], labels: list[str], rounds: int = 40, rate: float = 0.5) -> LanguageModel:
    """Fits weights and transitions by gradient ascent on the likelihood of the labels.

    The texts follow one another as one stream cut into chains of 64 words, so the transitions
    see real changes of language where one text ends and another begins.
    """
    languages = sorted(set(labels))
    k = len(languages)
    model = LanguageModel(languages, np.zeros((FEATURES, k)), np.zeros((k, k)))
    words = _split(pa.array(texts, pa.string()))
    if k < 2 or not len(words.hashes):
        return model
    truth = np.repeat([languages.index(x) for x in labels], np.diff(words.rows))
    _, chosen, back = np.unique(words.hashes, return_index=True, return_inverse=True)
    numbers, begins = _features(words, chosen)
    owner = np.repeat(np.arange(len(begins)), np.diff(np.append(begins, len(numbers))))
    n = len(truth)
    rows = np.append(np.arange(0, n, _CHAIN), n)
    inner = np.setdiff1d(np.arange(1, n), rows)
    seen = np.zeros((k, k))
    np.add.at(seen, (truth[inner - 1], truth[inner]), 1)
    squares, squares_t = np.full((FEATURES, k), 1e-8), np.full((k, k), 1e-8)
    for _ in range(rounds):
        scores = np.add.reduceat(model.weights[numbers], begins)[back]
        expected = np.zeros((k, k))
        posterior = _posteriors(scores, rows, model.transitions, expected)
        error = -posterior
        error[np.arange(n), truth] += 1
        for label in range(k):
            by_word = np.bincount(back, error[:, label], minlength=len(begins))
            slope = np.bincount(numbers, by_word[owner], minlength=FEATURES) / n
            slope -= 1e-7 * model.weights[:, label]
            squares[:, label] += slope**2
            model.weights[:, label] += rate * slope / np.sqrt(squares[:, label])
        slope = (seen - expected) / n - 1e-3 * model.transitions
        squares_t += slope**2
        model.transitions += 0.2 * rate * slope / np.sqrt(squares_t)
    return model


def fit_languages(labelled: DataFrame) -> LanguageModel:
    """Fits on at most ``TEXTS_PER_LANGUAGE`` texts of each ``lang`` of ``doc_id, text, lang``,
    chosen by a hash of ``doc_id``."""
    known = labelled.where("text is not null and lang is not null")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    ids = known.select("doc_id", "lang").withColumn("n", F.row_number().over(order))
    chosen = [r["doc_id"] for r in ids.where(F.col("n") <= TEXTS_PER_LANGUAGE).select("doc_id").distinct().collect()]
    rows = known.where(F.col("doc_id").isin(chosen)).select(F.xxhash64("doc_id").alias("at"), "text", "lang").collect()
    rows.sort()
    return fit([r["text"] for r in rows], [r["lang"] for r in rows])


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """All columns of ``docs`` plus ``lang_pred`` and ``lang_score`` (0 to 1), from ``text`` alone.

    Null text and text without any letter get ``und`` with score 0, as does every text if the
    model knows no language.  Columns of ``docs`` with those two names are replaced.  Whole texts
    are read; equal texts always get equal results, and ties go to the language that sorts first.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch):
                words = _split(piece.column("text"))
                posterior = _posteriors(model.word_scores(words), words.rows, model.transitions)
                sizes = np.diff(words.rows)
                readable = (sizes > 0) & np.array(piece.column("_letters"), bool) & bool(model.languages)
                mean = np.zeros((piece.num_rows, max(1, len(model.languages))))
                if len(posterior):
                    total = np.concatenate([np.zeros((1, posterior.shape[1])), np.cumsum(posterior, 0)])
                    mean[:, : total.shape[1]] = np.diff(total[words.rows], axis=0) / np.maximum(sizes, 1)[:, None]
                best = mean.argmax(1)
                names = [model.languages[i] if ok else UNKNOWN for i, ok in zip(best, readable, strict=True)]
                score = np.where(readable, np.clip(mean.max(1), 0, 1), 0.0)
                kept = piece.drop_columns(["_letters"])
                yield kept.append_column("lang_pred", pa.array(names, pa.string())).append_column(
                    "lang_score", pa.array(score)
                )

    plain = docs.drop("lang_pred", "lang_score")
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    schema = plain.schema.add("lang_pred", "string").add("lang_score", "double")
    return docs.drop("lang_pred", "lang_score").withColumn("_letters", letters).mapInArrow(predict, schema)


def language_runs(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, first_word, end_word, lang``: runs of words labelled with one language.

    Words count from 0, and the end is excluded.  Together the runs of a text hold all of its words;
    a null text, one without words, and every text if the model knows no language have none.
    """

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch):
                words = _split(piece.column("text"))
                if not (len(words.hashes) and model.languages):
                    continue
                label = _posteriors(model.word_scores(words), words.rows, model.transitions).argmax(1)
                row = np.repeat(np.arange(piece.num_rows), np.diff(words.rows))
                begins = np.flatnonzero(np.concatenate([[True], (label[1:] != label[:-1]) | (row[1:] != row[:-1])]))
                ends = np.append(begins[1:], len(label))
                columns = [
                    piece.column("doc_id").take(pa.array(row[begins])),
                    pa.array(begins - words.rows[row[begins]]),
                    pa.array(ends - words.rows[row[begins]]),
                    pa.array([model.languages[i] for i in label[begins]], pa.string()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "first_word", "end_word", "lang"])

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(runs, f"doc_id {kind}, first_word long, end_word long, lang string")
