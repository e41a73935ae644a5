"""Passages pasted into unrelated texts, with one word changed; all texts are made up for the test."""

from __future__ import annotations

import random

import numpy as np

from medrecon.llm.paragraph_dedup import AGAIN, cut_passages, followed, repeated_passages


def test_passages_with_a_changed_word_are_cut_whole(spark):
    rng = random.Random(11)
    words = lambda n: [f"w{rng.randrange(20000)}" for _ in range(n)]
    rows, planted = [], {}
    for size in (51, 60, 70):
        for _ in range(100):
            passage, before, after = words(size), words(rng.randrange(30, 90)), words(rng.randrange(30, 90))
            edited = [*passage[: size // 2], "changed", *passage[size // 2 + 1 :]]
            doc = len(rows)
            rows += [(doc, " ".join(words(40) + passage + words(40))), (doc + 1, " ".join(before + edited + after))]
            planted[doc + 1] = (size, len(before), len(before) + size)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = repeated_passages(docs)
    spans = {r.doc_id: (r.first_word, r.end_word) for r in found.collect()}
    assert spans.keys() <= planted.keys()
    for size in (51, 60, 70):
        whole = [spans.get(doc) == (a, b) for doc, (n, a, b) in planted.items() if n == size]
        assert sum(whole) >= 90
    left = {r.doc_id: r.text.split() for r in cut_passages(docs, found).collect()}
    for doc, (a, b) in spans.items():
        text = rows[doc][1].split()
        assert left[doc] == text[:a] + text[b:]


def test_words_are_followed_across_single_edits():
    def reach(one, other):
        pad = lambda x, empty: np.array([[*map(ord, x), *[empty] * (40 - len(x))]])
        return int(followed(pad(one, -1), pad(other, -2))[0])

    assert AGAIN == 4
    assert reach("abcdefgh", "abcdefgh") == 8
    assert reach("abcXefghi", "abcdefghi") == 9
    assert reach("abcXdefg", "abcdefg") == 8
    assert reach("abcefgh", "abcdefgh") == 7
    assert reach("abcXefg", "abcdefg") == 3
    assert reach("abcXYfghij", "abcdefghij") == 3
    assert reach("", "abc") == 0


def test_passages_of_odd_rows(spark):
    """Made-up rows: missing ids and texts, repeated rows, a very long text and an empty table."""
    rng = random.Random(12)
    words = lambda n: " ".join(f"w{rng.randrange(20000)}" for _ in range(n))
    passage = words(80)
    long = f"{words(60000)} {passage} {words(60000)}"
    rows = [(None, passage), (1, None), (2, ""), (3, passage), (3, passage), (4, long), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = repeated_passages(docs).collect()
    assert [(r.doc_id, r.first_word, r.end_word, r.kept_doc_id) for r in found] == [(4, 60000, 60080, 3)]
    assert repeated_passages(docs.limit(0)).count() == 0
