"""Single cases that are easily got wrong, on made-up rows."""

from __future__ import annotations

import itertools

import numpy as np
from pyspark.sql import functions as F

from medrecon.llm import class_ngrams
from medrecon.llm.chat_format import PART_TYPE, format_chats, parse_turns
from medrecon.llm.embedding_dedup import dedup_embeddings
from medrecon.llm.html_text import extract_main_text
from medrecon.llm.language_crf import _posteriors, fit_languages, language_runs
from medrecon.llm.license_scan import scan_licenses
from medrecon.llm.paragraph_dedup import cut_passages


def test_control_string_across_two_parts(spark):
    parts = [("text", "a<", None, None), ("text", "|end|>b", None, None), ("image", None, "u", 1), ("text", None, None, None)]
    turns = spark.createDataFrame([(1, 0, "user", parts)], f"conv_id long, turn long, role string, parts {PART_TYPE}")
    got = format_chats(turns).select(parse_turns(F.col("formatted"))).first()[0]
    assert [tuple(t) for t in got] == [("user", "a<|end|>b<|image|>")]


def test_repeated_words_are_no_notice(spark):
    texts = ["general public license " * 3, "see the gnu lesser general public license now", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.labels for r in scan_licenses(docs).collect()} == {0: "", 1: "lgpl", 2: ""}


def test_vectors_of_every_length_and_size_link(spark):
    rows = [(i, [1.0, float(i), 0.0], 1) for i in range(0, 30, 10)]
    rows += [(100, [1.0, 0.01], 1), (101, [1.0, 0.02], 1), (102, [1e-170, 0.0], 1), (103, [1e300, 0.0], 1)]
    got = {r.vec_id: r.component_id for r in dedup_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    assert got == {0: 0, 10: 10, 20: 10, 100: 100, 101: 100, 102: 100, 103: 100}


def test_expected_transitions_equal_all_paths():
    rng = np.random.default_rng(1)
    scores, transitions = rng.normal(size=(7, 2)), rng.normal(size=(2, 2))
    rows, pairs, want = np.array([0, 4, 4, 7]), np.zeros((2, 2)), np.zeros((2, 2))
    for a, b in ((0, 4), (4, 7)):
        paths = list(itertools.product(range(2), repeat=b - a))
        weight = [np.exp(sum(scores[a + i, s] for i, s in enumerate(p)) + sum(transitions[s, t] for s, t in itertools.pairwise(p))) for p in paths]
        for path, w in zip(paths, weight, strict=True):
            for s, t in itertools.pairwise(path):
                want[s, t] += w / sum(weight)
    _posteriors(scores, rows, transitions, pairs)
    assert np.allclose(pairs, want)


def test_words_of_a_mixed_text_are_labelled(spark):
    one, two = "the house and the garden with old trees ", "das haus und der garten mit alten bäumen "
    learned = [(i, (one if i % 2 else two) * 3, "en" if i % 2 else "de") for i in range(40)]
    model = fit_languages(spark.createDataFrame(learned, "doc_id long, text string, lang string"))
    docs = spark.createDataFrame([(1, one * 2 + two * 2), (2, None)], "doc_id long, text string")
    assert [tuple(r) for r in language_runs(docs, model).orderBy("first_word").collect()] == [(1, 0, 16, "en"), (1, 16, 32, "de")]


def test_only_the_text_with_the_passage_is_cut(spark):
    docs = spark.createDataFrame([(1, "one two three", "x"), (1, "another text", "y"), (None, "one two three", "z")], "doc_id long, text string, cuts string")
    found = docs.where("cuts = 'x'").select("doc_id", F.xxhash64("text").alias("text_key"), F.lit(4).cast("long").alias("start"), F.lit(8).cast("long").alias("end"))
    got = sorted(tuple(r)[1:] for r in cut_passages(docs, found).collect())
    assert got == [("another text", "y"), ("one three", "x"), ("one two three", "z")]


def test_articles_keep_short_and_oddly_named_paragraphs(spark):
    """Made-up pages: an advert after a short first paragraph, and classes that only contain a telling word."""
    named = "".join(f"<p class='{x}'>about {x}</p>" for x in ("share-price", "social-history", "notice-period", "related-work"))
    pages = [
        f"<nav>Home</nav><article><p>Three short words</p><div class='ad'>{'buy this now ' * 7}</div><p>The rest of it.</p></article>",
        f"<article>{named}<div class='comment-list'>I disagree</div><div class='share buttons'>Tell all</div></article><footer>me</footer>",
    ]
    rows = spark.createDataFrame([(i, "u", x) for i, x in enumerate(pages)], "page_id long, url string, html string")
    assert [r.text for r in extract_main_text(rows).orderBy("page_id").collect()] == [
        "Three short words The rest of it.",
        "about share-price about social-history about notice-period about related-work",
    ]


def test_probabilities_of_all_next_words_sum_to_one(spark):
    # Made-up words, more of them than have a type of their own.
    rng = np.random.default_rng(5)
    words = [f"w{i}" for i in rng.zipf(1.3, 30_000) % 5000]
    texts = [" ".join(words[i : i + 30]) for i in range(0, len(words), 30)]
    docs = spark.createDataFrame([(i, False, t) for i, t in enumerate(texts)], "doc_id long, held_out boolean, text string")
    model = class_ngrams.cluster_words(docs)
    steps = class_ngrams.class_steps(class_ngrams.class_lines(docs, model), model.end)
    table = model.words.toPandas()
    assert len(table) == len(set(words)) > class_ngrams.TOP_WORDS + 500
    # One unseen word in each ending, and the end of the text.
    classes = np.concatenate([table["class"], model.endings, [model.end]])
    counts = np.concatenate([table["n"], np.zeros(class_ngrams.ENDINGS), [model.texts]])
    for before in range(class_ngrams.CLASSES):
        after = steps[before, classes] * (counts + 1) / 10 ** model.sizes[classes]
        assert abs(after.sum() - 1) < 1e-9


def test_rare_words_get_the_class_of_their_own_neighbours(spark, monkeypatch):
    # Made-up words of one ending, each used once: half like "x0" to "x4", half like "y0" to "y4".
    monkeypatch.setattr(class_ngrams, "DICTIONARY", 1500)
    texts = [f"a w{i}zz b" if i % 2 else f"c w{i}zz d" for i in range(2000)]
    texts += [f"a x{i % 5} b" if i % 2 else f"c y{i % 5} d" for i in range(8000)]
    texts += [f"f{i} f{i} f{i}" for i in range(1100)]
    docs = spark.createDataFrame([(i, False, t) for i, t in enumerate(texts)], "doc_id long, held_out boolean, text string")
    model = class_ngrams.cluster_words(docs)
    lines = class_ngrams.class_lines(docs, model).where("doc_id < 2000").collect()
    kinds = [{r.line[1] for r in lines if r.doc_id % 2 == odd} for odd in (0, 1)]
    assert [len(k) for k in kinds] == [1, 1] and kinds[0] != kinds[1]
    assert sum(r.n_known for r in lines) == 3 * 2000
