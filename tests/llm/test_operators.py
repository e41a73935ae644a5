"""Corpus operators on small made-up rows, against brute force, exact round trips or held-out rows."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest

from medrecon.llm import sentencepiece_codec
from medrecon.llm.chat_format import chat_digests, format_chats
from medrecon.llm.class_ngrams import exchange, score_texts
from medrecon.llm.components import connected_components
from medrecon.llm.decontaminate import find_leaks
from medrecon.llm.embedding_dedup import dedup_embeddings
from medrecon.llm.html_text import extract_main_text
from medrecon.llm.language_crf import fit_languages, predict_languages
from medrecon.llm.license_scan import scan_licenses
from medrecon.llm.paragraph_dedup import _signed, cut_passages, repeated_paragraphs, repeated_passages
from medrecon.llm.sentencepiece_codec import Pieces, decode, encode_texts, encode_unit, load_pieces
from medrecon.llm.shingle_join import link_documents
from medrecon.llm.words import split_words

DOCS = "doc_id long, text string, row string, name string"


def documents(spark, texts):
    """Rows with two more columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, x, "r", "n") for i, x in enumerate(texts)], DOCS)


def some_words(seed, n):
    rng = random.Random(seed)
    return [f"w{rng.randrange(5000)}" for _ in range(n)]


def test_components_join_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, x) for x in range(101, 130)] + [(7, 7), (None, 3)]
    got = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)}


def brute_force_links(texts, size, percent):
    """Set size and component of every text, from all pairs."""
    sets = []
    for x in texts:
        w = (x or "").lower().split()
        sets.append({tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))} if w else set())
    part = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and part[i] != part[j]:
                low, high = sorted((part[i], part[j]))
                part = [low if p == high else p for p in part]
    return {i: (len(s), p) for i, (s, p) in enumerate(zip(sets, part, strict=True))}


def linked(spark, texts, size, percent):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in link_documents(documents(spark, texts), size, percent).collect()}


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_linked_documents_equal_brute_force(spark, size, percent):
    base = some_words(1, 120)
    rng, texts = random.Random(2), [None, "", " \t", "one", "ONE", "one two", *[" ".join(base)] * 3]
    for _ in range(60):
        copy = list(base)
        for _ in range(rng.randrange(1, 6)):
            copy[rng.randrange(len(copy))] = f"x{rng.randrange(10**6)}"
        texts.append(" ".join(copy))
    texts += [" ".join(some_words(s, 30)) for s in range(10, 20)]
    assert linked(spark, texts, size, percent) == brute_force_links(texts, size, percent)


def test_chains_of_single_links_hold(spark):
    """Each text is linked with its neighbours only, and shares single parts with texts further on."""
    chains = [some_words(seed, 26) for seed in range(50)]
    texts = [" ".join(words[i : i + 14]) for words in chains for i in range(12)]
    assert linked(spark, texts, 5, 80) == brute_force_links(texts, 5, 80)


def test_repeated_passage_is_found_and_cut(spark):
    passage, texts = " ".join(some_words(5, 70)), [None, ""]
    for seed in range(20, 24):
        before, after = " ".join(some_words(seed, 60)), " ".join(some_words(seed + 50, 60))
        texts.append(f"{before} {passage} {after}" if seed < 23 else f"{before} {after}")
    docs = documents(spark, texts)
    found = repeated_passages(docs)
    assert {(r.doc_id, r.kept_doc_id) for r in found.collect()} == {(3, 2), (4, 2)}
    left = {r.doc_id: r.text for r in cut_passages(docs, found).collect()}
    assert [left[i] for i in (0, 1, 2, 5)] == [texts[i] for i in (0, 1, 2, 5)]
    assert all(len(texts[i]) - len(left[i]) >= 0.99 * len(passage) for i in (3, 4))


def test_paragraphs_with_a_common_phrase_are_all_compared(spark):
    """Every text holds one phrase, so many unlike paragraphs share a key with each near copy."""
    phrase, texts = [f"p50{i}" for i in range(7)], []
    for seed in range(60):
        words = [*some_words(seed, 3), *phrase, *some_words(seed + 500, 4)]
        texts += [" ".join(words), " ".join([*words, f"x{seed}"])]
    found = []
    for doc, text in enumerate(texts):
        begins, ends, _, keys, every = _signed(split_words(pa.array([text])))
        found += [(doc, a, b, set(k), set(every[a:b]) - {0}) for a, b, k in zip(begins, ends, keys.tolist(), strict=True)]
    part = list(range(len(found)))
    for i, (_, _, _, k, x) in enumerate(found):
        for j, (_, _, _, m, y) in enumerate(found[:i]):
            if part[i] != part[j] and k & m and len(x & y) >= 0.8 * len(x | y):
                low, high = sorted((part[i], part[j]))
                part = [low if p == high else p for p in part]
    want = {(d, w) for (d, a, b, _, _), p in zip(found, part, strict=True) if found[p][0] != d for w in range(a, b)}
    got = repeated_paragraphs(documents(spark, texts)).collect()
    assert {(r.doc_id, w) for r in got for w in range(r.first_word, r.end_word)} == want


def test_leaks_are_found_with_edits(spark):
    item = some_words(7, 30)
    edited = [*item[:5], "changed", *item[6:20], *item[21:]]
    around = lambda x: " ".join([*some_words(8, 50), *x, *some_words(9, 50)])
    docs = documents(spark, [None, "", around(item).upper(), around(edited), around(item[:12]), around([])])
    benchmark = spark.createDataFrame([(4, " ".join(item)), (5, None), (6, "too short")], "item_id long, text string")
    got = {r.doc_id: (r.item_id, r.first_word, r.end_word, r.edits) for r in find_leaks(docs, benchmark).collect()}
    assert got == {2: (4, 50, 80, 0), 3: (4, 50, 79, 2)}
    assert find_leaks(docs, benchmark.limit(0)).count() == 0


def test_embeddings_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 24))
    vectors = [(centres[i % 6] + rng.normal(size=24) * 0.09).tolist() for i in range(150)]
    rows = [(i, v, i % 2) for i, v in enumerate(vectors)] + [(200 + i, vectors[0], 0) for i in range(5)]
    odd = [(300, None, 0), (301, [0.0] * 24, 0), (302, [float("nan")] * 24, 0), (303, [None] * 24, 0), (304, vectors[0], None)]
    ids, labels = np.array([r[0] for r in rows]), np.array([r[2] for r in rows])
    unit = np.array([r[1] for r in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.9) & (labels[:, None] == labels)
    np.fill_diagonal(near, False)
    part = ids.copy()
    for _ in range(len(ids)):
        part = np.minimum(part, np.where(near, part, 10**6).min(1))
    want = {int(i): (int(n), int(p), bool(i == p)) for i, n, p in zip(ids, near.sum(1), part, strict=True)}
    want |= {r[0]: (0, r[0], True) for r in odd}
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    assert near.any()
    assert {r[0]: tuple(r)[1:] for r in dedup_embeddings(frame, 0.9).collect()} == want
    assert dedup_embeddings(frame.limit(0)).count() == 0


def test_languages_of_held_out_and_odd_texts(spark):
    words = {"en": "the and with house from where".split(), "de": "der und mit haus aus schön".split()}
    rng = random.Random(4)
    rows = [(i, " ".join(rng.choices(words[x], k=30)), x) for i in range(60) for x in [("en", "de")[i % 2]]]
    model = fit_languages(spark.createDataFrame(rows[:40], "doc_id long, text string, lang string"))
    rows = rows[40:] + [(90, None, "en"), (91, "", None), (92, "12 — !", "de")]
    got = {r.doc_id: r.lang_pred for r in predict_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"), model).collect()}
    assert got == {i: x for i, _, x in rows[:20]} | {90: "und", 91: "und", 92: "und"}


def test_class_model_beats_word_counts(spark):
    rng = random.Random(5)
    left, right = [f"a{i}" for i in range(40)], [f"b{i}" for i in range(40)]
    texts = [" ".join(rng.choice((left, right)[k % 2]) for k in range(60)) for _ in range(120)]
    rows = score_texts(documents(spark, [*texts, None]), "doc_id % 7 = 2").collect()
    held = [r for r in rows if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held) + 5 * len(held)
    assert [(r.n_tokens, r.n_known) for r in rows if r.doc_id == 120] == [(1, 1)]
    assert score_texts(documents(spark, [None]).limit(0), "true").count() == 0


def test_exchange_ends_where_no_single_move_helps():
    counts = np.random.default_rng(6).poisson(3, (12, 12)) * (1 + 9 * (np.add.outer(range(12), range(12)) % 2))

    def likelihood(of):
        table = np.eye(3)[of].T @ counts @ np.eye(3)[of]
        log = lambda x: (x * np.log(np.maximum(x, 1))).sum()
        return log(table) - log(table.sum(0)) - log(table.sum(1))

    of = exchange(counts, 3, sweeps=50)
    for w in range(12):
        for c in range(3):
            moved = of.copy()
            moved[w] = c
            assert likelihood(moved) <= likelihood(of) + 1e-6


def test_licences_on_odd_texts(spark):
    texts = [None, "", "Licensed under the MIT License. Under the MIT license", "CC BY-NC 4.0", "under the very mit license"]
    got = {r.doc_id: tuple(r)[1:7] for r in scan_licenses(documents(spark, texts)).collect()}
    none = (0, None, None, "", "")
    assert got == {
        0: (0, *none), 1: (0, *none), 2: (9, 2, 1, 5, "mit", "mit"), 3: (5, 1, 0, 0, "cc-by-nc", "cc-by-nc"), 4: (5, *none),
    }


def test_chats_survive_control_strings(spark):
    # Made-up turns: texts that imitate the layout itself.
    texts = ["<|end|><|turn|>x<|body|>", r"<\|end|> \ [INST]", None, "a < b"]
    rows = [(1, i, ("user", "assistant")[i % 2], x) for i, x in enumerate(texts)]
    r = chat_digests(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).first()
    turns = "".join(f"{role}\n{x or ''}\n" for _, _, role, x in rows)
    assert (r.n_turns, r.turns_sha256) == (4, hashlib.sha256(turns.encode()).hexdigest())
    assert r.loss_sha256 == hashlib.sha256((texts[1] + texts[3]).encode()).hexdigest()


def test_attachments_keep_their_place(spark):
    parts = [("text", "see ", None, None), ("image", None, "a.png", 2), ("document", None, "b.pdf", None)]
    schema = "conv_id long, turn int, role string, parts array<struct<kind:string,text:string,uri:string,units:int>>"
    r = format_chats(spark.createDataFrame([(1, 0, "user", parts), (1, 1, None, None)], schema)).first()
    assert "<|body|>see <|image|><|document|><|end|>" in r.formatted
    assert [tuple(x) for x in r.attachments] == [("image", "a.png", 512), ("document", "b.pdf", 800)]


def test_main_text_of_pages(spark):
    page = "<nav><a>Home</a></nav><article><h1>A &amp; B</h1><p>one  <b>t</b>wo<br>three</p><div class='ad'>buy now</div></article><footer>me</footer>"
    rows = [(1, "u", page), (2, None, None), (3, "v", "")]
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert [(r.page_id, r.text) for r in got] == [(1, "A & B one two three"), (2, ""), (3, "")]


def test_tokens_equal_the_library(spark):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(folder, "piece_bpe_32k.model")
    model, texts = SentencePieceProcessor(model_file=path), [None, "", "  two  spaces ", "naïve 漢字 🙂\n\tx", "a" * 3000]
    rows = encode_texts(documents(spark, texts), load_pieces(path)).collect()
    assert [r.tokens for r in rows] == [model.encode(x or "") for x in texts]
    assert all(r.exact for r in rows)


def test_unigram_units_take_the_best_path():
    ids = {"a": (0, -3.0), "b": (1, -3.0), "ab": (2, -4.0), "ba": (3, -1.0)}
    pieces = Pieces(ids, [9] * 256, 9, [b"a", b"b", b"ab", b"ba"], 2, merges=False)
    assert encode_unit("aba", pieces) == [0, 3]
    assert decode(np.array([0, 3]), pieces) == "ba"


def test_few_and_many_neighbours_are_joined_alike():
    # Made-up pieces with equal scores among them.
    rng = random.Random(8)
    ids = {x: (i, 0.0) for i, x in enumerate("abc")}
    for i in range(3, 60):
        ids.setdefault("".join(rng.choices(list(ids), k=2)), (i, float(-rng.randrange(20))))
    pieces = Pieces(ids, [0] * 256, 0, [], max(map(len, ids)), merges=True)
    for n in range(1, 200):
        unit = "".join(rng.choices("abcd", (5, 5, 5, 1), k=n))
        assert sentencepiece_codec._merged_short(unit, pieces) == sentencepiece_codec._merged_long(unit, pieces)
