"""Fingerprints against the whole shingle sets of made-up texts."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from medrecon.llm import fingerprints as P


def shingle_set(text, size=5):
    words = (text or "").lower().split()
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def test_estimates_are_close_to_whole_sets(spark):
    rng = random.Random(1)
    pairs = [(None, ""), (" \t\n", None), ("one", "ONE "), ("one", "two"), ("", "a b c d e f"), ("a b " * 500, "a b " * 9)]
    for n in (6, 40, 400, 3000, 60_000):
        words = [f"w{rng.randrange(9999)}" for _ in range(n)]
        for cut in (0, n // 9, n // 2):
            pairs.append((" ".join(words), "\n".join(words[cut:] + ["new"] * (cut // 3))))
    frame = spark.createDataFrame([(i, *p, "x") for i, p in enumerate(pairs)], "i int, a string, b string, words string")
    sketched = frame.select("i", P.fingerprint(F.col("a")).alias("a"), P.fingerprint(F.col("b")).alias("b"))
    a, b = F.col("a"), F.col("b")
    rows = sketched.select("i", P.resemblance(a, b), P.containment(a, b), P.distinct_shingles(a), F.size("a"), a == b).collect()
    for i, alike, held, distinct, kept, equal in rows:
        x, y = map(shingle_set, pairs[i])
        assert abs(alike - (len(x & y) / len(x | y) if x | y else 1)) < 0.15
        assert abs(held - (len(x & y) / len(x) if x else 1)) < 0.25
        assert abs(distinct - len(x)) <= 0.3 * len(x) * (len(x) >= P.K)
        assert kept == min(len(x), P.K)
        assert equal or x != y


def test_parts_merge_into_the_whole(spark):
    words = [f"w{i % 700}" for i in range(3000)]
    whole = " ".join(words)
    parts = [(1, " ".join(words[i : i + 104])) for i in range(0, 3000, 100)] + [(None, "no key here at all"), (2, None)]
    frame = spark.createDataFrame(parts, "part long, text string").withColumn("fingerprint", P.fingerprint(F.col("text")))
    merged = {r.part: r.fingerprint for r in P.merge_groups(frame, "part").collect()}
    expected = spark.createDataFrame([(whole,)], "text string").select(P.fingerprint(F.col("text"))).first()[0]
    assert merged[1] == expected
    assert len(merged[None]) == 1
    two = frame.where("part = 1").limit(1).select(P.merge(F.col("fingerprint"), F.col("fingerprint"))).first()[0]
    assert two == sorted(two)


def test_revision_report(spark):
    schema = "doc_id long, text string, edited string, own string"
    rows = [(1, "a b c d e f g h", "a b c d e f g x", "o"), (2, None, None, "o"), (3, "Ünï", "Ünï", None)]
    frame = spark.createDataFrame(rows, schema).drop("own")
    known = frame.withColumn("fingerprint", P.fingerprint(F.col("text"))).withColumn("next_fingerprint", P.fingerprint(F.lit("z")))
    got = {r.doc_id: r for r in P.revision_report(known).collect()}
    assert (got[1].n_chars, got[2].n_chars, got[3].n_chars) == (15, 0, 3)
    assert got[1].near_edited == 3 / 5
    assert got[2].near_edited == got[3].near_edited == 1
    assert got[1].near_next == 0
    assert got[3].fingerprint == got[3].edited_fingerprint
    assert P.revision_report(known.limit(0)).count() == 0
