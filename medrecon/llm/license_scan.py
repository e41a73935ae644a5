"""Licence phrases and notices in documents, found by voting on diagonals.

Every run of three words of a document is joined to the places where the same run stands in a
template.  The difference of the two positions is a diagonal: all runs of one copy of a
template vote for the same diagonal, whatever else the document holds.  A copy with a few
changed words votes for neighbouring diagonals, which are merged.  The span is then verified: its
runs have to cover the template, each place of it counting once, within about its length.
Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Words: runs of letters, digits and all characters outside ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
GRAM = 3

#: Phrases that must stand word for word, and their labels.
PHRASES = [
    ("under the mit license", "mit"),
    ("apache license version 2", "apache-2"),
    ("cc by nc", "cc-by-nc"),
]
#: Longer notices, which may differ from a document's text in some words.
NOTICES = [
    ("gnu general public license version 3", "gpl-3"),
    ("gnu general public license version 2", "gpl-2"),
    ("gnu lesser general public license", "lgpl"),
    ("mozilla public license version 2 0", "mpl-2"),
    ("creative commons attribution 4 0 international license", "cc-by"),
    ("creative commons attribution sharealike 4 0 international license", "cc-by-sa"),
    (
        "permission is hereby granted free of charge to any person obtaining a copy of this "
        "software and associated documentation files to deal in the software without restriction",
        "mit",
    ),
    (
        "redistribution and use in source and binary forms with or without modification are "
        "permitted provided that the following conditions are met",
        "bsd",
    ),
    (
        "unless required by applicable law or agreed to in writing software distributed under "
        "the license is distributed on an as is basis without warranties or conditions of any kind",
        "apache-2",
    ),
]


def _words(text: Column) -> Column:
    # lower() also changes letters outside ASCII; none of those becomes a letter of a template.
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(WORD), F.lit(0))


def _grams(words: str) -> Column:
    """``array<struct<pos, gram>>`` of all runs of three words."""
    w = F.col(words)
    starts = F.when(F.size(w) >= GRAM, F.sequence(F.lit(0), F.size(w) - GRAM)).otherwise(
        F.array().cast("array<int>")
    )
    return F.transform(
        starts,
        lambda i: F.struct(
            i.alias("pos"), F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)).alias("gram")
        ),
    )


def scan_licenses(
    docs: DataFrame,
    phrases: list[tuple[str, str]] = PHRASES,
    notices: list[tuple[str, str]] = NOTICES,
    coverage: float = 0.8,
    slack: int = 3,
) -> DataFrame:
    """Licence labels per document from columns ``doc_id`` and ``text``.

    Returns ``doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score``:
    the number of places where a phrase stands word for word, the first and last word (from 0)
    at which one starts, the labels of those phrases, all labels, and the best share of a
    template found (1 for a phrase, 0 without any label).  A notice counts when at least
    ``coverage`` of its runs stand in a span on diagonals at most ``slack`` words apart, however often
    each run is repeated there.  Null text is
    empty, each input row gives one row even if a ``doc_id`` repeats, and templates need at
    least three words.  The templates come as Python lists, so their table is always small
    enough to broadcast.
    """
    spark = docs.sparkSession
    listed = [(i, label, text, i < len(phrases)) for i, (text, label) in enumerate(phrases + notices)]
    known = spark.createDataFrame(listed, "template int, label string, text string, exact boolean")
    known = known.withColumn("words", _words(F.col("text"))).withColumn("grams", _grams("words"))
    templates = known.select(
        "template", "label", "exact", F.size("grams").alias("size"), F.inline("grams").alias("at", "gram")
    )
    # Each document also sends one marker that always matches, with its word count as position,
    # so that documents without any licence stay in the result.
    marker = spark.range(1).selectExpr(
        "-1 template", "string(null) label", "true exact", "1 size", "0 at", "0L gram"
    )
    mark = lambda n: F.array(F.struct(n.alias("pos"), F.lit(0).cast("long").alias("gram")))
    votes = (
        docs.select("doc_id", _words(F.col("text")).alias("words"))
        .withColumn("row", F.monotonically_increasing_id())
        .select("row", "doc_id", F.inline(F.concat(mark(F.size("words")), _grams("words"))))
        .join(F.broadcast(templates.unionByName(marker)), "gram")
        .groupBy("row", "doc_id", "template", "label", "exact", "size", (F.col("pos") - F.col("at")).alias("start"))
        .agg(F.collect_set("at").alias("places"))
    )
    order = Window.partitionBy("row", "doc_id", "template").orderBy("start")
    apart = F.col("exact") | (F.col("start") - F.lag("start", 1, -(2**30)).over(order) > slack)
    spans = (
        votes.withColumn("opens", F.when(apart, 1).otherwise(0))
        .withColumn("span", F.sum("opens").over(order))
        .groupBy("row", "doc_id", "template", "label", "exact", "size", "span")
        .agg(
            F.min("start").alias("start"),
            (F.size(F.array_distinct(F.flatten(F.collect_list("places")))) / F.col("size")).alias("found"),
            (F.max(F.col("start") + F.array_max("places")) - F.min(F.col("start") + F.array_min("places"))).alias("reach"),
        )
        .where(F.when(F.col("exact"), F.col("found") == 1).otherwise(F.col("found") >= coverage))
        .where(F.col("exact") | (F.col("reach") < F.col("size") + slack))
    )
    base = F.col("exact") & F.col("label").isNotNull()
    join = lambda c: F.array_join(F.array_sort(F.collect_set(c)), ",")
    return (
        spans.groupBy("row", "doc_id")
        .agg(
            F.max(F.when(F.col("template") == -1, F.col("start"))).cast("long").alias("n_words"),
            F.count(F.when(base, 1)).alias("n_base"),
            F.min(F.when(base, F.col("start"))).cast("long").alias("first_word"),
            F.max(F.when(base, F.col("start"))).cast("long").alias("last_word"),
            join(F.when(base, F.col("label"))).alias("base_labels"),
            join(F.col("label")).alias("labels"),
            F.coalesce(F.max(F.when(F.col("label").isNotNull(), F.col("found"))), F.lit(0.0)).alias("score"),
        )
        .drop("row")
    )
