"""Main text of web pages: the best-scoring contiguous region.

A page is read as a sequence of text blocks.  Words score positive or negative by the named
parts of the page they stand in, tags cost a little, and one linear scan finds the contiguous
run of blocks with the highest sum.  The weights of page parts are learned from the pages that
mark their main text with ``<article>`` or ``<main>``.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAIN = {"article", "main"}
#: Elements without readable text of the page.
HIDDEN = {"head", "script", "style", "template", "noscript", "iframe", "svg", "object", "canvas"}
#: Elements that don't end a block of text.
INLINE = set(
    "a abbr b bdi bdo big cite code del dfn em font i ins kbd label mark q s samp small span "
    "strong sub sup time tt u var wbr".split()
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Names of page parts, as elements, classes or ids, that never hold main text.
ASIDE = set(
    "nav footer aside form button select dialog menu ad ads advert advertisement banner breadcrumb "
    "comment comments consent cookie cookies navbar newsletter notice popup promo related share "
    "sidebar social sponsor sponsored subscribe toolbar widget".split()
)
#: Words that may stand beside them in a class or id: ``comment-list``, but not ``share-price``.
FRAMES = set(
    "area bar block bottom box buttons container content form group inner item items left links list main outer "
    "page panel posts right section site top wrap wrapper".split()
)
SECTIONS = MAIN | {"nav", "header", "footer", "aside", "form", "button", "select", "dialog", "menu", "section"}
#: Weight of a part in ``ASIDE`` before anything is learned, and the cost of one tag, in words.
PRIOR, TAG_COST = -4.0, 0.01


class _Blocks(HTMLParser):
    """Collects ``(text, names of enclosing parts, tags before it)`` per block of text."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, frozenset[str], int]] = []
        self.open: list[tuple[str, frozenset[str]]] = []
        self.names: frozenset[str] = frozenset()
        self.hidden = 0
        self.text: list[str] = []
        self.tags = 0

    def flush(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.blocks.append((text, self.names, self.tags))
            self.tags = 0
        self.text = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.text.append(" ")
        elif tag not in INLINE:
            self.flush()
        self.tags += 1
        if tag in VOID:
            return
        self.open.append((tag, self.names))
        self.hidden += tag in HIDDEN
        found = {tag} & SECTIONS
        for key, value in attrs:
            if key in ("class", "id", "role") and value:
                found.update(f".{x}" for x in value.lower().split())
        if found - self.names:
            if tag in INLINE:
                self.flush()
            self.names = self.names | found

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag not in INLINE:
            self.flush()
        if all(tag != x for x, _ in self.open):
            return
        while self.open:
            name, outer = self.open.pop()
            self.hidden -= name in HIDDEN
            if outer != self.names:
                self.flush()
                self.names = outer
            if name == tag:
                break

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.text.append(data)


def blocks(html: str | None) -> list[tuple[str, frozenset[str], int]]:
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.flush()
    return parser.blocks


def _count_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words inside and outside the marked main text, per page part, over the labelled pages."""
    inside, outside = Counter(), Counter()
    for batch in batches:
        for html in batch.column("html"):
            page = blocks(html.as_py())
            if any(names & MAIN for _, names, _ in page):
                for text, names, _ in page:
                    into = inside if names & MAIN else outside
                    into.update(dict.fromkeys(names, text.count(" ") + 1))
    names = sorted(inside.keys() | outside.keys())
    counts = [pa.array([side[x] for x in names], pa.int64()) for side in (inside, outside)]
    yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), *counts], ["part", "inside", "outside"])


def learn_part_weights(pages: DataFrame, most: int = 5000) -> dict[str, float]:
    """Log odds that a word in a named page part is main text, for the ``most`` frequent names."""
    counted = (
        pages.select("html")
        .mapInArrow(_count_parts, "part string, inside long, outside long")
        .groupBy("part")
        .agg(F.sum("inside").alias("inside"), F.sum("outside").alias("outside"))
        .orderBy(F.desc(F.col("inside") + F.col("outside")), "part")
        .limit(most)
    )
    return {r.part: math.log((r.inside + 1) / (r.outside + 1)) for r in counted.collect()}


def _aside(name: str) -> bool:
    """Whether a page part, by its whole name, never holds main text."""
    words = {x for x in re.split(r"[._-]+", name) if x}
    return bool(words & ASIDE) and words <= ASIDE | FRAMES


def _score(names: frozenset[str], weights: dict[str, float]) -> float:
    """Worth of one word, from -1 to 1, by the parts it stands in; the worst part decides."""
    known = [
        min(weights.get(x, 0.0), PRIOR) if _aside(x) else weights.get(x, 0.0)
        for x in names
        if x != "header" or not names & MAIN
    ]
    worst = min(known, default=0.0)
    total = worst if worst <= PRIOR else 1.0 + sum(known)
    return max(-1.0, min(1.0, total))


def main_text(html: str | None, weights: dict[str, float]) -> str:
    """Text of the contiguous region with the highest sum, without the blocks that count against it."""
    # Adverts and the like are left out first, so that one inside an article can't part it.
    page = [x for x in blocks(html) if not any(map(_aside, x[1]))]
    scores = [_score(names, weights) for _, names, _ in page]
    best, region, total, start = 0.0, (0, 0), 0.0, 0
    for i, ((text, _, tags), score) in enumerate(zip(page, scores, strict=True)):
        if total <= 0:
            total, start = 0.0, i
        else:
            total -= TAG_COST * tags
        total += score * (text.count(" ") + 1)
        if total > best:
            best, region = total, (start, i + 1)
    return " ".join(page[i][0] for i in range(*region) if scores[i] > 0)


def extract_main_text(pages: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages`` (``page_id, url, html``).

    ``weights`` are learned from ``pages`` unless given.  White space inside a block becomes one
    space and blocks are joined by one space.  Null or empty html, and pages without main text,
    give an empty text; repeated rows give repeated results; other columns are ignored.
    """
    if weights is None:
        weights = learn_part_weights(pages)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(x.as_py(), weights) for x in batch.column("html")]
            sizes = pa.array(list(map(len, texts)), pa.int64())
            columns = [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), sizes]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])

    kept = pages.select("page_id", "url", "html")
    kinds = dict(kept.dtypes)
    return kept.mapInArrow(extract, f"page_id {kinds['page_id']}, url string, text string, n_chars long")
