"""The conversation trie against one built in memory."""

from __future__ import annotations

import hashlib
import random

import pytest

from medrecon.llm.prefix_trie import MessageQueue, trie_report

TURNS = "conv_id long, turn long, role string, text string, node string, depth long"


def brute_force(conversations):
    """Rows of the report from all openings of all conversations."""
    members, children = {}, {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    for opening in members:
        if opening:
            children.setdefault(opening[:-1], []).append(opening)
    totals, rows = {}, set()
    for opening in sorted(members, key=len, reverse=True):
        below = [totals[c] for c in children.get(opening, [])]
        own = (len(members[opening]) - 1) * len(opening[-1][1]) if opening else 0
        totals[opening] = sum(x for x, _ in below) or 1, own + sum(x for _, x in below)
        ends = sorted(c for c in members[opening] if len(conversations[c]) == len(opening))
        rows.add((
            min(members[opening]), len(opening), min(members[opening[:-1]]) if opening else None, len(members[opening]),
            len(below), *totals[opening], hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest(),
        ))
    return rows


@pytest.mark.parametrize("parts", [1, 4, 1000])
def test_trie_equals_brute_force(spark, parts):
    """Shared openings, copies, a long conversation, one without turns and odd rows, all made up."""
    rng = random.Random(1)
    said = {c: [("user", f"t{rng.randrange(2)}é") for _ in range(rng.randrange(1, 7))] for c in range(60)}
    said |= {c: [("system", "be brief"), ("user", "hi")] for c in range(20000, 20040)}
    said[-5] = [("user", str(i % 3)) for i in range(300)]
    rows = [(c, i, *t, "n", 1) for c, turns in said.items() for i, t in enumerate(turns)]
    said[70] = [("", ""), ("user", "a"), ("user", "a"), ("user", "b")]
    rows += [(70, 5, "user", x, None, None) for x in "aa"] + [(70, None, None, None, "n", 2), (70, 6, "user", "b", "n", 2)]
    rows += [(None, 1, "user", "no conversation", "n", 3)]
    said[99] = []
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, TURNS)
    got = trie_report(turns, spark.createDataFrame([(99,), (1,)], "conv_id long"), parts).collect()
    assert len(got) == len({tuple(r) for r in got})
    assert {tuple(r) for r in got} == brute_force(said)


def test_no_conversation_gives_no_node(spark):
    assert trie_report(spark.createDataFrame([], TURNS)).count() == 0


def test_queue_spills_and_keeps_order():
    queue, rng = MessageQueue(most=10), random.Random(2)
    sent = [(rng.randrange(-5, 0), bytes([rng.randrange(3)]), i) for i in range(500)]
    for message in sent:
        queue.send(message)
    assert len(queue.runs) > 10
    got = [m for address in sorted({m[:2] for m in sent}) for m in queue.receive(*address)]
    assert got == sorted(sent)
    assert list(queue.receive(0, b"")) == []
