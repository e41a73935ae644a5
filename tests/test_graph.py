"""Merge-graph walks against brute force on invented registries."""

from __future__ import annotations

from medrecon.operators.graph import connected_components, resolve_chains

# (ipp, ipp_principal, is_deprecated): chains, a cycle, a branch into a cycle, a self link,
# duplicate targets (the smallest wins), an unregistered target and a long chain.
ROWS = (
    [(1, 2, True), (2, 3, True), (3, None, False), (10, 11, True), (11, 10, True),
     (12, 10, True), (20, 20, False), (30, 32, True), (30, 31, True), (31, None, False),
     (40, 99, True), (50, None, False), (None, 7, True)]
    + [(100 + i, 101 + i, True) for i in range(40)]
)


def _registry(spark):
    return spark.createDataFrame(ROWS, "ipp long, ipp_principal long, is_deprecated boolean")


def _walk(start, edges):
    seen, cur, hops = {start}, start, 0
    while cur in edges:
        nxt = edges[cur]
        if nxt in seen:
            return None, None
        seen.add(nxt)
        cur, hops = nxt, hops + 1
    return cur, hops


def test_chains_match_brute_force(spark):
    edges = {}
    for ipp, target, _ in ROWS:
        if ipp is not None and target is not None and target != ipp:
            edges[ipp] = min(edges.get(ipp, target), target)
    starts = {ipp for ipp, _, _ in ROWS if ipp is not None}
    want = sorted((s, *_walk(s, edges)) for s in starts)
    got = sorted(tuple(r) for r in resolve_chains(_registry(spark)).collect())
    assert got == want


def test_components_match_union_find(spark):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for ipp, target, _ in ROWS:
        for x in (ipp, target):
            if x is not None:
                find(x)
        if ipp is not None and target is not None:
            a, b = find(ipp), find(target)
            parent[max(a, b)] = min(a, b)
    groups = {}
    for x in parent:
        groups.setdefault(find(x), []).append(x)
    want = sorted((x, min(g), len(g)) for g in groups.values() for x in g)
    got = sorted(tuple(r) for r in connected_components(_registry(spark)).collect())
    assert got == want
