"""Walks over the identifier-merge graph: chain resolution and connected components.

Both are iterative DataFrame jobs whose number of rounds grows with the logarithm of the
longest path, not with the data: each round is a join of the current state with itself
(pointer jumping), followed by one small action that decides whether to go on.  Lineage is
cut every round through the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medrecon.sources.storage import materialize


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialises one round's state in the session's checkpoint folder."""
    return materialize(df)


def merge_edges(registry: DataFrame) -> DataFrame:
    """``ipp -> nxt`` for cleaned registry rows that point elsewhere; with several distinct
    targets the smallest wins."""
    return (
        registry.where(
            F.col("ipp").isNotNull()
            & F.col("ipp_principal").isNotNull()
            & (F.col("ipp_principal") != F.col("ipp"))
        )
        .groupBy("ipp")
        .agg(F.min("ipp_principal").alias("nxt"))
    )


def resolve_chains(registry: DataFrame) -> DataFrame:
    """Follows merges to their end: ``ipp, final_id, hops`` for every registered id.

    Pointer jumping: every node keeps a pointer and the number of edges it spans; each round
    replaces the pointer by the pointer's pointer, doubling the span, so a chain of length L
    resolves in log2(L) rounds.  A node whose path never reaches an id without an edge sits
    on or before a cycle; the number of unresolved nodes shrinks every round until only such
    nodes remain, which get null ``final_id`` and ``hops``.
    """
    edges = merge_edges(registry)
    registered = registry.where(F.col("ipp").isNotNull()).select("ipp").distinct()
    targets = edges.select(F.col("nxt").alias("ipp"))
    nodes = registered.unionByName(targets).distinct()
    state = nodes.join(edges, "ipp", "left").select(
        F.col("ipp").alias("node"),
        F.coalesce(F.col("nxt"), F.col("ipp")).alias("ptr"),
        F.when(F.col("nxt").isNull(), 0).otherwise(1).alias("hops"),
        F.col("nxt").isNull().alias("terminal"),
    )
    # ptr_done: the pointer has reached an id without an edge.
    term = state.select(F.col("node").alias("p"), F.col("terminal").alias("ptr_done"))
    state = cut_lineage(
        state.join(term, state["ptr"] == term["p"]).select("node", "ptr", "hops", "terminal", "ptr_done")
    )
    pending = state.where(~F.col("ptr_done")).count()
    settled = pending == 0
    while not settled:
        nxt = state.select(
            F.col("node").alias("n2"),
            F.col("ptr").alias("ptr2"),
            F.col("hops").alias("hops2"),
            F.col("ptr_done").alias("done2"),
        )
        moving = state.where(~F.col("ptr_done")).join(nxt, F.col("ptr") == F.col("n2"))
        moved = moving.select(
            "node",
            F.col("ptr2").alias("ptr"),
            (F.col("hops") + F.col("hops2")).alias("hops"),
            "terminal",
            F.col("done2").alias("ptr_done"),
        )
        state = cut_lineage(state.where(F.col("ptr_done")).unionByName(moved))
        still = state.where(~F.col("ptr_done")).count()
        # Unresolved nodes stop shrinking only when all of them sit on or before a cycle.
        settled = still == pending or still == 0
        pending = still
    out = state.join(registered, state["node"] == registered["ipp"], "left_semi")
    return out.select(
        F.col("node").alias("ipp"),
        F.when(F.col("ptr_done"), F.col("ptr")).alias("final_id"),
        F.when(F.col("ptr_done"), F.col("hops")).cast("int").alias("hops"),
    )


def connected_components(registry: DataFrame) -> DataFrame:
    """Clusters of ids linked by any merge, in either direction.

    ``ipp, component_id, component_size`` where the component id is its smallest node.
    Each round lowers every label to the smallest label among the node and its neighbours,
    then jumps labels (a node takes its label's label), which shortens long paths
    geometrically.  Labels only decrease, so the round whose label sum does not change is
    the fixed point.
    """
    linked = registry.where(F.col("ipp").isNotNull() & F.col("ipp_principal").isNotNull())
    pairs = linked.select(F.col("ipp").alias("a"), F.col("ipp_principal").alias("b"))
    edges = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    edges = cut_lineage(edges.where(F.col("a") != F.col("b")).distinct())
    ids = registry.select(F.col("ipp").alias("node")).unionByName(
        registry.select(F.col("ipp_principal").alias("node"))
    )
    nodes = ids.where(F.col("node").isNotNull()).distinct()
    first = edges.groupBy("a").agg(F.min("b").alias("m"))
    labels = nodes.join(first, nodes["node"] == first["a"], "left").select(
        "node", F.least(F.col("node"), F.coalesce(F.col("m"), F.col("node"))).alias("label")
    )
    labels = cut_lineage(labels)
    total = labels.agg(F.sum(F.col("label").cast("decimal(38,0)"))).first()[0]
    while True:
        lb = labels.select(F.col("node").alias("nb"), F.col("label").alias("nb_label"))
        prop = edges.join(lb, edges["b"] == lb["nb"]).groupBy("a").agg(
            F.min("nb_label").alias("m")
        )
        lowered = labels.join(prop, labels["node"] == prop["a"], "left").select(
            "node", F.least(F.col("label"), F.coalesce(F.col("m"), F.col("label"))).alias("label")
        )
        hop = lowered.select(F.col("node").alias("l_node"), F.col("label").alias("l_label"))
        jumped = lowered.join(hop, lowered["label"] == hop["l_node"]).select(
            "node", F.least(F.col("label"), F.col("l_label")).alias("label")
        )
        labels = cut_lineage(jumped)
        new_total = labels.agg(F.sum(F.col("label").cast("decimal(38,0)"))).first()[0]
        if new_total == total:
            break
        total = new_total
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("ipp"), F.col("label").alias("component_id"), "component_size"
    )


def transitive_crosswalk(crosswalk: DataFrame, chains: DataFrame) -> DataFrame:
    """The one-hop crosswalk with every target replaced by the end of its source's chain
    (when the chain ends)."""
    ends = chains.select(F.col("ipp").alias("c_ipp"), "final_id")
    joined = crosswalk.join(ends, crosswalk["source_ipp"] == ends["c_ipp"], "left")
    return joined.select(
        "source_ipp",
        F.coalesce(F.col("final_id"), F.col("patient_id")).alias("patient_id"),
        "is_deprecated",
    )
