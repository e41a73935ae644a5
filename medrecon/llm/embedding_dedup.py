"""Near-duplicate embeddings inside each label, found by comparing PCA-ordered tiles.

Vectors are scaled to length one and turned so that their leading dimensions carry most of the
variance.  Two vectors with cosine ``c`` are at most ``sqrt(2 - 2c)`` apart in every direction,
so a vector only meets others whose first coordinates lie in the same or a neighbouring strip.
Strips are cut into tiles of bounded size.  A pair of tiles adds up the leading dimensions
first; what the rest can still add is bounded by the lengths of the remaining parts, and pairs
that cannot reach the threshold any more are dropped before the next dimensions are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medrecon.llm.components import connected_components
from medrecon.sources.storage import stored

#: Vectors in a tile, on average; dimensions read in one step.
TILE, STEP = 512, 16


def _usable(vector: Column) -> Column:
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(fine & F.exists(vector, lambda x: x != 0), F.lit(False))


def _moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    total = None
    for frame in batches:
        if len(frame):
            units = np.stack(frame["unit"])
            total = units.T @ units if total is None else total + units.T @ units
    if total is not None:
        i, j = np.indices(total.shape)
        yield pd.DataFrame({"i": i.ravel(), "j": j.ravel(), "x": total.ravel()})


def principal_axes(units: DataFrame, dimensions: int) -> np.ndarray:
    """Axes of the column ``unit``, largest variance first, from all rows."""
    cells = units.select("unit").mapInPandas(_moments, "i long, j long, x double").groupBy("i", "j").agg(F.sum("x").alias("x"))
    matrix = np.zeros((dimensions, dimensions))
    for r in cells.collect():
        matrix[r["i"], r["j"]] = r["x"]
    return np.linalg.eigh((matrix + matrix.T) / 2)[1][:, ::-1]


def close_pairs(a: np.ndarray, b: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of rows whose dot product reaches the threshold, dimensions in steps."""
    rest = lambda x, d: np.sqrt(np.maximum((x[:, d:] ** 2).sum(1), 0))
    near = a[:, :STEP] @ b[:, :STEP].T
    i, j = np.nonzero(near + np.outer(rest(a, STEP), rest(b, STEP)) >= threshold - 1e-9)
    total = near[i, j]
    for d in range(STEP, a.shape[1], STEP):
        total = total + np.einsum("ij,ij->i", a[i, d : d + STEP], b[j, d : d + STEP])
        open_ = total + rest(a, d + STEP)[i] * rest(b, d + STEP)[j] >= threshold - 1e-9
        i, j, total = i[open_], j[open_], total[open_]
    return i, j


def _compare(threshold: float, axes: np.ndarray):
    def compare(both: pd.DataFrame) -> pd.DataFrame:
        """Links between two tiles: how many each vector has, and a forest that joins them."""
        left, right = both[both["side"] == 0], both[both["side"] == 1]
        if left.empty or right.empty:
            return pd.DataFrame({"node": [], "other": [], "links": []}).astype("int64")
        u, v = np.stack(left["unit"]), np.stack(right["unit"])
        i, j = close_pairs(u @ axes, v @ axes, threshold)
        exact = np.einsum("ij,ij->i", u[i], v[j]) >= threshold
        i, j = i[exact], j[exact]
        a, b = left["rep"].to_numpy(), right["rep"].to_numpy()
        same = bool(left["tile"].iloc[0] == right["tile"].iloc[0])
        if same:
            i, j = i[a[i] < b[j]], j[a[i] < b[j]]
        na, nb = left["copies"].to_numpy(), right["copies"].to_numpy()
        links = pd.concat([pd.DataFrame({"node": a[i], "links": nb[j]}), pd.DataFrame({"node": b[j], "links": na[i]})])
        links = links.groupby("node", as_index=False)["links"].sum()
        root = {x: x for x in links["node"]}

        def top(x: int) -> int:
            while root[x] != x:
                root[x] = root[root[x]]
                x = root[x]
            return x

        for x, y in zip(a[i].tolist(), b[j].tolist(), strict=True):
            x, y = top(x), top(y)
            root[max(x, y)] = min(x, y)
        links["other"] = [top(x) for x in links["node"]]
        return links[["node", "other", "links"]]

    return compare


def dedup_embeddings(vectors: DataFrame, threshold: float = 0.98) -> DataFrame:
    """Links vectors of equal label whose cosine is at least ``threshold``.

    ``vectors`` has ``vec_id`` (long), ``embedding`` (array) and ``label``.  Returns one row per
    vector: ``vec_id, n_links`` (other vectors linked directly), ``component_id`` (smallest id
    reachable by links, itself included) and ``kept`` (it is that smallest id).  A null label and
    a vector that is null, zero, or has null or non-finite parts links with nothing, and vectors of
    different lengths don't link.
    Exact copies are compared once and counted; repeated rows count as copies.
    """
    rows = vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("v"))
    # Vectors of one label and length form a group; shorter ones are filled up with zeros.
    rows = rows.withColumn("label", F.when(F.col("label").isNotNull(), F.concat_ws(" ", F.size("v"), "label")))
    usable = rows.where(F.col("label").isNotNull() & _usable(F.col("v")))
    dimensions = usable.agg(F.max(F.size("v"))).first()[0] or 1
    peak = F.array_max(F.transform("v", F.abs))  # keeps squares from vanishing or overflowing
    norm = F.sqrt(F.aggregate("scaled", F.lit(0.0), lambda s, x: s + x * x))
    missing = F.array_repeat(F.lit(0.0), dimensions - F.size("v"))
    copies = stored(
        usable.groupBy("label", "v")
        .agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies"))
        .withColumn("peak", peak)
        .withColumn("scaled", F.transform("v", lambda x: x / F.col("peak")))
        .withColumn("norm", norm)
        .withColumn("unit", F.concat(F.transform("scaled", lambda x: x / F.col("norm")), missing))
        .select("label", "v", "rep", "copies", "unit"),
        "distinct-vectors",
    )
    axes = principal_axes(copies, dimensions)
    first = F.aggregate(
        F.zip_with("unit", F.lit(axes[:, 0].tolist()), lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x
    )
    width = float(np.sqrt(2 - 2 * threshold)) + 1e-9
    strips = copies.select("label", "rep", "copies", "unit", F.floor(first / width).alias("strip"))
    tiles = strips.groupBy("label", "strip").agg(F.ceil(F.count("*") / TILE).alias("parts"))
    placed = strips.join(tiles, ["label", "strip"]).withColumn("part", F.pmod(F.xxhash64("rep"), F.col("parts")))
    # Every tile meets itself, later tiles of its strip and all tiles of the next strip.
    beside = tiles.select("label", (F.col("strip") - 1).alias("strip"), F.col("parts").alias("next_parts"))
    sides = placed.join(beside, ["label", "strip"], "left").join(
        tiles.select("label", (F.col("strip") + 1).alias("strip"), F.col("parts").alias("last_parts")),
        ["label", "strip"],
        "left",
    )
    until = lambda n: F.when(n > 0, F.sequence(F.lit(0).cast("long"), n - 1)).otherwise(F.array().cast("array<long>"))
    tile = F.xxhash64("label", "strip", "part").alias("tile")
    pair = lambda s, p, t, q: F.struct(s.alias("s"), p.alias("p"), t.alias("t"), q.alias("q"))
    part, strip = F.col("part"), F.col("strip")
    to_right = F.concat(
        F.transform(F.sequence(part, F.col("parts") - 1), lambda q: pair(strip, part, strip, q)),
        F.transform(until(F.coalesce("next_parts", F.lit(0))), lambda q: pair(strip, part, strip + 1, q)),
    )
    to_left = F.concat(
        F.transform(F.sequence(F.lit(0).cast("long"), part), lambda p: pair(strip, p, strip, part)),
        F.transform(until(F.coalesce("last_parts", F.lit(0))), lambda p: pair(strip - 1, p, strip, part)),
    )
    side = lambda pairs, n: F.transform(pairs, lambda x: F.struct(x.alias("pair"), F.lit(n).alias("side")))
    found = stored(
        sides.select("label", "rep", "copies", "unit", tile, F.inline(F.concat(side(to_right, 0), side(to_left, 1))))
        .groupBy("label", "pair")
        .applyInPandas(_compare(threshold, axes), "node long, other long, links long"),
        "embedding-links",
    )
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("node").alias("a"), F.col("other").alias("b")))
    classes = (
        copies.select("label", "v", "rep", "copies")
        .join(links, F.col("rep") == links["node"], "left")
        .drop("node")
        .join(groups, F.col("rep") == groups["node"], "left")
        .select("label", "v", "rep", "copies", "links", "component")
    )
    joined = rows.join(classes, ["label", "v"], "left")
    component = F.coalesce("component", "rep", "vec_id")
    return joined.select(
        "vec_id",
        F.coalesce(F.col("links"), F.lit(0)).cast("long").alias("_links"),
        F.coalesce(F.col("copies") - 1, F.lit(0)).alias("_copies"),
        component.alias("component_id"),
    ).select(
        "vec_id",
        (F.col("_links") + F.col("_copies")).alias("n_links"),
        "component_id",
        (F.col("vec_id") == F.col("component_id")).alias("kept"),
    )
