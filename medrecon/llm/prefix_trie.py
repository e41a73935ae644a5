"""The trie of all conversation openings, with totals of every subtree.

A node stands for one sequence of first turns; conversations that begin with it are its members.
Totals of subtrees come from time-forward processing: nodes are sorted from the deepest level
up, and each sends its finished totals to its parent through a priority queue, so no node is ever
looked up.  Spark sorts the nodes and the queue spills, so a subtree may be larger than memory.

Openings that many conversations share would put everything into one task.  They are taken out,
and each subtree that hangs below them is a shard of its own.  The totals of the shards' roots are
then summed and passed on through the shared openings alone, which are few by construction.
"""

from __future__ import annotations

import hashlib
import heapq
import pickle
import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medrecon.llm.words import mix
from medrecon.sources.storage import stored

#: An opening is shared by many if more than one conversation in ``PARTS`` begins with it.  Only
#: the first ``LEVELS`` turns are split, so at most ``PARTS * LEVELS`` openings are taken out.
PARTS, LEVELS = 1000, 64
#: Messages that a queue holds in memory, and rows of a result batch.
QUEUE_ROWS, BATCH_ROWS = 500_000, 10_000

_NODE = "node binary, parent binary, conv_id long, depth long, n_convs long"
_TOTALS = "n_children long, n_leaves long, saved_tokens long"


class MessageQueue:
    """A priority queue of tuples that begin with their address.

    Beyond ``most`` messages it writes them as a sorted run to an unnamed scratch file of the
    running task, which no other task reads and which vanishes with it.
    """

    def __init__(self, most: int = QUEUE_ROWS):
        self.most, self.memory, self.runs = most, [], []

    def send(self, message: tuple) -> None:
        heapq.heappush(self.memory, message)
        if len(self.memory) > self.most:
            run = tempfile.TemporaryFile()
            for m in sorted(self.memory):
                pickle.dump(m, run)
            run.seek(0)
            self.memory = []
            self._next(run)

    def _next(self, run) -> None:
        try:
            heapq.heappush(self.runs, (pickle.load(run), id(run), run))
        except EOFError:
            run.close()

    def receive(self, *address) -> Iterator[tuple]:
        """Takes out all messages to an address, which must be the smallest one left."""
        while True:
            spilled = bool(self.runs) and not (self.memory and self.memory[0] < self.runs[0][0])
            head = self.runs[0][0] if spilled else self.memory[0] if self.memory else None
            if head is None or head[: len(address)] != address:
                return
            if spilled:
                self._next(heapq.heappop(self.runs)[2])
            else:
                heapq.heappop(self.memory)
            yield head


def _prefixes(batch: pa.RecordBatch):
    """First row of each conversation, depth, 128-bit name and last text's length of every opening.

    The name combines hashes of all turns and their places; the opening without a turn is 0.
    """
    turns = batch.column("turns")
    lengths = turns.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    firsts = np.concatenate([[0], np.cumsum(lengths + 1)])[:-1]
    depth = np.arange(int((lengths + 1).sum())) - np.repeat(firsts, lengths + 1)
    flat, later = turns.flatten(), depth > 0
    names = np.zeros((len(depth), 2), np.uint64)
    for i, part in enumerate(("one", "two")):
        own = np.zeros(len(depth), np.uint64)
        own[later] = flat.field(part).to_numpy(zero_copy_only=False).view(np.uint64)
        own[later] = mix(own[later] + mix(depth[later].astype(np.uint64)))
        total = np.bitwise_xor.accumulate(own)
        names[:, i] = total ^ np.repeat(total[firsts], lengths + 1)
    chars = np.zeros(len(depth), np.int64)
    chars[later] = flat.field("chars").to_numpy(zero_copy_only=False)
    return firsts, depth, names, chars


def _binary(names: np.ndarray, missing: np.ndarray | None = None) -> pa.Array:
    data = pa.py_buffer(np.ascontiguousarray(names).tobytes())
    out = pa.Array.from_buffers(pa.binary(16), len(names), [None, data]).cast(pa.binary())
    return out if missing is None else pa.compute.if_else(pa.array(missing), pa.scalar(None, pa.binary()), out)


def _early(levels: int):
    """Names of the openings of up to ``levels`` turns."""

    def early(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, depth, names, _ = _prefixes(batch)
            yield pa.RecordBatch.from_arrays([_binary(names[(depth > 0) & (depth <= levels)])], ["node"])

    return early


def _openings(shared: np.ndarray):
    """Every opening of every conversation, with its shard: the first opening on the way to it
    that is not ``shared`` (null above that)."""

    def openings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            firsts, depth, names, chars = _prefixes(batch)
            at = np.arange(len(depth))
            sizes = np.diff(np.append(firsts, len(depth)))
            apart = (depth > 0) & ~np.isin(names[:, 0], shared)
            begin = np.repeat(np.minimum.reduceat(np.where(apart, at, len(depth)), firsts), sizes)
            above = begin > at
            columns = {
                "node": _binary(names),
                "parent": _binary(names[np.maximum(at - 1, 0)], depth == 0),
                "shard": _binary(names[np.where(above, 0, begin)], above),
                "conv_id": batch.column("conv_id").take(pa.array(np.repeat(np.arange(len(firsts)), sizes))),
                "depth": pa.array(depth),
                "chars": pa.array(chars),
                "ends": pa.array(depth == np.repeat(sizes - 1, sizes)),
            }
            yield pa.RecordBatch.from_pydict(columns)

    return openings


def _forward(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Totals of every node from nodes in reverse level order.

    A node is finished once the messages of its children are in, but leaves only when its
    parent takes its message, which then tells the parent's number.  Nodes marked ``top`` have
    no parent in this task.
    """
    queue, out = MessageQueue(), []
    names = ["node", "parent", "conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved_tokens", "parent_conv_id"]
    types = [pa.binary(), pa.binary(), *[pa.int64()] * 7]

    def result():
        columns = zip(*out, strict=True) if out else [[]] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    for batch in batches:
        columns = [batch.column(c).to_pylist() for c in (*names[:8], "top")]
        for node, parent, conv, depth, convs, children, leaves, saved, top in zip(*columns, strict=True):
            for _, _, *record, child in queue.receive(-depth, node):
                children, leaves, saved = children + 1, leaves + record[4], saved + record[5]
                out.append((child, node, *record, conv))
            record = (conv, depth, convs, children, leaves or 1, saved)
            if top:
                out.append((node, parent, *record, None))
            else:
                queue.send((1 - depth, parent, *record, node))
            if len(out) >= BATCH_ROWS:
                yield result()
                out = []
    yield result()


def build_trie(
    turns: DataFrame, conversations: DataFrame | None = None, parts: int = PARTS
) -> tuple[DataFrame, DataFrame]:
    """Nodes of the trie, and the node at which each conversation ends.

    ``turns`` has ``conv_id`` (long), ``turn``, ``role`` and ``text``; other columns are ignored.
    ``conversations`` may name more ``conv_id``: those without any turn.  Turns follow their
    number, nulls first, then their role; of turns equal in both the order is fixed but arbitrary.
    A null role or text is empty, repeated rows are repeated turns, and rows without a
    ``conv_id`` are left out.  Texts may have any length, as only their hashes travel.

    The first result has one row per node: ``node`` (its name), ``conv_id`` (its smallest member),
    ``depth``, ``parent_conv_id`` (null for the root), ``n_convs``, ``n_children``, ``n_leaves``
    (nodes of its subtree without a child) and ``saved_tokens`` (characters that storing each
    shared turn of its subtree once saves).  The second has ``conv_id, node``.  No conversation
    gives no node.
    """
    text = lambda c: F.coalesce(F.col(c), F.lit(""))
    turn = F.struct(
        F.col("turn").alias("turn"),
        text("role").alias("role"),
        F.xxhash64(text("role"), text("text")).alias("one"),
        F.xxhash64(F.lit("second"), text("text"), text("role")).alias("two"),
        F.length(text("text")).cast("long").alias("chars"),
    )
    said = turns.select("conv_id", turn.alias("t"))
    if conversations is not None:
        said = said.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    kept = F.transform(F.sort_array(F.collect_list("t")), lambda t: F.struct(t["one"], t["two"], t["chars"]))
    paths = stored(said.where("conv_id is not null").groupBy("conv_id").agg(kept.alias("turns")), "conversations")

    total = F.lit(paths.count())
    counted = paths.mapInArrow(_early(LEVELS), "node binary").groupBy("node").count()
    often = counted.where(F.col("count") * parts > total).select("node").toArrow()["node"].to_pylist()
    shared = np.array([int.from_bytes(x[:8], "little") for x in often], np.uint64)

    schema = "node binary, parent binary, shard binary, conv_id long, depth long, chars long, ends boolean"
    openings = stored(paths.mapInArrow(_openings(shared), schema), "openings")
    same = [F.first(c).alias(c) for c in ("parent", "shard", "depth", "chars")]
    nodes = openings.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), *same)
    own = (F.col("n_convs") - 1) * F.col("chars")
    none = F.lit(0).cast("long")
    nodes = stored(nodes.withColumn("own", own).drop("chars"), "nodes")

    columns = ["node", "parent", "conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved_tokens", "top"]
    schema = f"{_NODE}, {_TOTALS}, parent_conv_id long"
    below = nodes.where("shard is not null").withColumns(
        {"n_children": none, "n_leaves": none, "saved_tokens": F.col("own"), "top": F.col("node") == F.col("shard")}
    )
    below = below.repartition("shard").sortWithinPartitions(F.desc("depth"), "node").select(*columns)
    below = stored(below.mapInArrow(_forward, schema), "subtrees")

    sent = (
        below.where("parent_conv_id is null")
        .groupBy(F.col("parent").alias("node"))
        .agg(F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("sent"))
    )
    above = nodes.where("shard is null").join(sent, "node", "left").withColumns(
        {
            "n_children": F.coalesce("n_children", none),
            "n_leaves": F.coalesce("n_leaves", none),
            "saved_tokens": F.col("own") + F.coalesce("sent", none),
            "top": F.col("depth") == 0,
        }
    )
    above = above.repartition(1).sortWithinPartitions(F.desc("depth"), "node").select(*columns)
    above = stored(above.mapInArrow(_forward, schema), "shared-openings")

    # At most PARTS * LEVELS shared openings, so they may be sent to every task.
    parents = F.broadcast(above.select(F.col("node").alias("parent"), F.col("conv_id").alias("above")))
    below = below.join(parents, "parent", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above"))
    every = below.select(*above.columns).unionByName(above).drop("parent")
    return every, openings.where("ends").select("conv_id", "node")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the comma-joined ids of each node, from sorted rows ``node, ids``."""
    schema = pa.schema([("node", pa.binary()), ("ends_sha256", pa.string())])
    last, digest = None, None
    for batch in batches:
        out = []
        for node, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist(), strict=True):
            if node != last:
                if last is not None:
                    out.append({"node": last, "ends_sha256": digest.hexdigest()})
                last, digest = node, hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(ids.encode())
        yield pa.RecordBatch.from_pylist(out, schema)
    if last is not None:
        yield pa.RecordBatch.from_pylist([{"node": last, "ends_sha256": digest.hexdigest()}], schema)


def trie_report(turns: DataFrame, conversations: DataFrame | None = None, parts: int = PARTS) -> DataFrame:
    """Nodes of ``build_trie`` with ``ends_sha256``: the SHA-256 of the ids of the conversations
    that end at the node, in ascending order and joined by commas.

    Ids are joined in blocks first, so a node at which very many conversations end is hashed from
    few rows, one after another.
    """
    nodes, ends = build_trie(turns, conversations, parts)
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    blocks = ends.groupBy("node", F.shiftright("conv_id", 13).alias("block")).agg(ids.alias("ids"))
    sorted_blocks = blocks.repartition("node").sortWithinPartitions("node", "block").select("node", "ids")
    digests = sorted_blocks.mapInArrow(_digests, "node binary, ends_sha256 string")
    return nodes.join(digests, "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
