"""The tree of shared beginnings of conversations, with totals of every subtree.

Each distinct sequence of first turns is a node below the sequence without its last turn. What training on
whole conversations would repeat can be read off the tree: the turns of a node are stored once, not once a
member.

Totals of subtrees come from time-forward processing. The nodes that many conversations pass are few; what
hangs below them falls apart into shards that are worked on independently. A shard's nodes are sorted by
reverse level order and read as a stream. Each node takes the totals sent to it from a priority queue, adds
its own and sends the sum on to its parent, later in the order; the queue spills to disk when it grows. The
same pass then runs over the few nodes above, with the totals of all shard roots.
"""

from __future__ import annotations

import hashlib
import heapq
import pickle
import tempfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendscope.llm.words import beside_texts
from lendscope.session import stored

#: A node that more than this part of all conversations passes belongs to the top of the tree.
TOP_SHARE = 1 / 512
#: Messages that a queue holds in memory.
QUEUE = 200_000
#: Conversation ids whose digits are joined at once.
BLOCK_IDS = 4096


class SpillingQueue:
    """A priority queue whose older messages move to sorted files when there are too many."""

    def __init__(self, room: int = QUEUE):
        self._room, self._heap, self._runs = room, [], []

    def push(self, message: tuple) -> None:
        heapq.heappush(self._heap, message)
        if len(self._heap) > self._room:
            file = tempfile.TemporaryFile()
            for kept in sorted(self._heap):
                pickle.dump(kept, file)
            file.seek(0)
            self._heap = []
            self._add(file)

    def _add(self, file) -> None:
        try:
            heapq.heappush(self._runs, (pickle.load(file), id(file), file))
        except EOFError:
            file.close()

    def pop(self, key: tuple) -> Iterator[tuple]:
        """Take all messages for ``key``, the smallest in the queue if it has any."""
        while self._heap and self._heap[0][0] == key:
            yield heapq.heappop(self._heap)
        while self._runs and self._runs[0][0][0] == key:
            message, _, file = heapq.heappop(self._runs)
            self._add(file)
            yield message


def _totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Subtree totals of nodes in reverse level order; each starts with what the columns already hold."""
    queue = SpillingQueue()
    for batch in batches:
        out = {"node": batch.column(1), "children": [], "leaves": [], "saved": []}
        for depth, node, parent, inner, children, leaves, saved in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            for _, more_leaves, more_saved in queue.pop((-depth, node)):
                children, leaves, saved = children + 1, leaves + more_leaves, saved + more_saved
            leaves = leaves or 1
            if inner:
                queue.push(((1 - depth, parent), leaves, saved))
            for name, value in (("children", children), ("leaves", leaves), ("saved", saved)):
                out[name].append(value)
        yield pa.RecordBatch.from_pydict(out, schema=pa.schema(
            [("node", pa.string()), ("children", pa.int64()), ("leaves", pa.int64()), ("saved", pa.int64())]))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the joined blocks of each node; blocks arrive in order and are hashed one after the other."""
    node, running = None, None
    for batch in batches:
        nodes, digests = [], []
        for number, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            if number != node:
                if node is not None:
                    nodes.append(node)
                    digests.append(running.hexdigest())
                node, running = number, hashlib.sha256(text.encode())
            else:
                running.update(b"," + text.encode())
        yield pa.RecordBatch.from_pydict({"node": pa.array(nodes, pa.string()), "digest": pa.array(digests, pa.string())})
    if node is not None:
        yield pa.RecordBatch.from_pydict({"node": [node], "digest": [running.hexdigest()]})


def _in_order(nodes: DataFrame) -> DataFrame:
    columns = nodes.select("depth", "node", "parent", "inner", "children", "leaves", "saved")
    return columns.sortWithinPartitions(F.col("depth").desc(), "node").mapInArrow(
        _totals, "node string, children bigint, leaves bigint, saved bigint")


def _beginnings(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """One row for each conversation and number of first turns, none included, with the ``node`` they make.

    A node is named by two checksums that are combined over the turns, each taken with its place.
    """
    order = Window.partitionBy("conv").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    placed = turns.select("conv", F.row_number().over(order).alias("depth"), F.col("text").alias("last"), "role")
    checks = placed.select("conv", "depth", F.length("last").cast("bigint").alias("size"),
                           F.xxhash64("depth", "role", "last").alias("a"), F.xxhash64("last", "role", "depth").alias("b"))
    so_far = Window.partitionBy("conv").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    name = lambda a, b: F.concat(F.lpad(F.hex(a), 16, "0"), F.lpad(F.hex(b), 16, "0"))
    all_a, all_b = F.bit_xor("a").over(so_far), F.bit_xor("b").over(so_far)
    rows = checks.select("conv", "depth", "size", "a", "b", all_a.alias("all_a"), all_b.alias("all_b")).select(
        "conv", "depth", "size", name(F.col("all_a"), F.col("all_b")).alias("node"),
        F.when(F.col("depth") > 1, name(F.col("all_a").bitwiseXOR(F.col("a")), F.col("all_b").bitwiseXOR(F.col("b"))))
        .otherwise("root").alias("parent"))
    return rows.unionByName(ids.select("conv", F.lit(0).alias("depth"), F.lit(0).cast("bigint").alias("size"),
                                       F.lit("root").alias("node"), F.lit(None).cast("string").alias("parent")))


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None, key: str = "conv_id", turn: str = "turn",
                      role: str = "role", text: str = "text") -> DataFrame:
    """One row for each distinct sequence of first turns (role and text) of the conversations in ``turns``.

    ``conv_id`` is the smallest conversation that begins so, ``depth`` the number of turns, ``parent_conv_id``
    the parent's ``conv_id`` (null at the root). ``n_convs`` counts the conversations that begin so,
    ``n_children`` the nodes right below, ``n_leaves`` those without children in the subtree. ``saved_tokens``
    is the number of characters in the subtree that are stored once instead of once for each conversation.
    ``ends_sha256`` identifies the conversations that end here: the SHA-256 of their ids, ascending and joined
    by commas.

    Turns are ordered by ``turn``, null first, equal ones by role and text; repeated rows are turns of their
    own. Null roles and texts count as empty. Rows without a key are left out. ``conversations`` may name
    further ones, without turns, in its column ``key``; they end at the root. Without any there are no nodes.
    """
    turns = turns.where(F.col(key).isNotNull()).select(
        F.col(key).cast("bigint").alias("conv"), F.col(turn).alias("turn"),
        *(F.coalesce(F.col(c), F.lit("")).alias(name) for c, name in ((role, "role"), (text, "text"))))
    ids = turns.select("conv")
    if conversations is not None:
        ids = ids.unionByName(conversations.where(F.col(key).isNotNull()).select(F.col(key).cast("bigint").alias("conv")))
    beginnings = stored(_beginnings(turns, ids.distinct()))
    nodes = stored(beginnings.groupBy("node").agg(
        F.min("conv").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent").alias("parent"),
        F.count("*").alias("n_convs"), ((F.count("*") - 1) * F.first("size")).alias("saved")))

    # The top of the tree holds whole paths from the root: no node has more members than its parent.
    total = nodes.where("depth = 0").agg(F.max("n_convs")).first()[0] or 0
    top = stored(nodes.where((F.col("n_convs") > total * TOP_SHARE) | (F.col("depth") == 0)))
    top_size = top.count()
    above = beside_texts(top.select("node"), top_size)
    first_below = beginnings.join(above, "node", "left_anti").groupBy("conv").agg(F.min(F.struct("depth", "node")).alias("shard"))
    below = nodes.join(above, "node", "left_anti").join(
        first_below.select(F.col("conv").alias("conv_id"), F.col("shard.node").alias("shard")), "conv_id")
    fresh = [F.lit(0).cast("bigint").alias(c) for c in ("children", "leaves")]
    lower = stored(_in_order(below.select("depth", "node", "parent", (F.col("node") != F.col("shard")).alias("inner"), *fresh, "saved", "shard")
                             .repartition("shard")))

    roots = below.where("node = shard").select("node", "parent").join(lower, "node").groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("children"), F.sum("leaves").alias("leaves"), F.sum("saved").alias("more"))
    upper = _in_order(top.join(roots, "node", "left").select(
        "depth", "node", "parent", (F.col("depth") > 0).alias("inner"),
        *(F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in ("children", "leaves")),
        (F.col("saved") + F.coalesce("more", F.lit(0).cast("bigint"))).alias("saved")).coalesce(1))

    ends = beginnings.groupBy("conv").agg(F.max(F.struct("depth", "node")).alias("end")).select("conv", F.col("end.node").alias("node"))
    blocks = ends.groupBy("node", F.floor(F.col("conv") / BLOCK_IDS).alias("block")).agg(
        F.concat_ws(",", F.sort_array(F.collect_list("conv")).cast("array<string>")).alias("ids"))
    digests = (blocks.repartition("node").sortWithinPartitions("node", "block").select("node", "ids")
               .mapInArrow(_digests, "node string, digest string"))

    # Nodes near the top have very many children: their ids reach them by a broadcast, others by a shuffle.
    parents = lambda rows: rows.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    high = nodes.join(beside_texts(parents(top), top_size), "parent", "left")
    low = (high.where("parent_conv_id is null and depth > 0").drop("parent_conv_id")
           .join(parents(nodes.join(above, "node", "left_anti")), "parent"))
    return (high.where("parent_conv_id is not null or depth = 0").unionByName(low).drop("saved")
            .join(lower.unionByName(upper), "node").join(digests, "node", "left")
            .select("conv_id", F.col("depth").cast("bigint").alias("depth"), "parent_conv_id", "n_convs",
                    F.col("children").alias("n_children"), F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"),
                    F.coalesce("digest", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")))
