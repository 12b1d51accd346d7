"""The prefix trie of conversations: how many share their first turns, and what that saves.

Each distinct sequence of first turns is a node.  Totals over whole subtrees
are worked out by time-forward processing: nodes are sorted by level, deepest
first, and each one sends its totals ahead to its parent through a priority
queue that spills to disk.

A node that more than the square root of all turns' conversations pass through
is *busy*.  Busy nodes form the top of the trie and are few: their number is at
most the same square root.  Below them hang small subtrees.  Each lies whole in
one shard, and shards are worked through in parallel; then their roots' totals
go to the busy nodes, which are worked through in the same way.
"""

from __future__ import annotations

import hashlib
import heapq
import math
import pickle
import tempfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txmetrics.llm.storage import checkpointed

#: Messages that a priority queue keeps in memory before it writes them to disk.
QUEUE_ROWS = 100_000
#: Rows that a task passes on at a time.
BATCH_ROWS = 10_000

#: A node is known by its depth and two 64-bit hashes of the turns up to it.
NODE = ["depth", "node_a", "node_b"]
PARENT = ["parent_a", "parent_b"]
TOTALS = ["n_children", "n_leaves", "saved_tokens"]
NO_MEMBERS = hashlib.sha256(b"").hexdigest()


class SpillingQueue:
    """A priority queue of tuples that writes its content to disk as a sorted run whenever it grows too long.

    Runs are read back one item at a time.  Whatever is added must not sort
    before what was taken already.
    """

    def __init__(self, rows: int):
        self.rows, self.heap, self.runs = rows, [], []

    def add(self, item: tuple) -> None:
        if len(self.heap) >= self.rows:
            file = tempfile.TemporaryFile()
            for kept in sorted(self.heap):
                pickle.dump(kept, file)
            file.seek(0)
            self.heap = []
            self._next_of(file)
        heapq.heappush(self.heap, item)

    def _next_of(self, file) -> None:
        try:
            heapq.heappush(self.runs, (pickle.load(file), id(file), file))
        except EOFError:
            file.close()

    def take_up_to(self, key: tuple) -> Iterator[tuple]:
        """Removes and returns the items that sort before ``key`` or begin with it."""
        while True:
            source = self.runs if self.runs and (not self.heap or self.runs[0][0] < self.heap[0]) else self.heap
            if not source:
                return
            item = source[0][0] if source is self.runs else source[0]
            if item[: len(key)] > key:
                return
            if source is self.runs:
                self._next_of(heapq.heappop(self.runs)[2])
            else:
                heapq.heappop(self.heap)
            yield item


def _forwarded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes, deepest first, with the totals of their subtrees.

    ``n_children``, ``n_leaves`` and ``saved_tokens`` of the input hold what
    came from outside the shard; ``saved_tokens`` also the node's own share.
    """
    queue = SpillingQueue(QUEUE_ROWS)
    for batch in batches:
        columns = {name: batch.column(name).to_pylist() for name in (*NODE, *PARENT, *TOTALS)}
        totals = {name: [] for name in TOTALS}
        for depth, a, b, parent_a, parent_b, children, leaves, saved in zip(*columns.values()):
            for *key, more_leaves, more_saved in queue.take_up_to((-depth, a, b)):
                if key == [-depth, a, b]:  # what was sent to a node outside the shard is left lying
                    children, leaves, saved = children + 1, leaves + more_leaves, saved + more_saved
            leaves = leaves if children else 1
            for name, value in zip(TOTALS, (children, leaves, saved)):
                totals[name].append(value)
            if depth:
                queue.add((1 - depth, parent_a, parent_b, leaves, saved))
        for name in TOTALS:
            batch = batch.set_column(batch.schema.get_field_index(name), name, pa.array(totals[name], pa.int64()))
        yield batch


def _members_hash(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hash of each node's conversations; rows come sorted by node and conversation, so only one hash is open."""
    node, text, done = None, None, []
    for batch in batches:
        for *key, conv_id in zip(*(batch.column(name).to_pylist() for name in (*NODE, "conv_id"))):
            if key != node:
                if node is not None:
                    done.append((*node, text.hexdigest()))
                node, text = key, hashlib.sha256(str(conv_id).encode())
            else:
                text.update(b",%d" % conv_id)
            if len(done) >= BATCH_ROWS:
                yield _hash_batch(done)
                done = []
    if node is not None:
        done.append((*node, text.hexdigest()))
    yield _hash_batch(done)


def _hash_batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[]] * 4
    types = [pa.int64(), pa.int64(), pa.int64(), pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=[*NODE, "ends_sha256"])


def _prefixes(turns: DataFrame) -> DataFrame:
    """One row for each conversation and depth: the node there, its parent, and the bytes of its last text.

    A node's hashes combine those of its turns, each taken with its depth.  Only
    hashes and lengths are sorted by conversation, never the texts.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    slim = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"), "turn", F.octet_length(text).cast("long").alias("n_bytes"),
        F.xxhash64(F.lit(1), role, text).alias("turn_a"), F.xxhash64(F.lit(2), text, role).alias("turn_b"),
    )
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "turn_a", "turn_b")
    numbered = slim.withColumn("depth", F.row_number().over(order).cast("long"))
    ahead = Window.partitionBy("conv_id").orderBy("depth")
    up_to, before = ahead.rowsBetween(Window.unboundedPreceding, 0), ahead.rowsBetween(Window.unboundedPreceding, -1)

    def combined(turn: str, frame):
        return F.coalesce(F.bit_xor(F.xxhash64("depth", turn)).over(frame), F.lit(0))

    return numbered.select(
        "conv_id", "depth", "n_bytes", F.lead("depth").over(ahead).isNull().alias("is_end"),
        combined("turn_a", up_to).alias("node_a"), combined("turn_b", up_to).alias("node_b"),
        combined("turn_a", before).alias("parent_a"), combined("turn_b", before).alias("parent_b"),
    )


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct sequence of first turns in ``turns(conv_id, turn, role, text)``.

    A node is named by ``conv_id``, the smallest conversation that starts with
    it, and ``depth``; ``parent_conv_id`` and ``depth`` - 1 name its parent.
    ``n_convs`` conversations start with it and it has ``n_children``.  Over
    its subtree, itself included, ``n_leaves`` counts nodes without children
    and ``saved_tokens`` the bytes of text that need no second encoding.
    ``ends_sha256`` is the hash of the conversations that end there.

    Turns are ordered by ``turn``, null first; turns that share a number are
    put in an order that depends only on their content.  A null role or text
    counts as empty, rows without a ``conv_id`` are ignored and repeated rows
    are turns of their own.  ``conversations(conv_id)`` names conversations that
    may lack turns; they belong to the root.  Without any conversation there is
    no node.  Other columns are ignored.
    """
    prefixes = checkpointed(_prefixes(turns))
    ids = prefixes.where("depth = 1").select("conv_id")
    if conversations is not None:
        ids = ids.unionByName(conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"))).distinct()
    ids = checkpointed(ids)

    passing = prefixes.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.first("n_bytes").alias("n_bytes"), *[F.first(p).alias(p) for p in PARENT]
    )
    zero = F.lit(0).cast("long")
    root = ids.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0")
    root = root.select(*[zero.alias(n) for n in NODE], "conv_id", "n_convs", *[zero.alias(n) for n in ("n_bytes", *PARENT)])
    limit = math.isqrt(prefixes.count())
    nodes = checkpointed(passing.unionByName(root).select(
        "*", ((F.col("n_convs") > limit) | (F.col("depth") == 0)).alias("busy"),
        zero.alias("n_children"), zero.alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("n_bytes")).alias("saved_tokens"),
    ))
    busy, calm = nodes.where("busy"), nodes.where("NOT busy")  # at most ``limit`` + 1 busy ones

    # The subtree that a node below the busy ones belongs to: the first such node on the way to its smallest conversation.
    below = prefixes.join(F.broadcast(busy.select(*NODE)), NODE, "left_anti")
    subtrees = below.groupBy("conv_id").agg(F.min_by(F.struct("node_a", "node_b"), "depth").alias("subtree"))
    level_order = [F.col("depth").desc(), "node_a", "node_b"]
    sharded = calm.join(subtrees, "conv_id").repartition("subtree").sortWithinPartitions(*level_order).drop("subtree")
    calm = checkpointed(sharded.mapInArrow(_forwarded, sharded.schema))

    # Roots of the shards' subtrees are the calm children of busy nodes; their totals are added up before they are sent.
    above = busy.select((F.col("depth") + 1).alias("depth"), F.col("node_a").alias("parent_a"), F.col("node_b").alias("parent_b"), F.col("conv_id").alias("parent_conv_id"))
    of_busy = calm.join(F.broadcast(above), ["depth", *PARENT])
    sent = of_busy.groupBy((F.col("depth") - 1).alias("depth"), F.col("parent_a").alias("node_a"), F.col("parent_b").alias("node_b")).agg(
        F.count(F.lit(1)).alias("_children"), F.sum("n_leaves").alias("_leaves"), F.sum("saved_tokens").alias("_saved")
    )
    received = busy.join(sent, NODE, "left").select(
        *[c for c in nodes.columns if c not in TOTALS], F.coalesce("_children", zero).alias("n_children"), F.coalesce("_leaves", zero).alias("n_leaves"),
        (F.col("saved_tokens") + F.coalesce("_saved", zero)).alias("saved_tokens"),
    )
    top = received.coalesce(1).sortWithinPartitions(*level_order)
    finished = checkpointed(top.mapInArrow(_forwarded, top.schema).unionByName(calm.select(*top.columns)))

    # Parents: busy ones have many children but are few, so they are broadcast; a calm one has no more children than conversations.
    calm_above = calm.select((F.col("depth") + 1).alias("depth"), F.col("node_a").alias("parent_a"), F.col("node_b").alias("parent_b"), F.col("conv_id").alias("_calm_parent"))
    known = finished.join(F.broadcast(above), ["depth", *PARENT], "left")
    under_busy = known.where("depth = 0 OR parent_conv_id IS NOT NULL")
    under_calm = known.where("depth > 0 AND parent_conv_id IS NULL").drop("parent_conv_id").join(calm_above.withColumnRenamed("_calm_parent", "parent_conv_id"), ["depth", *PARENT])
    linked = under_busy.unionByName(under_calm)

    ends = prefixes.where("is_end").select(*NODE, "conv_id")
    turnless = ids.join(prefixes.where("depth = 1").select("conv_id"), "conv_id", "left_anti")
    ends = ends.unionByName(turnless.select(*[zero.alias(n) for n in NODE], "conv_id"))
    hashed = ends.repartition(*NODE).sortWithinPartitions(*NODE, "conv_id").mapInArrow(_members_hash, "depth long, node_a long, node_b long, ends_sha256 string")
    return linked.join(hashed, NODE, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(NO_MEMBERS)).alias("ends_sha256")
    )
