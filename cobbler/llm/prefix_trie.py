"""Conversations as a trie of shared beginnings, totalled upwards by time-forward processing.

A node is a distinct sequence of first turns; a conversation is a member of every node on
its path.  Totals of a subtree (members, leaves, text saved by sharing) rise from the
longest sequences to the root:

1. Each conversation becomes a path of turn hashes.  Equal paths are counted before they
   are dealt out, sorted, in ranges: such a shard holds whole subtrees, except for the few
   nodes on the path of its first and its last row.
2. Within a shard, Spark sorts the nodes by falling depth.  Each one takes the totals that
   its children left in a priority queue, which spills to disk, and leaves its own.
3. The nodes at the edges of shards, at most two paths a shard, are merged and totalled in
   the same way across all shards.

Nodes are told apart by 128-bit hashes of their turns.  The digest of a node's complete
conversations reads their sorted ids as a stream, in one task however many they are.  A
single conversation's path (24 bytes a turn) has to fit into memory.

Turns are in order of their number, null first; among equal numbers by role and text, and
repeated rows count each.  Null roles and texts are empty.  Rows with a null conversation
belong to none and are left out.  An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import heapq
import pickle
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter
from tempfile import TemporaryFile

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from xxhash import xxh3_128_digest

from cobbler.operators.sizing import broadcast_if_within
from cobbler.tables import read_table
from cobbler.workspace import checkpoint_root

HELD = 500_000            # messages that a queue keeps in memory
ROWS = 10_000             # of an output batch
LISTED = 200_000          # nodes that are broadcast at most
ROOT = bytes(16)
NOBODY = hashlib.sha256(b"").hexdigest()

# What a node has of its own, and what its children add to it.
NODE = {"node": pa.binary(), "parent": pa.binary(), "depth": pa.int64(), "chars": pa.int64(), "ends_sha256": pa.string(), "edge": pa.bool_(),
        "conv_id": pa.int64(), "n_convs": pa.int64(), "n_children": pa.int64(), "n_leaves": pa.int64(), "saved_tokens": pa.int64()}
NODE_SCHEMA = ("node binary, parent binary, depth long, chars long, ends_sha256 string, edge boolean, "
               "conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long")


class SpillingQueue:
    """Tuples in ascending order; what doesn't fit into memory waits in sorted runs on disk."""

    def __init__(self, held: int = HELD):
        self.held, self.near, self.runs, self.made = held, [], [], 0

    def push(self, item: tuple) -> None:
        heapq.heappush(self.near, item)
        if len(self.near) > self.held:
            self.near.sort()
            run = TemporaryFile()
            for spilled in self.near:
                pickle.dump(spilled, run)
            run.seek(0)
            self.near = []
            self._advance(run)

    def _advance(self, run) -> None:
        try:
            self.made += 1
            heapq.heappush(self.runs, (pickle.load(run), self.made, run))
        except EOFError:
            run.close()

    def first(self) -> tuple | None:
        """The smallest item, which stays."""
        return min(self.near[:1] + [run[0] for run in self.runs[:1]], default=None)

    def pop(self) -> tuple:
        if not self.runs or self.near and self.near[0] <= self.runs[0][0]:
            return heapq.heappop(self.near)
        item, _, run = heapq.heappop(self.runs)
        self._advance(run)
        return item


def _batches(rows: Iterator[tuple], kinds: dict[str, pa.DataType]) -> Iterator[pa.RecordBatch]:
    """Rows as record batches of bounded size."""
    while held := list(islice(rows, ROWS)):
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*held), kinds.values())], names=list(kinds))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _digest_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each path: its smallest conversation, how many there are, and the digest of all."""
    def rows() -> Iterator[tuple]:
        for path, members in groupby(_read(batches), itemgetter(0)):
            smallest, n, digest = None, 0, hashlib.sha256()
            for _, conv in members:
                digest.update(b",%d" % conv if n else b"%d" % conv)
                smallest, n = conv if n == 0 else smallest, n + 1
            yield path, smallest, n, digest.hexdigest()

    return _batches(rows(), {"name": pa.binary(), "conv_id": pa.int64(), "n_convs": pa.int64(), "ends_sha256": pa.string()})


def _grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of a shard, whose paths come in order; those of its first and last path are at its edges."""
    def rows() -> Iterator[tuple]:
        before, branch = None, []
        for path, chars, conv, n, ends in _read(batches):
            turns = [path[i:i + 16] for i in range(0, len(path), 16)]
            same = 0
            while before is not None and same < min(len(turns), len(before)) and turns[same] == before[same]:
                same += 1
            edge = before is None
            if edge:
                branch.append([ROOT, None, 0, 0, None, True, None, 0, 0, 0, 0])
            while len(branch) > same + 1:
                yield branch.pop()
            for depth in range(same, len(turns)):
                above = branch[-1][0]
                branch.append([xxh3_128_digest(above + turns[depth]), above, depth + 1, chars[depth], None, edge, None, 0, 0, 0, 0])
            branch[-1][4], branch[-1][6], branch[-1][7] = ends, conv, n
            before = turns
        for node in reversed(branch):
            yield [*node[:5], True, *node[6:]]

    return _batches(rows(), NODE)


def _rise(batches: Iterator[pa.RecordBatch], across: bool = False) -> Iterator[pa.RecordBatch]:
    """Nodes with the totals of their subtrees; they come by falling depth, and by name within one.

    Nodes at the edge of a shard gather what their other children leave, and wait to be
    totalled `across` shards.
    """
    def rows() -> Iterator[tuple]:
        queue = SpillingQueue()
        for node, parent, depth, chars, ends, edge, conv, n, children, leaves, saved in _read(batches):
            while (message := queue.first()) and message[:2] == (-depth, node):
                _, _, least, members, below, spared = queue.pop()
                conv = least if conv is None else min(conv, least)
                n, children, leaves, saved = n + members, children + 1, leaves + below, saved + spared
            if across or not edge:
                leaves, saved = leaves if children else 1, saved + (n - 1) * chars
                if parent is not None:
                    queue.push((1 - depth, parent, conv, n, leaves, saved))
            yield node, parent, depth, chars, ends, edge and not across, conv, n, children, leaves, saved

    return _batches(rows(), NODE)


def paths(turns: DataFrame, shared_turns: Column | None = None, family: Column | None = None) -> DataFrame:
    """`(conv_id, path binary, chars array<long>)` for each conversation: 16 bytes and a length for every turn.

    With `shared_turns`, the conversation that `family` names gives so many first turns in
    place of a conversation's own; both are columns of `conv_id`.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    turn = F.struct("turn", role.alias("role"), F.md5(text).alias("hash"), F.length(text).cast("long").alias("chars"))
    named = lambda t: F.struct(F.md5(F.concat(t["hash"], t["role"])).alias("name"), t["chars"].alias("chars"))
    own = (turns.filter("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"), turn.alias("turn"))
           .groupBy("conv_id").agg(F.transform(F.array_sort(F.collect_list("turn")), named).alias("turns")))
    if shared_turns is not None:
        own = own.withColumn("family", family).withColumn("n", shared_turns.cast("int")).checkpoint()
        heads = own.select(F.col("conv_id").alias("family"), F.col("turns").alias("head")).join(own.select("family").distinct(), "family", "left_semi")
        rest = F.slice("turns", F.col("n") + 1, F.greatest(F.size("turns"), F.lit(1)))
        own = (own.join(heads, "family", "left")
               .select("conv_id", F.when(F.col("head").isNull(), rest).otherwise(F.concat(F.slice("head", F.lit(1), F.col("n")), rest)).alias("turns")))
    return own.select("conv_id", F.unhex(F.array_join("turns.name", "")).alias("path"), F.col("turns.chars").alias("chars"))


def trie(walked: DataFrame) -> DataFrame:
    """One row for each node of the trie of `paths`, with the totals of its subtree."""
    checkpoint_root(walked.sparkSession)
    walked = walked.withColumn("name", F.unhex(F.md5("path"))).checkpoint()
    ends = (walked.select("name", "conv_id").repartition("name").sortWithinPartitions("name", "conv_id")
            .mapInArrow(_digest_ids, "name binary, conv_id long, n_convs long, ends_sha256 string"))
    distinct = walked.groupBy("name").agg(F.first("path").alias("path"), F.first("chars").alias("chars")).join(ends, "name").checkpoint()
    shards = (distinct.select("path", "chars", "conv_id", "n_convs", "ends_sha256").repartitionByRange("path").sortWithinPartitions("path")
              .mapInArrow(_grow, NODE_SCHEMA).sortWithinPartitions(F.desc("depth"), "node").mapInArrow(_rise, NODE_SCHEMA).checkpoint())
    whole = {"parent": F.max, "depth": F.max, "chars": F.max, "ends_sha256": F.max, "edge": F.max, "conv_id": F.min}
    edges = (shards.filter("edge").groupBy("node").agg(*(whole.get(c, F.sum)(c).alias(c) for c in NODE if c != "node"))
             .repartition(1).sortWithinPartitions(F.desc("depth"), "node").mapInArrow(lambda rows: _rise(rows, across=True), NODE_SCHEMA))
    nodes = shards.filter("NOT edge").union(edges).checkpoint()
    above = nodes.filter("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(broadcast_if_within(above, LISTED), "parent", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.lit(NOBODY)).alias("ends_sha256")))


def prefix_trie_job(spark: SparkSession, tables: str) -> DataFrame:
    """The trie of all conversations, each of which begins with up to five turns of the first one of its hundred."""
    conv = F.col("conv_id")
    shared = F.crc32(conv.cast("string").cast("binary")) % 6
    return trie(paths(read_table(spark, tables, "conversations"), shared, conv - conv % 100))
