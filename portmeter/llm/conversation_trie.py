"""The tree of all beginnings that conversations share, with totals of every subtree.

Conversations that begin alike need the tokens of their common turns only once.
The tree shows how much that saves: each node is one distinct sequence of first
turns.  Totals rise from the leaves by time-forward processing.  Nodes are
sorted by reverse level order, every node sends its totals to its parent
through a priority queue, and the parent finds them there when its turn comes.

Nodes are dealt to tasks in shards, each the whole subtree of one node.  The few
nodes above them, which many conversations share, are settled last from the sums
that the shards' roots send them.  A third of all conversations may so begin
alike, or be copies of each other.
"""

from __future__ import annotations

import hashlib
import heapq
import os
import pickle
import tempfile
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portmeter.llm.storage import written

ROOT = bytes(16)
#: A node's place lists four bytes of each of its first 16 turns, enough to find the shard it belongs to.
PLACE_TURNS, PLACE_BYTES = 16, 4
NO_ENDS = hashlib.sha256(b"").hexdigest()

PATHS = "conv_id long, depth long, node binary, parent binary, place binary, n_bytes long, ends boolean"
RESULT = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
    "saved_tokens long, ends_sha256 string"
)
SETTLED = RESULT + ", parent binary"
ROWS = 4096


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows gathered into record batches."""
    held = []
    for row in rows:
        held.append(row)
        if len(held) == ROWS:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _schema(ddl: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "binary": pa.binary(), "string": pa.string(), "boolean": pa.bool_()}
    return pa.schema([(name, kinds[kind]) for name, kind in (field.split() for field in ddl.split(", "))])


def _paths(rows: Iterator[tuple]) -> Iterator[tuple]:
    """The nodes that each conversation passes, from (conv_id, digest, n_bytes) in order of turns.

    A row without digest only names its conversation.  One row at a time is
    held, so a conversation may be of any length.
    """
    last = None
    for conv, digest, n_bytes in rows:
        if last is None or last[0] != conv:
            if last is not None:
                yield (*last, True)
            last = (conv, 0, ROOT, None, b"", 0)
        if digest is not None:
            yield (*last, False)
            _, depth, parent, _, place, _ = last
            node = hashlib.blake2b(parent + digest, digest_size=16).digest()
            if depth < PLACE_TURNS:
                place += node[:PLACE_BYTES]
            last = (conv, depth + 1, node, parent, place, n_bytes)
    if last is not None:
        yield (*last, True)


def _end_digests(rows: Iterator[tuple]) -> Iterator[tuple]:
    """One row per node with a digest of the conversations that end there, from (node, place, depth, conv_id) sorted."""
    node, digest = None, None
    for key, place, depth, conv in rows:
        if node is None or key != node[0]:
            if node is not None:
                yield (*node, digest.hexdigest())
            node, digest = (key, place, depth), hashlib.sha256(str(conv).encode())
        else:
            digest.update(b",%d" % conv)
    if node is not None:
        yield (*node, digest.hexdigest())


class MessageQueue:
    """A priority queue of tuples; beyond ``most`` it writes them to disk as sorted runs.

    The runs are nameless files in Spark's own scratch folders and, like the runs
    of Spark's sorts, serve only the task that wrote them.
    """

    def __init__(self, most: int = 200_000):
        self.most, self.held, self.fronts, self.n_runs = most, [], [], 0

    def push(self, message: tuple) -> None:
        heapq.heappush(self.held, message)
        if len(self.held) > self.most:
            self.held.sort()
            scratch = os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0]
            run = tempfile.TemporaryFile(dir=scratch if os.path.isdir(scratch) else None)
            for at in range(0, len(self.held), ROWS):
                pickle.dump(self.held[at : at + ROWS], run)
            run.seek(0)
            self.held = []
            self.n_runs += 1
            self._advance(self._read(run), self.n_runs)

    @staticmethod
    def _read(run) -> Iterator[tuple]:
        with run:
            while True:
                try:
                    yield from pickle.load(run)
                except EOFError:
                    return

    def _advance(self, run: Iterator[tuple], number: int) -> None:
        if (front := next(run, None)) is not None:
            heapq.heappush(self.fronts, (front, number, run))

    def take(self, address: tuple) -> Iterator[tuple]:
        """Remove and return the messages that begin with ``address``, which must be the smallest left."""
        n = len(address)
        while True:
            if self.fronts and (not self.held or self.fronts[0][0] < self.held[0]):
                if self.fronts[0][0][:n] != address:
                    return
                message, number, run = heapq.heappop(self.fronts)
                self._advance(run, number)
                yield message
            elif self.held and self.held[0][:n] == address:
                yield heapq.heappop(self.held)
            else:
                return


def _settle(rows: Iterator[tuple], above: dict[bytes, int], most: int) -> Iterator[tuple]:
    """Totals of every node, from a shard's rows in reverse level order.

    Rows are (depth, node, parent, conv_id, n_convs, n_bytes, ends, n_children,
    n_leaves, saved): one with the node's own figures and any number with sums
    or digests to add.  A message carries a child's totals and its result row,
    which the parent completes with its own conv_id.  ``above`` names the
    parents outside the shard; what they are owed is summed and returned at the
    end in rows without conv_id.
    """
    queue = MessageQueue(most)
    owed: dict[tuple[int, bytes], list[int]] = {}

    def close(node: list) -> Iterator[tuple]:
        depth, key, parent, conv, n_convs, n_bytes, ends, n_children, n_leaves, saved = node
        for message in queue.take((-depth, key)):
            child_conv, *child = message[2:]
            n_children, n_leaves, saved = n_children + 1, n_leaves + child[3], saved + child[4]
            yield (child_conv, depth + 1, conv, *child[1:], None)
        n_leaves = n_leaves or 1
        saved += (n_convs - 1) * n_bytes
        totals = (n_convs, n_children, n_leaves, saved, ends or NO_ENDS)
        if parent is None:
            yield (conv, depth, None, *totals, None)
        elif parent in above:
            yield (conv, depth, above[parent], *totals, None)
            due = owed.setdefault((depth - 1, parent), [0, 0, 0])
            due[0], due[1], due[2] = due[0] + 1, due[1] + n_leaves, due[2] + saved
        else:
            queue.push((1 - depth, parent, conv, depth, *totals))

    node = None
    for row in rows:
        if node is not None and row[1] == node[1]:
            node[2:7] = [a if a is not None else b for a, b in zip(node[2:7], row[2:7])]
            node[7:] = [a + b for a, b in zip(node[7:], row[7:])]
        else:
            if node is not None:
                yield from close(node)
            node = list(row)
    if node is not None:
        yield from close(node)
    for (depth, parent), sums in owed.items():
        yield (None, depth, None, None, *sums, None, parent)


def _in_arrow(df: DataFrame, work: Callable[[Iterator[tuple]], Iterator[tuple]], ddl: str) -> DataFrame:
    return df.mapInArrow(lambda batches: _batches(work(_rows(batches)), _schema(ddl)), ddl)


def _shard(place: bytes, depth: int, top: set[bytes]) -> bytes | None:
    """The place of the shallowest node on the way to this one that is not in ``top``; none if all are."""
    for end in range(PLACE_BYTES, len(place) + 1, PLACE_BYTES):
        if place[:end] not in top:
            return place[:end]
    return place if depth > PLACE_TURNS else None


def prefix_tree(
    turns: DataFrame, conversations: DataFrame | None = None, shards: int = 1000, most_messages: int = 200_000
) -> DataFrame:
    """One row per distinct sequence of first turns, with totals of its subtree.

    ``turns`` has conv_id, turn, role and text; ``conversations`` may add the
    conv_id of conversations without turns.  Turns are ordered by turn, null
    first, and those that share a number by role and a digest of the text, so
    repeated turns stay and stand together.  A null role or text counts as
    empty.  Rows without conv_id belong to no conversation.  No conversations
    give no nodes.

    A node is named by its smallest member (conv_id) and its depth.  Columns:
    parent_conv_id, n_convs (conversations that begin so), n_children, n_leaves
    (nodes without children in the subtree), saved_tokens (bytes that repeats
    of the subtree's turns would need) and ends_sha256 (digest of the
    conversations that end here).

    A shard is a subtree that at most one in ``shards`` conversations enters; each
    task keeps at most ``most_messages`` of its messages in memory.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    steps = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn"),
        role.alias("role"),
        F.unhex(F.sha2(F.concat_ws(":", F.length(role).cast("string"), role, text), 256)).alias("digest"),
        F.octet_length(text).cast("long").alias("n_bytes"),
    )
    if conversations is not None:
        named = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"))
        steps = steps.unionByName(named, allowMissingColumns=True)
    order = ["conv_id", "turn", "role", "digest"]
    ordered = steps.repartition("conv_id").sortWithinPartitions(*order).select("conv_id", "digest", "n_bytes")
    paths = written(_in_arrow(ordered, _paths, PATHS), "conversation_paths")

    n_convs = paths.where("depth = 0").count()
    nodes = paths.groupBy("node", "parent", "place", "depth", "n_bytes").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")
    )
    ends = paths.where("ends").select("node", "place", "depth", "conv_id")
    ends = ends.repartition("node").sortWithinPartitions("node", "conv_id")
    digests = _in_arrow(ends, _end_digests, "node binary, place binary, depth long, ends string")
    records = written(nodes.unionByName(digests, allowMissingColumns=True), "conversation_nodes")

    # A level has fewer than ``shards`` nodes that so many conversations pass, so this set stays small at any size.
    is_shared = (F.col("n_convs") * shards > n_convs) & (F.col("depth") <= PLACE_TURNS)
    places = {row.place for row in records.where(is_shared).select("place").distinct().collect()}
    top = records.where(F.col("depth") <= PLACE_TURNS).join(
        F.broadcast(turns.sparkSession.createDataFrame([(bytearray(p),) for p in places], "place binary")), "place", "left_semi"
    )
    above = {row.node: row.conv_id for row in top.where("conv_id is not null").select("node", "conv_id").collect()}

    def dealt(rows: Iterator[tuple]) -> Iterator[tuple]:
        for *figures, depth, place in rows:
            if (shard := _shard(place, depth, places)) is not None:
                yield (*figures, depth, shard)

    figures = "node binary, parent binary, conv_id long, n_convs long, n_bytes long, ends string, depth long"
    columns = ["depth", "node", "parent", "conv_id", "n_convs", "n_bytes", "ends"]
    sums = ["n_children", "n_leaves", "saved_tokens"]
    nothing = [F.lit(0).cast("long").alias(name) for name in sums]

    def settled(df: DataFrame, above: dict[bytes, int]) -> DataFrame:
        rows = df.sortWithinPartitions(F.desc("depth"), "node")
        return _in_arrow(rows, lambda rows: _settle(rows, above, most_messages), SETTLED)

    sharded = _in_arrow(records.select(*[f.split()[0] for f in figures.split(", ")], "place"), dealt, figures + ", shard binary")
    below = written(settled(sharded.repartition("shard").select(*columns, *nothing), above), "conversation_shards")
    due = below.where("conv_id is null").groupBy("depth", F.col("parent").alias("node")).agg(*[F.sum(c).alias(c) for c in sums])
    tops = top.select(*columns, *nothing).unionByName(due, allowMissingColumns=True)
    return below.where("conv_id is not null").unionByName(settled(tops.repartition(1), {})).drop("parent")
