"""The prefix trie of conversations, with totals over the subtree of every node.

A node stands for the first turns that some conversations share. Totals go up by time-forward
processing: nodes are sorted from the deepest level to the top, and each hands its finished row to its
parent through a priority queue that spills, so that it arrives when the parent's turn comes.

Nodes that many conversations pass form the crown. Below it, every subtree is a shard, small enough for
one task. The rows of shard roots are summed up for each parent, and the same pass then goes over the crown.
"""

from __future__ import annotations

import hashlib
import heapq
import math
import pickle
import tempfile
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrisk.llm.mixing import WORD
from cardrisk.session import stored

#: Conversations that a shard holds at most, unless the crown would get more nodes than ``MOST_CROWN``.
SHARD, MOST_CROWN = 100, 100_000
#: Conversation ids are gathered for one node in ranges of this many.
ID_RANGE = 1 << 18
ROOT = b"\0" * 16
PREFIX = "conv_id long, depth int, node binary, parent binary, words long, ends boolean, shard binary"
NODE = "node binary, parent binary, depth int, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
TOTALS = ["n_children", "n_leaves", "saved_tokens"]


class SpillingQueue:
    """A priority queue of tuples; beyond ``limit`` in memory they go to sorted runs in unnamed scratch files.

    Like Spark's own spills, the runs belong to one attempt of a task and vanish with it.
    """

    BLOCK = 1024

    def __init__(self, limit: int = 200_000) -> None:
        self.limit, self.heap, self.heads, self.runs = limit, [], [], []

    def push(self, item: tuple) -> None:
        if len(self.heap) >= self.limit:
            run = tempfile.TemporaryFile()
            self.heap.sort()
            for i in range(0, len(self.heap), self.BLOCK):
                pickle.dump(self.heap[i : i + self.BLOCK], run)
            run.seek(0)
            self.heap = []
            self.runs.append(self.read(run))
            self.advance(len(self.runs) - 1)
        heapq.heappush(self.heap, item)

    @staticmethod
    def read(run) -> Iterator[tuple]:
        with run:
            while True:
                try:
                    yield from pickle.load(run)
                except EOFError:
                    return

    def advance(self, i: int) -> None:
        item = next(self.runs[i], None)
        if item is not None:
            heapq.heappush(self.heads, (item, i))

    def pop_upto(self, key: tuple) -> Iterator[tuple]:
        """Take out, in order, all items whose first two fields are at most ``key``."""
        while True:
            spilled = bool(self.heads) and (not self.heap or self.heads[0][0] < self.heap[0])
            source = self.heads[0][0] if spilled else self.heap[0] if self.heap else None
            if source is None or source[:2] > key:
                return
            if spilled:
                _, i = heapq.heappop(self.heads)
                self.advance(i)
            else:
                heapq.heappop(self.heap)
            yield source


def prefixes(turns: DataFrame, crown: set[bytes]) -> DataFrame:
    """A row for every turn of every conversation, and one for the root, with the hash of all turns so far.

    ``shard`` is the first node on the way from the root that isn't in ``crown``, null inside the crown.
    """
    rows = turns.repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "mark")
    fields = [f.split() for f in PREFIX.split(", ")]
    types = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary(), "boolean": pa.bool_()}
    schema = pa.schema([(name, types[kind]) for name, kind in fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None  # the latest prefix waits until it is known whether the conversation goes on
        for batch in batches:
            out = []
            for conv_id, content, words, lost in zip(*(c.to_pylist() for c in batch.columns)):
                if last is None or last[0] != conv_id:
                    if last is not None:
                        out.append((*last[:5], True, last[5]))
                    last = conv_id, 0, ROOT, None, 0, None if ROOT in crown else ROOT
                if lost:
                    continue
                out.append((*last[:5], False, last[5]))
                node = xxhash.xxh3_128_digest(last[2] + content)
                last = conv_id, last[1] + 1, node, last[2], words, last[5] or (None if node in crown else node)
            yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*out) if out else [[]] * len(schema), schema)], schema=schema)
        if last is not None:
            yield pa.RecordBatch.from_arrays([pa.array([x], f.type) for x, f in zip((*last[:5], True, last[5]), schema)], schema=schema)

    return rows.select("conv_id", "content", "words", "lost").mapInArrow(run, PREFIX)


def time_forward(rows: DataFrame) -> DataFrame:
    """Finish the nodes in ``rows``, sorted by level from the deepest up inside each partition.

    A node may come in several rows, which follow each other; rows of one node add up. A child is put out
    when its parent comes, with the parent's ``conv_id``. Nodes whose parent isn't there have none.
    """
    names = [f.split()[0] for f in NODE.split(", ")]
    types = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary(), "string": pa.string()}
    schema = pa.schema([(name, types[kind]) for name, kind in (f.split() for f in NODE.split(", "))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queue, out, now, digest = SpillingQueue(), [], None, None

        def put(child: tuple, parent_conv_id: int | None) -> None:
            out.append((*child[:4], parent_conv_id, *child[4:]))

        def finish() -> None:
            key = -now["depth"], now["node"]
            totals = [now[x] for x in TOTALS]
            for _, _, child in queue.pop_upto(key):
                if child[1] != now["node"]:  # its parent is in another shard
                    put(child, None)
                    continue
                put(child, now["conv_id"])
                totals = [totals[0] + 1, totals[1] + child[6], totals[2] + child[7]]
            totals[1] = totals[1] or 1
            totals[2] += (now["n_convs"] - 1) * now["words"]
            row = now["node"], now["parent"], now["depth"], now["conv_id"], now["n_convs"], *totals, digest.hexdigest()
            if now["parent"] is None:
                put(row, None)
            else:
                queue.push((1 - now["depth"], now["parent"], row))

        def take() -> pa.RecordBatch:
            columns = list(zip(*out)) if out else [[]] * len(names)
            out.clear()
            return pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(columns, schema)], schema=schema)

        for batch in batches:
            for row in batch.to_pylist():
                if now is None or now["node"] != row["node"]:
                    if now is not None:
                        finish()
                        if len(out) >= 10_000:
                            yield take()
                    now, digest, first = row, hashlib.sha256(), True
                else:
                    now["conv_id"] = min(now["conv_id"], row["conv_id"])
                    for x in ("n_convs", *TOTALS):
                        now[x] += row[x]
                if row["ends"]:
                    digest.update(("" if first else ",").encode() + ",".join(map(str, row["ends"])).encode())
                    first = False
        if now is not None:
            finish()
        for _, _, child in queue.pop_upto((math.inf,)):
            put(child, None)
            if len(out) >= 10_000:
                yield take()
        yield take()

    order = [F.desc("depth"), "node", "id_range"]
    return rows.sortWithinPartitions(*order).select(
        "node", "parent", "depth", "conv_id", "words", "n_convs", *TOTALS, "ends").mapInArrow(run, NODE)


def nodes(conversations: DataFrame, shard: int = SHARD) -> DataFrame:
    """One row for every distinct sequence of first turns (role and text), the empty one included.

    ``conv_id`` is the smallest conversation that starts with the sequence and ``parent_conv_id`` that of
    the sequence without its last turn; ``n_convs`` start with it. ``n_children`` and ``n_leaves`` count the
    nodes right below and the ends of the subtree. ``saved_tokens`` sums, over the subtree, the words of
    each node's last text times the conversations that could reuse it. ``ends_sha256`` is the SHA-256 of the ids,
    in order and joined by commas, of the conversations that end at the node.

    Turns are ordered by ``turn``, null first, equal ones by role and a hash of the text. A null role or text counts as
    empty, repeated rows are turns of their own, rows without a conversation are left out, and further columns
    are ignored. Where a column ``lost`` is true, a turn doesn't exist, but its conversation does. An
    empty table has no nodes.
    """
    lost = F.coalesce(F.col("lost"), F.lit(False)) if "lost" in conversations.columns else F.lit(False)
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(""))
    content = F.unhex(F.substring(F.sha2(F.concat_ws(":", F.length(text("role")), text("role"), text("text")), 256), 1, 32))
    turns = stored(conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), text("role").alias("role"), F.xxhash64(text("text")).alias("mark"),
        content.alias("content"), F.regexp_count(text("text"), F.lit(WORD)).cast("long").alias("words"), lost.alias("lost")), "turns")

    # A node of the crown takes up more than ``most`` of the turns, so the crown has fewer than MOST_CROWN nodes.
    most = max(shard, turns.count() // MOST_CROWN)
    busy = prefixes(turns, {ROOT}).where("depth > 0").groupBy("node").count().where(F.col("count") > most)
    crown = {ROOT} | {bytes(r.node) for r in busy.select("node").collect()}

    rows = prefixes(turns, crown).groupBy("shard", "node", "parent", "depth", "words", F.floor(F.col("conv_id") / ID_RANGE).alias("id_range")).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.array_sort(F.collect_list(F.when(F.col("ends"), F.col("conv_id")))).alias("ends"))
    rows = stored(rows.select("*", *[F.lit(0).cast("long").alias(x) for x in TOTALS]), "prefixes")
    below = stored(time_forward(rows.where("shard is not null").repartition("shard")), "shards")

    roots = below.where("parent_conv_id is null")
    sums = roots.groupBy("parent").agg(F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    upper = rows.where("shard is null").drop("shard")
    first = upper.groupBy("node").agg(F.min("id_range").alias("id_range"))
    seeds = sums.withColumnRenamed("parent", "node").join(first, "node")
    upper = upper.drop(*TOTALS).join(seeds, ["node", "id_range"], "left").na.fill(0, TOTALS)
    top = stored(time_forward(upper.coalesce(1)), "crown")

    parents = top.select(F.col("node").alias("parent"), F.col("conv_id").alias("found"))
    joined = roots.join(F.broadcast(parents), "parent").withColumn("parent_conv_id", F.col("found")).select(below.columns)
    found = below.where("parent_conv_id is not null").unionByName(joined).unionByName(top)
    return found.select("conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", *TOTALS, "ends_sha256")
