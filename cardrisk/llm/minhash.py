"""Near-duplicate documents by one-permutation MinHash.

One hash of every shingle fills all bins of a signature; empty bins borrow from a filled one, each
by its own random order. Documents that agree on a band of the signature share a bucket and are
candidates. They are first compared with one centre of the bucket. Where that leaves a bucket in
several groups, its documents are compared with each other, in blocks that give only links.
Candidates become links only after a comparison of their full shingle sets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrisk.llm.frames import bound_batches, map_slices
from cardrisk.llm.graph import components
from cardrisk.llm.shingles import MIX, scrambled, shingle_set
from cardrisk.session import shared_dir

BANDS, ROWS = 32, 4
BINS = BANDS * ROWS
LEAST_PERCENT = 75
#: Documents and shingles that a block of a bucket holds on average at most; a longer document is a block of its own.
BLOCK_DOCS, BLOCK_SHINGLES = 512, 400_000
#: For each bin, how early it turns to each other bin when it is empty.
TURNS = np.random.default_rng(11).permuted(np.tile(np.arange(BINS, dtype=np.int16), (BINS, 1)), axis=1)
EMPTY = np.uint64(2**64 - 1)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The minimum hash in each bin; an empty bin takes that of the first filled bin in its own order."""
    mixed = scrambled(shingles ^ np.uint64(0x5851F42D4C957F2D))
    where = (mixed >> np.uint64(40)).astype(np.int64) % BINS
    bins = np.full(BINS, EMPTY)
    np.minimum.at(bins, where, mixed)
    filled = np.flatnonzero(bins != EMPTY)
    if len(filled) < BINS:
        bins = np.where(bins != EMPTY, bins, bins[filled[TURNS[:, filled].argmin(axis=1)]])
    return bins


def bands(shingles: np.ndarray) -> np.ndarray:
    """One hash for each band of the signature; hashes of different bands never mean the same bucket."""
    rows = signature(shingles).reshape(BANDS, ROWS)
    return scrambled((rows * MIX[:ROWS]).sum(axis=1) + np.arange(1, BANDS + 1, dtype=np.uint64) * MIX[40]).view(np.int64)


def signed(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, content, bands``; ``content`` is equal for equal shingle sets, null for empty ones."""

    def work(batch: pa.RecordBatch) -> dict:
        sets = [shingle_set(t) for t in batch.column("text").to_pylist()]
        return {
            "doc_id": batch.column("doc_id"),
            "n_shingles": [len(s) for s in sets],
            "content": [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets],
            "bands": [bands(s) if len(s) else None for s in sets],
        }

    return map_slices(docs, "doc_id long, n_shingles long, content binary, bands array<long>", work)


def candidates(kept: DataFrame) -> DataFrame:
    """Distinct pairs ``a < b`` of documents that share a bucket, each with the bucket's smallest or largest id.

    A bucket of n documents gives n - 1 pairs: even bands link to the smallest id, odd ones to the largest.
    """
    rows = kept.select("doc_id", F.posexplode("bands").alias("band", "bucket"))
    turned = F.when(F.col("band") % 2 == 0, F.col("doc_id")).otherwise(-F.col("doc_id"))
    centres = rows.groupBy("bucket").agg(F.min(turned).alias("centre"), F.count("*").alias("n"), F.first("band").alias("side")).where("n > 1")
    centres = centres.select("bucket", F.when(F.col("side") % 2 == 0, F.col("centre")).otherwise(-F.col("centre")).alias("centre"))
    pairs = rows.join(centres, "bucket").where("doc_id != centre")
    return pairs.select(F.least("doc_id", "centre").alias("a"), F.greatest("doc_id", "centre").alias("b")).distinct()


def shingle_sets(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """``doc_id, set`` for every document of ``pairs``."""
    ends = pairs.select(F.col("a").alias("doc_id")).union(pairs.select(F.col("b").alias("doc_id"))).distinct()

    def work(batch: pa.RecordBatch) -> dict:
        return {"doc_id": batch.column("doc_id"), "set": [shingle_set(t).view(np.int64) for t in batch.column("text").to_pylist()]}

    return map_slices(docs.join(ends, "doc_id", "left_semi"), "doc_id long, set array<long>", work)


def confirmed(sets: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs whose full shingle sets are alike enough."""
    side = lambda name: sets.select(F.col("doc_id").alias(name), F.col("set").alias(f"set_{name}"))
    both = pairs.join(side("b"), "b").join(side("a"), "a")
    shared = F.size(F.array_intersect("set_a", "set_b"))
    return both.where(100 * shared >= LEAST_PERCENT * (F.size("set_a") + F.size("set_b") - shared)).select("a", "b")


def alike(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """For each set of distinct shingles on the left and on the right, whether they are alike enough."""
    sizes = [np.array([len(x) for x in side]) for side in (left, right)]
    flat = [np.concatenate(side) for side in (left, right)]
    both = np.intersect1d(*map(np.unique, flat), assume_unique=True)
    shared = np.zeros((len(left), len(right)))
    if len(both):
        owner = [np.repeat(np.arange(len(n)), n) for n in sizes]
        at = [np.minimum(np.searchsorted(both, x), len(both) - 1) for x in flat]
        cells = []
        for who, x, k in zip(owner, flat, at):
            hit = both[k] == x
            order = np.argsort(k[hit], kind="stable")
            cells.append((who[hit][order], k[hit][order]))
        for start in range(0, len(both), 4096):
            parts = []
            for n, (who, k) in zip(sizes, cells):
                low, high = np.searchsorted(k, [start, start + 4096])
                part = np.zeros((len(n), min(4096, len(both) - start)), np.float32)
                part[who[low:high], k[low:high] - start] = 1
                parts.append(part)
            shared += parts[0] @ parts[1].T
    return 100 * shared >= LEAST_PERCENT * (sizes[0][:, None] + sizes[1] - shared)


def spanning(left: np.ndarray, right: np.ndarray, linked: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect the same groups as all of ``linked``, fewer than there are groups on both sides."""
    root: dict[int, int] = {}

    def find(x: int) -> int:
        while (up := root.get(x, x)) != x:
            root[x] = root.get(up, up)
            x = up
        return x

    out = []
    for i, j in np.argwhere(linked).tolist():
        a, b = find(int(left[i])), find(int(right[j]))
        if a != b:
            root[max(a, b)] = min(a, b)
            out.append((int(left[i]), int(right[j])))
    return out


def links_of_blocks(docs: pa.Table) -> pa.Table:
    """``a, b``: links between the groups of one or two blocks ``i`` and ``j`` of a bucket."""
    sides = []
    for name in ("i", "j"):
        side = docs.filter(pc.equal(docs["block"], docs[name]))
        sets = side["set"].combine_chunks()
        flat, ends = sets.flatten().to_numpy(), np.concatenate([[0], np.cumsum(sets.value_lengths().to_numpy())])
        sides.append((side["component"].to_numpy(), [flat[a:b] for a, b in zip(ends, ends[1:])]))
    (left, x), (right, y) = sides
    links = spanning(left, right, alike(x, y) & (left[:, None] != right)) if x and y else []
    return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})


def links_between_groups(kept: DataFrame, sets: DataFrame, groups: DataFrame) -> DataFrame:
    """``a, b``: links between the groups of documents that share a bucket, found by comparing all its documents.

    ``groups`` has the ``node, component`` known so far. A bucket of one group needs no comparison, nor
    does one of two documents, which its centre has settled. Buckets of the same documents are compared once.
    """
    rows = kept.select("doc_id", "n_shingles", F.explode("bands").alias("bucket")).join(groups, F.col("doc_id") == F.col("node"), "left")
    rows = rows.select("bucket", "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component"))
    mark = lambda seed: F.sum(F.xxhash64(F.lit(seed), "doc_id").cast("decimal(38,0)")).alias(f"mark{seed}")
    n_blocks = F.ceil(F.greatest(F.count("*") / BLOCK_DOCS, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("n_blocks")
    mixed = rows.groupBy("bucket").agg(F.count("*").alias("n"), F.min("component").alias("low"), F.max("component").alias("high"), n_blocks, mark(1), mark(2))
    mixed = mixed.where("n > 2 and low < high").groupBy("n", "mark1", "mark2").agg(F.min(F.struct("bucket", "n_blocks")).alias("one")).select("one.*")
    members = rows.join(mixed, "bucket").select("bucket", "n_blocks", F.pmod(F.xxhash64("doc_id"), "n_blocks").cast("int").alias("block"), "doc_id", "component")
    # Each block meets every block of its bucket, itself included. Sets travel as rows of their own, so no
    # executor holds more of a bucket than two blocks.
    other = F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)).alias("other")
    met = members.join(sets, "doc_id").select("bucket", "block", "component", "set", other)
    met = met.select("bucket", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "block", "component", "set")
    return met.groupBy("bucket", "i", "j").applyInArrow(links_of_blocks, "a long, b long")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id``: groups of documents linked by a similarity of at least 75 %.

    ``component_id`` is the smallest id that links reach. Rows without an id are left out; rows that
    repeat an id each give a row and are linked by any of their texts. Documents without words are linked with nothing.
    """
    shared_dir(docs.sparkSession)
    bound_batches(docs.sparkSession)
    docs = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows = signed(docs).checkpoint()
    # Equal sets stand for one another: only the smallest id of each content is compared.
    # Stored, so that the join can split a content that very many documents share.
    first = rows.where("content is not null").groupBy("content").agg(F.min("doc_id").alias("first")).checkpoint()
    rows = rows.join(first, "content", "left").select("doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("first"), "bands").checkpoint()
    kept = rows.where("doc_id = first and bands is not null")
    pairs = candidates(kept).checkpoint()
    sets = shingle_sets(docs, pairs).checkpoint()
    links = confirmed(sets, pairs).checkpoint()
    links = links.union(links_between_groups(kept, sets, components(links)))
    groups = components(links)
    return rows.join(groups, F.col("first") == F.col("node"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "first").alias("component_id")
    )
