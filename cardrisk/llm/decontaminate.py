"""Finds benchmark items in documents.

A window of a document as long as an item gets a SimHash fingerprint of its weighted shingles. A
multi-index over blocks of the fingerprint finds every item within a Hamming radius, and the exact
weighted similarity of the shingles decides. Only windows that hold enough of an item's shingles, wherever
they stand, are fingerprinted: all others stay below the least similarity.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrisk.llm.frames import filter_texts, map_slices
from cardrisk.llm.shingles import SHINGLE, windows, word_hashes

LEAST = 0.75
BLOCKS, ERRORS = 8, 2
#: A fingerprint within this many bits differs in at most ERRORS bits in one of the blocks at least.
RADIUS = BLOCKS * (ERRORS + 1) - 1
#: Items that one pass over the documents looks for; larger benchmarks take several passes.
ITEMS_PER_PASS = 20_000
#: For each value of a block, the values that differ from it in at most ERRORS bits.
CLOSE = [[b for b in range(256) if (a ^ b).bit_count() <= ERRORS] for a in range(256)]
SIEVE_BITS = 22


def words_of(text: str | None) -> np.ndarray:
    return word_hashes((text or "").encode("utf-8", "replace").lower().split())


def item_shingles(words: np.ndarray) -> np.ndarray:
    return windows(words, min(SHINGLE, len(words)))


class Benchmark:
    """The items of one pass, by their shingles and by the blocks of their fingerprints.

    Items go by their place in the pass, so several may have the same id; ``labels`` has the ids.
    ``total`` counts the items with words of the whole benchmark, ``holders`` those that hold a
    shingle, for every shingle of more than one: an item weighs the same in whatever pass it is.
    """

    def __init__(self, items: list[tuple[int, str]], total: int, holders: dict[int, int]):
        self.labels = [label for label, _ in items]
        words = {i: w for i, w in enumerate(words_of(t) for _, t in items) if len(w)}
        self.length = {i: len(w) for i, w in words.items()}
        lists = {i: item_shingles(w) for i, w in words.items()}
        self.most = float(np.log1p(total))
        self.weight = {s: float(np.log1p(total / n)) for s, n in holders.items()}
        self.counts = {i: Counter(x.tolist()) for i, x in lists.items()}
        self.own_weight = {i: self.total(c) for i, c in self.counts.items()}
        self.holders: dict[int, list[int]] = defaultdict(list)
        for i, c in self.counts.items():
            for s in c:
                self.holders[s].append(i)
        self.sizes = sorted({min(SHINGLE, n) for n in self.length.values()})
        self.sieve = np.zeros(1 << SIEVE_BITS, bool)
        self.sieve[np.array(list(self.holders), np.uint64) >> np.uint64(64 - SIEVE_BITS)] = True
        self.marks = {i: self.fingerprint(x) for i, x in lists.items()}
        self.index: dict[tuple[int, int, int], list[int]] = defaultdict(list)
        for i, mark in self.marks.items():
            for block, value in enumerate(mark.tolist()):
                self.index[self.length[i], block, value].append(i)

    def weigh(self, shingle: int) -> float:
        """Shingles of few items weigh more; those of one item or none weigh most."""
        return self.weight.get(shingle, self.most)

    def fingerprint(self, shingles: np.ndarray) -> np.ndarray:
        """The SimHash of weighted shingles, as BLOCKS bytes."""
        bits = np.unpackbits(np.ascontiguousarray(shingles).view(np.uint8).reshape(-1, 8), axis=1).astype(float) * 2 - 1
        return np.packbits(np.array([self.weigh(s) for s in shingles.tolist()]) @ bits > 0)

    def near(self, length: int, mark: np.ndarray) -> list[int]:
        """Every item of ``length`` words whose fingerprint lies within the radius."""
        found = {i for block, value in enumerate(mark.tolist()) for close in CLOSE[value] for i in self.index.get((length, block, close), ())}
        return [i for i in sorted(found) if np.unpackbits(self.marks[i] ^ mark).sum() <= RADIUS]

    def total(self, counts: Counter) -> float:
        return sum(self.weigh(s) * n for s, n in counts.items())

    def similarity(self, item: int, shingles: np.ndarray) -> float:
        """Weight that item and window share, by the weight that either has; repeats count."""
        a, b = self.counts[item], Counter(shingles.tolist())
        return self.total(a & b) / self.total(a | b)

    def windows_of(self, item: int, hits: np.ndarray, weights: np.ndarray, width: int, count: int) -> np.ndarray:
        """Starts of the windows of ``width`` shingles, in a text of ``count``, whose ``hits`` weigh enough to be like the item."""
        least = LEAST * self.own_weight[item] * (1 - 1e-9)
        sums = np.concatenate([[0.0], np.cumsum(weights)])
        if sums[-1] < least:
            return np.zeros(0, np.int64)
        starts = np.unique(np.clip(hits[:, None] - np.arange(width), 0, max(0, count - width)))
        inside = sums[np.searchsorted(hits, starts + width)] - sums[np.searchsorted(hits, starts)]
        return starts[inside >= least]

    def find(self, text: str | None) -> dict[int, tuple[float, int]]:
        """The places of the items that a text holds, each with its best similarity and the first word of that window."""
        found: dict[int, tuple[float, int]] = {}
        words = words_of(text)
        for size in self.sizes:
            shingles = windows(words, size)
            hits: dict[int, list[int]] = defaultdict(list)
            for p in np.flatnonzero(self.sieve[shingles >> np.uint64(64 - SIEVE_BITS)]).tolist():
                for item in self.holders.get(int(shingles[p]), ()):
                    if min(SHINGLE, self.length[item]) == size:
                        hits[item].append(p)
            starts = set()
            for item, places in hits.items():
                weights = np.array([self.weigh(s) for s in shingles[places].tolist()])
                n = self.length[item]
                starts.update((n, s) for s in self.windows_of(item, np.array(places), weights, n - size + 1, len(shingles)).tolist())
            for n, start in sorted(starts):
                window = shingles[start : start + n - size + 1]
                for item in self.near(n, self.fingerprint(window)):
                    alike = self.similarity(item, window)
                    if alike >= LEAST and alike > found.get(item, (0.0, 0))[0]:
                        found[item] = (alike, start)
        return found


def passes(benchmark: DataFrame) -> Iterator[Benchmark]:
    """The benchmark in parts of about ITEMS_PER_PASS items; items without an id or words are left out.

    An id may stand for several texts; rows that repeat both are one item.
    """
    items = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("long").alias("item_id"), "text").distinct()

    def work(batch: pa.RecordBatch) -> dict:
        words = [words_of(t) for t in batch.column("text").to_pylist()]
        return {"shingles": [np.unique(item_shingles(w)).view(np.int64) if len(w) else None for w in words]}

    sets = map_slices(items, "shingles array<long>", work).where("shingles is not null")
    total = sets.count()
    if not total:
        return
    shared = sets.select(F.explode("shingles").alias("shingle")).groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1").toArrow()
    holders = dict(zip(shared["shingle"].to_numpy().view(np.uint64).tolist(), shared["n"].to_pylist()))
    n = -(-total // ITEMS_PER_PASS)
    for part in range(n):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == part).collect()
        if rows:
            yield Benchmark(sorted((r.item_id, r.text) for r in rows), total, holders)


def matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, similarity, first_word``: one row for each document and benchmark item that it holds.

    ``first_word`` counts from 0. Null and empty texts hold nothing; an empty benchmark gives no rows.
    """
    schema = "doc_id long, found array<struct<item_id:long,similarity:double,first_word:int>>"

    def search(items: Benchmark) -> Callable[[pa.RecordBatch], dict]:
        def work(batch: pa.RecordBatch) -> dict:
            found = [items.find(t) for t in batch.column("text").to_pylist()]
            rows = [[{"item_id": items.labels[i], "similarity": s, "first_word": w} for i, (s, w) in sorted(f.items())] for f in found]
            return {"doc_id": batch.column("doc_id"), "found": rows}

        return work

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    out = docs.sparkSession.createDataFrame([], schema)
    for items in passes(benchmark):
        out = out.union(map_slices(docs, schema, search(items)))
    return out.select("doc_id", F.inline("found"))


def without_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    for items in passes(benchmark):
        docs = filter_texts(docs, lambda texts, items=items: [not items.find(t) for t in texts])
    return docs
