"""Matches keys of text positions between all documents.

Each slice of documents sends its distinct keys once, packed by bucket: positions travel as
differences in byte planes, which compress well. So a key that half of all documents hold reaches its
bucket once per slice, and a bucket holds a bounded share of the text at any size of the corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrisk.llm.frames import slices

#: Text that the keys of one bucket stand for.
BUCKET_BYTES = 16 << 20
PACKED = "bucket int, slice long, ids binary, sizes binary, keys binary, at binary, done boolean"
PACKED_ARROW = pa.schema(
    {"bucket": pa.int32(), "slice": pa.int64(), "ids": pa.binary(), "sizes": pa.binary(), "keys": pa.binary(), "at": pa.binary(), "done": pa.bool_()}
)
ANSWER = "slice long, ids binary, sizes binary, at binary, more binary"
ANSWER_ARROW = pa.schema({"slice": pa.int64(), "ids": pa.binary(), "sizes": pa.binary(), "at": pa.binary(), "more": pa.binary()})
FOUND = "doc_id long, at array<long>"


def n_buckets(docs: DataFrame) -> int:
    """Buckets for the keys of all texts: at least one for each shuffle partition."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // BUCKET_BYTES))


def planes(x: np.ndarray) -> bytes:
    """Integers as their differences, all lowest bytes first: the higher bytes are mostly zero."""
    return np.diff(x, prepend=x.dtype.type(0)).view(np.uint8).reshape(-1, x.itemsize).T.tobytes()


def from_planes(raw: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.cumsum(np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(size, -1).T).view(kind).ravel(), dtype=kind)


class Places(NamedTuple):
    """Keyed places of a slice of documents, counted through all its texts in a row."""

    ids: np.ndarray  # of the documents
    sizes: np.ndarray  # places in each document
    route: np.ndarray  # hashes that choose the buckets of the places that need an answer
    keys: np.ndarray  # what these places are compared by, of any fixed-size type
    at: np.ndarray  # where they are
    done: np.ndarray  # places that have matched within the slice: they need no key


def packed(p: Places, n: int) -> pa.RecordBatch:
    """One row for each bucket, and one for all places that are done."""
    bucket = (p.route % np.uint64(n)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    ends = np.searchsorted(bucket[order], np.arange(n + 1))
    parts = [(int(b), order[ends[b] : ends[b + 1]]) for b in np.flatnonzero(np.diff(ends))]
    shrink = zstandard.ZstdCompressor(level=3).compress
    rows = [(b, shrink(p.keys[part].tobytes()), planes(p.at[part].astype(np.int32)), False) for b, part in parts]
    if len(p.done):
        rows.append((int(p.ids[0] % n), b"", planes(np.sort(p.done).astype(np.int32)), True))
    ids, sizes = planes(p.ids), planes(p.sizes.astype(np.int32))
    name = int(np.uint64(xxhash.xxh3_64_intdigest(ids + sizes)).view(np.int64))
    return pa.RecordBatch.from_pylist(
        [{"bucket": b, "slice": name, "ids": ids, "sizes": sizes, "keys": keys, "at": at, "done": done} for b, keys, at, done in rows],
        schema=PACKED_ARROW,
    )


def by_document(table: pa.Table, scale: int) -> pa.Table:
    """All answers for a slice as one row for each document that has some; a place becomes ``place * scale + more``."""
    rows = table.to_pylist()
    ids, sizes = from_planes(rows[0]["ids"], np.int64), from_planes(rows[0]["sizes"], np.int32).astype(np.int64)
    at = np.concatenate([from_planes(r["at"], np.int32) for r in rows]).astype(np.int64)
    more = np.concatenate([from_planes(r["more"], np.int32) for r in rows])
    order = np.argsort(at, kind="stable")
    at, more, ends = at[order], more[order], np.cumsum(sizes)
    doc = np.searchsorted(ends, at, side="right")
    first = np.flatnonzero(np.diff(doc, prepend=-1))
    lists = pa.ListArray.from_arrays(np.append(first, len(at)).astype(np.int32), (at - (ends - sizes)[doc]) * scale + more)
    return pa.Table.from_arrays([pa.array(ids[doc[first]]), lists], names=["doc_id", "at"])


def matched(
    docs: DataFrame, n: int, places_of: Callable[[pa.RecordBatch], Places], kind: str,
    choose: Callable[[np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray | int]], scale: int = 1, whole: int = 0,
) -> DataFrame:
    """``doc_id, at``: the places of documents that a rule chooses by all places of the same bucket.

    ``choose`` gets the keys of a bucket, as numpy type ``kind``, with their documents' ids and places. It
    returns the numbers of those that count, in order, and what to add to each place times ``scale``;
    places that were done in their slice get ``whole`` added.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield packed(places_of(part), n)

    def meet(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        out = [r | {"more": planes(np.full(len(r["at"]) // 4, whole, np.int32))} for r in rows if r["done"]]
        rows = [r for r in rows if not r["done"]]
        if rows:
            keys, doc, place, at = [], [], [], []
            expand = zstandard.ZstdDecompressor().decompress
            for r in rows:
                ends = np.cumsum(from_planes(r["sizes"], np.int32).astype(np.int64))
                at.append(from_planes(r["at"], np.int32))
                where = np.searchsorted(ends, at[-1], side="right")
                keys.append(np.frombuffer(expand(r.pop("keys")), kind))
                doc.append(from_planes(r["ids"], np.int64)[where])
                place.append(at[-1] - np.concatenate([[0], ends])[where])
            keys = np.concatenate(keys)
            hit, more = choose(keys, np.concatenate(doc), np.concatenate(place))
            more = np.broadcast_to(more, hit.shape).astype(np.int32)
            ends = np.cumsum([0, *map(len, at)])
            cuts = np.searchsorted(hit, ends)
            for r, a, start, low, high in zip(rows, at, ends, cuts, cuts[1:]):
                if high > low:
                    out.append(r | {"at": planes(a[hit[low:high] - start]), "more": planes(more[low:high])})
        return pa.Table.from_pylist([{k: r[k] for k in ANSWER_ARROW.names} for r in out], schema=ANSWER_ARROW)

    answers = docs.mapInArrow(send, PACKED).groupBy("bucket").applyInArrow(meet, ANSWER)
    # Answers travel back by slice, and only then fall apart into documents.
    found = answers.groupBy("slice").applyInArrow(lambda table: by_document(table, scale), FOUND)
    return found.groupBy("doc_id").agg(F.flatten(F.collect_list("at")).alias("at"))


def documents(docs: DataFrame) -> DataFrame:
    """``doc_id, text`` of the rows that have an id."""
    return docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))


def runs(keys: np.ndarray, *then: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order of equal keys together, further by ``then``; the number of each one's run; where runs start."""
    order = np.lexsort((*reversed(then), keys)) if then else np.argsort(keys, kind="stable")
    new = np.diff(keys[order], prepend=keys[order][:1] ^ keys.dtype.type(1)) != 0 if len(keys) else np.zeros(0, bool)
    return order, np.cumsum(new) - 1, np.flatnonzero(new)
