"""Helpers shared by the corpus operators: Arrow batches of texts, and label sampling."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 4 << 20


BATCH_BYTES = 8 << 20


def bound_batches(spark: SparkSession, limit: int = BATCH_BYTES) -> None:
    """Let no Arrow batch of this session grow much beyond ``limit`` bytes: rows of texts and sets are large.

    Spark and the Python worker each hold a batch in every running task, beside the heap.
    """
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    kind = {"b": 1, "k": 1 << 10, "m": 1 << 20, "g": 1 << 30}
    now = re.fullmatch(r"(\d+)([bkmg]?)b?", str(spark.conf.get(name)).strip().lower())
    if not now or int(now[1]) * kind[now[2] or "b"] > limit:
        spark.conf.set(name, str(limit))


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose ``column`` holds about ``limit`` bytes, so that working memory stays bounded."""
    sizes = batch.column(column)
    sizes = pc.fill_null(pc.binary_length(sizes), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes)
    start = 0
    while start < len(sizes):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def map_slices(
    rows: DataFrame, schema: str, work: Callable[[pa.RecordBatch], dict], column: str = "text"
) -> DataFrame:
    """Apply ``work`` to slices of ``rows``; it returns the columns of ``schema`` as lists or arrays."""
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, column):
                out = work(part)
                yield pa.RecordBatch.from_arrays(
                    [x if isinstance(x, pa.Array) and x.type == f.type else pa.array(x, f.type) for f, x in ((f, out[f.name]) for f in arrow)],
                    schema=arrow,
                )

    return rows.mapInArrow(run, schema)


def fold(doc_id: str = "doc_id") -> F.Column:
    """The fold 0 to 4 of a document; fold 0 is held out from every fit."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5


def first_by_hash(rows: DataFrame, key: str, max_rows: int, where: Column | None = None) -> DataFrame:
    """At most ``max_rows`` of the rows that ``where`` holds for, the first in a hash order of ``key``: the same ones on every run.

    Of a large table only about twice as many rows are sorted, so no task gathers more. A costly ``where`` is
    judged once for each row, to count them, and then only for rows that the order leaves.
    """
    where = F.lit(True) if where is None else where
    order, n = F.xxhash64(key), rows.where(where).count()
    if n > 4 * max_rows:
        rows = rows.where(order < F.lit(-(2**63) + 2**65 * max_rows // n))
    return rows.where(where).orderBy(order, key).limit(max_rows)


def training_labels(labels: DataFrame, label: str, max_rows: int | None = None) -> DataFrame:
    """Labelled rows that a model may learn from: one per document, label known, not held out.

    With ``max_rows``, the rows first in a hash order of the id: at most that many, the same
    ones on every run, so that the result is small enough to broadcast.
    """
    rows = (
        labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & (fold() != 0))
        .groupBy("doc_id")
        .agg(F.max(label).cast("int").alias("label"))
    )
    if max_rows is not None:
        rows = first_by_hash(rows, "doc_id", max_rows)
    return rows


def filter_texts(docs: DataFrame, keep: Callable[[list[str | None]], list[bool]]) -> DataFrame:
    """The rows of ``docs`` whose whole text ``keep`` accepts, with all their columns; nothing is shuffled."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield part.filter(pa.array(keep(part.column("text").to_pylist()), pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
