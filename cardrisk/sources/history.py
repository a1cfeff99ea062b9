"""The de-duplicated transaction history and the evaluation splits derived from it.

The raw feed repeats transactions: exact re-deliveries and corrected re-sends
that reuse a ``txn_id`` with a later ``ingest_ts``. The history keeps, per
``txn_id``, the latest delivery. When several deliveries share that latest
``ingest_ts`` but disagree on content the transaction is ambiguous and is held
back (see :func:`ambiguous_ids`).

Both are computed by one aggregate on ``txn_id`` with map-side partial
aggregation: the latest row is the maximum of ``struct(ingest_ts, digest, columns)``
and the ambiguity test compares the highest with the lowest digest among the latest
rows. The digest covers the whole content, so only the columns that a job asks for are
shuffled. No window, no self-join, and a hot ``txn_id`` is pre-reduced per task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrisk.functions.columns import CONTENT_COLUMNS, NUMERIC_INPUTS, TXN_COLUMNS
from cardrisk.functions.exprs import nan_to_null

HELD_OUT = ("val", "test")


def normalise(txns: DataFrame) -> DataFrame:
    """NaN becomes NULL in every numeric input; other columns are kept exactly."""
    return txns.select(*[nan_to_null(c).alias(c) if c in NUMERIC_INPUTS else F.col(c) for c in TXN_COLUMNS])


def digested(txns: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``txn_id, ingest_ts, columns`` of :func:`normalise` rows and ``digest``, 128 bits that stand for the whole content."""
    # The hash passes over NULLs: missing numbers enter as NaN, other gaps by their place.
    numbers = [F.coalesce(F.col(c), F.lit(math.nan)) for c in NUMERIC_INPUTS]
    others = [F.col(c) for c in CONTENT_COLUMNS if c not in NUMERIC_INPUTS]
    parts = [*numbers, *others, *[c.isNull() for c in others]]
    digest = F.struct(F.xxhash64(F.lit(0), *parts).alias("a"), F.xxhash64(F.lit(1), *parts).alias("b"))
    return normalise(txns).select("txn_id", "ingest_ts", *columns, digest.alias("digest"))


def latest_delivery(columns: Sequence[str]) -> list[Column]:
    """Aggregates over :func:`digested` rows: ``hi``, the latest delivery with ``columns``, and ``lo``, its lowest twin's digest."""
    return [
        F.max(F.struct(F.col("ingest_ts").alias("k"), F.col("digest").alias("d"), F.struct(*columns).alias("c"))).alias("hi"),
        F.min(F.struct((-F.unix_micros("ingest_ts")).alias("k"), F.col("digest").alias("d"))).alias("lo"),
    ]


def is_ambiguous() -> Column:
    """Whether the latest deliveries behind ``hi`` and ``lo`` disagree on any content."""
    return F.col("hi.d") != F.col("lo.d")


def latest_per_id(txns: DataFrame, columns: Sequence[str] = CONTENT_COLUMNS) -> DataFrame:
    """Per txn_id: row count and the two aggregates of :func:`latest_delivery`."""
    return digested(txns, columns).groupBy("txn_id").agg(F.count(F.lit(1)).cast("int").alias("n_rows"), *latest_delivery(columns))


def latest_history(txns: DataFrame, with_counts: bool = False, columns: Sequence[str] = CONTENT_COLUMNS) -> DataFrame:
    """One row per unambiguous ``txn_id``: ``columns`` of its latest delivery, NaN read as NULL.

    With ``with_counts`` an ``n_rows`` column gives the number of raw rows that
    carried the id, exact copies included.
    """
    return kept_latest(latest_per_id(txns, columns), with_counts, columns)


def kept_latest(agg: DataFrame, with_counts: bool = False, columns: Sequence[str] = CONTENT_COLUMNS) -> DataFrame:
    """The history rows from a :func:`latest_per_id` aggregate over the same ``columns``."""
    cols = [F.col("txn_id"), F.col("hi.k").alias("ingest_ts")] + [F.col(f"hi.c.{c}").alias(c) for c in columns]
    if with_counts:
        cols.append(F.col("n_rows"))
    return agg.filter(~is_ambiguous()).select(*cols)


def ambiguous_ids(txns: DataFrame) -> DataFrame:
    """``txn_id`` values whose latest deliveries disagree, with a reason, for quarantine."""
    return conflicting(latest_per_id(txns))


def conflicting(agg: DataFrame) -> DataFrame:
    """The ambiguous ids from a :func:`latest_per_id` aggregate."""
    return agg.filter(is_ambiguous()).select(
        "txn_id", F.col("hi.k").alias("ingest_ts"), "n_rows", F.lit("conflicting_latest_rows").alias("reason")
    )


def split_labels(model_scores: DataFrame) -> DataFrame:
    """(txn_id, split) for transactions held out as 'val' or 'test'.

    A transaction has the same split under every model version, so any one
    held-out score row decides it; ``max`` keeps the choice deterministic.
    """
    return (
        model_scores.filter(F.col("split").isin(*HELD_OUT))
        .groupBy("txn_id")
        .agg(F.max("split").alias("split"))
    )


def with_split(history: DataFrame, model_scores: DataFrame) -> DataFrame:
    """History rows with a ``split`` column: 'val', 'test' or 'train'."""
    return history.join(split_labels(model_scores), "txn_id", "left").withColumn(
        "split", F.coalesce(F.col("split"), F.lit("train"))
    )


def fit_rows(history: DataFrame, model_scores: DataFrame) -> DataFrame:
    """Rows fitted statistics may learn from: history minus every held-out id."""
    held = model_scores.filter(F.col("split").isin(*HELD_OUT)).select("txn_id")
    return history.join(held, "txn_id", "left_anti")


def scored_set(model_scores: DataFrame, history: DataFrame) -> DataFrame:
    """Per (txn_id, model_version): the latest score, labelled from the history.

    Re-scores replace earlier scores; a latest score without a probability
    drops the pair, as do rows whose transaction has no label.
    """
    latest = model_scores.groupBy("txn_id", "model_version").agg(
        F.max(F.struct("scored_at", "probability", "split")).alias("s")
    )
    labels = history.filter(F.col("Class").isNotNull()).select("txn_id", F.col("Class").alias("label"))
    return (
        latest.select("txn_id", "model_version", F.col("s.split").alias("split"),
                      F.col("s.probability").alias("probability"), F.col("s.scored_at").alias("scored_at"))
        .filter(F.col("probability").isNotNull())
        .join(labels, "txn_id")
    )


def latest_scores(model_scores: DataFrame) -> DataFrame:
    """``txn_id, model_version, split, probability``: each pair's latest score, if it is a probability.

    A pair whose latest rows disagree is left out. Rows without a time count as the earliest.
    """
    at = F.coalesce(F.unix_micros("scored_at"), F.lit(-(2**62)))
    row = F.struct("probability", "split")
    latest = model_scores.groupBy("txn_id", "model_version").agg(
        F.max(F.struct(at.alias("k"), row.alias("c"))).alias("hi"), F.min(F.struct((-at).alias("k"), row.alias("c"))).alias("lo"))
    return (latest.filter(F.col("hi.c").eqNullSafe(F.col("lo.c"))).select("txn_id", "model_version", "hi.c.split", "hi.c.probability")
            .filter(F.col("probability").between(0.0, 1.0)))
