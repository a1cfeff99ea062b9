"""Seeded hashes and distributed ranks.

Randomness is a hash of a seed and the row id, never ``rand()``: the same seed
gives the same draw however the data is partitioned, on any cluster size,
and the draw can be reproduced outside Spark (the first 15 hex digits of
``md5('<seed>:<id>')``).

Ranks within a group never use a window over the whole group: a class label
puts 99 % of rows in one group. Rows are bucketed by the top bits of their
hash, bucket sizes give each bucket's offset (a table of groups x buckets),
and the window then spans one bucket only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HASH_BITS = 60


def seeded_hash(seed: int | str, col: str | Column) -> Column:
    """60-bit non-negative hash of ``'<seed>:<value>'``, uniform over the ids."""
    c = F.col(col) if isinstance(col, str) else col
    digest = F.md5(F.concat(F.lit(f"{seed}:"), c.cast("string")))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def rank_within(df: DataFrame, keys: Sequence[str], order: str, tiebreak: str, n_buckets: int = 1024,
                out: str = "rank") -> DataFrame:
    """0-based rank of each row within ``keys``, ordered by (``order``, ``tiebreak``).

    ``order`` must be a non-negative 60-bit hash (see :func:`seeded_hash`), so its
    top bits split every group into ``n_buckets`` ordered, even buckets.
    """
    keys = list(keys)
    shift = HASH_BITS - (n_buckets - 1).bit_length()
    b = F.shiftright(F.col(order), shift).cast("int")
    with_b = df.withColumn("__b", b)
    sizes = with_b.groupBy(*keys, "__b").agg(F.count(F.lit(1)).alias("__n"))
    wo = Window.partitionBy(*keys).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*keys, "__b", F.coalesce(F.sum("__n").over(wo), F.lit(0)).alias("__off"))
    # offsets holds groups x buckets rows: a bounded table, broadcast to every task.
    j = with_b.join(F.broadcast(offsets), keys + ["__b"])
    wr = Window.partitionBy(*keys, "__b").orderBy(order, tiebreak)
    return j.withColumn(out, (F.col("__off") + F.row_number().over(wr) - 1).cast("long")).drop("__b", "__off")


def sorted_positions(df: DataFrame, keys: Sequence[str], order: Sequence[str], out: str = "pos",
                     partitions: int | None = None) -> DataFrame:
    """0-based position of each row within ``keys`` in ``order`` (values assumed distinct within a group).

    A range-partitioned sort spreads every group over many tasks. Each row's
    index inside its sorted partition, plus the number of rows of the same
    group in earlier partitions (a partitions x groups table), gives its
    position; no task ever holds a whole group.
    """
    keys, order = list(keys), list(order)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    s = df.repartitionByRange(n, *keys, *order).sortWithinPartitions(*keys, *order)
    # The partition and index must be read from one materialised copy: a second evaluation of the
    # range partitioning could draw different bounds.
    s = s.withColumn("__pid", F.spark_partition_id()).withColumn(
        "__idx", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)).checkpoint()
    per = s.groupBy("__pid", *keys).agg(F.count(F.lit(1)).alias("__n"), F.min("__idx").alias("__first"))
    w = Window.partitionBy(*keys).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offs = per.select("__pid", *keys, "__first", F.coalesce(F.sum("__n").over(w), F.lit(0)).alias("__off"))
    # offs has partitions x groups rows: bounded, broadcast back to every row.
    j = s.join(F.broadcast(offs), ["__pid", *keys])
    return j.withColumn(out, (F.col("__off") + F.col("__idx") - F.col("__first")).cast("long")).drop(
        "__pid", "__idx", "__first", "__off")


def totals_before(df: DataFrame, keys: Sequence[str], order: Sequence[Column], sums: dict[str, str], partitions: int | None = None) -> DataFrame:
    """``df`` with running totals: for each ``new: column`` of ``sums``, its sum over the rows before in the group.

    ``order`` must be unique within a group. Rows are range-partitioned, so the window spans one partition's
    share of a group, and the totals of earlier partitions (a partitions x groups table) are added.
    """
    keys = list(keys)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # A second evaluation could draw other bounds: all readers share one materialised copy.
    rows = df.repartitionByRange(n, *map(F.col, keys), *order).withColumn("__pid", F.spark_partition_id()).checkpoint()
    earlier = Window.partitionBy(*keys).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("__pid", *keys).agg(*[F.sum(c).alias(f"__{new}") for new, c in sums.items()])
    parts = parts.select("__pid", *keys, *[F.coalesce(F.sum(f"__{new}").over(earlier), F.lit(0)).alias(f"__{new}") for new in sums])
    inside = Window.partitionBy("__pid", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumns({new: F.coalesce(F.sum(c).over(inside), F.lit(0)) for new, c in sums.items()})
    both = rows.join(F.broadcast(parts), ["__pid", *keys])
    return both.withColumns({new: F.col(new) + F.col(f"__{new}") for new in sums}).drop("__pid", *[f"__{new}" for new in sums])
