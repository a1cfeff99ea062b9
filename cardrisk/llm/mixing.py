"""Mixing documents so that each source takes its share of words.

Every source has a weight. Its target is its share of the wanted size of the mix, but no more than a
given number of times its own size; what it can't fill goes to the others by weight. Documents are then
drawn by systematic sampling: within a source, the expected copies of the documents are summed up in
order of length, one random offset is added, and a document is taken once for each whole number that
the sum passes at it. Neighbours in that order are alike in length, so the words taken come near the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardrisk.session import stored

WORD = r"[^\x20\x09-\x0D]+"


def targets(sources: DataFrame, share: float, most: float) -> DataFrame:
    """Add ``target`` to ``sources`` (``source``, ``weight``, ``source_size``); the targets add up to ``share`` times all sizes.

    Each target is ``level * weight``, at most ``most * source_size``. Raising the level until nothing is
    left over takes one aggregate a round; only sums reach the driver.
    """
    if share > most:
        raise ValueError("the mix can't be larger than all sources at their limit")
    limit = F.lit(float(most)) * F.col("source_size")
    level = 0.0
    while True:
        full = limit <= F.lit(level) * F.col("weight")
        sums = sources.agg(
            F.sum("source_size").alias("size"), F.sum(F.when(full, limit)).alias("filled"), F.sum(F.when(~full, F.col("weight"))).alias("open")
        ).first()
        if not sums["open"]:
            break
        raised = (share * float(sums["size"]) - (sums["filled"] or 0.0)) / float(sums["open"])
        if raised <= level:
            break
        level = raised
    return sources.withColumn("target", F.least(limit, F.lit(level) * F.col("weight")))


def ranked(sources: DataFrame) -> DataFrame:
    """``sources`` with ``place``, from 0 in code point order of ``source``, null last."""
    order = F.col("source").asc_nulls_last()
    rows = stored(sources.repartitionByRange(order).withColumn("part", F.spark_partition_id()), "sources")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each partition
    parts = rows.groupBy("part").agg(F.count("*").alias("n")).select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    inside = F.row_number().over(Window.partitionBy("part").orderBy(order))
    return rows.withColumn("place", inside).join(parts, "part").withColumn("place", F.col("place") + F.col("earlier") - 1).drop("part", "earlier")


def mixed(docs: DataFrame, weight: Column, share: float = 1.5, most: float = 2.0, seed: int = 42) -> DataFrame:
    """``doc_id, source, size, source_size, target, copies``: how often the mix takes each document.

    ``size`` counts words; a null or empty text has none. ``weight`` is an expression over ``place``, the
    position of a source in code point order (null is a source of its own, the last). ``share`` is the size
    of the mix and ``most`` the limit of each source, both as multiples of what there is. Repeated rows
    are documents of their own, an empty table gives an empty mix, and further columns are ignored.
    The same rows and ``seed`` always give the same mix, however they are partitioned.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    docs = stored(docs.select("doc_id", "source", size.alias("size")), "sizes")
    # A large source spans many ranges; the table of ranges and sources stays small.
    rows = stored(docs.repartitionByRange("source", "size", "doc_id").withColumn("part", F.spark_partition_id()), "ranges")
    parts = rows.groupBy("source", "part").agg(F.count("*").alias("n"), F.sum("size").alias("part_size"))
    sources = parts.groupBy("source").agg(F.sum("part_size").alias("source_size"), F.sum("n").alias("n_docs"))
    sources = stored(targets(stored(ranked(sources).withColumn("weight", weight), "weights"), share, most), "targets")
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("earlier", F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n", "part_size")
    parts = parts.withColumnRenamed("source", "name").join(sources, F.col("name").eqNullSafe(F.col("source"))).drop("source")

    nth = F.row_number().over(Window.partitionBy("part", "source").orderBy("size", "doc_id"))
    rows = rows.withColumn("nth", nth).withColumnRenamed("part", "own_part")
    rows = rows.join(parts, (F.col("own_part") == F.col("part")) & F.col("source").eqNullSafe(F.col("name")))
    expected = F.coalesce(F.try_divide(F.col("target"), F.col("source_size")), F.lit(0.0))
    offset = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    passed = lambda count: F.floor(count * expected + offset)
    upto = F.col("earlier") + F.col("nth")
    return rows.select("doc_id", "source", "size", "source_size", "target", (passed(upto) - passed(upto - 1)).cast("long").alias("copies"))
