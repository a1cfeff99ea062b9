"""Equal-width histograms over each group's own range, empty bins included."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def edge_bin(x: Column, lo: Column, width: Column, n_bins: int) -> Column:
    """Bin index i with ``lo + i*width <= x < lo + (i+1)*width``; the top value goes to the last bin.

    Floor division alone can land one bin off at an edge, so the index is
    checked against the edges built the same way as ``bin_lo`` / ``bin_hi``.
    A zero width puts everything in bin 0.
    """
    raw = F.floor(F.try_divide(x - lo, width)).cast("int")
    b = F.when(width == 0, F.lit(0)).otherwise(F.least(F.greatest(raw, F.lit(0)), F.lit(n_bins - 1)))
    b = F.when((width > 0) & (b > 0) & (x < lo + b * width), b - 1).otherwise(b)
    b = F.when((width > 0) & (b < n_bins - 1) & (x >= lo + (b + 1) * width), b + 1).otherwise(b)
    return b


def histogram(long: DataFrame, keys: Sequence[str], n_bins: int, value: str = "value") -> DataFrame:
    """(keys..., bin, bin_lo, bin_hi, count, n, width) per group of ``keys``.

    ``long`` holds one value per row; NULLs are ignored. Ranges come from one
    aggregate, counts from a second aggregate with map-side combine, so at
    most groups x bins rows ever meet after the shuffle.
    """
    keys = list(keys)
    vals = long.filter(F.col(value).isNotNull())
    rng = vals.groupBy(*keys).agg(
        F.min(value).alias("lo"), F.max(value).alias("hi"), F.count(value).alias("n")
    ).withColumn("width", (F.col("hi") - F.col("lo")) / n_bins)
    # rng has one row per group (bounded by features x classes), so the
    # join back to every value is a broadcast of a small table.
    binned = vals.join(F.broadcast(rng), keys).select(
        *keys, edge_bin(F.col(value), F.col("lo"), F.col("width"), n_bins).alias("bin")
    )
    counts = binned.groupBy(*keys, "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = rng.select(*keys, "lo", "width", "n", F.explode(F.sequence(F.lit(0), F.lit(n_bins - 1))).alias("bin"))
    return (
        grid.join(counts, keys + ["bin"], "left")
        .select(
            *keys, F.col("bin").cast("int").alias("bin"),
            (F.col("lo") + F.col("bin") * F.col("width")).alias("bin_lo"),
            (F.col("lo") + (F.col("bin") + 1) * F.col("width")).alias("bin_hi"),
            F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
            "n", "width",
        )
    )
