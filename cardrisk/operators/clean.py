"""Cleaning fitted on training rows: de-duplication, missing values and outlier fences.

Fitting reads training rows only and produces a handful of numbers per column
(collected to the driver: bounded by the number of columns); applying them is a
single projection over any set of rows. Changing validation or test rows can
therefore never change a fitted value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrisk.functions.columns import CONTENT_COLUMNS, MEASURE_INPUTS, NUMERIC_INPUTS
from cardrisk.functions.quantiles import quantiles_wide, unpivot
from cardrisk.session import stored

STRATEGIES = ("drop", "keep_first", "keep_last")


def deduplicate_content(history: DataFrame, strategy: str = "drop", content: Sequence[str] = CONTENT_COLUMNS) -> DataFrame:
    """Keep one row per distinct content (every column but txn_id and ingest_ts).

    ``drop`` keeps the smallest txn_id, ``keep_first`` the earliest ingest_ts
    (then smallest id), ``keep_last`` the latest (then largest id). ``copies``
    counts the rows that shared the content. One aggregate keyed by content:
    the kept row is rebuilt from the key and a min/max struct, so no join back.
    """
    if strategy not in STRATEGIES:
        raise ValueError(f"unknown duplicate strategy {strategy!r}; expected one of {STRATEGIES}")
    content = list(content)
    if strategy == "drop":
        pick = F.min(F.struct(F.col("txn_id").alias("a"), F.col("ingest_ts").alias("b")))
        ident = [F.col("k.a").alias("txn_id"), F.col("k.b").alias("ingest_ts")]
    elif strategy == "keep_first":
        pick = F.min(F.struct(F.col("ingest_ts").alias("a"), F.col("txn_id").alias("b")))
        ident = [F.col("k.b").alias("txn_id"), F.col("k.a").alias("ingest_ts")]
    else:
        pick = F.max(F.struct(F.col("ingest_ts").alias("a"), F.col("txn_id").alias("b")))
        ident = [F.col("k.b").alias("txn_id"), F.col("k.a").alias("ingest_ts")]
    g = history.groupBy(*content).agg(pick.alias("k"), F.count(F.lit(1)).cast("int").alias("copies"))
    return g.select(*ident, *content, "copies")


def drop_missing(df: DataFrame, cols: Sequence[str] = NUMERIC_INPUTS + ["Class"]) -> DataFrame:
    """Rows with every listed column present (NaN already read as NULL)."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def fit_impute(train: DataFrame, cols: Sequence[str], strategy: str = "mean") -> dict:
    """{column: fill value} from non-null training values; None where a column has none.

    ``mode`` counts (column, value) pairs in a distributed aggregate and keeps
    the most frequent value per column, the smallest on ties, so no single task
    has to hold a column's value set.
    """
    cols = list(cols)
    if strategy == "mean":
        row = train.agg(*[F.avg(c).alias(c) for c in cols]).first()
        return {c: row[c] for c in cols}
    if strategy == "median":
        wide = quantiles_wide(unpivot(train, cols), ["feature"], {"m": 0.5})
        got = {r["feature"]: r["m"] for r in wide.collect()}
        return {c: got.get(c) for c in cols}
    if strategy == "mode":
        long = unpivot(train, cols).filter(F.col("value").isNotNull())
        counts = long.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n"))
        best = counts.groupBy("feature").agg(F.min(F.struct((-F.col("n")).alias("negn"), F.col("value"))).alias("b"))
        got = {r["feature"]: r["b"]["value"] for r in best.collect()}
        return {c: got.get(c) for c in cols}
    raise ValueError(f"unknown impute strategy {strategy!r}")


def apply_impute(df: DataFrame, fills: dict, keep: Sequence[str] = ("txn_id",)) -> DataFrame:
    """Fill NULLs with the fitted values; ``filled`` counts replaced cells per row."""
    cols = list(fills)
    filled = sum((F.when(F.col(c).isNull() & F.lit(fills[c] is not None), 1).otherwise(0) for c in cols), F.lit(0))
    out = [F.coalesce(F.col(c), F.lit(fills[c]).cast("double")).alias(c) if fills[c] is not None else F.col(c) for c in cols]
    return df.select(*keep, *out, filled.cast("int").alias("filled"))


def fit_fences(train: DataFrame, cols: Sequence[str] = MEASURE_INPUTS) -> DataFrame:
    """Per column: mean, sample sd, z-score fences, quartiles, IQR fences and training outlier counts."""
    cols = list(cols)
    long = unpivot(stored(train.select(*cols), "inputs"), cols).filter(F.col("value").isNotNull())
    mom = long.groupBy("feature").agg(F.avg("value").alias("mean"), F.stddev_samp("value").alias("sd"))
    q = quantiles_wide(long, ["feature"], {"q1": 0.25, "q3": 0.75})
    f = mom.join(q, "feature", "left").select(
        "feature", "mean", "sd",
        (F.col("mean") - 3 * F.col("sd")).alias("z_low"), (F.col("mean") + 3 * F.col("sd")).alias("z_high"),
        "q1", "q3",
        (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("iqr_low"),
        (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("iqr_high"),
    )
    v = F.col("value")
    # One row per column: broadcasting the fences back is bounded by the schema.
    counts = long.join(F.broadcast(f), "feature").groupBy("feature").agg(
        F.count_if((v < F.col("z_low")) | (v > F.col("z_high"))).alias("n_outside_z"),
        F.count_if((v < F.col("iqr_low")) | (v > F.col("iqr_high"))).alias("n_outside_iqr"),
    )
    return f.join(counts, "feature", "left").select(
        "feature", "mean", "sd", "z_low", "z_high", "q1", "q3", "iqr_low", "iqr_high",
        F.coalesce("n_outside_z", F.lit(0)).cast("long").alias("n_outside_z"),
        F.coalesce("n_outside_iqr", F.lit(0)).cast("long").alias("n_outside_iqr"),
    )


def fence_dict(fences: DataFrame, method: str = "zscore") -> dict:
    """{column: (low, high)} from :func:`fit_fences` output."""
    lo, hi = {"zscore": ("z_low", "z_high"), "iqr": ("iqr_low", "iqr_high")}[method]
    return {r["feature"]: (r[lo], r[hi]) for r in fences.collect()}


def _outside(c: str, low, high):
    col = F.col(c)
    cond = F.lit(False)
    if low is not None:
        cond = cond | (col < F.lit(low))
    if high is not None:
        cond = cond | (col > F.lit(high))
    return col.isNotNull() & cond


def clip(df: DataFrame, bounds: dict, keep: Sequence[str] = ("txn_id",)) -> DataFrame:
    """Clamp values into their fences; NULL stays NULL; ``clipped`` counts changed values."""
    out = []
    changed = F.lit(0)
    for c, (low, high) in bounds.items():
        col = F.col(c)
        v = col
        if low is not None:
            v = F.when(col < F.lit(low), F.lit(low)).otherwise(v)
        if high is not None:
            v = F.when(col > F.lit(high), F.lit(high)).otherwise(v)
        out.append(v.cast("double").alias(c))
        changed = changed + _outside(c, low, high).cast("int")
    return df.select(*keep, *out, changed.cast("int").alias("clipped"))


def remove_outliers(df: DataFrame, bounds: dict) -> DataFrame:
    """Rows with no value strictly outside its fence (NULL never counts as outside)."""
    any_out = F.lit(False)
    for c, (low, high) in bounds.items():
        any_out = any_out | _outside(c, low, high)
    return df.filter(~any_out)


def outlier_flags(df: DataFrame, fences: DataFrame, top: int = 5, cols: Sequence[str] = MEASURE_INPUTS) -> tuple[list, DataFrame]:
    """Choose the ``top`` columns with the most training z-score outliers and flag them.

    Returns the chosen columns (rank order, ties by column order) and the long
    table (txn_id, feature, rank, flag).
    """
    got = {r["feature"]: r for r in fences.collect()}
    order = sorted((c for c in cols if c in got), key=lambda c: (-got[c]["n_outside_z"], list(cols).index(c)))
    chosen = order[:top]
    entries = [
        F.struct(F.lit(c).alias("feature"), F.lit(i + 1).alias("rank"),
                 _outside(c, got[c]["z_low"], got[c]["z_high"]).cast("int").alias("flag"))
        for i, c in enumerate(chosen)
    ]
    long = df.select("txn_id", F.explode(F.array(*entries)).alias("e")).select(
        "txn_id", "e.feature", F.col("e.rank").cast("int").alias("rank"), F.col("e.flag").cast("int").alias("flag"))
    return chosen, long
