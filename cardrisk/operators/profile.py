"""Profiles of the transaction table: the figures behind the data-quality and EDA reports.

All functions take DataFrames and return small tidy DataFrames. Whole-column
statistics are one wide aggregate (one scan, partial aggregation, one row
out); per-bin and per-group figures unpivot to (feature, value) and group,
so no group is ever larger than bins x features after the map-side combine.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardrisk.functions.binning import histogram
from cardrisk.functions.columns import MEASURE_INPUTS, NUMERIC_INPUTS
from cardrisk.functions.exprs import hour_of_day, nan_to_null, safe_ratio, sign_log1p
from cardrisk.functions.quantiles import quantiles_wide, unpivot
from cardrisk.session import stored

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def _position(col: str, names: Sequence[str]):
    """1-based position of a name in a fixed list, for deterministic tie-breaks."""
    return F.array_position(F.array(*[F.lit(n) for n in names]), F.col(col)).cast("int")


def _nan_as_null(df: DataFrame) -> DataFrame:
    return df.select(*[
        nan_to_null(f.name).alias(f.name) if isinstance(f.dataType, (T.DoubleType, T.FloatType)) else F.col(f.name)
        for f in df.schema.fields
    ])


def _duplicates(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row: duplicates (rows beyond the first per group) and groups_repeated."""
    g = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("c"))
    return g.agg(
        F.coalesce(F.sum(F.col("c") - 1), F.lit(0)).cast("long").alias("duplicates"),
        F.count_if(F.col("c") > 1).cast("long").alias("groups_repeated"),
    )


def dataset_overview(raw: DataFrame) -> DataFrame:
    """Rows, column kinds, missing cells, exact duplicate rows and time span."""
    df = _nan_as_null(raw)
    fields = df.schema.fields
    n_numeric = sum(isinstance(f.dataType, NUMERIC_TYPES) for f in fields)
    n_text = sum(isinstance(f.dataType, T.StringType) for f in fields)
    missing = sum((F.count_if(F.col(f.name).isNull()) for f in fields), F.lit(0))
    totals = df.agg(
        F.count(F.lit(1)).alias("rows"), missing.cast("long").alias("missing_cells"),
        F.max("Time").alias("max_time"),
    )
    dups = _duplicates(df, [f.name for f in fields]).select("duplicates")
    return totals.join(dups, how="left").select(
        "rows", F.lit(len(fields)).alias("columns"), F.lit(n_numeric).alias("numeric_columns"),
        F.lit(n_text).alias("text_columns"), "missing_cells",
        F.col("duplicates").alias("duplicate_rows"),
        safe_ratio(F.col("duplicates"), F.col("rows")).alias("duplicate_share"),
        (F.col("max_time") / 3600).alias("span_hours"), (F.col("max_time") / 86400).alias("span_days"),
    )


def time_span(raw: DataFrame) -> DataFrame:
    t = nan_to_null("Time")
    return raw.agg(
        F.min(t).alias("min_time"), F.max(t).alias("max_time"), F.count_if(t < 0).cast("long").alias("negative_times")
    ).select(
        "min_time", "max_time", (F.col("max_time") / 3600).alias("hours"), (F.col("max_time") / 86400).alias("days"),
        "negative_times",
    )


def describe_columns(df: DataFrame, cols: Sequence[str] = NUMERIC_INPUTS) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles and max per column."""
    long = unpivot(stored(df.select(*cols), "inputs"), cols)
    base = long.groupBy("feature").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"),
        F.when(F.count("value") >= 2, F.stddev_samp("value")).alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"),
    )
    wide = quantiles_wide(long, ["feature"], {"p25": 0.25, "p50": 0.5, "p75": 0.75})
    return base.join(wide, "feature", "left").select(
        "feature", F.col("count").cast("long").alias("count"), "mean", "std", "min", "p25", "p50", "p75", "max"
    )


def distinct_counts(raw: DataFrame) -> DataFrame:
    """Exact distinct non-null values per column (NaN excluded, strings exact)."""
    df = _nan_as_null(raw)
    cols = df.columns
    long = df.select(*[F.col(c).cast("string").alias(c) for c in cols]).unpivot([], cols, "column", "v")
    per = long.filter(F.col("v").isNotNull()).groupBy("column").agg(F.count_distinct("v").alias("n_distinct"))
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column string")
    return names.join(per, "column", "left").select(
        "column", F.coalesce(F.col("n_distinct"), F.lit(0)).cast("long").alias("n_distinct")
    )


def approx_distinct_counts(raw: DataFrame, rsd: float = 0.01, exact_below: int = 1000) -> DataFrame:
    """HyperLogLog++ distinct counts; columns estimated under ``exact_below`` are recounted exactly.

    Columns are unpivoted to (column, value) so each column's sketch is its
    own small aggregate buffer. The recount only groups columns whose distinct
    set is small, so its shuffle is bounded whatever the table size.
    """
    df = _nan_as_null(raw)
    cols = df.columns
    long = df.select(*[F.col(c).cast("string").alias(c) for c in cols]).unpivot([], cols, "column", "v").filter(
        F.col("v").isNotNull())
    est = {r["column"]: r["n"] for r in long.groupBy("column").agg(F.approx_count_distinct("v", rsd).alias("n")).collect()}
    small = [c for c in cols if est.get(c, 0) < exact_below]
    exact = {}
    if small:
        sub = long.filter(F.col("column").isin(small))
        for r in sub.groupBy("column").agg(F.count_distinct("v").alias("n")).collect():
            exact[r["column"]] = r["n"]
    rows = [(c, int(exact.get(c, 0) if c in small else est[c])) for c in cols]
    return df.sparkSession.createDataFrame(rows, "column string, n_distinct_approx bigint")


def duplicate_stats(raw: DataFrame) -> DataFrame:
    """Repeated rows by exact copy, by content and by txn_id."""
    df = _nan_as_null(raw)
    rows = df.agg(F.count(F.lit(1)).alias("rows"))
    kinds = [("exact", df.columns), ("content", [c for c in df.columns if c not in ("txn_id", "ingest_ts")]),
             ("txn_id", ["txn_id"])]
    parts = [_duplicates(df, cols).withColumn("kind", F.lit(kind)) for kind, cols in kinds]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.join(rows, how="left").select(
        "kind", "duplicates", "groups_repeated", safe_ratio(F.col("duplicates"), F.col("rows")).alias("share")
    )


def missing_profile(raw: DataFrame) -> DataFrame:
    """Missing count and percentage per column, ranked, with bands."""
    df = _nan_as_null(raw)
    cols = df.columns
    one = df.agg(F.count(F.lit(1)).alias("__rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    long = one.unpivot(["__rows"], cols, "column", "missing")
    pct = 100.0 * F.col("missing") / F.col("__rows")
    w = Window.orderBy(F.desc("missing"), "pos")
    return (
        long.withColumn("pos", _position("column", cols))
        .withColumn("missing_pct", F.coalesce(pct, F.lit(0.0)))
        .withColumn("band", F.when(F.col("missing_pct") > 30, "high").when(F.col("missing_pct") > 5, "medium")
                    .when(F.col("missing_pct") > 0, "low").otherwise("none"))
        .withColumn("rank", F.row_number().over(w))
        .select("column", F.col("missing").cast("long").alias("missing"), "missing_pct", "band", F.col("rank").cast("int"))
    )


def class_distribution(df: DataFrame, label: str = "Class") -> DataFrame:
    """Count and share per label value (NULL its own row) and the imbalance ratio."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("count"))
    w = Window.partitionBy()
    nonnull = F.when(F.col(label).isNotNull(), F.col("count"))
    ratio = F.when(F.count(nonnull).over(w) >= 2, F.max(nonnull).over(w) / F.min(nonnull).over(w))
    return counts.select(
        F.col(label).cast("int").alias(label), F.col("count").cast("long").alias("count"),
        (100.0 * F.col("count") / F.sum("count").over(w)).alias("pct"), ratio.cast("double").alias("imbalance_ratio"),
    )


def moments(long: DataFrame, keys: Sequence[str]) -> DataFrame:
    """n, bias-corrected skewness and excess kurtosis per group of a long table."""
    n = F.count("value").cast("double")
    g1, g2 = F.skewness("value"), F.kurtosis("value")
    var = F.var_pop("value")
    ok = (n >= 4) & (var > 0)
    skew = F.when(ok, g1 * F.sqrt(n * (n - 1)) / (n - 2))
    kurt = F.when(ok, ((n + 1) * g2 + 6) * (n - 1) / ((n - 2) * (n - 3)))
    return long.groupBy(*keys).agg(F.count("value").alias("n"), skew.alias("skew"), kurt.alias("kurtosis"))


def skewness_of(long: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Bias-corrected skewness per group (defined from n >= 3, NULL for a constant)."""
    n = F.count("value").cast("double")
    var = F.var_pop("value")
    skew = F.when((n >= 3) & (var > 0), F.skewness("value") * F.sqrt(n * (n - 1)) / (n - 2))
    return long.groupBy(*keys).agg(skew.alias("skew"))


def shape_moments(df: DataFrame, cols: Sequence[str] = NUMERIC_INPUTS) -> DataFrame:
    m = moments(unpivot(df, cols), ["feature"]).withColumn("pos", _position("feature", cols))
    w = Window.orderBy(F.desc_nulls_last(F.abs("skew")), "pos")
    return m.withColumn("rank", F.row_number().over(w).cast("int")).select(
        "feature", F.col("n").cast("long").alias("n"), "skew", "kurtosis", "rank", (F.col("rank") <= 10).alias("top10")
    )


def feature_histograms(df: DataFrame, cols: Sequence[str] = NUMERIC_INPUTS, n_bins: int = 40) -> DataFrame:
    h = histogram(unpivot(df, cols), ["feature"], n_bins)
    return h.select("feature", "bin", "bin_lo", "bin_hi", "count")


def class_density(df: DataFrame, cols: Sequence[str] = NUMERIC_INPUTS, label: str = "Class", n_bins: int = 40) -> DataFrame:
    long = unpivot(df.filter(F.col(label).isNotNull()), cols, ids=[label])
    h = histogram(long, [label, "feature"], n_bins)
    return h.select(
        F.col(label).cast("int").alias(label), "feature", "bin", "bin_lo", "bin_hi", "count",
        F.when(F.col("width") > 0, F.col("count") / (F.col("n") * F.col("width"))).alias("density"),
    )


def _fences(long: DataFrame, keys: Sequence[str]) -> DataFrame:
    return quantiles_wide(long, keys, {"q1": 0.25, "median": 0.5, "q3": 0.75})


def box_stats(df: DataFrame, cols: Sequence[str] = NUMERIC_INPUTS, label: str = "Class") -> DataFrame:
    """Quartiles, whiskers and outliers per feature, over all rows and per class."""
    # The inputs are read several times: once to sketch, once to count, once to find the outliers.
    base = unpivot(stored(df.select(label, *cols), "inputs"), cols, ids=[label]).filter(F.col("value").isNotNull())
    overall = base.select(F.lit("all").alias("grp"), "feature", "value")
    by_class = base.filter(F.col(label).isNotNull()).select(F.col(label).cast("string").alias("grp"), "feature", "value")
    long = overall.unionByName(by_class)
    keys = ["grp", "feature"]
    # One row per (group, feature): bounded, so broadcast back to the values.
    f = _fences(long, keys).withColumn("lo_f", F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).withColumn(
        "hi_f", F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))
    )
    v = F.col("value")
    outside = (v < F.col("lo_f")) | (v > F.col("hi_f"))
    agg = long.join(F.broadcast(f), keys).groupBy(*keys, "q1", "median", "q3").agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"),
        F.min(F.when(v >= F.col("lo_f"), v)).alias("whisker_low"),
        F.max(F.when(v <= F.col("hi_f"), v)).alias("whisker_high"),
        F.count_if(outside).alias("n_outliers"),
    )
    return agg.select(
        "grp", "feature", F.col("n").cast("long").alias("n"), "q1", "median", "q3", "mean", "whisker_low", "whisker_high",
        F.col("n_outliers").cast("long").alias("n_outliers"), (F.col("n_outliers") / F.col("n")).alias("outlier_share"),
    )


def outlier_summary(df: DataFrame, cols: Sequence[str] = MEASURE_INPUTS) -> DataFrame:
    """Three-sigma range, IQR fence, and how many values fall beyond each."""
    long = unpivot(stored(df.select(*cols), "inputs"), cols).filter(F.col("value").isNotNull())
    mom = long.groupBy("feature").agg(F.avg("value").alias("mean"), F.stddev_samp("value").alias("sd"))
    f = _fences(long, ["feature"]).join(mom, "feature")
    f = f.select(
        "feature", "mean", "sd", (F.col("mean") - 3 * F.col("sd")).alias("low3"), (F.col("mean") + 3 * F.col("sd")).alias("high3"),
        (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("iqr_low"),
        (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("iqr_high"),
    )
    v = F.col("value")
    counts = long.join(F.broadcast(f), "feature").groupBy("feature").agg(
        F.count_if(F.abs(v - F.col("mean")) > 3 * F.col("sd")).alias("beyond_3sd"),
        F.count_if(F.abs(v) > F.col("mean") + 3 * F.col("sd")).alias("beyond_abs"),
        F.count_if((v < F.col("iqr_low")) | (v > F.col("iqr_high"))).alias("beyond_iqr"),
    )
    return f.join(counts, "feature", "left").select(
        "feature", "low3", "high3", "iqr_low", "iqr_high",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("beyond_3sd", "beyond_abs", "beyond_iqr")],
    )


def _binned_with_skew(long: DataFrame, keys: Sequence[str], n_bins: int) -> DataFrame:
    h = histogram(long, keys, n_bins)
    s = skewness_of(long.filter(F.col("value").isNotNull()), keys)
    return h.join(s, list(keys), "left")


def amount_distribution(df: DataFrame, n_bins: int = 60) -> DataFrame:
    a = F.col("Amount")
    raw = df.select(F.lit("Amount").alias("series"), a.alias("value"))
    logged = df.filter(a > -1).select(F.lit("log_amount").alias("series"), F.log1p(a).alias("value"))
    h = _binned_with_skew(raw.unionByName(logged), ["series"], n_bins)
    return h.select("series", "bin", "bin_lo", "bin_hi", "count", "skew")


def transform_comparison(df: DataFrame, cols: Sequence[str] = ("Amount", "V1", "V2", "V3", "V4", "V5"), n_bins: int = 50) -> DataFrame:
    long = unpivot(df, cols)
    both = long.select("feature", F.lit("raw").alias("stage"), "value").unionByName(
        long.select("feature", F.lit("transformed").alias("stage"), sign_log1p("value").alias("value"))
    )
    h = _binned_with_skew(both, ["feature", "stage"], n_bins)
    return h.select("feature", "stage", "bin", "bin_lo", "bin_hi", "count", "skew")


def skew_comparison(df: DataFrame, cols: Sequence[str] = ["Amount"] + [f"V{i}" for i in range(1, 29)], top: int = 15) -> DataFrame:
    long = unpivot(df, cols)
    after = long.select("feature", F.when(F.col("feature") == "Amount",
                                          F.when(F.col("value") > -1, F.log1p("value"))).otherwise(F.col("value")).alias("value"))
    b = skewness_of(long.filter(F.col("value").isNotNull()), ["feature"]).withColumnRenamed("skew", "before")
    a = skewness_of(after.filter(F.col("value").isNotNull()), ["feature"]).withColumnRenamed("skew", "after")
    j = b.join(a, "feature", "left").withColumn("pos", _position("feature", list(cols)))
    w = Window.orderBy(F.desc_nulls_last(F.abs("before")), "pos")
    return (
        j.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= top)
        .select("feature", F.abs("before").alias("abs_skew_before"), F.abs("after").alias("abs_skew_after"), "rank")
    )


def hourly_fraud_rate(df: DataFrame) -> DataFrame:
    """Per hour of day: transactions, frauds and fraud rate in percent."""
    labelled = df.filter(F.col("Time").isNotNull() & F.col("Class").isNotNull())
    return (
        labelled.groupBy(hour_of_day("Time").alias("hour"))
        .agg(F.count(F.lit(1)).alias("transactions"), F.count_if(F.col("Class") == 1).alias("frauds"))
        .select("hour", F.col("transactions").cast("long"), F.col("frauds").cast("long"),
                (100.0 * F.col("frauds") / F.col("transactions")).alias("fraud_rate_pct"))
    )


def pairwise_corr(df: DataFrame, pairs: Sequence[tuple]) -> DataFrame:
    """(a, b, corr, n) per column pair, over rows where both are present (NaN counts as missing).

    Every partition adds up its Arrow batches as small matrices and sends one row per pair; these are
    merged around the common mean. A constant side gives NULL.
    """
    pairs = list(pairs)
    cols = sorted({c for pair in pairs for c in pair})
    left, right = (np.array([cols.index(pair[side]) for pair in pairs]) for side in (0, 1))

    def sums(batches):
        shift, total = None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            x = np.column_stack([c.to_numpy(zero_copy_only=False).astype(float) for c in batch.columns])
            known = ~np.isnan(x)
            if shift is None:  # values near the data keep the sums of squares exact
                shift = np.where(known.any(axis=0), x[known.argmax(axis=0), np.arange(len(cols))], 0.0)
            z, w = np.where(known, x - shift, 0.0), known.astype(float)
            total = total + np.stack([w.T @ w, z.T @ w, (z * z).T @ w, z.T @ z])
        if shift is None:
            return
        n, first, squares, products = total
        size = np.maximum(n, 1)
        spread = squares - first**2 / size
        spread[spread < 1e-13 * squares] = 0.0  # equal values up to rounding
        mean, both = shift[:, None] + first / size, products - first * first.T / size
        there, back = (left, right), (right, left)
        parts = {"n": n[there], "mx": mean[there], "my": mean[back], "xx": spread[there], "yy": spread[back], "xy": both[there]}
        names = {"a": [p[0] for p in pairs], "b": [p[1] for p in pairs]}
        yield pa.RecordBatch.from_pydict(names | parts)

    schema = "a string, b string, n double, mx double, my double, xx double, yy double, xy double"
    parts = df.select(*[F.col(c).cast("double").alias(c) for c in cols]).mapInArrow(sums, schema)
    pair = Window.partitionBy("a", "b")
    centre = lambda m: F.try_divide(F.sum(F.col("n") * F.col(m)).over(pair), F.sum("n").over(pair))
    parts = parts.withColumns({"cx": centre("mx"), "cy": centre("my")})
    dx, dy = F.col("mx") - F.col("cx"), F.col("my") - F.col("cy")
    g = parts.groupBy("a", "b").agg(
        F.sum("n").cast("long").alias("n"), F.max("cx").alias("cx"), F.max("cy").alias("cy"), F.sum(F.col("xx") + F.col("n") * dx * dx).alias("xx"),
        F.sum(F.col("yy") + F.col("n") * dy * dy).alias("yy"), F.sum(F.col("xy") + F.col("n") * dx * dy).alias("xy"),
    )
    # The mean of equal values can be off in its last digit.
    varies = lambda s, c: F.col(s) > F.col("n") * F.pow(F.col(c) * 1e-14, 2)
    corr = F.when((F.col("n") >= 2) & varies("xx", "cx") & varies("yy", "cy"), F.col("xy") / (F.sqrt("xx") * F.sqrt("yy")))
    return g.withColumn("corr", corr).select("a", "b", nan_to_null("corr").alias("corr"), "n")


def correlation_matrix(df: DataFrame, cols: Sequence[str] = ["Time"] + [f"V{i}" for i in range(1, 20)]) -> DataFrame:
    """Pearson correlation of every ordered pair (diagonal included), over rows where both are present.

    Each unordered pair is computed once and mirrored.
    """
    cols = list(cols)
    g = pairwise_corr(df, [(a, b) for i, a in enumerate(cols) for b in cols[i:]])
    mirrored = g.filter(F.col("a") != F.col("b")).select(F.col("b").alias("a"), F.col("a").alias("b"), "corr", "n")
    return g.unionByName(mirrored)


def target_correlation(df: DataFrame, cols: Sequence[str] = NUMERIC_INPUTS, label: str = "Class", top: int = 20) -> DataFrame:
    cols = list(cols)
    y = F.col(label).cast("double")
    one = df.agg(*[F.corr(F.col(c), F.when(F.col(c).isNotNull(), y)).alias(c) for c in cols])
    long = one.unpivot([], cols, "feature", "corr").withColumn("corr", nan_to_null("corr")).filter(F.col("corr").isNotNull())
    w = Window.orderBy(F.desc(F.abs("corr")), "pos")
    return (
        long.withColumn("pos", _position("feature", cols)).withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= top).select("feature", "corr", "rank")
    )


def merchant_risk_profile(df: DataFrame) -> DataFrame:
    """Per merchant: volume, labels, frauds, fraud rate, amount and share of rows.

    A hot merchant is pre-aggregated per task before the shuffle, so its size
    does not matter; the table total is a single number taken separately.
    """
    total = df.count()
    g = df.groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("txns"), F.count("Class").alias("labelled"),
        F.count_if(F.col("Class") == 1).alias("frauds"), F.sum("Amount").alias("amount_total"),
    )
    return g.select(
        "merchant_id", F.col("txns").cast("long"), F.col("labelled").cast("long"), F.col("frauds").cast("long"),
        safe_ratio(F.col("frauds"), F.col("labelled")).alias("fraud_rate"),
        F.coalesce(F.col("amount_total"), F.lit(0.0)).alias("amount_total"),
        (F.col("txns") / F.lit(float(total))).alias("share"),
    )


def approx_quantiles(df: DataFrame, cols: Sequence[str] = NUMERIC_INPUTS,
                     probs: Sequence[float] = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99), accuracy: int = 10000) -> DataFrame:
    """Greenwald-Khanna percentiles: rank error at most n / accuracy, one pass, bounded memory."""
    long = unpivot(df, cols)
    arr = F.percentile_approx("value", F.array(*[F.lit(float(p)) for p in probs]), accuracy)
    got = long.groupBy("feature").agg(arr.alias("vs"))
    probs_arr = F.array(*[F.lit(float(p)) for p in probs])
    return got.select("feature", F.explode(F.arrays_zip(probs_arr.alias("q"), F.col("vs").alias("value"))).alias("z")).select(
        "feature", F.col("z.q").alias("q"), F.col("z.value").alias("value")
    )


def value_checks(df: DataFrame, int_cols: Sequence[str], double_cols: Sequence[str], max_listed: int = 24) -> DataFrame:
    """min, max, null count and (when small) the sorted distinct values of each column.

    Distinct values are first counted per column; only columns with at most
    ``max_listed`` of them are gathered, so no unbounded set is collected.
    """
    cols = list(int_cols) + list(double_cols)
    long = df.select(
        *[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value"),
                   F.col(c).cast("string").alias("text")) for c in cols]
    )
    long = long.select(F.explode(F.array(*[F.col(c) for c in long.columns])).alias("e")).select("e.*")
    stats = long.groupBy("feature").agg(
        F.min("value").alias("min"), F.max("value").alias("max"), F.count_if(F.col("value").isNull()).alias("n_null")
    )
    distinct = long.filter(F.col("value").isNotNull()).select("feature", "value", "text").distinct()
    nd = distinct.groupBy("feature").agg(F.count(F.lit(1)).alias("nd"))
    listed = (
        distinct.join(F.broadcast(nd.filter(F.col("nd") <= max_listed)), "feature")
        .groupBy("feature").agg(F.sort_array(F.collect_list(F.struct("value", "text"))).alias("vs"))
        .select("feature", F.transform("vs", lambda s: s["text"]).alias("values"))
    )
    return stats.join(listed, "feature", "left").select(
        "feature", "min", "max", F.col("n_null").cast("long").alias("n_null"), "values"
    )
