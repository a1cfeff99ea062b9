"""Feature engineering: stateless column derivations and training-fitted transforms.

Stateless features are plain column expressions. Fitted transforms learn a
few numbers (means, percentiles, level lists) from training rows with one
aggregate and then apply them as literals in a single projection, so scoring
any number of rows is a map-only stage that stays in whole-stage codegen.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardrisk.functions.exprs import SECONDS_PER_DAY, SECONDS_PER_HOUR, TWO_PI, elapsed_day_of_week, hour_of_day
from cardrisk.functions.quantiles import quantiles_wide, unpivot
from cardrisk.session import stored

TIME_FEATURES = ["hour_of_day", "day_of_week", "is_night", "is_weekend", "is_business_hr", "hour_sin", "hour_cos"]
INTERACTIONS = [("V1", "V2"), ("V3", "V4"), ("V14", "V17")]


def time_features(df: DataFrame, time_col: str = "Time") -> DataFrame:
    """Hour, elapsed day, day-part flags and cyclical hour from seconds since the first transaction.

    NULL Time gives NULL in all seven columns; negative Time wraps (floor and a
    non-negative modulus). Without a Time column the table is returned as is.
    """
    if time_col not in df.columns:
        return df
    h = hour_of_day(time_col)
    d = elapsed_day_of_week(time_col)
    angle = F.lit(TWO_PI) * h / 24
    return df.withColumns({
        "hour_of_day": h,
        "day_of_week": d,
        "is_night": ((h >= 22) | (h <= 6)).cast("int"),
        "is_weekend": (d >= 5).cast("int"),
        "is_business_hr": h.between(9, 17).cast("int"),
        "hour_sin": F.sin(angle),
        "hour_cos": F.cos(angle),
    })


def log_amount(col: str = "Amount"):
    """ln(1 + Amount); NULL for NULL or Amount <= -1 (where the log is undefined)."""
    a = F.col(col)
    return F.when(a > -1, F.log1p(a))


def amount_transforms(df: DataFrame, col: str = "Amount") -> DataFrame:
    a = F.col(col)
    return df.withColumns({"log_amount": log_amount(col), "amount_sqrt": F.sqrt(F.greatest(a, F.lit(0.0)))})


def interaction_features(df: DataFrame) -> DataFrame:
    """Component products and log amount times V14, identical for fitting and scoring rows."""
    cols = {f"{a}_x_{b}": F.col(a) * F.col(b) for a, b in INTERACTIONS if a in df.columns and b in df.columns}
    if "Amount" in df.columns and "V14" in df.columns:
        cols["log_amount_x_V14"] = log_amount("Amount") * F.col("V14")
    return df.withColumns(cols)


# ---------------------------------------------------------------------------
# Fitted transforms. Each ``fit_*`` reads training rows and returns a small
# dict (JSON-serialisable); each ``apply_*`` turns it into column expressions.
# ---------------------------------------------------------------------------



def fit_amount_scale(train: DataFrame, col: str = "Amount") -> dict:
    """Mean and sample sd of the amount."""
    row = train.agg(F.avg(col).alias("mean"), F.stddev_samp(col).alias("sd")).first()
    return {"mean": row["mean"], "sd": row["sd"]}


def fit_high_value(train: DataFrame, col: str = "Amount") -> dict:
    """The interpolated 95th percentile of the amount."""
    q = quantiles_wide(unpivot(train, [col]), ["feature"], {"p95": 0.95}).first()
    return {"p95": q["p95"] if q else None}


def fit_amount_bins(train: DataFrame, col: str = "Amount") -> dict:
    """Inner edges of the amount bins, and the 95th and 99th percentile.

    The edges are the 20/40/60/80th percentiles of the amount capped at its p99, which needs a
    second quantile pass once p99 is known.
    """
    amounts = train.select(col).persist()
    try:
        q = quantiles_wide(unpivot(amounts, [col]), ["feature"], {"p95": 0.95, "p99": 0.99}).first()
        if q is None:
            return {"p95": None, "p99": None, "edges": []}
        capped = amounts.select(F.least(F.col(col), F.lit(q["p99"])).alias("capped"))
        e = quantiles_wide(unpivot(capped, ["capped"]), ["feature"], {"e1": 0.2, "e2": 0.4, "e3": 0.6, "e4": 0.8}).first()
        return {"p95": q["p95"], "p99": q["p99"], "edges": sorted({e[k] for k in ("e1", "e2", "e3", "e4")})}
    finally:
        amounts.unpersist()


def fit_amount_stats(train: DataFrame, col: str = "Amount") -> dict:
    """All statistics of the amount that the feature chain uses."""
    return fit_amount_scale(train, col) | fit_amount_bins(train, col)


def amount_zscore_expr(state: dict, col: str = "Amount"):
    if state["mean"] is None:
        return F.lit(None).cast("double")
    sd = state["sd"] if state["sd"] is not None else 0.0
    return (F.col(col) - F.lit(state["mean"])) / F.lit(sd + 1e-9)


def amount_bin_expr(state: dict, col: str = "Amount"):
    """Right-closed quantile bins: the number of inner edges strictly below the amount."""
    a = F.col(col)
    count = sum((F.when(F.lit(e) < a, 1).otherwise(0) for e in state["edges"]), F.lit(0))
    return F.when(a.isNotNull(), count).cast("int")


def high_value_expr(state: dict, col: str = "Amount"):
    if state["p95"] is None:
        return F.lit(0)
    return F.coalesce((F.col(col) > F.lit(state["p95"])).cast("int"), F.lit(0))


def fit_levels(train: DataFrame, col: str) -> list:
    """Distinct non-null values of a text column on training rows, sorted by code point.

    The distinct set is found by a distributed aggregate; only the levels reach
    the driver, and they are what the encoders need.
    """
    vals = [r[0] for r in train.select(col).filter(F.col(col).isNotNull()).distinct().collect()]
    return sorted(vals)


def encoding_kind(n_levels: int, max_one_hot: int = 15) -> str:
    if n_levels <= 1:
        return "constant"
    if n_levels == 2:
        return "binary"
    if n_levels <= max_one_hot:
        return "one_hot"
    return "frequency"


def binary_code_expr(levels: list, col: str):
    """0 for the smaller fitted level, 1 for the larger; NULL for NULL or unseen values."""
    c = F.col(col)
    return F.when(c == F.lit(levels[0]), 0).when(c == F.lit(levels[1]), 1).cast("int")


def unseen_expr(levels: list, col: str):
    c = F.col(col)
    return c.isNotNull() & ~c.isin(*levels) if levels else c.isNotNull()


def one_hot_exprs(levels: list, col: str) -> dict:
    """``<col>_<level>`` 0/1 columns for every fitted level but the first."""
    c = F.col(col)
    return {f"{col}_{lv}": F.coalesce((c == F.lit(lv)).cast("int"), F.lit(0)) for lv in levels[1:]}


def fit_frequencies(train: DataFrame, col: str) -> DataFrame:
    """(value, share) with share = rows holding the value / non-null rows, over training rows.

    Kept as a DataFrame: a high-cardinality vocabulary must not go through the driver.
    """
    nonnull = train.filter(F.col(col).isNotNull())
    counts = nonnull.groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    total = nonnull.count()
    return counts.select(F.col(col).alias("__level"), (F.col("n") / F.lit(float(max(total, 1)))).alias("__share"))


def apply_frequency(df: DataFrame, freqs: DataFrame, col: str, out: str) -> DataFrame:
    """Left join on the value; NULL or unseen values get 0.0.

    The vocabulary is joined, not broadcast blindly: adaptive execution turns
    it into a broadcast only when its measured size is small.
    """
    j = df.join(freqs, df[col] == freqs["__level"], "left")
    return j.withColumn(out, F.coalesce(F.col("__share"), F.lit(0.0))).drop("__level", "__share")


def fit_standard(train: DataFrame, cols) -> dict:
    """Mean and population sd per column (sd 0 or undefined is replaced by 1)."""
    row = train.agg(*[F.avg(c).alias(f"m_{c}") for c in cols], *[F.stddev_pop(c).alias(f"s_{c}") for c in cols]).first()
    return {c: (row[f"m_{c}"], row[f"s_{c}"] if row[f"s_{c}"] not in (None, 0.0) else 1.0) for c in cols}


def fit_minmax(train: DataFrame, cols) -> dict:
    row = train.agg(*[F.min(c).alias(f"lo_{c}") for c in cols], *[F.max(c).alias(f"hi_{c}") for c in cols]).first()
    return {c: (row[f"lo_{c}"], row[f"hi_{c}"]) for c in cols}


def minmax_expr(c: str, lo, hi):
    if lo is None:
        return F.lit(None).cast("double")
    if hi == lo:
        return F.when(F.col(c).isNotNull(), F.lit(0.0))
    return (F.col(c) - F.lit(lo)) / F.lit(hi - lo)


def fit_robust(train: DataFrame, cols) -> dict:
    """Median and IQR per column from exact interpolated quartiles (IQR 0 becomes 1)."""
    wide = quantiles_wide(unpivot(stored(train.select(*cols), "inputs"), cols), ["feature"], {"q1": 0.25, "med": 0.5, "q3": 0.75}).collect()
    got = {r["feature"]: r for r in wide}
    out = {}
    for c in cols:
        r = got.get(c)
        if r is None:
            out[c] = (None, 1.0)
        else:
            iqr = r["q3"] - r["q1"]
            out[c] = (r["med"], iqr if iqr != 0 else 1.0)
    return out


def scale_expr(c: str, center, spread):
    if center is None:
        return F.lit(None).cast("double")
    return (F.col(c) - F.lit(center)) / F.lit(spread)


# Yeo-Johnson power transform -------------------------------------------------

def yeo_johnson_expr(x, lam: float):
    """Yeo-Johnson transform of column ``x`` for a fixed lambda (Yeo and Johnson, 2000)."""
    pos = F.log1p(x) if abs(lam) < 1e-12 else (F.pow(x + 1, F.lit(lam)) - 1) / F.lit(lam)
    neg = -F.log1p(-x) if abs(lam - 2) < 1e-12 else -(F.pow(1 - x, F.lit(2 - lam)) - 1) / F.lit(2 - lam)
    return F.when(x >= 0, pos).otherwise(neg)


def fit_yeo_johnson(train: DataFrame, cols, lo: float = -5.0, hi: float = 5.0, grid: int = 21, tol: float = 1e-6) -> dict:
    """Maximum-likelihood lambda per column, by a grid search narrowed in rounds.

    Each round evaluates the profile log-likelihood
    ``-n/2 * ln(var_pop(y)) + (lambda - 1) * sum(sign(x) * ln(1 + |x|))``
    at ``grid`` points for every column in one aggregate over training rows,
    then narrows each column's interval around its best point. The training
    rows are scanned once per round, never collected.
    """
    cols = list(cols)
    if not cols:
        return {}
    base = train.select(*cols).cache()
    try:
        fixed = base.agg(*[F.count(c).alias(f"n_{c}") for c in cols],
                         *[F.sum(F.signum(c) * F.log1p(F.abs(c))).alias(f"t_{c}") for c in cols]).first()
        bounds = {c: (lo, hi) for c in cols}
        best = {c: None for c in cols}
        while True:
            points = {c: [bounds[c][0] + i * (bounds[c][1] - bounds[c][0]) / (grid - 1) for i in range(grid)] for c in cols}
            aggs = [F.var_pop(yeo_johnson_expr(F.col(c), lam)).alias(f"v_{k}_{i}")
                    for k, c in enumerate(cols) for i, lam in enumerate(points[c])]
            row = base.agg(*aggs).first()
            width = None
            for k, c in enumerate(cols):
                n, t = fixed[f"n_{c}"], fixed[f"t_{c}"] or 0.0
                scores = []
                for i, lam in enumerate(points[c]):
                    v = row[f"v_{k}_{i}"]
                    ll = float("-inf") if v is None or v <= 0 or v != v else -n / 2 * math.log(v) + (lam - 1) * t
                    scores.append((ll, -abs(lam), lam))
                i_best = max(range(grid), key=lambda i: scores[i][:2])
                best[c] = points[c][i_best]
                step = (bounds[c][1] - bounds[c][0]) / (grid - 1)
                bounds[c] = (max(lo, best[c] - step), min(hi, best[c] + step))
                width = step
            if width is None or width < tol:
                break
        return best
    finally:
        base.unpersist()


def merchant_velocity(df: DataFrame) -> DataFrame:
    """Per txn_id: transactions at the same merchant in the hour and the 24 hours before, and their mean amount.

    Rows at the same ``Time`` do not count for each other. Transactions are added up per merchant and instant
    first, so a busy merchant is as long as its instants, not its rows. A span is the difference of two running totals,
    read where it starts and ends; amounts are added as decimals, which keeps the difference exact.
    """
    seen = df.filter(F.col("merchant_id").isNotNull() & F.col("Time").isNotNull())
    instants = seen.groupBy("merchant_id", "Time").agg(
        F.count(F.lit(1)).alias("n"), F.count("Amount").alias("amounts"), F.sum(F.col("Amount").cast("decimal(28,8)")).alias("total"))
    # At equal times the starts of spans come first: what happens there lies inside the span.
    marks = F.array(*[F.struct(F.lit(i).alias("mark"), (F.col("Time") - back).alias("at")) for i, back in
                      enumerate((SECONDS_PER_DAY, SECONDS_PER_HOUR, 0))])
    sums = ["n", "amounts", "total"]
    line = instants.select("merchant_id", "Time", *sums, F.inline(marks))
    before = Window.partitionBy("merchant_id").orderBy("at", "mark").rowsBetween(Window.unboundedPreceding, -1)
    line = line.select("merchant_id", "Time", "mark", *[
        F.coalesce(F.sum(F.when(F.col("mark") == 2, F.col(c))).over(before), F.lit(0)).alias(c) for c in sums])
    at = lambda mark, c: F.max(F.when(F.col("mark") == mark, F.col(c)))
    spans = line.groupBy("merchant_id", "Time").agg(
        (at(2, "n") - at(1, "n")).alias("txns_1h"), (at(2, "n") - at(0, "n")).alias("txns_24h"),
        F.try_divide((at(2, "total") - at(0, "total")).cast("double"), (at(2, "amounts") - at(0, "amounts")).cast("double")).alias("avg_amount_24h"))
    return df.select("txn_id", "merchant_id", "Time").join(spans, ["merchant_id", "Time"], "left").select(
        "txn_id", "txns_1h", "txns_24h", "avg_amount_24h")
