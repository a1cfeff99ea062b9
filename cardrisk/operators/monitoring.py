"""Operating figures of the scoring service from its request log.

Every aggregate here is a single grouped aggregation of counts and sums, so
the same function serves a batch DataFrame or a streaming one (with a
watermark for state cleanup). Quantiles follow the cumulative-bucket rule of
histogram-based monitoring: linear interpolation inside the bucket holding
the rank, from 0 for the first bucket, capped at the last finite bound.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardrisk.functions.exprs import safe_ratio

# Histogram bucket upper bounds of the scoring service, in seconds and in transactions.
LATENCY_BOUNDS = [0.005, 0.01, 0.025, 0.05, 0.1, 0.25, 0.5, 1.0]
BATCH_BOUNDS = [1, 5, 10, 50, 100, 500, 1000]
QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def bucket_aggs(value: Column, bounds: Sequence[float], prefix: str) -> list:
    """Count of non-null values and cumulative counts ``value <= bound`` per bound."""
    out = [F.count(value).alias(f"{prefix}_n")]
    out += [F.count_if(value <= F.lit(b)).alias(f"{prefix}_le{i}") for i, b in enumerate(bounds)]
    return out


def bucket_quantile(q: float, bounds: Sequence[float], prefix: str) -> Column:
    """Interpolated quantile from the cumulative bucket counts made by :func:`bucket_aggs`."""
    n = F.col(f"{prefix}_n")
    rank = F.lit(q) * n
    expr = None
    prev_bound, prev_cum = 0.0, F.lit(0)
    for i, b in enumerate(bounds):
        cum = F.col(f"{prefix}_le{i}")
        val = F.lit(prev_bound) + F.lit(b - prev_bound) * (rank - prev_cum) / (cum - prev_cum)
        expr = F.when(cum >= rank, val) if expr is None else expr.when(cum >= rank, val)
        prev_bound, prev_cum = b, cum
    expr = expr.otherwise(F.lit(float(bounds[-1])))
    return F.when(n > 0, expr)


def dashboard_aggs(log: DataFrame, window: str = "5 minutes") -> DataFrame:
    """Per tumbling window: traffic, errors, predictions, flagged and latency bucket counts."""
    ok = F.col("status_code") == 200
    return log.groupBy(F.window("ts", window).alias("w")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("status_code") >= 500).alias("errors"),
        F.sum(F.when(ok, F.col("batch_size"))).alias("predictions"),
        F.sum("fraud_count").alias("flagged"),
        *bucket_aggs(F.col("latency_s"), LATENCY_BOUNDS, "lat"),
    )


def dashboard_figures(aggs: DataFrame) -> DataFrame:
    return aggs.select(
        F.col("w.start").alias("window_start"), F.col("requests").cast("long"), F.col("errors").cast("long"),
        safe_ratio(F.col("errors"), F.col("requests")).alias("error_rate"),
        F.coalesce(F.col("predictions"), F.lit(0)).cast("long").alias("predictions"),
        F.coalesce(F.col("flagged"), F.lit(0)).cast("long").alias("flagged"),
        safe_ratio(F.col("flagged"), F.col("predictions")).alias("flagged_share"),
        *[bucket_quantile(q, LATENCY_BOUNDS, "lat").alias(f"latency_{k}") for k, q in QUANTILES.items()],
    )


def bucket_quantiles(log: DataFrame, window: str = "5 minutes") -> DataFrame:
    """Latency and batch-size quantiles per tumbling window, from cumulative buckets."""
    g = log.groupBy(F.window("ts", window).alias("w")).agg(
        *bucket_aggs(F.col("latency_s"), LATENCY_BOUNDS, "lat"),
        *bucket_aggs(F.col("batch_size"), BATCH_BOUNDS, "bs"))
    metrics = [("latency", "lat", LATENCY_BOUNDS), ("batch_size", "bs", BATCH_BOUNDS)]
    rows = [
        F.struct(F.lit(name).alias("metric"), F.col(f"{p}_n").cast("long").alias("n"),
                 *[bucket_quantile(q, b, p).alias(k) for k, q in QUANTILES.items()])
        for name, p, b in metrics
    ]
    return g.select(F.col("w.start").alias("window_start"), F.explode(F.array(*rows)).alias("r")).select(
        "r.metric", "window_start", "r.n", "r.p50", "r.p95", "r.p99")


def error_rate(log: DataFrame, window: str = "5 minutes") -> DataFrame:
    """Failed share per window, per pod and over all pods ('*'), in one grouping-sets aggregate."""
    g = log.rollup(F.window("ts", window).alias("w"), "pod").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("status_code") >= 500).alias("failed"),
        F.grouping("pod").alias("all_pods"))
    return g.filter(F.col("w").isNotNull()).select(
        F.col("w.start").alias("window_start"), F.when(F.col("all_pods") == 1, F.lit("*")).otherwise(F.col("pod")).alias("pod"),
        F.col("requests").cast("long"), F.col("failed").cast("long"),
        (F.col("failed") / F.col("requests")).alias("error_rate"))


def prediction_sums(log: DataFrame) -> DataFrame:
    """Running sums over status-200 requests (one row); feeds :func:`prediction_labels`."""
    ok = log.filter(F.col("status_code") == 200)
    bs = F.coalesce(F.col("batch_size"), F.lit(0))
    fc = F.coalesce(F.col("fraud_count"), F.lit(0))
    return ok.groupBy(F.lit("totals").alias("k")).agg(
        F.count(F.lit(1)).alias("requests"), F.sum(fc).alias("fraud"), F.sum(bs - fc).alias("legit"), F.sum(bs).alias("all"))


def prediction_labels(sums: DataFrame) -> DataFrame:
    rows = [F.struct(F.lit(k).alias("label"), F.coalesce(F.col(f"`{k}`"), F.lit(0)).cast("long").alias("predictions"),
                     F.col("requests").cast("long").alias("requests")) for k in ("fraud", "legit", "all")]
    return sums.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def rate_1m(log: DataFrame) -> DataFrame:
    ok = log.filter(F.col("status_code") == 200)
    bs = F.coalesce(F.col("batch_size"), F.lit(0))
    fc = F.coalesce(F.col("fraud_count"), F.lit(0))
    return ok.groupBy(F.window("ts", "1 minute").alias("w")).agg(F.sum(fc).alias("f"), F.sum(bs - fc).alias("l"))


def share_5m(log: DataFrame) -> DataFrame:
    ok = log.filter(F.col("status_code") == 200)
    bs = F.coalesce(F.col("batch_size"), F.lit(0))
    fc = F.coalesce(F.col("fraud_count"), F.lit(0))
    return ok.groupBy(F.window("ts", "5 minutes", "1 minute").alias("w")).agg(F.sum(fc).alias("f"), F.sum(bs).alias("b"))


def rates_rows(r1: DataFrame, s5: DataFrame) -> DataFrame:
    a = r1.select(F.lit("rate_1m").alias("kind"), F.col("w.start").alias("window_start"), (F.col("f") / 60.0).alias("fraud_per_s"),
                  (F.col("l") / 60.0).alias("legit_per_s"), F.lit(None).cast("double").alias("share"))
    b = s5.select(F.lit("share_5m").alias("kind"), F.col("w.start").alias("window_start"), F.lit(None).cast("double").alias("fraud_per_s"),
                  F.lit(None).cast("double").alias("legit_per_s"), safe_ratio(F.col("f"), F.col("b")).alias("share"))
    return a.unionByName(b)


def sustained_alerts(log: DataFrame, step_s: int = 30) -> DataFrame:
    """Alert episodes evaluated every ``step_s`` seconds, as (alert, started, ended).

    Rows are first reduced to one row per evaluation slot (the instants whose
    trailing windows they fall in are consecutive slots), so the evaluation
    works on a table as long as the log's span divided by the step, however
    many requests the span holds. Trailing windows are running sums over
    slots; an alert fires once its condition has held at every instant of the
    hold and ends at the first instant it fails.
    """
    step_us = step_s * 1_000_000
    slot = F.ceil(F.unix_micros("ts") / F.lit(step_us)).cast("long")
    ok = F.col("status_code") == 200
    per = log.groupBy(slot.alias("slot")).agg(
        F.count(F.lit(1)).alias("req"), F.count_if(F.col("status_code") >= 500).alias("fail"),
        F.sum(F.when(ok, F.coalesce("fraud_count", F.lit(0)))).alias("fraud"),
        F.sum(F.when(ok, F.coalesce("batch_size", F.lit(0)))).alias("preds"),
        *bucket_aggs(F.col("latency_s"), LATENCY_BOUNDS, "lat"))
    # The slot table is bounded by the span / step (5,760 rows for two days at 30 s),
    # not by the number of requests, so its running sums may use one ordered window.
    span = per.agg(F.min("slot").alias("lo"), F.max("slot").alias("hi"))
    instants = span.select(F.explode(F.sequence("lo", "hi")).alias("slot"))
    t = instants.join(per, "slot", "left").na.fill(0)
    w5 = Window.orderBy("slot").rowsBetween(-9, 0)
    w10 = Window.orderBy("slot").rowsBetween(-19, 0)
    lat_cols = ["lat_n"] + [f"lat_le{i}" for i in range(len(LATENCY_BOUNDS))]
    t = t.select("slot", *[F.sum(c).over(w5).alias(c) for c in lat_cols],
                 F.sum("req").over(w5).alias("req5"), F.sum("fail").over(w5).alias("fail5"),
                 F.sum("fraud").over(w10).alias("fraud10"), F.sum("preds").over(w10).alias("preds10"))
    p99 = bucket_quantile(0.99, LATENCY_BOUNDS, "lat")
    conds = F.array(
        F.struct(F.lit("high_latency").alias("alert"), F.coalesce(p99 > 0.5, F.lit(False)).alias("on"), F.lit(10).alias("hold")),
        F.struct(F.lit("high_error_rate").alias("alert"), F.coalesce(safe_ratio(F.col("fail5"), F.col("req5")) > 0.01, F.lit(False)).alias("on"), F.lit(10).alias("hold")),
        F.struct(F.lit("fraud_spike").alias("alert"), F.coalesce(safe_ratio(F.col("fraud10"), F.col("preds10")) > 0.20, F.lit(False)).alias("on"), F.lit(20).alias("hold")),
    )
    long = t.select("slot", F.explode(conds).alias("c")).select("slot", "c.alert", "c.on", "c.hold")
    wa = Window.partitionBy("alert").orderBy("slot")
    # Runs of consecutive true instants: a new run starts after every false instant.
    long = long.withColumn("run", F.sum(F.when(~F.col("on"), 1).otherwise(0)).over(wa.rowsBetween(Window.unboundedPreceding, 0)))
    runs = long.filter("on").groupBy("alert", "run", "hold").agg(F.min("slot").alias("first"), F.max("slot").alias("last"))
    last_slot = long.groupBy("alert").agg(F.max("slot").alias("end_slot"))
    ep = runs.filter(F.col("last") - F.col("first") >= F.col("hold")).join(last_slot, "alert")

    def ts(col):
        return F.timestamp_micros(col * F.lit(step_us))

    return ep.select(
        "alert", ts(F.col("first") + F.col("hold")).alias("started"),
        F.when(F.col("last") < F.col("end_slot"), ts(F.col("last") + 1)).alias("ended"))
