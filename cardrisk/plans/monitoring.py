"""Service monitoring jobs over the scoring log, and stream jobs over the transaction feed.

Stream jobs read their table as a file stream with its declared schema, run
it to the end of the available input (``availableNow``) through a
checkpointed, idempotent sink under the shared folder, and return the final
table. Re-running a job against the same checkpoint resumes where it
stopped; a replayed micro-batch overwrites its own output.

The windowed jobs over the log set no watermark: rows may come in any order and
always count in their own window. Their state is one row per window of time,
however many requests there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk.functions.columns import NUMERIC_INPUTS
from cardrisk.functions.exprs import nan_to_null
from cardrisk.operators import monitoring as mon
from cardrisk.session import fresh_dir
from cardrisk.sources.history import digested, is_ambiguous, latest_delivery
from cardrisk.sources.tables import read_stream, read_table
from cardrisk.streaming.sinks import latest_by_key, run_to_end


def _stream_dir(spark: SparkSession, name: str, work_dir: str | None) -> str:
    return work_dir or fresh_dir(spark, name)


def scoring_dashboard(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Five-minute traffic, errors, flagged share and latency quantiles, computed as a stream."""
    wd = _stream_dir(spark, "dashboard", work_dir)
    log = read_stream(spark, data_dir, "scoring_log", max_files_per_trigger)
    run_to_end(mon.dashboard_aggs(log), f"{wd}/out", f"{wd}/checkpoint", transform=mon.dashboard_figures)
    return latest_by_key(spark, f"{wd}/out", ["window_start"])


_LAT = [0.005, 0.01, 0.025, 0.05, 0.1, 0.25, 0.5, 1.0]
_BS = [1, 5, 10, 50, 100, 500, 1000]


def _bucket_sql(col: str, bounds, q: float) -> str:
    n = f"count({col})"
    cum = [f"count(*) FILTER (WHERE {col} <= {b})" for b in bounds]
    parts = []
    prev_b, prev_c = "0.0", "0"
    for b, c in zip(bounds, cum):
        parts.append(f"WHEN {c} >= {q} * {n} THEN {prev_b} + ({b} - {prev_b}) * ({q} * {n} - {prev_c}) / ({c} - {prev_c})")
        prev_b, prev_c = str(float(b)), c
    return f"CASE WHEN {n} = 0 THEN NULL {' '.join(parts)} ELSE {float(bounds[-1])} END"


SCORING_DASHBOARD_SQL = f"""
SELECT time_bucket(INTERVAL '5 minutes', timezone('UTC', ts)) AS window_start, count(*) AS requests,
  count(*) FILTER (WHERE status_code >= 500) AS errors, count(*) FILTER (WHERE status_code >= 500) / count(*) AS error_rate,
  coalesce(sum(batch_size) FILTER (WHERE status_code = 200), 0) AS predictions, coalesce(sum(fraud_count), 0) AS flagged,
  sum(fraud_count) / nullif(sum(batch_size) FILTER (WHERE status_code = 200), 0) AS flagged_share,
  {_bucket_sql('latency_s', _LAT, 0.5)} AS latency_p50, {_bucket_sql('latency_s', _LAT, 0.95)} AS latency_p95,
  {_bucket_sql('latency_s', _LAT, 0.99)} AS latency_p99
FROM scoring_log GROUP BY 1
"""


def bucket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latency and batch-size quantiles per five-minute window from cumulative buckets."""
    return mon.bucket_quantiles(read_table(spark, data_dir, "scoring_log"))


BUCKET_QUANTILES_SQL = f"""
SELECT 'latency' AS metric, time_bucket(INTERVAL '5 minutes', timezone('UTC', ts)) AS window_start, count(latency_s) AS n,
  {_bucket_sql('latency_s', _LAT, 0.5)} AS p50, {_bucket_sql('latency_s', _LAT, 0.95)} AS p95, {_bucket_sql('latency_s', _LAT, 0.99)} AS p99
FROM scoring_log GROUP BY 2
UNION ALL
SELECT 'batch_size', time_bucket(INTERVAL '5 minutes', timezone('UTC', ts)), count(batch_size),
  {_bucket_sql('batch_size', _BS, 0.5)}, {_bucket_sql('batch_size', _BS, 0.95)}, {_bucket_sql('batch_size', _BS, 0.99)}
FROM scoring_log GROUP BY 2
"""


def error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed share per five-minute window, per pod and over all pods."""
    return mon.error_rate(read_table(spark, data_dir, "scoring_log"))


ERROR_RATE_SQL = """
SELECT time_bucket(INTERVAL '5 minutes', timezone('UTC', ts)) AS window_start, pod, count(*) AS requests,
  count(*) FILTER (WHERE status_code >= 500) AS failed, count(*) FILTER (WHERE status_code >= 500) / count(*) AS error_rate
FROM scoring_log GROUP BY 1, 2
UNION ALL
SELECT time_bucket(INTERVAL '5 minutes', timezone('UTC', ts)), '*', count(*), count(*) FILTER (WHERE status_code >= 500),
  count(*) FILTER (WHERE status_code >= 500) / count(*) FROM scoring_log GROUP BY 1
"""


def prediction_totals(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Running totals of served predictions by predicted label, over the log read as a stream."""
    wd = _stream_dir(spark, "prediction-totals", work_dir)
    log = read_stream(spark, data_dir, "scoring_log")
    run_to_end(mon.prediction_sums(log), f"{wd}/out", f"{wd}/checkpoint", transform=mon.prediction_labels)
    return latest_by_key(spark, f"{wd}/out", ["label"])


PREDICTION_TOTALS_SQL = """
WITH ok AS (SELECT coalesce(batch_size, 0) AS bs, coalesce(fraud_count, 0) AS fc FROM scoring_log WHERE status_code = 200)
SELECT 'fraud' AS label, coalesce(sum(fc), 0) AS predictions, count(*) AS requests FROM ok
UNION ALL SELECT 'legit', coalesce(sum(bs - fc), 0), count(*) FROM ok
UNION ALL SELECT 'all', coalesce(sum(bs), 0), count(*) FROM ok
"""


def windowed_rates(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-second prediction rates over 1-minute windows and flagged share over sliding 5-minute windows."""
    wd = _stream_dir(spark, "rates", work_dir)
    log = read_stream(spark, data_dir, "scoring_log", max_files_per_trigger)
    # Two window sizes are two stateful aggregations, so they run as two stream queries.
    run_to_end(mon.rate_1m(log), f"{wd}/rate", f"{wd}/checkpoint-rate",
               transform=lambda b: b.select(F.col("w.start").alias("window_start"), "w", "f", "l"))
    run_to_end(mon.share_5m(log), f"{wd}/share", f"{wd}/checkpoint-share",
               transform=lambda b: b.select(F.col("w.start").alias("window_start"), "w", "f", "b"))
    r1 = latest_by_key(spark, f"{wd}/rate", ["window_start"])
    s5 = latest_by_key(spark, f"{wd}/share", ["window_start"])
    return mon.rates_rows(r1, s5)


WINDOWED_RATES_SQL = """
WITH ok AS (SELECT timezone('UTC', ts) AS t, coalesce(batch_size, 0) AS bs, coalesce(fraud_count, 0) AS fc FROM scoring_log WHERE status_code = 200),
starts AS (SELECT DISTINCT time_bucket(INTERVAL '1 minute', t) - INTERVAL (k) MINUTE AS s FROM ok, range(5) r(k))
SELECT 'rate_1m' AS kind, time_bucket(INTERVAL '1 minute', t) AS window_start, sum(fc) / 60.0 AS fraud_per_s,
  sum(bs - fc) / 60.0 AS legit_per_s, NULL::DOUBLE AS share FROM ok GROUP BY 2
UNION ALL
SELECT 'share_5m', s, NULL, NULL, sum(fc) / nullif(sum(bs), 0)
FROM starts JOIN ok ON ok.t >= starts.s AND ok.t < starts.s + INTERVAL 5 MINUTE GROUP BY s
"""


def sustained_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert episodes (latency, error rate, fraud spike) evaluated every 30 seconds."""
    return mon.sustained_alerts(read_table(spark, data_dir, "scoring_log"))


# Event time of the feed: seconds since the first transaction of the history.
HISTORY_START = "2026-03-02 00:00:00"
TOO_LATE = "24 hours"
FEED_LATENESS = "48 hours"


def event_time(origin: str = HISTORY_START):
    return F.timestamp_micros(
        F.unix_micros(F.to_utc_timestamp(F.lit(origin).cast("timestamp_ntz"), "UTC")) + (F.col("Time") * 1_000_000).cast("long"))


def txn_volume(feed: DataFrame, too_late: str = TOO_LATE) -> DataFrame:
    """Hourly event-time windows: on-time volume, amount and frauds, and the late rows left out."""
    t = feed.select(event_time().alias("event_ts"), "ingest_ts", nan_to_null("Time").alias("Time"),
                    nan_to_null("Amount").alias("Amount"), "Class")
    t = t.filter(F.col("Time").isNotNull())
    late = F.col("ingest_ts") > F.col("event_ts") + F.expr(f"INTERVAL {too_late}")
    return t.groupBy(F.window("event_ts", "1 hour").alias("w")).agg(
        F.count_if(~late).alias("txns"), F.sum(F.when(~late, F.col("Amount"))).alias("amount_total"),
        F.count_if(~late & (F.col("Class") == 1)).alias("frauds"), F.count_if(late).alias("late_dropped"))


def stream_txn_volume(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Hourly event-time volume of the feed read as a stream, rows over a day late left out and counted."""
    wd = _stream_dir(spark, "txn-volume", work_dir)
    feed = read_stream(spark, data_dir, "card_txns")
    agg = txn_volume(feed.withColumn("__et", event_time()).withWatermark("__et", FEED_LATENESS).drop("__et"))
    run_to_end(agg, f"{wd}/out", f"{wd}/checkpoint", transform=lambda b: b.select(
        F.col("w.start").alias("window_start"), F.col("txns").cast("long"),
        F.coalesce("amount_total", F.lit(0.0)).alias("amount_total"), F.col("frauds").cast("long"),
        F.col("late_dropped").cast("long")))
    return latest_by_key(spark, f"{wd}/out", ["window_start"])


STREAM_TXN_VOLUME_SQL = """
WITH t AS (SELECT TIMESTAMP '2026-03-02 00:00:00' + to_microseconds(CAST(Time * 1000000 AS BIGINT)) AS et,
                  timezone('UTC', ingest_ts) AS it, CASE WHEN isnan(Amount) THEN NULL ELSE Amount END AS Amount, Class
           FROM card_txns WHERE Time IS NOT NULL AND NOT isnan(Time)),
f AS (SELECT *, it > et + INTERVAL 24 HOUR AS late FROM t)
SELECT time_bucket(INTERVAL '1 hour', et) AS window_start, count(*) FILTER (WHERE NOT late) AS txns,
  coalesce(sum(Amount) FILTER (WHERE NOT late), 0) AS amount_total, count(*) FILTER (WHERE NOT late AND Class = 1) AS frauds,
  count(*) FILTER (WHERE late) AS late_dropped
FROM f GROUP BY 1
"""


def corrections_state(feed: DataFrame) -> DataFrame:
    """Per txn_id: latest delivery, the digest of its disagreeing twin (if any) and the distinct delivery times seen.

    Maxima, minima and a set of ingest times are order-independent, so the state
    is the same however the feed is cut into micro-batches, and replaying a batch
    cannot count a version twice.
    """
    columns = ["Amount", "Class"]
    return digested(feed, columns).groupBy("txn_id").agg(*latest_delivery(columns), F.collect_set("ingest_ts").alias("seen"))


def corrections_table(state: DataFrame) -> DataFrame:
    """The keyed table; a conflicting latest delivery leaves Amount and Class unknown (NULL)."""
    conflict = is_ambiguous()
    return state.select(
        "txn_id", F.col("hi.k").alias("ingest_ts"), F.when(~conflict, F.col("hi.c.Amount")).alias("Amount"),
        F.when(~conflict, F.col("hi.c.Class")).alias("Class"), F.size("seen").cast("int").alias("versions"),
        conflict.alias("conflict"))


def merge_txn_corrections(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Upsert the feed, read as a stream, into a history table keyed by txn_id; resumable from its checkpoint."""
    wd = _stream_dir(spark, "corrections", work_dir)
    feed = read_stream(spark, data_dir, "card_txns", max_files_per_trigger)
    run_to_end(corrections_state(feed), f"{wd}/out", f"{wd}/checkpoint", transform=corrections_table)
    return latest_by_key(spark, f"{wd}/out", ["txn_id"])


MERGE_TXN_CORRECTIONS_SQL = """
WITH raw AS (SELECT txn_id, ingest_ts, CASE WHEN isnan(Amount) THEN NULL ELSE Amount END AS Amount, Class,
               * EXCLUDE (txn_id, ingest_ts, Amount, Class) FROM card_txns),
norm AS (SELECT txn_id, ingest_ts, Amount, Class, """ + ", ".join(
    f'CASE WHEN isnan("{c}") THEN NULL ELSE "{c}" END AS "{c}"' for c in NUMERIC_INPUTS if c != "Amount"
) + """, merchant_id, entry_mode, card_present FROM raw),
mx AS (SELECT txn_id, max(ingest_ts) AS ingest_ts, CAST(count(DISTINCT ingest_ts) AS INTEGER) AS versions FROM norm GROUP BY txn_id),
top AS (SELECT DISTINCT n.* FROM norm n JOIN mx USING (txn_id, ingest_ts)),
tc AS (SELECT txn_id, count(*) AS k, max(Amount) AS Amount, max(Class) AS Class FROM top GROUP BY txn_id)
SELECT mx.txn_id, mx.ingest_ts, CASE WHEN k = 1 THEN tc.Amount END AS Amount, CASE WHEN k = 1 THEN tc.Class END AS Class,
  versions, k > 1 AS conflict
FROM mx JOIN tc USING (txn_id)
"""
