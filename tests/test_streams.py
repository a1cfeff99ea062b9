import tempfile

import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cardrisk.plans import monitoring as mo
from cardrisk.sources.tables import read_table
from tests.frames import assert_frames_match, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_merge_matches_duckdb_sql(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    assert_frames_match(mo.merge_txn_corrections(spark, d), duck(d, mo.MERGE_TXN_CORRECTIONS_SQL), ["txn_id"])


def test_merge_resumes_after_stop_without_double_counting(spark, odd_dir):
    feed = read_table(spark, odd_dir, "card_txns").withColumn(
        "half", F.ntile(2).over(Window.orderBy("ingest_ts", "txn_id")))
    src = tempfile.mkdtemp(prefix="feed-")
    work = tempfile.mkdtemp(prefix="merge-")
    target = f"{src}/card_txns.parquet"
    feed.filter("half = 1").drop("half").repartition(3).write.parquet(target)
    first = mo.merge_txn_corrections(spark, src, work_dir=work, max_files_per_trigger=1)
    assert first.count() > 0
    feed.filter("half = 2").drop("half").repartition(3).write.mode("append").parquet(target)
    resumed = mo.merge_txn_corrections(spark, src, work_dir=work, max_files_per_trigger=1)
    assert_frames_match(resumed, duck(odd_dir, mo.MERGE_TXN_CORRECTIONS_SQL), ["txn_id"])


@pytest.mark.parametrize("job", ["scoring_dashboard", "windowed_rates"])
def test_log_rows_count_in_their_window_whatever_the_order_of_files(spark, data_root, job):
    d = f"{data_root}/sf0.01"
    src = tempfile.mkdtemp(prefix="log-")
    read_table(spark, d, "scoring_log").repartition(6).write.parquet(f"{src}/scoring_log.parquet")
    out = getattr(mo, job)(spark, src, max_files_per_trigger=1)
    keys = ["window_start"] if job == "scoring_dashboard" else ["kind", "window_start"]
    assert_frames_match(out, duck(d, getattr(mo, f"{job.upper()}_SQL")), keys)


def _brute_force_alerts(log: pd.DataFrame) -> set:
    """Evaluates every 30-second instant directly from the rows in its trailing window."""
    bounds = [0.005, 0.01, 0.025, 0.05, 0.1, 0.25, 0.5, 1.0]

    def p99(lat):
        lat = lat.dropna()
        n = len(lat)
        if n == 0:
            return None
        rank = 0.99 * n
        prev_b, prev_c = 0.0, 0
        for b in bounds:
            c = int((lat <= b).sum())
            if c >= rank:
                return prev_b + (b - prev_b) * (rank - prev_c) / (c - prev_c)
            prev_b, prev_c = b, c
        return bounds[-1]

    ts = log["ts"]
    step = pd.Timedelta(seconds=30)
    first = ts.min().ceil("30s")
    last = ts.max().ceil("30s")
    instants = pd.date_range(first, last, freq="30s")
    state = {}
    for t in instants:
        w5 = log[(ts > t - pd.Timedelta(minutes=5)) & (ts <= t)]
        w10 = log[(ts > t - pd.Timedelta(minutes=10)) & (ts <= t)]
        ok10 = w10[w10["status_code"] == 200]
        lat = p99(w5["latency_s"])
        bs = ok10["batch_size"].fillna(0).sum()
        state[t] = {
            "high_latency": lat is not None and lat > 0.5,
            "high_error_rate": len(w5) > 0 and (w5["status_code"] >= 500).sum() / len(w5) > 0.01,
            "fraud_spike": bs > 0 and ok10["fraud_count"].fillna(0).sum() / bs > 0.20,
        }
    episodes = set()
    holds = {"high_latency": 10, "high_error_rate": 10, "fraud_spike": 20}
    for alert, hold in holds.items():
        run_start, firing = None, None
        for t in instants:
            on = state[t][alert]
            if on and run_start is None:
                run_start = t
            if not on:
                if firing is not None:
                    episodes.add((alert, firing, t))
                run_start, firing = None, None
                continue
            if firing is None and t - run_start >= hold * step:
                firing = t
        if firing is not None:
            episodes.add((alert, firing, None))
    return episodes


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_sustained_alerts_match_brute_force(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    log = pd.read_parquet(f"{d}/scoring_log.parquet")
    log["ts"] = log["ts"].dt.tz_convert("UTC").dt.tz_localize(None)
    expected = _brute_force_alerts(log)
    got = set()
    for r in mo.sustained_alerts(spark, d).collect():
        got.add((r["alert"], pd.Timestamp(r["started"]), pd.Timestamp(r["ended"]) if r["ended"] else None))
    assert got == expected
