import pytest

from cardrisk.plans import monitoring as mo
from tests.frames import assert_frames_match, duck

CASES = [
    ("scoring_dashboard", mo.scoring_dashboard, mo.SCORING_DASHBOARD_SQL, ["window_start"]),
    ("bucket_quantiles", mo.bucket_quantiles, mo.BUCKET_QUANTILES_SQL, ["metric", "window_start"]),
    ("error_rate", mo.error_rate, mo.ERROR_RATE_SQL, ["window_start", "pod"]),
    ("prediction_totals", mo.prediction_totals, mo.PREDICTION_TOTALS_SQL, ["label"]),
    ("windowed_rates", mo.windowed_rates, mo.WINDOWED_RATES_SQL, ["kind", "window_start"]),
    ("stream_txn_volume", mo.stream_txn_volume, mo.STREAM_TXN_VOLUME_SQL, ["window_start"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql,keys", CASES, ids=[x[0] for x in CASES])
def test_matches_duckdb_sql(spark, data_root, folder, name, job, sql, keys):
    d = f"{data_root}/{folder}"
    assert_frames_match(job(spark, d), duck(d, sql), keys)
