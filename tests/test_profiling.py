import pytest

from cardrisk.plans import profiling as p
from tests.frames import assert_frames_match, duck

CASES = [
    ("hourly_fraud_rate", p.hourly_fraud_rate, p.HOURLY_FRAUD_RATE_SQL, ["hour"]),
    ("dataset_overview", p.dataset_overview, p.DATASET_OVERVIEW_SQL, ["rows"]),
    ("time_span", p.time_span, p.TIME_SPAN_SQL, ["min_time"]),
    ("describe_columns", p.describe_columns, p.DESCRIBE_COLUMNS_SQL, ["feature"]),
    ("distinct_counts", p.distinct_counts, p.DISTINCT_COUNTS_SQL, ["column"]),
    ("duplicate_stats", p.duplicate_stats, p.DUPLICATE_STATS_SQL, ["kind"]),
    ("missing_profile", p.missing_profile, p.MISSING_PROFILE_SQL, ["column"]),
    ("class_distribution", p.class_distribution, p.CLASS_DISTRIBUTION_SQL, ["Class"]),
    ("shape_moments", p.shape_moments, p.SHAPE_MOMENTS_SQL, ["feature"]),
    ("feature_histograms", p.feature_histograms, p.FEATURE_HISTOGRAMS_SQL, ["feature", "bin"]),
    ("class_density", p.class_density, p.CLASS_DENSITY_SQL, ["Class", "feature", "bin"]),
    ("box_stats", p.box_stats, p.BOX_STATS_SQL, ["grp", "feature"]),
    ("outlier_summary", p.outlier_summary, p.OUTLIER_SUMMARY_SQL, ["feature"]),
    ("amount_distribution", p.amount_distribution, p.AMOUNT_DISTRIBUTION_SQL, ["series", "bin"]),
    ("transform_comparison", p.transform_comparison, p.TRANSFORM_COMPARISON_SQL, ["feature", "stage", "bin"]),
    ("skew_comparison", p.skew_comparison, p.SKEW_COMPARISON_SQL, ["feature"]),
    ("correlation_matrix", p.correlation_matrix, p.CORRELATION_MATRIX_SQL, ["a", "b"]),
    ("target_correlation", p.target_correlation, p.TARGET_CORRELATION_SQL, ["feature"]),
    ("merchant_risk_profile", p.merchant_risk_profile, p.MERCHANT_RISK_PROFILE_SQL, ["merchant_id"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb_sql(spark, data_root, folder, name, job, sql, keys):
    d = f"{data_root}/{folder}"
    assert_frames_match(job(spark, d), duck(d, sql), keys)
