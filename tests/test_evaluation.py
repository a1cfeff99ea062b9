import pytest

from cardrisk.plans import evaluation as e
from tests.frames import assert_frames_match, duck

CASES = [
    ("threshold_sweep", e.threshold_sweep, e.THRESHOLD_SWEEP_SQL, ["model_version", "i"]),
    ("best_threshold", e.best_threshold, e.BEST_THRESHOLD_SQL, ["model_version"]),
    ("average_precision", e.average_precision, e.AVERAGE_PRECISION_SQL, ["model_version", "split"]),
    ("roc_auc", e.roc_auc, e.ROC_AUC_SQL, ["model_version", "split"]),
    ("confusion_matrix", e.confusion_matrix, e.CONFUSION_MATRIX_SQL, ["model_version", "actual"]),
    ("classification_report", e.classification_report, e.CLASSIFICATION_REPORT_SQL, ["model_version", "label"]),
    ("evaluate_model_versions", e.evaluate_model_versions, e.EVALUATE_MODEL_VERSIONS_SQL, ["model_version"]),
    ("quality_gate", e.quality_gate, e.QUALITY_GATE_SQL, ["model_version"]),
    ("scoring_summary", e.scoring_summary, e.SCORING_SUMMARY_SQL, ["model_version"]),
    ("production_precision_daily", e.production_precision_daily, e.PRODUCTION_PRECISION_DAILY_SQL, ["model_version", "day"]),
    ("psi", e.psi, e.PSI_SQL, ["n_reference"]),
    ("split_drift_flags", e.split_drift_flags, e.SPLIT_DRIFT_FLAGS_SQL, ["comparison", "feature"]),
    ("score_drift_daily", e.score_drift_daily, e.SCORE_DRIFT_DAILY_SQL, ["model_version", "day"]),
    ("split_leakage", e.split_leakage, e.SPLIT_LEAKAGE_SQL, ["txn_id", "split"]),
    ("champion_challenger_compare", e.champion_challenger_compare, e.CHAMPION_CHALLENGER_COMPARE_SQL, ["n"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql,keys", CASES, ids=[x[0] for x in CASES])
def test_matches_duckdb_sql(spark, data_root, folder, name, job, sql, keys):
    d = f"{data_root}/{folder}"
    assert_frames_match(job(spark, d), duck(d, sql), keys)
