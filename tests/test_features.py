import pytest

from cardrisk.plans import features as f
from tests.frames import assert_frames_match, duck

CASES = [
    ("time_features", f.time_features, f.TIME_FEATURES_SQL, ["txn_id"]),
    ("amount_transforms", f.amount_transforms, f.AMOUNT_TRANSFORMS_SQL, ["txn_id"]),
    ("amount_zscore", f.amount_zscore, f.AMOUNT_ZSCORE_SQL, ["txn_id"]),
    ("amount_bin", f.amount_bin, f.AMOUNT_BIN_SQL, ["txn_id"]),
    ("high_value_flag", f.high_value_flag, f.HIGH_VALUE_FLAG_SQL, ["txn_id"]),
    ("interaction_features", f.interaction_features, f.INTERACTION_FEATURES_SQL, ["txn_id"]),
    ("encode_binary", f.encode_binary, f.ENCODE_BINARY_SQL, ["txn_id"]),
    ("encode_one_hot", f.encode_one_hot, f.ENCODE_ONE_HOT_SQL, ["txn_id", "level"]),
    ("encode_frequency", f.encode_frequency, f.ENCODE_FREQUENCY_SQL, ["txn_id"]),
    ("encode_categoricals", f.encode_categoricals, f.ENCODE_CATEGORICALS_SQL, ["column"]),
    ("scale_standard", f.scale_standard, f.SCALE_STANDARD_SQL, ["txn_id"]),
    ("scale_minmax", f.scale_minmax, f.SCALE_MINMAX_SQL, ["txn_id"]),
    ("scale_robust", f.scale_robust, f.SCALE_ROBUST_SQL, ["txn_id"]),
    ("merchant_velocity_features", f.merchant_velocity_features, f.MERCHANT_VELOCITY_FEATURES_SQL, ["txn_id"]),
    ("align_features", f.align_features, f.ALIGN_FEATURES_SQL, ["txn_id", "position"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql,keys", CASES, ids=[x[0] for x in CASES])
def test_matches_duckdb_sql(spark, data_root, folder, name, job, sql, keys):
    d = f"{data_root}/{folder}"
    assert_frames_match(job(spark, d), duck(d, sql), keys)
