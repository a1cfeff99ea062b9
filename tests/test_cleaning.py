import pytest

from cardrisk.plans import cleaning as c
from tests.frames import assert_frames_match, duck

CASES = [
    ("ingest_card_txns", c.ingest_card_txns, c.INGEST_CARD_TXNS_SQL, ["txn_id"]),
    ("validate_rows", c.validate_rows, c.VALIDATE_ROWS_SQL, ["txn_id", "ingest_ts", "errors"]),
    ("validation_report", c.validation_report, c.VALIDATION_REPORT_SQL, ["check"]),
    ("deduplicate_content", c.deduplicate_content, c.DEDUPLICATE_CONTENT_SQL, ["txn_id"]),
    ("drop_missing", c.drop_missing, c.DROP_MISSING_SQL, ["txn_id"]),
    ("impute_simple", c.impute_simple, c.IMPUTE_SIMPLE_SQL, ["txn_id"]),
    ("outlier_bounds", c.outlier_bounds, c.OUTLIER_BOUNDS_SQL, ["feature"]),
    ("outlier_flag", c.outlier_flag, c.OUTLIER_FLAG_SQL, ["txn_id", "feature"]),
    ("outlier_clip", c.outlier_clip, c.OUTLIER_CLIP_SQL, ["txn_id"]),
    ("outlier_remove", c.outlier_remove, c.OUTLIER_REMOVE_SQL, ["txn_id"]),
    ("cleaning_report", c.cleaning_report, c.CLEANING_REPORT_SQL, ["measure"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql,keys", CASES, ids=[x[0] for x in CASES])
def test_matches_duckdb_sql(spark, data_root, folder, name, job, sql, keys):
    d = f"{data_root}/{folder}"
    assert_frames_match(job(spark, d), duck(d, sql), keys)
