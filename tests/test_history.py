from pyspark.sql import functions as F

from cardrisk.functions.columns import CONTENT_COLUMNS
from cardrisk.sources.history import ambiguous_ids, latest_history
from cardrisk.sources.tables import CARD_TXNS_SCHEMA


def _feed(spark, rows):
    """Rows of (txn_id, minute of arrival, values); columns without a value are NULL."""
    plain = spark.createDataFrame(
        [(i, minute, {k: str(v) for k, v in values.items()}) for i, minute, values in rows],
        "txn_id long, minute int, m map<string,string>")
    content = [F.col("m")[f.name].cast(f.dataType).alias(f.name) for f in CARD_TXNS_SCHEMA if f.name in CONTENT_COLUMNS]
    return plain.select("txn_id", F.timestamp_seconds(F.col("minute") * 60).alias("ingest_ts"), *content)


def test_latest_delivery_wins_and_disagreement_in_any_column_is_held_back(spark):
    feed = _feed(spark, [
        (1, 0, {"Amount": 1.0}), (1, 5, {"Amount": 2.0}),
        (2, 3, {"Amount": 4.0, "V1": "NaN"}), (2, 3, {"Amount": 4.0}),
        (3, 3, {"Amount": 4.0, "V1": 7.0}), (3, 3, {"Amount": 4.0, "V2": 7.0}),
        (4, 3, {"merchant_id": "x"}), (4, 3, {"entry_mode": "x"}),
        (5, 1, {"V9": 1.0}), (5, 1, {"V9": 2.0}), (5, 2, {"V9": 3.0}),
    ])
    kept = {r["txn_id"]: r["Amount"] for r in latest_history(feed, columns=["Amount"]).collect()}
    assert kept == {1: 2.0, 2: 4.0, 5: None}
    assert sorted(r["txn_id"] for r in ambiguous_ids(feed).collect()) == [3, 4]
    assert latest_history(feed).columns == ["txn_id", "ingest_ts", *CONTENT_COLUMNS]
