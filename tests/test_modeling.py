import inspect

import numpy as np
import pytest
from pyspark.sql import functions as F
from cardrisk.plans import modeling as mo
from cardrisk.sources.tables import read_table

COLUMNS = ["a", "b", "c"]


@pytest.fixture(scope="module")
def labelled_sample(spark):
    """Rows whose label depends on a and b; some values are missing."""
    rng = np.random.default_rng(4)
    x = rng.normal(size=(300, 3))
    y = (x[:, 0] + x[:, 1] + rng.normal(size=300) / 2 > 1.5).astype(int)
    rows = [(i, *(None if rng.random() < 0.02 else float(v) for v in x[i]), int(y[i]), 1.0, i % 5) for i in range(300)]
    return spark.createDataFrame(rows, "txn_id long, a double, b double, c double, Class int, weight double, fold int").cache()


def test_bundle_reloads_and_scores_identically(spark, odd_dir):
    out = mo.model_bundle_roundtrip(spark, odd_dir)
    row = out.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("probability_saved") != F.col("probability_loaded")).alias("diff"),
                  F.countDistinct("threshold", "model_version").alias("labels")).first()
    assert row["n"] > 0 and row["diff"] == 0 and row["labels"] == 1


def test_batch_scoring_keeps_every_row_and_nulls_invalid_ones(spark, odd_dir):
    out = mo.score_history_batch(spark, odd_dir)
    raw = read_table(spark, odd_dir, "card_txns")
    assert out.count() == raw.count()
    bad = out.filter(F.col("probability").isNull())
    assert bad.filter(F.col("prediction").isNotNull() | F.col("is_fraud")).count() == 0
    scored = out.filter(F.col("probability").isNotNull())
    assert scored.filter((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0
    assert scored.filter((F.col("prediction") == 1) != F.col("is_fraud")).count() == 0
    again = mo.score_history_batch(spark, odd_dir).repartition(3)
    assert again.exceptAll(out).count() == 0
