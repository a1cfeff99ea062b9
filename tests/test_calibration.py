import numpy as np
import pytest
from cardrisk.plans import evaluation as e
from cardrisk.sources.history import latest_scores


def pooled(p, y):
    """Least-squares nondecreasing fit at each distinct score: the max-min formula over runs of scores."""
    at = np.unique(p)
    sums, sizes = np.array([y[p == x].sum() for x in at]), np.array([(p == x).sum() for x in at])
    mean = lambda i, j: sums[i : j + 1].sum() / sizes[i : j + 1].sum()
    n = len(at)
    return at, np.array([max(min(mean(i, j) for j in range(k, n)) for i in range(k + 1)) for k in range(n)])


def test_latest_scores_drop_contradictions_and_values_that_are_no_probability(spark):
    rows = [
        (1, "a", "val", 0.1, 1), (1, "a", "val", 0.2, 2), (1, "a", "val", 0.2, 2),  # the later score, repeated
        (2, "a", "val", 0.1, 3), (2, "a", "val", 0.3, 3),  # two scores at one time
        (3, "a", "val", float("nan"), 1), (4, "a", None, None, 1), (5, "a", "test", 1.5, 1),
        (6, "a", None, 0.4, None), (6, "a", None, 0.5, 1), (7, "a", None, 1.0, None),
    ]
    table = spark.createDataFrame(rows, "txn_id long, model_version string, split string, probability double, s long")
    found = latest_scores(table.selectExpr("*", "timestamp_seconds(s) AS scored_at")).collect()
    assert {(r.txn_id, r.split, r.probability) for r in found} == {(1, "val", 0.2), (6, None, 0.5), (7, None, 1.0)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_calibrated_scores_keep_their_order(spark, data_root, folder):
    out = e.calibrate_scores(spark, f"{data_root}/{folder}").toPandas()
    assert len(out) and not out.duplicated(["model_version", "txn_id"]).any() and out["calibrated"].between(0, 1).all()
    for _, version in out.groupby("model_version"):
        assert (version.sort_values(["probability", "calibrated"])["calibrated"].diff().dropna() >= -1e-12).all()
        assert (version.groupby("probability")["calibrated"].nunique() == 1).all()
