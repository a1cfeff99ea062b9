"""Running totals over range partitions, and the ranking metrics and correlations that rest on partial sums."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cardrisk.functions.ordering import totals_before
from cardrisk.operators.profile import pairwise_corr


def test_totals_equal_a_plain_running_sum(spark):
    rng = np.random.default_rng(2)
    pdf = pd.DataFrame({"g": rng.integers(0, 3, 500), "x": rng.permutation(500), "n": rng.integers(0, 9, 500)})
    got = totals_before(spark.createDataFrame(pdf), ["g"], [F.desc("x")], {"before": "n"}, partitions=7).toPandas()
    pdf = pdf.sort_values("x", ascending=False)
    pdf["before"] = pdf.groupby("g")["n"].cumsum() - pdf["n"]
    assert got.set_index("x")["before"].to_dict() == pdf.set_index("x")["before"].to_dict()


def test_correlations_equal_pandas_with_missing_values(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(1e5, 3, (900, 4))
    x[:, 1] += x[:, 0]
    x[:, 3] = 0.1
    x[rng.random(x.shape) < 0.2] = np.nan
    pdf = pd.DataFrame(x, columns=list("abcd"))
    df = spark.createDataFrame(pdf).repartition(5)
    pairs = [(p, q) for i, p in enumerate("abcd") for q in "abcd"[i:]]
    got = {(r["a"], r["b"]): (r["corr"], r["n"]) for r in pairwise_corr(df, pairs).collect()}
    assert set(got) == set(pairs)
    for p, q in pairs:
        both = pdf[[p, q]].dropna() if p != q else pdf[[p]].dropna()
        assert got[p, q][1] == len(both)
        if "d" in (p, q):
            assert got[p, q][0] is None
        else:
            assert got[p, q][0] == pytest.approx(pdf[p].corr(pdf[q]), abs=1e-9)
