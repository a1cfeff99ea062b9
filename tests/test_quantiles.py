import numpy as np
import pytest

from cardrisk.functions import quantiles
from cardrisk.functions.quantiles import exact_quantiles


@pytest.mark.parametrize(("bins", "single"), [(8, 5), (1024, 8192)])
def test_selection_equals_numpy(spark, bins, single):
    rng = np.random.default_rng(4)
    a = np.concatenate([rng.lognormal(0, 2, 3000), np.zeros(1500), np.full(700, 9.99)])
    b = rng.normal(0, 1, 401)
    rows = [("a", float(x)) for x in a] + [("b", float(x)) for x in b] + [("b", None), ("c", 5.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    probs = [0.0, 0.01, 0.25, 0.5, 0.75, 0.99, 1.0]
    got = {(r["g"], r["q"]): r["value"] for r in exact_quantiles(df, "v", probs, keys=["g"], bins=bins, single=single).collect()}
    for g, vals in (("a", a), ("b", b), ("c", np.array([5.0]))):
        for p in probs:
            assert got[(g, p)] == pytest.approx(float(np.quantile(vals, p)), rel=1e-12, abs=1e-12)


def test_infinite_values_and_wide_ranges_end(spark):
    inf = float("inf")
    rows = [("a", x) for x in (-inf, -1.7e308, 1e-300, 2.0, 1.7e308, inf, inf)] + [("b", inf), ("b", -inf), ("c", None), ("d", float("nan"))]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {(r["g"], r["q"]): r["value"] for r in exact_quantiles(df, "v", [0.0, 0.5, 1.0], keys=["g"]).collect()}
    assert [got["a", q] for q in (0.0, 0.5, 1.0)] == [-inf, 2.0, inf]
    assert [got["b", q] for q in (0.0, 1.0)] == [-inf, inf]
    assert {g for g, _ in got} == {"a", "b"}


def test_ranks_outside_their_sketched_bracket_are_found(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "MARGIN", -0.3)  # every bracket misses its rank
    a = np.random.default_rng(6).normal(size=900)
    df = spark.createDataFrame([(float(x),) for x in a], "v double")
    got = {r["q"]: r["value"] for r in exact_quantiles(df, "v", [0.1, 0.5, 0.95], single=20).collect()}
    assert got == {q: pytest.approx(float(np.quantile(a, q))) for q in (0.1, 0.5, 0.95)}
