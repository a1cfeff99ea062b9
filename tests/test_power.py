import numpy as np
import pytest

from cardrisk.operators.features import fit_yeo_johnson


def _yj(x, lam):
    out = np.empty_like(x)
    pos = x >= 0
    out[pos] = np.log1p(x[pos]) if abs(lam) < 1e-12 else ((x[pos] + 1) ** lam - 1) / lam
    out[~pos] = -np.log1p(-x[~pos]) if abs(lam - 2) < 1e-12 else -((1 - x[~pos]) ** (2 - lam) - 1) / (2 - lam)
    return out


def _loglik(x, lam):
    return -len(x) / 2 * np.log(np.var(_yj(x, lam))) + (lam - 1) * np.sum(np.sign(x) * np.log1p(np.abs(x)))


def test_lambda_maximises_the_likelihood(spark):
    rng = np.random.default_rng(2)
    skewed = rng.lognormal(1.0, 1.0, 800) - 0.5
    left = -rng.lognormal(0.5, 0.8, 800)
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(skewed, left)], "a double, b double")
    got = fit_yeo_johnson(df, ["a", "b"])
    for col, x in (("a", skewed), ("b", left)):
        grid = np.linspace(-5, 5, 100001)
        best = grid[np.argmax([_loglik(x, g) for g in grid[::100]]) * 100]
        fine = np.linspace(best - 0.02, best + 0.02, 4001)
        best = fine[np.argmax([_loglik(x, g) for g in fine])]
        assert got[col] == pytest.approx(best, abs=1e-4)
