import numpy as np
import pytest

from cardrisk.plans import profiling as p
from tests.frames import duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_within_bounds(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    got = {r["column"]: r["n_distinct_approx"] for r in p.approx_distinct_counts(spark, d).collect()}
    exact = duck(d, p.DISTINCT_COUNTS_SQL).set_index("column")["n_distinct"].to_dict()
    assert set(got) == set(exact)
    for c, n in exact.items():
        if n < 100:
            assert got[c] == n, c
        else:
            assert abs(got[c] - n) <= 0.05 * n, c


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_quantile_rank_error(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    got = p.approx_amount_quantiles(spark, d).toPandas()
    long = duck(d, p.DESCRIBE_COLUMNS_SQL.split("SELECT feature, count(value)")[0]
                + "SELECT feature, value FROM (UNPIVOT (SELECT " + ", ".join(f'"{c}"' for c in p.NUMERIC_INPUTS)
                + " FROM L) ON " + ", ".join(f'"{c}"' for c in p.NUMERIC_INPUTS) + " INTO NAME feature VALUE value) WHERE value IS NOT NULL")
    for (feature, q), grp in got.groupby(["feature", "q"]):
        vals = np.sort(long.loc[long["feature"] == feature, "value"].to_numpy())
        n = len(vals)
        v = grp["value"].iloc[0]
        lo = np.searchsorted(vals, v, side="left")
        hi = np.searchsorted(vals, v, side="right")
        assert lo < hi, (feature, q)  # the answer is one of the values
        target = q * n
        assert min(abs(lo - target), abs(hi - 1 - target), 0 if lo <= target <= hi else n) <= 0.01 * n + 1, (feature, q)
