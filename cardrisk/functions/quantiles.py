"""Exact interpolated quantiles that scale past one task's memory.

One pass builds a mergeable KLL sketch of every group, which brackets each wanted rank by two values. A second
pass counts the rows between the brackets and the single values inside them, so the ranks are found exactly. Only where a
bracket holds too many values for that are they counted in equal-width bins first, which takes a further pass or
two on the largest tables. Values are never copied and never meet in one place.

Quantiles interpolate linearly between order statistics, the rule of numpy,
pandas, DuckDB's ``quantile_cont`` and Spark's ``percentile``.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BINS = 1024
#: Size of the sketches, and how far off a rank their brackets reach. A rank outside its bracket is found all the same, a pass later.
SKETCH, MARGIN = 1024, 0.006
#: Up to this many rows in a bracket, its values are counted one by one.
SINGLE = 8192


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float], keys: Sequence[str] = (), bins: int = BINS, single: int = SINGLE) -> DataFrame:
    """(keys..., q, value) for each group of ``keys`` and each q in ``probs``.

    NULL and NaN are ignored, infinite values count; a group with no values gets no rows.
    """
    keys = list(keys)
    v = F.col("v")
    vals = df.select(*keys, F.col(value).cast("double").alias("v")).filter(v.isNotNull() & ~F.isnan(v))
    ends = F.array(*[F.lit(min(max(p + side * MARGIN, 0.0), 1.0)) for p in probs for side in (-1, 1)])
    sketched = vals.groupBy(*keys).agg(F.count("v").alias("n"), F.kll_sketch_agg_double("v", SKETCH).alias("sketch"))
    sizes, open_ranks = {}, {}
    for r in sketched.select(*keys, "n", F.kll_sketch_get_quantile_double("sketch", ends).alias("ends")).collect():
        if r["n"]:
            group = tuple(r[k] for k in keys)
            sizes[group] = r["n"]
            for i, p in enumerate(probs):
                at = p * (r["n"] - 1)
                for rank in (math.floor(at), math.ceil(at)):
                    open_ranks[group, rank] = (*r["ends"][2 * i : 2 * i + 2], math.ceil(2 * MARGIN * r["n"]))
    found = {}
    while open_ranks:
        cells = _counted(vals, keys, _merged(open_ranks), bins, single)
        narrower = {}
        for group, rank in open_ranks:
            below = 0
            for low, high, n in cells[group]:
                if below + n > rank:
                    if low == high:
                        found[group, rank] = low
                    else:
                        narrower[group, rank] = (low, high, n)
                    break
                below += n
        if narrower == open_ranks:  # bins can't part values so close
            single = sys.maxsize
        open_ranks = narrower
    rows = []
    for group, n in sizes.items():
        for p in probs:
            at = p * (n - 1)
            a, b = found[group, math.floor(at)], found[group, math.ceil(at)]
            rows.append((*group, float(p), a if a == b else a + (b - a) * (at - math.floor(at))))
    # groups x quantiles rows: a bounded result, handed back as a small table.
    schema = T.StructType([*(f for f in vals.schema.fields if f.name in keys), T.StructField("q", T.DoubleType()), T.StructField("value", T.DoubleType())])
    return df.sparkSession.createDataFrame(rows, schema)


def _merged(ranks: dict[tuple, tuple[float, float, int]]) -> dict[tuple, list[tuple[float, float, int]]]:
    """For each group, its brackets ``(lowest, highest, rows)`` in order, those that overlap made one."""
    out: dict[tuple, list[tuple[float, float, int]]] = {}
    for group, bracket in sorted({(g, b) for (g, _), b in ranks.items()}, key=lambda x: (repr(x[0]), x[1])):
        line = out.setdefault(group, [])
        if line and bracket[0] <= line[-1][1]:
            low, high, n = line.pop()
            bracket = (low, max(high, bracket[1]), n + bracket[2])
        line.append(bracket)
    return out


def _counted(vals: DataFrame, keys: list[str], brackets: dict[tuple, list[tuple[float, float, int]]], bins: int, single: int) -> dict[tuple, list[tuple]]:
    """For each group, ``(lowest, highest, rows)`` of every gap between brackets, and of every value or bin inside them, in order."""
    most = max(map(len, brackets.values()))
    largest = sys.float_info.max
    rows = []
    for group, line in brackets.items():
        ends = []
        for low, high, n in line:
            start, stop = max(low, -largest), min(high, largest)
            ends += [low, high, start, None if n <= single else max(stop / bins - start / bins, sys.float_info.min)]
        rows.append((*group, *ends, *[None] * (4 * (most - len(line)))))
    names = [f"__{x}{i}" for i in range(most) for x in ("low", "high", "start", "width")]
    v = F.col("v")
    if keys:
        fields = [T.StructField(f"__{f.name}", f.dataType) for f in vals.schema.fields if f.name in keys]
        # One row for each group: safe to broadcast at any data size.
        table = F.broadcast(vals.sparkSession.createDataFrame(rows, T.StructType([*fields, *(T.StructField(x, T.DoubleType()) for x in names)])))
        vals = vals.join(table, [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in keys])
    else:
        vals = vals.withColumns({x: F.lit(end).cast("double") for x, end in zip(names, rows[0])})
    passed = lambda condition: F.when(condition, 1).otherwise(0)
    cell, part = F.lit(0), F.lit(None).cast("double")
    for i in range(most):
        low, high, start, width = (F.col(f"__{x}{i}") for x in ("low", "high", "start", "width"))
        cell = cell + passed(v >= low) + passed(v > high)
        binned = F.when(width.isNull() | (F.abs(v) > largest), v).otherwise(F.floor(F.least((v - start) / width, F.lit(float(bins)))).cast("double"))
        part = F.when((v >= low) & (v <= high), binned).otherwise(part)
    counts = vals.groupBy(*keys, cell.alias("cell"), part.alias("part")).agg(F.min("v").alias("low"), F.max("v").alias("high"), F.count("v").alias("n"))
    out: dict[tuple, list[tuple]] = {}
    for r in counts.collect():
        out.setdefault(tuple(r[k] for k in keys), []).append((r["low"], r["high"], r["n"]))
    return {group: sorted(cells) for group, cells in out.items()}


def quantiles_wide(long: DataFrame, keys: Sequence[str], named: dict, value: str = "value") -> DataFrame:
    """One row per group with one column per named quantile, e.g. ``{"q1": 0.25}``."""
    qs = exact_quantiles(long, value, list(named.values()), keys=keys)
    return qs.groupBy(*keys).agg(
        *[F.max(F.when(F.col("q") == float(p), F.col("value"))).alias(name) for name, p in named.items()]
    )


def unpivot(df: DataFrame, cols: Sequence[str], ids: Sequence[str] = (), name: str = "feature", value: str = "value") -> DataFrame:
    """Long form (ids..., feature, value) of numeric columns, values as double."""
    return df.select(*ids, *[F.col(c).cast("double").alias(c) for c in cols]).unpivot(list(ids), list(cols), name, value)
