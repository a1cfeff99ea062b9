"""Profiling jobs over the raw feed and the de-duplicated history.

Each job takes a session and the folder holding the tables, and returns the
report as a DataFrame. The ``*_SQL`` constants state the same reports in
DuckDB SQL over views named after the tables; the test suite checks the
Spark jobs against them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardrisk.functions.columns import MEASURE_INPUTS, NUMERIC_INPUTS, TXN_COLUMNS
from cardrisk.operators import profile as prof
from cardrisk.plans.common import history
from cardrisk.sources.check_sql import WITH_HISTORY
from cardrisk.sources.tables import read_table


def _small_report(spark: SparkSession, source: DataFrame, build) -> DataFrame:
    """Run a multi-pass report over ``source`` kept in Spark's cache for the duration only.

    The report is bounded by the schema (rows per feature or group), so it is
    gathered and handed back as a small table before the cache is released.
    """
    source = source.persist()
    try:
        out = build(source)
        rows = out.collect()
        return spark.createDataFrame(rows, out.schema)
    finally:
        source.unpersist()


def _q(c: str) -> str:
    return f'"{c}"'


def hourly_fraud_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """In which hours of the day is fraud most frequent?"""
    return prof.hourly_fraud_rate(history(spark, data_dir, columns=["Time", "Class"]))


HOURLY_FRAUD_RATE_SQL = WITH_HISTORY + """
SELECT CAST(floor(((Time % 86400 + 86400) % 86400) / 3600) AS INTEGER) AS hour,
       count(*) AS transactions, count(*) FILTER (WHERE Class = 1) AS frauds,
       100.0 * count(*) FILTER (WHERE Class = 1) / count(*) AS fraud_rate_pct
FROM L WHERE Time IS NOT NULL AND Class IS NOT NULL GROUP BY 1
"""


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.dataset_overview(read_table(spark, data_dir, "card_txns"))


DATASET_OVERVIEW_SQL = WITH_HISTORY + f"""
, d AS (SELECT count(*) AS c FROM raw GROUP BY ALL_COLUMNS_PLACEHOLDER)
SELECT (SELECT count(*) FROM raw) AS rows, 36 AS columns, 32 AS numeric_columns, 3 AS text_columns,
  (SELECT {' + '.join(f'count(*) FILTER (WHERE {_q(c)} IS NULL)' for c in TXN_COLUMNS)} FROM raw) AS missing_cells,
  (SELECT sum(c - 1) FROM d) AS duplicate_rows,
  (SELECT sum(c - 1) FROM d) / (SELECT count(*) FROM raw) AS duplicate_share,
  (SELECT max(Time) FROM raw) / 3600 AS span_hours, (SELECT max(Time) FROM raw) / 86400 AS span_days
""".replace("ALL_COLUMNS_PLACEHOLDER", ", ".join(_q(c) for c in TXN_COLUMNS))


def time_span(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.time_span(read_table(spark, data_dir, "card_txns"))


TIME_SPAN_SQL = WITH_HISTORY + """
SELECT min(Time) AS min_time, max(Time) AS max_time, max(Time) / 3600 AS hours, max(Time) / 86400 AS days,
       count(*) FILTER (WHERE Time < 0) AS negative_times FROM raw
"""


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return _small_report(spark, history(spark, data_dir), prof.describe_columns)


def _long_sql(cols, source="L", extra=""):
    return f"(UNPIVOT (SELECT {extra}{', '.join(_q(c) for c in cols)} FROM {source}) ON {', '.join(_q(c) for c in cols)} INTO NAME feature VALUE value)"


DESCRIBE_COLUMNS_SQL = WITH_HISTORY + f"""
SELECT feature, count(value) AS count, avg(value) AS mean, CASE WHEN count(value) >= 2 THEN stddev_samp(value) END AS std,
  min(value) AS min, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
  quantile_cont(value, 0.75) AS p75, max(value) AS max
FROM {_long_sql(NUMERIC_INPUTS)} GROUP BY feature
"""


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.distinct_counts(read_table(spark, data_dir, "card_txns"))


DISTINCT_COUNTS_SQL = WITH_HISTORY + " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count(DISTINCT {_q(c)}) AS n_distinct FROM raw" for c in TXN_COLUMNS
)


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct counts for tables too large to count exactly (HyperLogLog++)."""
    return prof.approx_distinct_counts(read_table(spark, data_dir, "card_txns"))


def duplicate_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.duplicate_stats(read_table(spark, data_dir, "card_txns"))


def _dup_sql(kind, cols):
    g = ", ".join(_q(c) for c in cols)
    return (f"SELECT '{kind}' AS kind, sum(c - 1) AS duplicates, count(*) FILTER (WHERE c > 1) AS groups_repeated, "
            f"sum(c - 1) / sum(c) AS share FROM (SELECT count(*) AS c FROM raw GROUP BY {g})")


DUPLICATE_STATS_SQL = WITH_HISTORY + " UNION ALL ".join([
    _dup_sql("exact", TXN_COLUMNS),
    _dup_sql("content", [c for c in TXN_COLUMNS if c not in ("txn_id", "ingest_ts")]),
    _dup_sql("txn_id", ["txn_id"]),
])


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.missing_profile(read_table(spark, data_dir, "card_txns"))


MISSING_PROFILE_SQL = WITH_HISTORY + ", m AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", {i} AS pos, count(*) FILTER (WHERE {_q(c)} IS NULL) AS missing, count(*) AS n FROM raw"
    for i, c in enumerate(TXN_COLUMNS)
) + """)
SELECT "column", missing, 100.0 * missing / n AS missing_pct,
  CASE WHEN 100.0 * missing / n > 30 THEN 'high' WHEN 100.0 * missing / n > 5 THEN 'medium'
       WHEN missing > 0 THEN 'low' ELSE 'none' END AS band,
  CAST(row_number() OVER (ORDER BY missing DESC, pos) AS INTEGER) AS rank
FROM m
"""


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.class_distribution(history(spark, data_dir, columns=["Class"]))


CLASS_DISTRIBUTION_SQL = WITH_HISTORY + """
, c AS (SELECT Class, count(*) AS count FROM L GROUP BY Class)
SELECT Class, count, 100.0 * count / (SELECT sum(count) FROM c) AS pct,
  (SELECT CASE WHEN count(*) >= 2 THEN max(count) / min(count) END FROM c WHERE Class IS NOT NULL) AS imbalance_ratio
FROM c
"""


def shape_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.shape_moments(history(spark, data_dir))


SHAPE_MOMENTS_SQL = WITH_HISTORY + f"""
, m AS (SELECT feature, count(value) AS n,
    CASE WHEN count(value) >= 4 AND var_pop(value) > 0 THEN skewness(value) END AS skew,
    CASE WHEN count(value) >= 4 AND var_pop(value) > 0 THEN kurtosis(value) END AS kurtosis
  FROM {_long_sql(NUMERIC_INPUTS)} GROUP BY feature),
p AS (SELECT unnest({NUMERIC_INPUTS!r}) AS feature, generate_subscripts({NUMERIC_INPUTS!r}, 1) AS pos)
SELECT m.feature, n, skew, kurtosis,
  CAST(row_number() OVER (ORDER BY abs(skew) DESC NULLS LAST, pos) AS INTEGER) AS rank,
  row_number() OVER (ORDER BY abs(skew) DESC NULLS LAST, pos) <= 10 AS top10
FROM m JOIN p USING (feature)
"""


def feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.feature_histograms(history(spark, data_dir))


def _hist_sql(long_sql: str, keys: list[str], n_bins: int, extra_select: str = "", extra_join: str = "") -> str:
    k = ", ".join(keys)
    on = " AND ".join(f"v.{x} = r.{x}" for x in keys)
    return f"""
, vals AS (SELECT * FROM {long_sql} WHERE value IS NOT NULL),
rng AS (SELECT {k}, min(value) AS lo, max(value) AS hi, count(*) AS n, (max(value) - min(value)) / {n_bins} AS width
        FROM vals GROUP BY {k}),
b0 AS (SELECT v.*, r.lo, r.width,
         CASE WHEN r.width = 0 THEN 0 ELSE least(greatest(CAST(floor((v.value - r.lo) / r.width) AS BIGINT), 0), {n_bins - 1}) END AS b
       FROM vals v JOIN rng r ON {on}),
b1 AS (SELECT *, CASE WHEN width > 0 AND b > 0 AND value < lo + b * width THEN b - 1 ELSE b END AS b1 FROM b0),
b2 AS (SELECT *, CASE WHEN width > 0 AND b1 < {n_bins - 1} AND value >= lo + (b1 + 1) * width THEN b1 + 1 ELSE b1 END AS bin FROM b1),
cnt AS (SELECT {k}, bin, count(*) AS count FROM b2 GROUP BY {k}, bin),
grid AS (SELECT r.*, CAST(g.bin AS INTEGER) AS bin FROM rng r, range({n_bins}) g(bin))
SELECT {', '.join('grid.' + x for x in keys)}, grid.bin, grid.lo + grid.bin * grid.width AS bin_lo,
  grid.lo + (grid.bin + 1) * grid.width AS bin_hi, coalesce(cnt.count, 0) AS count{extra_select}
FROM grid LEFT JOIN cnt ON {' AND '.join(f'grid.{x} = cnt.{x}' for x in keys)} AND grid.bin = cnt.bin {extra_join}
"""


FEATURE_HISTOGRAMS_SQL = WITH_HISTORY + _hist_sql(_long_sql(NUMERIC_INPUTS), ["feature"], 40)

CLASS_DENSITY_SQL = WITH_HISTORY + _hist_sql(
    f"(UNPIVOT (SELECT Class, {', '.join(_q(c) for c in NUMERIC_INPUTS)} FROM L WHERE Class IS NOT NULL) "
    f"ON {', '.join(_q(c) for c in NUMERIC_INPUTS)} INTO NAME feature VALUE value)",
    ["Class", "feature"], 40,
    extra_select=", CASE WHEN grid.width > 0 THEN coalesce(cnt.count, 0) / (grid.n * grid.width) END AS density",
)


def class_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.class_density(history(spark, data_dir))


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return _small_report(spark, history(spark, data_dir), prof.box_stats)


BOX_STATS_SQL = WITH_HISTORY + f"""
, lv AS (SELECT * FROM (UNPIVOT (SELECT Class, {', '.join(_q(c) for c in NUMERIC_INPUTS)} FROM L)
         ON {', '.join(_q(c) for c in NUMERIC_INPUTS)} INTO NAME feature VALUE value) WHERE value IS NOT NULL),
g AS (SELECT 'all' AS grp, feature, value FROM lv
      UNION ALL SELECT CAST(Class AS VARCHAR), feature, value FROM lv WHERE Class IS NOT NULL),
f AS (SELECT grp, feature, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
        quantile_cont(value, 0.75) AS q3 FROM g GROUP BY grp, feature)
SELECT g.grp, g.feature, count(*) AS n, f.q1, f.median, f.q3, avg(value) AS mean,
  min(value) FILTER (WHERE value >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
  max(value) FILTER (WHERE value <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
  count(*) FILTER (WHERE value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1)) AS n_outliers,
  count(*) FILTER (WHERE value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1)) / count(*) AS outlier_share
FROM g JOIN f USING (grp, feature) GROUP BY g.grp, g.feature, f.q1, f.median, f.q3
"""


def outlier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return _small_report(spark, history(spark, data_dir), prof.outlier_summary)


OUTLIER_SUMMARY_SQL = WITH_HISTORY + f"""
, lv AS (SELECT * FROM {_long_sql(MEASURE_INPUTS)} WHERE value IS NOT NULL),
f AS (SELECT feature, avg(value) AS mean, stddev_samp(value) AS sd, quantile_cont(value, 0.25) AS q1,
        quantile_cont(value, 0.75) AS q3 FROM lv GROUP BY feature)
SELECT feature, mean - 3 * sd AS low3, mean + 3 * sd AS high3, q1 - 1.5 * (q3 - q1) AS iqr_low,
  q3 + 1.5 * (q3 - q1) AS iqr_high,
  count(*) FILTER (WHERE abs(value - mean) > 3 * sd) AS beyond_3sd,
  count(*) FILTER (WHERE abs(value) > mean + 3 * sd) AS beyond_abs,
  count(*) FILTER (WHERE value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1)) AS beyond_iqr
FROM lv JOIN f USING (feature) GROUP BY feature, mean, sd, q1, q3
"""


def amount_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.amount_distribution(history(spark, data_dir, columns=["Amount", "Class"]))


AMOUNT_DISTRIBUTION_SQL = WITH_HISTORY + _hist_sql(
    "(SELECT 'Amount' AS series, Amount AS value FROM L UNION ALL "
    "SELECT 'log_amount', ln(1 + Amount) FROM L WHERE Amount > -1)",
    ["series"], 60,
    extra_select=", sk.skew",
    extra_join="LEFT JOIN (SELECT series, CASE WHEN count(*) >= 3 AND var_pop(value) > 0 THEN skewness(value) END AS skew "
               "FROM vals GROUP BY series) sk ON sk.series = grid.series",
)


def transform_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.transform_comparison(history(spark, data_dir))


_TC_COLS = ["Amount", "V1", "V2", "V3", "V4", "V5"]
TRANSFORM_COMPARISON_SQL = WITH_HISTORY + _hist_sql(
    f"(SELECT feature, 'raw' AS stage, value FROM {_long_sql(_TC_COLS)} UNION ALL "
    f"SELECT feature, 'transformed', sign(value) * ln(1 + abs(value)) FROM {_long_sql(_TC_COLS)})",
    ["feature", "stage"], 50,
    extra_select=", sk.skew",
    extra_join="LEFT JOIN (SELECT feature, stage, CASE WHEN count(*) >= 3 AND var_pop(value) > 0 THEN skewness(value) END AS skew "
               "FROM vals GROUP BY feature, stage) sk ON sk.feature = grid.feature AND sk.stage = grid.stage",
)


def skew_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.skew_comparison(history(spark, data_dir))


_SKEW_COLS = ["Amount"] + [f"V{i}" for i in range(1, 29)]
SKEW_COMPARISON_SQL = WITH_HISTORY + f"""
, lv AS (SELECT * FROM {_long_sql(_SKEW_COLS)} WHERE value IS NOT NULL),
b AS (SELECT feature, CASE WHEN count(*) >= 3 AND var_pop(value) > 0 THEN skewness(value) END AS before FROM lv GROUP BY feature),
a AS (SELECT feature, CASE WHEN count(*) >= 3 AND var_pop(value) > 0 THEN skewness(value) END AS after FROM
      (SELECT feature, CASE WHEN feature = 'Amount' THEN (CASE WHEN value > -1 THEN ln(1 + value) END) ELSE value END AS value FROM lv)
      WHERE value IS NOT NULL GROUP BY feature),
p AS (SELECT unnest({_SKEW_COLS!r}) AS feature, generate_subscripts({_SKEW_COLS!r}, 1) AS pos),
r AS (SELECT b.feature, abs(before) AS abs_skew_before, abs(after) AS abs_skew_after,
        CAST(row_number() OVER (ORDER BY abs(before) DESC NULLS LAST, pos) AS INTEGER) AS rank
      FROM b LEFT JOIN a USING (feature) JOIN p USING (feature))
SELECT * FROM r WHERE rank <= 15
"""


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.correlation_matrix(history(spark, data_dir))


_CORR_COLS = ["Time"] + [f"V{i}" for i in range(1, 20)]
CORRELATION_MATRIX_SQL = WITH_HISTORY + " UNION ALL ".join(
    f"SELECT '{a}' AS a, '{b}' AS b, CASE WHEN count(*) FILTER (WHERE {_q(a)} IS NOT NULL AND {_q(b)} IS NOT NULL) >= 2 "
    f"THEN corr({_q(a)}, {_q(b)}) END AS corr, "
    f"count(*) FILTER (WHERE {_q(a)} IS NOT NULL AND {_q(b)} IS NOT NULL) AS n FROM L"
    for a in _CORR_COLS for b in _CORR_COLS
)


def target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.target_correlation(history(spark, data_dir))


TARGET_CORRELATION_SQL = WITH_HISTORY + ", c AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS feature, {i} AS pos, corr({_q(c)}, CAST(Class AS DOUBLE)) AS corr FROM L"
    for i, c in enumerate(NUMERIC_INPUTS)
) + """)
SELECT feature, corr, rank FROM (
  SELECT feature, corr, CAST(row_number() OVER (ORDER BY abs(corr) DESC, pos) AS INTEGER) AS rank
  FROM c WHERE corr IS NOT NULL AND NOT isnan(corr)) WHERE rank <= 20
"""


def merchant_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.merchant_risk_profile(history(spark, data_dir, columns=["merchant_id", "Amount", "Class"]))


MERCHANT_RISK_PROFILE_SQL = WITH_HISTORY + """
SELECT merchant_id, count(*) AS txns, count(Class) AS labelled, count(*) FILTER (WHERE Class = 1) AS frauds,
  CASE WHEN count(Class) > 0 THEN count(*) FILTER (WHERE Class = 1) / count(Class) END AS fraud_rate,
  coalesce(sum(Amount), 0) AS amount_total, count(*) / (SELECT count(*) FROM L) AS share
FROM L GROUP BY merchant_id
"""


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate percentiles with rank error bounded by n / 10000."""
    return prof.approx_quantiles(history(spark, data_dir, columns=NUMERIC_INPUTS))


def feature_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed ranges of the engineered time and amount columns, to check against their definitions."""
    from cardrisk.operators.features import amount_transforms, time_features

    df = amount_transforms(time_features(history(spark, data_dir, columns=["Time", "Amount"])))
    return prof.value_checks(
        df, ["hour_of_day", "day_of_week", "is_night", "is_weekend", "is_business_hr"],
        ["hour_sin", "hour_cos", "log_amount", "amount_sqrt"],
    )
