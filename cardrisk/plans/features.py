"""Feature-engineering jobs: each derives or fits one group of model inputs.

Fitted transforms learn from training rows (history minus held-out ids) and
are applied to every history row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk.functions.columns import CONTENT_COLUMNS, MEASURE_INPUTS, NUMERIC_INPUTS, TEXT_COLUMNS
from cardrisk.operators import features as fe
from cardrisk.operators import stages as st
from cardrisk.plans.common import history, training_rows
from cardrisk.session import fresh_dir, stored
from cardrisk.sources.check_sql import WITH_HISTORY
from cardrisk.sources.tables import read_table


def _q(c):
    return f'"{c}"'


def time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return fe.time_features(history(spark, data_dir, columns=["Time"])).select("txn_id", *fe.TIME_FEATURES)


_HOUR = "CAST(floor(((Time % 86400 + 86400) % 86400) / 3600) AS INTEGER)"
_DAY = "CAST(((floor(Time / 86400) % 7) + 7) % 7 AS INTEGER)"
TIME_FEATURES_SQL = WITH_HISTORY + f"""
SELECT txn_id, {_HOUR} AS hour_of_day, {_DAY} AS day_of_week,
  CAST({_HOUR} >= 22 OR {_HOUR} <= 6 AS INTEGER) AS is_night, CAST({_DAY} >= 5 AS INTEGER) AS is_weekend,
  CAST({_HOUR} BETWEEN 9 AND 17 AS INTEGER) AS is_business_hr,
  sin(2 * pi() * {_HOUR} / 24) AS hour_sin, cos(2 * pi() * {_HOUR} / 24) AS hour_cos
FROM L
"""


def amount_transforms(spark: SparkSession, data_dir: str) -> DataFrame:
    return fe.amount_transforms(history(spark, data_dir, columns=["Amount"])).select("txn_id", "log_amount", "amount_sqrt")


AMOUNT_TRANSFORMS_SQL = WITH_HISTORY + """
SELECT txn_id, CASE WHEN Amount > -1 THEN ln(1 + Amount) END AS log_amount, sqrt(greatest(Amount, 0)) AS amount_sqrt FROM L
"""


def amount_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    state = fe.fit_amount_scale(training_rows(spark, data_dir, ["Amount"]))
    return history(spark, data_dir, columns=["Amount"]).select("txn_id", fe.amount_zscore_expr(state).alias("amount_zscore"))


AMOUNT_ZSCORE_SQL = WITH_HISTORY + """
SELECT txn_id, (Amount - (SELECT avg(Amount) FROM T)) / ((SELECT stddev_samp(Amount) FROM T) + 1e-9) AS amount_zscore FROM L
"""


def amount_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    state = fe.fit_amount_bins(training_rows(spark, data_dir, ["Amount"]))
    return history(spark, data_dir, columns=["Amount"]).select("txn_id", fe.amount_bin_expr(state).alias("amount_bin"))


AMOUNT_BIN_SQL = WITH_HISTORY + """
, p AS (SELECT quantile_cont(Amount, 0.99) AS p99 FROM T),
e AS (SELECT DISTINCT unnest(quantile_cont(least(Amount, p99), [0.2, 0.4, 0.6, 0.8])) AS edge FROM T, p)
SELECT txn_id, CASE WHEN Amount IS NOT NULL THEN CAST((SELECT count(*) FROM e WHERE edge < L.Amount) AS INTEGER) END AS amount_bin FROM L
"""


def high_value_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    state = fe.fit_high_value(training_rows(spark, data_dir, ["Amount"]))
    return history(spark, data_dir, columns=["Amount"]).select("txn_id", fe.high_value_expr(state).alias("is_high_value"))


HIGH_VALUE_FLAG_SQL = WITH_HISTORY + """
SELECT txn_id, CAST(coalesce(Amount > (SELECT quantile_cont(Amount, 0.95) FROM T), false) AS INTEGER) AS is_high_value FROM L
"""


def interaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    out = fe.interaction_features(history(spark, data_dir))
    return out.select("txn_id", "V1_x_V2", "V3_x_V4", "V14_x_V17", "log_amount_x_V14")


INTERACTION_FEATURES_SQL = WITH_HISTORY + """
SELECT txn_id, V1 * V2 AS V1_x_V2, V3 * V4 AS V3_x_V4, V14 * V17 AS V14_x_V17,
  CASE WHEN Amount > -1 THEN ln(1 + Amount) END * V14 AS log_amount_x_V14 FROM L
"""


def encode_binary(spark: SparkSession, data_dir: str, col: str = "card_present") -> DataFrame:
    """0/1 code of a two-valued text column by sorted training levels; unseen values are flagged."""
    levels = fe.fit_levels(training_rows(spark, data_dir, [col]), col)
    if len(levels) != 2:
        raise ValueError(f"{col} has {len(levels)} training levels; binary encoding needs exactly 2")
    return history(spark, data_dir, columns=[col]).select(
        "txn_id", fe.binary_code_expr(levels, col).alias(f"{col}_code"), fe.unseen_expr(levels, col).alias("unseen"))


ENCODE_BINARY_SQL = WITH_HISTORY + """
, lv AS (SELECT min(card_present) AS a, max(card_present) AS b FROM T)
SELECT txn_id, CASE WHEN card_present = a THEN 0 WHEN card_present = b THEN 1 END AS card_present_code,
  coalesce(card_present IS NOT NULL AND card_present <> a AND card_present <> b, false) AS unseen FROM L, lv
"""


def encode_one_hot(spark: SparkSession, data_dir: str, col: str = "entry_mode") -> DataFrame:
    """Long-form one-hot indicators for every training level but the first (code-point order)."""
    levels = fe.fit_levels(training_rows(spark, data_dir, [col]), col)
    kept = levels[1:]
    if not kept:
        return history(spark, data_dir).select("txn_id", F.lit(None).cast("string").alias("level"),
                                                F.lit(None).cast("int").alias("indicator")).limit(0)
    c = F.col(col)
    entries = [F.struct(F.lit(lv).alias("level"), F.coalesce((c == F.lit(lv)).cast("int"), F.lit(0)).alias("indicator"))
               for lv in kept]
    return history(spark, data_dir, columns=[col]).select("txn_id", F.explode(F.array(*entries)).alias("e")).select(
        "txn_id", "e.level", F.col("e.indicator").cast("int").alias("indicator"))


ENCODE_ONE_HOT_SQL = WITH_HISTORY + """
, lv AS (SELECT DISTINCT entry_mode AS level FROM T WHERE entry_mode IS NOT NULL),
kept AS (SELECT level FROM lv WHERE level > (SELECT min(level) FROM lv))
SELECT txn_id, level, CAST(coalesce(entry_mode = level, false) AS INTEGER) AS indicator FROM L, kept
"""


def encode_frequency(spark: SparkSession, data_dir: str, col: str = "merchant_id") -> DataFrame:
    """Share of training rows holding each value; NULL or unseen values score 0."""
    freqs = fe.fit_frequencies(training_rows(spark, data_dir, [col]), col)
    out = fe.apply_frequency(history(spark, data_dir, columns=[col]), freqs, col, "merchant_freq")
    return out.select("txn_id", "merchant_freq")


ENCODE_FREQUENCY_SQL = WITH_HISTORY + """
, f AS (SELECT merchant_id, count(*) / (SELECT count(merchant_id) FROM T) AS share FROM T WHERE merchant_id IS NOT NULL GROUP BY merchant_id)
SELECT L.txn_id, coalesce(f.share, 0.0) AS merchant_freq FROM L LEFT JOIN f ON L.merchant_id = f.merchant_id
"""


def encode_categoricals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which encoding each text column gets, frozen from its training cardinality."""
    train = training_rows(spark, data_dir, TEXT_COLUMNS)
    row = train.agg(*[F.count_distinct(c).alias(c) for c in TEXT_COLUMNS]).first()
    rows = []
    for c in TEXT_COLUMNS:
        d = int(row[c])
        kind = fe.encoding_kind(d)
        width = {"binary": 1, "frequency": 1, "one_hot": d - 1, "constant": 0}[kind]
        rows.append((c, kind, d, width))
    return spark.createDataFrame(rows, "column string, kind string, n_levels int, out_columns int")


ENCODE_CATEGORICALS_SQL = WITH_HISTORY + ", d AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", CAST(count(DISTINCT {c}) AS INTEGER) AS n_levels FROM T" for c in TEXT_COLUMNS
) + """)
SELECT "column", CASE WHEN n_levels <= 1 THEN 'constant' WHEN n_levels = 2 THEN 'binary'
  WHEN n_levels <= 15 THEN 'one_hot' ELSE 'frequency' END AS kind, n_levels,
  CAST(CASE WHEN n_levels <= 1 THEN 0 WHEN n_levels = 2 THEN 1 WHEN n_levels <= 15 THEN n_levels - 1 ELSE 1 END AS INTEGER) AS out_columns
FROM d
"""


def _amount_frame(df: DataFrame, state: dict) -> DataFrame:
    return df.select("txn_id", "Amount", fe.log_amount("Amount").alias("log_amount"),
                     fe.amount_zscore_expr(state).alias("amount_zscore"))


def scale_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise Amount, log amount and amount z-score by training mean and population sd."""
    train = training_rows(spark, data_dir, ["Amount"])
    state = fe.fit_amount_scale(train)
    cols = ["Amount", "log_amount", "amount_zscore"]
    params = fe.fit_standard(_amount_frame(train, state), cols)
    return _amount_frame(history(spark, data_dir, columns=["Amount"]), state).select(
        "txn_id", *[fe.scale_expr(c, *params[c]).alias(f"{c}_scaled") for c in cols])


SCALE_STANDARD_SQL = WITH_HISTORY + """
, z AS (SELECT avg(Amount) AS m, stddev_samp(Amount) AS s FROM T),
f AS (SELECT txn_id, Amount, CASE WHEN Amount > -1 THEN ln(1 + Amount) END AS log_amount, (Amount - m) / (s + 1e-9) AS amount_zscore FROM L, z),
ft AS (SELECT f.* FROM f JOIN T USING (txn_id)),
p AS (SELECT avg(Amount) AS ma, coalesce(nullif(stddev_pop(Amount), 0), 1) AS sa, avg(log_amount) AS ml,
        coalesce(nullif(stddev_pop(log_amount), 0), 1) AS sl, avg(amount_zscore) AS mz, coalesce(nullif(stddev_pop(amount_zscore), 0), 1) AS sz FROM ft)
SELECT txn_id, (Amount - ma) / sa AS Amount_scaled, (log_amount - ml) / sl AS log_amount_scaled,
  (amount_zscore - mz) / sz AS amount_zscore_scaled FROM f, p
"""


def scale_minmax(spark: SparkSession, data_dir: str) -> DataFrame:
    params = fe.fit_minmax(training_rows(spark, data_dir, MEASURE_INPUTS), MEASURE_INPUTS)
    return history(spark, data_dir, columns=MEASURE_INPUTS).select("txn_id", *[fe.minmax_expr(c, *params[c]).alias(c) for c in MEASURE_INPUTS])


SCALE_MINMAX_SQL = WITH_HISTORY + f"""
, p AS (SELECT {', '.join(f'min({_q(c)}) AS lo_{c}, max({_q(c)}) AS hi_{c}' for c in MEASURE_INPUTS)} FROM T)
SELECT txn_id, {', '.join(f'CASE WHEN hi_{c} = lo_{c} THEN (CASE WHEN {_q(c)} IS NOT NULL THEN 0.0 END) ELSE ({_q(c)} - lo_{c}) / (hi_{c} - lo_{c}) END AS {_q(c)}' for c in MEASURE_INPUTS)}
FROM L, p
"""


def scale_robust(spark: SparkSession, data_dir: str) -> DataFrame:
    params = fe.fit_robust(training_rows(spark, data_dir, MEASURE_INPUTS), MEASURE_INPUTS)
    return history(spark, data_dir, columns=MEASURE_INPUTS).select("txn_id", *[fe.scale_expr(c, *params[c]).alias(c) for c in MEASURE_INPUTS])


SCALE_ROBUST_SQL = WITH_HISTORY + f"""
, p AS (SELECT {', '.join(f'quantile_cont({_q(c)}, 0.5) AS m_{c}, quantile_cont({_q(c)}, 0.75) - quantile_cont({_q(c)}, 0.25) AS r_{c}' for c in MEASURE_INPUTS)} FROM T)
SELECT txn_id, {', '.join(f'({_q(c)} - m_{c}) / (CASE WHEN r_{c} = 0 THEN 1 ELSE r_{c} END) AS {_q(c)}' for c in MEASURE_INPUTS)}
FROM L, p
"""


def yeo_johnson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which inputs are strongly skewed on training rows, their fitted lambda and skew after the transform."""
    from cardrisk.operators.profile import skewness_of
    from cardrisk.functions.quantiles import unpivot

    train = training_rows(spark, data_dir).cache()
    before = {r["feature"]: r["skew"] for r in skewness_of(unpivot(train, NUMERIC_INPUTS).filter(F.col("value").isNotNull()), ["feature"]).collect()}
    chosen = [c for c in NUMERIC_INPUTS if before.get(c) is not None and abs(before[c]) > 1]
    lambdas = fe.fit_yeo_johnson(train, chosen)
    transformed = train.select(*[fe.yeo_johnson_expr(F.col(c), lambdas[c]).alias(c) for c in chosen])
    after = {}
    if chosen:
        after = {r["feature"]: r["skew"] for r in skewness_of(unpivot(transformed, chosen).filter(F.col("value").isNotNull()), ["feature"]).collect()}
    train.unpersist()
    rows = [(c, float(before[c]), float(lambdas[c]), after.get(c)) for c in chosen]
    return spark.createDataFrame(rows, "feature string, skew_before double, lambda double, skew_after double")


def align_features(spark: SparkSession, data_dir: str, version: str | None = None) -> DataFrame:
    """Long-form model input for a version's feature list: missing inputs as 0.0, extras dropped, fitted order kept."""
    from cardrisk.operators.registry import feature_list, serving_version

    versions = read_table(spark, data_dir, "model_versions")
    chosen = version or serving_version(versions)["model_version"]
    names = feature_list(versions, chosen)
    df = history(spark, data_dir)
    if not names:
        return df.select("txn_id", F.lit(1).alias("position"), F.lit("").alias("feature"), F.lit(0.0).alias("value")).limit(0)
    entries = [
        F.struct(F.lit(i + 1).alias("position"), F.lit(n).alias("feature"),
                 (F.col(n).try_cast("double") if n in df.columns else F.lit(0.0)).alias("value"))
        for i, n in enumerate(names)
    ]
    return df.select("txn_id", F.explode(F.array(*entries)).alias("e")).select(
        "txn_id", F.col("e.position").cast("int").alias("position"), "e.feature", "e.value")


ALIGN_FEATURES_SQL = WITH_HISTORY + """
, v AS (SELECT feature_names FROM model_versions WHERE stage = 'production' ORDER BY trained_at DESC, model_version DESC LIMIT 1),
f AS (SELECT unnest(feature_names) AS feature, generate_subscripts(feature_names, 1) AS position FROM v)
SELECT L.txn_id, CAST(f.position AS INTEGER) AS position, f.feature,
  CASE f.feature WHEN 'txn_id' THEN CAST(L."txn_id" AS DOUBLE) WHEN 'Time' THEN CAST(L."Time" AS DOUBLE) WHEN 'V1' THEN CAST(L."V1" AS DOUBLE) WHEN 'V2' THEN CAST(L."V2" AS DOUBLE) WHEN 'V3' THEN CAST(L."V3" AS DOUBLE) WHEN 'V4' THEN CAST(L."V4" AS DOUBLE) WHEN 'V5' THEN CAST(L."V5" AS DOUBLE) WHEN 'V6' THEN CAST(L."V6" AS DOUBLE) WHEN 'V7' THEN CAST(L."V7" AS DOUBLE) WHEN 'V8' THEN CAST(L."V8" AS DOUBLE) WHEN 'V9' THEN CAST(L."V9" AS DOUBLE) WHEN 'V10' THEN CAST(L."V10" AS DOUBLE) WHEN 'V11' THEN CAST(L."V11" AS DOUBLE) WHEN 'V12' THEN CAST(L."V12" AS DOUBLE) WHEN 'V13' THEN CAST(L."V13" AS DOUBLE) WHEN 'V14' THEN CAST(L."V14" AS DOUBLE) WHEN 'V15' THEN CAST(L."V15" AS DOUBLE) WHEN 'V16' THEN CAST(L."V16" AS DOUBLE) WHEN 'V17' THEN CAST(L."V17" AS DOUBLE) WHEN 'V18' THEN CAST(L."V18" AS DOUBLE) WHEN 'V19' THEN CAST(L."V19" AS DOUBLE) WHEN 'V20' THEN CAST(L."V20" AS DOUBLE) WHEN 'V21' THEN CAST(L."V21" AS DOUBLE) WHEN 'V22' THEN CAST(L."V22" AS DOUBLE) WHEN 'V23' THEN CAST(L."V23" AS DOUBLE) WHEN 'V24' THEN CAST(L."V24" AS DOUBLE) WHEN 'V25' THEN CAST(L."V25" AS DOUBLE) WHEN 'V26' THEN CAST(L."V26" AS DOUBLE) WHEN 'V27' THEN CAST(L."V27" AS DOUBLE) WHEN 'V28' THEN CAST(L."V28" AS DOUBLE) WHEN 'Amount' THEN CAST(L."Amount" AS DOUBLE) WHEN 'Class' THEN CAST(L."Class" AS DOUBLE) WHEN 'ingest_ts' THEN NULL WHEN 'merchant_id' THEN TRY_CAST(L.merchant_id AS DOUBLE)
    WHEN 'entry_mode' THEN TRY_CAST(L.entry_mode AS DOUBLE) WHEN 'card_present' THEN TRY_CAST(L.card_present AS DOUBLE) ELSE 0.0 END AS value
FROM L, f
"""


def merchant_velocity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity at the merchant before each transaction: counts over 1 and 24 hours, mean amount over 24."""
    return fe.merchant_velocity(history(spark, data_dir, columns=["merchant_id", "Time", "Amount"]))


MERCHANT_VELOCITY_FEATURES_SQL = WITH_HISTORY + """
, v AS (SELECT txn_id, merchant_id IS NOT NULL AND Time IS NOT NULL AS known,
    count(*) OVER (w RANGE BETWEEN 3600 PRECEDING AND CURRENT ROW EXCLUDE GROUP) AS txns_1h,
    count(*) OVER (w RANGE BETWEEN 86400 PRECEDING AND CURRENT ROW EXCLUDE GROUP) AS txns_24h,
    avg(Amount) OVER (w RANGE BETWEEN 86400 PRECEDING AND CURRENT ROW EXCLUDE GROUP) AS avg_amount_24h
  FROM L WINDOW w AS (PARTITION BY merchant_id ORDER BY Time))
SELECT txn_id, CASE WHEN known THEN txns_1h END AS txns_1h, CASE WHEN known THEN txns_24h END AS txns_24h,
  CASE WHEN known THEN avg_amount_24h END AS avg_amount_24h FROM v
"""


def applied_chain(spark: SparkSession, data_dir: str, chain: Pipeline, columns: Sequence[str] = CONTENT_COLUMNS) -> DataFrame:
    """Fit ``chain`` on training rows, save it, and apply the saved chain to every transaction: one row for each feature."""
    path = fresh_dir(spark, "feature-chain")
    chain.fit(stored(training_rows(spark, data_dir, columns), "training-rows")).save(path)
    return st.feature_table(PipelineModel.load(path), history(spark, data_dir, columns=columns))


def configured_feature_table(spark: SparkSession, data_dir: str, interactions: bool = True, scaling: str = "robust",
                             more: Sequence[Estimator | Transformer] = ()) -> DataFrame:
    """The feature chain with interactions, encoded text columns and a choice of scaling, in long form.

    ``more`` takes further ``pyspark.ml`` stages; their output columns become features too.
    """
    return applied_chain(spark, data_dir, st.feature_chain(interactions, scaling, more))


def selected_feature_table(spark: SparkSession, data_dir: str, method: str = "rfe", keep: int = 20) -> DataFrame:
    """Every transaction reduced to the inputs that a selection on training rows keeps, in long form."""
    selector = st.FeatureSelector(inputCols=NUMERIC_INPUTS, method=method, keep=keep)
    return applied_chain(spark, data_dir, Pipeline(stages=[selector]), [*NUMERIC_INPUTS, "Class"])
