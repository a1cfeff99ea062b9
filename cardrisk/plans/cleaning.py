"""Ingest, validation and cleaning jobs.

Jobs that publish tables write them under the session's shared folder
(``spark.checkpoint.dir``) and return the table read back, so the result
no longer depends on the lineage that built it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk.functions.columns import CONTENT_COLUMNS, MEASURE_INPUTS, NUMERIC_INPUTS, TXN_COLUMNS
from cardrisk.operators import clean, validate
from cardrisk.plans.common import history, training_rows
from cardrisk.session import fresh_dir
from cardrisk.sources.history import conflicting, kept_latest, latest_per_id, normalise
from cardrisk.sources.check_sql import WITH_HISTORY
from cardrisk.sources.tables import read_csv, read_table


def _q(c):
    return f'"{c}"'


def ingest(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Publish the de-duplicated history snapshot with validity flags.

    Writes ``snapshot`` (one row per txn_id with n_rows and valid),
    ``quarantine`` (ambiguous ids and invalid rows, each with a reason) and
    ``rule_counts`` (failures per validation rule) under ``out_dir``.
    """
    raw = read_table(spark, data_dir, "card_txns")
    # One aggregate per txn_id serves both the snapshot and the conflicting ids.
    per_id = latest_per_id(raw).persist()
    snap = kept_latest(per_id, with_counts=True).withColumn("valid", validate.is_valid())
    snap.write.parquet(f"{out_dir}/snapshot")
    snapshot = spark.read.parquet(f"{out_dir}/snapshot")
    conflicts = conflicting(per_id).select("txn_id", "ingest_ts", "reason")
    invalid = validate.validate_rows(snapshot).filter(~F.col("valid")).select(
        "txn_id", "ingest_ts", F.concat_ws(",", "errors").alias("reason"))
    conflicts.unionByName(invalid).write.parquet(f"{out_dir}/quarantine")
    validate.validation_report(raw).write.parquet(f"{out_dir}/rule_counts")
    per_id.unpersist()
    return snapshot


def ingest_card_txns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw feed with its declared schema and publish a validated, de-duplicated snapshot."""
    return ingest(spark, data_dir, fresh_dir(spark, "ingest"))


_VALID_SQL = " AND ".join(f"{_q(c)} IS NOT NULL" for c in validate.REQUIRED) + " AND Time >= 0 AND Amount >= 0"
INGEST_CARD_TXNS_SQL = WITH_HISTORY + f"""
SELECT L_counted.*, CAST(n_rows AS INTEGER) AS n_rows_i, ({_VALID_SQL}) AS valid FROM L_counted
""".replace("SELECT L_counted.*, CAST(n_rows AS INTEGER) AS n_rows_i,",
            "SELECT * EXCLUDE (n_rows), CAST(n_rows AS INTEGER) AS n_rows,")


def ingest_csv(spark: SparkSession, path: str, quarantine_dir: str | None = None) -> DataFrame:
    """The transaction feed from a CSV export with a header; damaged lines go to quarantine with their text."""
    rows, damaged = read_csv(spark, path, "card_txns", required=NUMERIC_INPUTS)
    damaged.write.parquet(quarantine_dir or fresh_dir(spark, "damaged-lines"))
    return normalise(rows)


def validate_rows(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Check every delivered row against the input rules; rejected rows go to quarantine."""
    out = validate.validate_rows(read_table(spark, data_dir, "card_txns"))
    target = quarantine_dir or fresh_dir(spark, "rejected")
    out.filter(~F.col("valid")).write.parquet(target)
    return out


_ERR_PARTS = [f"CASE WHEN {_q(c)} IS NULL THEN 'missing_{c}' END" for c in validate.REQUIRED] + [
    "CASE WHEN Amount < 0 THEN 'negative_amount' END", "CASE WHEN Time < 0 THEN 'negative_time' END"]
VALIDATE_ROWS_SQL = WITH_HISTORY + f"""
SELECT txn_id, ingest_ts, errors, len(errors) = 0 AS valid FROM (
  SELECT txn_id, ingest_ts, list_filter([{', '.join(_ERR_PARTS)}], lambda x: x IS NOT NULL) AS errors FROM raw)
"""


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate.validation_report(read_table(spark, data_dir, "card_txns"))


VALIDATION_REPORT_SQL = WITH_HISTORY + ", c AS (" + " UNION ALL ".join(
    [f"SELECT 'rows' AS \"check\", count(*) AS failures FROM raw"]
    + [f"SELECT 'missing_{c}', count(*) FILTER (WHERE {_q(c)} IS NULL) FROM raw" for c in TXN_COLUMNS]
    + ["SELECT 'negative_amount', count(*) FILTER (WHERE Amount < 0) FROM raw",
       "SELECT 'negative_time', count(*) FILTER (WHERE Time < 0) FROM raw",
       f"SELECT 'duplicate_rows', coalesce(sum(c - 1), 0) FROM (SELECT count(*) AS c FROM raw GROUP BY {', '.join(_q(c) for c in TXN_COLUMNS)})",
       "SELECT 'repeated_txn_id', coalesce(sum(c - 1), 0) FROM (SELECT count(*) AS c FROM raw GROUP BY txn_id)",
       "SELECT 'label_out_of_domain', count(*) FILTER (WHERE Class IS NOT NULL AND Class NOT IN (0, 1)) FROM raw",
       "SELECT 'label_missing', count(*) FILTER (WHERE Class IS NULL) FROM raw"]
) + ") SELECT \"check\", failures, failures / (SELECT count(*) FROM raw) AS share FROM c"


def deduplicate_content(spark: SparkSession, data_dir: str, strategy: str = "drop") -> DataFrame:
    """Drop transactions that repeat another's content under a different id."""
    return clean.deduplicate_content(history(spark, data_dir), strategy)


DEDUPLICATE_CONTENT_SQL = WITH_HISTORY + f"""
SELECT min(txn_id) AS txn_id, arg_min(ingest_ts, txn_id) AS ingest_ts, {', '.join(_q(c) for c in CONTENT_COLUMNS)},
  CAST(count(*) AS INTEGER) AS copies
FROM L GROUP BY {', '.join(_q(c) for c in CONTENT_COLUMNS)}
"""


def drop_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.drop_missing(history(spark, data_dir))


DROP_MISSING_SQL = WITH_HISTORY + f"""
SELECT * FROM L WHERE {' AND '.join(f'{_q(c)} IS NOT NULL' for c in NUMERIC_INPUTS + ['Class'])}
"""


def impute_simple(spark: SparkSession, data_dir: str, strategy: str = "mean") -> DataFrame:
    """Fill missing inputs with the training mean, median or mode."""
    fills = clean.fit_impute(training_rows(spark, data_dir), NUMERIC_INPUTS, strategy)
    return clean.apply_impute(history(spark, data_dir), fills)


def _impute_sql(agg: str) -> str:
    stats = ", ".join(f"{agg.format(c=_q(c))} AS {_q(c)}" for c in NUMERIC_INPUTS)
    cols = ", ".join(f"coalesce(L.{_q(c)}, s.{_q(c)}) AS {_q(c)}" for c in NUMERIC_INPUTS)
    filled = " + ".join(f"CASE WHEN L.{_q(c)} IS NULL AND s.{_q(c)} IS NOT NULL THEN 1 ELSE 0 END" for c in NUMERIC_INPUTS)
    return WITH_HISTORY + f", s AS (SELECT {stats} FROM T) SELECT L.txn_id, {cols}, CAST({filled} AS INTEGER) AS filled FROM L, s"


IMPUTE_SIMPLE_SQL = _impute_sql("avg({c})")


def outlier_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-column z-score and IQR fences fitted on training rows, with training outlier counts."""
    return clean.fit_fences(training_rows(spark, data_dir))


def _long(cols, src):
    return f"(UNPIVOT (SELECT {', '.join(_q(c) for c in cols)} FROM {src}) ON {', '.join(_q(c) for c in cols)} INTO NAME feature VALUE value)"


_FENCES_SQL = f"""
, tv AS (SELECT * FROM {_long(MEASURE_INPUTS, 'T')} WHERE value IS NOT NULL),
f AS (SELECT feature, avg(value) AS mean, stddev_samp(value) AS sd,
        avg(value) - 3 * stddev_samp(value) AS z_low, avg(value) + 3 * stddev_samp(value) AS z_high,
        quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3 FROM tv GROUP BY feature),
fences AS (SELECT f.*, q1 - 1.5 * (q3 - q1) AS iqr_low, q3 + 1.5 * (q3 - q1) AS iqr_high FROM f)
"""

OUTLIER_BOUNDS_SQL = WITH_HISTORY + _FENCES_SQL + """
SELECT feature, mean, sd, z_low, z_high, q1, q3, iqr_low, iqr_high,
  (SELECT count(*) FROM tv WHERE tv.feature = fences.feature AND (value < z_low OR value > z_high)) AS n_outside_z,
  (SELECT count(*) FROM tv WHERE tv.feature = fences.feature AND (value < iqr_low OR value > iqr_high)) AS n_outside_iqr
FROM fences
"""


def outlier_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """0/1 flags for the five columns with the most training outliers, in long form."""
    fences = clean.fit_fences(training_rows(spark, data_dir))
    _, flags = clean.outlier_flags(history(spark, data_dir), fences)
    return flags


_POS = "(SELECT unnest(" + repr(MEASURE_INPUTS) + ") AS feature, generate_subscripts(" + repr(MEASURE_INPUTS) + ", 1) AS pos)"
OUTLIER_FLAG_SQL = WITH_HISTORY + _FENCES_SQL + f"""
, nz AS (SELECT fences.feature, (SELECT count(*) FROM tv WHERE tv.feature = fences.feature AND (value < z_low OR value > z_high)) AS n,
           z_low, z_high FROM fences),
chosen AS (SELECT * FROM (SELECT nz.*, CAST(row_number() OVER (ORDER BY n DESC, pos) AS INTEGER) AS rank
                          FROM nz JOIN {_POS} p USING (feature)) WHERE rank <= 5),
lv AS ({' UNION ALL '.join(f"SELECT txn_id, '{c}' AS feature, {_q(c)} AS value FROM L" for c in MEASURE_INPUTS)})
SELECT lv.txn_id, chosen.feature, chosen.rank,
  CAST(coalesce(lv.value < chosen.z_low OR lv.value > chosen.z_high, false) AS INTEGER) AS flag
FROM lv JOIN chosen USING (feature)
"""


def outlier_clip(spark: SparkSession, data_dir: str, method: str = "zscore") -> DataFrame:
    """Clamp inputs into fences fitted on training rows."""
    fences = clean.fit_fences(training_rows(spark, data_dir))
    return clean.clip(history(spark, data_dir), clean.fence_dict(fences, method))


def _fence_cols(low, high):
    return ", ".join(
        f"(SELECT {low} FROM fences WHERE feature = '{c}') AS lo_{c}, (SELECT {high} FROM fences WHERE feature = '{c}') AS hi_{c}"
        for c in MEASURE_INPUTS)


OUTLIER_CLIP_SQL = WITH_HISTORY + _FENCES_SQL + f"""
, b AS (SELECT {_fence_cols('z_low', 'z_high')})
SELECT txn_id, {', '.join(f'CASE WHEN {_q(c)} < lo_{c} THEN lo_{c} WHEN {_q(c)} > hi_{c} THEN hi_{c} ELSE {_q(c)} END AS {_q(c)}' for c in MEASURE_INPUTS)},
  CAST({' + '.join(f'CASE WHEN {_q(c)} < lo_{c} OR {_q(c)} > hi_{c} THEN 1 ELSE 0 END' for c in MEASURE_INPUTS)} AS INTEGER) AS clipped
FROM L, b
"""


def outlier_remove(spark: SparkSession, data_dir: str, method: str = "zscore") -> DataFrame:
    """Training rows with no value outside its fence; held-out rows are never removed."""
    train = training_rows(spark, data_dir)
    fences = clean.fit_fences(train)
    kept = clean.remove_outliers(train, clean.fence_dict(fences, method))
    return kept.select("txn_id", *MEASURE_INPUTS, "Class")


OUTLIER_REMOVE_SQL = WITH_HISTORY + _FENCES_SQL + f"""
, b AS (SELECT {_fence_cols('z_low', 'z_high')})
SELECT txn_id, {', '.join(_q(c) for c in MEASURE_INPUTS)}, Class FROM T, b
WHERE NOT ({' OR '.join(f'coalesce({_q(c)} < lo_{c} OR {_q(c)} > hi_{c}, false)' for c in MEASURE_INPUTS)})
"""


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts through de-duplication, missing-value removal and outlier flagging on training rows."""
    train = training_rows(spark, data_dir)
    deduped = clean.deduplicate_content(train)
    complete = clean.drop_missing(deduped, NUMERIC_INPUTS + ["Class"])
    stats = complete.agg(*[F.avg(c).alias(f"m_{c}") for c in MEASURE_INPUTS],
                         *[F.stddev_samp(c).alias(f"s_{c}") for c in MEASURE_INPUTS]).first()
    bounds = {}
    for c in MEASURE_INPUTS:
        m, s = stats[f"m_{c}"], stats[f"s_{c}"]
        bounds[c] = (m - 3 * s, m + 3 * s) if m is not None and s is not None else (None, None)
    flags = [clean._outside(c, *bounds[c]).cast("int") for c in MEASURE_INPUTS]
    per_row = complete.select(sum(flags, F.lit(0)).alias("k"))
    counts = (
        train.agg(F.count(F.lit(1)).alias("rows_in"))
        .join(deduped.agg(F.count(F.lit(1)).alias("after_dedup")), how="left")
        .join(per_row.agg(F.count(F.lit(1)).alias("rows_out"), F.coalesce(F.sum("k"), F.lit(0)).alias("outlier_values"),
                          F.count_if(F.col("k") > 0).alias("outlier_rows")), how="left")
    )
    measures = counts.select(
        F.col("rows_in"), (F.col("rows_in") - F.col("after_dedup")).alias("duplicates_removed"),
        (F.col("after_dedup") - F.col("rows_out")).alias("missing_rows_removed"), "rows_out", "outlier_values", "outlier_rows",
    )
    names = ["rows_in", "duplicates_removed", "missing_rows_removed", "rows_out", "outlier_values", "outlier_rows"]
    return measures.select(*[F.col(n).cast("long").alias(n) for n in names]).unpivot([], names, "measure", "value")


CLEANING_REPORT_SQL = WITH_HISTORY + f"""
, d AS (SELECT DISTINCT {', '.join(_q(c) for c in CONTENT_COLUMNS)} FROM T),
c AS (SELECT * FROM d WHERE {' AND '.join(f'{_q(c)} IS NOT NULL' for c in NUMERIC_INPUTS + ['Class'])}),
st AS (SELECT {', '.join(f'avg({_q(c)}) AS m_{c}, stddev_samp({_q(c)}) AS s_{c}' for c in MEASURE_INPUTS)} FROM c),
k AS (SELECT {' + '.join(f'CASE WHEN abs({_q(c)} - m_{c}) > 3 * s_{c} THEN 1 ELSE 0 END' for c in MEASURE_INPUTS)} AS k FROM c, st)
SELECT * FROM (VALUES
  ('rows_in', (SELECT count(*) FROM T)),
  ('duplicates_removed', (SELECT count(*) FROM T) - (SELECT count(*) FROM d)),
  ('missing_rows_removed', (SELECT count(*) FROM d) - (SELECT count(*) FROM c)),
  ('rows_out', (SELECT count(*) FROM c)),
  ('outlier_values', (SELECT coalesce(sum(k), 0) FROM k)),
  ('outlier_rows', (SELECT count(*) FILTER (WHERE k > 0) FROM k))) v(measure, value)
"""
