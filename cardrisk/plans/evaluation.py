"""Model evaluation and drift jobs over the scores deployed models gave to history rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk.functions.columns import NUMERIC_INPUTS, TEXT_COLUMNS
from cardrisk.functions.exprs import safe_ratio, utc_date
from cardrisk.operators import drift
from cardrisk.operators import metrics as m
from cardrisk.operators.registry import thresholds
from cardrisk.plans.common import history, scores
from cardrisk.session import fresh_dir, stored
from cardrisk.sources.history import HELD_OUT, fit_rows, latest_scores, split_labels
from cardrisk.sources.check_sql import WITH_HISTORY
from cardrisk.sources.tables import read_table

MV = ["model_version"]


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and F0.5 at 200 thresholds on each version's validation scores."""
    val = scores(spark, data_dir).filter(F.col("split") == "val")
    return m.threshold_sweep(val, MV)


_GRID = "(0.01::DOUBLE + (i * 0.98::DOUBLE) / 199.0::DOUBLE)"
_SWEEP_COUNTS_SQL = f"""
, g AS (SELECT CAST(i AS INTEGER) AS i, {_GRID} AS threshold FROM range(200) r(i)),
sc AS (SELECT model_version, g.i, g.threshold,
         count(*) FILTER (WHERE probability >= threshold AND label = 1) AS tp,
         count(*) FILTER (WHERE probability >= threshold AND label <> 1) AS fp,
         count(*) FILTER (WHERE probability < threshold AND label = 1) AS fn,
         count(*) FILTER (WHERE probability < threshold AND label <> 1) AS tn
       FROM (SELECT * FROM scored WHERE split = 'val') v, g GROUP BY model_version, g.i, g.threshold),
sw AS (SELECT *, coalesce(tp / nullif(tp + fp, 0), 0) AS p, coalesce(tp / nullif(tp + fn, 0), 0) AS r,
         coalesce(1.25 * tp / nullif(1.25 * tp + 0.25 * fn + fp, 0), 0) AS f FROM sc)
"""
THRESHOLD_SWEEP_SQL = WITH_HISTORY + _SWEEP_COUNTS_SQL + """
SELECT model_version, i, threshold, round(p, 4) AS precision, round(r, 4) AS recall, round(f, 4) AS fbeta FROM sw
"""


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    val = scores(spark, data_dir).filter(F.col("split") == "val")
    return m.best_threshold(val, MV)


_BEST_SQL = """
, best AS (SELECT * FROM (SELECT sw.*, row_number() OVER (PARTITION BY model_version ORDER BY f DESC, i) AS rn FROM sw) WHERE rn = 1)
"""
BEST_THRESHOLD_SQL = WITH_HISTORY + _SWEEP_COUNTS_SQL + _BEST_SQL + """
SELECT model_version, threshold, round(f, 4) AS fbeta, round(p, 4) AS precision, round(r, 4) AS recall FROM best
"""


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    held = scores(spark, data_dir).filter(F.col("split").isin("val", "test"))
    return m.ranking_metrics(held, MV + ["split"]).select("model_version", "split", "average_precision")


_RANK_SQL = """
, ds AS (SELECT model_version, split, probability AS s, count(*) FILTER (WHERE label = 1) AS pos,
           count(*) FILTER (WHERE label <> 1) AS neg FROM scored WHERE split IN ('val', 'test') GROUP BY ALL),
cu AS (SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp,
         coalesce(sum(neg) OVER (PARTITION BY model_version, split ORDER BY s ASC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below
       FROM ds WINDOW w AS (PARTITION BY model_version, split ORDER BY s DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
rk AS (SELECT model_version, split, sum(pos) AS P, sum(neg) AS N,
         CASE WHEN sum(pos) > 0 THEN sum(pos * tp / (tp + fp)) / sum(pos) END AS average_precision,
         CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (neg_below + 0.5 * neg)) / (sum(pos) * sum(neg)) END AS roc_auc
       FROM cu GROUP BY model_version, split)
"""
AVERAGE_PRECISION_SQL = WITH_HISTORY + _RANK_SQL + "SELECT model_version, split, average_precision FROM rk"


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    held = scores(spark, data_dir).filter(F.col("split").isin("val", "test"))
    return m.ranking_metrics(held, MV + ["split"]).select("model_version", "split", "roc_auc")


ROC_AUC_SQL = WITH_HISTORY + _RANK_SQL + "SELECT model_version, split, roc_auc FROM rk"


def _test_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    s = scores(spark, data_dir)
    best = m.best_threshold(s.filter(F.col("split") == "val"), MV)
    return m.confusion_counts(s.filter(F.col("split") == "test"), best, MV)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test confusion counts of each version at its best validation threshold."""
    c = _test_counts(spark, data_dir)
    rows = F.array(
        F.struct(F.lit("actual_0").alias("actual"), F.col("tn").alias("pred_0"), F.col("fp").alias("pred_1")),
        F.struct(F.lit("actual_1").alias("actual"), F.col("fn").alias("pred_0"), F.col("tp").alias("pred_1")))
    return c.select("model_version", F.explode(rows).alias("r")).select("model_version", "r.*")


_TEST_COUNTS_SQL = """
, tc AS (SELECT t.model_version, b.threshold,
           count(*) FILTER (WHERE probability >= b.threshold AND label = 1) AS tp,
           count(*) FILTER (WHERE probability >= b.threshold AND label <> 1) AS fp,
           count(*) FILTER (WHERE probability < b.threshold AND label = 1) AS fn,
           count(*) FILTER (WHERE probability < b.threshold AND label <> 1) AS tn
         FROM scored t JOIN best b USING (model_version) WHERE t.split = 'test' GROUP BY t.model_version, b.threshold)
"""
CONFUSION_MATRIX_SQL = WITH_HISTORY + _SWEEP_COUNTS_SQL + _BEST_SQL + _TEST_COUNTS_SQL + """
SELECT model_version, 'actual_0' AS actual, tn AS pred_0, fp AS pred_1 FROM tc
UNION ALL SELECT model_version, 'actual_1', fn, tp FROM tc
"""


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.classification_report(_test_counts(spark, data_dir), MV)


CLASSIFICATION_REPORT_SQL = WITH_HISTORY + _SWEEP_COUNTS_SQL + _BEST_SQL + _TEST_COUNTS_SQL + """
, k AS (SELECT model_version, tp, fp, fn, tn, tp + fp + fn + tn AS n,
          coalesce(tp / nullif(tp + fp, 0), 0) AS p1, coalesce(tp / nullif(tp + fn, 0), 0) AS r1,
          coalesce(tn / nullif(tn + fn, 0), 0) AS p0, coalesce(tn / nullif(tn + fp, 0), 0) AS r0 FROM tc),
k2 AS (SELECT *, coalesce(2 * p1 * r1 / nullif(p1 + r1, 0), 0) AS f1, coalesce(2 * p0 * r0 / nullif(p0 + r0, 0), 0) AS f0 FROM k)
SELECT model_version, '0' AS label, p0 AS precision, r0 AS recall, f0 AS f1, tn + fp AS support FROM k2
UNION ALL SELECT model_version, '1', p1, r1, f1, tp + fn FROM k2
UNION ALL SELECT model_version, 'accuracy', NULL, NULL, coalesce((tp + tn) / nullif(n, 0), 0), n FROM k2
UNION ALL SELECT model_version, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n FROM k2
UNION ALL SELECT model_version, 'weighted avg', coalesce((p0 * (tn + fp) + p1 * (tp + fn)) / nullif(n, 0), 0),
  coalesce((r0 * (tn + fp) + r1 * (tp + fn)) / nullif(n, 0), 0), coalesce((f0 * (tn + fp) + f1 * (tp + fn)) / nullif(n, 0), 0), n FROM k2
"""


def evaluate(scored: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(sweep, metrics) for every version with validation and test rows and both classes in test."""
    val = scored.filter(F.col("split") == "val")
    test = scored.filter(F.col("split") == "test")
    sweep = m.threshold_sweep(val, MV)
    best = m.best_threshold(val, MV)
    counts = m.decision_metrics(m.confusion_counts(test, best, MV))
    ranks = m.ranking_metrics(test, MV)
    out = counts.join(ranks, MV).filter((F.col("positives") > 0) & (F.col("positives") < F.col("n")))
    metrics = out.select(
        "model_version", "threshold", "tp", "fp", "fn", "tn", "precision", "recall", "f1", "accuracy", "roc_auc",
        "average_precision", m.gate_status(F.col("precision")).alias("status"))
    return sweep, metrics


def evaluate_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per version: threshold chosen on validation, test metrics and the release gate.

    Writes the sweep and the metric table under the shared folder and returns
    the metric table read back. The scored set is read by several passes and
    kept in Spark's cache while the job runs.
    """
    scored = scores(spark, data_dir).persist()
    try:
        sweep, metrics = evaluate(scored)
        out = fresh_dir(spark, "evaluation")
        sweep.write.parquet(f"{out}/threshold_sweep")
        metrics.write.parquet(f"{out}/metrics")
    finally:
        scored.unpersist()
    return spark.read.parquet(f"{out}/metrics")


_EVAL_SQL = _SWEEP_COUNTS_SQL + _BEST_SQL + _TEST_COUNTS_SQL + _RANK_SQL + """
, ev AS (SELECT tc.model_version, tc.threshold, tp, fp, fn, tn, coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
           coalesce(tp / nullif(tp + fn, 0), 0) AS recall, coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1,
           (tp + tn) / (tp + fp + fn + tn) AS accuracy, rk.roc_auc, rk.average_precision
         FROM tc JOIN rk ON rk.model_version = tc.model_version AND rk.split = 'test'
         WHERE tp + fn > 0 AND fp + tn > 0)
"""
EVALUATE_MODEL_VERSIONS_SQL = WITH_HISTORY + _EVAL_SQL + """
SELECT *, CASE WHEN precision >= 0.3 THEN 'APPROVED' ELSE 'BLOCKED' END AS status FROM ev
"""


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The release decision per version with its five test metrics (one row per version)."""
    scored = scores(spark, data_dir).persist()
    try:
        _, metrics = evaluate(scored)
        gate = metrics.select("model_version", "roc_auc", "average_precision", "precision", "recall", "f1", "status")
        return spark.createDataFrame(gate.collect(), gate.schema)
    finally:
        scored.unpersist()


QUALITY_GATE_SQL = WITH_HISTORY + _EVAL_SQL + """
SELECT model_version, roc_auc, average_precision, precision, recall, f1,
  CASE WHEN precision >= 0.3 THEN 'APPROVED' ELSE 'BLOCKED' END AS status FROM ev
"""


def scoring_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Production scoring per version: rows scored, flagged at the version's threshold, and the rate."""
    ms = read_table(spark, data_dir, "model_scores")
    prod = ms.filter(F.col("split").isNull() & F.col("probability").isNotNull())
    # The registry is a handful of rows; versions missing from it fall back to 0.5.
    th = F.broadcast(thresholds(read_table(spark, data_dir, "model_versions")))
    j = prod.join(th, "model_version", "left").withColumn("threshold", F.coalesce("threshold", F.lit(0.5)))
    g = j.groupBy("model_version", "threshold").agg(
        F.count(F.lit(1)).alias("scored"), F.count_if(F.col("probability") >= F.col("threshold")).alias("flagged"))
    return g.select("model_version", F.col("scored").cast("long"), F.col("flagged").cast("long"),
                    (F.col("flagged") / F.col("scored")).alias("flagged_rate"), "threshold")


SCORING_SUMMARY_SQL = """
SELECT s.model_version, count(*) AS scored, count(*) FILTER (WHERE probability >= coalesce(v.threshold, 0.5)) AS flagged,
  count(*) FILTER (WHERE probability >= coalesce(v.threshold, 0.5)) / count(*) AS flagged_rate, coalesce(v.threshold, 0.5) AS threshold
FROM model_scores s LEFT JOIN model_versions v USING (model_version)
WHERE s.split IS NULL AND s.probability IS NOT NULL GROUP BY s.model_version, v.threshold
"""


def champion_challenger_compare(spark: SparkSession, data_dir: str, champion: str = "3.1.0",
                                challenger: str = "3.2.0-rc1") -> DataFrame:
    """Ranking quality of two versions on the test transactions both scored, and the difference."""
    s = scores(spark, data_dir).filter((F.col("split") == "test") & F.col("model_version").isin(champion, challenger))
    both = s.groupBy("txn_id").agg(F.count_distinct("model_version").alias("k")).filter(F.col("k") == 2).select("txn_id")
    common = s.join(both, "txn_id", "left_semi")
    r = m.ranking_metrics(common, MV).collect()
    got = {row["model_version"]: row for row in r}
    a, b = got.get(champion), got.get(challenger)
    n = a["n"] if a else 0
    pos = a["positives"] if a else 0

    def d(x, y):
        return None if x is None or y is None else y - x

    row = (n, pos, a and a["roc_auc"], b and b["roc_auc"], a and a["average_precision"], b and b["average_precision"],
           d(a and a["roc_auc"], b and b["roc_auc"]), d(a and a["average_precision"], b and b["average_precision"]))
    return spark.createDataFrame([row], "n bigint, positives bigint, auc_champion double, auc_challenger double, "
                                        "ap_champion double, ap_challenger double, auc_delta double, ap_delta double")


def production_precision_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily precision and recall of production decisions once labels are known, per version."""
    s = scores(spark, data_dir).filter(F.col("split").isNull())
    th = F.broadcast(thresholds(read_table(spark, data_dir, "model_versions")))
    j = s.join(th, "model_version", "left").withColumn("threshold", F.coalesce("threshold", F.lit(0.5)))
    flagged = F.col("probability") >= F.col("threshold")
    g = j.groupBy("model_version", utc_date("scored_at").alias("day")).agg(
        F.count(F.lit(1)).alias("scored"), F.count_if(flagged).alias("flagged"),
        F.count_if(flagged & (F.col("label") == 1)).alias("true_positives"), F.count_if(F.col("label") == 1).alias("frauds"))
    return g.select("model_version", "day", *[F.col(c).cast("long").alias(c) for c in ("scored", "flagged", "true_positives", "frauds")],
                    safe_ratio(F.col("true_positives"), F.col("flagged")).alias("precision"),
                    safe_ratio(F.col("true_positives"), F.col("frauds")).alias("recall"))


PRODUCTION_PRECISION_DAILY_SQL = WITH_HISTORY + """
, j AS (SELECT s.*, coalesce(v.threshold, 0.5) AS th FROM scored s LEFT JOIN model_versions v USING (model_version) WHERE s.split IS NULL)
SELECT model_version, CAST(timezone('UTC', scored_at) AS DATE) AS day, count(*) AS scored, count(*) FILTER (WHERE probability >= th) AS flagged,
  count(*) FILTER (WHERE probability >= th AND label = 1) AS true_positives, count(*) FILTER (WHERE label = 1) AS frauds,
  count(*) FILTER (WHERE probability >= th AND label = 1) / nullif(count(*) FILTER (WHERE probability >= th), 0) AS precision,
  count(*) FILTER (WHERE probability >= th AND label = 1) / nullif(count(*) FILTER (WHERE label = 1), 0) AS recall
FROM j GROUP BY ALL
"""


def psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """PSI of the amount between the first day of history and the rest."""
    h = history(spark, data_dir, columns=["Time", "Amount"])
    ref = h.filter((F.col("Time") >= 0) & (F.col("Time") < 86400)).select(F.lit("reference").alias("side"), F.col("Amount").alias("value"))
    cmp_ = h.filter(F.col("Time") >= 86400).select(F.lit("comparison").alias("side"), F.col("Amount").alias("value"))
    out = drift.psi_long(ref.unionByName(cmp_).withColumn("feature", F.lit("Amount")))
    return out.select("n_reference", "n_comparison", "psi")


def _psi_sql(src: str, keys: str) -> str:
    return f"""
, pv AS (SELECT * FROM {src} WHERE value IS NOT NULL),
rg AS (SELECT {keys}, min(value) AS lo, max(value) AS hi, count(*) FILTER (WHERE side = 'reference') AS n_ref,
         count(*) FILTER (WHERE side = 'comparison') AS n_cmp FROM pv GROUP BY {keys}),
bn AS (SELECT pv.*, ({' + '.join(f'CASE WHEN {k} * ((rg.hi - rg.lo) / 10) + rg.lo <= value THEN 1 ELSE 0 END' for k in range(1, 10))}) AS bin
       FROM pv JOIN rg USING ({keys})),
ct AS (SELECT {keys}, bin, count(*) FILTER (WHERE side = 'reference') AS r, count(*) FILTER (WHERE side = 'comparison') AS c FROM bn GROUP BY ALL),
gr AS (SELECT rg.*, CAST(b.bin AS INTEGER) AS bin FROM rg, range(10) b(bin)),
ps AS (SELECT {', '.join('gr.' + k.strip() for k in keys.split(','))}, any_value(n_ref) AS n_reference, any_value(n_cmp) AS n_comparison,
         CASE WHEN any_value(hi) = any_value(lo) THEN 0.0 ELSE
         sum((greatest(coalesce(ct.c, 0) / (n_cmp + 1e-8), 1e-8) - greatest(coalesce(ct.r, 0) / (n_ref + 1e-8), 1e-8))
             * ln(greatest(coalesce(ct.c, 0) / (n_cmp + 1e-8), 1e-8) / greatest(coalesce(ct.r, 0) / (n_ref + 1e-8), 1e-8))) END AS psi
       FROM gr LEFT JOIN ct ON {' AND '.join(f'gr.{k.strip()} = ct.{k.strip()}' for k in keys.split(','))} AND gr.bin = ct.bin
       GROUP BY {', '.join('gr.' + k.strip() for k in keys.split(','))})
"""


PSI_SQL = WITH_HISTORY + _psi_sql(
    "(SELECT 'Amount' AS feature, 'reference' AS side, Amount AS value FROM L WHERE Time >= 0 AND Time < 86400 "
    "UNION ALL SELECT 'Amount', 'comparison', Amount FROM L WHERE Time >= 86400)", "feature") + \
    "SELECT n_reference, n_comparison, psi FROM ps"


def split_drift_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """PSI of each raw input between training rows and validation rows, and training and test rows."""
    from cardrisk.functions.quantiles import unpivot

    h = history(spark, data_dir)
    ms = read_table(spark, data_dir, "model_scores")
    train = fit_rows(h, ms)
    held = h.join(split_labels(ms), "txn_id")
    parts = [unpivot(train, NUMERIC_INPUTS).select(F.lit(cmp).alias("comparison"), "feature", F.lit("reference").alias("side"), "value")
             for cmp in ("val", "test")]
    parts.append(unpivot(held, NUMERIC_INPUTS, ids=["split"]).select(
        F.col("split").alias("comparison"), "feature", F.lit("comparison").alias("side"), "value"))
    long = parts[0].unionByName(parts[1]).unionByName(parts[2])
    out = drift.psi_long(long, ["comparison", "feature"])
    p = F.round("psi", 6)
    return out.select("comparison", "feature", p.alias("psi"), drift.level(p).alias("level"), (p > drift.HIGH).alias("drifted"))


def _split_long_sql():
    parts = []
    for c in NUMERIC_INPUTS:
        parts.append(f"SELECT cmp AS comparison, '{c}' AS feature, 'reference' AS side, \"{c}\" AS value FROM T, (VALUES ('val'), ('test')) x(cmp)")
        parts.append(f"SELECT s.split, '{c}', 'comparison', L.\"{c}\" FROM L JOIN splits s USING (txn_id)")
    return "(" + " UNION ALL ".join(parts) + ")"


SPLIT_DRIFT_FLAGS_SQL = WITH_HISTORY + _psi_sql(_split_long_sql(), "comparison, feature") + """
SELECT comparison, feature, round(psi, 6) AS psi,
  CASE WHEN round(psi, 6) >= 0.2 THEN 'high' WHEN round(psi, 6) >= 0.1 THEN 'mild' ELSE 'stable' END AS level,
  round(psi, 6) > 0.2 AS drifted FROM ps
"""


CHAMPION_CHALLENGER_COMPARE_SQL = WITH_HISTORY + """
, both_ids AS (SELECT txn_id FROM scored WHERE split = 'test' AND model_version IN ('3.1.0', '3.2.0-rc1')
               GROUP BY txn_id HAVING count(DISTINCT model_version) = 2),
cs AS (SELECT s.* FROM scored s JOIN both_ids USING (txn_id) WHERE split = 'test' AND model_version IN ('3.1.0', '3.2.0-rc1')),
ds AS (SELECT model_version, probability AS s, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label <> 1) AS neg
       FROM cs GROUP BY ALL),
cu AS (SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp,
         coalesce(sum(neg) OVER (PARTITION BY model_version ORDER BY s ASC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below
       FROM ds WINDOW w AS (PARTITION BY model_version ORDER BY s DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
rk AS (SELECT model_version, sum(pos) + sum(neg) AS n, sum(pos) AS P,
         CASE WHEN sum(pos) > 0 THEN sum(pos * tp / (tp + fp)) / sum(pos) END AS ap,
         CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (neg_below + 0.5 * neg)) / (sum(pos) * sum(neg)) END AS auc
       FROM cu GROUP BY model_version),
a AS (SELECT * FROM rk WHERE model_version = '3.1.0'), b AS (SELECT * FROM rk WHERE model_version = '3.2.0-rc1')
SELECT coalesce((SELECT n FROM a), 0) AS n, coalesce((SELECT P FROM a), 0) AS positives,
  (SELECT auc FROM a) AS auc_champion, (SELECT auc FROM b) AS auc_challenger, (SELECT ap FROM a) AS ap_champion,
  (SELECT ap FROM b) AS ap_challenger, (SELECT auc FROM b) - (SELECT auc FROM a) AS auc_delta,
  (SELECT ap FROM b) - (SELECT ap FROM a) AS ap_delta
"""


def score_drift_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily PSI of each production model's live scores against its own validation scores."""
    live = read_table(spark, data_dir, "live_scores").dropDuplicates(["score_id"]).filter("probability BETWEEN 0 AND 1")
    serving = read_table(spark, data_dir, "model_versions").filter("stage = 'production'").select("model_version")
    live = live.join(F.broadcast(serving), "model_version")
    served = live.filter("split IS NULL").select("model_version", utc_date("scored_at").alias("day"),
                                                 F.lit("comparison").alias("side"), F.col("probability").alias("value"))
    # Every day is compared with the same validation scores: one row per model and day, joined in place.
    days = served.select("model_version", "day").distinct()
    validated = live.filter("split = 'val'").join(F.broadcast(days), "model_version").select(
        "model_version", "day", F.lit("reference").alias("side"), F.col("probability").alias("value"))
    out = drift.psi_long(served.unionByName(validated), ["model_version", "day"]).filter("n_reference > 0")
    p = F.round("psi", 6)
    return out.select("model_version", "day", "n_reference", "n_comparison", p.alias("psi"), drift.level(p).alias("level"))


SCORE_DRIFT_DAILY_SQL = """
WITH s AS (SELECT DISTINCT l.* FROM live_scores l JOIN model_versions v USING (model_version)
           WHERE v.stage = 'production' AND probability BETWEEN 0 AND 1 AND NOT isnan(probability)),
c AS (SELECT model_version, CAST(timezone('UTC', scored_at) AS DATE) AS day, probability AS p FROM s WHERE split IS NULL),
b AS (SELECT model_version, day, 'comparison' AS side, p AS value FROM c UNION ALL
      SELECT model_version, day, 'reference', s.probability FROM s JOIN (SELECT DISTINCT model_version, day FROM c) USING (model_version)
      WHERE split = 'val')
""" + _psi_sql("b", "model_version, day") + """
SELECT model_version, day, n_reference, n_comparison, round(psi, 6) AS psi,
  CASE WHEN round(psi, 6) >= 0.2 THEN 'high' WHEN round(psi, 6) >= 0.1 THEN 'mild' ELSE 'stable' END AS level
FROM ps WHERE n_reference > 0
"""


def split_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation and test transactions that training rows repeat under another id, with the number of copies.

    The label is no part of the comparison. Two 64-bit hashes stand for the inputs of a transaction, so only they and the ids are
    shuffled; training rows are counted per content before the join, so content that very many of them share is one row there.
    """
    rows = history(spark, data_dir)
    ids = read_table(spark, data_dir, "model_scores")
    numbers = [F.coalesce(F.col(c) + F.lit(0.0), F.lit(float("nan"))) for c in NUMERIC_INPUTS]  # -0.0 + 0.0 is 0.0
    texts = [F.col(c) for c in TEXT_COLUMNS]
    parts = [*numbers, *texts, *[c.isNull() for c in texts]]
    keyed = stored(rows.select("txn_id", F.xxhash64(F.lit(0), *parts).alias("a"), F.xxhash64(F.lit(1), *parts).alias("b")), "contents")
    copies = fit_rows(keyed, ids).groupBy("a", "b").agg(F.count(F.lit(1)).alias("train_copies"), F.min("txn_id").alias("train_txn_id"))
    held = keyed.join(ids.filter(F.col("split").isin(*HELD_OUT)).select("txn_id", "split").distinct(), "txn_id")
    return held.join(copies, ["a", "b"]).select("txn_id", "split", "train_copies", "train_txn_id")


_SAME_CONTENT = " AND ".join(f'h."{c}" IS NOT DISTINCT FROM t."{c}"' for c in [*NUMERIC_INPUTS, *TEXT_COLUMNS])
SPLIT_LEAKAGE_SQL = WITH_HISTORY + f"""
SELECT h.txn_id, h.split, count(*) AS train_copies, min(t.txn_id) AS train_txn_id
FROM (SELECT DISTINCT L.*, s.split FROM L JOIN model_scores s USING (txn_id) WHERE s.split IN ('val', 'test')) h
JOIN T t ON {_SAME_CONTENT}
GROUP BY h.txn_id, h.split
"""


def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every score beside the fraud probability that an isotonic fit on its version's validation scores gives it."""
    return m.calibrated(latest_scores(read_table(spark, data_dir, "model_scores")), history(spark, data_dir, columns=["Class"]))
