"""Splitting and sampling jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk.functions.columns import TXN_COLUMNS
from cardrisk.operators import sampling as sm
from cardrisk.plans.common import history, training_rows
from cardrisk.session import fresh_dir
from cardrisk.sources.history import with_split
from cardrisk.sources.check_sql import WITH_HISTORY
from cardrisk.sources.tables import read_table

SEED = 42


def stratified_split(spark: SparkSession, data_dir: str, seed: int = SEED, out_dir: str | None = None) -> DataFrame:
    """Exact stratified train / val / test split, written as one table partitioned by split."""
    out = sm.stratified_split(history(spark, data_dir, columns=["Class"]), seed=seed).select("txn_id", "Class", "split")
    target = out_dir or fresh_dir(spark, "splits")
    out.write.partitionBy("split").parquet(target)
    return spark.read.parquet(target).select("txn_id", "Class", "split")


def stratified_kfold(spark: SparkSession, data_dir: str, k: int = 5, seed: int = SEED) -> DataFrame:
    """Five stratified folds over training rows."""
    return sm.stratified_folds(training_rows(spark, data_dir, ["Class"]), k=k, seed=seed).select("txn_id", "Class", "fold")


def sample_rows(spark: SparkSession, data_dir: str, n: int = 5000, seed: int = SEED) -> DataFrame:
    """A repeatable random sample of history rows for display."""
    return sm.sample_rows(history(spark, data_dir), n=n, seed=seed).select(*TXN_COLUMNS)


SAMPLE_ROWS_SQL = WITH_HISTORY + """
SELECT * FROM L ORDER BY ('0x' || substr(md5('42:' || CAST(txn_id AS VARCHAR)), 1, 15))::BIGINT, txn_id LIMIT 5000
"""


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, share, positives and positive rate per split."""
    h = with_split(history(spark, data_dir, columns=["Class"]), read_table(spark, data_dir, "model_scores")).filter(F.col("Class").isNotNull())
    total = h.count()
    g = h.groupBy("split").agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("Class") == 1).alias("positives"))
    return g.select("split", F.col("rows").cast("long"), (F.col("rows") / F.lit(float(total))).alias("share"),
                    F.col("positives").cast("long"), (F.col("positives") / F.col("rows")).alias("positive_rate"))


SPLIT_SUMMARY_SQL = WITH_HISTORY + """
, s AS (SELECT L.*, coalesce(splits.split, 'train') AS split FROM L LEFT JOIN splits USING (txn_id) WHERE Class IS NOT NULL)
SELECT split, count(*) AS rows, count(*) / (SELECT count(*) FROM s) AS share, count(*) FILTER (WHERE Class = 1) AS positives,
  count(*) FILTER (WHERE Class = 1) / count(*) AS positive_rate FROM s GROUP BY split
"""


_HASH = "('0x' || substr(md5('42:' || CAST(txn_id AS VARCHAR)), 1, 15))::BIGINT"


def _quota_sql(total: str, sizes: str, out: str) -> str:
    """Largest-remainder shares of ``total`` over the per-class ``sizes`` CTE (Class, n)."""
    return f"""
{out}_e AS (SELECT Class, n, ({total}) * n / sum(n) OVER () AS ex FROM {sizes}),
{out}_r AS (SELECT *, floor(ex) AS fl, row_number() OVER (ORDER BY ex - floor(ex) DESC, Class) AS rr FROM {out}_e),
{out} AS (SELECT Class, CAST(fl + CASE WHEN rr <= ({total}) - (SELECT sum(fl) FROM {out}_r) THEN 1 ELSE 0 END AS BIGINT) AS q FROM {out}_r)"""


STRATIFIED_SPLIT_SQL = WITH_HISTORY + """
, lab AS (SELECT txn_id, Class FROM L WHERE Class IS NOT NULL),
sizes AS (SELECT Class, count(*) AS n FROM lab GROUP BY Class),
tot AS (SELECT sum(n) AS n, CAST(ceil(0.15 * sum(n)) AS BIGINT) AS n_test FROM sizes),""" + _quota_sql("(SELECT n_test FROM tot)", "sizes", "tq") + """,
rest AS (SELECT s.Class, s.n - tq.q AS n FROM sizes s JOIN tq USING (Class)),
vt AS (SELECT CAST(ceil(0.15 / 0.85 * ((SELECT n FROM tot) - (SELECT n_test FROM tot))) AS BIGINT) AS n_val),""" + _quota_sql("(SELECT n_val FROM vt)", "rest", "vq") + """,
by_hash AS (SELECT lab.*, row_number() OVER (PARTITION BY Class ORDER BY """ + _HASH + """, txn_id) - 1 AS r FROM lab)
SELECT txn_id, Class, CASE WHEN r < tq.q THEN 'test' WHEN r < tq.q + vq.q THEN 'val' ELSE 'train' END AS split
FROM by_hash JOIN tq USING (Class) JOIN vq USING (Class)
"""

STRATIFIED_KFOLD_SQL = WITH_HISTORY + """
SELECT txn_id, Class, CAST((row_number() OVER (PARTITION BY Class ORDER BY """ + _HASH + """, txn_id) - 1) % 5 AS INTEGER) AS fold
FROM T WHERE Class IS NOT NULL
"""
