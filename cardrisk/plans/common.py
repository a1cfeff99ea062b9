"""Loading helpers shared by the jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cardrisk.functions.columns import CONTENT_COLUMNS
from cardrisk.sources.history import fit_rows, latest_history, scored_set
from cardrisk.sources.tables import read_table


def history(spark: SparkSession, data_dir: str, with_counts: bool = False, columns: Sequence[str] = CONTENT_COLUMNS) -> DataFrame:
    return latest_history(read_table(spark, data_dir, "card_txns"), with_counts, columns)


def training_rows(spark: SparkSession, data_dir: str, columns: Sequence[str] = CONTENT_COLUMNS) -> DataFrame:
    return fit_rows(history(spark, data_dir, columns=columns), read_table(spark, data_dir, "model_scores"))


def scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return scored_set(read_table(spark, data_dir, "model_scores"), history(spark, data_dir, columns=["Class"]))
