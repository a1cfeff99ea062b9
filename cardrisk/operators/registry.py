"""Reading the model registry: serving version, thresholds and feature lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FALLBACK_THRESHOLD = 0.5


def serving_version(versions: DataFrame, stage: str = "production"):
    """The registry row of ``stage`` with the latest trained_at (the registry is small)."""
    row = versions.filter(F.col("stage") == stage).orderBy(F.desc("trained_at"), F.desc("model_version")).first()
    if row is None:
        raise ValueError(f"no model version in stage {stage!r}")
    return row


def feature_list(versions: DataFrame, version: str):
    row = versions.filter(F.col("model_version") == version).select("feature_names").first()
    if row is None:
        raise ValueError(f"unknown model version {version!r}")
    return list(row["feature_names"]) if row["feature_names"] is not None else []


def thresholds(versions: DataFrame) -> DataFrame:
    """(model_version, threshold) with the fallback 0.5 where the registry has none."""
    return versions.select("model_version", F.coalesce(F.col("threshold"), F.lit(FALLBACK_THRESHOLD)).alias("threshold"))
