"""Publishing the report tables as JSON and CSV files for dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardrisk.session import fresh_dir


def publish_reports(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the profile, split, balance, selection and evaluation tables; return a manifest of the files.

    Every report is small (bounded by columns, classes, versions or bins), so
    each is written as one JSON and one CSV part file.
    """
    from cardrisk.plans import balance, evaluation, profiling, sampling, selection

    target = out_dir or fresh_dir(spark, "reports")
    reports = {
        "dataset_overview": profiling.dataset_overview,
        "missing_profile": profiling.missing_profile,
        "class_distribution": profiling.class_distribution,
        "describe_columns": profiling.describe_columns,
        "hourly_fraud_rate": profiling.hourly_fraud_rate,
        "split_summary": sampling.split_summary,
        "balance_summary": balance.balance_summary,
        "variance_filter": selection.variance_filter,
        "correlation_filter": selection.correlation_filter,
        "evaluation": evaluation.evaluate_model_versions,
        "threshold_sweep": evaluation.threshold_sweep,
        "split_drift_flags": evaluation.split_drift_flags,
    }
    manifest = []
    for name, job in reports.items():
        df = job(spark, data_dir).coalesce(1).persist()
        n = df.count()
        df.write.json(f"{target}/{name}/json")
        df.write.option("header", True).csv(f"{target}/{name}/csv")
        df.unpersist()
        manifest += [(name, "json", f"{target}/{name}/json", n), (name, "csv", f"{target}/{name}/csv", n)]
    return spark.createDataFrame(manifest, "report string, format string, path string, rows bigint")
