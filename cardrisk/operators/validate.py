"""Row rules for transactions and table-level validation counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrisk.functions.columns import TXN_COLUMNS
from cardrisk.functions.exprs import nan_to_null

# Columns a transaction must carry to be scored, in the order their errors are reported.
REQUIRED = ["Time"] + [f"V{i}" for i in range(1, 29)] + ["Amount"]


def error_codes(required=REQUIRED):
    """Array of failed rule codes, in rule order; empty when the row is valid.

    ``missing_<col>`` for each NULL (or NaN) required column, then
    ``negative_amount`` and ``negative_time``.
    """
    checks = [F.when(nan_to_null(c).isNull(), F.lit(f"missing_{c}")) for c in required]
    checks.append(F.when(nan_to_null("Amount") < 0, F.lit("negative_amount")))
    checks.append(F.when(nan_to_null("Time") < 0, F.lit("negative_time")))
    return F.filter(F.array(*checks), lambda x: x.isNotNull())


def validate_rows(txns: DataFrame) -> DataFrame:
    """One row per input row: txn_id, ingest_ts, errors, valid. Never drops or merges rows."""
    return txns.select("txn_id", "ingest_ts", error_codes().alias("errors")).withColumn(
        "valid", F.size("errors") == 0
    )


def is_valid():
    """True when Time, Amount and V1..V28 are present and Time, Amount are non-negative."""
    ok = F.lit(True)
    for c in REQUIRED:
        ok = ok & nan_to_null(c).isNotNull()
    return ok & (nan_to_null("Amount") >= 0) & (nan_to_null("Time") >= 0)


def validation_report(txns: DataFrame) -> DataFrame:
    """(check, failures, share) for rule, null, duplicate and label-domain checks.

    Row-level checks come from one wide aggregate; the two duplicate checks
    are grouped counts with map-side combine.
    """
    df = txns.select(*[nan_to_null(c).alias(c) if c in REQUIRED else F.col(c) for c in TXN_COLUMNS])
    counts = [F.count(F.lit(1)).alias("rows")]
    counts += [F.count_if(F.col(c).isNull()).alias(f"missing_{c}") for c in TXN_COLUMNS]
    counts += [
        F.count_if(F.col("Amount") < 0).alias("negative_amount"),
        F.count_if(F.col("Time") < 0).alias("negative_time"),
        F.count_if(F.col("Class").isNotNull() & ~F.col("Class").isin(0, 1)).alias("label_out_of_domain"),
        F.count_if(F.col("Class").isNull()).alias("label_missing"),
    ]
    one = df.agg(*counts)
    dup_rows = df.groupBy(*TXN_COLUMNS).agg(F.count(F.lit(1)).alias("c")).agg(
        F.coalesce(F.sum(F.col("c") - 1), F.lit(0)).alias("duplicate_rows"))
    dup_ids = df.groupBy("txn_id").agg(F.count(F.lit(1)).alias("c")).agg(
        F.coalesce(F.sum(F.col("c") - 1), F.lit(0)).alias("repeated_txn_id"))
    wide = one.join(dup_rows, how="left").join(dup_ids, how="left")
    order = (["rows"] + [f"missing_{c}" for c in TXN_COLUMNS]
             + ["negative_amount", "negative_time", "duplicate_rows", "repeated_txn_id", "label_out_of_domain", "label_missing"])
    long = wide.select(F.col("rows").alias("__rows"), *[F.col(c).cast("long").alias(c) for c in order]).unpivot(
        ["__rows"], order, "check", "failures")
    return long.select("check", "failures", (F.col("failures") / F.col("__rows")).alias("share"))
