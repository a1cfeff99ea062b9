"""An idempotent keyed sink for update-mode streaming aggregates.

Each micro-batch's changed rows are written under ``batch=<id>`` with overwrite,
so a batch replayed after a failure replaces its own output instead of adding
to it. The current table is the row of each key from the highest batch. With
the query's checkpoint this gives exactly-once results across stops,
restarts and lost executors, on plain Parquet storage.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def keyed_batches(path: str, transform: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function writing each batch (optionally transformed) under ``path``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform else batch
        out.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    return write


def latest_by_key(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """The current table: for each key, its row from the highest batch id."""
    df = spark.read.parquet(path)
    w = Window.partitionBy(*keys).orderBy(F.desc("batch"))
    return df.withColumn("__r", F.row_number().over(w)).filter(F.col("__r") == 1).drop("__r", "batch")


def run_to_end(stream: DataFrame, out_path: str, checkpoint: str, mode: str = "update",
               transform: Callable[[DataFrame], DataFrame] | None = None, query_name: str | None = None) -> None:
    """Process everything available now, then stop (``availableNow`` trigger)."""
    writer = (stream.writeStream.outputMode(mode).foreachBatch(keyed_batches(out_path, transform))
              .option("checkpointLocation", checkpoint).trigger(availableNow=True))
    if query_name:
        writer = writer.queryName(query_name)
    writer.start().awaitTermination()
