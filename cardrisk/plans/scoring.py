"""Scoring arriving requests as a stream, exactly once, with a saved model bundle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk.operators import model as md
from cardrisk.operators import pipeline as pl
from cardrisk.operators import requests as rq
from cardrisk.operators.registry import serving_version
from cardrisk.plans.modeling import bundle_path
from cardrisk.session import fresh_dir, stored
from cardrisk.sources.tables import read_stream, read_table
from cardrisk.streaming.sinks import latest_by_key

OUTPUT = ["request_id", "item", "received_at", "probability", "prediction", "is_fraud", "threshold", "model_version"]


def score_parsed(parsed: DataFrame, meta: dict, model, also: tuple[str, ...] = ()) -> DataFrame:
    """Scores for valid parsed transactions, with the columns ``also`` (the decision uses the unrounded probability)."""
    state = meta["state"]
    keep = ("request_id", "item", "received_at", *also)
    feats = pl.apply_chain(parsed, state, keep=keep)
    scored = md.score(model, feats, state["features"], keep=keep)
    pred, fraud, rounded = md.decide(F.col("probability"), meta["threshold"])
    return scored.select(*keep, rounded.alias("probability"), pred.alias("prediction"),
                         fraud.alias("is_fraud"), F.lit(float(meta["threshold"])).alias("threshold"),
                         F.lit(meta["version"]).alias("model_version"))


def serving_bundle(spark: SparkSession, data_dir: str, bundle: str):
    """A saved bundle under the version and threshold that the registry serves now."""
    meta, model = pl.load_bundle(spark, bundle)
    serving = serving_version(read_table(spark, data_dir, "model_versions"))
    threshold = 0.5 if serving["threshold"] is None else serving["threshold"]
    return {**meta, "version": serving["model_version"], "threshold": threshold}, model


def scoring_stream(spark: SparkSession, data_dir: str, work_dir: str, bundle: str,
                   max_files_per_trigger: int | None = None) -> None:
    """Run the request stream to the end of its input; resumes from ``work_dir``'s checkpoint.

    Requests may arrive in any order, so every id seen stays in the state store, one small row each,
    and no row is ever too late.
    """
    meta, model = serving_bundle(spark, data_dir, bundle)
    requests = read_stream(spark, data_dir, "score_requests", max_files_per_trigger).dropDuplicates(["request_id"])
    parsed = rq.parse_requests(requests, keep=(), dedupe=False)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.cache()
        try:
            score_parsed(batch.filter("valid"), meta, model).write.mode("overwrite").parquet(f"{work_dir}/scored/batch={batch_id}")
            batch.filter("NOT valid").write.mode("overwrite").parquet(f"{work_dir}/quarantine/batch={batch_id}")
        finally:
            batch.unpersist()

    (parsed.writeStream.foreachBatch(write).option("checkpointLocation", f"{work_dir}/checkpoint")
     .trigger(availableNow=True).start().awaitTermination())


def stream_score_requests(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Parse, validate and score arriving requests; invalid items go to quarantine; one row per (request, item)."""
    wd = work_dir or fresh_dir(spark, "request-scoring")
    scoring_stream(spark, data_dir, wd, bundle_path(spark, data_dir), max_files_per_trigger)
    return latest_by_key(spark, f"{wd}/scored", ["request_id", "item"]).select(*OUTPUT)


def score_requests_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same scores computed over the whole request table at once (what the stream must equal)."""
    meta, model = serving_bundle(spark, data_dir, bundle_path(spark, data_dir))
    parsed = rq.parse_requests(read_table(spark, data_dir, "score_requests"), keep=())
    return score_parsed(parsed.filter("valid"), meta, model).select(*OUTPUT)


def unserved_requests(requests: DataFrame, log: DataFrame) -> DataFrame:
    """Requests that the log never shows as answered with status 200, with ``attempts`` and ``last_status``.

    Copies of a request or of a log row count once. A request without an id matches no log row.
    """
    tried = log.filter(F.col("request_id").isNotNull()).distinct().groupBy("request_id").agg(
        F.count(F.lit(1)).alias("attempts"), F.max(F.struct("ts", "status_code"))["status_code"].alias("last_status"),
        F.count_if(F.col("status_code") == 200).alias("served"))
    known = rq.distinct_requests(requests).join(tried, "request_id", "left").filter(F.coalesce("served", F.lit(0)) == 0)
    return known.withColumn("attempts", F.coalesce("attempts", F.lit(0)).cast("long")).drop("served")


def replay_unserved_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the transactions of requests that the service never answered, with the saved serving model; the scores are written."""
    also = ("client_ref", "attempts", "last_status")
    meta, model = serving_bundle(spark, data_dir, bundle_path(spark, data_dir))
    lost = unserved_requests(read_table(spark, data_dir, "score_requests"), read_table(spark, data_dir, "scoring_log"))
    parsed = rq.parse_requests(lost, keep=also, dedupe=False).filter("valid")
    return stored(score_parsed(parsed, meta, model, also).select(*OUTPUT[:2], "client_ref", "received_at", *also[1:], *OUTPUT[3:]), "replayed")
