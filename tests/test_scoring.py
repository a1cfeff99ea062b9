import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from cardrisk.plans import scoring as sc
from cardrisk.sources.tables import read_table
from tests.frames import assert_frames_match


def test_stream_equals_batch_and_survives_a_restart(spark, odd_dir):
    batch = sc.score_requests_batch(spark, odd_dir).toPandas()
    # Copy the request table into a folder of several files, delivered in two halves.
    reqs = read_table(spark, odd_dir, "score_requests").withColumn(
        "half", F.ntile(2).over(Window.orderBy("received_at", "request_id")))
    src = tempfile.mkdtemp(prefix="requests-")
    work = tempfile.mkdtemp(prefix="scoring-")
    for t in ("card_txns", "model_scores", "model_versions"):
        read_table(spark, odd_dir, t).write.parquet(f"{src}/{t}.parquet")
    reqs.filter("half = 1").drop("half").repartition(4).write.parquet(f"{src}/score_requests.parquet")
    sc.stream_score_requests(spark, src, work_dir=work, max_files_per_trigger=1)
    reqs.filter("half = 2").drop("half").repartition(4).write.mode("append").parquet(f"{src}/score_requests.parquet")
    resumed = sc.stream_score_requests(spark, src, work_dir=work, max_files_per_trigger=1)
    assert_frames_match(resumed, batch, ["request_id", "item"])


def test_unserved_requests_count_their_distinct_attempts(spark):
    requests = spark.createDataFrame(
        [(i, 0, "c", "/predict", "{}") for i in (1, 1, 2, 3, None)], "request_id long, s long, client_ref string, endpoint string, payload string"
    ).selectExpr("request_id", "timestamp_seconds(s) AS received_at", "client_ref", "endpoint", "payload")
    log = spark.createDataFrame(
        [(1, 5, 500), (1, 6, 200), (2, 5, 500), (2, 5, 500), (2, 7, 503), (2, 7, 429), (None, 8, 200)], "request_id long, s long, status_code int"
    ).selectExpr("request_id", "timestamp_seconds(s) AS ts", "status_code")
    got = {(r.request_id, r.attempts, r.last_status) for r in sc.unserved_requests(requests, log).collect()}
    assert got == {(2, 3, 503), (3, 0, None), (None, 0, None)}


def test_replayed_requests_get_the_scores_of_the_stream(spark, odd_dir):
    usual = {(r.request_id, r.item): r.probability for r in sc.score_requests_batch(spark, odd_dir).collect()}
    served = {r.request_id for r in read_table(spark, odd_dir, "scoring_log").filter("status_code = 200").collect()}
    got = {(r.request_id, r.item): r.probability for r in sc.replay_unserved_requests(spark, odd_dir).collect()}
    assert got == {k: v for k, v in usual.items() if k[0] is None or k[0] not in served}
