import math

import pytest
from pyspark.sql import functions as F

from cardrisk.functions.ordering import rank_within, seeded_hash
from cardrisk.plans import sampling as s
from tests.frames import assert_frames_match, duck


def test_seeded_hash_matches_md5(spark):
    got = spark.range(1).select(seeded_hash(42, F.lit(7)).alias("h")).first()["h"]
    assert got == 378345120718761312


def test_distributed_rank_equals_a_plain_window(spark):
    df = spark.range(5000).select(F.col("id").alias("txn_id"), (F.col("id") % 3 == 0).cast("int").alias("Class"))
    df = df.withColumn("h", seeded_hash(1, "txn_id"))
    got = {r["txn_id"]: r["rank"] for r in rank_within(df, ["Class"], "h", "txn_id", n_buckets=16).collect()}
    rows = sorted(df.collect(), key=lambda r: (r["Class"], r["h"], r["txn_id"]))
    seen = {}
    for r in rows:
        k = seen.get(r["Class"], 0)
        assert got[r["txn_id"]] == k
        seen[r["Class"]] = k + 1


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_split_is_complete_disjoint_and_stratified(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    out = s.stratified_split(spark, d).toPandas()
    assert out["txn_id"].is_unique
    n = len(out)
    assert (out["split"] == "test").sum() == math.ceil(0.15 * n)
    n_rest = n - math.ceil(0.15 * n)
    assert (out["split"] == "val").sum() == math.ceil(0.15 / 0.85 * n_rest)
    for c, grp in out.groupby("Class"):
        share = len(grp) / n
        assert abs((grp["split"] == "test").sum() - share * math.ceil(0.15 * n)) <= 1
    again = s.stratified_split(spark, d).toPandas().set_index("txn_id")["split"]
    assert (again.loc[out["txn_id"]].values == out["split"].values).all()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_folds_balanced_within_class(spark, data_root, folder):
    out = s.stratified_kfold(spark, f"{data_root}/{folder}").toPandas()
    for _, grp in out.groupby("Class"):
        sizes = grp["fold"].value_counts().reindex(range(5), fill_value=0)
        assert sizes.max() - sizes.min() <= 1


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sample_and_summary_match_duckdb_sql(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    assert_frames_match(s.stratified_split(spark, d), duck(d, s.STRATIFIED_SPLIT_SQL), ["txn_id"])
    assert_frames_match(s.stratified_kfold(spark, d), duck(d, s.STRATIFIED_KFOLD_SQL), ["txn_id"])
    assert_frames_match(s.sample_rows(spark, d), duck(d, s.SAMPLE_ROWS_SQL), ["txn_id"])
    assert_frames_match(s.split_summary(spark, d), duck(d, s.SPLIT_SUMMARY_SQL), ["split"])


def test_sorted_positions_equal_a_plain_sort(spark):
    from cardrisk.functions.ordering import sorted_positions

    df = spark.range(3000).select((F.col("id") % 3).alias("g"), (F.sin(F.col("id")) * 1000).alias("x"))
    got = {(r["g"], r["x"]): r["pos"] for r in sorted_positions(df, ["g"], ["x"], partitions=7).collect()}
    for g in range(3):
        xs = sorted(x for (gg, x) in got if gg == g)
        assert [got[(g, x)] for x in xs] == list(range(len(xs)))
