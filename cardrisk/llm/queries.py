"""Corpus jobs over a folder of tables: each returns one digest row per document or per query."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk.llm import bpe, decontaminate, licenses, minhash, mixing, passages, quality, secrets, suffixes, topk, toxicity
from cardrisk.llm.frames import fold

LEAST_TOXICITY, LEAST_QUALITY = 0.5, 0.3


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(folder: str | None = None) -> str:
    """The byte-level vocabulary in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document, decode the ids again, and return digests of both."""
    rows = bpe.round_trip(table(spark, data_dir, "documents"), tokenizer_file())
    return rows.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and digest the secrets of every document, known kinds apart from all."""
    docs = table(spark, data_dir, "documents")
    found = secrets.scan(docs, secrets.fit(docs))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    known = F.filter("secrets", lambda s: s.kind != "tagged")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(joined(known), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"),
    )


def judged(scores: DataFrame, least: float) -> DataFrame:
    """Scores with the fold they belong to and the decision at ``least``."""
    return scores.select(
        "doc_id", (fold() == 0).alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity with a lexicon learned from the labelled ones."""
    docs = table(spark, data_dir, "documents")
    return judged(toxicity.score(docs, toxicity.fit(docs, table(spark, data_dir, "labels"))), LEAST_TOXICITY)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality with a classifier learned from the labelled ones."""
    docs = table(spark, data_dir, "documents")
    return judged(quality.score(docs, quality.fit(docs, table(spark, data_dir, "labels"))), LEAST_QUALITY)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find license phrases and declarations in every document."""
    found = licenses.scan(table(spark, data_dir, "documents"))
    starts = F.transform("phrases", lambda p: p["first"].cast("long"))
    base = F.transform("phrases", lambda p: p["label"])
    labels = lambda x: F.array_join(F.array_sort(F.array_distinct(x)), ",")
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"), labels(base).alias("base_labels"),
        labels(F.concat(base, F.transform("detections", lambda d: d["label"]))).alias("labels"),
        F.greatest(
            F.when(F.size("phrases") > 0, F.lit(licenses.BARE)).otherwise(0.0),
            F.coalesce(F.array_max(F.transform("detections", lambda d: d["confidence"])), F.lit(0.0)),
        ).alias("score"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five highest inner products for every fiftieth vector, against all others."""
    vectors = topk.quantized(table(spark, data_dir, "embeddings"))
    return topk.search(vectors, vectors.where(F.col("vec_id") % 50 == 0), 5)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose five-word shingle sets are at least 75 % alike; the smallest id of a group is kept."""
    found = minhash.near_duplicates(table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and how alike the two are."""
    return decontaminate.matches(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove words of twenty-word passages that have occurred before, and digest what is left."""
    rows = passages.without_repeats(table(spark, data_dir, "documents"))
    return rows.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte strings that also occur in earlier documents, and digest what is left."""
    rows = suffixes.without_repeats(table(spark, data_dir, "documents"))
    return rows.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of half as many words again takes from each document; sources weigh 3, 1 and 2 in turn."""
    weight = F.element_at(F.array(F.lit(3), F.lit(1), F.lit(2)), (F.col("place") % 3 + 1).cast("int"))
    rows = mixing.mixed(table(spark, data_dir, "documents"), weight)
    return rows.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
