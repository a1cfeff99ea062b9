"""Turns raw documents into training tokens, one stage after another.

Every stage reads what its predecessor kept. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk.llm import bpe, decontaminate, minhash, quality, secrets
from cardrisk.llm.frames import filter_texts
from cardrisk.llm.queries import LEAST_QUALITY, table, tokenizer_file
from cardrisk.session import fresh_dir


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects; without labels to learn from, all stay."""
    model = quality.fit(docs, table(spark, sf_dir, "labels"))
    return docs if model is None else filter_texts(docs, lambda texts: (model.judge(texts) >= LEAST_QUALITY).tolist())


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near-duplicates."""
    groups = minhash.near_duplicates(docs)
    return docs.join(groups.where("doc_id != component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    return decontaminate.without_items(docs, table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret in the texts by a placeholder; the documents stay."""
    return secrets.masked(docs, secrets.fit(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id, n_tokens, ids, text``: token ids and the text that they decode to."""
    return bpe.round_trip(docs, tokenizer_file()).select("doc_id", F.size("ids").alias("n_tokens"), "ids", "text")


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark_items),
    ("secrets", mask_secrets),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, writing and rereading what each one keeps."""
    docs = table(spark, sf_dir, "documents")
    folder = fresh_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
