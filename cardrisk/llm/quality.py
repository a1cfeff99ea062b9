"""Quality classifier: kernel ridge regression over document statistics, with calibrated scores.

Random Fourier features stand for a Gaussian kernel. Each partition sums its part of the normal
equations; the sums are as large as the number of features squared, whatever the number of rows.
An isotonic fit turns the raw scores into probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrisk.llm.frames import map_slices, training_labels

BYTES = np.arange(256)
CLASSES = np.stack(
    [
        np.isin(BYTES, list(b"abcdefghijklmnopqrstuvwxyz")),
        np.isin(BYTES, list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")),
        np.isin(BYTES, list(b"0123456789")),
        np.isin(BYTES, list(b".,;:?'\"-()")),
        np.isin(BYTES, list(b"!")),
        np.isin(BYTES, list(b"#$%&*+/<=>@[\\]^_`{|}~")),
        np.isin(BYTES, list(b"|")),
        np.isin(BYTES, list(b" \t\r")),
        np.isin(BYTES, list(b"\n")),
        BYTES >= 128,
    ]
).astype(float)
WIDTH = len(CLASSES) + 6


def statistics(text: str) -> np.ndarray:
    """Shares of character classes, word and line repetition, word length and size of a text."""
    raw = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    if not len(raw):
        return np.zeros(WIDTH)
    words, lines = text.split(), text.split("\n")
    n = max(len(words), 1)
    return np.concatenate(
        [
            np.sqrt(CLASSES @ np.bincount(raw, minlength=256) / len(raw)),
            [
                len(set(words)) / n,
                sum(map(str.__eq__, words, words[1:])) / n,
                len(set(lines)) / len(lines),
                min(len(raw) / n, 40) / 10,
                np.log1p(n) / 5,
                np.log1p(len(lines)) / 5,
            ],
        ]
    )


@dataclass(frozen=True)
class Model:
    """Scaling of the statistics, random frequencies, ridge weights, and the calibration curve."""

    mean: np.ndarray
    scale: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    calibrated: np.ndarray

    def expand(self, x: np.ndarray) -> np.ndarray:
        """Random Fourier features of statistics, and a constant."""
        z = np.clip((x - self.mean) / self.scale, -6, 6)
        waves = np.cos(z @ self.frequencies + self.phases) * np.sqrt(2 / len(self.phases))
        return np.column_stack([waves, np.ones(len(x))])

    def predict(self, x: np.ndarray) -> np.ndarray:
        return np.interp(self.expand(x) @ self.weights, self.raw, self.calibrated)

    def judge(self, texts: list[str | None]) -> np.ndarray:
        """Scores of whole texts, from 0 to 1."""
        return np.clip(self.predict(np.stack([statistics(t or "") for t in texts])), 0, 1) if texts else np.zeros(0)


def isotonic(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The non-decreasing sequence nearest to ``values`` by weighted squares, by pooling neighbours that fall."""
    pools: list[list[float]] = []
    for v, n in zip(values, sizes):
        pools.append([v, n, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            v2, n2, k2 = pools.pop()
            v1, n1, k1 = pools[-1]
            pools[-1] = [(v1 * n1 + v2 * n2) / (n1 + n2), n1 + n2, k1 + k2]
    return np.repeat([p[0] for p in pools], [int(p[2]) for p in pools])


def fit(
    docs: DataFrame, labels: DataFrame, max_docs: int = 20_000, features: int = 160, width: float = 4.0,
    ridge: float = 1e-3, bins: int = 200, seed: int = 7,
) -> Model | None:
    """Fit on at most ``max_docs`` labelled documents that are not held out.

    ``width`` is the kernel's width in standard deviations of the statistics. Gives None if no
    labelled row is left to learn from.
    """
    sample = training_labels(labels, "quality", max_docs)  # at most max_docs ids: safe to broadcast
    known = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(sample), "doc_id")
    rows = described(known, "label").select("x", F.col("label").cast("double").alias("y")).cache()
    try:
        at = lambda f: F.array(*[f(F.col("x")[i]) for i in range(WIDTH)])
        first = rows.agg(F.count("*").alias("n"), at(F.avg).alias("mean"), at(F.stddev_pop).alias("scale")).first()
        if not first.n:
            return None
        rng = np.random.default_rng(seed)
        blank = Model(
            np.array(first.mean), np.maximum(first.scale, 1e-3), rng.normal(0, 1 / width, (WIDTH, features)),
            rng.uniform(0, 2 * np.pi, features), np.zeros(features + 1), np.array([0.0]), np.array([0.0]),
        )
        gram = sums(rows, blank)
        n = features + 1
        weights = np.linalg.solve(gram[:, :n] + ridge * first.n * np.eye(n) / n, gram[:, n])
        raw = Model(**{**blank.__dict__, "weights": weights, "raw": np.array([-9.0, 9.0]), "calibrated": np.array([-9.0, 9.0])})
        points = (
            predicted(rows, raw, "y").groupBy(F.round(F.col("score") * bins).alias("bin"))
            .agg(F.avg("score").alias("score"), F.avg("y").alias("y"), F.count("*").alias("n")).orderBy("bin").collect()
        )
        # One more document of each kind at either end keeps scores off 0 and 1.
        curve = isotonic(np.array([(p.y * p.n + 0.5 * (1 / len(points))) / (p.n + 1 / len(points)) for p in points]), np.array([p.n for p in points], float))
        return Model(**{**raw.__dict__, "raw": np.array([p.score for p in points]), "calibrated": curve})
    finally:
        rows.unpersist()


def sums(rows: DataFrame, model: Model) -> np.ndarray:
    """The normal equations of all rows: every partition adds up its own, Spark adds the partitions."""
    n = len(model.phases) + 1

    def part(batches):
        total = np.zeros((n, n + 1))
        for batch in batches:
            x = np.stack(batch.column("x").to_numpy(zero_copy_only=False)) if batch.num_rows else np.zeros((0, WIDTH))
            z = model.expand(x)
            total += z.T @ np.column_stack([z, batch.column("y").to_numpy()])
        yield pa.RecordBatch.from_pydict({"i": pa.array(range(n), pa.int32()), "v": pa.array(list(total), pa.list_(pa.float64()))})

    added = rows.mapInArrow(part, "i int, v array<double>").groupBy("i").agg(F.array(*[F.sum(F.col("v")[k]) for k in range(n + 1)]).alias("v"))
    return np.array([r.v for r in sorted(added.collect(), key=lambda r: r.i)])


def described(docs: DataFrame, *keep: str) -> DataFrame:
    """``doc_id, x`` and the columns ``keep``: the statistics of every whole text."""
    kinds = dict(docs.dtypes)

    def work(batch: pa.RecordBatch) -> dict:
        return {"x": [statistics(t or "") for t in batch.column("text").to_pylist()]} | {k: batch.column(k) for k in ("doc_id", *keep)}

    schema = ", ".join(["doc_id long", *(f"{k} {kinds[k]}" for k in keep), "x array<double>"])
    return map_slices(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), *keep), schema, work)


def predicted(rows: DataFrame, model: Model, *keep: str) -> DataFrame:
    """The columns ``keep`` and ``score`` for rows of statistics ``x``."""

    def run(batches):
        for batch in batches:
            if batch.num_rows:
                x = np.stack(batch.column("x").to_numpy(zero_copy_only=False))
                yield pa.RecordBatch.from_arrays([*(batch.column(k) for k in keep), pa.array(model.predict(x))], names=[*keep, "score"])

    kinds = dict(rows.dtypes)
    return rows.select("x", *keep).mapInArrow(run, ", ".join([*(f"{k} {kinds[k]}" for k in keep), "score double"]))


def score(docs: DataFrame, model: Model | None) -> DataFrame:
    """``doc_id, score``: the probability that each whole text is of good quality; 0.5 where no model could be fitted.

    One row per input row. Null and empty texts are scored by their statistics, which are all zero.
    """

    def work(batch: pa.RecordBatch) -> dict:
        texts = batch.column("text").to_pylist()
        return {"doc_id": batch.column("doc_id"), "score": model.judge(texts) if model else np.full(len(texts), 0.5)}

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return map_slices(rows, "doc_id long, score double", work)
