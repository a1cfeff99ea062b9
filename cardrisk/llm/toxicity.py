"""Toxicity scores from a weighted lexicon.

Texts are folded first: case, look-alike letters of other scripts, and digits written for letters.
The lexicon holds word beginnings that labelled toxic documents use far more than others, in any
language, weighted by their log odds. One Aho-Corasick pass finds all of them.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrisk.llm.frames import map_slices, training_labels

#: Digits and signs written for letters.
DIGITS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a"}
#: Cyrillic and Greek letters that look like Latin ones.
LOOKALIKES = dict(zip("авеіјкмнорсѕтухԁαβεικνορτυχ", "abeijkmhopcstyxdabeiknoptux"))
#: Harmless phrases that contain a word of insult; hits inside them do not count.
EXCEPTIONS = ("trash can", "trash bin", "trash bag", "clown fish", "white trash bag", "circus clown", "sore loser rule")

ASCII = bytes(
    ord(DIGITS.get(chr(b), chr(b))) if chr(b).isalpha() or chr(b) in DIGITS or b >= 128 else ord(" ") for b in range(256)
)
FOREIGN = re.compile(f"[{''.join(LOOKALIKES)}]")
FOREIGN_TABLE = str.maketrans(LOOKALIKES)


def fold_text(text: str) -> str:
    """Lower-case words of letters, each after a space, with look-alikes and digit spellings undone."""
    text = text.lower()
    if FOREIGN.search(text):
        text = text.translate(FOREIGN_TABLE)
    return " " + text.encode("utf-8", "replace").translate(ASCII).decode() + " "


def beginnings(folded: str) -> set[str]:
    """Beginnings of 4 to 8 letters of the words in a folded text; shorter words as a whole."""
    out = set()
    for w in set(folded.split()):
        if len(w) < 4:
            out.add(f" {w} ")
        else:
            out.update(f" {w[:n]}" for n in range(4, min(len(w), 8) + 1))
    return out


@dataclass(frozen=True)
class Lexicon:
    """Weighted patterns over folded text, exception phrases, and the fitted link to a probability."""

    weights: dict[str, float]
    exceptions: tuple[str, ...] = EXCEPTIONS
    link: tuple[float, float, float] = (-3.0, 1.0, 1.0)

    def automaton(self):
        import ahocorasick

        found = ahocorasick.Automaton()
        for pattern, weight in self.weights.items():
            found.add_word(pattern, (len(pattern), weight))
        for phrase in self.exceptions:
            found.add_word(f" {phrase} ", (len(phrase) + 2, 0.0))
        found.make_automaton()
        return found


@lru_cache(maxsize=2)
def automaton(patterns: tuple, exceptions: tuple):
    return Lexicon(dict(patterns), exceptions).automaton()


def measure(text: str, found) -> tuple[float, float]:
    """Total weight of the hits outside exception phrases, and that weight for the text's length; both in logs."""
    folded = fold_text(text)
    if not len(found):
        return 0.0, 0.0
    hits, spared = {}, []
    for end, (length, weight) in found.iter(folded):
        start = end - length + 1
        if weight:
            hits[start] = max(hits.get(start, 0.0), weight)  # one word counts once, by its best pattern
        else:
            spared.append((start, end))
    total = sum(w for s, w in hits.items() if not any(a <= s < b for a, b in spared))
    return float(np.log1p(total)), float(np.log1p(100 * total / (folded.count(" ") + 20)))


def fit_link(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2, rounds: int = 30) -> np.ndarray:
    """Logistic regression by Newton steps; the first weight is the intercept."""
    x = np.column_stack([np.ones(len(x)), x])
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x.T * (p * (1 - p))) @ x + ridge * np.eye(len(w)), x.T @ (y - p) - ridge * w)
    return w


def fit(
    docs: DataFrame, labels: DataFrame, max_docs: int = 8000, least_docs: int = 6, least_weight: float = 2.5,
    max_patterns: int = 5000, exceptions: tuple[str, ...] = EXCEPTIONS,
) -> Lexicon:
    """Learn a lexicon from at most ``max_docs`` labelled documents that are not held out.

    A word beginning enters if at least ``least_docs`` toxic documents hold it and its log odds reach
    ``least_weight``; a longer one only if no beginning of it is in already. Without labelled rows of
    both kinds the lexicon is empty and every score is low.
    """
    sample = training_labels(labels, "toxic", max_docs)  # at most max_docs ids: safe to broadcast
    known = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).join(F.broadcast(sample), "doc_id")

    def count(batches):
        seen = (Counter(), Counter())
        for batch in batches:
            for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist()):
                seen[label > 0].update(beginnings(fold_text(text)))
        terms = [t for t in seen[1]]
        yield pa.RecordBatch.from_pydict(
            {"term": pa.array(terms, pa.string()), "toxic": pa.array([seen[1][t] for t in terms], pa.int64()), "clean": pa.array([0] * len(terms), pa.int64())}
        )
        terms = [t for t in seen[0]]
        yield pa.RecordBatch.from_pydict(
            {"term": pa.array(terms, pa.string()), "toxic": pa.array([0] * len(terms), pa.int64()), "clean": pa.array([seen[0][t] for t in terms], pa.int64())}
        )

    totals = {r.toxic: r["count"] for r in sample.groupBy((F.col("label") > 0).alias("toxic")).count().collect()}
    n_toxic, n_clean = totals.get(True, 0), totals.get(False, 0)
    if not n_toxic or not n_clean:
        return Lexicon({}, exceptions)
    share = lambda column, n: (F.col(column) + 0.5) / F.lit(n + 1.0)
    terms = (
        known.mapInArrow(count, "term string, toxic long, clean long")
        .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where(F.col("toxic") >= least_docs)
        .withColumn("weight", F.log(share("toxic", n_toxic) / share("clean", n_clean)))
        .where(F.col("weight") >= least_weight)
        .orderBy(F.desc(F.col("weight") * F.col("toxic")), "term").limit(max_patterns).collect()
    )
    weights: dict[str, float] = {}
    for r in sorted(terms, key=lambda r: (len(r.term), r.term)):
        if not any(r.term[:n] in weights for n in range(4, len(r.term))):
            weights[r.term] = float(r.weight)
    measured = measures(known, Lexicon(weights, exceptions), "label").collect()
    x = np.array([[r.total, r.rate] for r in measured]).reshape(-1, 2)
    link = fit_link(x, np.array([r.label > 0 for r in measured], float))
    return Lexicon(weights, exceptions, tuple(map(float, link)))


def measures(docs: DataFrame, lexicon: Lexicon, *keep: str) -> DataFrame:
    """``doc_id, total, rate`` and the columns ``keep`` for every whole text."""
    patterns, exceptions = tuple(lexicon.weights.items()), lexicon.exceptions
    kinds = dict(docs.dtypes)

    def work(batch: pa.RecordBatch) -> dict:
        found = automaton(patterns, exceptions)
        x = np.array([measure(t or "", found) for t in batch.column("text").to_pylist()]).reshape(-1, 2)
        return {"total": x[:, 0], "rate": x[:, 1]} | {k: batch.column(k) for k in ("doc_id", *keep)}

    schema = ", ".join(["doc_id long", *(f"{k} {kinds[k]}" for k in keep), "total double", "rate double"])
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), *keep)
    return map_slices(rows, schema, work)


def score(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``doc_id, score``: the probability that each whole text is toxic. Null and empty texts score like clean ones."""
    a, b, c = lexicon.link
    return measures(docs, lexicon).select(
        "doc_id", (1 / (1 + F.exp(-(F.lit(a) + F.lit(b) * F.col("total") + F.lit(c) * F.col("rate"))))).alias("score")
    )
