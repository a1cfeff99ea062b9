"""Removes passages of words that have occurred before, in the same document or an earlier one.

Fixed-block anchors find them: texts are cut into blocks of ten words, and every run of ten words
in any document probes these blocks. A repeat of twenty words always covers a whole block of its
first copy. Around each hit, the repeat is then extended word by word to its exact ends.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cardrisk.llm.exchange import Places, documents, matched, n_buckets, runs
from cardrisk.llm.frames import map_slices
from cardrisk.llm.shingles import windows, word_hashes

WINDOW = 20
BLOCK = WINDOW // 2  # any WINDOW words hold a whole block of this size, wherever they start
TOP = np.uint32(1 << 31)


def split(text: str | None) -> list[bytes]:
    """Words between ASCII white space."""
    return (text or "").encode("utf-8", "replace").split()


def hashed(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, word counts, and the word hashes of all texts of a slice in a row."""
    lists = [word_hashes(split(t)) for t in batch.column("text").to_pylist()]
    return batch.column("doc_id").to_numpy(), np.array([len(x) for x in lists], np.int64), np.concatenate(lists)


def places(sizes: np.ndarray, length: int) -> np.ndarray:
    """Where a run of ``length`` words starts without leaving its document, over all words of a slice."""
    left = np.repeat(np.cumsum(sizes), sizes) - np.arange(sizes.sum())
    return np.flatnonzero(left >= length)


def anchors(batch: pa.RecordBatch) -> Places:
    """Every run of BLOCK words as a probe; the highest key bit says whether it is a block of its text."""
    ids, sizes, words = hashed(batch)
    at = places(sizes, BLOCK)
    keys = windows(words, BLOCK)[at] if len(at) else np.zeros(0, np.uint64)
    block = (at - np.repeat(np.cumsum(sizes) - sizes, sizes)[at]) % BLOCK == 0
    order, run, first = runs(keys)
    count = np.diff(np.append(first, len(keys)))
    has_block = np.logical_or.reduceat(block[order], first) if len(first) else np.zeros(0, bool)
    sort = np.argsort(order[first])
    once = order[first][sort]
    # Half of each hash is enough here: a false hit costs time and changes nothing.
    short = (keys[once] >> np.uint64(33)).astype(np.uint32) | np.where(has_block[sort], TOP, np.uint32(0))
    return Places(ids, sizes, keys[once], short, at[once], at[order[count[run] > 1]])


def hits(keys: np.ndarray, doc: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, int]:
    """Probes that meet a block of another slice, and those blocks."""
    order, run, first = runs(keys & ~TOP)
    count = np.diff(np.append(first, len(keys)))
    block = np.logical_or.reduceat((keys & TOP)[order] > 0, first)
    return np.sort(order[(count > 1)[run] & block[run]]), 0


def extended(batch: pa.RecordBatch) -> Places:
    """Every run of WINDOW words around a hit; only the first place of each goes on, later ones have matched."""
    ids, sizes, words = hashed(batch)
    near = np.zeros(len(words) + 1, np.int64)
    lists = batch.column("at")
    hit = lists.flatten().to_numpy() + np.repeat(np.cumsum(sizes) - sizes, lists.value_lengths().to_numpy())
    np.add.at(near, np.maximum(hit - (WINDOW - BLOCK), 0), 1)
    np.add.at(near, hit + 1, -1)
    at = places(sizes, WINDOW)
    at = at[np.cumsum(near)[at] > 0]
    keys = windows(words, WINDOW)[at] if len(at) else np.zeros(0, np.uint64)
    order, _, first = runs(keys, np.repeat(ids, sizes)[at], at)
    again = np.ones(len(at), bool)
    again[order[first]] = False
    return Places(ids, sizes, keys[~again], keys[~again], at[~again], at[again])


def later(keys: np.ndarray, doc: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, int]:
    """All places of a key but the first, by document and start."""
    order, _, first = runs(keys, doc, place)
    again = np.ones(len(keys), bool)
    again[order[first]] = False
    return np.flatnonzero(again), 0


def repeated(docs: DataFrame) -> DataFrame:
    """``doc_id, at``: where runs of WINDOW words start that also start earlier; documents without any are left out."""
    n = n_buckets(docs)
    return matched(docs.join(matched(docs, n, anchors, "u4", hits), "doc_id"), n, extended, "u8", later)


def without_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_removed, text``: each document without the words of repeated runs, joined by one space.

    Repeats are judged on the whole input, by document id and start. Null and empty texts have no
    words; rows without an id are left out. Ids should be unique: of rows that share one, each loses
    the places found in any of them.
    """
    docs = documents(docs)

    def work(batch: pa.RecordBatch) -> dict:
        out = {"doc_id": batch.column("doc_id"), "n_words": [], "n_removed": [], "text": []}
        for text, at in zip(batch.column("text").to_pylist(), batch.column("at")):
            words = split(text)
            if at.is_valid:
                cover = np.zeros(len(words) + WINDOW + 1, np.int64)
                starts = at.values.to_numpy()
                starts = starts[starts < len(words)]
                np.add.at(cover, starts, 1)
                np.add.at(cover, starts + WINDOW, -1)
                kept = [words[i] for i in np.flatnonzero(np.cumsum(cover)[: len(words)] == 0)]
            else:
                kept = words
            out["n_words"].append(len(words))
            out["n_removed"].append(len(words) - len(kept))
            out["text"].append(b" ".join(kept).decode())
        return out

    return map_slices(docs.join(repeated(docs), "doc_id", "left"), "doc_id long, n_words long, n_removed long, text string", work)
