"""Byte-pair encoding and decoding of whole documents.

A byte pair that occurs inside no vocabulary token can never lie inside a token of an encoding, so
a text may be cut there for certain. The fragments between such cuts repeat a lot: each distinct
one is encoded once, on its own, and the encodings are joined.
"""

from __future__ import annotations

import json
import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrisk.llm.frames import map_slices

SPACES = b" \t\n\r\x0b\x0c"
#: White space outside ASCII, as UTF-8. The encoder looks ahead after white space, so no cut may follow one of these.
WIDE_SPACES = re.compile("|".join("\x85 \xa0 \u1680 \u2028 \u2029 \u202f \u205f \u3000".split(" ") + [chr(c) for c in range(0x2000, 0x200B)]).encode())
#: How byte-level encoders split a text into words before merging.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Memory for encoded fragments in each worker, what an entry takes beside its bytes, and the longest fragment that is kept.
CACHE_BYTES, ENTRY_BYTES, LONGEST_KEPT = 32 << 20, 150, 512


def byte_alphabet() -> dict[str, int]:
    """The printable characters that stand for bytes in a byte-level vocabulary."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Codec:
    """Encodes and decodes with one byte-level tokenizer file, whose ids follow the order of its merges."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as f:
            content = json.load(f)
        vocabulary = content["model"]["vocab"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in content["model"]["merges"]]
        if any(vocabulary[a + b] != 256 + i for i, (a, b) in enumerate(merges)):
            raise ValueError(f"the token ids in {path} do not follow the order of the merges")
        alphabet = byte_alphabet()
        ranks = {bytes(alphabet[c] for c in token): i for token, i in vocabulary.items()}
        self.added = {t["content"]: t["id"] for t in content["added_tokens"]}
        ranks = {token: i for token, i in ranks.items() if i not in self.added.values()}
        self.pieces = tiktoken.Encoding("pieces", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.tokens = [b""] * (max([*ranks.values(), *self.added.values()]) + 1)
        for token, i in ranks.items():
            self.tokens[i] = token
        for token, i in self.added.items():
            self.tokens[i] = token.encode()
        self.split_added = re.compile("(" + "|".join(map(re.escape, self.added)) + ")") if self.added else None
        self.lengths = np.array([len(t) for t in self.tokens], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.flat = np.frombuffer(b"".join(self.tokens), np.uint8)
        self.cuts = self.certain_cuts()
        self.cache: dict[bytes, bytes] = {}
        self.cached = 0

    def certain_cuts(self) -> np.ndarray:
        """For each byte pair (first * 256 + second), whether a text is always cut between the two.

        The pair lies in no token, so no merge can span it. The word pattern must also go on alike when
        it starts afresh there. It does where the pair ends a word: a letter or digit before white space
        or punctuation, or punctuation before white space. It does too before any character outside
        ASCII, as a word of letters, digits or marks may be cut in two, but for what follows white space.
        """
        inside = np.zeros(65536, bool)
        for token in self.tokens:
            t = np.frombuffer(token, np.uint8).astype(np.int64)
            inside[t[:-1] * 256 + t[1:]] = True
        first, second = np.divmod(np.arange(65536), 256)
        alphanumeric = np.array([chr(b).isalnum() and b < 128 for b in range(256)])
        space = np.isin(np.arange(256), list(SPACES))
        ends = alphanumeric[first] | space[second] | ((first >= 128) & (second != ord("'")))
        starts = second >= 0xC0  # the first byte of a character outside ASCII
        return ~inside & ~space[first] & (starts | ends & ~alphanumeric[second] & (second < 128))

    def fragments(self, text: str) -> list[bytes]:
        raw = text.encode("utf-8", "replace")
        if len(raw) < 2:
            return [raw] if raw else []
        b = np.frombuffer(raw, np.uint8)
        cut = self.cuts[b[:-1].astype(np.uint16) * np.uint16(256) + b[1:]]
        if not text.isascii():
            cut[[m.end() - 1 for m in WIDE_SPACES.finditer(raw, 0, len(raw) - 1)]] = False
        at = (np.flatnonzero(cut) + 1).tolist()
        return [raw[i:j] for i, j in zip([0, *at], [*at, len(raw)])]

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text; an added token's own string stands for its id."""
        if self.split_added and any(t in text for t in self.added):
            parts = [p for p in self.split_added.split(text) if p]
            return np.concatenate([np.array([self.added[p]], np.int32) if p in self.added else self.encode_plain(p) for p in parts])
        return self.encode_plain(text)

    def encode_plain(self, text: str) -> np.ndarray:
        known = self.cache.get
        return np.frombuffer(b"".join([known(f) or self.encode_fragment(f) for f in self.fragments(text)]), np.int32)

    def encode_fragment(self, fragment: bytes) -> bytes:
        ids = array("i", self.pieces.encode_ordinary(fragment.decode())).tobytes()
        if len(fragment) <= LONGEST_KEPT:
            if self.cached > CACHE_BYTES:
                self.cache.clear()
                self.cached = 0
            self.cache[fragment] = ids
            self.cached += len(fragment) + len(ids) + ENTRY_BYTES
        return ids

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids. Bytes that are no valid UTF-8 become U+FFFD; unknown ids give nothing."""
        ids = ids[(ids >= 0) & (ids < len(self.tokens))]
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        total = int(ends[-1]) if len(ends) else 0
        at = np.repeat(self.starts[ids] - (ends - lengths), lengths) + np.arange(total)
        return self.flat[at].tobytes().decode("utf-8", "replace")


@lru_cache(maxsize=2)
def codec(path: str) -> Codec:
    return Codec(path)


def joined(ids: list[np.ndarray]) -> pa.ListArray:
    """The token ids of several texts as one Arrow column."""
    return pa.ListArray.from_arrays(np.cumsum([0, *map(len, ids)]).astype(np.int32), np.concatenate(ids))


def encode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id, ids``: the token ids of every whole text; a null or empty text has none.

    One row per input row, repeated rows and null ids included. ``tokenizer_path`` must be readable
    on every executor.
    """

    def work(batch: pa.RecordBatch) -> dict:
        return {"doc_id": batch.column("doc_id"), "ids": joined([codec(tokenizer_path).encode(t or "") for t in batch.column("text").to_pylist()])}

    return map_slices(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")), "doc_id long, ids array<int>", work)


def decode(tokens: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id, ids, text``: the text that each row's token ids stand for; null ids give an empty text."""

    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                rows = part.column("ids")
                texts = [codec(tokenizer_path).decode(r.values.to_numpy() if r.is_valid else np.zeros(0, np.int32)) for r in rows]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), rows, pa.array(texts, pa.string())], names=["doc_id", "ids", "text"])

    return tokens.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, text string")


def round_trip(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id, ids, text``: what :func:`decode` gives for the result of :func:`encode`.

    Both steps run in one pass, so a task needs one Python worker with one copy of the vocabulary, not two.
    """

    def work(batch: pa.RecordBatch) -> dict:
        ids = [codec(tokenizer_path).encode(t or "") for t in batch.column("text").to_pylist()]
        return {"doc_id": batch.column("doc_id"), "ids": joined(ids), "text": [codec(tokenizer_path).decode(x) for x in ids]}

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return map_slices(rows, "doc_id long, ids array<int>, text string", work)
