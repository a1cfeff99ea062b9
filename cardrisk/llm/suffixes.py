"""Removes strings of bytes that also occur in an earlier document, by suffix arrays.

No single suffix array can hold a large corpus. Every 50-byte string holds an anchor, the 24 bytes
with the smallest hash in it, and equal strings hold the same one. Anchors that occur once need no
more work. Inside a copied passage an anchor stands in the same text everywhere, which a hash of that
text tells: all but the first document lose it. Only where the texts around an anchor differ, at the
ends of copies, does one of each go to a bucket, where an enhanced suffix array lists all maximal repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cardrisk.llm.exchange import Places, documents, matched, n_buckets, runs
from cardrisk.llm.frames import map_slices
from cardrisk.llm.shingles import MIX, scrambled
from cardrisk.session import stored

LENGTH, ANCHOR = 50, 24
STARTS = LENGTH - ANCHOR + 1  # strings around an anchor, by their first byte
PIECE = STARTS - 1 + LENGTH  # bytes that these strings cover
CHUNK, PART = 1 << 15, 1 << 13  # bytes and pieces worked on at once
OUTSIDE = 0xFF  # never a byte of UTF-8: stands for what lies beyond a document
RANDOM = np.random.default_rng(5).integers(0, 2**63, 256, dtype=np.uint64)
HALF = np.uint64(2**32 - 1)
NOBODY = np.iinfo(np.int64).max


def raw(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, sizes, and the bytes of all texts of a slice in a row."""
    texts = [t or b"" for t in batch.column("text").cast(pa.binary()).to_pylist()]
    return batch.column("doc_id").to_numpy(), np.array([len(t) for t in texts], np.int64), np.frombuffer(b"".join(texts), np.uint8)


def anchor_hashes(text: np.ndarray) -> np.ndarray:
    """A hash of the ANCHOR bytes from each position on, from hashes of 1, 2, 4, 8 and 16 bytes."""
    h = [RANDOM[text]]
    for size, mix in ((1, MIX[1]), (2, MIX[2]), (4, MIX[3]), (8, MIX[4])):
        h.append(h[-1][:-size] * mix + h[-1][size:])
    return scrambled(h[4][: len(text) - ANCHOR + 1] * MIX[5] + h[3][16:])


def sliding(x: np.ndarray, pick: np.ufunc) -> np.ndarray:
    """``pick`` over every STARTS neighbours."""
    size = 1
    while size * 2 <= STARTS:
        x = pick(x[:-size], x[size:])
        size *= 2
    return pick(x[: len(x) - (STARTS - size)], x[STARTS - size :])


def anchors_in(text: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the anchors of a text are, and their hashes. ``left`` counts the bytes from each one to its document's end."""
    h = anchor_hashes(text)
    least = sliding(h, np.minimum)
    least[left[: len(least)] < LENGTH] = 0  # no string of a document starts here
    edge = np.zeros(STARTS - 1, np.uint64)
    at = np.flatnonzero(sliding(np.concatenate([edge, least, edge]), np.maximum) == h)
    return at, h[at]


def around(text: np.ndarray, at: np.ndarray, before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """The PIECE bytes around each anchor; ``before`` and ``after`` count its document's bytes there, and the rest is OUTSIDE."""
    out = np.lib.stride_tricks.sliding_window_view(np.pad(text, (STARTS - 1, LENGTH), constant_values=OUTSIDE), PIECE)[at]
    edge = np.flatnonzero((before < STARTS - 1) | (after < LENGTH))
    column = np.arange(PIECE) - (STARTS - 1)
    out[edge] = np.where((column < -before[edge, None]) | (column >= after[edge, None]), OUTSIDE, out[edge])
    return out


def anchors(batch: pa.RecordBatch) -> Places:
    """The anchors of all strings of LENGTH bytes, by half a hash of their own and half a hash of the text around them.

    Where both are equal, only those of the first document go on; the others have matched.
    """
    ids, sizes, text = raw(batch)
    ends = np.cumsum(sizes)
    left = np.repeat(ends, sizes) - np.arange(len(text))
    parts = [(start, anchors_in(text[start : start + CHUNK + LENGTH - 1], left[start:])) for start in range(0, max(len(text) - LENGTH + 1, 0), CHUNK)]
    at = np.concatenate([np.zeros(0, np.int64), *(start + a for start, (a, _) in parts)])
    route = np.concatenate([np.zeros(0, np.uint64), *(h for _, (_, h) in parts)])
    at, once = np.unique(at, return_index=True)
    route = route[once]
    doc = np.searchsorted(ends, at, side="right")
    before, after = at - (ends - sizes)[doc], left[at]
    texts = [word_digest(around(text, *(x[i : i + PART] for x in (at, before, after)))) for i in range(0, len(at), PART)]
    keys = (route & ~HALF) | (np.concatenate([np.zeros(0, np.uint64), *texts]) & HALF)
    done = copies(keys, ids[doc])[0]
    return Places(ids, sizes, route[~done], keys[~done], at[~done], at[done])


def copies(keys: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether an earlier document has the same key, and whether there are other keys of the same anchor."""
    order, run, first = runs(keys, doc)
    later, several = np.zeros((2, len(keys)), bool)
    if len(keys):
        later[order] = doc[order] > doc[order[first]][run]
        own = keys[order[first]] & ~HALF
        same = own[1:] == own[:-1]
        several[order] = (np.append(same, False) | np.append(False, same))[run]
    return later, several


def repeated(keys: np.ndarray, doc: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Anchors that need no more work because an earlier document has all the text around them (1), and those that need some (0)."""
    later, several = copies(keys, doc)
    hit = np.flatnonzero(later | several)
    return hit, later[hit].astype(np.int32)


def pieces(batch: pa.RecordBatch) -> Places:
    """The text around every anchor that stands in different ones."""
    ids, sizes, text = raw(batch)
    ends = np.cumsum(sizes)
    lists = batch.column("at")
    found = np.sort(lists.flatten().to_numpy() + 2 * np.repeat(ends - sizes, lists.value_lengths().to_numpy()))
    done, at = (found[found % 2 == side] // 2 for side in (1, 0))
    doc = np.searchsorted(ends, at, side="right")
    texts = around(text, at, at - (ends - sizes)[doc], ends[doc] - at)
    return Places(ids, sizes, digest(texts[:, STARTS - 1 : LENGTH]), texts.view(f"V{PIECE}").ravel(), at, done)


def word_digest(rows: np.ndarray) -> np.ndarray:
    """A hash of each row of PIECE bytes, four bytes at a time."""
    words = rows.view(np.uint32)
    total = np.zeros(len(rows), np.uint64)
    for k in range(words.shape[1]):
        total += scrambled(words[:, k] * MIX[20 + k] + MIX[k])
    return scrambled(total)


def digest(rows: np.ndarray) -> np.ndarray:
    """A hash of each row of bytes."""
    total = np.zeros(len(rows), np.uint64)
    for k in range(rows.shape[1]):
        total = total * MIX[6] + RANDOM[rows[:, k]]
    return scrambled(total)


def string_hashes(text: np.ndarray) -> np.ndarray:
    """A hash of the LENGTH bytes from each of the first STARTS columns on, for rows of PIECE bytes."""
    h = [RANDOM[text]]
    for i, size in enumerate((1, 2, 4, 8, 16)):
        h.append(h[-1][:, :-size] * MIX[10 + i] + h[-1][:, size:])
    return scrambled((h[5][:, :STARTS] * MIX[15] + h[4][:, 32 : 32 + STARTS]) * MIX[16] + h[1][:, 48 : 48 + STARTS])


def maximal_repeats(suffixes: np.ndarray, before: np.ndarray, least: int) -> Iterator[tuple[int, np.ndarray]]:
    """``(length, occurrences)`` of every maximal repeat of at least ``least`` bytes.

    ``suffixes`` holds one suffix a row, filled up with OUTSIDE; ``before`` the byte before each, OUTSIDE
    where there is none. Occurrences are all rows that begin with the repeat. The suffixes are sorted, and
    a scan of the common prefixes of neighbours keeps a stack of open intervals. An interval is maximal to
    the right when it closes, and to the left if its occurrences follow different bytes.
    """
    order = np.argsort(np.ascontiguousarray(suffixes).view(f"S{suffixes.shape[1]}").ravel(), kind="stable")
    rows = suffixes[order]
    apart = (rows[1:] != rows[:-1]) | (rows[1:] == OUTSIDE)
    common = np.where(apart.any(axis=1), apart.argmax(axis=1), rows.shape[1])
    before = before[order]
    # Changes of the byte before, counted up to each row, tell whether an interval follows different bytes.
    turns = np.concatenate([[0], np.cumsum((before[1:] != before[:-1]) | (before[1:] == OUTSIDE))]).tolist()
    stack: list[tuple[int, int]] = []
    last = -1
    for i in np.flatnonzero(common >= least).tolist():
        if i != last + 1:
            yield from closed(stack, 0, last + 1, turns, order)
        yield from open_at(stack, int(common[i]), i, turns, order)
        last = i
    yield from closed(stack, 0, last + 1, turns, order)


def open_at(stack: list[tuple[int, int]], length: int, row: int, turns: list[int], order: np.ndarray):
    """Close longer intervals, then open one of ``length`` from the earliest row that shares as much."""
    start = row
    while stack and stack[-1][0] > length:
        start = stack[-1][1]
        yield from closed(stack, stack[-1][0] - 1, row, turns, order)
    if not stack or stack[-1][0] < length:
        stack.append((length, start))


def closed(stack: list[tuple[int, int]], length: int, end: int, turns: list[int], order: np.ndarray):
    """Take intervals longer than ``length`` off the stack; they reach to row ``end``."""
    while stack and stack[-1][0] > length:
        long, start = stack.pop()
        if turns[end] > turns[start]:
            yield long, order[start : end + 1]


def overlaps(keys: np.ndarray, doc: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each piece, the runs of bytes that also occur in an earlier document: first byte * 128 + length."""
    text = keys.view(np.uint8).reshape(-1, PIECE)
    # Strings only repeat between pieces with the same anchor, so the bucket is done in parts by anchor.
    part = digest(text[:, STARTS - 1 : LENGTH]) % np.uint64(-(-len(text) // PART))
    order = np.argsort(part, kind="stable")
    found = [shared_runs(text[rows], doc[rows], rows) for rows in np.split(order, np.flatnonzero(np.diff(part[order])) + 1)]
    row, code = (np.concatenate(x) for x in zip(*found))
    order = np.argsort(row, kind="stable")
    return row[order], code[order]


def shared_runs(text: np.ndarray, doc: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same for pieces known by ``number``."""
    order, run, first = runs(digest(text), doc)
    kind = np.empty(len(text), np.int64)
    kind[order] = run
    text, owner = text[order[first]], doc[order[first]]
    # The first document that holds each string, by piece and start.
    inside = text != OUTSIDE
    low, high = inside.argmax(axis=1), PIECE - inside[:, ::-1].argmax(axis=1)
    starts = np.arange(STARTS)
    whole = (starts >= low[:, None]) & (starts + LENGTH <= high[:, None])
    holder = np.where(whole, owner[:, None], NOBODY)
    # Strings of one piece alone repeat nothing. Where all copies of a string follow the same byte, the
    # maximal repeats that hold it begin further left. Only the other strings enter the suffix array.
    hashes = string_hashes(text)[whole]
    piece, start = np.nonzero(whole)
    padded = np.pad(text, ((0, 0), (1, PIECE)), constant_values=OUTSIDE)
    order, run, first = runs(hashes)
    before = padded[piece, start][order]
    count = np.diff(np.append(first, len(hashes)))
    least, most = (pick.reduceat(before, first) if len(first) else before for pick in (np.minimum, np.maximum))
    shared = np.sort(order[((count > 1) & ((least != most) | (most == OUTSIDE)))[run]])
    if len(shared):
        piece, start = piece[shared], start[shared]
        suffixes = np.lib.stride_tricks.sliding_window_view(padded, PIECE, axis=1)[piece, start + 1]
        for length, rows in maximal_repeats(suffixes, padded[piece, start], LENGTH):
            p, s = piece[rows], start[rows]
            earliest = owner[p].min()
            at = p[:, None], s[:, None] + np.arange(length - LENGTH + 1)
            holder[at] = np.minimum(holder[at], earliest)
    covered = np.pad((holder[kind] < doc[:, None]).astype(np.int8), ((0, 0), (1, 1)))
    edge = np.diff(covered, axis=1)
    row, low = np.nonzero(edge == 1)
    high = np.nonzero(edge == -1)[1]
    return number[row], low * 128 + (high - low + LENGTH - 1)


def earlier_strings(docs: DataFrame) -> DataFrame:
    """``doc_id, at``: runs of bytes covered by strings of earlier documents, as ``anchor * 4096 + start * 128 + length``, the
    start counted from STARTS - 1 bytes before the anchor."""
    n = n_buckets(docs)
    known = stored(matched(docs, n, anchors, "u8", repeated, scale=2, whole=1), "anchors")
    return matched(docs.join(known, "doc_id"), 2 * n, pieces, f"V{PIECE}", overlaps, scale=4096, whole=PIECE)


def without_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept``: each document's UTF-8 bytes without those repeats.

    A byte goes if a string of LENGTH bytes covers it that also starts in a document with a smaller id;
    this is judged on the whole input. Null and empty texts have no bytes; rows without an id are left
    out. Ids should be unique: of rows that share one, each loses the places found in any of them.
    """
    docs = documents(docs)

    def work(batch: pa.RecordBatch) -> dict:
        out = {"doc_id": batch.column("doc_id"), "n_bytes": [], "n_removed": [], "n_spans": [], "kept": []}
        for text, at in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("at")):
            text = np.frombuffer(text or b"", np.uint8)
            gone = np.zeros(len(text), bool)
            if at.is_valid:
                code = at.values.to_numpy()
                start = code // 4096 - (STARTS - 1) + code % 4096 // 128
                cover = np.zeros(len(text) + 1, np.int64)
                np.add.at(cover, np.clip(start, 0, len(text)), 1)
                np.add.at(cover, np.clip(start + code % 128, 0, len(text)), -1)
                gone = np.cumsum(cover)[:-1] > 0
            out["n_bytes"].append(len(text))
            out["n_removed"].append(int(gone.sum()))
            out["n_spans"].append(int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()))
            out["kept"].append(text[~gone].tobytes())
        return out

    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    return map_slices(docs.join(earlier_strings(docs), "doc_id", "left"), schema, work)
