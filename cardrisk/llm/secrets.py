"""Secret scan: exact patterns for known kinds, and a linear-chain conditional random field for the rest.

The field tags every token of a document as the beginning of a secret, inside one, or outside. It
learns from the tokens that the patterns find and from made-up secrets of other kinds, set into the
documents, through features that do not name the kind: shape, neighbouring words and what the whole
document looks like.
"""

from __future__ import annotations

import random
import re
import string
from bisect import bisect_right
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import accumulate
from math import log2
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrisk.llm.frames import first_by_hash, map_slices, slices

#: kind, pattern, group whose length counts, least length; letters match in either case only in the first.
KINDS = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]{24,}"), 0, 24),
)
#: Holds in every text that one of KINDS matches.
ANY_KIND = r"""(?=[PSTApsta])(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]{6}|AKIA[A-Z0-9]{16}|[0-9a-f]{24}"""
#: How secrets occur that no pattern knows; the field learns from made-up ones in these places.
SECRET_PLACES = (
    "Authorization: Bearer {}", "authorization: bearer {}", "curl -H 'Authorization: Bearer {}'", "Bearer {}",
    "https://api.example.com/v1/items?key={}", "https://example.com/data?id=7&key={}&page=2", "https://example.com/get?auth={}",
    "https://admin:{}@db.example.com/main", "postgres://app:{}@10.0.0.5/main",
    "pwd={}", "pwd: {}", "user=admin;pwd={};", "PWD='{}'", 'auth="{}"', "private key: {}", "credential = {}",
)
#: Where the same words stand beside numbers that are no secrets.
PLAIN_PLACES = (
    "the key year was {} for all", "access since {} is free", "key: {}", "a private room for {} guests", "the secret of {} remains",
    "https://example.com/items?page={}", "https://example.com/news/{}", "id={}", "date: {}", "total = {}", "version {} is out", "call {} today",
    "https://shop.example.com/dp/{}", "https://www.example.com/product/{}?ref=home", "https://example.com/watch?v={}", "item {} in stock",
    "the key {} names a format", "key={}", "sku: {}", "the token {} is a name", "see {} for the auth module", "order {} has left",
)
#: Words that names of formats, modules and settings are made of.
NAMING = ("iso", "date", "format", "utf", "text", "module", "version", "layout", "index", "table", "user", "report", "config", "page", "section", "model")
EXAMPLES = 2000
BLOCK = 1 << 16  # tokens scored at once
#: A text falls apart into tokens and the whitespace between them.
PIECES = re.compile(r"[A-Za-z0-9+/_-]+|\s+|[^\sA-Za-z0-9+/_-]")
LEAST = 6
DIGIT = re.compile("[0-9]")
HINTS = {"password", "passwd", "pwd", "secret", "token", "key", "apikey", "api_key", "auth", "bearer", "credential", "private", "access"}
HINTED, WIDTH = 17, 32  # the feature that says whether one of HINTS stands before a token, and the number of features
OUTSIDE, BEGIN, INSIDE = range(3)
#: Words with a number behind them, or numbers, joined by marks: how people name things.
NAMED = re.compile(r"[+/_-]*(?:[A-Z]?[a-z]+[0-9]*|[0-9]+)(?:[+/_-]+(?:[A-Z]?[a-z]+[0-9]*|[0-9]+))*[+/_-]*", re.A)
#: Marks beside a token that the field looks at.
MARKS = {"=": 1, ":": 1, "'": 2, '"': 2, "@": 3, ".": 4}
#: Shapes of so many tokens are remembered, if they aren't longer than that.
KEPT, KEPT_LENGTH = 1 << 16, 64
#: Longer texts are learned from in pieces of so many characters; an example is set into so many characters of one.
PIECE, AROUND = 50_000, 4000

Span = tuple[int, int, int]


def known_spans(text: str) -> list[Span]:
    """``(start, end, kind number)`` of every whole match, leftmost first and not overlapping within a kind."""
    found = []
    for number, (_, pattern, group, least) in enumerate(KINDS):
        if number or "=" in text or ":" in text:
            found += [(m.start(), m.end(), number) for m in pattern.finditer(text) if len(m[group]) >= least]
    return sorted(found)


def overlapping(spans: list[Span]) -> Callable[[int, int], Span | None]:
    """Looks up the first of ``spans``, which are sorted by start, that overlaps a place."""
    ends = list(accumulate((s[1] for s in spans), max))

    def find(start: int, end: int) -> Span | None:
        at = bisect_right(ends, start)  # the first span that ends behind ``start``
        return spans[at] if at < len(spans) and spans[at][0] < end else None

    return find


def shape(t: str) -> bytes:
    """What a piece of text looks like by itself: whether it is a token, its place in MARKS, if it is one of HINTS, if it is long with a digit, and features."""
    if t.isspace():
        return bytes(4 + SHAPES)
    n = len(t)
    counts = [t.count(c) for c in set(t)]
    entropy = -sum(c / n * log2(c / n) for c in counts)
    if t.isascii() and t.isalpha() and (n == 1 or t[1:].islower()):  # most words
        kinds = ("u" if t[0].isupper() else "l") + "l" * (n - 1)
        turns = int(n > 1 and kinds[0] == "u")
    else:
        kinds = "".join("d" if c.isdigit() else "u" if c.isupper() else "l" if c.islower() else "-" for c in t)
        turns = sum(a != b for a, b in zip(kinds, kinds[1:]))
    digit = DIGIT.search(t) is not None
    return bytes([
        1, MARKS.get(t, 0), t.lower() in HINTS, n >= LEAST and digit,
        1, n >= 12, n >= 16, n >= 20, n >= 32, entropy > 2.5, entropy > 3.0, entropy > 3.5, turns >= 3, turns >= 6,
        "u" in kinds, "l" in kinds, "u" in kinds and "l" in kinds, "-" in kinds, kinds.count("d") * 2 > n,
        all(c in "0123456789abcdef" for c in t), n == 1, NAMED.fullmatch(t) is not None, n >= LEAST, digit,
    ])


SHAPES = 20
remembered = lru_cache(KEPT)(shape)


class Tokens(NamedTuple):
    """All tokens of a text. A run is a row of tokens without whitespace between them; a secret lies in one run."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray  # the first token of each run
    long: np.ndarray  # tokens of LEAST characters or more with a digit
    x: np.ndarray  # features, one row for each token

    def runs(self) -> Iterator[slice]:
        return map(slice, self.first.tolist(), [*self.first[1:].tolist(), len(self.start)])


def tokens(text: str) -> Tokens:
    """Every token of a text with what the field sees of it: its shape, its neighbours, and what the whole document looks like."""
    parts = PIECES.findall(text)
    number: dict[str, int] = {}
    which = np.array([number.setdefault(t, len(number)) for t in parts], np.int64)
    shapes = b"".join(remembered(t) if len(t) <= KEPT_LENGTH else shape(t) for t in number)
    table = np.frombuffer(shapes, np.uint8).reshape(-1, 4 + SHAPES)[which]
    ends = np.cumsum(np.array([len(t) for t in number], np.int64)[which])
    real = table[:, 0] == 1
    starts, ends, table = np.concatenate([[0], ends])[:-1][real], ends[real], table[real]
    n = len(table)
    if not n:
        return Tokens(starts, ends, starts, real[:0], np.zeros((0, WIDTH), bool))
    apart = np.concatenate([[True], starts[1:] != ends[:-1], [True]])  # whitespace or an end of the text before each token, and behind the last
    mark, hint, long = np.pad(table[:, 1], 1), np.pad(table[:, 2], (4, 0)), table[:, 3] == 1
    left, right = np.where(apart[:-1], 0, mark[:-2]), np.where(apart[1:], 0, mark[2:])
    x = np.empty((n, WIDTH), bool)
    x[:, :HINTED] = table[:, 4 : 4 + HINTED]
    x[:, HINTED] = hint[:n] | hint[1 : n + 1] | hint[2 : n + 2] | hint[3 : n + 3]
    around = [mark[:-2] == 1, left == 2, right == 2, (left == 3) | (right == 3), (left == 4) | (right == 4), apart[:-1], apart[1:]]
    document = [long.sum() > 1, long.sum() > 5, "=" in text, "@" in text]
    for i, column in enumerate([*around, *document], HINTED + 1):
        x[:, i] = column
    x[:, -(SHAPES - HINTED) :] = table[:, 4 + HINTED :]
    return Tokens(starts, ends, np.flatnonzero(apart[:-1]), long, x)


class Field:
    """A linear-chain conditional random field with dense token features."""

    def __init__(self, emit: np.ndarray, move: np.ndarray):
        self.emit, self.move = emit, move  # features x tags; tag before x tag

    @staticmethod
    def start() -> np.ndarray:
        return np.array([0.0, 0.0, -1e4])  # nothing is inside a secret that has not begun

    @staticmethod
    def allowed() -> np.ndarray:
        barred = np.zeros((3, 3))
        barred[OUTSIDE, INSIDE] = -1e4
        return barred

    @classmethod
    def fit(cls, runs: list[tuple[np.ndarray, np.ndarray]], rounds: int = 250, ridge: float = 1e-3) -> Field:
        """Maximum likelihood with a ridge penalty, by scaled gradient steps over ``(features, tags)`` runs."""
        width = runs[0][0].shape[1]
        emit, move = np.zeros((width, 3)), np.zeros((3, 3))
        by_length: dict[int, list] = {}
        for x, y in runs:
            by_length.setdefault(len(y), []).append((x, y))
        groups = [(np.stack([x for x, _ in g]), np.stack([y for _, y in g])) for g in by_length.values()]
        total = len(runs)
        seen_emit, seen_move = np.full_like(emit, 1e-8), np.full_like(move, 1e-8)
        for _ in range(rounds):
            up_emit, up_move = -ridge * emit, -ridge * move
            for x, y in groups:
                score, step = x @ emit, move + cls.allowed()
                n = x.shape[1]
                ahead, back = [score[:, 0] + cls.start()], [np.zeros_like(score[:, 0])]
                for k in range(1, n):
                    ahead.append(np.logaddexp.reduce(ahead[-1][:, :, None] + step, axis=1) + score[:, k])
                for k in range(n - 1, 0, -1):
                    back.insert(0, np.logaddexp.reduce(step + (score[:, k] + back[0])[:, None, :], axis=2))
                whole = np.logaddexp.reduce(ahead[-1], axis=1)
                for k in range(n):
                    share = np.exp(ahead[k] + back[k] - whole[:, None])
                    up_emit += x[:, k].T @ (np.eye(3)[y[:, k]] - share) / total
                    if k:
                        pair = np.exp(ahead[k - 1][:, :, None] + step + (score[:, k] + back[k])[:, None, :] - whole[:, None, None])
                        np.add.at(up_move, (y[:, k - 1], y[:, k]), 1 / total)
                        up_move -= pair.sum(0) / total
            seen_emit += up_emit**2
            seen_move += up_move**2
            emit += 0.5 * up_emit / np.sqrt(seen_emit)
            move += 0.5 * up_move / np.sqrt(seen_move)
        return cls(emit, move)

    def may_begin(self, x: np.ndarray) -> np.ndarray:
        """Whether each token could be part of a secret. Where no token of a run could, its most likely tags are all outside.

        Another tag changes the scores of at most two moves, each by no more than the best move is above staying outside.
        """
        gain = 2 * max(0.0, float(self.move.max() - self.move[OUTSIDE, OUTSIDE]))
        # Not a matrix product: its threads would compete with the other tasks for cores.
        blocks = [np.einsum("ij,jk->ik", x[i : i + BLOCK].astype(float), self.emit) for i in range(0, len(x), BLOCK)]
        return np.concatenate([b[:, 1:].max(axis=1) + gain >= b[:, OUTSIDE] for b in blocks]) if blocks else np.zeros(0, bool)

    def viterbi(self, x: np.ndarray) -> list[int]:
        """The most likely tags of one run."""
        score, step = x @ self.emit, self.move + self.allowed()
        best, came = score[0] + self.start(), []
        for k in range(1, len(x)):
            options = best[:, None] + step
            came.append(options.argmax(0))
            best = options.max(0) + score[k]
        tags = [int(best.argmax())]
        for before in reversed(came):
            tags.append(int(before[tags[-1]]))
        return tags[::-1]


def tagged(text: str) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
    """Training runs of a text: features, the tags that the known patterns give, and whether a token is long with a digit.

    Left out are runs of which nobody knows whether they are secret: found by a pattern but without a digit, or behind a word
    such as "key" and neither found nor plain words.
    """
    hits = sorted((m.start(group), m.end(group), i) for i, (_, p, group, least) in enumerate(KINDS) for m in p.finditer(text) if len(m[group]) >= least)
    found, known = tokens(text), overlapping(hits)
    if not len(found.start):
        return
    wordlike = ~found.long & found.x[:, -3]
    some = lambda of_tokens: np.logical_or.reduceat(of_tokens, found.first)
    rare, doubtful = some(found.long), some(found.x[:, HINTED] & found.x[:, -2] & ~wordlike)
    hit = np.zeros(len(rare), bool)
    for start, end, _ in hits:
        hit[np.searchsorted(found.start[found.first], start, side="right") - 1 : np.searchsorted(found.start[found.first], end)] = True
    looks = np.packbits(found.x, axis=1).view(f"V{WIDTH // 8}").ravel()
    seen = set()
    for i, run in enumerate(found.runs()):
        if hit[i] and rare[i]:
            hit_by = [known(s, e) for s, e in zip(found.start[run].tolist(), found.end[run].tolist())]
            tags = [OUTSIDE if h is None else INSIDE if k and hit_by[k - 1] == h else BEGIN for k, h in enumerate(hit_by)]
            yield found.x[run].astype(float), np.array(tags), True
        elif not hit[i] and not doubtful[i]:
            look = looks[run].tobytes()
            if rare[i] or look not in seen:
                seen.add(look)
                yield found.x[run].astype(float), np.zeros(run.stop - run.start, int), bool(rare[i])


def made_secret(r: random.Random) -> str:
    """A random credential: one run of characters, mostly with a digit, or three of them parted by dots."""
    if r.random() < 0.1:
        return "".join(r.choices(string.ascii_letters, k=r.randint(16, 44)))
    letters = r.choice([string.ascii_letters, string.ascii_lowercase, string.ascii_letters + "_-"])
    part = lambda n: "".join(r.choices(letters + string.digits * 2, k=n - 1)) + r.choice(string.digits)
    return ".".join(part(r.randint(16, 40)) for _ in range(3)) if r.random() < 0.15 else part(r.randint(8, 44))


def made_number(r: random.Random) -> str:
    """A date, count, version, telephone number, product id or name with a number."""
    n = r.randint
    return r.choice([
        f"{n(1900, 2030)}-{n(1, 12):02}-{n(1, 28):02}", str(n(100_000, 99_999_999)), f"{n(1900, 1999)}-{n(2000, 2030)}",
        f"version-{n(1, 9)}", f"{n(100, 999)}-{n(100, 999)}-{n(1000, 9999)}", f"chapter{n(1, 99)}", f"{n(10, 99)}-year-old",
        "B0" + "".join(r.choices(string.ascii_uppercase + string.digits, k=8)), f"{r.choice(string.ascii_uppercase) * 2}-{n(1000, 999_999)}",
        "-".join(r.choices(NAMING, k=n(1, 3))) + f"-{r.choice(NAMING)}{n(1, 9999)}", f"{r.choice(NAMING)}{n(1, 9999)}_{r.choice(NAMING)}_{r.choice(NAMING)}{n(1, 9)}",
    ])


def examples(texts: list[str], seed: int = 5) -> list[tuple[np.ndarray, np.ndarray]]:
    """Training runs of made-up secrets and plain numbers, each set between two words of one of ``texts``."""
    r, out = random.Random(seed), []
    for i in range(EXAMPLES):
        secret = i % 3 > 0
        before, after = r.choice(SECRET_PLACES if secret else PLAIN_PLACES).split("{}")
        value = made_secret(r) if secret else made_number(r)
        text = r.choice(texts)
        text = text[r.randrange(max(1, len(text) - AROUND)) :][:AROUND]
        at = text.find(" ", r.randrange(len(text)))
        at = len(text) if at < 0 else at
        start = at + 1 + len(before)
        end = start + len(value)
        whole = f"{text[:at]} {before}{value}{after} {text[at:]}"
        found = tokens(whole)
        for run in found.runs():
            places = list(zip(found.start[run].tolist(), found.end[run].tolist()))
            if places[0][0] < end and start < places[-1][1]:
                held = [secret and s < end and start < e for s, e in places]
                tags = [OUTSIDE if not h else INSIDE if k and held[k - 1] else BEGIN for k, h in enumerate(held)]
                out.append((found.x[run].astype(float), np.array(tags)))
    return out


def fit(docs: DataFrame, max_docs: int = 2000) -> Field | None:
    """Learn the field from documents, those with digits if there are any, first in a hash order of the text, and from made-up examples.

    At most ``max_docs`` documents are any, and as many more hold a match of a pattern, however rare
    these are; a text of more than ``PIECE`` characters counts as several. Numbers beside a word such as "key" that no pattern knows may be secrets or not, so only the
    examples teach about them. Gives None if there is no text.
    """
    text = F.col("text").cast("string")
    starts = F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1)), F.lit(PIECE))
    pieces = F.when(F.length(text) <= PIECE, F.array(text)).otherwise(F.transform(starts, lambda at: F.substring(text, at, F.lit(PIECE))))
    texts = docs.select(F.explode(pieces).alias("text")).where("text <> ''")
    first = lambda where=None: [row.text for row in first_by_hash(texts, "text", max_docs, where).toLocalIterator()]
    sample = first(F.col("text").rlike("[0-9]")) or first()
    if not sample:
        return None
    known = first(F.col("text").rlike(ANY_KIND))
    runs, plain = [], {}
    for text in dict.fromkeys(sample + known):
        for x, y, rare in tagged(text):
            if rare:
                runs.append((x, y))
            else:  # most of a text: runs that look alike count once
                plain[x.tobytes()] = x, y
    return Field.fit(runs + list(plain.values()) + examples(sample))


def spans(text: str, field: Field | None) -> list[Span]:
    """``(start, end, kind number)`` of all secrets of a text in order; what the field finds never overlaps a known one."""
    found = known_spans(text)
    if field is None:
        return found
    more: list[Span] = []
    found_in = tokens(text)
    likely = np.flatnonzero(field.may_begin(found_in.x))
    ends = np.append(found_in.first[1:], len(found_in.start))
    for i in np.unique(np.searchsorted(found_in.first, likely, side="right") - 1).tolist():
        run = slice(found_in.first[i], ends[i])
        for s, e, tag in zip(found_in.start[run].tolist(), found_in.end[run].tolist(), field.viterbi(found_in.x[run])):
            if tag == BEGIN:
                more.append((s, e, len(KINDS)))
            elif tag == INSIDE:
                more[-1] = (more[-1][0], e, len(KINDS))
    known = overlapping(found)
    return sorted(found + [m for m in more if known(m[0], m[1]) is None])


def scan(docs: DataFrame, field: Field | None) -> DataFrame:
    """``doc_id, secrets``: every secret of each whole text, in order, as ``(kind, start, end)``.

    Positions count code points, the end is exclusive, and a span covers the whole match. Kinds are
    ``assign``, ``access``, ``hex`` and ``tagged``; the last holds what the field finds beyond the
    patterns. One row per input row; a null or empty text has no secrets.
    """
    names = [k[0] for k in KINDS] + ["tagged"]

    def work(batch: pa.RecordBatch) -> dict:
        found = [[{"kind": names[k], "start": s, "end": e} for s, e, k in spans(t or "", field)] for t in batch.column("text").to_pylist()]
        return {"doc_id": batch.column("doc_id"), "secrets": found}

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return map_slices(rows, "doc_id long, secrets array<struct<kind string, start int, end int>>", work)


def masked(docs: DataFrame, field: Field | None, mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret replaced by ``mask``; all columns stay, and ``n_chars`` follows the text if there is one."""

    def hide(text: str | None) -> str | None:
        out, at = [], 0
        for start, end, _ in spans(text or "", field):
            if end > at:
                out += [text[at:start], mask] if start >= at else []
                at = end
        return "".join([*out, text[at:]]) if out else text

    def run(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                at = part.schema.get_field_index("text")
                yield part.set_column(at, part.schema.field(at), pa.array(map(hide, part.column("text").to_pylist()), part.schema.field(at).type))

    out = docs.mapInArrow(run, docs.schema)
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out
