"""Repair of the turns of conversations at the least cost.

A repaired conversation is empty, or a system turn may open it and then user and assistant take turns,
the assistant last. Turns can be kept, given another role or deleted, and empty ones inserted. The
cheapest edits are found by iterative-deepening A*: a depth-first search in the alphabetical order of
the edits, under a cost bound that rises until a path fits. A table remembers for each state which
budget has failed, so the first path that is accepted is the cheapest and, among equals, the first by alphabet.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DELETE, INSERT, RENAME, TRUNCATED = 2, 5, 1, 5
WHITE = " \t\n\x0b\x0c\r"
NAMES = {"u": "user", "a": "assistant"}
#: Turns searched at once. Longer conversations are searched in parts, for every role before and after a part.
PART = 16
FACTS = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def following(last: str) -> str:
    """The role that comes after ``last``; the empty string stands for the start."""
    return "a" if last == "u" else "u"


def cheapest(turns: list[tuple[str, str]], last: str, goal: str | None = None) -> tuple[int, str] | None:
    """Cost and edits that take ``turns`` (role initial, fault) from the role ``last`` to ``goal``.

    Without ``goal`` the conversation ends here. Edits are D(elete), I(nsert), K(eep) and R(ename).
    """
    n = len(turns)
    least = [0] * (n + 1)  # every fault costs as much as a deletion, at least
    for i in range(n - 1, -1, -1):
        least[i] = least[i + 1] + (DELETE if turns[i][1] else 0)
    needed: dict[tuple[int, str], float] = {}

    def search(i: int, last: str, budget: float) -> str | None:
        if i == n:
            if last == goal or (goal is None and last in ("", "a")):
                return ""
            moves = [] if goal is not None else [("I", INSERT, n, following(last))]
        else:
            initial, fault = turns[i]
            moves = [("D", DELETE, i + 1, last), ("I", INSERT, i, following(last))]
            if fault not in ("blank", "duplicate"):
                extra = TRUNCATED if fault else 0
                if initial == following(last) or (initial == "s" and last == ""):
                    moves.append(("K", extra, i + 1, initial))
                if initial != following(last):
                    moves.append(("R", RENAME + extra, i + 1, following(last)))
        lowest = math.inf
        for edit, cost, j, role in moves:
            if cost + needed.get((j, role), least[j]) <= budget:
                rest = search(j, role, budget - cost)
                if rest is not None:
                    return edit + rest
            lowest = min(lowest, cost + needed.get((j, role), least[j]))
        needed[i, last] = lowest
        return None

    bound = least[0]
    while bound <= DELETE * n + 2 * INSERT:  # deleting all turns and inserting two is always enough
        found = search(0, last, bound)
        if found is not None:
            return bound, found
        bound = needed[0, last]
    return None


def extended(paths: dict[str, tuple[int, str]], turns: list[tuple[str, str]]) -> dict[str, tuple[int, str]]:
    """The best path to each role, led on over a part of a long conversation."""
    out: dict[str, tuple[int, str]] = {}
    for last, (cost, audit) in paths.items():
        for goal in ("", "s", "u", "a"):
            step = cheapest(turns, last, goal)
            if step and (goal not in out or (cost + step[0], audit + step[1]) < out[goal]):
                out[goal] = cost + step[0], audit + step[1]
    return out


def finished(paths: dict[str, tuple[int, str]], turns: list[tuple[str, str]]) -> tuple[int, str]:
    """Cost and edits of the whole conversation, of which ``turns`` are the last part."""
    steps = [(cost, audit, cheapest(turns, last)) for last, (cost, audit) in paths.items()]
    return min((cost + step[0], audit + step[1]) for cost, audit, step in steps)


class Audit:
    """What is known of one conversation while its turns go by in order."""

    def __init__(self, conv_id: int) -> None:
        self.conv_id = conv_id
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.first = self.latest = self.before = None
        self.distinct = self.illegal = 0
        self.paths, self.part = {"": (0, "")}, []

    def add(self, turn: int | None, initial: str, fault: str) -> None:
        if turn is not None and turn != self.latest:
            self.first = turn if self.first is None else self.first
            self.latest, self.distinct = turn, self.distinct + 1
        if fault:
            self.faults[fault] += 1
        if self.before is not None and self.before + initial not in ("su", "ua", "au"):
            self.illegal += 1
        self.before = initial
        if len(self.part) == PART:
            self.paths, self.part = extended(self.paths, self.part), []
        self.part.append((initial, fault))

    def row(self) -> tuple:
        gaps = 0 if self.first is None else self.latest - self.first + 1 - self.distinct
        return (self.conv_id, gaps, *self.faults.values(), self.illegal, *finished(self.paths, self.part))


def turns_of(conversations: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text, mark, lost``: nulls in role and text read as one space; ``mark`` orders equal turns."""
    lost = F.coalesce(F.col("lost"), F.lit(False)) if "lost" in conversations.columns else F.lit(False)
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(" ")).alias(name)
    rows = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), text("role"), text("text"), lost.alias("lost"))
    return rows.where("conv_id is not null").withColumn("mark", F.xxhash64("text"))


def batches_of(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows) if rows else [[]] * len(schema), schema)], schema=schema)


def audits(conversations: DataFrame) -> DataFrame:
    """One row for each conversation: its faults, and the cheapest edits that repair it.

    ``gaps`` counts turn numbers missing between the first and the last. A turn is ``blank``, else a
    ``duplicate`` of an earlier one in role and text, else ``truncated`` if no ``.``, ``!`` or ``?`` ends it.
    ``illegal`` counts neighbours whose roles don't follow each other. ``audit`` holds the initials of
    the edits in order. Turns without a number come first; equal numbers are ordered by role, then by a
    hash of the text. Rows without a conversation are left out, further columns are ignored. Where a column
    ``lost`` is true, a turn no longer exists, but its conversation stays in the result.

    Turns go by in order, so memory holds one part of a conversation and its edits, not its texts.
    """
    rows = turns_of(conversations)
    end = F.right(F.rtrim("text", F.lit(WHITE)), F.lit(1))
    fault = F.when(end == "", "blank").when(F.col("copy") > 1, "duplicate").when(~end.isin(".", "!", "?"), "truncated").otherwise("")
    mark = F.xxhash64(F.lit(1), "role", "text").alias("again")  # a second hash, so that two texts don't pass as one
    facts = rows.select("conv_id", "turn", "role", "mark", "lost", mark, F.when(end.isin("", ".", "!", "?"), end).otherwise("x").alias("text"))
    same = Window.partitionBy("conv_id", "role", "mark", "again", "lost").orderBy(F.col("turn").asc_nulls_first())
    facts = facts.repartition("conv_id").withColumn("copy", F.row_number().over(same)).withColumn("fault", fault)
    facts = facts.sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "mark", "copy")
    schema = pa.schema([(name, pa.string() if name == "audit" else pa.int64()) for name in (x.split()[0] for x in FACTS.split(", "))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = None
        for batch in batches:
            done = []
            for conv_id, turn, initial, lost, fault in zip(*(c.to_pylist() for c in batch.columns)):
                if now is None or now.conv_id != conv_id:
                    if now is not None:
                        done.append(now.row())
                    now = Audit(conv_id)
                if not lost:
                    now.add(turn, initial, fault)
            yield batches_of(done, schema)
        if now is not None:
            yield batches_of([now.row()], schema)

    return facts.select("conv_id", "turn", F.left("role", F.lit(1)).alias("initial"), "lost", "fault").mapInArrow(run, FACTS)


class Edits:
    """Applies the edits of one conversation to its turns as they go by."""

    def __init__(self, audit: str) -> None:
        self.audit, self.at, self.last = audit, 0, ""

    def inserted(self) -> Iterator[tuple[str, str]]:
        while self.audit[self.at : self.at + 1] == "I":
            self.at, self.last = self.at + 1, following(self.last)
            yield NAMES[self.last], ""

    def turn(self, role: str, text: str) -> Iterator[tuple[str, str]]:
        yield from self.inserted()
        edit = self.audit[self.at]
        self.at += 1
        if edit != "D":
            self.last = role[:1] if edit == "K" else following(self.last)
            yield role if edit == "K" else NAMES[self.last], text


def with_edits(conversations: DataFrame, found: DataFrame) -> DataFrame:
    """The turns of every conversation in order, after a row that holds its audit."""
    turns = turns_of(conversations).where("not lost").drop("lost").withColumn("facts", F.lit(None).cast(found.select(F.struct("*")).schema[0].dataType))
    heads = found.select("conv_id", F.struct("*").alias("facts"))
    rows = turns.unionByName(heads, allowMissingColumns=True).repartition("conv_id")
    rows = rows.sortWithinPartitions("conv_id", F.col("facts").isNull(), F.col("turn").asc_nulls_first(), "role", "mark")
    return rows.select("conv_id", "facts", "role", "text")


def repaired(conversations: DataFrame, found: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text``: the repaired conversations, turns numbered from 0; ``found`` comes from :func:`audits`."""
    schema = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, edits, n = None, Edits(""), 0
        for batch in batches:
            out = []

            def put(turns: Iterator[tuple[str, str]]) -> None:
                nonlocal n
                for turn in turns:
                    out.append((now, n, *turn))
                    n += 1

            for conv_id, facts, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if facts is not None:
                    put(edits.inserted())
                    now, edits, n = conv_id, Edits(facts["audit"]), 0
                else:
                    put(edits.turn(role, text))
            yield batches_of(out, schema)
        yield batches_of([(now, n + i, *turn) for i, turn in enumerate(edits.inserted())], schema)

    return with_edits(conversations, found).mapInArrow(run, "conv_id long, turn long, role string, text string")


def fingerprints(conversations: DataFrame, found: DataFrame) -> DataFrame:
    """``found`` with ``repaired_sha256``, the SHA-256 of the repaired conversation as lines ``role:text``.

    The hash takes in the texts one by one; none but the current batch is held.
    """
    names = [x.split()[0] for x in FACTS.split(", ")]
    schema = pa.schema([(name, pa.string() if name == "audit" else pa.int64()) for name in names] + [("repaired_sha256", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, edits, digest, empty = None, Edits(""), hashlib.sha256(), True

        def put(turns: Iterator[tuple[str, str]]) -> None:
            nonlocal empty
            for role, text in turns:
                digest.update(f"{'' if empty else chr(10)}{role}:{text}".encode())
                empty = False

        def end() -> tuple:
            put(edits.inserted())
            return (*(now[name] for name in names), digest.hexdigest())

        for batch in batches:
            out = []
            for _, facts, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if facts is None:
                    put(edits.turn(role, text))
                    continue
                if now is not None:
                    out.append(end())
                now, edits, digest, empty = facts, Edits(facts["audit"]), hashlib.sha256(), True
            yield batches_of(out, schema)
        if now is not None:
            yield batches_of([end()], schema)

    return with_edits(conversations, found).mapInArrow(run, FACTS + ", repaired_sha256 string")
