"""Mixing, repair and prefix trie against brute force on small rows. All texts and chat turns are made up for the tests."""

import hashlib
import heapq
import random

import pytest
from pyspark.sql import functions as F

from cardrisk.llm import mixing, repair, trie

TURNS = "conv_id long, turn long, role string, text string, depth int, node string, cost long, lost boolean"  # three names clash


def spark_rows(spark, rows):
    return spark.createDataFrame([(*r[:4], 7, "x", None, r[4] if len(r) > 4 else None) for r in rows], TURNS).repartition(3)


@pytest.fixture(scope="module")
def chats():
    """Conversation id -> turns in order, with every fault, shared openings and a long conversation."""
    r = random.Random(5)
    texts = ["Hello there.", "hello there", "Why?", "", " \t", "Yes!", "a b c."]
    out = {i: [(r.choice(["user", "assistant", "user", "system"]), r.choice(texts)) for _ in range(r.randint(1, 7))] for i in range(120)}
    out |= {200 + i: [("system", "Be kind."), ("user", f"{i % 5}?"), ("assistant", "Fine.")] for i in range(40)}
    out[300] = [(r.choice(["user", "assistant"]), f"{i}{r.choice(['.', '', '!'])}") for i in range(150)]
    return out


def cheapest_by_exhaustion(turns):
    """The least (cost, edits) by Dijkstra's search over all edits."""
    queue, seen = [(0, "", 0, "")], set()
    while queue:
        cost, audit, i, last = heapq.heappop(queue)
        if (i, last) in seen:
            continue
        seen.add((i, last))
        if i == len(turns) and last in ("", "a"):
            return cost, audit
        nxt = "a" if last == "u" else "u"
        heapq.heappush(queue, (cost + 5, audit + "I", i, nxt))
        if i < len(turns):
            initial, fault = turns[i]
            heapq.heappush(queue, (cost + 2, audit + "D", i + 1, last))
            if fault not in ("blank", "duplicate"):
                more = 5 if fault else 0
                heapq.heappush(queue, (cost + 1 + more, audit + "R", i + 1, nxt))
                if initial == nxt or (initial == "s" and not last):
                    heapq.heappush(queue, (cost + more, audit + "K", i + 1, initial))


def faults(turns):
    seen, out = set(), []
    for role, text in turns:
        body = text.strip()
        out.append((role[:1], "blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else ""))
        seen.add((role, text))
    return out


def test_repair_finds_the_cheapest_edits(spark, chats, monkeypatch):
    monkeypatch.setattr(repair, "PART", 6)
    rows = spark_rows(spark, [(c, i, role, text) for c, turns in chats.items() for i, (role, text) in enumerate(turns)])
    found = repair.audits(rows).checkpoint()
    got = {r.conv_id: r for r in found.collect()}
    assert got.keys() == chats.keys()
    turns = {}
    for r in repair.repaired(rows, found).orderBy("conv_id", "turn").collect():
        turns.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    digests = {r.conv_id: r.repaired_sha256 for r in repair.fingerprints(rows, found).collect()}
    for c, chat in chats.items():
        marked = faults(chat)
        assert (got[c].cost, got[c].audit) == cheapest_by_exhaustion(marked), chat
        assert [got[c].blank, got[c].duplicate, got[c].truncated] == [sum(f == x for _, f in marked) for x in ("blank", "duplicate", "truncated")]
        assert digests[c] == hashlib.sha256("\n".join(turns.get(c, [])).encode()).hexdigest()
        roles = "".join(t[0] for t in turns.get(c, []))
        assert roles.removeprefix("s") == "ua" * (len(roles) // 2)


def test_repair_of_odd_rows(spark):
    rows = spark_rows(spark, [
        (1, None, "user", "First?"), (1, 2, "assistant", "a."), (1, 2, "assistant", "a."), (1, 5, "user", None),  # null turn and text, repeated row
        (2, 0, None, "No role."), (3, 0, "user", "gone.", True), (None, 0, "user", "x."), (4, 1, "user", "long " * 200_000 + "end."), (4, 4, "assistant", "ok."),
    ])
    found = repair.audits(rows)
    got = {r.conv_id: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for r in found.collect()}
    assert got == {1: (2, 1, 1, 0, 1, 4, "KKDD"), 2: (0, 0, 0, 0, 0, 2, "D"), 3: (0, 0, 0, 0, 0, 0, ""), 4: (2, 0, 0, 0, 0, 0, "KK")}
    assert {r.conv_id for r in repair.repaired(rows, found).collect()} == {1, 4}
    assert repair.fingerprints(rows, found).where("conv_id = 3").first().repaired_sha256 == hashlib.sha256().hexdigest()
    none = rows.limit(0)
    assert repair.audits(none).count() == repair.fingerprints(none, repair.audits(none)).count() == 0


def trie_by_hand(chats):
    members, ends = {}, {}
    for c, turns in chats.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
        ends.setdefault(tuple(turns), []).append(c)
    out = set()
    for node, inside in members.items():
        below = [x for x in members if x[: len(node)] == node]
        children = lambda x: [y for y in members if len(y) == len(x) + 1 and y[: len(x)] == x]
        saved = sum((len(members[x]) - 1) * len(x[-1][1].split()) for x in below if x)
        out.add((
            min(inside), len(node), min(members[node[:-1]]) if node else None, len(inside), len(children(node)),
            sum(not children(x) for x in below), saved, hashlib.sha256(",".join(map(str, sorted(ends.get(node, [])))).encode()).hexdigest()))
    return out


@pytest.mark.parametrize("shard", [2, 1000])
def test_trie_equals_brute_force(spark, chats, shard):
    few = {c: t for c, t in chats.items() if c < 60 or 200 <= c < 300} | {400: [], 401: chats[300][:9]}
    rows = [(c, i, role, text) for c, turns in few.items() for i, (role, text) in enumerate(turns)] + [(400, None, "user", "gone", True)]
    got = trie.nodes(spark_rows(spark, rows), shard=shard).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256").collect()
    assert len(got) == len(set(got)) and set(map(tuple, got)) == trie_by_hand(few)


def test_trie_of_odd_rows(spark):
    rows = spark_rows(spark, [(1, None, None, None), (1, 0, "user", "b c"), (2, 0, "", ""), (2, 1, "user", "b c"), (2, 1, "user", "b c"), (None, 0, "user", "x")])
    got = sorted(map(tuple, trie.nodes(rows).drop("ends_sha256").select("depth", "conv_id", "n_convs", "saved_tokens").collect()))
    assert got == [(0, 1, 2, 2), (1, 1, 2, 2), (2, 1, 2, 2), (3, 2, 1, 0)]
    assert trie.nodes(rows.limit(0)).count() == 0


def test_queue_gives_back_in_order_what_it_spilled():
    r = random.Random(3)
    items = [(r.randint(-9, 0), bytes([r.randint(0, 9)]), (i,)) for i in range(5000)]
    queue = trie.SpillingQueue(limit=70)
    for item in items:
        queue.push(item)
    got = [x for level in range(-9, 1) for x in queue.pop_upto((level, b"\xff"))]
    assert got == sorted(items) and len(queue.runs) > 50


def test_mix_comes_near_its_targets(spark):
    r = random.Random(8)
    size = {"a": 900, "b": 300, None: 200, "c": 40}
    rows = [(i, "w " * r.randint(0, 60), s, 1, "x") for s, n in size.items() for i in range(n)] + [(1, None, "a", 1, "x"), (2, "", "empty", 1, "x"), (3, "long " * 90_000, "z", 1, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, place int, part string").repartition(5)
    weight = F.when(F.col("place") == 0, 5).otherwise(1)
    got = mixing.mixed(docs, weight).collect()
    assert len(got) == len(rows)
    total = sum(x.size for x in got)
    by = {}
    for x in got:
        by.setdefault(x.source, []).append(x)
        assert x.copies <= 2 and x.target <= 2 * x.source_size + 1e-6
    assert sum(xs[0].target for xs in by.values()) == pytest.approx(1.5 * total)
    for s, xs in by.items():
        assert xs[0].source_size == sum(x.size for x in xs)
        if s != "z":  # one document can only be taken whole
            assert sum(x.copies * x.size for x in xs) == pytest.approx(xs[0].target, abs=130)
    # Sources below their limit share by weight: all but "a", which fills up, weigh the same.
    open_targets = {round(xs[0].target, 3) for xs in by.values() if xs[0].target < 2 * xs[0].source_size - 1e-6}
    assert len(open_targets) <= 1
    key = lambda rows: sorted((x.doc_id, str(x.source), x.size, x.copies) for x in rows)
    assert key(mixing.mixed(docs.repartition(2), weight).collect()) == key(got)
    assert mixing.mixed(docs.limit(0), weight).count() == 0
