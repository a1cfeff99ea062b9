"""License rules, secret scan, token fragments and top-k bounds on texts and vectors that are hard for them. All texts are made up for the tests."""

import os
import random
import time

import numpy as np
import pytest
from tokenizers import Tokenizer

from cardrisk.llm import bpe, licenses, secrets, topk
from cardrisk.llm.queries import tokenizer_file

MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation
files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge,
publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so"""
BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following
conditions are met: 1. Redistributions of source code must retain the above copyright notice."""
NO_NAMES = "Neither the name of the firm nor the names of its contributors may be used to endorse or promote products derived from this software without permission."
ISC_GRANT = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
GNU = "under the terms of the GNU {}General Public License as published by the Free Software Foundation, either version {} of the License"


@pytest.mark.parametrize("text,labels", [
    ("the GNU Lesser General Public License, version 3", ["lgpl-3.0"]),
    ("GNU Affero General Public License version 3 applies", ["agpl-3.0"]),
    ("licensed under the MIT No Attribution license", ["mit-0"]),
    (MIT_GRANT + ", subject to the following conditions:", ["mit"]),
    (MIT_GRANT + '. THE SOFTWARE IS PROVIDED "AS IS"', ["mit-0"]),
    (BSD_GRANT, ["bsd-2-clause"]),
    (f"{BSD_GRANT} {NO_NAMES}", ["bsd-3-clause"]),
    (f"{BSD_GRANT} All advertising materials mentioning features or use of this software must say so. {NO_NAMES}", ["bsd-4-clause"]),
    (ISC_GRANT + ", provided that the above copyright notice appears", ["isc"]),
    (ISC_GRANT + '. The software is provided "as is"', ["0bsd"]),
    (GNU.format("", 2), ["gpl-2.0"]), (GNU.format("Lesser ", "2.1"), ["lgpl-2.1"]), (GNU.format("Affero ", 3), ["agpl-3.0"]),
    ("permission is hereby granted to enter the garden", []),
])
def test_each_license_gives_its_own_label_only(spark, text, labels):
    rows = [(1, text, "x", 0), (1, text, "x", 0), (2, "word " * 50_000 + text, "x", 0)]  # a repeated row, a long text, extra columns
    found = licenses.scan(spark.createDataFrame(rows, "doc_id long, text string, label string, first int")).collect()
    assert [sorted({d.label for d in r.detections}) for r in found] == [labels] * 3


@pytest.fixture(scope="module")
def field(spark):
    r = random.Random(0)
    rows = [(i, " ".join(r.choice(["river", "stone", "letter", "cloud", f"{r.randint(1, 9999)}"]) for _ in range(80))) for i in range(300)]
    return secrets.fit(spark.createDataFrame(rows, "doc_id long, text string"))


def test_names_and_product_ids_are_no_secrets(field):
    for text in (
        "look at https://shop.example.net/dp/B07Q3KX9LM for the lamp", "the key iso8601-date-format2 sets the layout",
        "in stock: item B08ZT4WQ1N today", "see chapter12 and figure-3-part2 for the token rules",
    ):
        assert secrets.spans(text, field) == []


def test_every_token_may_be_a_secret(field):
    # None of these credentials is real. They hold no digit.
    for before, secret, after in (("Authorization: Bearer ", "qRtLmXvKcBzWsYpNhGfD", " in"), ("server=main;pwd=", "kWzRbQnVtXcLpMsJ", ";")):
        text = f"river {before}{secret}{after} stone"
        assert [text[s:e] for s, e, _ in secrets.spans(text, field)] == [secret]
    text = "river stone, (letter) cloud: https://example.com/x?a=b"
    found = secrets.tokens(text)
    assert "".join(text[s:e] for s, e in zip(found.start, found.end)) == text.replace(" ", "") and len(found.x) == len(found.start)


def test_runs_that_are_passed_over_hold_no_secret(field):
    r = random.Random(3)
    pieces = ["key", "=", "river", "Bearer", " ", " ", ":", "aB3xQ9", "qRtLmXvKcB", "7", "."]
    for _ in range(300):
        found = secrets.tokens("".join(r.choice(pieces) for _ in range(12)))
        likely = field.may_begin(found.x)
        assert all(likely[run].any() or not any(field.viterbi(found.x[run])) for run in found.runs())


def test_secret_scan_takes_time_in_proportion(field):
    r = random.Random(1)

    def seconds(n: int) -> float:
        text = " ".join(str(r.randrange(10**7, 10**8)) for _ in range(n)) + " password=abc12345"
        start = time.process_time()
        assert secrets.spans(text, field)[-1][2] == 0
        return time.process_time() - start

    assert seconds(40_000) < 12 * max(seconds(5_000), 0.05)


def test_long_texts_are_learned_from(spark):
    long = "plain words " * 10_000 + "Bearer of 1234567 letters"
    assert secrets.fit(spark.createDataFrame([(1, long), (1, long)], "doc_id long, text string")) is not None


def test_fragments_between_characters_outside_ascii_encode_alike(monkeypatch):
    monkeypatch.setattr(bpe, "CACHE_BYTES", 20_000)  # the cache is emptied again and again
    path = tokenizer_file(os.environ["TOKENIZER_DIR"])
    codec, whole, r = bpe.Codec(path), Tokenizer.from_file(path), random.Random(3)
    chinese = "".join(chr(r.randrange(0x4E00, 0x9FA5)) if r.random() < 0.9 else "，" for _ in range(30_000))
    assert len(codec.fragments(chinese)) > 10_000
    alphabet = ["a", "s", "'", "'s", "é", "ü", "ß", " ", "  ", "\n", "　", " ", "\xa0", "中", "文", "。", "1", "٣", "🙂", "é", "!", "я", "the", "한"]
    for text in [chinese, "x" * 5000, *("".join(r.choices(alphabet, k=60)) for _ in range(3000))]:
        ids = codec.encode(text)
        assert ids.tolist() == whole.encode(text, add_special_tokens=False).ids, repr(text[:80])
        assert codec.decode(ids) == text
    assert codec.cached < 20_000 + bpe.LONGEST_KEPT * 6 + bpe.ENTRY_BYTES


def test_queries_stop_before_the_lists_end(monkeypatch):
    rng = np.random.default_rng(4)
    x = np.floor(256 * rng.normal(0, 0.125, (5000, 64))).astype(np.int64)
    ids, asked = np.arange(5000), np.arange(0, 5000, 100)
    want = topk.best(x[asked], x, ids, asked, 5)
    monkeypatch.setattr(topk, "DEPTHS", topk.DEPTHS[:-1])  # without the round that reads all
    early = topk.best(x[asked], x, ids, asked, 5)
    settled = [i for i, found in enumerate(early) if len(found)]
    assert len(settled) > len(asked) / 2
    assert all(early[i].tolist() == want[i].tolist() for i in settled)


def test_large_components_keep_all_digits(spark):
    rows = [(i, [2**30 + i, (-1) ** i * 2**23]) for i in range(40)] + [(50, [1, 2, 3])]
    frame = spark.createDataFrame(rows, "vec_id long, v array<long>")
    got = [(r.vec_id, r.score) for r in topk.search(frame, frame.where("vec_id = 0"), 3).orderBy("rank").collect()]
    assert got == [(i, 2**30 * (2**30 + i) + 2**46) for i in (38, 36, 34)]
