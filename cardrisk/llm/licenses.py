"""License scan with ordered signature rules, in DataFrame functions only.

A rule is either a sentence of a license text or of its customary notice, or a way of naming a license
combined with a way of declaring one. A rule runs only on documents that hold its keyword. Where
detections overlap, one that lies inside a detection of a stronger rule, or inside a longer one of an
equally strong rule, is dropped.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Phrases that always count, with their label.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: label, keyword (with a space where a word must begin or end), and how the license is called in lower-case words with single spaces.
NAMES = [
    ("mit", " mit ", "mit(?: license)?"),
    ("mit-0", " mit ", "mit no attribution"),
    ("apache-1.1", "apache", "apache(?: software)?(?: license)?(?: version)? 1 1"),
    ("apache-2.0", "apache", "apache(?: license)?(?: version)? 2(?: 0)?"),
    ("gpl-2.0", "general public", "(?:gnu )?general public license(?: version)? 2(?: 0)?"),
    ("gpl-3.0", "general public", "(?:gnu )?general public license(?: version)? 3(?: 0)?"),
    ("gpl-2.0", "gpl", "(?:gnu )?gpl ?v?2(?: 0)?"),
    ("gpl-3.0", "gpl", "(?:gnu )?gpl ?v?3(?: 0)?"),
    ("lgpl-2.1", "lesser", "(?:gnu )?lesser general public license(?: version)? 2 1"),
    ("lgpl-3.0", "lesser", "(?:gnu )?lesser general public license(?: version)? 3(?: 0)?"),
    ("lgpl-2.1", "lgpl", "(?:gnu )?lgpl ?v?2 1"),
    ("lgpl-3.0", "lgpl", "(?:gnu )?lgpl ?v?3(?: 0)?"),
    ("agpl-3.0", "affero", "(?:gnu )?affero general public license(?: version)? 3(?: 0)?"),
    ("agpl-3.0", "agpl", "(?:gnu )?agpl ?v?3(?: 0)?"),
    ("gfdl-1.3", "free documentation", "(?:gnu )?free documentation license(?: version)? 1 3"),
    ("bsd-2-clause", "bsd", "(?:simplified|freebsd|bsd 2 clause|2 clause bsd)(?: bsd)?(?: license)?"),
    ("bsd-3-clause", "bsd", "(?:new bsd|modified bsd|revised bsd|bsd 3 clause|3 clause bsd)(?: license)?"),
    ("bsd-4-clause", "bsd", "(?:original bsd|bsd 4 clause|4 clause bsd)(?: license)?"),
    ("0bsd", "bsd", "(?:zero clause bsd|0bsd)(?: license)?"),
    ("isc", " isc ", "isc(?: license)"),
    ("mpl-1.1", "mozilla", "mozilla public license(?: version)? 1 1"),
    ("mpl-2.0", "mozilla", "mozilla public license(?: version)? 2(?: 0)?"),
    ("mpl-2.0", " mpl", "mpl ?v?2(?: 0)?"),
    ("epl-1.0", "eclipse", "eclipse public license(?: version)? 1(?: 0)?"),
    ("epl-2.0", "eclipse", "eclipse public license(?: version)? 2(?: 0)?"),
    ("cddl-1.0", "common development", "common development and distribution license(?: version)?(?: 1 0)?"),
    ("cpl-1.0", "common public", "common public license(?: version)?(?: 1 0)?"),
    ("eupl-1.2", "european union", "european union public licen[cs]e(?: version)?(?: 1 2)?"),
    ("artistic-2.0", "artistic", "artistic license(?: version)? 2(?: 0)?"),
    ("bsl-1.0", "boost", "boost software license(?: version)?(?: 1 0)?"),
    ("busl-1.1", "business source", "business source license(?: version)?(?: 1 1)?"),
    ("sspl-1.0", "server side", "server side public license(?: version)?(?: 1)?"),
    ("zlib", "zlib", "zlib(?: libpng)?(?: license)"),
    ("unlicense", "unlicense", "(?:the )?unlicense"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("ofl-1.1", "open font", "(?:sil )?open font license(?: version)?(?: 1 1)?"),
    ("odbl-1.0", "open database", "open database license(?: version)?(?: 1 0)?"),
    ("postgresql", "postgresql", "postgresql licen[cs]e"),
    ("psf-2.0", "python software", "python software foundation license(?: version)?(?: 2)?"),
    ("ms-pl", "microsoft", "microsoft public license"),
    ("cc0-1.0", "cc0", "(?:creative commons )?cc0(?: universal)?(?: 1 0)?"),
    ("cc-by-4.0", "cc by", "cc by 4 0"),
    ("cc-by-sa-4.0", "cc by", "cc by sa 4 0"),
    ("cc-by-nc-4.0", "cc by", "cc by nc 4 0"),
    ("cc-by-nd-4.0", "cc by", "cc by nd 4 0"),
    ("cc-by-nc-sa-4.0", "cc by", "cc by nc sa 4 0"),
    ("cc-by-nc-nd-4.0", "cc by", "cc by nc nd 4 0"),
    ("cc-by-4.0", "creative commons", "creative commons attribution 4 0(?: international)?"),
    ("cc-by-sa-4.0", "creative commons", "creative commons attribution share ?alike 4 0(?: international)?"),
    ("cc-by-nc-4.0", "creative commons", "creative commons attribution non ?commercial 4 0(?: international)?"),
]

GRANT = "permission is hereby granted free of charge to any person obtaining a copy of this software"
REDISTRIBUTION = "redistribution and use in source and binary forms(?: of the software as well as documentation)? with or without modification are permitted provided that"
ISC_GRANT = "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"
PUBLISHED = "general public license(?: gpl)? as published by the free software foundation (?:either )?version"
SOME = "(?:[^ ]+ ){0,160}?"  # words between two sentences of one license text

#: label, keyword and wording of license texts and notices, as in NAMES. A text that goes on from another's opening holds it, and so replaces it.
TEXTS = [
    ("mit", "permission is hereby granted", GRANT),
    ("mit-0", "permission is hereby granted", f"{GRANT} {SOME}furnished to do so the software is provided as is"),
    ("bsl-1.0", "permission is hereby granted", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license"),
    ("bsd-2-clause", "redistribution and use", REDISTRIBUTION),
    ("bsd-3-clause", "redistribution and use", f"{REDISTRIBUTION} {SOME}(?:neither the names?|the names?) of {SOME}(?:endorse or promote products derived from this software)"),
    ("bsd-4-clause", "all advertising materials", f"{REDISTRIBUTION} {SOME}all advertising materials mentioning features or use of this software {SOME}endorse or promote products derived from this software without"),
    ("isc", "permission to use copy", f"{ISC_GRANT} provided that the above copyright notice"),
    ("0bsd", "permission to use copy", f"{ISC_GRANT} the software is provided as is"),
    ("postgresql", "permission to use copy", "permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted"),
    ("apache-2.0", "january 2004", "apache license version 2 0 january 2004"),
    ("gpl-2.0", "as published by", f"{PUBLISHED} 2"),
    ("gpl-3.0", "as published by", f"{PUBLISHED} 3"),
    ("lgpl-2.1", "as published by", f"lesser {PUBLISHED} 2 1"),
    ("lgpl-3.0", "as published by", f"lesser {PUBLISHED} 3"),
    ("agpl-3.0", "as published by", f"affero {PUBLISHED} 3"),
    ("mpl-2.0", "source code form", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("epl-2.0", "accompanying materials", "this program and the accompanying materials are made available under the terms of the eclipse public license(?: v)? 2 0"),
    ("zlib", "in no event will the authors", "in no event will the authors be held liable for any damages arising from the use of this software permission is granted to anyone to use this software for any purpose"),
    ("unlicense", "unencumbered", "this is free and unencumbered software released into the public domain"),
    ("cc0-1.0", "waived all copyright", "waived all copyright and related or neighboring rights"),
    ("ofl-1.1", "font software", "this font software is licensed under the sil open font license version 1 1"),
]
#: The confidence that the wording of a license gives.
WORDED = 0.97

#: How a license is declared, strongest first, with the confidence that it gives.
FORMS = [
    (1.0, "spdx license identifier {}"),
    (0.95, "(?:licen[cs]ed|released|distributed|published|available|provided|shared) under (?:the )?(?:terms of (?:the )?)?{}"),
    (0.9, "subject to (?:the )?(?:terms of (?:the )?)?{}"),
    (0.85, "licen[cs]e (?:is )?(?:the )?{}"),
    (0.8, "{} (?:applies|agreement|notice|text|terms)"),
]
#: A full name alone counts where it says that it is a license.
BARE = 0.6

WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def rules() -> list[tuple[str, str, str, float]]:
    """``(label, keyword, pattern, confidence)`` of every rule; a higher confidence is a higher priority."""
    whole = "(?<= ){}(?= )"
    made = [(label, word, whole.format(wording), WORDED) for label, word, wording in TEXTS]
    made += [(label, word, whole.format(form.format(name)), sure) for sure, form in FORMS for label, word, name in NAMES]
    made += [(label, word, whole.format(name), BARE) for label, word, name in NAMES if "licen" in name.replace("(?: license)?", "")]
    return made


def n_spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def places(words: Column, pattern: Column) -> Column:
    """First and last word number of every match in a text of single-spaced words with a space at both ends."""
    found = F.regexp_extract_all(words, pattern, F.lit(0))
    between = F.split(words, pattern)
    start = F.struct(F.lit(-1).alias("at"), F.array().cast("array<struct<first:int,last:int>>").alias("out"))

    def step(seen: Column, x: Column) -> Column:
        first = seen["at"] + n_spaces(x["before"])
        last = first + n_spaces(x["hit"])
        return F.struct(last.alias("at"), F.concat(seen["out"], F.array(F.struct(first.alias("first"), last.alias("last")))).alias("out"))

    pairs = F.zip_with(F.slice(between, 1, F.size(found)), found, lambda b, h: F.struct(b.alias("before"), h.alias("hit")))
    return F.aggregate(pairs, start, step, lambda seen: seen["out"])


def scan(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, phrases, detections``, one row per input row; a null or empty text has none.

    Words are runs of digits, letters and characters outside ASCII, numbered from 0; A-Z count as
    a-z. ``phrases`` holds every place of the fixed phrases, ``detections`` what is left of the rule
    matches: ``label, confidence, first, last``. Equally strong rules that match the same words all stay,
    so a place can have two labels; repeated rows are scanned each on its own.
    """
    table = F.array(*[F.struct(F.lit(a).alias("label"), F.lit(k).alias("keyword"), F.lit(p).alias("pattern"), F.lit(c).alias("confidence")) for a, k, p, c in rules()])
    fixed = F.array(*[F.struct(F.lit(label).alias("label"), F.lit(f"(?<= ){phrase}(?= )").alias("pattern")) for phrase, label in PHRASES.items()])
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    words = F.concat(F.lit(" "), F.trim(F.regexp_replace(F.translate(text, UPPER, LOWER), GAP, " ")), F.lit(" "))
    rows = docs.select(F.col("doc_id"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("n_words"), words.alias("words"))
    # A document without any keyword skips all rules.
    hit = reduce(or_, [F.contains("words", F.lit(k)) for k in sorted({k for _, k, _ in NAMES + TEXTS})])
    rows = rows.withColumn("words", F.when(hit, F.col("words")))

    def matches(r: Column, *more: tuple[str, Column]) -> Column:
        return F.transform(places(F.col("words"), r["pattern"]), lambda p: F.struct(r["label"].alias("label"), *[c.alias(n) for n, c in more], p["first"].alias("first"), p["last"].alias("last")))

    gated = F.filter(table, lambda r: F.contains(F.col("words"), r["keyword"]))
    found = F.flatten(F.transform(gated, lambda r: matches(r, ("confidence", r["confidence"]))))
    base = F.flatten(F.transform(fixed, lambda r: matches(r)))
    rows = rows.select(
        "doc_id", "n_words",
        F.when(F.col("words").isNotNull(), base).alias("phrases"), F.when(F.col("words").isNotNull(), found).alias("found"),
    )
    longer = lambda d, e: (e["confidence"] == d["confidence"]) & (e["last"] - e["first"] > d["last"] - d["first"])
    inside = lambda d, e: (e["first"] <= d["first"]) & (e["last"] >= d["last"]) & ((e["confidence"] > d["confidence"]) | longer(d, e))
    kept = F.filter("found", lambda d: ~F.exists("found", lambda e: inside(d, e)))
    none = lambda c, kind: F.coalesce(c, F.array().cast(kind))
    return rows.select(
        "doc_id", "n_words",
        none(F.col("phrases"), "array<struct<label:string,first:int,last:int>>").alias("phrases"),
        none(kept, "array<struct<label:string,confidence:double,first:int,last:int>>").alias("detections"),
    )
