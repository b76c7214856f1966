"""Licence notices found by ordered signature rules.

Every rule is a regular expression over a text's lower-case words joined by single spaces, with
one keyword that must occur before the expression is tried. Rules are ordered: a signature in a
higher class wins, and a weaker detection inside a stronger one is suppressed.
"""

from __future__ import annotations

import re
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from strata.llm import text_arrays as ta

#: Words of a text after A-Z are lower-cased: ASCII letters, digits and anything outside ASCII.
_NAME_WORDS = ~ta.byte_set((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))


class Rule(NamedTuple):
    label: str
    kind: str
    keyword: str
    pattern: re.Pattern


#: How sure a rule of each class is, strongest first. Phrases are never suppressed.
CONFIDENCE = {"phrase": 1.0, "identifier": 1.0, "grant": 0.9, "text": 0.8, "terms": 0.7, "mention": 0.5}

#: Label and keyword of phrases that name a licence on their own.
PHRASES = {
    "under the mit license": ("mit", "mit"),
    "apache license version 2": ("apache-2", "apache"),
    "cc by nc": ("cc-by-nc", "cc"),
}

#: Label, keyword, SPDX identifier in words, and the names by which texts call the licence.
NAMES = [
    ("mit", "mit", "mit", "mit|mit x11|mit expat"),
    ("isc", "isc", "isc", "isc|internet systems consortium"),
    ("zlib", "zlib", "zlib", "zlib|zlib libpng"),
    ("boost-1", "boost", "bsl 1 0", "boost(?: software)?"),
    ("unlicense", "unlicense", "unlicense", "unlicense"),
    ("wtfpl", "wtfpl", "wtfpl", "wtfpl"),
    ("artistic-2", "artistic", "artistic 2 0", "artistic(?: license)? 2(?: 0)?"),
    ("apache-1", "apache", "apache 1 1", "apache(?: software)?(?: license)?(?: version)? 1(?: [01])?"),
    ("apache-2", "apache", "apache 2 0", "apache(?: software)?(?: license)?(?: version)? 2(?: 0)?"),
    ("bsd-2", "bsd", "bsd 2 clause", "(?:simplified|freebsd|2 clause) bsd|bsd 2 clause"),
    ("bsd-3", "bsd", "bsd 3 clause", "(?:new|modified|revised|3 clause) bsd|bsd 3 clause"),
    ("bsd-4", "bsd", "bsd 4 clause", "(?:original|old|4 clause) bsd|bsd 4 clause"),
    ("mpl-1", "mozilla", "mpl 1 1", "mozilla public(?: license)?(?: version)? 1(?: [01])?"),
    ("mpl-2", "mozilla", "mpl 2 0", "mozilla public(?: license)?(?: version)? 2(?: 0)?"),
    ("epl-1", "eclipse", "epl 1 0", "eclipse public(?: license)?(?: version)? 1(?: 0)?"),
    ("epl-2", "eclipse", "epl 2 0", "eclipse public(?: license)?(?: version)? 2(?: 0)?"),
    ("cddl-1", "cddl", "cddl 1 0", "cddl(?: version)?(?: 1(?: [01])?)?"),
    ("eupl-1", "eupl", "eupl 1 2", "eupl(?: version)?(?: 1(?: [0-2])?)?"),
    ("ofl-1", "ofl", "ofl 1 1", "(?:sil )?ofl(?: version)?(?: 1(?: [01])?)?"),
    ("openrail", "openrail", "openrail", "(?:big ?code |creativeml )?openrail(?: m)?"),
    ("odbl-1", "odbl", "odbl 1 0", "odbl(?: version)?(?: 1(?: 0)?)?"),
    ("cc0", "cc0", "cc0 1 0", "cc0(?: 1(?: 0)?)?"),
    ("gfdl-1", "gnu", "gfdl 1 3", "gnu free documentation(?: license)?(?: version)?(?: 1(?: [1-3])?)?"),
]

#: Sentences that open a licence's own text.
OPENINGS = [
    ("mit", "granted", "permission is hereby granted free of charge to any person obtaining a copy"),
    ("isc", "granted", "permission to use copy modify and or distribute this software for any purpose"),
    ("bsd", "redistribution", "redistribution and use in source and binary forms with or without modification"),
    ("gpl", "redistribute", "you can redistribute it and or modify it under the terms of the gnu general public"),
    ("unlicense", "unencumbered", "this is free and unencumbered software released into the public domain"),
    ("all-rights-reserved", "reserved", "all rights reserved"),
]


def _versioned_names() -> list[tuple[str, str, str, str]]:
    """GNU and Creative Commons licences: families times versions, and attribution times its conditions."""
    out = []
    for short, words, versions in (("gpl", "general", "123"), ("lgpl", "(?:lesser|library) general", "23"),
                                   ("agpl", "affero general", "13")):
        for v in versions:
            later = "(?: [0-9])?(?: or(?: any)? later)?"
            out.append((f"{short}-{v}", "gnu", f"{short} {v} 0", f"gnu {words} public(?: license)?(?: version)? {v}{later}"))
            out.append((f"{short}-{v}", short, f"{short} {v} 0", f"(?:gnu )?{short}(?: version)? v?{v}{later}"))
    conditions = {"nc": "non ?commercial", "sa": "share ?alike", "nd": "no ?deriv(?:ative)?s"}
    for codes in ((), ("sa",), ("nd",), ("nc",), ("nc", "sa"), ("nc", "nd")):
        short = " ".join(("cc", "by", *codes))
        spelled = " ".join(("creative commons attribution", *(conditions[c] for c in codes)))
        for keyword, name in (("cc", short), ("creative", spelled)):
            out.append((short.replace(" ", "-"), keyword, f"{short} 4 0", f"{name}(?: [1-4] [05])?"))
    return out


@lru_cache(maxsize=1)
def rules() -> tuple[Rule, ...]:
    """All rules, strongest first: fixed phrases and sentences, and each name in four kinds of wording."""
    verbs = "(?:licen[sc]ed|released|distributed|published|available|provided|covered|shared)"
    found = [(label, "phrase", keyword, phrase) for phrase, (label, keyword) in PHRASES.items()]
    found += [(label, "text", keyword, opening) for label, keyword, opening in OPENINGS]
    for label, keyword, spdx, name in [*NAMES, *_versioned_names()]:
        found += [
            (label, "identifier", "spdx", f"spdx license identifier {spdx}"),
            (label, "grant", keyword, f"{verbs} under (?:the )?(?:terms of the )?(?:{name})(?: licen[sc]e)?"),
            (label, "terms", keyword, f"(?:subject to|terms of|conditions of|see) the (?:{name})(?: licen[sc]e)?"),
            (label, "mention", keyword, f"(?:the )?(?:{name}) licen[sc]e|licen[sc]e (?:is )?(?:the )?(?:{name})"),
        ]
    order = list(CONFIDENCE)
    found.sort(key=lambda rule: order.index(rule[1]))
    return tuple(Rule(label, kind, keyword, re.compile(f"(?<![^ ])(?:{p})(?![^ ])")) for label, kind, keyword, p in found)


class Detection(NamedTuple):
    first_word: int
    last_word: int
    label: str
    kind: str


def _strictly_inside(own: list[Detection]) -> set[tuple[int, int]]:
    """Word ranges that lie within a longer one of the list."""
    inside, reach = set(), -1
    for first, last in sorted({d[:2] for d in own}, key=lambda r: (r[0], -r[1])):
        if last <= reach:
            inside.add((first, last))
        reach = max(reach, last)
    return inside


def detect(words: list[str]) -> list[Detection]:
    """Detections in a text given as lower-case words, in order.

    One that lies inside a detection of a stronger class, or inside a longer one of its own
    class, is suppressed; phrases all stay.
    """
    line, present = " ".join(words), set(words)
    starts = np.cumsum([0, *(len(w) + 1 for w in words)])
    by_kind: dict[str, list[Detection]] = {kind: [] for kind in CONFIDENCE}
    for rule in rules():
        if rule.keyword in present:
            for m in rule.pattern.finditer(line):
                first, end = (int(i) for i in np.searchsorted(starts, (m.start(), m.end())))
                by_kind[rule.kind].append(Detection(first, end - 1, rule.label, rule.kind))
    kept, covered = list(by_kind.pop("phrase")), np.full(len(words) + 1, -1)
    for own in by_kind.values():
        reach, inside = np.maximum.accumulate(covered), _strictly_inside(own)
        own = [d for d in own if reach[d.first_word] < d.last_word and d[:2] not in inside]
        for d in own:
            covered[d.first_word] = max(covered[d.first_word], d.last_word)
        kept += own
    return sorted(set(kept))


RESULT = ("struct<n_words:bigint,detections:array<struct<first_word:int,last_word:int,label:string,kind:string>>,"
          "score:double>")


def with_licenses(docs: DataFrame, text_col: str = "text", out_col: str = "licenses") -> DataFrame:
    """Add each text's word count, its detections and the confidence of the strongest one (0: none).

    The keyword check runs on hashed words of whole batches; only texts with a keyword are
    matched. A null or empty text has no words. All other columns and repeated rows stay as
    they are; a column called ``out_col`` is replaced.
    """

    @F.arrow_udf(RESULT)
    def scan(column: pa.Array) -> pa.Array:
        keywords = np.sort(ta.hash_strings(sorted({rule.keyword for rule in rules()})))
        n_words, found = [np.zeros(0, np.int64)], []
        for texts in ta.blocks(column):
            lower = ta.Texts(texts.first, ta.LOWER[texts.data], texts.offsets)
            words = ta.find_words(lower, _NAME_WORDS)
            n_words.append(np.bincount(words.text, minlength=len(texts)))
            hits = np.zeros(len(texts), bool)
            hits[words.text[np.isin(ta.hash_words(lower, words), keywords)]] = True
            edges = np.searchsorted(words.text, np.arange(len(texts) + 1))
            raw = lower.data.tobytes()
            for i, hit in enumerate(hits):
                spans = zip(words.start[edges[i]:edges[i + 1]], words.end[edges[i]:edges[i + 1]]) if hit else ()
                found.append(detect([raw[a:b].decode() for a, b in spans]) if hit else [])
        detection = pa.struct([("first_word", pa.int32()), ("last_word", pa.int32()), ("label", pa.string()),
                               ("kind", pa.string())])
        scores = [max((CONFIDENCE[d.kind] for d in ds), default=0.0) for ds in found]
        lists = pa.array([[d._asdict() for d in ds] for ds in found], pa.list_(detection))
        return pa.StructArray.from_arrays([pa.array(np.concatenate(n_words)), lists, pa.array(scores, pa.float64())],
                                          ["n_words", "detections", "score"])

    return docs.withColumn(out_col, scan(text_col))
