"""Licence rules: phrases against a word-by-word search, suppression, and odd rows."""

import random
import re

from strata.llm import licenses


def _phrase_places(text):
    raw = (text or "").encode().lower()
    words = [w.decode() for w in re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", raw)]
    places = []
    for phrase, (label, _) in licenses.PHRASES.items():
        parts = phrase.split()
        places += [(i, label) for i in range(len(words)) if words[i:i + len(parts)] == parts]
    return len(words), sorted(places)


def test_phrases_equal_a_plain_search(spark):
    draw = random.Random(11)
    parts = ["Under", "the", "MIT", "License", "license,", "apache", "version", "2", "2.0", "CC", "BY-NC", "cc-by", "nc",
             "é", "K", "\n", "under the MIT License. "]
    texts = [None, "", *(" ".join(draw.choices(parts, k=draw.randint(0, 30))) for _ in range(600))]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, licenses string")
    for row in licenses.with_licenses(docs.repartition(3)).collect():
        found = row.licenses
        places = sorted((d.first_word, d.label) for d in found.detections if d.kind == "phrase")
        assert (found.n_words, places) == _phrase_places(row.text), row.text
        assert (found.score > 0) == bool(found.detections)


def test_stronger_and_longer_detections_win():
    found = licenses.detect("released under the gnu lesser general public license version 3 or later".split())
    assert [(d.label, d.kind) for d in found] == [("lgpl-3", "grant")]
    found = licenses.detect("spdx license identifier gpl 2 0 and the zlib license".split())
    assert [(d.label, d.kind) for d in found] == [("gpl-2", "identifier"), ("zlib", "mention")]
    assert licenses.detect("she gave him license to sail the boat".split()) == []


def test_empty_table_and_many_repeats(spark):
    docs = spark.createDataFrame([(1, "under the mit license " * 20_000)], "doc_id long, text string")
    assert licenses.with_licenses(docs.limit(0)).count() == 0
    assert len(licenses.with_licenses(docs).first().licenses.detections) >= 20_000
