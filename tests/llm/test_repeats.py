"""Long repeats against a search of every window."""

import random

import pytest

from strata.llm import repeats


def _brute_force(rows, n):
    seen, out = set(), {}
    for doc, text in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        hidden = set()
        for i in range(len(data) - n + 1):
            window = data[i:i + n]
            if window in seen:
                hidden.update(range(i, i + n))
            seen.add(window)
        kept = bytes(b for i, b in enumerate(data) if i not in hidden)
        runs = sum(1 for i in hidden if i - 1 not in hidden)
        out[doc] = (len(data), len(hidden), runs, kept)
    return out


def _texts(seed, letters, n_docs=60):
    draw = random.Random(seed)
    passages = ["".join(draw.choices(letters, k=draw.randint(5, 60))) for _ in range(12)]
    parts = lambda: draw.choice([draw.choice(passages), "".join(draw.choices(letters, k=draw.randint(1, 25)))])
    texts = ["".join(parts() for _ in range(draw.randint(0, 8))) for _ in range(n_docs)]
    return list(enumerate([None, "", "a" * 900, "ab" * 300, texts[0], *texts]))


@pytest.mark.parametrize("letters, min_bytes, max_strings", [("ab", 12, 50_000), ("abcdé世 ", 20, 50_000), ("abcd", 16, 1)])
def test_equal_to_a_search_of_every_window(spark, monkeypatch, letters, min_bytes, max_strings):
    monkeypatch.setattr(repeats, "MAX_STRINGS", max_strings)
    rows = _texts(min_bytes, letters)
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' AS unique").repartition(3)
    found = repeats.without_repeats(docs, min_bytes=min_bytes)
    assert found.columns == docs.columns
    got = {r.doc_id: (r.unique.n_bytes, r.unique.n_removed, r.unique.n_spans, bytes(r.unique.kept)) for r in found.collect()}
    assert got == _brute_force(rows, min_bytes)


def test_stretches_differ_by_any_bit_of_their_hash(spark, monkeypatch):
    whole = repeats._stretches

    def upper_half(texts, min_bytes):
        key, content, *rest = whole(texts, min_bytes)
        return key, content >> 32 << 32, *rest

    monkeypatch.setattr(repeats, "_stretches", upper_half)
    rows = _texts(3, "abcd")
    found = repeats.without_repeats(spark.createDataFrame(rows, "doc_id long, text string"), min_bytes=16).collect()
    assert {r.doc_id: bytes(r.unique.kept) for r in found} == {i: r[3] for i, r in _brute_force(rows, 16).items()}


def test_intervals_report_every_later_occurrence():
    text = "xbananas ybananas zbanana!"
    suffixes = [(text[i:].encode(), (0, i), ord(text[i - 1])) for i in (1, 10, 19)]
    assert sorted(repeats.scan_intervals(suffixes, 4)) == [((0, 10), 8, (0, 1)), ((0, 19), 6, (0, 1))]


def test_repeated_rows_and_ids(spark):
    passage = "".join(random.Random(1).choices("abcdefgh", k=150))
    rows = [(1, passage), (1, passage), (1, passage + "x"), (None, "-" + passage), (2, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted((r.doc_id or 0, r.unique.n_bytes, r.unique.n_removed) for r in repeats.without_repeats(docs).collect())
    assert found == [(0, 151, 0), (1, 150, 150), (1, 150, 150), (1, 151, 150), (2, 0, 0)]
    texts = {None: "-" + passage, 2: "", 1: passage + "x"}
    for r in repeats.find_repeats(docs).collect():
        assert texts[r.doc_id][r.start:r.start + r.length] == texts[r.first_id][r.first_start:r.first_start + r.length]
    assert repeats.without_repeats(docs.limit(0)).count() == 0


def test_many_texts_under_one_id(spark):
    draw = random.Random(7)
    string = lambda n: "".join(draw.choices("abcdefgh", k=n))
    parts = [(string(i), string(120)) for i in range(1, 401)]
    rows = [(0, "|".join(["", *(passage for _, passage in parts)])), *((1, own + passage) for own, passage in parts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.text: bytes(r.unique.kept).decode() for r in repeats.without_repeats(docs).where("doc_id = 1").collect()}
    assert found == {own + passage: own for own, passage in parts}
