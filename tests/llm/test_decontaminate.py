"""Benchmark passages in texts: planted copies and rewordings are found, clean texts are not."""

import random

import numpy as np

from strata.llm import decontaminate


def _corpus(seed):
    # Made-up words, so that only planted passages can match.
    draw = random.Random(seed)
    words = ["".join(draw.choices("abcdefghijklmnop", k=draw.randint(3, 8))) for _ in range(3000)]
    text = lambda n: " ".join(draw.choice(["the", "of", "and"]) if draw.random() < 0.3 else draw.choice(words) for _ in range(n))
    items = [(i, text(draw.randint(12, 60)) + ". " + text(6)) for i in range(30)]
    docs, planted = [], {}
    for doc in range(300):
        body = [text(draw.randint(0, 150)), text(draw.randint(5, 150))]
        if doc % 10 == 0:
            item, passage = draw.choice(items)
            kept = [w for w in passage.split() if draw.random() > 0.1 * (doc % 20 == 0)]
            body.insert(1, " ".join(kept).upper() if doc % 30 == 0 else " ".join(kept))
            planted[doc] = item
        docs.append((doc, " ".join(body)))
    return docs, items, planted


def test_planted_items_are_found_in_any_block_size(spark):
    docs, items, planted = _corpus(3)
    table = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "'x' AS leaks").repartition(3)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for size in (1000, 16):
        found = decontaminate.with_leaks(table, benchmark, block_items=size)
        assert found.columns == table.columns
        assert {r.doc_id: [x.item_id for x in r.leaks] for r in found.collect() if r.leaks} == {
            doc: [item] for doc, item in planted.items()}


def test_items_that_many_texts_hold(spark):
    docs, items, planted = _corpus(5)
    held = "Which gas do green plants take in from air. Mostly carbon dioxide"
    docs = [(doc, f"{text} {held} {docs[doc - 1][1]}" if doc % 3 == 1 else text) for doc, text in docs]
    benchmark = spark.createDataFrame([*items, (99, held)], "item_id long, text string")
    for size in (300, 12):
        table = spark.createDataFrame(docs[:size], "doc_id long, text string")
        found = decontaminate.with_leaks(table, benchmark).collect()
        assert [r.doc_id for r in found if 99 in [x.item_id for x in r.leaks]] == list(range(1, size, 3))
        assert all(planted[r.doc_id] in [x.item_id for x in r.leaks] for r in found if r.doc_id in planted)


def test_common_subsequence_against_the_table_method():
    draw = random.Random(8)
    for _ in range(500):
        a, b = (draw.choices(range(5), k=draw.randint(0, 15)) for _ in range(2))
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
        assert decontaminate.common_subsequence(tuple(a), b) == table[-1][-1]


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (1, None), (2, ""), (None, "one two three")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, None), (2, ""), (3, "One, two. Three!"), (3, "One, two. Three!")],
                                      "item_id long, text string")
    found = decontaminate.with_leaks(docs, benchmark)
    assert sorted(len(r.leaks) for r in found.collect()) == [0, 0, 0, 2]
    assert decontaminate.with_leaks(docs, benchmark.limit(0)).where("size(leaks) > 0").count() == 0
    assert decontaminate.with_leaks(docs.limit(0), benchmark).count() == 0


def test_long_blocks_are_taken_in_slices_of_whole_passages():
    row = np.sort(np.random.default_rng(3).integers(0, 900, 5 * decontaminate.SLICE_PAIRS))
    parts = list(decontaminate._slices(row))
    assert np.array_equal(np.concatenate([row[part] for part in parts]), row) and len(parts) >= 5
    assert all(row[a.stop - 1] < row[b.start] for a, b in zip(parts, parts[1:]))
    assert max(part.stop - part.start for part in parts) < decontaminate.SLICE_PAIRS + np.bincount(row).max()
    assert not list(decontaminate._slices(row[:0]))


def test_vectors_are_summed_by_run():
    draw = np.random.default_rng(4)
    vectors, index = draw.integers(-9, 9, (50, 6)), draw.integers(0, 50, 400)
    first = np.unique(np.append(0, draw.integers(0, 400, 60)))
    assert np.array_equal(decontaminate._sum_vectors(vectors, index, first), np.add.reduceat(vectors[index], first, axis=0))
    assert decontaminate._sum_vectors(vectors, index[:0], first[:0]).shape == (0, 6)
