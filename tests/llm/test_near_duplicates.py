"""Near duplicates against comparing all pairs."""

import random
import re

from strata.llm import near_duplicates


def _set(text):
    raw = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", raw)
    if not words:
        return frozenset()
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4)))


def _all_pairs(rows):
    sets = [(doc, _set(text)) for doc, text in rows]
    root = {i: i for i in range(len(rows))}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, (_, a) in enumerate(sets):
        for j, (_, b) in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 75 * len(a | b):
                root[max(find(i), find(j))] = min(find(i), find(j))
    smallest = {}
    for i, (doc, _) in enumerate(sets):
        smallest[find(i)] = min(doc, smallest.get(find(i), doc))
    return sorted((doc, len(s), smallest[find(i)]) for i, (doc, s) in enumerate(sets))


def _texts(seed):
    draw = random.Random(seed)
    word = lambda: "".join(draw.choices("abcdefgh", k=draw.randint(2, 5)))
    passage = " ".join(word() for _ in range(40))
    texts = [None, "", " \n", "one", "One", "two words"]
    for size in (6, 12, 30, 80, 200):
        for _ in range(4):
            base = [word() for _ in range(size)]
            for _ in range(draw.randint(1, 12)):
                copy = list(base)
                for _ in range(draw.randint(0, max(1, size // 25))):
                    copy[draw.randrange(size)] = word()
                text = " ".join(copy)
                texts.append(draw.choice([text, text, text.upper(), f"{text}\n{passage}"]))
    draw.shuffle(texts)
    return list(enumerate(texts, 100))


def test_equal_to_comparing_all_pairs(spark):
    rows = _texts(1)
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' AS duplicates").repartition(3)
    found = near_duplicates.with_groups(docs)
    assert found.columns == docs.columns
    got = sorted((r.doc_id, r.duplicates.n_shingles, r.duplicates.component_id) for r in found.collect())
    assert got == _all_pairs(rows)
    kept = near_duplicates.without_near_duplicates(docs).collect()
    assert sorted(r.doc_id for r in kept) == sorted({component for _, _, component in got})


def test_repeated_rows_and_ids(spark):
    text = " ".join(f"w{i}" for i in range(50))
    rows = [(1, text), (1, text), (1, "something else altogether here now"), (None, text), (None, None), (7, text + " end")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = near_duplicates.with_groups(docs).collect()
    assert sorted((r.doc_id or 0, r.duplicates.component_id or 0) for r in found) == [
        (0, 0), (0, 1), (1, 1), (1, 1), (1, 1), (7, 1)]
    assert near_duplicates.without_near_duplicates(docs).count() == 3
    assert near_duplicates.with_groups(docs.limit(0)).count() == 0


def test_each_text_is_sketched_once(spark, capsys):
    """A second sketch would cost the time again, and another Python worker for every task."""
    docs = spark.createDataFrame([(1, "a b c d e f"), (2, "A b c d e f"), (3, None), (4, " ")], "doc_id long, text string")
    sets = near_duplicates._distinct_sets(docs, "text", "doc_id")
    sets.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    assert [(r.id, len(r.sketch)) for r in sets.collect()] == [(1, 2)]


def test_copies_of_one_text_with_many_edits(spark):
    """Copies that are too far from the original may still be near one another."""
    draw = random.Random(5)
    base = [f"w{i}" for i in range(120)]

    def edited(words, edits):
        copy = list(words)
        for _ in range(edits):
            copy[draw.randrange(len(copy))] = f"x{draw.randrange(10 ** 6)}"
        return copy

    texts = [edited(base, draw.randint(0, 9)) for _ in range(80)]
    texts += [edited(draw.choice(texts[:80]), draw.randint(1, 2)) for _ in range(60)]
    rows = [(i, " ".join(words)) for i, words in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = near_duplicates.with_groups(docs).collect()
    assert sorted((r.doc_id, r.duplicates.n_shingles, r.duplicates.component_id) for r in found) == _all_pairs(rows)


def test_cut_copies_at_the_lowest_similarity(spark):
    """A copy with exactly three quarters of the shingles of its text is linked, whatever their hashes."""
    rows = []
    for i in range(400):
        size = 60 + i % 16 * 4
        words = [f"t{i}w{j}" for j in range(size + 4)]
        rows += [(2 * i, " ".join(words)), (2 * i + 1, " ".join(words[:size * 3 // 4 + 4]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = near_duplicates.with_groups(docs).collect()
    assert [r.doc_id for r in found if r.duplicates.component_id != r.doc_id // 2 * 2] == []


def test_candidates_grow_with_the_copies_not_with_their_pairs(spark, monkeypatch):
    """Copies with edits of their own are hardly ever compared with each other, and repeated rows without an id are one text."""
    pairs = []
    across = near_duplicates._across_groups
    monkeypatch.setattr(near_duplicates, "_across_groups", lambda clues: pairs.append(across(clues)) or pairs[-1])
    draw, base, rows = random.Random(3), [f"w{i}" for i in range(150)], []
    for i in range(800):
        words = list(base)
        for _ in range(draw.randint(0, 9)):
            words[draw.randrange(150)] = f"x{draw.randrange(10 ** 6)}"
        rows.append((i, " ".join(words)))
    rows += [(None, " ".join(f"v{i}" for i in range(size))) for size in (100, 103) for _ in range(300)]
    assert near_duplicates.find_groups(spark.createDataFrame(rows, "doc_id long, text string")).count() > 700
    assert pairs[0].count() < 800
