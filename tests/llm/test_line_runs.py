"""Common lines, found in runs, compared with a plain count over all documents."""

import random
import re
from collections import Counter
from hashlib import sha256

from strata.llm import line_runs, queries

SPACE = " \t\n\v\f\r"


def key(line):
    return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(SPACE))


def plain(texts, least):
    """Kept text, lines before and lines dropped of every text."""
    documents = Counter(k for text in texts for k in {key(line) for line in (text or "").split("\n")} if k)
    rows = []
    for text in texts:
        lines = (text or "").split("\n")
        kept = [line for line in lines if not key(line) or documents[key(line)] < least]
        rows.append(("\n".join(kept), len(lines), len(lines) - len(kept)))
    return rows


def made_up_texts(count, seed=2):
    draw = random.Random(seed)
    usual = ["Home", " home\t", "HOME\r", "Über uns", "über uns", "ÜBER UNS", "", "  ", "\x1cnot a space", "a b", "a  b"]
    return [None, "", "\n\n"] + ["\n".join(draw.choices(usual + [f"line {draw.randint(0, count)}"], k=draw.randint(1, 8))) for _ in range(count)]


def test_any_batches_and_fan_in_find_the_lines_of_a_plain_count(spark, tmp_path):
    texts = made_up_texts(150)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for fan_in, batches in ((2, 7), (3, 3), (9, 1)):
        runs = line_runs.LineRuns(spark, str(tmp_path / f"runs-{fan_in}"), 5, fan_in)
        for i in range(batches):
            runs.add(docs.where(docs.doc_id % batches == i))
        assert all(len(level) < fan_in for level in runs.levels)
        found = line_runs.without_lines(docs, runs.settled()).orderBy("doc_id").collect()
        assert [tuple(r.lines) for r in found] == plain(texts, 5)


def test_digests_of_a_table_in_several_files(spark, tmp_path):
    texts = made_up_texts(120, seed=4)
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(6).write.parquet(f"{tmp_path}/documents.parquet")
    found = queries.common_lines_removed(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [tuple(r) for r in found] == [(i, lines, dropped, sha256(kept.encode()).hexdigest())
                                         for i, (kept, lines, dropped) in enumerate(plain(texts, 10))]


def test_repeated_rows_count_each_and_other_columns_stay(spark, tmp_path):
    docs = spark.createDataFrame([(1, "same\nline")] * 3 + [(None, "line")], "doc_id long, text string").selectExpr("*", "'x' AS lines", "1 AS high")
    runs = line_runs.LineRuns(spark, str(tmp_path / "runs"), 4)
    assert line_runs.without_lines(docs, runs.settled()).count() == 4
    runs.add(docs)
    found = line_runs.without_lines(docs, runs.settled())
    assert found.columns == ["doc_id", "text", "high", "lines"]
    assert sorted(r.lines.kept for r in found.collect()) == ["", "same", "same", "same"]
    assert line_runs.without_lines(docs.limit(0), runs.settled()).count() == 0
