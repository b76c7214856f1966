"""Quality rules: counts against plain Python, and what the distances let through."""

import random

from strata.llm import quality

SPACES = " \t\n\v\f\r"


def _words(text):
    return "".join(" " if c in SPACES else c for c in text).split(" ") if text else []


def _brute_force(text):
    words = [w for w in _words(text) if w]
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    repeated = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(5)}
    lines = [line for line in (text or "").split("\n") if line.strip(SPACES)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)),
            len(repeated))


def test_counts_equal_plain_python(spark):
    draw = random.Random(5)
    parts = ["a", "b", "é", "世界", "#", " ", " ", " ", "\n", "\t", "\x1c", "a b", "a b a b a b\n"]
    texts = [None, "", "\n", " a", *("".join(draw.choices(parts, k=draw.randint(0, 60))) for _ in range(400))]
    rows = [(i, t, draw.choice(["en", "xx", None]), "kept") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality string")
    for row in quality.with_quality(docs.repartition(3)).collect():
        q = row.quality
        assert (q.n_words, q.word_chars, q.n_symbols, q.n_dup_lines, q.n_repeat_words) == _brute_force(row.text), row
        assert q.base_failed == (q.n_words < 10 or 100 * q.n_repeat_words > 20 * q.n_words)


def test_noise_is_rejected_and_prose_kept(spark):
    # Made-up texts: prose of common and invented words, and the same words as symbol noise.
    draw = random.Random(9)
    common = quality.COMMON_WORDS["en"].split()
    prose = [" ".join(draw.choice(common) if draw.random() < 0.4 else "".join(draw.choices("abcdeinorst", k=7))
                      for _ in range(300)) for _ in range(40)]
    noise = " ".join(word + "$$$" for word in prose[0].split())
    rows = [(i, t, "en") for i, t in enumerate([*prose, noise])]
    found = quality.with_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert [r.doc_id for r in found.where("NOT quality.kept").collect()] == [40]


def test_prose_of_any_language_is_kept(spark):
    # Made-up prose: common and invented words; Russian letters for a language without a word list.
    draw = random.Random(4)
    letters = {"ru": "абвгдеиклмнопрст"}

    def prose(lang):
        common = quality.COMMON_WORDS.get(lang, "и в не на что он с как это по").split()
        return " ".join(draw.choice(common) if draw.random() < 0.4 else
                        "".join(draw.choices(letters.get(lang, "abcdeinorst"), k=7)) for _ in range(300))

    rows = [(prose(lang), None if i % 4 == 0 else " " if i % 4 == 1 else lang)
            for lang, n in (("en", 60), ("fr", 12), ("es", 12), ("ru", 12)) for i in range(n)]
    noise = " ".join(word + "$$$" for word in rows[0][0].split())
    docs = spark.createDataFrame([*rows, (noise, None)], "text string, lang string")
    assert [r.text for r in quality.with_quality(docs).where("NOT quality.kept").collect()] == [noise]
    unnamed = quality.with_quality(docs.where("text LIKE '%the%'").selectExpr("text", "CAST(NULL AS string) AS lang"))
    assert [r.text for r in unnamed.where("NOT quality.kept").collect()] == [noise]


def test_noise_is_no_measure_for_itself(spark):
    # Made-up texts: English prose, two other languages with one text each, and symbol noise of a language of its own.
    draw = random.Random(8)

    def prose(common, letters, n=300):
        return " ".join(draw.choice(common.split()) if draw.random() < 0.4 else "".join(draw.choices(letters, k=7))
                        for _ in range(n))

    english = [(prose(quality.COMMON_WORDS["en"], "abcdeinorst"), "en") for _ in range(20)]
    rare = [(prose("и в не на что он с как", "абвгдеиклмнопрст"), "ru"), (prose("il di che non per una", "abcdeinorst"), "it")]
    noise = [" ".join(word + "$#|" for word in prose("a b c", "abcde", n).split()) for n in (300, 5000)]
    rows = [*english, *rare, (noise[0], None), (noise[1], "xx"), (noise[0], "yy")]
    found = quality.with_quality(spark.createDataFrame(rows, "text string, lang string")).where("NOT quality.kept")
    assert sorted(str(r.lang) for r in found.collect()) == ["None", "xx", "yy"]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert quality.with_quality(docs).count() == 0
