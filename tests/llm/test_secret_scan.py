"""Secret scan: candidates with their neighbours, and held-out accuracy of the forest."""

import hashlib

from strata.llm import secret_scan


def _labelled(spark, seed, n):
    # Made-up strings and labels.
    cues = [("token = \"", True), ("password: ", True), ("commit ", False), ("checksum ", False), ("data/", False)]
    rows = [(hashlib.sha1(f"{seed}{i}".encode()).hexdigest(), "some words " + cue, "more", secret)
            for i in range(n) for cue, secret in cues]
    rows += [(None, "x", "y", True), ("abc123", None, None, None)]
    return spark.createDataFrame(rows, "candidate string, before string, after string, is_secret boolean")


def test_forest_is_right_on_held_out_findings(spark):
    model = secret_scan.train(_labelled(spark, "a", 60))
    held_out = _labelled(spark, "b", 20).where("is_secret IS NOT NULL AND candidate IS NOT NULL")
    found = secret_scan.score(model, held_out.withColumnRenamed("is_secret", "truth")).collect()
    assert sum(r.truth == r.is_secret for r in found) >= 0.95 * len(found)


def test_training_rows_are_bounded_and_stable(spark):
    # Made-up findings, a third of them copies of one.
    rows = [(f"string{i if i % 3 else 0}", "key =", None, i % 2 == 0 and i % 3 > 0) for i in range(3000)]
    findings = spark.createDataFrame(rows, "candidate string, before string, after string, is_secret boolean")
    picked = [secret_scan.training_rows(findings.repartition(n), 500).collect() for n in (2, 7)]
    assert picked[0] == picked[1] and 250 < len(picked[0]) <= 500 and len(set(picked[0])) == len(picked[0])
    assert secret_scan.training_rows(findings, 5000).count() == 2001
    assert secret_scan.training_rows(findings.limit(0), 500).count() == 0


def test_candidates_of_odd_texts(spark):
    # Credentials made up for this test.
    rows = [(1, "my token = \"a1b2c3d4e5f6a7b8\", then a1b2c3d4e5f6a7b8\nend"), (2, None), (2, None), (3, ""),
            (4, "x9" * 30_000), (5, "no-digits-in-this-long-word"), (None, "k1k2k3k4k5k6k7=  |  z1z2z3z4z5z6z7")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS word", "'c' AS candidate")
    found = secret_scan.find_candidates(docs).collect()
    assert sorted((r.doc_id or 0, r.word, len(r.candidate)) for r in found) == [
        (0, 0, 15), (0, 2, 14), (1, 3, 16), (1, 5, 16), (4, 0, 60_000)]
    first = next(r for r in found if r.doc_id == 1 and r.word == 3)
    assert (first.before, first.after) == ("my token = \"", "\", then a1b2c3d4e5f6a7b8 end")
    assert secret_scan.find_candidates(docs.limit(0)).count() == 0


def test_assigned_values_are_candidates(spark):
    # Credentials made up for this test.
    texts = {
        "api_key=sk1234567890abcdefgh": ["sk1234567890abcdefgh"],
        "GET /a?user=me&token=9f8e7d6c5b4a39281706&page=2": ["9f8e7d6c5b4a39281706"],
        "DEBUG=1\nAWS_SECRET_ACCESS_KEY=wJalrXUtnFEMI/K7MDENGbPxRfi\nPORT=80": ["wJalrXUtnFEMI/K7MDENGbPxRfi"],
        "DB_PASSWORD=CorrectHorseBattery": ["CorrectHorseBattery"],
        "{\"password\": \"CorrectHorseBattery\"}": ["CorrectHorseBattery"],
        "Authorization: Bearer abcdefGHIJKLmnop==": ["abcdefGHIJKLmnop=="],
        "the password is CorrectHorseBattery now": ["CorrectHorseBattery"],
        "international organisations": [],
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {i: [] for i in range(len(texts))}
    for r in secret_scan.find_candidates(docs).orderBy("doc_id", "word", "nth").collect():
        found[r.doc_id].append(r.candidate)
    assert list(found.values()) == list(texts.values())
