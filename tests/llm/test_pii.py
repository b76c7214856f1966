"""Personal data: anchor expansion against the plain patterns on random texts."""

import random
import re

from strata.llm import pii

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = int(d) * (1 + i % 2)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def _valid(kind, text):
    digits = re.sub("[^0-9]", "", text)
    if kind == "ip":
        return all(int(p) <= 255 for p in text.split("."))
    if kind == "card":
        return 12 <= len(digits) <= 19 and _luhn(digits)
    return kind == "email" or 9 <= len(digits) <= 15


def _brute_force(text):
    return sorted((m.start(), m.end(), kind) for kind, pattern in PATTERNS.items()
                  for m in re.finditer(pattern, text) if _valid(kind, m[0]))


def test_expansion_equals_the_patterns_on_random_texts():
    draw = random.Random(7)
    parts = ["a", "B.", "x-y", "@", "@@", ".", " ", "-", "+", "+1", "(", ")", "1", "22", "255", "256", "1.2.3.4",
             "4111111111111111", "4111 1111-1111 1111", "é", "٣", "\n", "me@host.example", "+49 30 901820"]
    for _ in range(20_000):
        text = "".join(draw.choices(parts, k=draw.randint(0, 14)))
        got = sorted(s for s in pii.find_spans(text) if s[2] in PATTERNS)
        assert got == _brute_force(text), text


def test_added_kinds_and_redaction():
    # Addresses and numbers made up for this test.
    text = "Write to 12 Long Oak Street. IBAN GB82 WEST 1234 5698 7654 32, ftp://joe:pw1@host.example/x"
    assert [text[a:b] for a, b, kind in pii.find_spans(text) if kind in ("address", "account", "login")] == [
        "12 Long Oak Street", "GB82 WEST 1234 5698 7654 32", "joe:pw1@host.example"]
    assert pii.redact("mail a@b.example or +1 (377) 555-0271.") == "mail [EMAIL] or [PHONE]."


def test_addresses_equal_their_pattern_at_any_length():
    # Made-up addresses; names and what stands before them may be longer than any window.
    draw = random.Random(6)
    pattern = re.compile(r"[0-9]{1,5}[A-Za-z]? (?:[A-Z][\w'-]* ){1,4}Street(?![A-Za-z0-9])")
    words = ["12", "7b", "123456", "A12", "Elm", "O'Hara-Lee", "at", "", "N" * 200, "Elm\n3", "é"]
    for _ in range(3000):
        text = " ".join([*draw.choices(words, k=draw.randint(0, 7)), "Street", draw.choice(["", ".", "x"])])
        found = [text[a:b] for a, b, kind in pii.find_spans(text) if kind == "address"]
        assert found == [m[0] for m in pattern.finditer(text)], text


def test_odd_rows_keep_their_columns(spark):
    rows = [(1, None, "x"), (1, None, "x"), (2, "", None), (None, "a@b.example " * 3000, "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, pii string")
    found = pii.with_pii_spans(docs)
    assert found.columns == docs.columns
    assert sorted(len(r.pii) for r in found.collect()) == [0, 0, 0, 3000]
    assert pii.with_pii_spans(docs.limit(0)).count() == 0
    clean = pii.redacted(docs)
    assert sorted((r.text or "")[:7] for r in clean.collect()) == ["", "", "", "[EMAIL]"]
