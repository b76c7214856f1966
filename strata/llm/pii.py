"""Personal data found by anchor expansion.

One Aho-Corasick pass stops at the few places where personal data can be: digits, at-signs,
plus signs, URL schemes and words such as ``iban`` or ``street``. From each anchor a small
deterministic parser expands to both sides and validates what it finds, so the cost of a text
follows its length and its anchors.
"""

from __future__ import annotations

import re
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone", "address", "account", "login")

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NOT_LOCAL = re.compile(r"[^A-Za-z0-9._%+-]")
_IP = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_DIGIT_GROUPS = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_HOUSE_NUMBER = re.compile(r"[0-9]{1,5}[A-Za-z]?\Z")
_STREET_NAME = re.compile(r"[A-Z][\w'-]*")
_IBAN = re.compile(r"[ :#.]{1,3}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})")
_ACCOUNT = re.compile(r" (?:number|no|nr)\.?[ :#]{1,3}([0-9](?:[ -]?[0-9]){7,16})(?![0-9])")
_USER_INFO = re.compile(r"[^\s/@:]+:[^\s/@]+@[A-Za-z0-9.-]+")

_STREETS = ("Street", "Avenue", "Road", "Lane", "Boulevard")


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _valid_iban(text: str) -> bool:
    compact = text.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1


@lru_cache(maxsize=1)
def _anchors() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    anchors = {**dict.fromkeys("0123456789", "digit"), "@": "at", "+": "plus", "://": "scheme",
               **dict.fromkeys(("IBAN", "iban", "Iban"), "iban"), **dict.fromkeys(("ccount", "CCOUNT"), "account"),
               **{f" {street}": "street" for street in _STREETS}}
    for text, cue in anchors.items():
        automaton.add_word(text, (cue, len(text)))
    automaton.make_automaton()
    return automaton


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _house_before(text: str, end: int, first: int) -> int | None:
    """Where the house number starts that one to four capitalised words up to ``end`` follow, going back word by word."""
    found = None
    for n_words in range(5):
        start = text.rfind(" ", first, end) + 1 or first
        word = text[start:end]
        if n_words and (m := _HOUSE_NUMBER.search(word)):
            found = start + m.start()
        if start == first or not _STREET_NAME.fullmatch(word):
            break
        end = start - 1
    return found


def find_spans(text: str) -> list[tuple[int, int, str]]:
    """All spans of a text as (start, end, kind), in code points, by start and then by kind.

    Matches of one kind never overlap: the leftmost wins, and the search goes on behind it
    even where the match fails its validation. Spans of different kinds may overlap.
    """
    spans: list[tuple[int, int, str]] = []
    free = dict.fromkeys(KINDS, 0)

    def take(kind: str, start: int, end: int, valid: bool) -> None:
        free[kind] = end
        if valid:
            spans.append((start, end, kind))

    digits_end = -1
    for last, (cue, size) in _anchors().iter(text):
        at = last - size + 1
        if cue == "digit":
            if digits_end == at:  # inside a run of digits that has been looked at
                digits_end += 1
                continue
            digits_end = at + 1
            if at >= free["ip"] and (m := _IP.match(text, at)):
                take("ip", at, m.end(), all(len(p.lstrip("0")) < 4 and int(p) <= 255 for p in m[0].split(".")))
            if at >= free["card"] and (m := _DIGIT_GROUPS.match(text, at)):
                digits = _digits(m[0])
                take("card", at, m.end(), 12 <= len(digits) <= 19 and passes_luhn(digits))
        elif cue == "at":
            start = at
            while start > free["email"] and not _NOT_LOCAL.match(text[start - 1]):
                start -= 1
            if start < at and (m := _DOMAIN.match(text, at + 1)):
                take("email", start, m.end(), True)
        elif cue == "plus":
            if at >= free["phone"] and (m := _PHONE.match(text, at)):
                take("phone", at, m.end(), 9 <= len(_digits(m[0])) <= 15)
        elif cue == "street":
            if not text[last + 1:last + 2].isalnum() and (start := _house_before(text, at, free["address"])) is not None:
                take("address", start, last + 1, True)
        elif cue == "scheme":
            if at >= free["login"] and (m := _USER_INFO.match(text, last + 1)):
                take("login", last + 1, m.end(), True)
        elif last + 1 >= free["account"]:
            if m := (_IBAN if cue == "iban" else _ACCOUNT).match(text, last + 1):
                take("account", m.start(1), m.end(1), cue == "account" or _valid_iban(m[1]))
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def redact(text: str) -> str:
    """The text with a marker such as ``[EMAIL]`` in place of each span; overlapping spans share the first one's."""
    out, done = [], 0
    for start, end, kind in find_spans(text):
        if start >= done:
            out += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join([*out, text[done:]])


def with_pii_spans(docs: DataFrame, text_col: str = "text", out_col: str = "pii") -> DataFrame:
    """Add an array of ``(start, end, kind)`` to every row; a null or empty text has none.

    All other columns and repeated rows stay as they are; a column called ``out_col`` is replaced.
    """

    @F.arrow_udf("array<struct<start:int,end:int,kind:string>>")
    def spans(texts: pa.Array) -> pa.Array:
        span = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())])
        found = ([dict(zip(("start", "end", "kind"), s)) for s in find_spans(text.as_py() or "")] for text in texts)
        return pa.array(found, pa.list_(span))

    return docs.withColumn(out_col, spans(text_col))


def redacted(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace the personal data in every text by markers; a null text stays null, all else is kept."""

    @F.arrow_udf("string")
    def clean(texts: pa.Array) -> pa.Array:
        return pa.array([redact(text.as_py()) if text.is_valid else None for text in texts], pa.string())

    return docs.withColumn(text_col, clean(text_col))
