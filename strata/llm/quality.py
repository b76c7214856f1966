"""Quality rules for prose: repetition counts, and how far a text strays from its language.

A text's characters and common words are counted into two histograms and compared with those
of its whole language in the corpus by Jensen-Shannon distance (0: alike, 1: nothing shared).
Symbol noise, word lists and shouting keep few of a language's function words or shift its
character classes, whatever the language. A language with too little text to know its words by
is compared with the others by its share of letters, digits, punctuation and symbols.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from strata.llm import text_arrays as ta

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW = 5
#: Shorter texts say too little about their distribution and are not judged by it.
MIN_WORDS_FOR_DISTANCE = 40
MAX_CHARACTER_DISTANCE = 0.2
MAX_WORD_DISTANCE = 0.22
#: Counts of a short text scatter around their language: divided by the root of its words, this is allowed on top.
SCATTER = 1.5

#: Only a language with this many texts and words is a measure for its texts; otherwise noise would be compared with itself.
MIN_REFERENCE_TEXTS = 5
MIN_REFERENCE_WORDS = 1000

#: Frequent function words by language; they make the word histogram.
COMMON_WORDS = {
    "en": "the of and to in a is that it was for on with as be by are this from at or an not have which",
    "fr": "de la le et les des en un du une que est pour qui dans a par plus pas au sur ne se ce il sont",
    "de": "der die und in den von zu das mit sich des auf ist im dem nicht ein eine als auch es an werden aus",
    "es": "de la que el en y a los se del las un por con no una su para es al lo como o este",
}

_CLASSES = np.full(256, 6, np.int64)  # all bytes of non-ASCII letters and signs
_CLASSES[:128] = 5
for _class, _characters in enumerate(("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789",
                                      " \t\n\v\f\r", ".,;:!?'\"()-")):
    _CLASSES[list(_characters.encode())] = _class
N_CLASSES = 7

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True
_CONTINUATION = ta.byte_set((0x80, 0xBF))

_WORDS = sorted({w for words in COMMON_WORDS.values() for w in words.split()})
N_BINS = N_CLASSES + len(_WORDS) + 1

RESULT = ("struct<n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,n_repeat_words:bigint,"
          "character_distance:double,word_distance:double,base_failed:boolean,kept:boolean>")


def _histograms(texts: ta.Texts, words: ta.Words) -> np.ndarray:
    """A row per text: bytes by character class, then words by common word (last: any other)."""
    n = len(texts)
    row = np.repeat(np.arange(n) * N_CLASSES, np.diff(texts.offsets))
    classes = np.bincount(row + _CLASSES[texts.data], minlength=n * N_CLASSES).reshape(n, N_CLASSES)
    known = ta.hash_strings(_WORDS)
    order = np.argsort(known)
    hashes = ta.hash_words(texts, words, lower=True)
    at = np.minimum(np.searchsorted(known[order], hashes), len(known) - 1)
    found = np.where(known[order][at] == hashes, order[at], len(known))
    width = len(known) + 1
    counts = np.bincount(words.text * width + found, minlength=n * width).reshape(n, width)
    return np.hstack([classes, counts])


def _divergence(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance, base 2, of each row of counts from the reference counts."""
    p = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    q = reference / max(reference.sum(), 1)
    middle = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        left = np.where(p > 0, p * np.log2(p / middle), 0).sum(axis=1)
        right = np.where(q > 0, q * np.log2(q / middle), 0).sum(axis=1)
    return np.sqrt(np.clip((left + right) / 2, 0, 1))


def _nearest(histograms: np.ndarray, references: list[np.ndarray]) -> np.ndarray:
    """Character and word distances of each row from the reference that it exceeds the limits least with."""
    distances = np.array([(_divergence(histograms[:, :N_CLASSES], reference[:N_CLASSES]),
                           _divergence(histograms[:, N_CLASSES:], reference[N_CLASSES:])) for reference in references])
    excess = np.maximum(distances[:, 0] - MAX_CHARACTER_DISTANCE, distances[:, 1] - MAX_WORD_DISTANCE)
    return distances[excess.argmin(axis=0), :, np.arange(len(histograms))].T


def _signs(histograms: np.ndarray) -> np.ndarray:
    """Letters of any case and script as one class, beside digits, punctuation and symbols."""
    return np.concatenate([histograms[..., [0, 1, 6]].sum(axis=-1, keepdims=True), histograms[..., [2, 4, 5]]], axis=-1)


def _language(lang_col: str) -> Column:
    return F.nullif(F.trim(lang_col), F.lit(""))


def language_references(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> dict[str | None, np.ndarray]:
    """Summed histograms of all texts of each language with enough text; if there is none, of the whole corpus as ``None``."""

    def totals(batches):
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.asarray(batch.column(1).to_pylist(), object)
            for texts in ta.blocks(batch.column(0)):
                found = _histograms(texts, ta.find_words(texts, ta.SPACED_WORDS))
                own = langs[texts.first:texts.first + len(texts)]
                for lang in set(own):
                    sums[lang] = sums.get(lang, 0) + np.append(found[own == lang].sum(axis=0), (own == lang).sum())
        rows = [(lang, i, int(n)) for lang, bins in sums.items() for i, n in enumerate(bins) if n]
        names = ("lang", "bin", "n")
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.string(), pa.int32(), pa.int64()))], names)

    counted = docs.select(F.col(text_col), _language(lang_col)).mapInArrow(totals, "lang string, bin int, n bigint")
    # The bin after the last one counts texts.
    bins = counted.rollup("bin", "lang").agg(F.grouping("lang").alias("whole"), F.sum("n").alias("n")).where("bin IS NOT NULL")
    enough = bins.groupBy("whole", "lang").agg(
        F.collect_list(F.struct("bin", "n")).alias("bins"),
        F.sum(F.when(F.col("bin") == N_BINS, F.col("n"))).alias("texts"),
        F.sum(F.when(F.col("bin").between(N_CLASSES, N_BINS - 1), F.col("n"))).alias("words")).where(
        (F.col("whole") == 1) | F.col("lang").isNotNull() & (F.col("texts") >= MIN_REFERENCE_TEXTS)
        & (F.col("words") >= MIN_REFERENCE_WORDS))
    references: dict[str | None, np.ndarray] = {None: np.zeros(N_BINS)}
    for row in enough.collect():
        histogram = np.zeros(N_BINS + 1)
        for at, n in row.bins:
            histogram[at] = n
        references[row.lang] = histogram[:N_BINS]
    whole = references.pop(None)
    return references or {None: whole}


def _repeated_words(words: ta.Words, hashes: np.ndarray, n: int) -> np.ndarray:
    """Per text: words inside a window of words that the text has more than once."""
    first, windows = ta.window_hashes(words.text, hashes, WINDOW)
    keys = windows ^ ta.mix(words.text[first].astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    twice = np.zeros(len(keys), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    change = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(change, first[twice], 1)
    np.add.at(change, first[twice] + WINDOW, -1)
    return np.bincount(words.text[np.cumsum(change[:-1]) > 0], minlength=n)


def _duplicate_lines(texts: ta.Texts, words: ta.Words, sums) -> np.ndarray:
    """Per text: lines with a word that equal an earlier line of the text."""
    breaks = np.flatnonzero(texts.data == 10)
    start = np.union1d(texts.offsets[:-1], breaks + 1)
    start = start[start < len(texts.data)]
    end = np.append(start[1:], len(texts.data))
    end = end - ((end > start) & (texts.data[end - 1] == 10))
    filled = np.searchsorted(words.start, end) > np.searchsorted(words.start, start)
    start, end = start[filled], end[filled]
    text = np.searchsorted(texts.offsets, start, "right") - 1
    keys = ta.range_hashes(sums, start, end) ^ ta.mix(text.astype(np.uint64) + np.uint64(1))
    _, firsts = np.unique(keys, return_index=True)
    return np.bincount(text, minlength=len(texts)) - np.bincount(text[firsts], minlength=len(texts))


def _score(texts: ta.Texts, langs: np.ndarray, references: dict[str, np.ndarray]) -> list[np.ndarray]:
    n = len(texts)
    words = ta.find_words(texts, ta.SPACED_WORDS)
    sums = ta.prefix_hashes(texts.data)
    n_words = np.bincount(words.text, minlength=n)
    characters = ta.sums_per_text(texts, ta.SPACED_WORDS[texts.data] & ~_CONTINUATION[texts.data])
    symbols = ta.sums_per_text(texts, _SYMBOLS[texts.data])
    repeated = _repeated_words(words, ta.range_hashes(sums, words.start, words.end), n)
    histograms = _histograms(texts, words)
    by_class, by_word = np.zeros(n), np.zeros(n)
    for lang in set(langs):
        own = langs == lang
        if lang is None or lang in references or None in references:
            compared = [references[lang]] if lang in references else list(references.values())
            by_class[own], by_word[own] = _nearest(histograms[own], compared)
        else:
            by_class[own] = np.min([_divergence(_signs(histograms[own]), _signs(r)) for r in references.values()], axis=0)
    failed = (n_words < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * n_words)
    scatter = SCATTER / np.sqrt(np.maximum(n_words, 1))
    strays = (by_class > MAX_CHARACTER_DISTANCE + scatter) | (by_word > MAX_WORD_DISTANCE + scatter)
    strays &= n_words >= MIN_WORDS_FOR_DISTANCE
    return [n_words, characters, symbols, _duplicate_lines(texts, words, sums), repeated, by_class, by_word, failed,
            ~failed & ~strays]


def with_quality(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", out_col: str = "quality") -> DataFrame:
    """Add a struct of counts, distances and the verdict ``kept`` to every row.

    All other columns and repeated rows stay as they are; a column called ``out_col`` is
    replaced. A null text counts as empty and fails. A text of a null or blank language is
    compared with the language that it is nearest to. A text of a language under ``MIN_REFERENCE_TEXTS`` texts or
    ``MIN_REFERENCE_WORDS`` words is judged by its signs alone and has a word distance of 0. Texts under ``MIN_WORDS_FOR_DISTANCE`` words are judged by
    the counts alone. The corpus is read twice: for the references, then for the verdicts.
    """
    references = language_references(docs, text_col, lang_col)

    @F.arrow_udf(RESULT)
    def score(column: pa.Array, lang: pa.Array) -> pa.Array:
        langs = np.asarray(lang.to_pylist(), object)
        parts = [_score(t, langs[t.first:t.first + len(t)], references) for t in ta.blocks(column)]
        names = [field.split(":")[0] for field in RESULT[7:-1].split(",")]
        return pa.StructArray.from_arrays([pa.array(np.concatenate(c)) for c in zip(*parts)], names)

    return docs.withColumn(out_col, score(text_col, _language(lang_col)))
