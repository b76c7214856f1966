"""Benchmark passages in a corpus, verbatim or reworded, found by latent semantic retrieval.

Passages of the corpus and the benchmark items are TF-IDF vectors over the items' words. A
distributed randomised SVD of all passages gives a small latent space, in which items search all
passages by cosine. Candidates are confirmed word by word: the longest common subsequence with
the item must be long, or be half as long as the item and hold most of its answer.

An item that many texts hold makes its own words common, so they tell little beside the other words
of a passage. Such items are looked up by the share of their words that a passage has.

The items are taken in blocks of a fixed size, so models stay small however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from strata.llm import text_arrays as ta

BLOCK_ITEMS = 1000
RANK = 128
#: Passages start every so many words and are twice as long; items may be longer.
STRIDE_WORDS = 40
#: A worker takes this many words of passages at once into the latent space, each as a vector of ``RANK`` numbers.
SLICE_PAIRS = 1 << 14
#: Words in more of all texts than this carry no topic and are left out of the vectors.
MAX_DOCUMENT_SHARE = 0.1
#: Items with most of their weight in words of more texts than this are looked up by their words.
COMMON_DOCUMENT_SHARE = 0.02
MIN_COSINE = 0.35
#: Share of such an item's weight that a passage must hold; less for items longer than a passage.
MIN_HELD = 0.35
#: Share of an item's words that a passage has in the same order.
MIN_COMMON = 0.7
MIN_COMMON_WITH_ANSWER = 0.5
MIN_ANSWER = 0.8

#: Words without the punctuation around them: ASCII letters and digits, and anything outside ASCII.
_WORDS = ~ta.byte_set((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))


@dataclass(frozen=True)
class Item:
    item_id: int
    words: tuple[int, ...]
    answer: int  # the answer is what follows this word: the last sentence


@dataclass(frozen=True)
class CommonItems:
    """Items of common words, for a lookup without the latent space."""

    numbers: np.ndarray  # places in the block
    least: np.ndarray  # share of each item's weight that a passage must hold
    lengths: np.ndarray  # of the items' TF-IDF vectors
    terms: np.ndarray  # sorted hashes of the items' words
    weights: np.ndarray
    shares: np.ndarray  # terms x items: share of the item's squared weight


@dataclass(frozen=True)
class Model:
    """A block of items in the latent space."""

    items: list[Item]
    terms: np.ndarray  # sorted hashes of the vocabulary
    weights: np.ndarray  # inverse document frequency of each term
    weighted: np.ndarray  # terms x rank: orthonormal columns, each row times its term's weight
    vectors: np.ndarray  # items x rank
    common: CommonItems


def _hashed(texts: ta.Texts) -> tuple[np.ndarray, np.ndarray]:
    """The text and hash of every word, lower-cased."""
    lower = ta.Texts(texts.first, ta.LOWER[texts.data], texts.offsets)
    words = ta.find_words(lower, _WORDS)
    return words.text, ta.hash_words(lower, words)


def _read_items(rows: list) -> list[Item]:
    items = []
    for item_id, text in rows:
        sentences = [s for s in (text or "").replace("\n", " ").split(". ") if s.strip()]
        count = lambda part: len(_hashed(next(ta.blocks(pa.array([part]))))[1])
        _, words = _hashed(next(ta.blocks(pa.array([text or ""]))))
        if len(words):
            items.append(Item(item_id, tuple(words.tolist()), len(words) - count(sentences[-1]) if sentences else 0))
    return items


def _lookup(terms: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the hashes are in the vocabulary, and their term numbers."""
    at = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
    found = np.flatnonzero(terms[at] == hashes)
    return found, at[found]


def _document_frequencies(docs: DataFrame, terms: np.ndarray) -> tuple[np.ndarray, int]:
    """In how many texts each term occurs, and the number of texts; one row per term and task is shuffled."""

    def count(batches):
        seen, n = np.zeros(len(terms), np.int64), 0
        for batch in batches:
            for texts in ta.blocks(batch.column(0)):
                text, hashes = _hashed(texts)
                found, term = _lookup(terms, hashes)
                pairs = np.unique(text[found] * len(terms) + term)
                seen += np.bincount(pairs % len(terms), minlength=len(terms))
                n += len(texts)
        rows = np.append(np.flatnonzero(seen), -1)
        yield pa.RecordBatch.from_arrays([pa.array(rows), pa.array(np.append(seen[rows[:-1]], n))], ["term", "n"])

    found = docs.mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect()
    totals = dict(map(tuple, found))
    n = totals.pop(-1, 0)
    frequencies = np.zeros(len(terms))
    frequencies[list(totals)] = list(totals.values())
    return frequencies, n


def _passages(text: np.ndarray, hashes: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Sparse passage-term pairs in passage order, and each passage's text and first word."""
    found, term = _lookup(terms, hashes)
    begin = np.searchsorted(text, text[found])
    stride = (found - begin) // STRIDE_WORDS
    # Every word is in the passage that starts at its stride and in the one before. Sorted numbers
    # of text, passage and term give the distinct terms of each passage.
    n_strides = int(stride.max()) + 1 if len(stride) else 1
    passage = text[found] * n_strides + stride
    before = passage[stride > 0] - 1
    pairs = np.sort(np.concatenate([passage * len(terms) + term, before * len(terms) + term[stride > 0]]))
    pairs = pairs[np.append(True, pairs[1:] != pairs[:-1])[:len(pairs)]]
    passage, term = pairs // len(terms), pairs % len(terms)
    new = np.append(True, passage[1:] != passage[:-1])[:len(passage)]
    return np.cumsum(new) - 1, term, passage[new] // n_strides, passage[new] % n_strides * STRIDE_WORDS


def _sum_vectors(vectors: np.ndarray, index: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of ``vectors[index]`` over the runs that begin at ``first``.

    The second vectors of all runs are added at once, then the third ones, and so on. With vectors of
    ``RANK`` numbers and short runs that is several times as fast as ``np.add.reduceat``.
    """
    sizes = np.diff(np.append(first, len(index)))
    order = np.argsort(-sizes, kind="stable")
    begin = first[order]
    total = vectors[index[begin]]
    longer = np.searchsorted(-sizes[order], -np.arange(1, sizes.max(initial=0)))
    for at, runs in enumerate(longer, 1):
        total[:runs] += vectors[index[begin[:runs] + at]]
    out = np.empty_like(total)
    out[order] = total
    return out


def _project(row: np.ndarray, term: np.ndarray, weights: np.ndarray, weighted: np.ndarray) -> np.ndarray:
    """TF-IDF rows of unit length times a basis, whose rows come ``weighted``."""
    if not len(row):
        return np.zeros((0, weighted.shape[1]), np.float32)
    first = np.flatnonzero(np.append(True, row[1:] != row[:-1]))
    length = np.sqrt(np.add.reduceat(weights[term] ** 2, first))
    return _sum_vectors(weighted, term, first) / np.maximum(length, 1e-9).astype(weighted.dtype)[:, None]


def _slices(row: np.ndarray) -> Iterator[slice]:
    """Cut sorted passage-term pairs into runs of whole passages with about ``SLICE_PAIRS`` pairs each."""
    low = 0
    while low < len(row):
        high = int(np.searchsorted(row, row[min(low + SLICE_PAIRS, len(row)) - 1], "right"))
        yield slice(low, high)
        low = high


def _range_of_corpus(docs: DataFrame, terms: np.ndarray, weights: np.ndarray, start: np.ndarray) -> np.ndarray:
    """One subspace step over all passages: the passage matrix, transposed and times itself, times ``start``."""
    rank = start.shape[1]
    weighted = start * weights[:, None]

    def accumulate(batches):
        total = np.zeros(start.shape, np.float32)
        for batch in batches:
            for texts in ta.blocks(batch.column(0)):
                row, term, _, _ = _passages(*_hashed(texts), terms)
                for part in _slices(row):
                    passage, own = row[part] - row[part.start], term[part]
                    image = _project(passage, own, weights, weighted)
                    order = np.argsort(own, kind="stable")
                    first = np.flatnonzero(np.append(True, np.diff(own[order]) != 0))
                    used = own[order][first]
                    total[used] += _sum_vectors(image, passage[order], first) * weights[used, None]
        used = np.flatnonzero(np.abs(total).sum(axis=1))
        vectors = pa.FixedSizeListArray.from_arrays(pa.array(total[used].ravel()), rank).cast(pa.list_(pa.float32()))
        yield pa.RecordBatch.from_arrays([pa.array(used), vectors], ["term", "vector"])

    def add_up(batches):
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            vectors = batch.column(1).flatten().to_numpy().reshape(-1, rank)
            for term, vector in zip(batch.column(0).to_pylist(), vectors):
                total[term] = total.get(term, 0) + vector.astype(np.float64)
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int64()),
                                          pa.array(list(total.values()), pa.list_(pa.float64()))], ["term", "vector"])

    parts = docs.mapInArrow(accumulate, "term long, vector array<float>").repartition("term")
    out = np.zeros(start.shape)
    for term, vector in parts.mapInArrow(add_up, "term long, vector array<double>").collect():  # one row a term
        out[term] = vector
    return out


def _common_items(items: list[Item], vocabulary: np.ndarray, weights: np.ndarray, is_common: np.ndarray) -> CommonItems:
    found = []
    for i, item in enumerate(items):
        own = np.unique(_lookup(vocabulary, np.array(item.words, np.uint64))[1])
        squares = weights[own] ** 2
        if 2 * squares[is_common[own]].sum() >= squares.sum():
            found.append((i, own, squares))
    used = np.unique(np.concatenate([np.zeros(0, np.int64), *(own for _, own, _ in found)]))
    shares = np.zeros((len(used), len(found)), np.float32)
    for column, (_, own, squares) in enumerate(found):
        shares[np.searchsorted(used, own), column] = squares / squares.sum()
    numbers = np.array([i for i, _, _ in found], np.int64)
    least = np.array([MIN_HELD * min(1, 2 * STRIDE_WORDS / len(items[i].words)) for i in numbers])
    lengths = np.sqrt([squares.sum() for _, _, squares in found])
    return CommonItems(numbers, least, lengths, vocabulary[used], weights[used], shares)


def fit(docs: DataFrame, items: list[Item]) -> Model:
    """The latent space of one block of items, from a single-column table of all texts."""
    vocabulary = np.unique(np.array([w for item in items for w in item.words], np.uint64))
    frequencies, n = _document_frequencies(docs, vocabulary)
    weights = np.log((1 + n) / (1 + frequencies)) + 1e-3
    common = _common_items(items, vocabulary, weights, frequencies > COMMON_DOCUMENT_SHARE * n)
    telling = frequencies <= max(MAX_DOCUMENT_SHARE * n, 1)
    if telling.any():
        terms, weights = vocabulary[telling], weights[telling]
    else:
        terms = vocabulary
    own = [np.unique(_lookup(terms, np.array(item.words, np.uint64))[1]) for item in items]
    row, term = np.repeat(np.arange(len(own)), [len(t) for t in own]), np.concatenate(own)

    def item_vectors(basis: np.ndarray) -> np.ndarray:
        out = np.zeros((len(items), basis.shape[1]))
        out[np.unique(row)] = _project(row, term, weights, basis * weights[:, None])
        return out

    # The items' own vectors join the corpus, so the space can tell them apart even if no text quotes them.
    rank, draw = min(RANK, len(terms)), np.random.default_rng(11)
    start = draw.standard_normal((len(terms), rank)).astype(np.float32)
    image = _range_of_corpus(docs, terms, weights, start)
    image /= max(np.linalg.norm(image), 1e-9)
    of_items = np.zeros(start.shape)
    np.add.at(of_items, term, item_vectors(start)[row] * weights[term, None])
    basis, _ = np.linalg.qr(image + of_items / max(np.linalg.norm(of_items), 1e-9))
    short = weights.astype(np.float32)
    return Model(items, terms, short, basis.astype(np.float32) * short[:, None],
                 _unit(item_vectors(basis)).astype(np.float32), common)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def common_subsequence(item: tuple[int, ...], words: list[int]) -> int:
    """Length of the longest common subsequence, with the item's positions as bits of a number."""
    places: dict[int, int] = {}
    for i, word in enumerate(item):
        places[word] = places.get(word, 0) | 1 << i
    everything = (1 << len(item)) - 1
    row = everything
    for word in words:
        hit = row & places.get(word, 0)
        row = (row + hit | row - hit) & everything
    return len(item) - row.bit_count()


def _candidates(model: Model, text: np.ndarray, hashes: np.ndarray) -> Iterator[tuple[int, int, int, float]]:
    """``text, first word, item number, cosine`` of passages that may hold an item."""
    row, term, owner, first = _passages(text, hashes, model.terms)
    for part in _slices(row):
        low = row[part.start]
        cosines = _unit(_project(row[part], term[part], model.weights, model.weighted)) @ model.vectors.T
        for passage, i in zip(*np.nonzero(cosines >= MIN_COSINE)):
            yield owner[low + passage], first[low + passage], i, cosines[passage, i]
    common = model.common
    if not len(common.numbers):
        return
    row, term, owner, first = _passages(text, hashes, common.terms)
    if not len(row):
        return
    begin = np.flatnonzero(np.append(True, row[1:] != row[:-1]))
    lengths = np.sqrt(np.add.reduceat(common.weights[term] ** 2, begin))
    for low in range(0, len(common.numbers), 32):  # a few items at once keep the arrays small
        held = np.add.reduceat(common.shares[term, low:low + 32], begin, axis=0)
        for passage, i in zip(*np.nonzero(held >= common.least[low:low + 32])):
            cosine = held[passage, i] * common.lengths[low + i] / lengths[passage]
            yield owner[passage], first[passage], common.numbers[low + i], cosine


def _search(model: Model, texts: ta.Texts) -> Iterator[tuple[int, int, float, float]]:
    """Confirmed ``text, item_id, cosine, common`` of a block; the best passage of each pair."""
    text, hashes = _hashed(texts)
    best: dict[tuple[int, int], tuple[float, float]] = {}
    edges = np.searchsorted(text, np.arange(len(texts) + 1))
    for owner, first, i, cosine in _candidates(model, text, hashes):
        item, at = model.items[i], edges[owner] + first
        low = max(edges[owner], at - len(item.words))
        words = hashes[low:min(edges[owner + 1], at + 2 * STRIDE_WORDS + len(item.words))].tolist()
        present = set(words)
        if sum(map(present.__contains__, item.words)) < MIN_COMMON_WITH_ANSWER * len(item.words):
            continue  # no order of these words can be long enough
        common = common_subsequence(item.words, words) / len(item.words)
        answer = item.words[item.answer:] or item.words
        if common >= MIN_COMMON or common >= MIN_COMMON_WITH_ANSWER and (
                common_subsequence(answer, words) >= MIN_ANSWER * len(answer)):
            key = int(owner), int(i)
            best[key] = max(best.get(key, (0.0, 0.0)), (common, float(cosine)))
    for (own, i), (common, cosine) in best.items():
        yield own, model.items[i].item_id, cosine, common


def with_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", out_col: str = "leaks",
               block_items: int = BLOCK_ITEMS) -> DataFrame:
    """Add the benchmark items that each text holds, as an array of ``item_id, cosine, common``.

    ``benchmark`` has ``item_id`` and ``text``; items without words match nothing, and repeated
    items are all reported. A null or empty text holds none. All other columns and repeated rows
    stay as they are; a column called ``out_col`` is replaced.
    """
    leak = pa.struct([("item_id", pa.int64()), ("cosine", pa.float64()), ("common", pa.float64())])
    found = F.array().cast("array<struct<item_id:bigint,cosine:double,common:double>>")

    def searched(model: Model):
        @F.arrow_udf("array<struct<item_id:bigint,cosine:double,common:double>>")
        def search(column: pa.Array) -> pa.Array:
            out: list[list[dict]] = [[] for _ in range(len(column))]
            for texts in ta.blocks(column):
                for own, *match in _search(model, texts):
                    out[texts.first + own].append(dict(zip(("item_id", "cosine", "common"), match)))
            return pa.array(out, pa.list_(leak))

        return search(text_col)

    block: list = []
    columns = []
    for item in benchmark.select("item_id", "text").toLocalIterator():
        block.append(item)
        if len(block) == block_items:
            columns.append(_read_items(block))
            block = []
    columns.append(_read_items(block))
    for items in filter(None, columns):
        found = F.concat(found, searched(fit(docs.select(text_col), items)))
    return docs.withColumn(out_col, found)
