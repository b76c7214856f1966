"""Long byte strings that occur more than once in a corpus, and texts without the later copies.

A suffix array of every byte would be many times the corpus, so suffixes are first gathered
into stretches that can match at all. Each window of ``min_bytes`` is filed under the smallest
hash of the short strings inside it; equal windows have the same one, and neighbouring windows
mostly share theirs and travel as one stretch. Stretches that equal an earlier one are settled
by sorting. The others with a common key form small sets of strings. An enhanced suffix array
of each set is scanned with a stack for its common-prefix intervals: all occurrences below an
interval repeat its prefix, and a repeat that every occurrence could extend to the left is left
to the longer one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from strata.llm import text_arrays as ta
from strata.session import run_folder

MIN_BYTES = 100
#: Windows in one stretch at most, so that periodic texts make no endless ones.
MAX_WINDOWS = 128
#: Sets of more strings than this are compared window by window in a sort that can spill.
MAX_STRINGS = 50_000

_NO_LEFT, _DIVERSE = 256, 257


def _anchor_bytes(min_bytes: int) -> int:
    return max(1, min_bytes // 4)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive values, from minima up to and from block edges."""
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[:len(values)] = values
    grid = padded.reshape(-1, width)
    up_to = np.minimum.accumulate(grid, axis=1).ravel()
    onward = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(values) - width + 1
    return np.minimum(onward[:count], up_to[width - 1:len(values)])


def _stretches(texts: ta.Texts, min_bytes: int) -> tuple[np.ndarray, ...]:
    """Key, hash of the content, text, start in the block, number of windows, and whether two of them may be equal."""
    size, anchor = len(texts.data), _anchor_bytes(min_bytes)
    if size < min_bytes:
        return (np.zeros(0, np.int64),) * 6
    sums = ta.prefix_hashes(texts.data)
    at, width = np.arange(size - anchor + 1), min_bytes - anchor + 1
    anchors = ta.range_hashes(sums, at, at + anchor)
    keys = _sliding_minimum(anchors, width)
    long = np.flatnonzero(np.diff(texts.offsets) >= min_bytes)
    change = np.zeros(len(keys) + 1, np.int8)
    change[texts.offsets[long]] += 1
    change[texts.offsets[long + 1] - min_bytes + 1] -= 1
    inside = np.cumsum(change[:-1], dtype=np.int8) > 0
    begins = inside.copy()
    begins[1:] &= (keys[1:] != keys[:-1]) | ~inside[:-1]
    begins[texts.offsets[long]] = True
    start = np.flatnonzero(begins)
    if not len(start):
        return (np.zeros(0, np.int64),) * 6
    windows = np.add.reduceat(inside.astype(np.int64), start)
    pieces = -(-windows // MAX_WINDOWS)
    nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    start = np.repeat(start, pieces) + nth * MAX_WINDOWS
    windows = np.minimum(np.repeat(windows, pieces) - nth * MAX_WINDOWS, MAX_WINDOWS)
    content = ta.range_hashes(sums, start, start + windows + min_bytes - 1)
    # Equal windows have the key's string at equal distances, so it stands in two places between them.
    place_in = lambda window: window + np.argmax(anchors[window[:, None] + np.arange(width)] == keys[window][:, None], axis=1)
    periodic = place_in(start) != place_in(start + windows - 1)
    text = np.searchsorted(texts.offsets, start, "right") - 1
    return keys[start].view(np.int64), content.view(np.int64), text, start, windows, periodic


def _lcp(a: bytes, b: bytes, known: int) -> int:
    """Length of the common prefix of two strings that share the first ``known`` bytes."""
    low, high = known, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle - 1)
    return low


def scan_intervals(suffixes: list[tuple[bytes, tuple[int, int], int]], known: int) -> Iterator[tuple[tuple, int, tuple]]:
    """Yield ``place, length, first``: what repeats an earlier place, for suffixes with a common prefix.

    ``suffixes`` hold a string, its place and the byte to its left. In sorted order, an open
    interval remembers its earliest place and whether its left bytes differ. Closing an interval
    joins two parts with exactly that prefix: the later one's earliest place repeats the
    earlier's. Everything else in that part has been reported with a longer prefix.
    """
    suffixes = sorted(suffixes)
    open_parts: list[tuple[int, tuple, int]] = []

    def close() -> Iterator[tuple[tuple, int, tuple]]:
        depth, place, left = open_parts.pop()
        below_depth, below, below_left = open_parts.pop()
        diverse = left != below_left or left >= _NO_LEFT
        if diverse:
            yield max(place, below), depth, min(place, below)
        open_parts.append((below_depth, min(place, below), _DIVERSE if diverse else left))

    for i, (text, place, left) in enumerate(suffixes):
        depth = _lcp(suffixes[i - 1][0], text, known) if i else 0
        while len(open_parts) > 1 and open_parts[-1][0] > depth:
            yield from close()
        open_parts.append((depth, place, left))
    while len(open_parts) > 1:
        yield from close()


def _windows(strings: pa.Array, min_bytes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes and offsets of the strings; string, start and hash of each window."""
    strings = strings.cast(pa.large_binary())
    offsets = np.frombuffer(strings.buffers()[1], np.int64)[strings.offset:strings.offset + len(strings) + 1]
    data = np.frombuffer(strings.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    counts = np.diff(offsets) - min_bytes + 1
    owner = np.repeat(np.arange(len(strings)), counts)
    start = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts) + offsets[owner]
    return data, offsets, owner, start, ta.range_hashes(ta.prefix_hashes(data), start, start + min_bytes)


#: A place is a document, given by its id and variant, and a start in its text.
_REPEAT = pa.schema([("doc", pa.int64()), ("variant", pa.int64()), ("start", pa.int64()), ("length", pa.int32()),
                     ("first_doc", pa.int64()), ("first_variant", pa.int64()), ("first_start", pa.int64())])
_REPEAT_DDL = "doc long, variant long, start long, length int, first_doc long, first_variant long, first_start long"


def _repeats_of_sets(batch: pa.RecordBatch, min_bytes: int) -> pa.RecordBatch:
    """Repeats within the sets of strings of a batch, which holds all strings of a key or none."""
    docs, variants, starts = (batch.column(i).to_numpy(zero_copy_only=False) for i in (1, 2, 3))
    data, offsets, owner, start, hashes = _windows(batch.column(4), min_bytes)
    order = np.argsort(hashes, kind="stable")
    owner, start, hashes = owner[order], start[order], hashes[order]
    left = np.where(start > offsets[owner], data[start - 1].astype(np.int64), _NO_LEFT)
    first = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
    size = np.diff(np.append(first, len(hashes)))
    most = np.maximum.reduceat(left, first)
    diverse = (size > 1) & ((most == _NO_LEFT) | (most != np.minimum.reduceat(left, first)))
    raw, found = data.tobytes(), []
    for begin, n in zip(first[diverse], size[diverse]):
        members = {(int(docs[o]), int(variants[o]), int(starts[o] + s - offsets[o])): (raw[s:offsets[o + 1]], int(b))
                   for o, s, b in zip(owner[begin:begin + n], start[begin:begin + n], left[begin:begin + n])}
        found += scan_intervals([(text, place, b) for place, (text, b) in members.items()], min_bytes)
    columns = zip(*((*place, length, *origin) for place, length, origin in found)) if found else [[]] * len(_REPEAT)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _REPEAT)], schema=_REPEAT)


def _whole_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup sorted batches so that no key is spread over two."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch] if rest is None else [rest, batch]).combine_chunks()
        batch = table.to_batches()[0] if len(table) else batch
        keys = batch.column(0).to_numpy(zero_copy_only=False)
        cut = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
        if cut:
            yield batch.slice(0, cut)
        rest = batch.slice(cut)
    if rest is not None and len(rest):
        yield rest


def _with_identity(docs: DataFrame, text_col: str, id_col: str) -> DataFrame:
    """Add ``_doc`` (a null id is the smallest) and ``_variant``, which tells rows that repeat an id apart.

    The variant is the text's hash, or 0 throughout if no id has several texts: that takes no room in shuffles.
    """
    docs = docs.withColumn("_doc", F.coalesce(F.col(id_col).cast("long"), F.lit(-(1 << 63))))
    variant = F.xxhash64(F.coalesce(F.col(text_col), F.lit("")))
    texts = docs.groupBy("_doc").agg(F.min(variant).alias("low"), F.max(variant).alias("high"))
    return docs.withColumn("_variant", F.lit(0).cast("long") if texts.where("low != high").isEmpty() else variant)


def _marked_stretches(rows: DataFrame, min_bytes: int) -> DataFrame:
    """Stretches that repeat an earlier one as a whole, and the first of each kind if it has more to be compared with."""

    def cut(batches):
        for batch in batches:
            doc, variant = (batch.column(i).to_numpy() for i in (0, 1))
            for texts in ta.blocks(batch.column(2)):
                key, content, text, start, windows, periodic = _stretches(texts, min_bytes)
                # Start, flag and window count share a number, which keeps the shuffled rows small.
                packed = ((start - texts.offsets[text]) * 2 + periodic) * MAX_WINDOWS + windows - 1
                columns = key, content, doc[texts.first + text], variant[texts.first + text], packed
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns],
                                                 ["key", "content", "doc", "variant", "packed"])

    stretches = rows.select("_doc", "_variant", "text").mapInArrow(
        cut, "key long, content long, doc long, variant long, packed long")
    place = "doc", "variant", "packed"
    alike, sharing = Window.partitionBy("key", "content").orderBy(*place), Window.partitionBy("key")
    return (
        stretches.withColumn("first", F.first(F.struct(*place)).over(alike))
        .withColumns({"is_open": (F.max("content").over(sharing) != F.min("content").over(sharing))
                      | (F.col("packed").bitwiseAND(F.lit(MAX_WINDOWS)) != 0),
                      "is_large": F.count("*").over(sharing) > MAX_STRINGS})
        .withColumn("is_first", F.struct(*place) == F.col("first")).where("is_open OR NOT is_first")
        .select("key", "doc", "variant", F.shiftright("packed", 8).alias("start"), "is_first", "is_large",
                (F.col("packed").bitwiseAND(F.lit(MAX_WINDOWS - 1)) + min_bytes).cast("int").alias("length"),
                F.col("first.doc").alias("first_doc"), F.col("first.variant").alias("first_variant"),
                F.shiftright("first.packed", 8).alias("first_start"))
    )


def _cut_strings(marks: DataFrame, rows: DataFrame) -> DataFrame:
    """The bytes of marked stretches: ``key, doc, variant, start, string, is_large``."""

    @F.arrow_udf("array<binary>")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, listed in zip(texts, spans):
            data = text.as_py().encode()
            starts, lengths = (listed.values.field(i).to_numpy(zero_copy_only=False) for i in (1, 2))
            out.append([data[s:s + n] for s, n in zip(starts.tolist(), lengths.tolist())])
        return pa.array(out, pa.list_(pa.binary()))

    by_text = marks.groupBy(F.col("doc").alias("_doc"), F.col("variant").alias("_variant")).agg(
        F.collect_list(F.struct("key", "start", "length", "is_large")).alias("spans"))
    cuts = by_text.join(rows.select("_doc", "_variant", "text"), ["_doc", "_variant"]).select(
        "_doc", "_variant", "spans", cut("text", "spans").alias("strings"))
    pairs = cuts.select("_doc", "_variant", F.explode(F.arrays_zip("spans", "strings")).alias("s"))
    return pairs.select("s.spans.key", F.col("_doc").alias("doc"), F.col("_variant").alias("variant"), "s.spans.start",
                        F.col("s.strings").alias("string"), "s.spans.is_large")


def _compare_by_window(strings: DataFrame, min_bytes: int) -> DataFrame:
    """Repeated windows of very large sets, found by sorting all their windows."""

    def split(batches):
        for batch in batches:
            docs, variants, starts = (batch.column(i).to_numpy() for i in (1, 2, 3))
            for first in range(0, len(batch), 1000):
                _, offsets, owner, start, hashes = _windows(batch.column(4).slice(first, 1000), min_bytes)
                columns = (hashes.view(np.int64), docs[first + owner], variants[first + owner],
                           starts[first + owner] + start - offsets[owner])
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["window", *place])

    place = "doc", "variant", "start"
    windows = strings.mapInArrow(split, "window long, doc long, variant long, start long")
    first = F.first(F.struct(*place)).over(Window.partitionBy("window").orderBy(*place))
    return windows.withColumn("first", first).where(F.struct(*place) != F.col("first")).select(
        *place, F.lit(min_bytes).alias("length"), *(F.col(f"first.{c}").alias(f"first_{c}") for c in place))


def _find_repeats(rows: DataFrame, min_bytes: int) -> DataFrame:
    folder = run_folder(rows.sparkSession, "repeats")
    _marked_stretches(rows, min_bytes).write.parquet(folder)
    marks = rows.sparkSession.read.parquet(folder)

    def compare(batches):
        for batch in _whole_keys(batches):
            yield _repeats_of_sets(batch, min_bytes)

    strings = _cut_strings(marks.where("is_first"), rows).select("key", "doc", "variant", "start", "string", "is_large")
    small = strings.where("NOT is_large").drop("is_large").repartition("key").sortWithinPartitions("key")
    repeated = marks.where("NOT is_first").select(*_REPEAT.names)
    found = repeated.union(small.mapInArrow(compare, _REPEAT_DDL))
    if marks.where("is_first AND is_large").limit(1).count():
        found = found.union(_compare_by_window(strings.where("is_large").drop("is_large"), min_bytes))
    return found


def find_repeats(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", min_bytes: int = MIN_BYTES) -> DataFrame:
    """Every occurrence of a long string that repeats an earlier one: ``doc_id, start, length, first_id, first_start``.

    Earlier means a smaller id, or the same text and an earlier start; starts and lengths are in
    UTF-8 bytes. Together the rows cover all bytes of all windows of ``min_bytes`` that occurred
    before. Null texts are empty; null ids come before all others and are reported as null.
    """
    rows = _with_identity(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), "text", "id")
    own_id = lambda column: F.when(F.col(column) != -(1 << 63), F.col(column))
    return _find_repeats(rows.withColumn("text", F.coalesce("text", F.lit(""))), min_bytes).select(
        own_id("doc").alias("doc_id"), "start", "length", own_id("first_doc").alias("first_id"), "first_start")


_RESULT = StructType([StructField("n_bytes", LongType()), StructField("n_removed", LongType()),
                      StructField("n_spans", LongType()), StructField("kept", BinaryType())])


def _without(texts: ta.Texts, spans: pa.Array) -> list[pa.Array]:
    """Sizes, removed bytes, removed runs and what is left of each text of a block."""
    counts = np.asarray(pc.fill_null(pc.list_value_length(spans), 0))
    listed = spans.flatten()
    start, length = (listed.field(i).to_numpy(zero_copy_only=False) for i in (0, 1))
    start = start + np.repeat(texts.offsets[:-1], counts)
    change = np.zeros(len(texts.data) + 1, np.int32)
    np.add.at(change, start, 1)
    np.add.at(change, start + length, -1)
    covered = np.cumsum(change[:-1]) > 0
    begins = covered.copy()
    begins[1:] &= ~covered[:-1]
    edges = texts.offsets[:-1][texts.offsets[:-1] < len(covered)]
    begins[edges] = covered[edges]
    sizes, removed = np.diff(texts.offsets), ta.sums_per_text(texts, covered)
    offsets = np.append(0, np.cumsum(sizes - removed)).astype(np.int32)
    kept = pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(offsets), pa.py_buffer(texts.data[~covered])])
    return [pa.array(sizes), pa.array(removed), pa.array(ta.sums_per_text(texts, begins)), kept]


@F.arrow_udf(_RESULT)
def _remove(column: pa.Array, spans: pa.Array) -> pa.Array:
    parts = [_without(texts, spans.slice(texts.first, len(texts))) for texts in ta.blocks(column)]
    columns = [pa.concat_arrays(c) for c in zip(*parts)] if parts else [pa.array([], t) for t in
                                                                       (pa.int64(), pa.int64(), pa.int64(), pa.binary())]
    return pa.StructArray.from_arrays(columns, _RESULT.names)


def without_repeats(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", out_col: str = "unique",
                    min_bytes: int = MIN_BYTES) -> DataFrame:
    """Add each text's bytes without what repeats an earlier place, as ``n_bytes, n_removed, n_spans, kept``.

    A null text counts as empty. Equal rows are one document and get the same result; rows that
    repeat an id with another text are documents of their own. ``kept`` is binary, since a repeat
    may begin inside a character. All other columns stay; a column called ``out_col`` is replaced.
    """
    own = _with_identity(docs, text_col, id_col)
    rows = own.select("_doc", "_variant", F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    spans = _find_repeats(rows, min_bytes).groupBy(F.col("doc").alias("_doc"), F.col("variant").alias("_variant")).agg(
        F.collect_list(F.struct("start", "length")).alias("_spans"))
    found = own.join(spans, ["_doc", "_variant"], "left").withColumn("_result", _remove(text_col, "_spans"))
    return found.select(*(c for c in docs.columns if c != out_col), F.col("_result").alias(out_col))
