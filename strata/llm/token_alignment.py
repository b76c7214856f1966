"""Alignment of the tokens that two vocabularies give to the same text.

Tokens are byte intervals. All tokens of both sides are sorted by their start and the running maximum
of their ends is taken; a group closes where the next start reaches that maximum, so groups are
the shortest stretches that both sides cut at both edges. Inside a group, every token is
expanded into the tokens of the other side that it overlaps.
"""

from __future__ import annotations

import json
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame, functions as F

from strata.llm.byte_bpe import SPLIT_PATTERN
from strata.operators.sinks import write_new

#: Texts are tokenized in blocks of about this many characters, which bounds memory by the longest text.
BLOCK_CHARACTERS = 1 << 18

#: Id pairs with at least this share of all links are looked up in memory; so there are 100,000 of them at most.
FREQUENT_SHARE = 1e-5

ALIGNMENT_TYPE = pa.struct([(name, pa.list_(pa.int32())) for name in ("a", "b", "a_group", "b_group", "a_link", "b_link")])


def _byte_alphabet() -> dict[str, int]:
    """The printable characters that stand for bytes in the entries of a byte-level vocabulary."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + i): byte for i, byte in enumerate(others)}


@lru_cache(maxsize=2)
def load_byte_level(path: str) -> tiktoken.Encoding:
    """The byte-level BPE vocabulary of a tokenizer's JSON file, without its special tokens.

    Ids serve as merge ranks, so the file must list its merges in the order of the ids they make.
    """
    with open(path, encoding="utf-8") as file:
        described = json.load(file)
    alphabet, vocabulary = _byte_alphabet(), described["model"]["vocab"]
    special = {token["content"] for token in described["added_tokens"]}
    made = [vocabulary["".join(merge if isinstance(merge, list) else merge.split(" "))] for merge in described["model"]["merges"]]
    if any(later <= earlier for earlier, later in zip(made, made[1:])):
        raise ValueError(f"merges of {path} are not in the order of their ids")
    ranks = {bytes(map(alphabet.__getitem__, entry)): rank for entry, rank in vocabulary.items() if entry not in special}
    return tiktoken.Encoding(path, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


class Pieces(NamedTuple):
    """A sentence-piece model and the bytes that each of its ids stands for."""

    model: sentencepiece.SentencePieceProcessor
    bytes_of: list[bytes]


@lru_cache(maxsize=2)
def load_pieces(path: str) -> Pieces:
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    return Pieces(model, [bytes([int(piece[1:-1], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()
                          for i, piece in enumerate(pieces)])


def group_intervals(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of every token, from the byte offsets where the tokens of both sides end."""
    if not len(a_ends):
        return a_ends, b_ends
    ends = np.concatenate([a_ends, b_ends])
    starts = np.concatenate([[0], a_ends[:-1], [0], b_ends[:-1]])
    order = np.lexsort((ends, starts))
    reach = np.maximum.accumulate(ends[order])
    groups = np.zeros(len(ends), np.int64)
    groups[order[1:]] = np.cumsum(starts[order[1:]] >= reach[:-1])
    return groups[:len(a_ends)], groups[len(a_ends):]


def overlaps(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of an A token and a B token that share bytes, as places in the two runs of tokens."""
    a_starts, b_starts = np.concatenate([[0], a_ends[:-1]]), np.concatenate([[0], b_ends[:-1]])
    first, last = np.searchsorted(b_ends, a_starts, "right"), np.searchsorted(b_starts, a_ends, "left")
    count = last - first
    a = np.repeat(np.arange(len(a_ends)), count)
    return a, np.arange(len(a)) + np.repeat(first - (np.cumsum(count) - count), count)


def _tokens(byte_level: tiktoken.Encoding, pieces: Pieces, texts: list[str]) -> list[tuple[list[int], list[int]]]:
    """Ids of both sides for each text; none where either side doesn't keep the bytes of a space and the text."""
    found = []
    for text, b in zip(texts, pieces.model.encode(texts, num_threads=1)):
        spaced = " " + text
        a, data = byte_level.encode_ordinary(spaced), spaced.encode()
        same = text and b"".join(map(pieces.bytes_of.__getitem__, b)) == data and byte_level.decode_bytes(a) == data
        found.append((a, b) if same else ([], []))
    return found


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.astype(np.int32)))


def _align(byte_level: tiktoken.Encoding, pieces: Pieces, a_size: np.ndarray, b_size: np.ndarray, texts: list[str]) -> pa.Array:
    """One alignment per text. The texts are laid end to end, where both sides have an edge, and aligned at once."""
    tokens = _tokens(byte_level, pieces, texts)
    a, b = (np.array([i for pair in tokens for i in pair[side]], np.int64) for side in (0, 1))
    n_a, n_b = (np.array([len(pair[side]) for pair in tokens]) for side in (0, 1))
    a_ends, b_ends = np.cumsum(a_size[a]), np.cumsum(b_size[b])
    a_group, b_group = group_intervals(a_ends, b_ends)
    a_link, b_link = overlaps(a_ends, b_ends)
    together = a_ends[a_link] == b_ends[b_link]
    a_link, b_link = a_link[together], b_link[together]
    # Places and groups count from 0 in each text.
    a_first, b_first = np.cumsum(n_a) - n_a, np.cumsum(n_b) - n_b
    first_group = np.concatenate([a_group, [0]])[a_first]
    n_links = np.diff(np.searchsorted(a_link, np.concatenate([a_first, [len(a)]])))
    return pa.StructArray.from_arrays([
        _lists(a, n_a), _lists(b, n_b),
        _lists(a_group - np.repeat(first_group, n_a), n_a), _lists(b_group - np.repeat(first_group, n_b), n_b),
        _lists(a_link - np.repeat(a_first, n_links), n_links), _lists(b_link - np.repeat(b_first, n_links), n_links),
    ], fields=list(ALIGNMENT_TYPE))


def with_alignment(docs: DataFrame, byte_level_path: str, pieces_path: str, text_col: str = "text",
                   out_col: str = "alignment") -> DataFrame:
    """Align the tokens of two vocabularies in every text, with a space put before it.

    ``byte_level_path`` is the JSON file of a byte-level BPE vocabulary (side A), ``pieces_path`` a
    sentence-piece model (side B), which adds that space by itself. ``out_col`` is a struct of arrays:
    the ids ``a`` and ``b``; for each token its group, ``a_group`` and ``b_group``, from 0; and in
    ``a_link`` and ``b_link`` the places in ``a`` and ``b`` of overlapping tokens that end together.

    A text that is null or empty, or that the model normalises into other bytes, has empty arrays.
    Strings of special tokens are plain text. All other columns and repeated rows stay as they
    are; a column called ``out_col`` is replaced. Both files are read on the driver and sent to the executors.
    """
    context = docs.sparkSession.sparkContext
    names = []
    for path in (byte_level_path, pieces_path):
        context.addFile(path)
        names.append(path.rstrip("/").rpartition("/")[2])

    @F.arrow_udf("struct<" + ",".join(f"{field.name}:array<int>" for field in ALIGNMENT_TYPE) + ">")
    def align(column: pa.Array) -> pa.Array:
        byte_level, pieces = load_byte_level(SparkFiles.get(names[0])), load_pieces(SparkFiles.get(names[1]))
        a_size = np.array([len(byte_level.decode_single_token_bytes(i)) for i in range(byte_level.max_token_value + 1)])
        b_size = np.array(list(map(len, pieces.bytes_of)))
        parts, block, size = [pa.array([], ALIGNMENT_TYPE)], [], 0
        for text in column:
            block.append(text.as_py() or "")
            size += len(block[-1])
            if size >= BLOCK_CHARACTERS:
                parts.append(_align(byte_level, pieces, a_size, b_size, block))
                block, size = [], 0
        if block:
            parts.append(_align(byte_level, pieces, a_size, b_size, block))
        return pa.concat_arrays(parts)

    return docs.withColumn(out_col, align(text_col))


def link_counts(linked: DataFrame, folder: str) -> DataFrame:
    """How often every id pair is linked in the corpus, and whether ``b`` is linked with no other id more often.

    ``linked`` has an array ``pairs`` of structs ``a``, ``b`` and ``n``, the number of a text's
    links that hold the pair. The table (``a``, ``b``, ``links``, ``best``) is written below ``folder``.
    """
    pairs = linked.select(F.inline("pairs"))
    write_new(pairs.groupBy("a", "b").agg(F.sum("n").alias("links")), f"{folder}/totals")
    totals = linked.sparkSession.read.parquet(f"{folder}/totals")
    highest = totals.groupBy("b").agg(F.max("links").alias("most"))
    write_new(totals.join(highest, "b").select("a", "b", "links", (F.col("links") == F.col("most")).alias("best")),
              f"{folder}/counts")
    return linked.sparkSession.read.parquet(f"{folder}/counts")


def link_scores(linked: DataFrame, counts: DataFrame) -> DataFrame:
    """For every ``row`` of ``linked`` with links: ``n_best`` of them are the best of their B id; ``count_sum`` adds up all counts.

    A few pairs make up most links of any corpus. Those above ``FREQUENT_SHARE`` are broadcast, so their links
    are never shuffled; all other pairs are joined by key, and none of these keys is a hot one.
    """
    floor = counts.agg((F.sum("links") * FREQUENT_SHARE).alias("floor")).first().floor or 0
    pairs = linked.select("row", F.inline("pairs"))
    frequent = F.broadcast(counts.where(F.col("links") >= floor))
    rare = pairs.join(frequent, ["a", "b"], "left_anti").join(counts.where(F.col("links") < floor), ["a", "b"])
    best = F.when(F.col("best"), F.col("n")).otherwise(0)
    scored = [part.groupBy("row").agg(F.sum(best).alias("n_best"), F.sum(F.col("n") * F.col("links")).alias("count_sum"))
              for part in (pairs.join(frequent, ["a", "b"]), rare)]
    return scored[0].unionByName(scored[1]).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
