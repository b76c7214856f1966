"""Byte-level BPE encoding and decoding by tree reduction.

A text is halved until its parts are short, the parts are encoded on their own, and
neighbours are joined going up. Only tokens near a joint can differ from those of the whole
text, so a join encodes a window around the joint anew and widens it until both its edges fall
where the split pattern always begins a new piece: at white space after a character that is
not white space. No piece contains such a place and no piece looks behind it, so the tokens
outside the window are final. Decoding concatenates the tokens' bytes up the same tree.
"""

from __future__ import annotations

import base64
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame, functions as F

#: How the vocabulary cuts a text into the pieces that are encoded separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

LEAF_CHARACTERS = 4096
FIRST_WINDOW = 64

#: White space as the split pattern has it. Python's own \\s also takes the separators 1C to 1F.
_SPACE = ("\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005"
          "\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000")
_EDGE = re.compile(f"(?<=[^{_SPACE}])[{_SPACE}]")


@lru_cache(maxsize=4)
def load_encoding(path: str) -> tiktoken.Encoding:
    """The encoding in a local file of ranks: a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(path, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def _encode(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    return np.array(encoding.encode_ordinary(text), np.uint32)


def _last_edge(text: str, start: int, end: int) -> int:
    """The last place in the range where a piece must begin, looked for in growing windows."""
    size = FIRST_WINDOW
    while True:
        low = max(start, end - size)
        found = [m.start() for m in _EDGE.finditer(text, low, end)]
        if found or low == start:
            return found[-1] if found else start
        size *= 2


def encode(encoding: tiktoken.Encoding, text: str, leaf: int = LEAF_CHARACTERS) -> np.ndarray:
    """Token ids of a text, equal to those of encoding it at once."""
    return np.concatenate([np.zeros(0, np.uint32), *_tree(encoding, text, 0, len(text), leaf)])


def _token_count(encoding: tiktoken.Encoding, parts: list[np.ndarray], n_bytes: int, from_end: bool) -> tuple[int, int]:
    """How many parts and tokens of the next part cover the first (or last) ``n_bytes``."""
    whole = 0
    for part in reversed(parts) if from_end else parts:
        tokens = reversed(part) if from_end else part
        for i, token in enumerate(tokens):
            if n_bytes <= 0:
                return whole, i
            n_bytes -= len(encoding.decode_single_token_bytes(int(token)))
        whole += 1
    return whole, 0


def _tree(encoding: tiktoken.Encoding, text: str, start: int, end: int, leaf: int) -> list[np.ndarray]:
    if end - start <= leaf:
        return [_encode(encoding, text[start:end])]
    middle = (start + end) // 2
    left, right = _tree(encoding, text, start, middle, leaf), _tree(encoding, text, middle, end, leaf)
    low = _last_edge(text, start, middle)
    edge = _EDGE.search(text, middle, end)
    high = edge.start() if edge else end
    parts, tokens = _token_count(encoding, left, len(text[low:middle].encode()), from_end=True)
    keep = left[:len(left) - parts]
    if tokens:
        keep[-1] = keep[-1][:-tokens]
    parts, tokens = _token_count(encoding, right, len(text[middle:high].encode()), from_end=False)
    rest = right[parts:]
    if tokens:
        rest[0] = rest[0][tokens:]
    return [*keep, _encode(encoding, text[low:high]), *rest]


def decode(encoding: tiktoken.Encoding, ids: np.ndarray, leaf: int = LEAF_CHARACTERS) -> bytes:
    """The bytes of a run of token ids: those of its halves, one after the other."""
    if len(ids) <= leaf:
        return encoding.decode_bytes(ids.tolist())
    middle = len(ids) // 2
    return decode(encoding, ids[:middle], leaf) + decode(encoding, ids[middle:], leaf)


def _shipped(docs: DataFrame, ranks_path: str) -> str:
    """Send the rank file to every executor; return the name it has there."""
    docs.sparkSession.sparkContext.addFile(ranks_path)
    return ranks_path.rstrip("/").rpartition("/")[2]


def with_token_ids(docs: DataFrame, ranks_path: str, text_col: str = "text", out_col: str = "token_ids") -> DataFrame:
    """Add the token ids of every text as an array; a null or empty text has none.

    ``ranks_path`` is read on the driver and sent to the executors. All other columns and
    repeated rows stay as they are; a column called ``out_col`` is replaced.
    """
    name = _shipped(docs, ranks_path)

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        encoding = load_encoding(SparkFiles.get(name))
        found = [encode(encoding, text.as_py() or "") for text in texts]
        offsets = np.concatenate([[0], np.cumsum([len(x) for x in found], dtype=np.int64)])
        values = np.concatenate([np.zeros(0, np.uint32), *found]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))

    return docs.withColumn(out_col, ids(text_col))


def with_decoded_bytes(tokens: DataFrame, ranks_path: str, ids_col: str = "token_ids",
                       out_col: str = "decoded") -> DataFrame:
    """Add the UTF-8 bytes that an array of token ids stands for; null ids give empty bytes."""
    name = _shipped(tokens, ranks_path)

    @F.arrow_udf("binary")
    def decoded(column: pa.Array) -> pa.Array:
        encoding = load_encoding(SparkFiles.get(name))
        lists = (np.asarray(ids.values if ids.is_valid else [], np.int64) for ids in column)
        return pa.array([decode(encoding, ids) for ids in lists], pa.binary())

    return tokens.withColumn(out_col, decoded(ids_col))
