"""Tree-reduced BPE: equal to encoding the whole text at once, and an exact round trip."""

import os
import random

import pytest

from strata.llm import byte_bpe

RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_multi_50k.tiktoken")
pytestmark = pytest.mark.skipif(not os.path.exists(RANKS), reason="TOKENIZER_DIR has no rank file")


def test_any_leaf_size_gives_the_tokens_of_the_whole_text():
    encoding, draw = byte_bpe.load_encoding(RANKS), random.Random(3)
    parts = ["a", "the", "'s", "'", "l", " ", "  ", "\n", "\t", "é", "9", "12", "!", "　", "\x1c", "\x85", "世", "🎉"]
    for _ in range(5000):
        text = "".join(draw.choices(parts, k=draw.randint(0, 40)))
        for leaf in (1, 3, 8):
            ids = byte_bpe.encode(encoding, text, leaf)
            assert ids.tolist() == encoding.encode_ordinary(text), text
            assert byte_bpe.decode(encoding, ids, leaf) == text.encode()


def test_text_without_any_edge():
    encoding, text = byte_bpe.load_encoding(RANKS), "abc" * 7000
    assert byte_bpe.encode(encoding, text).tolist() == encoding.encode_ordinary(text)


def test_odd_rows(spark):
    rows = [(1, None), (1, None), (2, ""), (None, "word " * 5000), (3, "<|endoftext|>")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' AS token_ids")
    tokens = byte_bpe.with_token_ids(docs, RANKS)
    assert tokens.columns == docs.columns
    back = byte_bpe.with_decoded_bytes(tokens, RANKS)
    assert all(bytes(r.decoded).decode() == (r.text or "") for r in back.collect())
    assert byte_bpe.with_token_ids(docs.limit(0), RANKS).count() == 0
