"""Aligned tokens compared with a plain search over all pairs, and with the tokenizer's own library."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from strata.llm import queries, token_alignment

FOLDER = os.environ.get("TOKENIZER_DIR", "")
BYTE_LEVEL, PIECES = (os.path.join(FOLDER, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
pytestmark = pytest.mark.skipif(not os.path.exists(BYTE_LEVEL), reason="TOKENIZER_DIR has no vocabularies")

TEXTS = [None, "", " ", "word", "The cat sat on the mat.", "naïve café, 12345 tokens", "ﬁne ligature", "two  spaces", "a▁b",
         "<|endoftext|> and </s> are plain text", "世界 🎉", "line\nbreak\ttab", "unbelievable transubstantiation " * 40]


def plain_alignment(texts):
    """Expected columns of every text, from ends that both sides share."""
    byte_level = Tokenizer.from_file(BYTE_LEVEL)
    byte_level.encode_special_tokens = True
    pieces, alphabet, found = sentencepiece.SentencePieceProcessor(model_file=PIECES), token_alignment._byte_alphabet(), []
    for text in texts:
        spaced = " " + (text or "")
        a = byte_level.encode(spaced, add_special_tokens=False).ids if text else []
        b = pieces.encode(text) if text else []
        a_bytes = [bytes(alphabet[c] for c in byte_level.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(pieces.id_to_piece(i)[1:-1], 16)]) if pieces.is_byte(i)
                   else pieces.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not a or b"".join(a_bytes) != spaced.encode() or b"".join(b_bytes) != spaced.encode():
            found.append(([], [], [], []))
            continue
        a_ends, b_ends = np.cumsum(list(map(len, a_bytes))), np.cumsum(list(map(len, b_bytes)))
        links = [(x, y) for x, end in zip(a, a_ends) for y, other in zip(b, b_ends) if end == other]
        groups, low_a, low_b = [], 0, 0
        for end in sorted(set(a_ends) & set(b_ends)):
            high_a, high_b = list(a_ends).index(end) + 1, list(b_ends).index(end) + 1
            groups.append(",".join(map(str, a[low_a:high_a])) + "|" + ",".join(map(str, b[low_b:high_b])))
            low_a, low_b = high_a, high_b
        found.append((a, b, groups, links))
    return found


def test_links_and_their_counts_equal_a_plain_search(spark, tmp_path):
    folder = str(tmp_path / "tables")
    rows = [(i, text) for i, text in enumerate(TEXTS + TEXTS[3:6])]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(3).write.parquet(f"{folder}/documents.parquet")
    found = plain_alignment([text for _, text in rows])
    counts = Counter(link for *_, links in found for link in links)
    highest = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    want = [(i, len(a), len(b), len(groups), len(links), sum(counts[x] == highest[x[1]] for x in links),
             sum(counts[x] for x in links), hashlib.sha256(";".join(groups).encode()).hexdigest() if a else "")
            for i, (a, b, groups, links) in enumerate(found)]
    assert sorted(map(tuple, queries.document_alignments(spark, folder).collect())) == want


def test_rare_pairs_are_counted_like_frequent_ones(spark, tmp_path, monkeypatch):
    docs = spark.createDataFrame([(i, text) for i, text in enumerate(TEXTS * 2)], "doc_id long, text string")
    linked = queries.aligned_links(token_alignment.with_alignment(docs, BYTE_LEVEL, PIECES)).persist()
    counts = token_alignment.link_counts(linked, str(tmp_path))
    together = sorted(map(tuple, token_alignment.link_scores(linked, counts).collect()))
    monkeypatch.setattr(token_alignment, "FREQUENT_SHARE", 0.02)
    assert sorted(map(tuple, token_alignment.link_scores(linked, counts).collect())) == together


def test_groups_and_overlaps_of_random_cuts():
    draw = random.Random(5)
    for _ in range(500):
        size = draw.randint(1, 12)
        a, b = (np.array(sorted({*draw.sample(range(1, size + 1), draw.randint(0, size)), size})) for _ in range(2))
        spans = [list(zip([0, *ends[:-1]], ends)) for ends in (a, b)]
        pairs = [(i, j) for i, x in enumerate(spans[0]) for j, y in enumerate(spans[1]) if max(x[0], y[0]) < min(x[1], y[1])]
        assert list(zip(*map(list, token_alignment.overlaps(a, b)))) == pairs
        shared = sorted(set(a) & set(b))
        a_group, b_group = token_alignment.group_intervals(a, b)
        assert list(a_group) == [sum(cut < end for cut in shared) for end in a]
        assert list(b_group) == [sum(cut < end for cut in shared) for end in b]


def test_other_columns_and_repeated_rows_stay(spark):
    docs = spark.createDataFrame([(1, "twice"), (1, "twice"), (None, None)], "doc_id long, text string").selectExpr("*", "1 AS alignment")
    aligned = token_alignment.with_alignment(docs, BYTE_LEVEL, PIECES)
    assert aligned.columns == docs.columns and [len(r.alignment.a) for r in aligned.orderBy("doc_id").collect()] == [0, 1, 1]
    assert token_alignment.with_alignment(docs.limit(0), BYTE_LEVEL, PIECES).count() == 0
