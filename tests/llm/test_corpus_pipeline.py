"""The corpus stages together, on made-up documents with one reason each to go or to change."""

import os
import random

import pytest

import corpus_pipeline
from strata.llm import byte_bpe
from strata.llm.queries import TOKENIZER_FILE
from strata.llm.quality import COMMON_WORDS

RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), TOKENIZER_FILE)


@pytest.mark.skipif(not os.path.exists(RANKS), reason="TOKENIZER_DIR has no rank file")
def test_every_stage_takes_effect(spark, tmp_path):
    draw, common = random.Random(6), COMMON_WORDS["en"].split()
    prose = lambda n: " ".join(draw.choice(common) if draw.random() < 0.5 else "".join(draw.choices("abcdeinorst", k=6))
                               for _ in range(n))
    texts = [prose(200) for _ in range(30)]
    item = prose(30)
    texts += [texts[0] + " more", "too short", f"{prose(90)} {item} {prose(90)}", prose(100) + " me@host.example", None]
    rows = [(i, t, "en", "src", len(t or "")) for i, t in enumerate(texts)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert sorted(found) == [*range(30), 33]
    decoded = byte_bpe.decode(byte_bpe.load_encoding(RANKS), byte_bpe.np.array(found[33].token_ids)).decode()
    assert decoded == texts[33].replace("me@host.example", "[EMAIL]")
