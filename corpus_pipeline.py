"""From raw documents to token ids: the stages of a training corpus, each over all that the one before kept.

``run(spark, data_dir)`` applies them to ``documents``. Every stage is written as Parquet into the
session's shared folder and read again, so losing an executor never costs a finished stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from strata.llm import byte_bpe, decontaminate, near_duplicates, pii, quality
from strata.llm.queries import TOKENIZER_FILE, read_table
from strata.session import run_folder


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality.with_quality(docs, out_col="_quality").where("_quality.kept").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontaminate.with_leaks(docs, benchmark, out_col="_leaks").where("size(_leaks) = 0").select(*docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put markers in place of personal data; ``n_chars`` follows the new text."""
    return pii.redacted(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of every document, instead of its text."""
    tokens = byte_bpe.with_token_ids(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    return tokens.select("doc_id", "lang", "source", F.size("token_ids").alias("n_tokens"), "token_ids")


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the tokenized corpus."""
    folder = run_folder(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
