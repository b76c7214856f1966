"""Whole-table jobs over the corpus tables: each applies one operator and returns a compact digest per row.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds ``<table>.parquet``. Digests
(counts and SHA-256 sums) stand in for long texts, so results of different runs compare cheaply.
"""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from strata.llm import (
    byte_bpe,
    chat_windows,
    decontaminate,
    licenses,
    line_runs,
    manifest,
    near_duplicates,
    pii,
    quality,
    repeats,
    secret_scan,
    token_alignment,
)
from strata.llm.text_arrays import use_small_batches
from strata.operators.sinks import write_new
from strata.session import run_folder

TOKENIZER_FILE = "byte_bpe_multi_50k.tiktoken"
BYTE_LEVEL_FILE, PIECES_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"

#: A line goes if at least this many documents have it.
COMMON_LINE_DOCUMENTS = 10
#: The files of a table are counted in this many batches.
LINE_BATCHES = 4


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A corpus table of the folder."""
    use_small_batches(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations into windows and read them back: turns and learned texts of each one."""
    windows = chat_windows.read_turns(chat_windows.format_windows(conversations))
    joined = windows.select(
        "conv_id", "window", "n_turns", F.length("formatted").alias("formatted_chars"),
        F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "").alias("turns"),
        F.array_join("learned", "").alias("learned"))
    # Digests are of whole conversations, so each one's windows meet here.
    whole = joined.groupBy("conv_id").agg(
        F.sum("n_turns").alias("n_turns"), F.sum("formatted_chars").alias("formatted_chars"),
        F.array_sort(F.collect_list(F.struct("window", "turns", "learned"))).alias("parts"))
    turns, learned = F.array_join("parts.turns", ""), F.array_join("parts.learned", "")
    return whole.select("conv_id", "n_turns", _sha256(turns).alias("turns_sha256"),
                        F.length(learned).cast("long").alias("loss_chars"), _sha256(learned).alias("loss_sha256"),
                        "formatted_chars")


def secret_findings(documents: DataFrame, labelled: DataFrame) -> DataFrame:
    """Every token-like string of the documents, as a digest, with the forest's verdict."""
    found = secret_scan.score(secret_scan.train(labelled), secret_scan.find_candidates(documents))
    return found.select("doc_id", "word", "nth", F.length("candidate").alias("n_chars"),
                        _sha256(F.col("candidate")).alias("sha256"), "probability", "is_secret")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, its distances and its verdict."""
    found = quality.with_quality(read_table(spark, data_dir, "documents").select("doc_id", "text", "lang"))
    return found.select("doc_id", "quality.n_words", "quality.word_chars", "quality.n_symbols", "quality.n_dup_lines",
                        "quality.n_repeat_words", "quality.base_failed", "quality.kept", "quality.character_distance",
                        "quality.word_distance")


def unique_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without long strings that occurred before."""
    found = repeats.without_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "unique.n_bytes", "unique.n_removed", "unique.n_spans",
                        F.sha2("unique.kept", 256).alias("kept_sha256"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents, one row per document."""
    found = near_duplicates.with_groups(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "duplicates.n_shingles", "duplicates.component_id", "duplicates.kept")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of a document and a benchmark item whose passage it holds."""
    docs, benchmark = (read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    found = decontaminate.with_leaks(docs.select("doc_id", "text"), benchmark)
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that every document names: fixed phrases, and all labels that the rules find."""
    found = licenses.with_licenses(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    phrases = F.filter("licenses.detections", lambda d: d.kind == "phrase")
    labels = lambda detections: F.array_join(F.array_sort(F.array_distinct(detections.label)), ",")
    return found.withColumn("phrases", phrases).select(
        "doc_id", "licenses.n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.first_word").cast("long").alias("first_word"),
        F.array_max("phrases.first_word").cast("long").alias("last_word"),
        labels(F.col("phrases")).alias("base_labels"), labels(F.col("licenses.detections")).alias("labels"),
        "licenses.score")


def document_pii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind and the places of all spans."""
    found = pii.with_pii_spans(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    base = ("email", "ip", "card", "phone")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    count = lambda kind: F.size(F.filter("pii", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, base),
                        _sha256(listed(F.filter("pii", lambda s: s.kind.isin(*base)))).alias("base_sha256"),
                        listed(F.col("pii")).alias("spans"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document and the bytes they decode to, as digests."""
    name = TOKENIZER_FILE
    tokens = byte_bpe.with_token_ids(read_table(spark, data_dir, "documents").select("doc_id", "text"),
                                     os.path.join(os.environ["TOKENIZER_DIR"], name))

    @F.arrow_udf("struct<n_tokens:bigint,ids_sha256:string,decoded_sha256:string>")
    def digests(column: pa.Array) -> pa.Array:
        encoding, rows = byte_bpe.load_encoding(SparkFiles.get(name)), []
        for ids in column:
            ids = np.asarray(ids.values, np.uint32)
            rows.append((len(ids), hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest(),
                         hashlib.sha256(byte_bpe.decode(encoding, ids)).hexdigest()))
        columns = zip(*rows) if rows else ((), (), ())
        types = (pa.int64(), pa.string(), pa.string())
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                          ["n_tokens", "ids_sha256", "decoded_sha256"])

    return tokens.select("doc_id", digests("token_ids").alias("d")).select("doc_id", "d.*")


def _group_digest(a: np.ndarray, b: np.ndarray, a_group: np.ndarray, b_group: np.ndarray, written: list[str]) -> str:
    """SHA-256 of the groups as ``a1,a2|b1;a3|b2``. ``written`` has each id followed by a comma, then by a bar, then by a semicolon."""
    size = len(written) // 3
    ids = np.empty(len(a) + len(b), np.int64)
    ends_a, ends_b = np.append(a_group[1:] != a_group[:-1], True), np.append(b_group[1:] != b_group[:-1], True)
    ids[np.arange(len(a)) + np.searchsorted(b_group, a_group)] = a + size * ends_a
    ids[np.arange(len(b)) + np.searchsorted(a_group, b_group, "right")] = b + 2 * size * ends_b
    return hashlib.sha256("".join(map(written.__getitem__, ids.tolist()))[:-1].encode()).hexdigest()


def aligned_links(aligned: DataFrame) -> DataFrame:
    """A digest of every alignment, with the id pairs that its links hold and how often."""
    pair = pa.struct([("a", pa.int32()), ("b", pa.int32()), ("n", pa.int32())])

    @F.arrow_udf("struct<n_a:bigint,n_b:bigint,n_groups:bigint,n_links:bigint,groups_sha256:string,"
                 "pairs:array<struct<a:int,b:int,n:int>>>")
    def digests(column: pa.Array) -> pa.Array:
        highest = max([0, *(int(pc.max(column.field(side).flatten()).as_py() or 0) for side in ("a", "b"))]) + 1
        written = [f"{i}{mark}" for mark in ",|;" for i in range(highest)]
        rows, pairs = [], [np.zeros((3, 0), np.int64)]
        for found in column:
            a, b, a_group, b_group, a_link, b_link = (np.asarray(x.values) for x in found.values())
            codes, counts = np.unique(a[a_link].astype(np.int64) << 32 | b[b_link], return_counts=True)
            rows.append((len(a), len(b), int(a_group[-1]) + 1 if len(a) else 0, len(a_link),
                         _group_digest(a, b, a_group, b_group, written) if len(a) else "", len(codes)))
            pairs.append(np.stack([codes >> 32, codes & 0xFFFFFFFF, counts]))
        values = np.concatenate(pairs, axis=1).astype(np.int32)
        *columns, sizes = zip(*rows) if rows else ((),) * 6
        listed = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)),
                                          pa.StructArray.from_arrays(list(map(pa.array, values)), fields=list(pair)))
        types = (pa.int64(),) * 4 + (pa.string(),)
        return pa.StructArray.from_arrays([*(pa.array(c, t) for c, t in zip(columns, types)), listed],
                                          ["n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs"])

    return aligned.select(F.monotonically_increasing_id().alias("row"), "doc_id", digests("alignment").alias("d")).select(
        "row", "doc_id", "d.*")


def document_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document, and how usual its links are in the corpus."""
    tokenizers, folder = os.environ["TOKENIZER_DIR"], run_folder(spark, "alignments")
    aligned = token_alignment.with_alignment(read_table(spark, data_dir, "documents").select("doc_id", "text"),
                                             os.path.join(tokenizers, BYTE_LEVEL_FILE), os.path.join(tokenizers, PIECES_FILE))
    write_new(aligned_links(aligned), f"{folder}/linked")
    linked = spark.read.parquet(f"{folder}/linked")
    scores = token_alignment.link_scores(linked, token_alignment.link_counts(linked, folder))
    count = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return linked.drop("pairs").join(scores, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", count("n_best"), count("count_sum"), "groups_sha256")


def manifest_proofs(documents: DataFrame) -> DataFrame:
    """Build a manifest of the documents by language, and check against its root what others claim of each one.

    The column ``claimed_n_chars`` is someone's statement of ``n_chars``; a document passes if it is true.
    """
    folder = run_folder(documents.sparkSession, "manifest")
    digest = lambda n_chars: manifest.leaf_digest("doc_id", "source", "lang", n_chars, "text")
    leaves = documents.select("doc_id", manifest.branch_name("lang").alias("branch"), digest("n_chars").alias("leaf"),
                              F.when(~F.col("n_chars").eqNullSafe(F.col("claimed_n_chars")), digest("claimed_n_chars")).alias("claimed"))
    built = manifest.build(leaves, ["doc_id"], f"{folder}/built")
    proved = manifest.with_proofs(built, built.leaves.withColumn("claimed", F.coalesce("claimed", "leaf")), f"{folder}/proofs")
    siblings = F.transform("proof", lambda node: F.coalesce(node.left, node.right, F.lit("")))
    return proved.select("doc_id", "leaf", "subroot", "root", _sha256(F.array_join(siblings, "")).alias("proof_sha256"),
                         manifest.folded("claimed").alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))


def common_lines_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the lines that ten or more documents have."""
    documents, folder = read_table(spark, data_dir, "documents").select("doc_id", "text"), run_folder(spark, "lines")
    runs = line_runs.LineRuns(spark, f"{folder}/runs", COMMON_LINE_DOCUMENTS)
    files = sorted(documents.inputFiles())
    for batch in filter(None, (files[i::LINE_BATCHES] for i in range(LINE_BATCHES))):
        runs.add(spark.read.schema(documents.schema).parquet(*batch))
    write_new(runs.settled(), f"{folder}/common")
    found = line_runs.without_lines(documents, spark.read.parquet(f"{folder}/common"))
    return found.select("doc_id", "lines.n_lines", "lines.n_dropped", _sha256(F.col("lines.kept")).alias("kept_sha256"))
