"""Lines that many documents share, counted batch by batch in levelled sorted runs.

A run holds hashes of lines with the number of documents that have them, sorted and bucketed by hash, so Spark
merges runs with each other and with a new batch without shuffling them again. A batch leaves
out the lines that the runs have already settled and becomes a run itself. When a level is
full, its runs are merged into one of the next level; so a batch meets few runs, however many came before.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from strata.llm.text_arrays import LOWER

_LOWER, _SPACE = LOWER.tobytes(), b" \t\n\v\f\r"

#: A 128-bit hash of a line; so lines with equal hashes are equal for any corpus.
KEY = ["high", "low"]


def _line_hash(line: bytes) -> bytes | None:
    """The hash of a line without white space at its ends and with A to Z in lower case; None if nothing is left."""
    line = line.strip(_SPACE)
    return xxhash.xxh3_128_digest(line) if line else None


def _distinct_lines(text: str | None) -> set[bytes]:
    found = set(map(_line_hash, (text or "").encode().translate(_LOWER).split(b"\n")))
    return found - {None}


def _key_columns(hashes: list[bytes]) -> list[pa.Array]:
    pairs = np.frombuffer(b"".join(hashes), np.int64).reshape(-1, 2)
    return [pa.array(pairs[:, i]) for i in (0, 1)]


def _count_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines of a few documents at a time, with how many of these have them."""
    for batch in batches:
        counts: dict[bytes, int] = {}
        for text in batch.column(0):
            for line in _distinct_lines(text.as_py()):
                counts[line] = counts.get(line, 0) + 1
        yield pa.RecordBatch.from_arrays([*_key_columns(list(counts)), pa.array(counts.values(), pa.int64())], [*KEY, "documents"])


class LineRuns:
    """Counts of lines over all batches of documents added so far.

    ``folder`` is a new one that all executors share. A line is settled once ``least`` documents have it. ``fan_in`` runs of a level
    are merged into one of the next.
    """

    def __init__(self, spark: SparkSession, folder: str, least: int, fan_in: int = 2):
        self.spark, self.folder, self.least, self.fan_in = spark, folder, least, fan_in
        self.levels: list[list[DataFrame]] = []

    def _run(self, counts: DataFrame, level: int) -> DataFrame:
        """Write a run with a bucket for each shuffle partition, which is how the counts are already dealt."""
        name = f"line_run_{uuid.uuid4().hex}"
        buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        (counts.write.bucketBy(buckets, *KEY).sortBy(*KEY).format("parquet")
         .option("path", f"{self.folder}/level-{level}/{name}").saveAsTable(name))
        return self.spark.table(name)

    def add(self, docs: DataFrame, text_col: str = "text") -> None:
        """Count the lines of a batch. Every row is a document; a null or empty text has no lines to count."""
        counts = docs.select(text_col).mapInArrow(_count_lines, "high long, low long, documents long")
        fresh = counts.groupBy(*KEY).agg(F.sum("documents").alias("documents"))
        for run in sum(self.levels, []):
            fresh = fresh.join(run.where(F.col("documents") >= self.least), KEY, "left_anti")
        level = 0
        while True:
            if level == len(self.levels):
                self.levels.append([])
            self.levels[level].append(self._run(fresh, level))
            if len(self.levels[level]) < self.fan_in:
                return
            fresh, self.levels[level] = self._merged(self.levels[level]), []
            level += 1

    @staticmethod
    def _merged(runs: list[DataFrame]) -> DataFrame:
        return reduce(DataFrame.unionByName, runs).groupBy(*KEY).agg(F.sum("documents").alias("documents"))

    def settled(self) -> DataFrame:
        """The hashes of all lines that at least ``least`` documents have."""
        runs = sum(self.levels, [])
        if not runs:
            return self.spark.createDataFrame([], "high long, low long")
        return self._merged(runs).where(F.col("documents") >= self.least).select(*KEY)


def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each distinct line of each document."""
    for batch in batches:
        lines = [list(_distinct_lines(text.as_py())) for text in batch.column(1)]
        rows = np.repeat(np.arange(len(lines)), list(map(len, lines)))
        yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), *_key_columns(sum(lines, []))], ["_row", *KEY])


def without_lines(docs: DataFrame, lines: DataFrame, id_col: str = "doc_id", text_col: str = "text", out_col: str = "lines") -> DataFrame:
    """Take the given lines out of every text.

    ``lines`` has the hashes of ``LineRuns.settled``, each once. ``out_col`` is a struct of the ``kept`` text, ``n_lines``
    before and ``n_dropped``. A null or empty text is one empty line, which always stays. All other
    columns and repeated rows stay as they are; a column called ``out_col`` is replaced.
    """
    # Documents that share a number by chance only share lists of lines that must go anyway.
    numbered = docs.withColumn("_row", F.xxhash64(id_col, text_col))
    found = numbered.select("_row", text_col).mapInArrow(_listed, "_row long, high long, low long").join(lines, KEY)
    found = found.groupBy("_row").agg(F.collect_set(F.struct(*KEY)).alias("_drop"))

    @F.arrow_udf("struct<kept:string,n_lines:bigint,n_dropped:bigint>")
    def keep(texts: pa.Array, drops: pa.Array) -> pa.Array:
        rows = []
        for text, drop in zip(texts, drops):
            whole = (text.as_py() or "").encode()
            lines = whole.split(b"\n")
            if drop.is_valid:
                hashes = {int(high).to_bytes(8, "little", signed=True) + int(low).to_bytes(8, "little", signed=True)
                          for high, low in zip(*(drop.values.field(i).to_pylist() for i in (0, 1)))}
                kept = [line for line, lower in zip(lines, whole.translate(_LOWER).split(b"\n")) if _line_hash(lower) not in hashes]
                rows.append((b"\n".join(kept).decode(), len(lines), len(lines) - len(kept)))
            else:
                rows.append((whole.decode(), len(lines), 0))
        columns = zip(*rows) if rows else ((),) * 3
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.int64()))],
                                          ["kept", "n_lines", "n_dropped"])

    return numbered.join(found, "_row", "left").withColumn(out_col, keep(text_col, "_drop")).select(*docs.drop(out_col).columns, out_col)
