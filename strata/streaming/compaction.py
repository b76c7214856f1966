"""Merges the many small files that micro-batches leave, while the table stays readable and the stream can go on.

A compaction writes all rows so far into few files beside the table and then publishes which micro-batches they
cover. Readers take the published files and the batches after them, so they see each row once at any time.
Nothing is deleted. No micro-batch may be written while a compaction runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.sinks import with_folder_columns
from strata.operators.slices import read_slices, read_version, replace_slices
from strata.streaming.sinks import BATCH_COLUMN, read_batches

#: A folder gets one file for each started GiB.
FILE_BYTES = 1 << 30


def _root(target: str) -> str:
    return f"{target}_compacted"


def _parts(spark: SparkSession, target: str, schema: T.StructType, column: str) -> list[DataFrame]:
    """The compacted rows, if any, and the micro-batches after them."""
    version = read_version(spark, _root(target))
    covered = max(map(int, version.sources), default=-1)
    batches = read_batches(spark, target, schema, after=covered)
    return [batches] if version.run_id is None else [read_slices(spark, _root(target), schema, f"{column}_folder"), batches]


def read_compacted(spark: SparkSession, target: str, schema: T.StructType, column: str) -> DataFrame:
    """The table that a stream writes to ``target``, partitioned by ``column``, whether compacted or not."""
    first, *rest = (part.select(schema.fieldNames()) for part in _parts(spark, target, schema, column))
    return first.unionByName(rest[0]) if rest else first


def files_per_key(spark: SparkSession, target: str, schema: T.StructType, column: str) -> DataFrame:
    """Rows, files and bytes of these files for each value of the partition column."""
    parts = [part.groupBy(column, F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("size"))
             .agg(F.count("*").alias("rows")) for part in _parts(spark, target, schema, column)]
    files = parts[0].unionByName(parts[1]) if len(parts) == 2 else parts[0]
    return files.groupBy(column).agg(F.sum("rows").alias("rows"), F.count("*").alias("files"), F.sum("size").alias("bytes"))


def compact(spark: SparkSession, target: str, schema: T.StructType, column: str) -> None:
    """Merge the files of the table at ``target`` into few per value of ``column``. Without new batches nothing is done."""
    newest = read_batches(spark, target, T.StructType([*schema.fields, T.StructField(BATCH_COLUMN, T.LongType())]))
    last = newest.agg(F.max(BATCH_COLUMN)).first()[0]
    if last is None or str(last) in read_version(spark, _root(target)).sources:
        return
    folder = f"{column}_folder"
    sizes = with_folder_columns(files_per_key(spark, target, schema, column), [column]).groupBy(folder).agg(
        F.ceil(F.sum("bytes") / FILE_BYTES).alias("_files"))
    rows = with_folder_columns(read_compacted(spark, target, schema, column), [column]).join(sizes, folder)
    # A large folder is dealt to several tasks, each of which writes one file of it.
    share = F.pmod(F.xxhash64(*schema.fieldNames()), F.col("_files"))
    dealt = rows.withColumn("_share", share).repartition(folder, "_share").drop("_share", "_files")
    names = [row[0] for row in sizes.select(folder).collect()]
    replace_slices(spark, _root(target), dealt, folder, names, [str(last)], dealt=True)
