"""Batch readers: Parquet paths, keyword-selected file sets, lookup CSVs, catalog tables."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.schemas import SOURCE_COLUMN


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def scan_parquet(spark: SparkSession, *paths: str, schema: T.StructType | None = None) -> DataFrame:
    """Read one or more Parquet files, directories or globs as one relation.

    A multi-path scan is a single file index, so Spark plans one scan instead
    of a union of many, and filters and column pruning reach every file.
    """
    if not paths:
        raise ValueError("scan_parquet needs at least one path")
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(*paths)


def keyword_filter(column: str | Column, keywords: Iterable[str]) -> Column:
    """True where the text contains any keyword, case-sensitively.

    One disjunction, so a name matching several keywords still passes once.
    """
    col = F.col(column) if isinstance(column, str) else column
    words = list(keywords)
    if not words:
        return F.lit(False)
    return reduce(lambda a, b: a | b, [col.contains(w) for w in words])


def select_files(df: DataFrame, keywords: Iterable[str], source_col: str = SOURCE_COLUMN) -> DataFrame:
    """Keep rows whose source file name contains any keyword.

    Used when a file set has already been landed as one table carrying the
    name of each row's file; the predicate is pushed into the Parquet scan.
    """
    return df.filter(keyword_filter(source_col, keywords))


def scan_by_keyword(spark: SparkSession, root: str, keywords: Iterable[str],
                    schema: T.StructType | None = None) -> DataFrame:
    """Read the direct children of ``root`` whose name contains a keyword.

    The keywords become one brace glob, so each matching file is listed and
    read exactly once even when several keywords match its name.
    """
    words = [w for w in keywords]
    if not words:
        raise ValueError("scan_by_keyword needs at least one keyword")
    for w in words:
        if any(ch in w for ch in "{}*?[],/\\"):
            raise ValueError(f"keyword holds a glob character: {w!r}")
    pattern = f"{root.rstrip('/')}/{{{','.join('*' + w + '*' for w in words)}}}"
    return scan_parquet(spark, pattern, schema=schema)


def scan_lookup_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a code table written as CSV with a header and an optional byte-order mark.

    The schema is declared, never inferred; quoted text keeps commas and
    spaces, and literal values such as ``NA`` stay text instead of NULL.
    """
    first = schema.fields[0].name
    df = (spark.read.schema(schema)
          .option("header", True)
          .option("quote", '"')
          .option("escape", '"')
          .option("encoding", "UTF-8")
          .option("nullValue", None)
          .option("emptyValue", "")
          .option("mode", "FAILFAST")
          .csv(path))
    # Spark's CSV reader already drops a UTF-8 byte-order mark at the start
    # of a file; strip it from the header-matched first column defensively.
    if isinstance(schema.fields[0].dataType, T.StringType):
        df = df.withColumn(first, F.regexp_replace(F.col(first), "^﻿", ""))
    return df


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a catalog table by its (optionally qualified) name."""
    return spark.table(name)
