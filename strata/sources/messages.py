"""Streaming sources: file-backed message logs and dropped CSV files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.dates import ts_lit


def stream_parquet(spark: SparkSession, folder: str, schema: T.StructType, file_filter: str | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``folder`` (optionally only names matching ``file_filter``).

    A message log landed as Parquet files plays the role of the broker: each
    new file is picked up once, and the offsets of the files already read are
    kept in the query's checkpoint.
    """
    options = {"pathGlobFilter": file_filter, "maxFilesPerTrigger": max_files_per_trigger}
    return stream_messages(spark, "parquet", {name: str(value) for name, value in options.items() if value}, folder, schema)


def stream_table(spark: SparkSession, data_dir: str, name: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the table stored as ``<data_dir>/<name>.parquet``.

    A table written by Spark is a folder of part files, streamed as that
    folder (new part files become new micro-batches). A table that is a single
    file is streamed from its parent folder with a file-name filter, since a
    file stream needs a folder.
    """
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    files = spark.read.schema(schema).parquet(path).inputFiles()
    single_file = len(files) == 1 and files[0].rstrip("/").endswith("/" + f"{name}.parquet")
    if single_file:
        return stream_parquet(spark, data_dir, schema, f"{name}.parquet", max_files_per_trigger)
    return stream_parquet(spark, path, schema, None, max_files_per_trigger)


def stream_messages(spark: SparkSession, fmt: str, options: dict[str, str], path: str | None = None,
                    schema: T.StructType | None = None) -> DataFrame:
    """Read a message stream of any Spark source and normalise it to ``(body, enqueued_time)``.

    Broker connectors (for example ``kafka``) expose the payload as ``value``
    and the broker time as ``timestamp``; file-backed logs already carry
    ``body`` and ``enqueued_time``. Other columns pass through. File sources need a ``schema``.
    """
    reader = spark.readStream.format(fmt).options(**options)
    reader = reader.schema(schema) if schema is not None else reader
    df = reader.load(path) if path else reader.load()
    if "body" not in df.columns and "value" in df.columns:
        df = df.withColumnRenamed("value", "body")
    if "enqueued_time" not in df.columns and "timestamp" in df.columns:
        df = df.withColumnRenamed("timestamp", "enqueued_time")
    return df


def stream_from_time(stream: DataFrame, start: dt.datetime, column: str = "enqueued_time") -> DataFrame:
    """Skip messages enqueued before ``start`` (inclusive start)."""
    return stream.filter(F.col(column) >= ts_lit(start))


def stream_csv(spark: SparkSession, path: str, schema: T.StructType, header: bool = True,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Pick up new CSV files dropped into ``path``.

    With ``header`` the first line of every file is skipped (whatever it
    holds); empty lines give no row; fields split on commas outside double
    quotes and keep their spaces; a value that does not parse as its declared
    type becomes NULL.
    """
    reader = (spark.readStream.schema(schema).option("header", header)
              .option("mode", "PERMISSIVE").option("enforceSchema", True))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.csv(path)
