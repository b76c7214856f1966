"""Idempotent micro-batch sinks.

Each micro-batch is written into its own ``batch_id=<n>`` folder of the
target, replacing that folder. If a query stops after writing a batch but
before committing it, the restarted query re-runs the same batch id over the
same offsets and replaces the folder, so no row is appended twice. A target
and its checkpoint belong together: a new checkpoint restarts batch ids at 0,
so it must come with a new target.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from strata.operators.sinks import append_partitioned, overwrite_parquet

BATCH_COLUMN = "batch_id"


class BatchWriter:
    """``foreachBatch`` callback writing each micro-batch idempotently by batch id.

    Each value of the ``partition_by`` text columns gets a folder inside the batch folder; rows are
    rebalanced on them first so each key value is written by few tasks, while
    adaptive execution splits a key that holds a large share of the batch.
    ``side_outputs`` maps a sub-folder name to a function selecting extra rows
    from the batch (for example a quarantine), written the same way.
    ``after_write`` is called with the batch id once everything is written.
    """

    def __init__(self, target: str, partition_by: Sequence[str] = (), transform=None,
                 side_outputs: dict[str, Callable[[DataFrame], DataFrame]] | None = None,
                 after_write: Callable[[int], None] | None = None):
        self.target = target.rstrip("/")
        self.partition_by = list(partition_by)
        self.transform = transform
        self.side_outputs = side_outputs or {}
        self.after_write = after_write

    def write(self, df: DataFrame, path: str) -> None:
        if self.partition_by:
            append_partitioned(df, path, self.partition_by, mode="overwrite")
        else:
            overwrite_parquet(df, path)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        reused = bool(self.side_outputs)
        if reused:
            batch = batch.persist()
        try:
            rows = self.transform(batch) if self.transform else batch
            self.write(rows, f"{self.target}/{BATCH_COLUMN}={batch_id}")
            for name, select in self.side_outputs.items():
                select(batch).write.mode("overwrite").parquet(f"{self.target}_{name}/{BATCH_COLUMN}={batch_id}")
        finally:
            if reused:
                batch.unpersist()
        if self.after_write is not None:
            self.after_write(batch_id)


def start_append(stream: DataFrame, writer: BatchWriter, checkpoint: str, trigger: str = "availableNow",
                 interval: str = "10 seconds", name: str | None = None) -> StreamingQuery:
    """Start an append query feeding every micro-batch to ``writer``.

    ``trigger`` is ``availableNow`` (drain what is there, then stop),
    ``processingTime`` (a micro-batch every ``interval``) or ``once``.
    """
    ws = stream.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(writer)
    if name:
        ws = ws.queryName(name)
    if trigger == "availableNow":
        ws = ws.trigger(availableNow=True)
    elif trigger == "processingTime":
        ws = ws.trigger(processingTime=interval)
    elif trigger == "once":
        ws = ws.trigger(once=True)
    else:
        raise ValueError(f"unknown trigger {trigger!r}")
    return ws.start()


def drain(query: StreamingQuery, timeout_s: float | None = None) -> StreamingQuery:
    """Wait until an ``availableNow`` query has processed everything and stopped.

    Raises the query's exception if it failed.
    """
    if timeout_s is None:
        query.awaitTermination()
    else:
        finished = query.awaitTermination(timeout_s)
        if not finished:
            query.stop()
            raise TimeoutError("stream did not drain in time")
    exc = query.exception()
    if exc is not None:
        raise exc
    return query


def read_batches(spark: SparkSession, target: str, schema: T.StructType, after: int = -1) -> DataFrame:
    """Read a batch-folder table back with its declared schema (without ``batch_id``), or only batches ``after`` one.

    A target that has received no batch reads as empty.
    """
    fields = list(schema.fields)
    full = T.StructType(fields + [T.StructField(BATCH_COLUMN, T.LongType())])
    try:
        df = spark.read.schema(full).option("basePath", target).parquet(target)
        df.schema  # resolve now so a missing folder is reported here
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return spark.createDataFrame([], T.StructType(fields))
        raise
    return df.filter(F.col(BATCH_COLUMN) > after).select(*[f.name for f in fields])


def stream_rebalance(stream: DataFrame, n: int | None = None, cols: Sequence[str] = ()) -> DataFrame:
    """Redistribute each micro-batch: by ``cols`` when given (one key per few tasks), else round-robin into ``n``."""
    if cols:
        return stream.repartition(n, *cols) if n else stream.repartition(*cols)
    if not n:
        raise ValueError("give a partition count or columns")
    return stream.repartition(n)
