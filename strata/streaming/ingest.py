"""Generic stream ingest jobs: decode JSON messages or CSV drops into a checkpointed table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from strata.functions.json import decode_json
from strata.streaming.sinks import BatchWriter, drain, read_batches, start_append


def ingest_json_stream(stream: DataFrame, schema: T.StructType, target: str, checkpoint: str,
                       partition_by: Sequence[str] = (), keep: Sequence[str] = (), trigger: str = "availableNow",
                       interval: str = "15 seconds") -> StreamingQuery:
    """Decode a ``body`` stream with ``schema`` and append it, idempotently, partitioned by ``partition_by``.

    Works for any message layout (flights, flat sensor readings, ...): the
    schema is a parameter, and ``keep`` lists envelope columns stored beside
    the decoded fields.
    """
    writer = BatchWriter(target, partition_by=partition_by,
                         transform=lambda batch: decode_json(batch, "body", schema, keep=keep))
    return start_append(stream, writer, checkpoint, trigger=trigger, interval=interval)


def stream_append(stream: DataFrame, target: str, checkpoint: str, trigger: str = "availableNow",
                  interval: str = "10 seconds", partition_by: Sequence[str] = ()) -> StreamingQuery:
    """Append every micro-batch of ``stream`` to ``target`` idempotently, keeping offsets in ``checkpoint``."""
    return start_append(stream, BatchWriter(target, partition_by=partition_by), checkpoint, trigger=trigger,
                        interval=interval)


def stream_resume(start_query, *args, **kwargs) -> StreamingQuery:
    """Restart a stream with the same checkpoint and target and drain it: only unseen input is processed."""
    return drain(start_query(*args, **kwargs))


def stream_replay(spark: SparkSession, start_query, source_args: tuple, new_target: str, new_checkpoint: str,
                  schema: T.StructType) -> DataFrame:
    """Rebuild a table from all retained input: a fresh checkpoint always goes with a fresh target."""
    drain(start_query(*source_args, new_target, new_checkpoint))
    return read_batches(spark, new_target, schema)
