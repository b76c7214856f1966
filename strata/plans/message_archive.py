"""An archive of raw broker messages, from which the typed tables can be rebuilt.

Brokers forget messages after some days. The archive keeps every delivery unchanged, and a rebuild runs the
same ingest on the archive's files instead of the broker, so tables can be made again with corrected code.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.plans import devices, flights
from strata.schemas import DEVICE_ENVELOPE, MESSAGE_ENVELOPE
from strata.session import prepare, run_folder
from strata.sources.messages import stream_parquet, stream_table
from strata.streaming.sinks import BATCH_COLUMN, BatchWriter, drain, read_batches, start_append

FLIGHTS, DEVICES = "flight_messages", "device_messages"
SCHEMAS = {FLIGHTS: MESSAGE_ENVELOPE, DEVICES: DEVICE_ENVELOPE}


def archive_messages(stream: DataFrame, archive: str) -> None:
    """Append every new message of the stream unchanged to ``archive``. A restart goes on where the last run ended."""
    drain(start_append(stream, BatchWriter(f"{archive}/messages"), f"{archive}/_checkpoint"))


def stream_archive(spark: SparkSession, archive: str, schema: T.StructType) -> DataFrame:
    """All archived messages as a stream, as if the broker delivered them again."""
    return stream_parquet(spark, f"{archive}/messages/{BATCH_COLUMN}=*", schema)


def rebuild_tables(spark: SparkSession, archives: dict[str, str], folder: str) -> dict[str, list[DataFrame]]:
    """Rebuild the flight, sensor and telemetry tables below ``folder``, a new one; return them by message source."""
    drain(flights.append_flights(stream_archive(spark, archives[FLIGHTS], SCHEMAS[FLIGHTS]),
                                 f"{folder}/flights/table", f"{folder}/flights/_checkpoint"))
    ingests = (("sensors", devices.ingest_sensors), ("telemetry", devices.ingest_telemetry))
    return {FLIGHTS: [flights.read_flight_table(spark, f"{folder}/flights/table")],
            DEVICES: [ingest(stream_archive(spark, archives[DEVICES], SCHEMAS[DEVICES]), f"{folder}/{name}")
                      for name, ingest in ingests]}


def message_archive_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all flight and device messages, rebuild the typed tables from the archive, and compare both per day.

    One row per source, hub and UTC day: the archived messages, the bytes of their bodies, and the rows that they gave.
    """
    prepare(spark)
    folder = run_folder(spark, "archive")
    archives = {source: f"{folder}/{source}" for source in SCHEMAS}
    for source, schema in SCHEMAS.items():
        archive_messages(stream_table(spark, data_dir, source, schema), archives[source])
    rebuilt = rebuild_tables(spark, archives, f"{folder}/rebuilt")

    def per_day(rows: DataFrame, source: str, **sums) -> DataFrame:
        hub = F.col("event_hub") if "event_hub" in rows.columns else F.lit(None).cast("string")
        none = F.lit(0).cast("long")
        return rows.groupBy(F.lit(source).alias("source"), hub.alias("event_hub"), F.to_date("enqueued_time").alias("day")).agg(
            *(sums.get(name, F.max(none)).alias(name) for name in ("messages", "body_bytes", "rebuilt_rows")))

    parts = []
    for source, schema in SCHEMAS.items():
        archived = read_batches(spark, f"{archives[source]}/messages", schema)
        parts.append(per_day(archived, source, messages=F.count("*"), body_bytes=F.coalesce(F.sum(F.length("body")), F.lit(0))))
        parts += [per_day(table, source, rebuilt_rows=F.count("*")) for table in rebuilt[source]]
    return reduce(DataFrame.unionByName, parts).groupBy("source", "event_hub", "day").agg(
        *(F.sum(name).alias(name) for name in ("messages", "body_bytes", "rebuilt_rows")))
