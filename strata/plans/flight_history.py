"""Every version of each flight record, with the time in which it was valid.

Corrected flights are sent again, so a report changes over time; the history answers what it said at any moment.
The table keeps one delivery per flight and enqueue time. Those that changed the record open a version; the others
stay as well, since a late message can come between two equal ones and part them. The table is
stored in months of ``firstSeen``, and a load rewrites only the months of its flights.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.dates import ts_lit
from strata.operators.dedup import latest_per_key
from strata.operators.slices import merge_slices, read_slices
from strata.plans.flights import ENVELOPE, FLIGHT_KEY, FLIGHT_TABLE_SCHEMA, decode_flights, first_seen_time
from strata.schemas import FLIGHT_COLUMNS, MESSAGE_ENVELOPE
from strata.session import prepare, run_folder
from strata.sources.messages import stream_table
from strata.streaming.sinks import drain, start_append

MONTH = "first_seen_month"
STORED_SCHEMA = T.StructType([*FLIGHT_TABLE_SCHEMA.fields, T.StructField("opens_version", T.BooleanType()),
                              T.StructField("valid_to", T.TimestampType())])


def with_versions(deliveries: DataFrame) -> DataFrame:
    """One delivery per flight and enqueue time, whether it opens a version, and when the next version opens.

    Of several deliveries with one time, that of the greatest partition and sequence number counts.
    """
    single = latest_per_key(deliveries, [*FLIGHT_KEY, "enqueued_time"], ["partition_id", "sequence_number"])
    flight, record = Window.partitionBy(*FLIGHT_KEY), F.struct(*FLIGHT_COLUMNS)
    opens = ~record.eqNullSafe(F.lag(record).over(flight.orderBy("enqueued_time")))
    # From the last delivery to the first, so that the window only ever grows.
    later = flight.orderBy(F.desc("enqueued_time")).rowsBetween(Window.unboundedPreceding, -1)
    return single.withColumn("opens_version", opens).withColumn(
        "valid_to", F.min(F.when(F.col("opens_version"), F.col("enqueued_time"))).over(later))


def add_to_history(messages: DataFrame, root: str) -> None:
    """Take flight messages into the history at ``root``. Messages taken in before change nothing, and their order doesn't matter."""
    keyed = decode_flights(messages).filter(F.col("icao24").isNotNull() & F.col("firstSeen").isNotNull())
    columns = [*FLIGHT_COLUMNS, *ENVELOPE]

    def merge(current: DataFrame, incoming: DataFrame) -> DataFrame:
        month = F.date_format(first_seen_time(), "yyyy-MM").alias(MONTH)
        return with_versions(current.select(columns).unionByName(incoming.select(columns))).select("*", month)

    merge_slices(messages.sparkSession, root, keyed.select(*columns, F.date_format(first_seen_time(), "yyyy-MM").alias(MONTH)),
                 STORED_SCHEMA, MONTH, merge)


def read_history(spark: SparkSession, root: str, at: dt.datetime | None = None) -> DataFrame:
    """All versions with ``valid_from`` and ``valid_to`` (not included; NULL for the last), or those valid at one moment."""
    stored = read_slices(spark, root, STORED_SCHEMA, MONTH).filter("opens_version")
    versions = stored.select(*FLIGHT_COLUMNS, F.col("enqueued_time").alias("valid_from"), "valid_to")
    if at is None:
        return versions
    return versions.filter((F.col("valid_from") <= ts_lit(at)) & (F.col("valid_to").isNull() | (F.col("valid_to") > ts_lit(at))))


def flight_record_history(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Follow the flight stream and keep every version of each record; return all versions.

    A micro-batch that is tried again after a failure changes nothing.
    """
    prepare(spark)
    folder = root or run_folder(spark, "flight_history")
    stream = stream_table(spark, data_dir, "flight_messages", MESSAGE_ENVELOPE)
    drain(start_append(stream, lambda batch, _: add_to_history(batch, f"{folder}/history"), f"{folder}/_checkpoint"))
    return read_history(spark, f"{folder}/history")
