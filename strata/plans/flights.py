"""Flight summaries delivered by a message broker.

Messages (``partition_id``, ``sequence_number``, ``enqueued_time``, JSON
``body``) are decoded into 15 typed flight fields. Delivery is at least once
and corrected flights are re-sent later, so reports first reduce the
messages to one current record per flight, keyed by aircraft (``icao24``)
and first-seen epoch, keeping the latest enqueued message.

The ingest is a Structured Streaming query whose micro-batches are written
idempotently (see ``strata.streaming.sinks``); reports read the ingested
table, so they count every message however late it arrived.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.dates import (
    WALL_CLOCK,
    ts_lit,
    with_duration_minutes,
    with_epoch_time,
    with_ingest_time,
)
from strata.functions.json import body_text, decode_json, encode_json, is_valid_json
from strata.operators.dedup import first_per_key, latest_per_key
from strata.operators.graph import connected_components
from strata.operators.sinks import create_if_absent, merge_upsert
from strata.session import prepare, run_folder
from strata.sources.files import read_table
from strata.sources.messages import stream_from_time, stream_table
from strata.streaming.compaction import compact, files_per_key, read_compacted
from strata.streaming.sinks import BatchWriter, drain, read_batches, start_append
from strata.schemas import FLIGHT_COLUMNS, FLIGHT_REQUIRED, FLIGHT_SCHEMA, MESSAGE_ENVELOPE

ENVELOPE = ["partition_id", "sequence_number", "enqueued_time"]
FLIGHT_KEY = ["icao24", "firstSeen"]
# Latest delivery wins: greatest enqueue time, then partition, then sequence number.
DELIVERY_ORDER = ["enqueued_time", "partition_id", "sequence_number"]
PARTITION_COLUMN = "estDepartureAirport"
# Stored flight table: the 15 decoded fields, then the envelope as lineage.
FLIGHT_TABLE_SCHEMA = T.StructType(FLIGHT_SCHEMA.fields + [f for f in MESSAGE_ENVELOPE.fields if f.name in ENVELOPE])
QUARANTINE_SCHEMA = T.StructType([
    T.StructField("partition_id", T.StringType()),
    T.StructField("sequence_number", T.LongType()),
    T.StructField("enqueued_time", T.TimestampType()),
    T.StructField("body_text", T.StringType()),
    T.StructField("problem", T.StringType()),
])
# Load boundary of the two-step upsert, and the default start of a partial replay.
SPLIT_TIME = dt.datetime(2024, 7, 1)
# Outgoing message layout, in field order.
MESSAGE_FIELDS = ["current_time"] + FLIGHT_COLUMNS


def decode_flights(messages: DataFrame) -> DataFrame:
    """The 15 flight fields decoded from each message, followed by its envelope."""
    decoded = decode_json(messages, "body", FLIGHT_SCHEMA, keep=ENVELOPE)
    return decoded.select(*FLIGHT_COLUMNS, *ENVELOPE)


def quarantined_messages(messages: DataFrame) -> DataFrame:
    """Messages whose body is not JSON, or lacks a required field, with the problem."""
    text = body_text("body")
    parsed = F.from_json(text, FLIGHT_SCHEMA)
    missing = None
    for name in FLIGHT_REQUIRED:
        cond = parsed[name].isNull()
        missing = cond if missing is None else (missing | cond)
    problem = F.when(~is_valid_json(text), "invalid_json").when(missing, "missing_required")
    out = messages.select(*ENVELOPE, text.alias("body_text"), problem.alias("problem"))
    return out.filter(F.col("problem").isNotNull())


def start_flight_ingest(spark: SparkSession, data_dir: str, target: str, checkpoint: str,
                        start: dt.datetime | None = None, trigger: str = "availableNow",
                        after_write=None, max_files_per_trigger: int | None = None, quarantine: bool = True):
    """Start the flight ingest: decode each micro-batch and append it partitioned by departure airport.

    With ``quarantine`` invalid messages are also written to
    ``<target>_quarantine``. ``start`` skips messages enqueued earlier.
    Returns the running query.
    """
    prepare(spark)
    stream = stream_table(spark, data_dir, "flight_messages", MESSAGE_ENVELOPE, max_files_per_trigger)
    if start is not None:
        stream = stream_from_time(stream, start)
    return append_flights(stream, target, checkpoint, trigger, after_write, quarantine)


def append_flights(stream: DataFrame, target: str, checkpoint: str, trigger: str = "availableNow", after_write=None,
                   quarantine: bool = True):
    """Start decoding a message stream of any source into the flight table at ``target`` (see ``start_flight_ingest``)."""
    sides = {"quarantine": quarantined_messages} if quarantine else {}
    writer = BatchWriter(target, partition_by=[PARTITION_COLUMN], transform=decode_flights,
                         side_outputs=sides, after_write=after_write)
    return start_append(stream, writer, checkpoint, trigger=trigger, interval="15 seconds")


def read_flight_table(spark: SparkSession, target: str) -> DataFrame:
    """The ingested flight table with its declared schema (fields, then envelope), compacted or not."""
    return read_compacted(spark, target, FLIGHT_TABLE_SCHEMA, PARTITION_COLUMN)


def compact_flights(spark: SparkSession, target: str) -> DataFrame:
    """Merge the small files of the flight table at ``target``; return the rows and files of each departure airport.

    Readers see the same rows before, during and after, and the ingest goes on from its checkpoint.
    """
    table = (spark, target, FLIGHT_TABLE_SCHEMA, PARTITION_COLUMN)
    # Both plans name the files that they count, and the compaction deletes none.
    before = files_per_key(*table).select(PARTITION_COLUMN, F.col("files").alias("files_before"))
    compact(*table)
    after = files_per_key(*table).select(F.col(PARTITION_COLUMN).alias("_airport"), F.col("rows").alias("flights"),
                                         F.col("files").alias("files_after"))
    return before.join(after, F.col(PARTITION_COLUMN).eqNullSafe(F.col("_airport"))).select(
        PARTITION_COLUMN, "flights", "files_before", "files_after")


def ingested_flights(spark: SparkSession, data_dir: str, start: dt.datetime | None = None,
                     quarantine: bool = False) -> DataFrame:
    """Drain the flight stream into a fresh table and return the table.

    Reports use this without the quarantine side table, which only the
    ingest job itself maintains.
    """
    folder = run_folder(spark, "flights")
    drain(start_flight_ingest(spark, data_dir, f"{folder}/flights", f"{folder}/_checkpoint", start,
                              quarantine=quarantine))
    return read_flight_table(spark, f"{folder}/flights")


def ingest_flight_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message decoded into the 15 flight columns, redeliveries included (with its quarantine)."""
    return ingested_flights(spark, data_dir, quarantine=True).select(*FLIGHT_COLUMNS)


def flight_stream_from_time(spark: SparkSession, data_dir: str, start: dt.datetime = SPLIT_TIME) -> DataFrame:
    """The flight ingest started at ``start`` (enqueue time, inclusive)."""
    return ingested_flights(spark, data_dir, start, quarantine=True).select(*FLIGHT_COLUMNS)


def flight_partition_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per departure-airport partition of the ingested table (NULL airport its own row)."""
    table = ingested_flights(spark, data_dir)
    return table.groupBy(PARTITION_COLUMN).agg(F.count(F.lit(1)).alias("flights"))


def flight_invalid_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine written beside the flight table: invalid or incomplete messages."""
    folder = run_folder(spark, "flights")
    target = f"{folder}/flights"
    drain(start_flight_ingest(spark, data_dir, target, f"{folder}/_checkpoint"))
    return read_batches(spark, f"{target}_quarantine", QUARANTINE_SCHEMA)


def flight_message_dedup(spark: SparkSession, data_dir: str, redelivery_within: str | None = None) -> DataFrame:
    """Drop redelivered messages from the stream, keeping each (partition, sequence number) once.

    Uses Spark's streaming deduplication, whose state holds the keys already
    seen (kept in RocksDB by ``build_session``). By default no watermark is
    set, so a message is kept however late it arrives and the state grows with
    the number of messages. When the broker guarantees redelivery within a
    known delay, ``redelivery_within`` (for example ``"2 days"``) bounds the
    state: keys are forgotten once the enqueue-time watermark passes them.
    """
    prepare(spark)
    folder = run_folder(spark, "flight_dedup")
    stream = stream_table(spark, data_dir, "flight_messages", MESSAGE_ENVELOPE)
    keys = ["partition_id", "sequence_number"]
    if redelivery_within:
        unique = stream.withWatermark("enqueued_time", redelivery_within).dropDuplicatesWithinWatermark(keys)
    else:
        unique = stream.dropDuplicates(keys)
    drain(start_append(unique, BatchWriter(f"{folder}/messages"), f"{folder}/_checkpoint"))
    return read_batches(spark, f"{folder}/messages", MESSAGE_ENVELOPE)


def current_flights(flights: DataFrame) -> DataFrame:
    """One record per (icao24, firstSeen): the latest delivery; keyless rows dropped."""
    keyed = flights.filter(F.col("icao24").isNotNull() & F.col("firstSeen").isNotNull())
    return latest_per_key(keyed, FLIGHT_KEY, DELIVERY_ORDER)


def aircraft_turnarounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each flight with the flight before it by the same aircraft: minutes on the ground, and whether a flight is missing.

    A flight is missing if the aircraft departs from another airport than it arrived at. ``ground_min`` is negative
    where two flights overlap.
    """
    return turnarounds(current_flights(ingested_flights(spark, data_dir)))


def turnarounds(flights: DataFrame) -> DataFrame:
    """Pair each flight with the one before (see ``aircraft_turnarounds``); ``flights`` has one row per flight.

    Neighbours are found within an aircraft's months, and the first flight of a month follows the last one of the
    month before it with flights. So no task needs all flights of an aircraft.
    """
    ended, month = F.struct("lastSeen", "estArrivalAirport"), F.date_format(first_seen_time(), "yyyy-MM").alias("_month")
    flights = flights.select("*", month)
    lasts = flights.groupBy("icao24", "_month").agg(F.max(F.struct("firstSeen", ended.alias("ended"))).alias("_last"))
    lasts = lasts.select("icao24", "_month", F.lag("_last.ended").over(Window.partitionBy("icao24").orderBy("_month")).alias("_earlier"))
    within = F.lag(ended).over(Window.partitionBy("icao24", "_month").orderBy("firstSeen"))
    paired = flights.withColumn("_within", within).join(lasts, ["icao24", "_month"])
    before = F.coalesce("_within", "_earlier").alias("before")
    return paired.select("icao24", "firstSeen", PARTITION_COLUMN, before).filter(F.col("before").isNotNull()).select(
        "icao24", "firstSeen", F.col("before.lastSeen").alias("previous_lastSeen"),
        ((F.col("firstSeen").cast("long") - F.col("before.lastSeen")) / 60).alias("ground_min"),
        F.col("before.estArrivalAirport").alias("arrived_at"), F.col(PARTITION_COLUMN).alias("departed_from"),
        (F.col("before.estArrivalAirport") != F.col(PARTITION_COLUMN)).alias("flight_missing"))


def first_seen_time(col: str = "firstSeen") -> Column:
    return F.timestamp_seconds(F.col(col).cast("bigint"))


def flight_departures_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights, distinct aircraft and mean duration per departure airport and UTC hour."""
    flights = current_flights(ingested_flights(spark, data_dir))
    return (flights.groupBy(PARTITION_COLUMN, F.date_trunc("hour", first_seen_time()).alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("flights"), F.countDistinct("icao24").alias("aircraft"),
                 F.avg("durationOfFlightInMinutes").alias("avg_duration_min")))


def flight_routes_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights and durations per UTC day and (departure, arrival) airport pair."""
    flights = current_flights(ingested_flights(spark, data_dir))
    return (flights.groupBy(F.to_date(first_seen_time()).alias("day"), PARTITION_COLUMN, "estArrivalAirport")
            .agg(F.count(F.lit(1)).alias("flights"), F.avg("durationOfFlightInMinutes").alias("avg_duration_min"),
                 F.max("durationOfFlightInMinutes").alias("max_duration_min")))


def busiest_aircraft_monthly(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` aircraft with most flights per month (ties by icao24)."""
    flights = current_flights(ingested_flights(spark, data_dir))
    per = (flights.groupBy(F.date_format(first_seen_time(), "yyyy-MM").alias("month"), "icao24")
           .agg(F.count(F.lit(1)).alias("flights")))
    w = Window.partitionBy("month").orderBy(F.desc("flights"), F.asc("icao24"))
    return (per.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("month", F.col("rank").cast("int"), "icao24", "flights"))


def approx_distinct_aircraft_daily(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Exact flights and a HyperLogLog estimate of distinct aircraft per UTC day."""
    flights = current_flights(ingested_flights(spark, data_dir))
    return (flights.groupBy(F.to_date(first_seen_time()).alias("day"))
            .agg(F.count(F.lit(1)).alias("flights"),
                 F.approx_count_distinct("icao24", rsd).cast("double").alias("aircraft")))


def frequent_departure_airports(spark: SparkSession, data_dir: str, share: float = 0.02) -> DataFrame:
    """Departure airports holding at least ``share`` of the flights, with their counts.

    Counts are combined map-side per airport; the total is a scalar subquery
    over those counts (Spark reuses their shuffle), so no row is gathered in
    one place.
    """
    flights = current_flights(ingested_flights(spark, data_dir)).filter(F.col(PARTITION_COLUMN).isNotNull())
    counts = flights.groupBy(PARTITION_COLUMN).agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n")).scalar()
    return (counts.filter(F.col("n") >= F.lit(share) * total)
            .select(PARTITION_COLUMN, F.col("n").cast("double").alias("flights")))


def flight_delivery_lag_daily(spark: SparkSession, data_dir: str, late_after_s: int = 3600) -> DataFrame:
    """Per UTC enqueue day: messages, late messages, and the max and mean delivery lag."""
    table = ingested_flights(spark, data_dir)
    unique = first_per_key(table, ["partition_id", "sequence_number"], ["enqueued_time"])
    lag = (F.unix_seconds(F.col("enqueued_time")) - F.col("lastSeen").cast("bigint"))
    rows = unique.filter(F.col("lastSeen").isNotNull()).select(F.to_date("enqueued_time").alias("day"),
                                                               lag.alias("lag_s"))
    return rows.groupBy("day").agg(F.count(F.lit(1)).alias("messages"),
                                   F.count(F.when(F.col("lag_s") > late_after_s, 1)).alias("late_messages"),
                                   F.max("lag_s").alias("max_lag_s"), F.avg("lag_s").alias("avg_lag_s"))


def flight_record_upsert(spark: SparkSession, data_dir: str, split: dt.datetime = SPLIT_TIME,
                         table: str | None = None) -> DataFrame:
    """Keep a flight table keyed by (icao24, firstSeen) current across two loads.

    Each load keeps the latest delivery per key; the first creates the table
    and the second upserts into it (matched keys take the new row, new keys are
    inserted, nothing is deleted). A load whose keys still repeat is rejected.
    """
    prepare(spark)
    decoded = decode_flights(read_table(spark, data_dir, "flight_messages"))
    cols = FLIGHT_COLUMNS + ["enqueued_time"]
    first = current_flights(decoded.filter(F.col("enqueued_time") < ts_lit(split))).select(*cols)
    second = current_flights(decoded.filter(F.col("enqueued_time") >= ts_lit(split))).select(*cols)
    name = table or f"flights_current_{uuid.uuid4().hex[:10]}"
    root = run_folder(spark, name)
    create_if_absent(spark, first, name, f"{root}/v1")
    return merge_upsert(spark, name, second, FLIGHT_KEY, f"{root}/v2")


def prepare_flight_events(spark: SparkSession, data_dir: str, tz: str = "+05:30",
                          as_of: dt.datetime = dt.datetime(2025, 1, 1)) -> DataFrame:
    """Turn raw flight records into outgoing JSON messages.

    Epochs become wall-clock text in ``tz``, the duration is minutes between
    them, ``current_time`` is ``as_of`` in ``tz``, and ``body`` holds the 16
    message fields in order with NULLs written out.
    """
    prepare(spark)
    decoded = decode_flights(read_table(spark, data_dir, "flight_messages"))
    raw = (decoded.filter(F.col("firstSeen").isNotNull() & F.col("lastSeen").isNotNull())
           .withColumn("firstSeen", F.col("firstSeen").cast("bigint"))
           .withColumn("lastSeen", F.col("lastSeen").cast("bigint")))
    events = with_epoch_time(raw, {"firstSeen": "firstSeen_time", "lastSeen": "lastseen_time"}, tz=tz)
    events = with_duration_minutes(events, "firstSeen", "lastSeen", "durationOfFlightInMinutes")
    events = with_ingest_time(events, "_sent", as_of)
    events = events.withColumn("current_time", F.date_format(F.from_utc_timestamp(F.col("_sent"), tz), WALL_CLOCK))
    events = encode_json(events, MESSAGE_FIELDS, "body")
    return events.select("icao24", "firstSeen", "firstSeen_time", "lastSeen", "lastseen_time",
                         "durationOfFlightInMinutes", "current_time", "body")


def airport_route_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airports grouped into connected networks of flown routes, labelled by the smallest code."""
    flights = current_flights(ingested_flights(spark, data_dir))
    edges = (flights.filter(F.col(PARTITION_COLUMN).isNotNull() & F.col("estArrivalAirport").isNotNull())
             .select(F.col(PARTITION_COLUMN).alias("src"), F.col("estArrivalAirport").alias("dst")).distinct())
    return connected_components(edges).select(F.col("vertex").alias("airport"), F.col("component"))
