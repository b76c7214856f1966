"""Schemas of the tables and messages the jobs read and write."""

from __future__ import annotations

from pyspark.sql import types as T

# The 19-column trip contract, in order, with its conformed types.
TRIP_FIELDS = [
    ("VendorID", T.LongType()),
    ("tpep_pickup_datetime", T.TimestampType()),
    ("tpep_dropoff_datetime", T.TimestampType()),
    ("passenger_count", T.LongType()),
    ("trip_distance", T.DoubleType()),
    ("RatecodeID", T.IntegerType()),
    ("store_and_fwd_flag", T.StringType()),
    ("PULocationID", T.IntegerType()),
    ("DOLocationID", T.IntegerType()),
    ("payment_type", T.IntegerType()),
    ("fare_amount", T.DoubleType()),
    ("extra", T.DoubleType()),
    ("mta_tax", T.DoubleType()),
    ("tip_amount", T.DoubleType()),
    ("tolls_amount", T.DoubleType()),
    ("improvement_surcharge", T.DoubleType()),
    ("total_amount", T.DoubleType()),
    ("congestion_surcharge", T.DoubleType()),
    ("airport_fee", T.DoubleType()),
]
TRIP_SCHEMA = T.StructType([T.StructField(n, t) for n, t in TRIP_FIELDS])
TRIP_COLUMNS = [n for n, _ in TRIP_FIELDS]

SOURCE_COLUMN = "file_name"
BRONZE_SCHEMA = T.StructType(TRIP_SCHEMA.fields + [T.StructField(SOURCE_COLUMN, T.StringType())])
BRONZE_COLUMNS = TRIP_COLUMNS + [SOURCE_COLUMN]
HASHED_SCHEMA = T.StructType(BRONZE_SCHEMA.fields + [T.StructField("hash_key", T.StringType())])

# Raw trip tables shipped by the two generations of the monthly files.
TRIP_TABLES = ("taxi_trips", "legacy_trips")

# Code lookups copied into the gold layer.
PAYMENT_SCHEMA = T.StructType([
    T.StructField("Payment_code", T.IntegerType()),
    T.StructField("Payment_type", T.StringType()),
])
RATE_SCHEMA = T.StructType([
    T.StructField("RateCodeID", T.IntegerType()),
    T.StructField("RateCodeDesc", T.StringType()),
])
ZONE_SCHEMA = T.StructType([
    T.StructField("LocationID", T.IntegerType()),
    T.StructField("Borough", T.StringType()),
    T.StructField("Zone", T.StringType()),
    T.StructField("service_zone", T.StringType()),
])

# Broker envelopes: one row per delivered message.
MESSAGE_ENVELOPE = T.StructType([
    T.StructField("partition_id", T.StringType()),
    T.StructField("sequence_number", T.LongType()),
    T.StructField("enqueued_time", T.TimestampType()),
    T.StructField("body", T.BinaryType()),
])
DEVICE_ENVELOPE = T.StructType([
    T.StructField("partition_id", T.StringType()),
    T.StructField("sequence_number", T.LongType()),
    T.StructField("enqueued_time", T.TimestampType()),
    T.StructField("event_hub", T.StringType()),
    T.StructField("body", T.BinaryType()),
])

# Flight summary message body, in message order (keys are case-sensitive).
FLIGHT_SCHEMA = T.StructType([
    T.StructField("icao24", T.StringType()),
    T.StructField("firstSeen", T.IntegerType()),
    T.StructField("firstSeen_time", T.TimestampType()),
    T.StructField("estDepartureAirport", T.StringType()),
    T.StructField("lastSeen", T.IntegerType()),
    T.StructField("lastseen_time", T.TimestampType()),
    T.StructField("estArrivalAirport", T.StringType()),
    T.StructField("durationOfFlightInMinutes", T.DoubleType()),
    T.StructField("callsign", T.StringType()),
    T.StructField("estDepartureAirportHorizDistance", T.IntegerType()),
    T.StructField("estDepartureAirportVertDistance", T.IntegerType()),
    T.StructField("estArrivalAirportHorizDistance", T.IntegerType()),
    T.StructField("estArrivalAirportVertDistance", T.IntegerType()),
    T.StructField("departureAirportCandidatesCount", T.IntegerType()),
    T.StructField("arrivalAirportCandidatesCount", T.IntegerType()),
])
FLIGHT_COLUMNS = [f.name for f in FLIGHT_SCHEMA.fields]
FLIGHT_REQUIRED = ("icao24", "firstSeen", "firstSeen_time", "lastSeen", "lastseen_time")

# Flat sensor reading body.
SENSOR_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("uv", T.DoubleType()),
    T.StructField("temperature", T.IntegerType()),
    T.StructField("humidity", T.IntegerType()),
])

# Nested meter and vehicle telemetry body.
TELEMETRY_SCHEMA = T.StructType([
    T.StructField("EventInstanceId", T.StringType()),
    T.StructField("EventName", T.StringType()),
    T.StructField("EventTime", T.TimestampType()),
    T.StructField("Device", T.StructType([
        T.StructField("Id", T.StringType()),
        T.StructField("Type", T.StringType()),
    ])),
    T.StructField("Characteristics", T.ArrayType(T.StructType([
        T.StructField("Name", T.StringType()),
        T.StructField("Value", T.StringType()),
        T.StructField("ValueType", T.StringType()),
    ]))),
])

# People rows dropped as CSV files.
PEOPLE_SCHEMA = T.StructType([
    T.StructField("Name", T.StringType()),
    T.StructField("Age", T.IntegerType()),
    T.StructField("Country", T.StringType()),
])

# Declared warehouse tables of the sales sample (Spark DDL).
SALES_DDL = ("CountryCode CHAR(2), SalesDate DATE, ProductID INT, QuantitySold INT, "
             "Revenue DECIMAL(10,2)")
TARGETS_DDL = ("CountryCode CHAR(2), SalesDate DATE, ProductID INT, QuantitySold INT, "
               "Revenue DECIMAL(18,2), Target DECIMAL(18,2), Achievement DECIMAL(18,2)")
GRANTS_DDL = "SalesRep VARCHAR(100), SalesEmailId VARCHAR(100), CountryCode CHAR(2)"
# The people schema as DDL, for parsing single lines with the CSV parser.
PEOPLE_DDL = "Name STRING, Age INT, Country STRING"
