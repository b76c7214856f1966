"""Flight jobs compared with independent SQL, and the outgoing-message round trip."""


import pytest
from pyspark.sql import functions as F

from strata.functions.json import decode_json
from strata.plans import flights
from strata.plans import flight_sql as sql
from strata.schemas import FLIGHT_SCHEMA
from tests.conftest import assert_same_rows

CASES = [
    (flights.ingest_flight_stream, sql.INGESTED_FLIGHTS_SQL),
    (flights.flight_stream_from_time, sql.FLIGHTS_FROM_TIME_SQL),
    (flights.flight_partition_inventory, sql.PARTITION_INVENTORY_SQL),
    (flights.flight_departures_hourly, sql.DEPARTURES_HOURLY_SQL),
    (flights.flight_routes_daily, sql.ROUTES_DAILY_SQL),
    (flights.busiest_aircraft_monthly, sql.BUSIEST_AIRCRAFT_SQL),
    (flights.flight_delivery_lag_daily, sql.DELIVERY_LAG_SQL),
    (flights.flight_message_dedup, sql.MESSAGE_DEDUP_SQL),
]


@pytest.mark.parametrize("job,expected_sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_independent_sql(spark, duck, sf001, job, expected_sql):
    assert_same_rows(job(spark, sf001), duck, expected_sql)


def test_invalid_messages_match_independent_sql(spark, duck, sf001):
    got = flights.flight_invalid_messages(spark, sf001)
    assert_same_rows(got.distinct(), duck, sql.INVALID_MESSAGES_SQL)


def test_approximate_aircraft_within_five_percent(spark, duck, sf001):
    got = {r.day: r for r in flights.approx_distinct_aircraft_daily(spark, sf001).collect()}
    want = duck.execute(sql.APPROX_AIRCRAFT_EXACT_SQL).fetchall()
    assert len(got) == len(want)
    for day, n, exact in want:
        assert got[day].flights == n
        assert abs(got[day].aircraft - exact) <= 0.05 * exact


def test_sample_message_times_in_offset_zone(spark):
    # Epochs of a documented sample flight; the expected wall-clock texts are for UTC+05:30.
    df = spark.createDataFrame([(1689789634, 1689790990)], "firstSeen long, lastSeen long")
    row = df.select(
        F.date_format(F.from_utc_timestamp(F.timestamp_seconds("firstSeen"), "+05:30"), "yyyy-MM-dd HH:mm:ss").alias("a"),
        F.date_format(F.from_utc_timestamp(F.timestamp_seconds("lastSeen"), "+05:30"), "yyyy-MM-dd HH:mm:ss").alias("b"),
        ((F.col("lastSeen") - F.col("firstSeen")) / 60.0).alias("m")).first()
    assert (row.a, row.b) == ("2023-07-19 23:30:34", "2023-07-19 23:53:10")
    assert abs(row.m - 22.6) < 1e-9


def test_prepared_messages_decode_back_to_raw_values(spark, sf001):
    events = flights.prepare_flight_events(spark, sf001).select(
        F.col("icao24").alias("raw_icao24"), F.col("firstSeen").alias("raw_first"),
        F.col("lastSeen").alias("raw_last"), F.col("firstSeen_time").alias("raw_first_time"),
        F.col("durationOfFlightInMinutes").alias("raw_minutes"), F.col("body").cast("binary").alias("b"))
    back = decode_json(events, "b", FLIGHT_SCHEMA, keep=("raw_icao24", "raw_first", "raw_last", "raw_first_time",
                                                        "raw_minutes"))
    mismatched = back.filter(
        ~F.col("icao24").eqNullSafe(F.col("raw_icao24"))
        | (F.col("firstSeen").cast("long") != F.col("raw_first"))
        | (F.col("lastSeen").cast("long") != F.col("raw_last"))
        | (F.date_format("firstSeen_time", "yyyy-MM-dd HH:mm:ss") != F.col("raw_first_time"))
        | (F.col("durationOfFlightInMinutes") != F.col("raw_minutes")))
    assert back.count() > 0
    assert mismatched.count() == 0
    body = flights.prepare_flight_events(spark, sf001).first().body
    assert body.startswith('{"current_time":"2025-01-01 05:30:00","icao24":')


def test_upsert_keeps_one_row_per_key(spark, sf001):
    table = flights.flight_record_upsert(spark, sf001)
    assert table.count() == table.select("icao24", "firstSeen").distinct().count()


def test_drained_stream_equals_batch_decode(spark, sf001):
    from strata.sources.files import read_table
    streamed = flights.ingest_flight_stream(spark, sf001)
    batch = flights.decode_flights(read_table(spark, sf001, "flight_messages")).select(*streamed.columns)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_bounded_dedup_keeps_one_copy(spark, sf001):
    bounded = flights.flight_message_dedup(spark, sf001, redelivery_within="3650 days")
    assert bounded.count() == bounded.select("partition_id", "sequence_number").distinct().count()


def test_record_upsert_matches_independent_sql(spark, duck, sf001):
    assert_same_rows(flights.flight_record_upsert(spark, sf001), duck, sql.FLIGHT_RECORD_UPSERT_SQL)


def test_frequent_airports_follow_the_share_rules(spark, duck, sf001):
    exact = dict(duck.execute(sql.DEPARTURE_COUNTS_SQL).fetchall())
    n = sum(exact.values())
    got = {r.estDepartureAirport: r.flights for r in flights.frequent_departure_airports(spark, sf001).collect()}
    for airport, count in exact.items():
        if count >= 0.025 * n:
            assert airport in got
        if count < 0.015 * n:
            assert airport not in got
    for airport, estimate in got.items():
        assert abs(estimate - exact[airport]) <= 0.05 * exact[airport]


def test_route_components_match_union_find(spark, duck, sf001):
    edges = duck.execute("WITH " + sql.CURRENT_FLIGHTS + " SELECT estDepartureAirport, estArrivalAirport FROM current "
                         "WHERE estDepartureAirport IS NOT NULL AND estArrivalAirport IS NOT NULL").fetchall()
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for v in list(parent):
        members.setdefault(find(v), []).append(v)
    want = {v: min(group) for group in members.values() for v in group}
    got = {r.airport: r.component for r in flights.airport_route_components(spark, sf001).collect()}
    assert got == want


def test_flight_table_is_partitioned_by_departure_airport_on_disk(spark, sf001):
    from strata.session import run_folder
    from strata.streaming.sinks import drain

    folder = run_folder(spark, "flights_layout")
    target = f"{folder}/flights"
    drain(flights.start_flight_ingest(spark, sf001, target, f"{folder}/_checkpoint", quarantine=False))
    paths = [r.path for r in spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .load(target).select("path").collect()]
    data = [p for p in paths if p.endswith(".parquet")]
    assert data and all("/batch_id=" in p and "/estDepartureAirport_folder=" in p for p in data)
    assert any("estDepartureAirport_folder=none" in p for p in data)
    table = flights.read_flight_table(spark, target)
    assert table.filter(F.col("estDepartureAirport").isNull()).count() > 0
