"""Tables that change in parts: months of the trip fact, loaded files, flight versions, archives and compacted streams."""

import datetime as dt
import json

import pytest

from strata.functions.json import is_valid_json
from strata.operators.publish import publish_tables, read_published, run_history
from strata.operators.slices import read_version
from strata.plans import flight_history, flights, loaded_trips
from strata.plans import trips
from strata.schemas import BRONZE_SCHEMA, HASHED_SCHEMA, MESSAGE_ENVELOPE, TRIP_SCHEMA
from strata.sources.files import read_table
from strata.sources.messages import stream_parquet
from strata.streaming.sinks import drain


def _same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def _trips(spark, rows):
    """Made-up trips, each from its pickup time, distance and file."""
    blank = {f.name: None for f in TRIP_SCHEMA.fields}
    full = [tuple({**blank, "VendorID": 1, "passenger_count": 1, "trip_distance": miles, "fare_amount": 5.0, "extra": 0.0, "mta_tax": 0.0,
                   "tip_amount": 0.0, "tolls_amount": 0.0, "improvement_surcharge": 0.0, "total_amount": 5.0, "congestion_surcharge": 0.0,
                   "airport_fee": 0.0, "tpep_pickup_datetime": at, "tpep_dropoff_datetime": at + dt.timedelta(minutes=9)}.values()) + (file,)
            for at, miles, file in rows]
    return spark.createDataFrame(full, BRONZE_SCHEMA)


def test_folder_loads_take_each_file_once(spark, tmp_path):
    raw, target = f"{tmp_path}/raw files", f"{tmp_path}/trips"
    land = lambda name, *miles: _trips(spark, [(dt.datetime(2022, 7, 1), m, "x") for m in miles]).drop("file_name").write.parquet(f"{raw}/{name}")
    land("trips_2022-08+1.parquet", 1.0, 1.0, 2.0)
    assert loaded_trips.load_folder(spark, raw, target).count() == 2
    land("trips_2022-07.parquet", 1.0, 3.0)
    land("notes.parquet", 9.0)
    got = loaded_trips.load_folder(spark, raw, target)
    assert got.columns == HASHED_SCHEMA.fieldNames()
    assert sorted((r.trip_distance, r.file_name) for r in got.collect()) == [
        (1.0, f"{raw}/trips_2022-07.parquet"), (2.0, f"{raw}/trips_2022-08+1.parquet"), (3.0, f"{raw}/trips_2022-07.parquet")]
    run = read_version(spark, target).run_id
    assert _same(loaded_trips.load_folder(spark, raw, target), got) and read_version(spark, target).run_id == run


def _messages(spark, rows):
    """Made-up flight messages: hour of delivery, sequence number, arrival airport and departure airport."""
    body = lambda to, start: json.dumps({"icao24": "abc123", "firstSeen": 1700000000, "estArrivalAirport": to, "estDepartureAirport": start})
    return spark.createDataFrame([("0", nth, dt.datetime(2024, 1, 1, hour), body(to, start).encode()) for hour, nth, to, start in rows],
                                 MESSAGE_ENVELOPE)


def test_history_does_not_depend_on_the_order_of_arrival(spark, tmp_path):
    rows = [(1, 1, "A", None), (3, 3, "A", None), (2, 2, "B", None), (5, 5, "B", None), (5, 6, "A", None), (1, 1, "A", None)]
    want = [("A", 1, 2), ("B", 2, 3), ("A", 3, None)]
    for name, loads in {"once": [rows], "one by one": [[r] for r in rows], "backwards": [rows[3:], rows[:3], rows[3:]]}.items():
        for load in loads:
            flight_history.add_to_history(_messages(spark, load), f"{tmp_path}/{name}")
        got = flight_history.read_history(spark, f"{tmp_path}/{name}").orderBy("valid_from").collect()
        assert [(r.estArrivalAirport, r.valid_from.hour, r.valid_to and r.valid_to.hour) for r in got] == want
    at = flight_history.read_history(spark, f"{tmp_path}/once", dt.datetime(2024, 1, 1, 2))
    assert [r.estArrivalAirport for r in at.collect()] == ["B"]


def test_compaction_keeps_rows_and_lets_the_stream_go_on(spark, tmp_path):
    landed, target, checkpoint = (f"{tmp_path}/{name}" for name in ("landed", "flights", "checkpoint"))

    def ingest(*rows):
        _messages(spark, rows).coalesce(1).write.mode("append").parquet(landed)
        drain(flights.append_flights(stream_parquet(spark, landed, MESSAGE_ENVELOPE), target, checkpoint))

    for hour in range(3):
        ingest((hour, 1, "A", "X"), (hour, 1, "A", "X"), (hour, 2, "B", ""), (hour, 3, "C", None))
    table = flights.read_flight_table(spark, target)
    before = table.collect()
    report = flights.compact_flights(spark, target)
    assert sorted(map(tuple, report.collect()), key=str) == [("", 3, 3, 1), ("X", 6, 3, 1), (None, 3, 3, 1)]
    assert sorted(map(str, flights.read_flight_table(spark, target).collect())) == sorted(map(str, before)) == sorted(map(str, table.collect()))
    ingest((9, 9, "D", "X"))
    assert flights.read_flight_table(spark, target).count() == len(before) + 1
    assert {r.files_after for r in flights.compact_flights(spark, target).collect()} == {1}
    assert flights.read_flight_table(spark, target).count() == len(before) + 1


def test_readers_can_pin_a_run(spark, tmp_path):
    root = str(tmp_path)
    table = lambda n: {"t": lambda: spark.range(n)}
    first = publish_tables(spark, root, table(3))
    with pytest.raises(Exception):
        publish_tables(spark, root, {**table(9), "bad": lambda: spark.sql("SELECT raise_error('no') AS x")})
    publish_tables(spark, root, table(5))
    assert read_published(spark, root, "t", first).count() == 3 and read_published(spark, root, "t").count() == 5
    assert [tuple(r)[0::2] for r in run_history(spark, root).drop("run_id").orderBy("run").collect()] == [(1, "t", False), (2, "t", True)]
    with pytest.raises(ValueError):
        read_published(spark, root, "t", "no such run")


def test_json_is_one_whole_value(spark):
    valid = ['{"a":1}', '{"a":1,"a":2}', ' {"a":[1,{}]} ', "1", "null"]
    wrong = ['{"a":1} x', '{"a":1}{}', '{"a":1', "1,2", "1],[2", '1},{"value":2', '1, "w": 2', "", " ", None, "{'a':1}", '{"a":NaN}']
    rows = spark.createDataFrame([(t,) for t in valid + wrong], "t string").select(is_valid_json("t")).collect()
    assert [bool(r[0]) for r in rows] == [True] * len(valid) + [False] * len(wrong)
