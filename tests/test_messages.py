"""Message decoding and telemetry flattening on made-up messages."""

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from strata.functions.json import decode_json, encode_json, is_valid_json
from strata.schemas import FLIGHT_SCHEMA


def _bodies(spark, texts):
    return spark.createDataFrame([(t.encode("utf-8"),) for t in texts], "body binary")


def test_permissive_flight_decoding(spark):
    # Made-up flight messages, including a truncated body and a wrongly cased key.
    texts = [
        '{"icao24": "abc123", "firstSeen": 1735700645, "firstSeen_time": "2025-01-01 08:34:05", "extra": 1, '
        '"estArrivalAirportHorizDistance": 3000000000, "callsign": "ZZQ77   "}',
        '{"icao24": "abc123", "firstSeen": 17357',
        '{"icao24": "def456", "lastSeen_Time": "2023-11-14 22:13:20", "lastSeen": 1700000000}',
    ]
    rows = decode_json(_bodies(spark, texts), "body", FLIGHT_SCHEMA).collect()
    assert rows[0].icao24 == "abc123" and rows[0].firstSeen == 1735700645
    assert rows[0].firstSeen_time == dt.datetime(2025, 1, 1, 8, 34, 5)
    assert rows[0].estArrivalAirportHorizDistance is None and rows[0].callsign == "ZZQ77   "
    assert all(v is None for v in rows[1])
    assert rows[2].lastseen_time is None and rows[2].lastSeen == 1700000000
    valid = [r.v for r in _bodies(spark, texts).select(is_valid_json(F.col("body").cast("string")).alias("v")).collect()]
    assert valid == [True, False, True]


def test_encoding_writes_nulls_and_round_trips(spark):
    df = spark.createDataFrame([("a", None, 1.5)], "x string, y string, z double")
    body = encode_json(df, ["x", "y", "z"]).first().body
    assert json.loads(body) == {"x": "a", "y": None, "z": 1.5}


def test_generic_json_stream_ingest(spark, tmp_path):
    from pyspark.sql import types as T

    from strata.schemas import SENSOR_SCHEMA
    from strata.sources.messages import stream_parquet
    from strata.streaming.ingest import ingest_json_stream
    from strata.streaming.sinks import drain, read_batches

    # Made-up sensor messages in a file-backed message log.
    log = str(tmp_path / "log")
    bodies = ['{"id": "d1", "timestamp": "2024-03-01 00:46:25.305681", "uv": 0.5, "temperature": 85, "humidity": 87}',
              '{"id": "d2", "timestamp": "2024-03-01 01:00:00", "uv": 0.1, "temperature": null, "humidity": 70}',
              'not json']
    env = spark.createDataFrame([(str(i), b.encode()) for i, b in enumerate(bodies)], "partition_id string, body binary")
    env.write.parquet(log)
    schema = T.StructType([T.StructField("partition_id", T.StringType()), T.StructField("body", T.BinaryType())])
    target = str(tmp_path / "sensors")
    drain(ingest_json_stream(stream_parquet(spark, log, schema), SENSOR_SCHEMA, target, str(tmp_path / "ckpt"),
                             keep=("partition_id",)))
    out_schema = T.StructType([T.StructField("partition_id", T.StringType())] + list(SENSOR_SCHEMA.fields))
    rows = {r.partition_id: r for r in read_batches(spark, target, out_schema).collect()}
    assert rows["0"].temperature == 85 and rows["1"].temperature is None and rows["2"].id is None


def test_stream_table_reads_folder_and_single_file_tables(spark, tmp_path):
    from pyspark.sql import types as T

    from strata.sources.messages import stream_table
    from strata.streaming.sinks import BatchWriter, drain, read_batches, start_append

    schema = T.StructType([T.StructField("v", T.IntegerType())])
    folder = tmp_path / "folder_tables"
    spark.createDataFrame([(1,), (2,), (3,)], schema).repartition(3).write.parquet(str(folder / "msgs.parquet"))
    single = tmp_path / "file_tables"
    single.mkdir()
    import pyarrow as pa
    import pyarrow.parquet as pq
    pq.write_table(pa.table({"v": pa.array([7, 8], pa.int32())}), str(single / "msgs.parquet"))
    for root, want in ((folder, [1, 2, 3]), (single, [7, 8])):
        target = str(tmp_path / f"out_{root.name}")
        drain(start_append(stream_table(spark, str(root), "msgs", schema, max_files_per_trigger=1),
                           BatchWriter(target), str(tmp_path / f"ckpt_{root.name}")))
        assert sorted(r.v for r in read_batches(spark, target, schema).collect()) == want
