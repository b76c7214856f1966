"""Edge cases of the building blocks, on small made-up inputs."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from strata.operators.conform import conform_schema
from strata.operators.joins import join_calendar, label_match
from strata.operators.quality import filter_calendar, first_failed_rule, valid_trips
from strata.operators.sinks import append_table, create_if_absent, merge_upsert, read_partitioned, write_per_source
from strata.plans import gold
from strata.schemas import TRIP_SCHEMA
from strata.sources.files import scan_by_keyword, select_files
from strata.streaming.sinks import BatchWriter, read_batches

AS_OF = dt.datetime(2025, 1, 1)


def test_keyword_selection_reads_each_file_once(spark):
    df = spark.createDataFrame([("t_2022-01.parquet",), ("t_2016-05.parquet",), ("t_2019-01.parquet",)],
                               "file_name string")
    got = sorted(r.file_name for r in select_files(df, ["2022", "2022-0", "2016"]).collect())
    assert got == ["t_2016-05.parquet", "t_2022-01.parquet"]


def test_scan_by_keyword_matches_child_names_only(spark, tmp_path):
    root = tmp_path / "2022_folder"
    spark.createDataFrame([(1,)], "v int").write.parquet(str(root / "trips_2021-01.parquet"))
    spark.createDataFrame([(2,)], "v int").write.parquet(str(root / "trips_2022-02.parquet"))
    got = scan_by_keyword(spark, str(root), ["2022", "2022-0"]).collect()
    assert [r.v for r in got] == [2]


def test_conform_truncates_and_nulls_bad_values(spark):
    df = spark.createDataFrame([(1.9, "x", float("nan"))], "a double, b string, c double")
    schema = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.IntegerType()),
                           T.StructField("c", T.IntegerType())])
    row = conform_schema(df, schema).first()
    assert (row.a, row.b, row.c) == (1, None, None)
    with pytest.raises(Exception):
        conform_schema(df, schema, strict=True).collect()
    with pytest.raises(ValueError):
        conform_schema(df.drop("c"), schema)


def _trip(**kw):
    """A made-up trip row; keyword arguments override single values."""
    base = dict(VendorID=1, tpep_pickup_datetime=dt.datetime(2020, 1, 1, 10), tpep_dropoff_datetime=dt.datetime(2020, 1, 1, 11),
                passenger_count=1, trip_distance=1.0, RatecodeID=1, store_and_fwd_flag="N", PULocationID=1,
                DOLocationID=2, payment_type=1, fare_amount=10.0, extra=0.0, mta_tax=0.5, tip_amount=1.0,
                tolls_amount=0.0, improvement_surcharge=0.3, total_amount=12.0, congestion_surcharge=0.0,
                airport_fee=0.0)
    base.update(kw)
    return tuple(base[f.name] for f in TRIP_SCHEMA.fields)


def test_quality_rules_at_their_edges(spark):
    rows = [
        _trip(passenger_count=8, trip_distance=125.0, fare_amount=500.0),          # caps: kept
        _trip(passenger_count=9),                                                  # above cap
        _trip(passenger_count=None),                                               # NULL fails
        _trip(fare_amount=-5.0, total_amount=-5.0),                                # refunds pass
        _trip(tpep_pickup_datetime=dt.datetime(2011, 1, 1)),                       # at the floor: kept
        _trip(tpep_pickup_datetime=AS_OF, tpep_dropoff_datetime=dt.datetime(2025, 1, 2)),  # at as_of: dropped
        _trip(tpep_dropoff_datetime=dt.datetime(2020, 1, 1, 10)),                  # zero length: dropped
    ]
    df = spark.createDataFrame(rows, TRIP_SCHEMA)
    kept = valid_trips(df, AS_OF).count()
    assert kept == 3
    reasons = [r.reason for r in df.select(first_failed_rule(AS_OF).alias("reason")).collect()]
    assert reasons == [None, "passengers", "passengers", None, None, "pickup_window", "pickup_order"]


def test_calendar_join_doubles_days_with_two_holidays(spark):
    trips = spark.createDataFrame([(dt.datetime(2020, 7, 4, 9),), (dt.datetime(2020, 7, 5, 9),)], "p timestamp")
    cal = spark.createDataFrame([("United States", dt.datetime(2020, 7, 4)), ("United States", dt.datetime(2020, 7, 4)),
                                 ("Canada", dt.datetime(2020, 7, 5))], "countryOrRegion string, date timestamp")
    joined = join_calendar(trips, cal, "p", "United States").select(label_match("_calendar_day", "Holiday", "WorkingDay").alias("k"))
    assert sorted(r.k for r in joined.collect()) == ["Holiday", "Holiday", "WorkingDay"]
    unique = join_calendar(trips, cal, "p", "United States", unique_days=True)
    assert unique.count() == 2


def test_calendar_filter_is_inclusive_and_case_sensitive(spark):
    cal = spark.createDataFrame([("United States", dt.datetime(2011, 1, 1)), ("united states", dt.datetime(2012, 1, 1)),
                                 ("United States", AS_OF), ("United States", dt.datetime(2025, 1, 2))],
                                "countryOrRegion string, date timestamp")
    assert filter_calendar(cal, "United States", dt.datetime(2011, 1, 1), AS_OF).count() == 2


def test_create_if_absent_never_overwrites(spark, tmp_path):
    first = spark.createDataFrame([(1,)], "v int")
    assert create_if_absent(spark, first, "t_create_once", str(tmp_path / "v1")) is False
    assert create_if_absent(spark, spark.createDataFrame([(2,)], "v int"), "t_create_once", str(tmp_path / "v2")) is True
    assert [r.v for r in spark.table("t_create_once").collect()] == [1]


def test_merge_updates_inserts_and_keeps(spark, tmp_path):
    create_if_absent(spark, spark.createDataFrame([("k1", 1), ("k2", 2), (None, 9)], "k string, v int"),
                     "t_merge", str(tmp_path / "v1"))
    updates = spark.createDataFrame([("k1", 10), ("k3", 3), (None, 8)], "k string, v int")
    out = merge_upsert(spark, "t_merge", updates, ["k"], str(tmp_path / "v2"))
    got = sorted((r.k or "", r.v) for r in out.collect())
    assert got == [("", 8), ("", 9), ("k1", 10), ("k2", 2), ("k3", 3)]
    with pytest.raises(ValueError):
        merge_upsert(spark, "t_merge", spark.createDataFrame([("k1", 1), ("k1", 2)], "k string, v int"), ["k"],
                     str(tmp_path / "v3"))


def test_append_twice_doubles(spark, tmp_path):
    df = spark.createDataFrame([(1,), (2,)], "v int")
    append_table(df, str(tmp_path / "silver"))
    append_table(df, str(tmp_path / "silver"))
    assert spark.read.parquet(str(tmp_path / "silver")).count() == 4


def test_per_source_folders_replace_only_written_sources(spark, tmp_path):
    root = str(tmp_path / "bronze")
    schema = T.StructType([T.StructField("v", T.IntegerType()), T.StructField("file_name", T.StringType())])
    write_per_source(spark.createDataFrame([(1, "a.parquet"), (2, "b 007.parquet")], schema), root)
    write_per_source(spark.createDataFrame([(3, "a.parquet")], schema), root)
    got = sorted(tuple(r) for r in read_partitioned(spark, root, schema).collect())
    assert got == [(2, "b 007.parquet"), (3, "a.parquet")]


def test_failed_gold_refresh_keeps_previous_tables(spark, tmp_path):
    root = str(tmp_path / "gold")
    ok = {"a": lambda: spark.createDataFrame([(1,)], "v int"), "b": lambda: spark.createDataFrame([(2,)], "v int")}
    first = gold.publish_gold(spark, root, ok)
    broken = {"a": lambda: spark.createDataFrame([(5,)], "v int"),
              "b": lambda: spark.range(1).select(F.raise_error(F.lit("boom")).alias("v"))}
    with pytest.raises(Exception):
        gold.publish_gold(spark, root, broken)
    assert gold.current_gold_run(spark, root) == first
    assert [r.v for r in gold.read_gold(spark, root, "a").collect()] == [1]


def test_batch_writer_is_idempotent_and_keeps_null_partitions(spark, tmp_path):
    target = str(tmp_path / "t")
    writer = BatchWriter(target, partition_by=["k"])
    batch = spark.createDataFrame([("x", 1), (None, 2), ("007", 3), ("", 5)], "k string, v int")
    writer(batch, 0)
    writer(batch, 0)
    writer(spark.createDataFrame([("x", 4)], "k string, v int"), 1)
    back = read_batches(spark, target, batch.schema)
    assert sorted(map(tuple, back.collect()), key=str) == [("", 5), ("007", 3), ("x", 1), ("x", 4), (None, 2)]


def test_epoch_in_utc(spark):
    row = spark.createDataFrame([(1689789634,)], "e long").select(
        F.date_format(F.timestamp_seconds("e"), "yyyy-MM-dd HH:mm:ss").alias("t")).first()
    assert row.t == "2023-07-19 18:00:34"


def test_typed_insert_casts_text_dates(spark, tmp_path):
    from strata.plans.security import insert_typed
    df = spark.createDataFrame([("US", "2024-02-27", 101, 50, "2500.00")],
                               "CountryCode string, SalesDate string, ProductID int, QuantitySold int, Revenue string")
    insert_typed(spark, df.select("CountryCode", "SalesDate", "ProductID",
                                  "QuantitySold", F.col("Revenue").cast("decimal(10,2)").alias("Revenue")),
                 "sales_typed_test", "CountryCode CHAR(2), SalesDate DATE, ProductID INT, QuantitySold INT, "
                 "Revenue DECIMAL(10,2)", str(tmp_path / "s"))
    row = spark.table("sales_typed_test").first()
    assert row.SalesDate == dt.date(2024, 2, 27)


def test_stream_append_resume_and_replay(spark, tmp_path):
    from strata.sources.messages import stream_parquet
    from strata.streaming.ingest import stream_append, stream_replay, stream_resume

    src = str(tmp_path / "src")
    schema = T.StructType([T.StructField("v", T.IntegerType())])
    spark.createDataFrame([(1,), (2,)], schema).write.parquet(src + "/a")
    target, ckpt = str(tmp_path / "t"), str(tmp_path / "c")

    def start(target_path, checkpoint):
        return stream_append(stream_parquet(spark, src + "/*", schema), target_path, checkpoint)

    stream_resume(start, target, ckpt)
    spark.createDataFrame([(3,)], schema).write.parquet(src + "/b")
    stream_resume(start, target, ckpt)
    assert sorted(r.v for r in read_batches(spark, target, schema).collect()) == [1, 2, 3]
    again = stream_replay(spark, start, (), str(tmp_path / "t2"), str(tmp_path / "c2"), schema)
    assert sorted(r.v for r in again.collect()) == [1, 2, 3]


def test_bucketed_target_is_not_shuffled_by_upserts(spark, tmp_path, capsys):
    from strata.operators.sinks import _bucketing
    first = spark.createDataFrame([(f"k{i}", i) for i in range(20)], "k string, v int")
    create_if_absent(spark, first, "t_bucketed", str(tmp_path / "v1"), bucket_by="k", buckets=4)
    updates = spark.createDataFrame([("k1", 100), ("new", 7)], "k string, v int")
    merged = merge_upsert(spark, "t_bucketed", updates, ["k"], str(tmp_path / "v2"))
    assert _bucketing(spark, "t_bucketed") == ("k", 4)
    got = {r.k: r.v for r in merged.collect()}
    assert got["k1"] == 100 and got["new"] == 7 and got["k2"] == 2 and len(got) == 21
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        cur = spark.table("t_bucketed")
        cur.join(updates, cur["k"] == updates["k"], "left_anti").explain()
        plan = capsys.readouterr().out
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    scan_side = plan.split("FileScan parquet spark_catalog.default.t_bucketed")[0].splitlines()[-1]
    assert "Exchange" not in scan_side
