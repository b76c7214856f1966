"""Raw files of differing layouts conformed to one contract."""

from pyspark.sql import functions as F
from pyspark.sql import types as T

CONTRACT = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.DoubleType()),
                         T.StructField("c", T.StringType())])


def test_raw_folder_to_bronze_selects_and_conforms(spark, tmp_path):
    import datetime as dt

    from strata.plans.trips import raw_files_to_bronze
    from strata.schemas import TRIP_SCHEMA

    raw = tmp_path / "raw_2022"
    # Made-up trip rows in two layouts: current types, and a legacy file with doubles and another column order.
    row = {f.name: None for f in TRIP_SCHEMA.fields}
    row.update(VendorID=1, tpep_pickup_datetime=dt.datetime(2022, 1, 3, 8), tpep_dropoff_datetime=dt.datetime(2022, 1, 3, 9),
               passenger_count=2, trip_distance=1.5, fare_amount=9.5, PULocationID=7)
    current = spark.createDataFrame([tuple(row[f.name] for f in TRIP_SCHEMA.fields)], TRIP_SCHEMA)
    current.coalesce(1).write.parquet(str(raw / "taxi_trips_2022-01.parquet"))
    legacy = current.select(*[F.col(c) for c in reversed(current.columns)]).withColumn(
        "passenger_count", F.lit(2.9)).withColumn("PULocationID", F.lit(7.0)).withColumn("ehail_fee", F.lit(None).cast("double"))
    legacy.coalesce(1).write.parquet(str(raw / "taxi_trips_2016-05.parquet"))
    current.coalesce(1).write.parquet(str(raw / "taxi_trips_2019-02.parquet"))
    bronze = raw_files_to_bronze(spark, str(raw), str(tmp_path / "bronze"), keywords=("2022", "2016", "2022-0"))
    got = sorted((r.file_name, r.passenger_count, r.PULocationID) for r in bronze.collect())
    assert got == [("taxi_trips_2016-05.parquet", 2, 7), ("taxi_trips_2022-01.parquet", 2, 7)]
    assert bronze.columns[-1] == "file_name" and len(bronze.columns) == 20
