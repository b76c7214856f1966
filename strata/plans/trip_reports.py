"""Reports over valid trips (bronze rows passing the gold rules, without the holiday join).

Every report aggregates the trip rows first -- Spark combines map-side, so a
hot pickup zone never lands whole in one task -- and only then joins the
small zone or payment lookups.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.dates import minutes_between, month_key
from strata.operators.quality import DEFAULT_FLOOR, valid_trips
from strata.plans.trips import DEFAULT_AS_OF, DEFAULT_REGION, conformed_trips, holiday_dim
from strata.schemas import BRONZE_COLUMNS
from strata.sources.files import read_table

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
# service_zone value marking airport zones.
AIRPORT_SERVICE_ZONE = "Airports"


def valid_trip_rows(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Bronze rows passing every gold rule; repeated rows stay."""
    return valid_trips(conformed_trips(spark, data_dir), as_of)


def money(col: str) -> Column:
    """A money column summed exactly: each value as ``decimal(18,2)``."""
    return F.col(col).cast("decimal(18,2)")


def zone_attributes(spark: SparkSession, data_dir: str, key: str, columns: dict[str, str]) -> DataFrame:
    """Zone lookup keyed by ``key`` with renamed attribute columns."""
    zones = read_table(spark, data_dir, "taxi_zones")
    picked = zones.select(F.col("LocationID").alias(key), *[F.col(c).alias(o) for c, o in columns.items()])
    return picked


def trips_by_zone_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily trips, passengers, exact fare and total sums, and mean distance per pickup zone."""
    daily = (valid_trip_rows(spark, data_dir)
             .groupBy(F.to_date(PICKUP).alias("pickup_date"), "PULocationID")
             .agg(F.count(F.lit(1)).alias("trips"),
                  F.sum("passenger_count").cast("bigint").alias("passengers"),
                  F.sum(money("fare_amount")).cast("decimal(28,2)").alias("fare"),
                  F.sum(money("total_amount")).cast("decimal(28,2)").alias("total"),
                  F.avg("trip_distance").alias("avg_distance")))
    zones = zone_attributes(spark, data_dir, "PULocationID", {"Borough": "Borough", "Zone": "Zone"})
    return daily.join(zones, "PULocationID", "left").select(
        "pickup_date", "PULocationID", "Borough", "Zone", "trips", "passengers", "fare", "total", "avg_distance")


def payment_mix_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month and payment code: trips, share of the month's trips, exact tip total, label."""
    monthly = (valid_trip_rows(spark, data_dir)
               .groupBy(month_key(PICKUP).alias("month"), "payment_type")
               .agg(F.count(F.lit(1)).alias("trips"),
                    F.sum(money("tip_amount")).cast("decimal(28,2)").alias("tips")))
    share = F.col("trips") / F.sum("trips").over(Window.partitionBy("month"))
    labels = read_table(spark, data_dir, "payment_codes").select(
        F.col("Payment_code").alias("_code"), F.col("Payment_type").alias("_label"))
    out = monthly.join(labels, monthly["payment_type"] == labels["_code"], "left")
    return out.select("month", "payment_type", F.col("_label").alias("payment_label"), "trips",
                      share.cast("double").alias("share"), "tips")


def airport_pickup_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly trips, trips starting in an airport zone, and their share."""
    per_zone = (valid_trip_rows(spark, data_dir)
                .groupBy(month_key(PICKUP).alias("month"), "PULocationID")
                .agg(F.count(F.lit(1)).alias("n")))
    zones = zone_attributes(spark, data_dir, "PULocationID", {"service_zone": "service_zone"})
    tagged = per_zone.join(zones, "PULocationID", "left")
    airport = F.coalesce(F.col("service_zone") == F.lit(AIRPORT_SERVICE_ZONE), F.lit(False))
    out = tagged.groupBy("month").agg(F.sum("n").cast("bigint").alias("trips"),
                                      F.sum(F.when(airport, F.col("n")).otherwise(0)).cast("bigint").alias("airport_trips"))
    return out.withColumn("share", F.col("airport_trips") / F.col("trips"))


def top_zone_pairs_monthly(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent (pickup, drop-off) zone pairs of each month, ranked."""
    pairs = (valid_trip_rows(spark, data_dir)
             .groupBy(month_key(PICKUP).alias("month"), "PULocationID", "DOLocationID")
             .agg(F.count(F.lit(1)).alias("trips")))
    w = Window.partitionBy("month").orderBy(F.desc("trips"), F.asc_nulls_first("PULocationID"),
                                            F.asc_nulls_first("DOLocationID"))
    ranked = pairs.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("month", F.col("rank").cast("int"), "PULocationID", "DOLocationID", "trips")


def hourly_pickup_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and mean fare by pickup borough, hour of day and weekend flag."""
    p = F.col(PICKUP)
    weekend = F.dayofweek(p).isin(1, 7)
    per_zone = (valid_trip_rows(spark, data_dir)
                .groupBy("PULocationID", F.hour(p).alias("hour"), weekend.alias("is_weekend"))
                .agg(F.count(F.lit(1)).alias("n"), F.sum("fare_amount").alias("fare_sum")))
    zones = zone_attributes(spark, data_dir, "PULocationID", {"Borough": "Borough"})
    out = (per_zone.join(zones, "PULocationID", "left")
           .groupBy("Borough", "hour", "is_weekend")
           .agg(F.sum("n").cast("bigint").alias("trips"), F.sum("fare_sum").alias("fare_sum")))
    return out.select("Borough", F.col("hour").cast("int"), "is_weekend", "trips",
                      (F.col("fare_sum") / F.col("trips")).alias("avg_fare"))


def tip_rate_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean tip/fare ratio of card trips with a positive fare, per pickup borough and year."""
    card = valid_trip_rows(spark, data_dir).filter((F.col("payment_type") == 1) & (F.col("fare_amount") > 0))
    per_zone = (card.groupBy("PULocationID", F.year(PICKUP).alias("year"))
                .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("tip_amount") / F.col("fare_amount")).alias("rate_sum")))
    zones = zone_attributes(spark, data_dir, "PULocationID", {"Borough": "Borough"})
    out = (per_zone.join(zones, "PULocationID", "left").groupBy("Borough", "year")
           .agg(F.sum("n").cast("bigint").alias("trips"), F.sum("rate_sum").alias("rate_sum")))
    return out.select("Borough", F.col("year").cast("int"), "trips",
                      (F.col("rate_sum") / F.col("trips")).alias("avg_tip_rate"))


def vendor_revenue_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and exact revenue (sum of total_amount) per vendor and month."""
    return (valid_trip_rows(spark, data_dir)
            .groupBy("VendorID", month_key(PICKUP).alias("month"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.sum(money("total_amount")).cast("decimal(28,2)").alias("revenue")))


def trip_speed_outliers(spark: SparkSession, data_dir: str, max_mph: float = 80.0,
                        min_minutes: float = 1.0, max_minutes: float = 720.0) -> DataFrame:
    """Valid trips faster than ``max_mph`` (lasting at least ``min_minutes``) or longer than ``max_minutes``."""
    duration = minutes_between(PICKUP, DROPOFF)
    rows = (valid_trip_rows(spark, data_dir)
            .select("file_name", PICKUP, DROPOFF, "PULocationID", "DOLocationID", "trip_distance",
                    duration.alias("duration_min")))
    rows = rows.withColumn("mph", F.col("trip_distance") / (F.col("duration_min") / F.lit(60.0)))
    cond = ((F.col("mph") > max_mph) & (F.col("duration_min") >= min_minutes)) | (F.col("duration_min") > max_minutes)
    return rows.filter(cond)


def borough_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, mean minutes and mean fare between every pickup and drop-off borough."""
    per_pair = (valid_trip_rows(spark, data_dir)
                .groupBy("PULocationID", "DOLocationID")
                .agg(F.count(F.lit(1)).alias("n"),
                     F.sum(minutes_between(PICKUP, DROPOFF)).alias("minutes"),
                     F.sum("fare_amount").alias("fare")))
    pu = zone_attributes(spark, data_dir, "PULocationID", {"Borough": "pu_borough"})
    do = zone_attributes(spark, data_dir, "DOLocationID", {"Borough": "do_borough"})
    out = (per_pair.join(pu, "PULocationID", "left").join(do, "DOLocationID", "left")
           .groupBy("pu_borough", "do_borough")
           .agg(F.sum("n").cast("bigint").alias("trips"), F.sum("minutes").alias("minutes"),
                F.sum("fare").alias("fare")))
    return out.select("pu_borough", "do_borough", "trips",
                      (F.col("minutes") / F.col("trips")).alias("avg_duration_min"),
                      (F.col("fare") / F.col("trips")).alias("avg_fare"))


def holiday_uplift_by_zone(spark: SparkSession, data_dir: str, region: str = DEFAULT_REGION) -> DataFrame:
    """Average daily pickups on holidays versus working days, per pickup zone.

    A date is a holiday when the region's calendar lists it; each trip counts
    once however many holidays share its date.
    """
    daily = (valid_trip_rows(spark, data_dir)
             .groupBy("PULocationID", F.to_date(PICKUP).alias("day"))
             .agg(F.count(F.lit(1)).alias("n")))
    days = (read_table(spark, data_dir, "holidays").filter(F.col("countryOrRegion") == F.lit(region))
            .select(F.to_date("date").alias("day")).distinct().withColumn("_hol", F.lit(True)))
    tagged = daily.join(days, "day", "left")
    hol = F.col("_hol").isNotNull()
    out = tagged.groupBy("PULocationID").agg(
        F.sum(F.when(hol, F.col("n")).otherwise(0)).cast("bigint").alias("holiday_trips"),
        F.count(F.when(hol, 1)).alias("holiday_days"),
        F.sum(F.when(~hol, F.col("n")).otherwise(0)).cast("bigint").alias("workday_trips"),
        F.count(F.when(~hol, 1)).alias("workday_days"))
    uplift = F.when((F.col("holiday_days") == 0) | (F.col("workday_days") == 0), F.lit(None).cast("double")) \
        .otherwise((F.col("holiday_trips") / F.col("holiday_days")) / (F.col("workday_trips") / F.col("workday_days")))
    return out.withColumn("uplift", uplift)


def approx_distinct_routes_monthly(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Exact trips and a HyperLogLog estimate of distinct zone pairs per month."""
    return (valid_trip_rows(spark, data_dir)
            .groupBy(month_key(PICKUP).alias("month"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.approx_count_distinct(F.struct("PULocationID", "DOLocationID"), rsd).cast("double").alias("routes")))


def approx_fare_quantiles_by_zone(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Exact trips and approximate 50th, 90th and 99th percentile fares per pickup zone.

    ``percentile_approx`` keeps a mergeable sketch per zone, combined
    map-side, so a zone holding a large share of trips costs no more than others.
    """
    q = F.percentile_approx("fare_amount", [0.5, 0.9, 0.99], accuracy)
    out = (valid_trip_rows(spark, data_dir).groupBy("PULocationID")
           .agg(F.count(F.lit(1)).alias("trips"), q.alias("_q")))
    return out.select("PULocationID", "trips", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                      F.col("_q")[2].alias("p99"))


def stratified_trip_sample(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Bernoulli sample of valid trips within each pickup borough.

    Every stratum uses the same ``fraction``, so each row is kept independently with that
    probability. A hash of the seed, the data file and the row's number in it decides at the
    scan, so the same seed and files give the same sample however the files are split.
    """
    draw = F.pmod(F.xxhash64(F.lit(seed), "_metadata.file_name", "_metadata.row_index"), F.lit(1 << 32))
    rows = conformed_trips(spark, data_dir, where=draw < F.lit(int(fraction * (1 << 32))))
    zones = zone_attributes(spark, data_dir, "PULocationID", {"Borough": "Borough"})
    return valid_trips(rows, DEFAULT_AS_OF).join(zones, "PULocationID", "left").select(*BRONZE_COLUMNS, "Borough")


def holiday_trips_by_name(spark: SparkSession, data_dir: str, region: str = DEFAULT_REGION,
                          as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Trips and fares on each named holiday of the region's holiday dimension.

    Valid trips are first reduced to one row per pickup day (combined
    map-side), then joined to the holiday dimension on the text date key, as
    a star-schema query over the gold layer would. A holiday with no trips
    shows zero trips.
    """
    daily = (valid_trip_rows(spark, data_dir, as_of)
             .groupBy(F.date_format(PICKUP, "yyyy-MM-dd").alias("onlyDate"))
             .agg(F.count(F.lit(1)).alias("trips"), F.sum(money("fare_amount")).alias("fare"),
                  F.sum("trip_distance").alias("distance")))
    dim = holiday_dim(read_table(spark, data_dir, "holidays"), region, DEFAULT_FLOOR, as_of)
    out = dim.select("onlyDate", "holidayName", "isPaidTimeOff").join(daily, "onlyDate", "left")
    return out.select(
        F.col("onlyDate").alias("holiday_date"), "holidayName", "isPaidTimeOff",
        F.coalesce(F.col("trips"), F.lit(0)).cast("bigint").alias("trips"),
        F.coalesce(F.col("fare"), F.lit(0)).cast("decimal(28,2)").alias("fare"),
        (F.col("distance") / F.col("trips")).alias("avg_distance"))
