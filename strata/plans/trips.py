"""Trip medallion: raw files to bronze, silver append, gold fact and its quality views.

The raw trip tables carry the name of the monthly file each row arrived in.
Two layouts exist (current and legacy); each is conformed to the 19-column
contract by name before the layouts are combined, so a row's values do not
depend on which layout or file position it came from.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.dates import iso_date, short_date
from strata.operators.conform import conform_schema, union_all
from strata.operators.joins import join_calendar, label_match
from strata.operators.quality import (
    DEFAULT_FLOOR,
    DEFAULT_LIMITS,
    filter_calendar,
    first_failed_rule,
    trip_rules,
    valid_trips,
)
from strata.operators.publish import publish_tables, read_published
from strata.operators.sinks import append_table, read_partitioned, write_new, write_per_source
from strata.schemas import BRONZE_SCHEMA, SOURCE_COLUMN, TRIP_COLUMNS, TRIP_SCHEMA, TRIP_TABLES
from strata.session import prepare, run_folder
from strata.sources.files import read_table, select_files
from strata.sources.raw_files import conform_files, list_files, schema_drift

# Monthly files are selected by the years in their names.
DEFAULT_KEYWORDS = tuple(str(y) for y in range(2015, 2025))
# The run time used by the gold jobs unless one is passed.
DEFAULT_AS_OF = dt.datetime(2025, 1, 1)
# Calendar region whose holidays flag the trips.
DEFAULT_REGION = "United States"


def conformed_trips(spark: SparkSession, data_dir: str, keywords: Iterable[str] = DEFAULT_KEYWORDS,
                    tables: Sequence[str] = TRIP_TABLES, files: Sequence[str] | None = None,
                    where: Column | None = None) -> DataFrame:
    """Rows of the selected files of every layout, conformed, with ``file_name``.

    Selection is a keyword test on the file name (or, with ``files``, an
    exact list of names; with neither, every file), pushed into each scan.
    Each layout is cast to the contract on its own, then the layouts are
    unioned by name. One output row per input row read; ``where`` filters them at the scan.
    """
    prepare(spark)
    words = list(keywords)
    parts = []
    for table in tables:
        raw = read_table(spark, data_dir, table)
        if files is not None:
            raw = raw.filter(F.col(SOURCE_COLUMN).isin(list(files)))
        elif words:
            raw = select_files(raw, words)
        if where is not None:
            raw = raw.filter(where)
        parts.append(conform_schema(raw, TRIP_SCHEMA, keep=[SOURCE_COLUMN]))
    return union_all(parts)


def raw_to_bronze(spark: SparkSession, data_dir: str, bronze_root: str | None = None,
                  keywords: Iterable[str] = DEFAULT_KEYWORDS) -> DataFrame:
    """Conform every selected raw file and store it in its own bronze folder.

    Only the folders of the files being loaded are replaced. The result is
    read back from ``bronze_root`` with the declared schema, so the source
    name comes from the folder, never from a part-file name.
    """
    root = bronze_root or run_folder(spark, "bronze")
    write_per_source(conformed_trips(spark, data_dir, keywords), root, SOURCE_COLUMN)
    return read_bronze(spark, root)


def read_bronze(spark: SparkSession, bronze_root: str) -> DataFrame:
    return read_partitioned(spark, bronze_root, BRONZE_SCHEMA)


def bronze_to_silver(spark: SparkSession, data_dir: str, silver_path: str | None = None) -> DataFrame:
    """Append all bronze rows unchanged to the silver table and report its row count.

    Never deduplicates: running it twice appends twice (use the incremental
    load for repeatable loads).
    """
    folder = run_folder(spark, "silver")
    bronze = raw_to_bronze(spark, data_dir, f"{folder}/bronze")
    target = silver_path or f"{folder}/silver_trips"
    append_table(bronze, target)
    return silver_row_count(spark, target)


def silver_row_count(spark: SparkSession, silver_path: str) -> DataFrame:
    return spark.read.schema(BRONZE_SCHEMA).parquet(silver_path).agg(F.count(F.lit(1)).alias("silver_rows"))


def holiday_dim(holidays: DataFrame, region: str = DEFAULT_REGION, floor: dt.datetime = DEFAULT_FLOOR,
                as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """One region's holidays from ``floor`` through ``as_of`` with two text date keys."""
    cal = filter_calendar(holidays, region, floor, as_of)
    return cal.select(*holidays.columns, short_date("date").alias("shortdate"), iso_date("date").alias("onlyDate"))


def trip_fact(trips: DataFrame, holidays: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
              region: str = DEFAULT_REGION, floor: dt.datetime = DEFAULT_FLOOR,
              limits=DEFAULT_LIMITS, unique_days: bool = False) -> DataFrame:
    """The gold trip fact: valid trips, four text date keys and a holiday flag.

    Every calendar row of the region on the pickup's day yields a fact row
    (``unique_days`` collapses several holidays on one day); unmatched trips
    stay once with ``IsHoliday = 'WorkingDay'``. ``file_name`` is left out.
    """
    kept = valid_trips(trips, as_of, floor, limits)
    joined = join_calendar(kept, holidays, "tpep_pickup_datetime", region, unique_days=unique_days)
    p, d = "tpep_pickup_datetime", "tpep_dropoff_datetime"
    rest = [c for c in TRIP_COLUMNS if c not in ("VendorID", p, d)]
    return joined.select(
        "VendorID",
        short_date(p).alias("shortpickupdate"), iso_date(p).alias("onlypickupdate"), p,
        short_date(d).alias("shortdropoffdate"), iso_date(d).alias("onlydropoffdate"), d,
        *rest,
        label_match("_calendar_day", "Holiday", "WorkingDay").alias("IsHoliday"),
    )


def build_trip_fact(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                    gold_root: str | None = None) -> DataFrame:
    """Build the gold trip fact and publish it under ``gold_root``, replacing the previous one for readers.

    Returns the published table read back.
    """
    fact = trip_fact(conformed_trips(spark, data_dir), read_table(spark, data_dir, "holidays"), as_of)
    root = gold_root or run_folder(spark, "gold")
    run = publish_tables(spark, root, {"fact_trips": lambda: fact})
    return read_published(spark, root, "fact_trips", run)


def build_holiday_dim(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                      region: str = DEFAULT_REGION, gold_root: str | None = None) -> DataFrame:
    """Build the holiday dimension and publish it under ``gold_root``; return it read back."""
    prepare(spark)
    dim = holiday_dim(read_table(spark, data_dir, "holidays"), region, DEFAULT_FLOOR, as_of)
    root = gold_root or run_folder(spark, "gold")
    run = publish_tables(spark, root, {"dim_holidays": lambda: dim})
    return read_published(spark, root, "dim_holidays", run)


def holiday_trip_summary(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Valid trips and their exact fare total on holidays versus working days.

    Counts fact rows, so a trip on a day with two holidays counts twice.
    Fares are summed as ``decimal(18,2)``.
    """
    fact = trip_fact(conformed_trips(spark, data_dir), read_table(spark, data_dir, "holidays"), as_of)
    return (fact.groupBy("IsHoliday")
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.sum(F.col("fare_amount").cast("decimal(18,2)")).cast("decimal(18,2)").alias("fare")))


def select_trip_files(spark: SparkSession, data_dir: str,
                      keywords: Iterable[str] = ("2016", "2022", "2022-0")) -> DataFrame:
    """Row counts of the raw files whose names contain any keyword, each file read once."""
    prepare(spark)
    words = list(keywords)
    parts = [select_files(read_table(spark, data_dir, t), words).select(SOURCE_COLUMN) for t in TRIP_TABLES]
    rows = reduce(lambda a, b: a.unionByName(b), parts)
    return rows.groupBy(SOURCE_COLUMN).agg(F.count(F.lit(1)).alias("rows"))


def bronze_file_inventory(spark: SparkSession, data_dir: str, bronze_root: str | None = None) -> DataFrame:
    """Rows and pickup range per source file, read back from the per-file bronze folders."""
    bronze = raw_to_bronze(spark, data_dir, bronze_root)
    p = F.col("tpep_pickup_datetime")
    return (bronze.groupBy(SOURCE_COLUMN)
            .agg(F.count(F.lit(1)).alias("rows"), F.min(p).alias("min_pickup"), F.max(p).alias("max_pickup"),
                 F.countDistinct(F.to_date(p)).alias("pickup_days")))


def trip_quality_report(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per source file: rows, rows failing each gold rule (NULL fails), and fully valid rows."""
    rules = dict(trip_rules(as_of))
    names = {"passengers": "bad_passengers", "distance": "bad_distance", "amounts": "bad_amounts",
             "pickup_window": "bad_pickup", "pickup_order": "bad_order"}
    all_pass = reduce(lambda a, b: a & b, rules.values())
    aggs = [F.count(F.lit(1)).alias("rows")]
    aggs += [F.count(F.when(~rules[r], 1)).alias(out) for r, out in names.items()]
    aggs.append(F.count(F.when(all_pass, 1)).alias("valid"))
    return conformed_trips(spark, data_dir).groupBy(SOURCE_COLUMN).agg(*aggs)


def quarantine_invalid_trips(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                             target_dir: str | None = None) -> DataFrame:
    """Split bronze rows into a clean table and a quarantine tagged with the first failed rule.

    Writes ``clean`` (valid rows, bronze columns) and ``quarantine`` (rejected
    rows plus ``reason``) as new folders under ``target_dir``; returns the
    quarantine read back.
    """
    folder = target_dir or run_folder(spark, "quarantine")
    tagged = conformed_trips(spark, data_dir).withColumn("reason", first_failed_rule(as_of))
    write_new(tagged.filter(F.col("reason").isNull()).drop("reason"), f"{folder}/clean")
    write_new(tagged.filter(F.col("reason").isNotNull()), f"{folder}/quarantine")
    return spark.read.parquet(f"{folder}/quarantine")


def late_trip_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips whose pickup month precedes the month in their file's name, with months late."""
    rows = conformed_trips(spark, data_dir)
    file_month = F.regexp_extract(F.col(SOURCE_COLUMN), r"(\d{4}-\d{2})", 1)
    file_month = F.when(file_month != "", file_month)
    pickup = F.col("tpep_pickup_datetime")
    fm_index = F.substring(file_month, 1, 4).cast("int") * 12 + F.substring(file_month, 6, 2).cast("int")
    pm_index = F.year(pickup) * 12 + F.month(pickup)
    late = (fm_index - pm_index).cast("int")
    return (rows.filter(pickup.isNotNull())
            .select(F.col(SOURCE_COLUMN), file_month.alias("file_month"),
                    F.date_format(pickup, "yyyy-MM").alias("pickup_month"), late.alias("months_late"),
                    pickup, "PULocationID", "fare_amount")
            .filter(F.col("months_late") >= 1))


def trip_schema_drift(spark: SparkSession, raw_root: str, keywords: Iterable[str] = DEFAULT_KEYWORDS) -> DataFrame:
    """Where the selected monthly files of a raw folder depart from the trip contract (see ``schema_drift``)."""
    return schema_drift(spark, list_files(spark, raw_root, keywords), TRIP_SCHEMA)


def raw_files_to_bronze(spark: SparkSession, raw_root: str, bronze_root: str | None = None,
                        keywords: Iterable[str] = DEFAULT_KEYWORDS) -> DataFrame:
    """Conform the monthly files of a raw folder into per-file bronze folders.

    Files whose names contain a keyword are selected (each once); files are
    grouped by their own Parquet schema, each group is read in one scan and
    cast to the trip contract, ``file_name`` is the source file's base name,
    and the groups are unioned by name and stored one folder per source file.
    """
    prepare(spark)
    root = bronze_root or run_folder(spark, "bronze")
    paths = list_files(spark, raw_root, keywords)
    if not paths:
        raise FileNotFoundError(f"no file under {raw_root} matches {list(keywords)}")
    write_per_source(conform_files(spark, paths, TRIP_SCHEMA), root, SOURCE_COLUMN)
    return read_bronze(spark, root)
