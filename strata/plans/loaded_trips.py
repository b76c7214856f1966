"""Distinct trips from a growing set of files, each of which can be withdrawn again.

Publishers repeat trips in later files, and now and then take a file back. So the table keeps a row for each trip
and each file that holds it, and marks the one that readers see: the copy from the smallest file name. When
a file goes, its trips stay wherever another file has them. The table is stored in pickup months, and a change
rewrites only the months in which the changed files have trips. Its publish record lists the files taken in.
"""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.fingerprint import with_row_hash
from strata.operators.dedup import first_per_key
from strata.operators.slices import read_slices, read_version, replace_slices
from strata.plans.incremental import HASH_KEY, fingerprinted_trips
from strata.plans.monthly_fact import MONTH, pickup_month
from strata.plans.trips import DEFAULT_KEYWORDS
from strata.schemas import HASHED_SCHEMA, SOURCE_COLUMN, TRIP_COLUMNS, TRIP_SCHEMA
from strata.session import prepare, run_folder
from strata.sources.raw_files import PATH_COLUMN, conform_files, list_files

LOG = logging.getLogger(__name__)

# What identifies a file: its path if it came from a folder, else its name.
SOURCE = "source"
SHOWN = "shown"
# Months with more rows than this are written by several tasks.
PART_ROWS = 1_000_000
STORED_SCHEMA = T.StructType([*HASHED_SCHEMA.fields, T.StructField(SOURCE, T.StringType()), T.StructField(SHOWN, T.BooleanType())])


def _marked(copies: DataFrame, parts: int) -> DataFrame:
    """Mark one copy of each trip. A trip has one copy for each file, so no group here is larger than the number of files.

    Rows are dealt to tasks by month and one of ``parts`` parts of it. Copies of a trip share both, so the rows
    can be marked and then written as they are dealt.
    """
    part = F.pmod(F.xxhash64(HASH_KEY), F.lit(parts)).alias("_part")
    order = Window.partitionBy(MONTH, "_part", HASH_KEY).orderBy(SOURCE_COLUMN, SOURCE)
    dealt = copies.select("*", part).repartition(MONTH, "_part")
    return dealt.withColumn(SHOWN, F.row_number().over(order) == 1).drop("_part")


def exchange_files(spark: SparkSession, target: str, sources: Iterable[str], rows: DataFrame | None = None) -> None:
    """Make ``rows`` all that the table at ``target`` has of the files ``sources``; without rows, withdraw these files.

    ``rows`` has the 19 trip columns, ``file_name``, ``hash_key`` and ``source``. The first load creates the table. If
    a run fails, readers keep the table as it was.
    """
    names, loaded = set(sources), read_version(spark, target).sources
    held = sorted(names & loaded)
    if rows is None and not held:
        return
    columns = [c for c in STORED_SCHEMA.fieldNames() if c != SHOWN]
    ledger = loaded - names if rows is None else loaded | names
    if rows is None:
        rows = spark.createDataFrame([], T.StructType([f for f in STORED_SCHEMA.fields if f.name != SHOWN]))
    incoming = first_per_key(rows.select(columns), [HASH_KEY, SOURCE], [SOURCE_COLUMN]).select(*columns, pickup_month())
    sizes = Counter(dict(map(tuple, rows.groupBy(pickup_month()).count().collect())))
    months = set(sizes)
    if held:
        stored = read_slices(spark, target, STORED_SCHEMA, MONTH).filter(F.col(SOURCE).isin(held))
        months |= {row[0] for row in stored.select(MONTH).distinct().collect()}
    current = read_slices(spark, target, STORED_SCHEMA, MONTH, only=months).filter(~F.col(SOURCE).isin(held))
    sizes.update(dict(map(tuple, current.groupBy(MONTH).count().collect())))
    copies = current.select(incoming.columns).unionByName(incoming)
    parts = 1 + max(sizes.values(), default=0) // PART_ROWS
    replace_slices(spark, target, _marked(copies, parts), MONTH, months, ledger, dealt=True)


def read_trips(spark: SparkSession, target: str) -> DataFrame:
    """One row per distinct trip: the 19 columns, ``file_name``, ``hash_key`` and the ``source`` they came from."""
    stored = read_slices(spark, target, STORED_SCHEMA, MONTH)
    return stored.filter(SHOWN).select(*HASHED_SCHEMA.fieldNames(), SOURCE)


def load_folder(spark: SparkSession, raw_root: str, target: str, keywords: Iterable[str] = DEFAULT_KEYWORDS) -> DataFrame:
    """Load the trips of all files below ``raw_root`` that aren't in the table yet; return the distinct trips.

    Files are selected by keywords in their names and known by their paths. ``file_name`` of the result is the full
    path. Without new files nothing is written. The number of trips goes to the log.
    """
    prepare(spark)
    loaded = read_version(spark, target).sources
    new = [path for path in list_files(spark, raw_root, keywords) if path not in loaded]
    if new:
        rows = conform_files(spark, new, TRIP_SCHEMA, keep_path=True).withColumnRenamed(PATH_COLUMN, SOURCE)
        exchange_files(spark, target, new, with_row_hash(rows, columns=TRIP_COLUMNS, out=HASH_KEY))
    trips = read_trips(spark, target).withColumn(SOURCE_COLUMN, F.col(SOURCE)).drop(SOURCE)
    LOG.info("%s: %d new files, %d trips", target, len(new), trips.count())
    return trips


def withdraw_trip_file(spark: SparkSession, data_dir: str, file: str = "taxi_trips_2022-07.parquet",
                       target: str | None = None) -> DataFrame:
    """The loaded trips after a monthly file was taken back: gone are only the trips that no other file holds.

    Without ``target``, all selected files are loaded into a new table first.
    """
    prepare(spark)
    if target is None:
        target = run_folder(spark, "withdrawal")
        rows = fingerprinted_trips(spark, data_dir).withColumn(SOURCE, F.col(SOURCE_COLUMN))
        names = [row[0] for row in rows.select(SOURCE_COLUMN).distinct().collect()]
        exchange_files(spark, target, names, rows)
    exchange_files(spark, target, [file])
    return read_trips(spark, target).drop(SOURCE)
