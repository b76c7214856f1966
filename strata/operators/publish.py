"""Publishing a set of tables as one unit, without deleting anything.

Spark has no multi-table transaction. A publish writes every table of a run
under ``<root>/runs/<run id>/<table>`` into new folders, and records the run
in ``<root>/published`` only after all of them are written. The record lists
the run that holds each table: tables that a run does not build are carried
over from the one before. Readers resolve the newest record, so they see
either all previous tables or all new ones. Earlier runs are left in place;
retention is an operations decision.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators.sinks import write_new


_RECORD = ("run_id string, published_at timestamp, table_name string, held_by string, row_count long, as_of timestamp")


def new_run_id() -> str:
    """Sortable run id: UTC time to the microsecond plus a random suffix."""
    return f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def publish_tables(spark: SparkSession, root: str, tables: Mapping[str, Callable[[], DataFrame]],
                   run_id: str | None = None, concurrency: int = 4, as_of: dt.datetime | None = None) -> str:
    """Write every table of one run, then publish the run; return its id.

    Tables are written as concurrent Spark jobs (up to ``concurrency`` at a
    time), so small tables do not wait behind large ones. Any failure leaves
    the run unpublished, so readers keep the previous one, and the first error
    is raised to the caller once every write has finished. The record keeps
    each table's number of rows, counted while it is written, and ``as_of``.
    """
    run = run_id or new_run_id()
    items = list(tables.items())
    with ThreadPoolExecutor(max_workers=max(1, min(concurrency, len(items)))) as pool:
        futures = [pool.submit(_write_counted, build, table_path(root, run, name)) for name, build in items]
        errors = [f.exception() for f in futures]
    failed = [e for e in errors if e is not None]
    if failed:
        raise failed[0]
    earlier = _record(spark, root, current_run(spark, root))
    held_by = {r.table_name: (r.held_by, r.row_count) for r in earlier}
    held_by.update((name, (run, future.result())) for (name, _), future in zip(items, futures))
    now = dt.datetime.now(dt.timezone.utc)
    record = spark.createDataFrame([(run, now, name, *held, as_of) for name, held in held_by.items()], _RECORD)
    # One file, so that the whole record appears at once.
    record.coalesce(1).write.mode("append").parquet(f"{root}/published")
    return run


def _write_counted(build: Callable[[], DataFrame], path: str) -> int:
    """Write a table and return its number of rows."""
    seen = Observation()
    write_new(build().observe(seen, F.count(F.lit(1)).alias("rows")), path)
    return seen.get["rows"]


def table_path(root: str, run: str, name: str) -> str:
    return f"{root}/runs/{run}/{name}"


def current_run(spark: SparkSession, root: str) -> str | None:
    """Id of the newest published run, or None before the first publish."""
    try:
        row = spark.read.parquet(f"{root}/published").agg(F.max("run_id")).first()
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return None
        raise
    return row[0] if row else None


def published_tables(spark: SparkSession, root: str, run_id: str | None = None) -> dict[str, str]:
    """Each table readable as of a published run (by default the newest), with the run that holds it."""
    return {r.table_name: r.held_by for r in _record(spark, root, run_id or current_run(spark, root))}


def _record(spark: SparkSession, root: str, run: str | None) -> list:
    """What a run has recorded about each table."""
    return spark.read.schema(_RECORD).parquet(f"{root}/published").filter(F.col("run_id") == run).collect() if run else []


def run_history(spark: SparkSession, root: str) -> DataFrame:
    """Every published run with its tables: ``run`` counts up from 1, the oldest. Only the publish records are read."""
    record = spark.read.schema(_RECORD).parquet(f"{root}/published")
    runs = record.select("run_id").distinct()
    # One row for each run, so a single window over all of them is small.
    numbered = runs.select("run_id", F.row_number().over(Window.orderBy("run_id")).alias("run"),
                           (F.max("run_id").over(Window.partitionBy()) == F.col("run_id")).alias("is_current"))
    return record.join(numbered, "run_id").select("run", "run_id", "as_of", "table_name", "row_count", "is_current")


def read_published(spark: SparkSession, root: str, name: str, run_id: str | None = None) -> DataFrame:
    """Read table ``name`` from the newest published run (or a given one)."""
    held_by = published_tables(spark, root, run_id)
    if run_id and not held_by:
        raise ValueError(f"run {run_id} was never published under {root}")
    if name not in held_by:
        raise FileNotFoundError(f"no table {name} published under {root}")
    return spark.read.parquet(table_path(root, held_by[name], name))


def row_counts(spark: SparkSession, tables: Mapping[str, str]) -> DataFrame:
    """One row per written table: ``table_name`` and its ``row_count`` read back."""
    frames = [spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(name).alias("table_name"), "row_count") for name, path in tables.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
