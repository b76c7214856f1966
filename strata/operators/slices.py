"""Tables stored in slices (such as months) that are replaced one by one.

A run writes the new state of some slices into a folder of its own, ``<root>/data/run=<run id>/<column>=<slice>``,
and then records in ``<root>/published`` which run holds every slice. Readers follow the newest record, so they see
all of a run or nothing of it, and the files of slices that a run doesn't touch stay as they are.
Nothing is deleted. One job at a time may write to a table.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.publish import current_run, new_run_id
from strata.operators.sinks import write_new, write_partitioned

RUN_COLUMN = "run"
_RECORD = "run_id string, published_at timestamp, slices map<string,string>, sources array<string>"


class Version(NamedTuple):
    """The state of a table after one run: the run that holds each slice, and the source files loaded so far."""

    run_id: str | None
    slices: dict[str, str]
    sources: frozenset[str]


def read_version(spark: SparkSession, root: str, run_id: str | None = None) -> Version:
    """The newest version (or that of a given run); before the first run, one without slices."""
    run = run_id or current_run(spark, root)
    row = spark.read.schema(_RECORD).parquet(f"{root}/published").filter(F.col("run_id") == run).first() if run else None
    if run_id and row is None:
        raise ValueError(f"run {run_id} was never published under {root}")
    return Version(run, row.slices, frozenset(row.sources)) if row else Version(None, {}, frozenset())


def read_slices(spark: SparkSession, root: str, schema: T.StructType, column: str, only: Iterable[str] | None = None,
                run_id: str | None = None) -> DataFrame:
    """The table (or some of its slices) as of the newest run (or a given one), with ``column`` and ``run``.

    ``schema`` describes the stored rows without ``column``. ``run`` is the id of the run that wrote the row's slice.
    """
    wanted = None if only is None else set(only)
    held: dict[str, list[str]] = {}
    for name, run in read_version(spark, root, run_id).slices.items():
        if wanted is None or name in wanted:
            held.setdefault(run, []).append(name)
    stored = T.StructType([*schema.fields, T.StructField(column, T.StringType()), T.StructField(RUN_COLUMN, T.StringType())])
    if not held:
        return spark.createDataFrame([], stored)
    table = (spark.read.schema(stored).option("basePath", f"{root}/data")
             .parquet(*(f"{root}/data/{RUN_COLUMN}={run}" for run in sorted(held))))
    # Both are partition columns, so only the folders of these slices are read.
    return table.filter(reduce(lambda a, b: a | b, [(F.col(RUN_COLUMN) == run) & F.col(column).isin(names)
                                                    for run, names in sorted(held.items())]))


def replace_slices(spark: SparkSession, root: str, rows: DataFrame, column: str, slices: Iterable[str],
                   sources: Iterable[str] = (), dealt: bool = False) -> str:
    """Make ``rows`` the new content of ``slices`` and publish the result; return the run's id.

    All rows must belong to one of ``slices``, whose names are neither null nor empty. A slice without rows becomes
    empty. ``sources`` are the files that the table now holds. A failed write is never published. ``dealt`` is that of
    ``write_partitioned``.
    """
    before, run = read_version(spark, root), new_run_id()
    write_partitioned(rows, f"{root}/data/{RUN_COLUMN}={run}", [column], "errorifexists", dealt)
    held = {**before.slices, **dict.fromkeys(slices, run)}
    record = spark.createDataFrame([(run, dt.datetime.now(dt.timezone.utc), held, sorted(sources))], _RECORD)
    # A single file, so that the record appears as a whole.
    record.coalesce(1).write.mode("append").parquet(f"{root}/published")
    return run


def merge_slices(spark: SparkSession, root: str, incoming: DataFrame, schema: T.StructType, column: str,
                 merge: Callable[[DataFrame, DataFrame], DataFrame], sources: Iterable[str] = (),
                 also: Iterable[str] = ()) -> str:
    """Rewrite the slices that ``incoming`` has rows for (and those of ``also``) as ``merge(current rows, incoming rows)``.

    ``schema`` describes the stored rows without ``column``. The incoming rows are written once below ``root`` and
    read for each use.
    """
    staged = f"{root}/incoming/{uuid.uuid4().hex}"
    write_new(incoming, staged)
    incoming = spark.read.schema(incoming.schema).parquet(staged)
    touched = sorted({row[0] for row in incoming.select(column).distinct().collect()} | set(also))
    current = read_slices(spark, root, schema, column, only=touched).drop(RUN_COLUMN)
    return replace_slices(spark, root, merge(current, incoming), column, touched, sources)


def upsert_slices(spark: SparkSession, root: str, incoming: DataFrame, keys: Sequence[str], column: str) -> str:
    """Upsert rows by ``keys``: matched rows take the incoming values, new ones are added, nothing is deleted.

    ``incoming`` has one row for each key, and rows with equal keys are always in the same slice. Null keys match nothing.
    """
    def merge(current: DataFrame, rows: DataFrame) -> DataFrame:
        return current.join(rows.select(*keys), list(keys), "left_anti").select(*rows.columns).unionByName(rows)

    schema = T.StructType([f for f in incoming.schema.fields if f.name != column])
    return merge_slices(spark, root, incoming, schema, column, merge)
