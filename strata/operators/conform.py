"""Bring differently typed inputs to one declared schema, with lineage."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.schemas import SOURCE_COLUMN


def conform_schema(df: DataFrame, schema: T.StructType, strict: bool = False,
                   keep: Iterable[str] = ()) -> DataFrame:
    """Select, order and cast columns to ``schema``.

    Columns are matched by name; extra columns are dropped unless listed in
    ``keep`` (kept after the contract columns, in that order), and a missing
    contract column is an error. By default a value that cannot be cast
    becomes NULL (``try_cast``), and doubles cast to integers truncate toward
    zero; ``strict=True`` uses ``cast`` so a bad value fails the job.
    """
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise ValueError(f"input lacks contract columns: {missing}")
    extra = [c for c in keep if c not in {f.name for f in schema.fields}]
    cols = []
    for field in schema.fields:
        col = F.col(field.name)
        cast = col.cast(field.dataType) if strict else col.try_cast(field.dataType)
        cols.append(cast.alias(field.name))
    return df.select(*cols, *[F.col(c) for c in extra])


def tag_source_name(df: DataFrame, column: str = SOURCE_COLUMN) -> DataFrame:
    """Set ``column`` to the base name of each row's source, replacing any value.

    For files written one folder per source (``.../name.parquet/part-*``) the
    folder name is the source name, so the parent segment is used when the
    file itself is a part file.
    """
    path = F.col("_metadata.file_path")
    parts = F.split(path, "/")
    base = F.element_at(parts, -1)
    parent = F.element_at(parts, -2)
    name = F.when(base.startswith("part-"), parent).otherwise(base)
    return df.withColumn(column, F.url_decode(name))


def tag_source_path(df: DataFrame, column: str = SOURCE_COLUMN) -> DataFrame:
    """Add ``column`` holding the full path of each row's source file, only if absent.

    A file written as a folder of parts is named by the folder. Paths of the local file system start with one slash.
    """
    if column in df.columns:
        return df
    # Spark reports paths URL-encoded, but with plus signs as they are.
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    return df.withColumn(column, F.regexp_replace(F.regexp_replace(path, "^file:/+", "/"), "/part-[^/]*$", ""))


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """N-way union by column name that keeps duplicates.

    Columns are matched by name, never by position, so inputs whose columns
    come in another order line up correctly.
    """
    frames = list(dfs)
    if not frames:
        raise ValueError("union_all needs at least one DataFrame")
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out


def with_path_basename(df: DataFrame, out: str = "fileName", path_col: str | None = None) -> DataFrame:
    """Add the last segment of each row's input path (URL-encoded, as Spark reports paths)."""
    path = F.col(path_col) if path_col else F.col("_metadata.file_path")
    return df.withColumn(out, F.element_at(F.split(path, "/"), -1))


def project(df: DataFrame, columns: Sequence[str | Column] = ("*",), derived: dict[str, Column] | None = None,
            drop: Sequence[str] = ()) -> DataFrame:
    """Column list (``*`` for all), derived columns by name, and columns to leave out."""
    cols = [F.col(c) if isinstance(c, str) else c for c in columns]
    out = df.select(*cols, *[expr.alias(name) for name, expr in (derived or {}).items()])
    return out.drop(*drop) if drop else out
