"""Deduplication: one row per key, chosen deterministically."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Keep, per key, the row that is smallest by ``order_by`` then by its other columns.

    Implemented as a grouped ``min`` over a struct led by the ordering
    columns: Spark combines rows map-side before the shuffle, so a key with
    millions of copies reaches the reducer as one row per map task instead of
    landing whole in one task. Ties are broken by the remaining columns, so
    the choice never depends on file or partition order.
    """
    key_set = set(keys)
    lead = [c for c in order_by if c not in key_set]
    rest = [c for c in df.columns if c not in key_set and c not in set(lead)]
    packed = F.min(F.struct(*[F.col(c) for c in lead + rest])).alias("_row")
    picked = df.groupBy(*keys).agg(packed)
    return picked.select(*[F.col(k) for k in keys], *[F.col(f"_row.{c}").alias(c) for c in lead + rest]) \
        .select(*df.columns)


def dedup_by_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]) -> DataFrame:
    """Keep the first row per key under an explicit ordering (window top-1).

    Spark plans ``row_number() == 1`` with a group limit on both sides of
    the shuffle. Use when the ordering mixes directions; ``first_per_key``
    when ascending order suffices.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def latest_per_key(df: DataFrame, keys: Sequence[str], order_desc: Sequence[str]) -> DataFrame:
    """Keep, per key, the row that is greatest by ``order_desc`` (then by its other columns)."""
    key_set = set(keys)
    lead = [c for c in order_desc if c not in key_set]
    rest = [c for c in df.columns if c not in key_set and c not in set(lead)]
    packed = F.max(F.struct(*[F.col(c) for c in lead + rest])).alias("_row")
    picked = df.groupBy(*keys).agg(packed)
    return picked.select(*[F.col(k) for k in keys], *[F.col(f"_row.{c}").alias(c) for c in lead + rest]) \
        .select(*df.columns)
