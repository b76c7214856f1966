"""Gold quality rules for trips: caps, time window and ordering.

A rule passes only when its comparison is true; a NULL in a tested column
fails it. Filters use the plain comparisons, which Spark pushes into the
Parquet scan; where a rule is reported or negated, NULL is made false first.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.dates import ts_lit

# Inclusive upper limits a gold trip must respect.
DEFAULT_LIMITS: Mapping[str, float] = {
    "passenger_count": 8,
    "trip_distance": 125,
    "fare_amount": 500,
    "total_amount": 500,
    "tip_amount": 500,
    "tolls_amount": 500,
    "improvement_surcharge": 500,
}
# Earliest pickup accepted into gold.
DEFAULT_FLOOR = dt.datetime(2011, 1, 1)
PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
AMOUNT_COLUMNS = ("fare_amount", "total_amount", "tip_amount", "tolls_amount", "improvement_surcharge")


def _passes(cond: Column) -> Column:
    return F.coalesce(cond, F.lit(False))


def cap_rule(limits: Mapping[str, float]) -> Column:
    """All listed columns are at most their limit (NULL fails)."""
    return reduce(lambda a, b: a & b, [F.col(c) <= F.lit(v) for c, v in limits.items()])


def window_rule(start: str, floor: dt.datetime, as_of: dt.datetime) -> Column:
    """``floor <= start < as_of`` (NULL fails)."""
    c = F.col(start)
    return (c >= ts_lit(floor)) & (c < ts_lit(as_of))


def order_rule(start: str, end: str) -> Column:
    """``start < end`` (NULL fails)."""
    return F.col(start) < F.col(end)


def _comparisons(as_of: dt.datetime, floor: dt.datetime = DEFAULT_FLOOR,
               limits: Mapping[str, float] = DEFAULT_LIMITS) -> list[tuple[str, Column]]:
    """The gold trip rules as plain comparisons, in the order a rejected row reports them."""
    amounts = {c: limits[c] for c in AMOUNT_COLUMNS if c in limits}
    return [
        ("passengers", cap_rule({"passenger_count": limits["passenger_count"]})),
        ("distance", cap_rule({"trip_distance": limits["trip_distance"]})),
        ("amounts", cap_rule(amounts)),
        ("pickup_window", window_rule(PICKUP, floor, as_of)),
        ("pickup_order", order_rule(PICKUP, DROPOFF)),
    ]


def trip_rules(as_of: dt.datetime, floor: dt.datetime = DEFAULT_FLOOR,
               limits: Mapping[str, float] = DEFAULT_LIMITS) -> list[tuple[str, Column]]:
    """The gold trip rules, each true or false for every row."""
    return [(name, _passes(rule)) for name, rule in _comparisons(as_of, floor, limits)]


def filter_upper_bounds(df: DataFrame, limits: Mapping[str, float] = DEFAULT_LIMITS) -> DataFrame:
    """Keep rows whose capped columns are all at most their limits."""
    return df.filter(cap_rule(limits))


def filter_valid_interval(df: DataFrame, start: str, end: str, floor: dt.datetime,
                          as_of: dt.datetime) -> DataFrame:
    """Keep rows with ``floor <= start < as_of`` and ``start < end``."""
    return df.filter(window_rule(start, floor, as_of) & order_rule(start, end))


def valid_trips(df: DataFrame, as_of: dt.datetime, floor: dt.datetime = DEFAULT_FLOOR,
                limits: Mapping[str, float] = DEFAULT_LIMITS) -> DataFrame:
    """Rows passing every gold rule; repeated rows stay."""
    rules = [r for _, r in _comparisons(as_of, floor, limits)]
    return df.filter(reduce(lambda a, b: a & b, rules))


def first_failed_rule(as_of: dt.datetime, floor: dt.datetime = DEFAULT_FLOOR,
                      limits: Mapping[str, float] = DEFAULT_LIMITS) -> Column:
    """Name of the first rule a row fails, NULL when it passes all."""
    expr = None
    for name, rule in trip_rules(as_of, floor, limits):
        expr = (F.when(~rule, F.lit(name)) if expr is None else expr.when(~rule, F.lit(name)))
    return expr


def filter_calendar(df: DataFrame, region: str, floor: dt.datetime, as_of: dt.datetime,
                    region_col: str = "countryOrRegion", date_col: str = "date") -> DataFrame:
    """One region's calendar rows with ``floor <= date <= as_of`` (both inclusive)."""
    return df.filter((F.col(region_col) == F.lit(region))
                     & F.col(date_col).between(ts_lit(floor), ts_lit(as_of)))
