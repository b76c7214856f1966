"""Date keys, epoch conversion and durations."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Text date key formats: compact (yyyyMMdd) and ISO (yyyy-MM-dd).
SHORT_DATE = "yyyyMMdd"
ISO_DATE = "yyyy-MM-dd"
WALL_CLOCK = "yyyy-MM-dd HH:mm:ss"


def short_date(col: str | Column) -> Column:
    return F.date_format(col, SHORT_DATE)


def iso_date(col: str | Column) -> Column:
    return F.date_format(col, ISO_DATE)


def with_date_keys(df: DataFrame, ts_col: str, short: str, iso: str) -> DataFrame:
    """Add two text keys of ``ts_col``: ``yyyyMMdd`` as ``short``, ``yyyy-MM-dd`` as ``iso``."""
    return df.withColumn(short, short_date(ts_col)).withColumn(iso, iso_date(ts_col))


def month_key(col: str | Column) -> Column:
    """``yyyy-MM`` of a timestamp or date."""
    return F.date_format(col, "yyyy-MM")


def epoch_to_wall_clock(col: str | Column, tz: str = "UTC") -> Column:
    """Epoch seconds as wall-clock time in ``tz`` (a zone id or offset such as ``+05:30``).

    Assumes a UTC session, so the shifted timestamp renders as the zone's clock.
    """
    return F.from_utc_timestamp(F.timestamp_seconds(F.col(col) if isinstance(col, str) else col), tz)


def with_epoch_time(df: DataFrame, cols: dict[str, str], tz: str = "UTC",
                    fmt: str | None = WALL_CLOCK) -> DataFrame:
    """For each ``{epoch_col: out_col}`` add the wall-clock time in ``tz``.

    With ``fmt`` the value is text in that format, otherwise a timestamp.
    """
    for src, out in cols.items():
        ts = epoch_to_wall_clock(src, tz)
        df = df.withColumn(out, F.date_format(ts, fmt) if fmt else ts)
    return df


def with_duration_minutes(df: DataFrame, start: str, end: str, out: str) -> DataFrame:
    """``(end - start) / 60`` as a double, unrounded; inputs are epoch seconds."""
    return df.withColumn(out, (F.col(end).cast("double") - F.col(start).cast("double")) / F.lit(60.0))


def minutes_between(start: str | Column, end: str | Column) -> Column:
    """Minutes from ``start`` to ``end`` (timestamps), as a double with microsecond precision."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return (F.unix_micros(e) - F.unix_micros(s)).cast("double") / F.lit(60_000_000.0)


def with_ingest_time(df: DataFrame, column: str = "current_timestamp", as_of=None) -> DataFrame:
    """Stamp rows with the processing time, or a fixed ``as_of`` for reproducible runs."""
    return df.withColumn(column, F.current_timestamp() if as_of is None else ts_lit(as_of))


def ts_lit(value: dt.datetime) -> Column:
    """A timestamp literal; a naive ``datetime`` is read as UTC wall-clock time.

    PySpark would otherwise interpret a naive value in the Python process's
    local zone, so the same job could filter differently on another host.
    """
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.lit(value)
