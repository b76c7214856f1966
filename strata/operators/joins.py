"""Calendar and lookup enrichment.

No join carries a hint: Spark broadcasts a side from its measured bytes and shuffles otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def join_calendar(fact: DataFrame, calendar: DataFrame, ts_col: str, region: str,
                  region_col: str = "countryOrRegion", date_col: str = "date",
                  unique_days: bool = False, marker: str = "_calendar_day") -> DataFrame:
    """Left-join each fact row to its region's calendar rows on the calendar day of ``ts_col``.

    The region test sits on the calendar side before the join, so unmatched
    facts survive once. Every matching calendar row yields a row, so a day with
    two holidays doubles that day's facts unless ``unique_days`` is set. The
    column ``marker`` holds the matched day (NULL when unmatched).
    """
    days = calendar.filter(F.col(region_col) == F.lit(region)).select(F.to_date(date_col).alias(marker))
    if unique_days:
        days = days.distinct()
    keyed = fact.withColumn("_fact_day", F.to_date(ts_col))
    joined = keyed.join(days, keyed["_fact_day"] == days[marker], "left")
    return joined.drop("_fact_day")


def label_match(col: str, hit: str, miss: str):
    """``miss`` when the joined column is NULL, ``hit`` otherwise."""
    return F.when(F.col(col).isNull(), F.lit(miss)).otherwise(F.lit(hit))


def lookup(df: DataFrame, table: DataFrame, key: str, table_key: str,
           columns: dict[str, str]) -> DataFrame:
    """Left-join label columns of a small code table by key, renaming them.

    ``columns`` maps lookup column to output name. The table is deduplicated
    by key first only if it is declared unique upstream; here its key is
    trusted unique, so each fact row matches at most one label row.
    """
    picked = table.select(F.col(table_key).alias("_lk"), *[F.col(c).alias(o) for c, o in columns.items()])
    out = df.join(picked, df[key] == picked["_lk"], "left").drop("_lk")
    return out
