"""Gold layer: dimensions, the trip fact, and publishing all gold tables as one unit.

A refresh writes the five gold tables as one published run (see
``strata.operators.publish``): readers see either all previous tables or all
new ones, and a failed refresh publishes nothing and re-raises.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.joins import lookup
from strata.operators.publish import (
    current_run,
    publish_tables,
    read_published,
    row_counts,
    run_history,
    table_path,
)
from strata.plans.trips import (
    DEFAULT_AS_OF,
    DEFAULT_REGION,
    conformed_trips,
    holiday_dim,
    trip_fact,
)
from strata.operators.quality import DEFAULT_FLOOR
from strata.schemas import PAYMENT_SCHEMA, RATE_SCHEMA, ZONE_SCHEMA
from strata.session import prepare, run_folder
from strata.sources.files import read_table, scan_lookup_csv

# Gold dimension tables copied from the code lookups: (gold name, source table).
LOOKUP_DIMS = (
    ("dim_payment_code", "payment_codes"),
    ("dim_rate_code", "rate_codes"),
    ("dim_taxi_zones", "taxi_zones"),
)
LOOKUP_SCHEMAS = {"payment_codes": PAYMENT_SCHEMA, "rate_codes": RATE_SCHEMA, "taxi_zones": ZONE_SCHEMA}
# Order in which a refresh writes (and reports) the five gold tables.
GOLD_TABLES = ("dim_holidays", "fact_trips", "dim_payment_code", "dim_rate_code", "dim_taxi_zones")


def lookup_sources(spark: SparkSession, data_dir: str | None = None,
                   csv_paths: Mapping[str, str] | None = None) -> dict[str, DataFrame]:
    """The three code lookups, from Parquet tables or from CSV code files.

    CSV files are read with their header and an optional byte-order mark,
    with the declared schema.
    """
    out = {}
    for _, source in LOOKUP_DIMS:
        if csv_paths and source in csv_paths:
            out[source] = scan_lookup_csv(spark, csv_paths[source], LOOKUP_SCHEMAS[source])
        elif data_dir is not None:
            out[source] = read_table(spark, data_dir, source)
        else:
            raise ValueError(f"no source for lookup {source}")
    return out


def build_lookup_dims(spark: SparkSession, data_dir: str, gold_root: str | None = None,
                      csv_paths: Mapping[str, str] | None = None) -> DataFrame:
    """Publish exact copies of the payment, rate-code and zone lookups; report each table's rows.

    Each copy replaces the previous dimension for readers of ``gold_root``
    (a new published run); CSV code files may be given instead of tables.
    """
    prepare(spark)
    root = gold_root or run_folder(spark, "gold")
    sources = lookup_sources(spark, data_dir, csv_paths)
    run = publish_tables(spark, root, {dim: (lambda s=source: sources[s]) for dim, source in LOOKUP_DIMS})
    return row_counts(spark, {dim: table_path(root, run, dim) for dim, _ in LOOKUP_DIMS})


def gold_builders(spark: SparkSession, data_dir: str, as_of: dt.datetime,
                  region: str = DEFAULT_REGION) -> dict[str, Callable[[], DataFrame]]:
    """The five gold tables of one refresh, as lazily built DataFrames."""
    holidays = read_table(spark, data_dir, "holidays")
    lookups = lookup_sources(spark, data_dir)
    return {
        "dim_holidays": lambda: holiday_dim(holidays, region, DEFAULT_FLOOR, as_of),
        "fact_trips": lambda: trip_fact(conformed_trips(spark, data_dir), holidays, as_of, region),
        "dim_payment_code": lambda: lookups["payment_codes"],
        "dim_rate_code": lambda: lookups["rate_codes"],
        "dim_taxi_zones": lambda: lookups["taxi_zones"],
    }


def publish_gold(spark: SparkSession, gold_root: str, tables: Mapping[str, Callable[[], DataFrame]],
                 run_id: str | None = None, as_of: dt.datetime | None = None) -> str:
    """Write all tables of one gold run and publish them together; return the run id."""
    return publish_tables(spark, gold_root, tables, run_id, as_of=as_of)


def current_gold_run(spark: SparkSession, gold_root: str) -> str | None:
    """Id of the newest published gold run, or None before the first refresh."""
    return current_run(spark, gold_root)


def read_gold(spark: SparkSession, gold_root: str, name: str, run_id: str | None = None) -> DataFrame:
    """Read gold table ``name`` from the newest published run (or a given one)."""
    return read_published(spark, gold_root, name, run_id)


def refresh_gold(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                 gold_root: str | None = None) -> DataFrame:
    """Rebuild all five gold tables as one unit and report each table's rows."""
    prepare(spark)
    root = gold_root or run_folder(spark, "gold")
    run = publish_gold(spark, root, gold_builders(spark, data_dir, as_of), as_of=as_of)
    return row_counts(spark, {name: table_path(root, run, name) for name in GOLD_TABLES})


def gold_run_history(spark: SparkSession, data_dir: str, gold_root: str | None = None,
                     runs: Sequence[dt.datetime] = (dt.datetime(2024, 1, 1), DEFAULT_AS_OF)) -> DataFrame:
    """Refresh gold once for each date of ``runs``, and list all published runs with the rows of their tables.

    ``read_gold`` with a ``run_id`` pins a reader to that run.
    """
    root = gold_root or run_folder(spark, "gold")
    for as_of in runs:
        refresh_gold(spark, data_dir, as_of, root)
    return run_history(spark, root).drop("run_id")


def enriched_trip_fact(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The gold fact with payment, rate-code and pickup/drop-off zone labels.

    Lookups are small, size-checked broadcast joins, so the fact is never
    shuffled; a code without a lookup row gets NULL labels.
    """
    holidays = read_table(spark, data_dir, "holidays")
    fact = trip_fact(conformed_trips(spark, data_dir), holidays, as_of)
    cols = fact.columns
    zones = read_table(spark, data_dir, "taxi_zones")
    out = lookup(fact, read_table(spark, data_dir, "payment_codes"), "payment_type", "Payment_code",
                 {"Payment_type": "payment_label"})
    out = lookup(out, read_table(spark, data_dir, "rate_codes"), "RatecodeID", "RateCodeID",
                 {"RateCodeDesc": "rate_label"})
    out = lookup(out, zones, "PULocationID", "LocationID", {"Borough": "pu_borough", "Zone": "pu_zone"})
    out = lookup(out, zones, "DOLocationID", "LocationID", {"Borough": "do_borough", "Zone": "do_zone"})
    return out.select(*cols, "payment_label", "rate_label", "pu_borough", "pu_zone", "do_borough", "do_zone")
