"""Table writes: staging overwrite, per-source folders, appends, create-if-absent, upserts."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Upper bound on rows per written file, so one hot key never makes one huge file.
MAX_RECORDS_PER_FILE = 5_000_000


def write_new(df: DataFrame, path: str) -> None:
    """Write ``df`` as Parquet into a folder that must not exist yet (nothing is replaced)."""
    df.write.mode("errorifexists").option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).parquet(path)


def overwrite_parquet(df: DataFrame, path: str) -> None:
    """Replace the Parquet folder at ``path`` with ``df`` (for staging folders the caller owns)."""
    df.write.mode("overwrite").option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).parquet(path)


def write_partitioned(df: DataFrame, root: str, cols: Sequence[str], mode: str = "overwrite", dealt: bool = False) -> None:
    """Write one folder per value of ``cols`` under ``root``.

    Rows are rebalanced on the partition columns first, so each folder gets
    few files; adaptive execution splits a partition holding a hot value into
    several tasks instead of sending it to one. In overwrite mode only the
    folders present in ``df`` are replaced (dynamic partition overwrite).
    With ``dealt``, the rows are written as the caller has dealt them to tasks.
    """
    writer = ((df if dealt else df.hint("rebalance", *cols)).write.mode(mode)
              .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
              .partitionBy(*cols))
    if mode == "overwrite":
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(root)


def write_per_source(df: DataFrame, root: str, source_col: str = "file_name") -> None:
    """One output folder per source file, replacing only the folders being written."""
    write_partitioned(df, root, [source_col], mode="overwrite")


def read_partitioned(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Read a partitioned folder back with its declared schema.

    Declaring the schema keeps partition values typed as written (a text key
    ``007`` stays text) instead of inferred from folder names.
    """
    return spark.read.schema(schema).option("basePath", root).parquet(root)


def append_table(df: DataFrame, path: str) -> None:
    """Append rows to the Parquet table at ``path``, creating it on first use."""
    df.write.mode("append").option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).parquet(path)


def with_folder_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Add a copy ``<name>_folder`` of each text column, to name folders by.

    A folder name can't tell an empty text from NULL: both are ``none`` in the copy. The exact value stays in the files.
    """
    return df.select("*", *(F.coalesce(F.nullif(F.col(c), F.lit("")), F.lit("none")).alias(f"{c}_folder") for c in cols))


def append_partitioned(df: DataFrame, path: str, cols: Sequence[str], mode: str = "append") -> None:
    """Add rows in one folder per value of the text columns ``cols``, which also stay in the files."""
    folders = [f"{c}_folder" for c in cols]
    (with_folder_columns(df, cols).hint("rebalance", *folders).write.mode(mode)
     .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).partitionBy(*folders).parquet(path))


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def _table_writer(df: DataFrame, path: str, bucket_by: str | None, buckets: int | None):
    writer = df.write.mode("errorifexists").format("parquet").option("path", path)
    if bucket_by and buckets:
        writer = writer.bucketBy(int(buckets), bucket_by).sortBy(bucket_by)
    return writer


def create_if_absent(spark: SparkSession, df: DataFrame, name: str, path: str,
                     bucket_by: str | None = None, buckets: int | None = None) -> bool:
    """Create table ``name`` at ``path`` from ``df`` unless it exists.

    Returns whether it already existed. An existing table is never
    overwritten; only a missing one is written and registered. With
    ``bucket_by`` the table is bucketed on that key, so later upserts join it
    without shuffling it.
    """
    if table_exists(spark, name):
        return True
    _table_writer(df, path, bucket_by, buckets).saveAsTable(name)
    return False


def merge_upsert(spark: SparkSession, name: str, updates: DataFrame, keys: Sequence[str],
                 new_path: str, check_unique: bool = True) -> DataFrame:
    """Upsert ``updates`` into table ``name`` by ``keys``.

    Matched rows take every incoming column, new keys are inserted, and other
    rows stay; nothing is deleted. Keys must be unique on both sides (an
    error otherwise) and NULL keys never match. The merged table is written to
    ``new_path`` and the catalog entry is re-pointed there, so the old files
    are never overwritten while the plan still reads them. A table bucketed
    on a single key keeps its bucketing, and its side of the anti-join is read
    bucket by bucket instead of being shuffled.
    """
    current = spark.table(name)
    columns = current.columns
    if check_unique:
        _assert_unique(updates, keys, "incoming rows")
    incoming = updates.select(*columns)
    cond = [current[k] == incoming[k] for k in keys]
    untouched = current.join(incoming, cond, "left_anti")
    merged = untouched.unionByName(incoming)
    bucket_by, buckets = _bucketing(spark, name)
    staging = f"{name}_v{uuid.uuid4().hex[:12]}"
    _table_writer(merged, new_path, bucket_by, buckets).saveAsTable(staging)
    spark.sql(f"DROP TABLE {staging}")
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{new_path}'")
    spark.catalog.refreshTable(name)
    return spark.table(name)


def _bucketing(spark: SparkSession, name: str) -> tuple[str | None, int | None]:
    """The single bucket column and bucket count of a catalog table, if it is bucketed on one key."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
    info = {r.col_name: r.data_type for r in rows}
    cols, num = info.get("Bucket Columns"), info.get("Num Buckets")
    if not cols or not num:
        return None, None
    names = [c.strip().strip("`") for c in cols.strip("[]").split(",")]
    return (names[0], int(num)) if len(names) == 1 else (None, None)


def _assert_unique(df: DataFrame, keys: Sequence[str], what: str) -> None:
    dup = df.groupBy(*keys).count().filter(F.col("count") > 1).limit(1).count()
    if dup:
        raise ValueError(f"{what} repeat a key of {list(keys)}")


def replace_table(df: DataFrame, path: str) -> None:
    """Drop and rebuild the table at ``path`` from ``df``."""
    overwrite_parquet(df, path)


def row_count(df: DataFrame, name: str = "rows") -> DataFrame:
    """A one-row frame with the number of rows (a partial then final count, never a collect)."""
    return df.agg(F.count(F.lit(1)).alias(name))
