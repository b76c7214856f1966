"""People records dropped as CSV files into a landing folder.

The ingest streams the folder: every new file is read once (the checkpoint
remembers which), its header line skipped, each row tagged with the file's
base name and the ingest time, and each micro-batch written idempotently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.csvline import csv_field_count, parse_people_line
from strata.functions.dates import with_ingest_time
from strata.operators.conform import with_path_basename
from strata.operators.publish import publish_tables, read_published
from strata.session import prepare, settings
from strata.sources.files import read_table
from strata.sources.messages import stream_csv
from strata.streaming.sinks import BatchWriter, drain, read_batches, start_append
from strata.schemas import PEOPLE_SCHEMA

PEOPLE_COLUMNS = ["Name", "Age", "Country", "fileName", "current_timestamp"]
PEOPLE_TABLE_SCHEMA = T.StructType(list(PEOPLE_SCHEMA.fields) + [
    T.StructField("fileName", T.StringType()),
    T.StructField("current_timestamp", T.TimestampType()),
])

#: Settings while a folder of many small files is drained.
SMALL_FILES = {
    # Up to this many files of a micro-batch are looked up without a Spark job, whose results would go to the driver.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
    # Where the blocks of such files lie doesn't matter.
    "spark.sql.sources.ignoreDataLocality": "true",
    # The list of all files read so far is written anew once in this many micro-batches. At Spark's 10, a long
    # backlog would spend more and more of its time on that.
    "spark.sql.streaming.fileSource.log.compactInterval": "100",
}


def people_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows of new CSV files with ``fileName`` (base name, URL-encoded) and ``current_timestamp``.

    The ingest time is the micro-batch's time, the same for all rows of a batch.
    """
    prepare(spark)
    rows = stream_csv(spark, source_dir, PEOPLE_SCHEMA, header=True, max_files_per_trigger=max_files_per_trigger)
    rows = with_ingest_time(with_path_basename(rows, "fileName"), "current_timestamp")
    return rows.select(*PEOPLE_COLUMNS)


def start_csv_ingest(spark: SparkSession, source_dir: str, target: str, checkpoint: str,
                     max_files_per_trigger: int | None = None, trigger: str = "availableNow"):
    """Start appending new CSV files' rows to ``target``; returns the running query."""
    return start_append(people_stream(spark, source_dir, max_files_per_trigger), BatchWriter(target), checkpoint,
                        trigger=trigger, interval="10 seconds")


def ingest_csv_folder(spark: SparkSession, source_dir: str, target: str, checkpoint: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Drain every unseen file of ``source_dir`` into ``target`` and return the whole table.

    Rerunning with the same checkpoint reads only files that landed since;
    a fresh checkpoint must come with a fresh target (it replays everything).
    """
    with settings(spark, SMALL_FILES):
        drain(start_csv_ingest(spark, source_dir, target, checkpoint, max_files_per_trigger))
    return read_people(spark, target)


def ingest_csv_stream(spark: SparkSession, source_dir: str, target: str, checkpoint: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest the CSV files of ``source_dir`` into ``target`` (rows, file name, ingest time); see ``ingest_csv_folder``."""
    return ingest_csv_folder(spark, source_dir, target, checkpoint, max_files_per_trigger)


def read_people(spark: SparkSession, target: str) -> DataFrame:
    return read_batches(spark, target, PEOPLE_TABLE_SCHEMA).select(*PEOPLE_COLUMNS)


def country_counts_stream(spark: SparkSession, source_dir: str, target: str, checkpoint: str) -> DataFrame:
    """Running people counts per country, kept by a streaming aggregation.

    State is one row per country; each micro-batch publishes the complete
    counts under ``target``, and readers keep the previous ones until then.
    Returns the published counts after draining the folder.
    """
    rows = people_stream(spark, source_dir)
    counts = rows.groupBy("Country").agg(F.count(F.lit(1)).alias("people"), F.count("Age").alias("with_age"),
                                         F.avg("Age").alias("avg_age"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        publish_tables(spark, target, {"country_counts": lambda: batch})

    query = (counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
             .foreachBatch(publish).trigger(availableNow=True).start())
    drain(query)
    return read_published(spark, target, "country_counts")


def csv_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bad lines of the landed-lines table ``csv_drops`` (see ``bad_lines``)."""
    prepare(spark)
    return bad_lines(read_table(spark, data_dir, "csv_drops"))


def bad_lines(lines: DataFrame) -> DataFrame:
    """Landed lines that do not fit the people schema.

    ``lines`` has ``file_name``, ``line_number`` and ``line``. Each file's
    first line (the header) and empty lines are skipped. A line with other
    than three fields is ``fields``; one whose age is not a whole number in
    int range (empty included) is ``age``. Fields split on commas outside
    double quotes, the same rule the CSV reader applies.
    """
    body = lines.filter((F.col("line_number") != 1) & (F.col("line") != ""))
    age = parse_people_line(F.col("line"))["Age"]
    problem = F.when(csv_field_count(F.col("line")) != 3, "fields").when(age.isNull(), "age")
    return (body.select("file_name", "line_number", "line", problem.alias("problem"))
            .filter(F.col("problem").isNotNull()))
