"""Session settings and the shared work folder."""

import datetime as dt

from pyspark.sql import functions as F

from strata.functions.dates import ts_lit
from strata.session import prepare, run_folder, shared_root


def test_shared_root_comes_from_the_checkpoint_setting(spark):
    root = shared_root(spark)
    assert root == spark.sparkContext.getCheckpointDir().rstrip("/")
    a, b = run_folder(spark, "job"), run_folder(spark, "job")
    assert a != b and a.startswith(root + "/strata/job/")


def test_prepare_pins_utc(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        prepare(spark)
        assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_naive_literals_are_utc_wall_clock(spark):
    row = spark.range(1).select(F.date_format(ts_lit(dt.datetime(2024, 7, 1)), "yyyy-MM-dd HH:mm:ss").alias("t")).first()
    assert row.t == "2024-07-01 00:00:00"


def test_long_file_lists_are_looked_up_by_few_tasks(spark, tmp_path):
    paths = [f"{tmp_path}/{i}" for i in range(40)]
    for path in paths:
        spark.range(1).write.parquet(path)
    sc = prepare(spark).sparkContext
    sc.setJobGroup("listing", "")
    spark.read.schema("id long").parquet(*paths)
    sc.setJobGroup("other", "")
    status = sc.statusTracker()
    stages = [status.getStageInfo(s) for job in status.getJobIdsForGroup("listing") for s in status.getJobInfo(job).stageIds]
    assert stages and sum(stage.numTasks for stage in stages) <= 2 * sc.defaultParallelism
