"""Session settings and the shared work folder used by jobs that write tables."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    # Wall-clock timestamps keep their digits only in a UTC session.
    "spark.sql.session.timeZone": "UTC",
    # Re-plan joins and aggregations from measured sizes; split skewed
    # partitions of joins and of rebalanced writes; merge small shuffle
    # partitions up to the advisory size.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    # Streaming state (deduplication keys, running aggregates) lives in
    # RocksDB on local disk instead of the executor heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

#: Files of a long list are looked up by at most this many tasks for each core.
LISTING_TASKS_PER_CORE = 2
_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def build_session(master: str = "local[*]", app_name: str = "strata", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    Times are interpreted in UTC, adaptive execution is on so joins and
    aggregations re-plan from runtime sizes, and the UI stays off.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    settings = {"spark.ui.enabled": "false", "spark.ui.showConsoleProgress": "false", **DEFAULT_CONF, **conf}
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the runtime settings every job relies on.

    Wall-clock timestamps keep their digits only when the session zone is UTC,
    so each job calls this before reading. Long lists of files are looked up by a
    few tasks a core: Spark would start one for each file, and what each task reports
    to the driver is far larger than a file's entry.
    """
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    tasks = LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    if int(spark.conf.get(_LISTING_TASKS)) > tasks:
        spark.conf.set(_LISTING_TASKS, str(tasks))
    return spark


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Change session settings for a while."""
    before = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def shared_root(spark: SparkSession) -> str:
    """The cluster-visible folder named by ``spark.checkpoint.dir``.

    It is read from the session. Only when nothing is configured and Spark
    runs in local mode is a local folder created and registered; on a cluster
    an unset checkpoint directory is an error, since executors cannot share a
    machine-local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="strata-checkpoints-"))
    return sc.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared root for one run of ``job``."""
    return f"{shared_root(spark)}/strata/{job}/{uuid.uuid4().hex}"
