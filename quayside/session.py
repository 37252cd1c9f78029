"""Session helpers: the shared scratch folder and settings every job relies on."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

LISTING_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
LISTING_TASKS = 128


def ensure_utc(spark: SparkSession) -> None:
    """Pins the session time zone to UTC; load times and calendar dates are UTC instants."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def bound_listing(spark: SparkSession) -> None:
    """Lets Spark look up the files that a reader names in at most ``LISTING_TASKS`` tasks from now on.

    By default it starts a task for each file, up to 10,000, which takes far longer than the look-up itself. A
    stream looks up its files with every micro-batch, so the setting stays.
    """
    if int(spark.conf.get(LISTING_SETTING)) > LISTING_TASKS:
        spark.conf.set(LISTING_SETTING, LISTING_TASKS)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep intermediate tables write there, so executors on any host see
    the same files. Only a local session, as in tests, may do without it: a fresh folder is then
    created and registered. On a cluster a missing setting is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("Set spark.checkpoint.dir to a folder that all hosts share")
        root = tempfile.mkdtemp(prefix="quayside-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared checkpoint root for one run of one job."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, purpose: str, rows_per_file: int = 0) -> DataFrame:
    """Writes ``df`` once as Parquet in a new shared folder and returns the stored table.

    This cuts lineage: later steps read only the columns they need from storage, also after an
    executor is lost, and values that depend on how rows were partitioned stay fixed. ``rows_per_file``
    is for rows of megabytes: Parquet holds a hundred rows before it first looks at their size.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def arrow_batches(spark: SparkSession, rows: int) -> Iterator[None]:
    """Python functions that run within get at most ``rows`` rows at once."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, rows)
    try:
        yield
    finally:
        spark.conf.set(setting, before)
