"""Continuous loading: landing-folder arrivals → the batch load, one micro-batch at a time.

The stream carries file arrivals (listing rows: path, size, modification time). Each micro-batch
runs the same load as the batch job through ``foreachBatch``: its files are anti-joined with the
ledger, parsed, routed, appended to the raw tables under a fresh batch id and recorded in the
ledger last. Progress lives in the checkpoint; a replayed micro-batch finds its committed files in
the ledger and adds nothing, and a micro-batch interrupted before its ledger write stays invisible
and is loaded again. Arrival order does not matter, so files with old modification times are
loaded like any other.

Two feeds follow the load's own outputs: the files of committed loads, from which route counts and
hourly landing counts are made, and the files that loads refused. Neither keeps state between micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from quayside.config import LISTING_SCHEMA
from quayside.operators.dedup import latest_per_key
from quayside.plans.ingest import ingest_listed, load_files
from quayside.session import bound_listing
from quayside.sources.landing import BINARY_FILES, as_listing, new_files, plain_folder
from quayside.sources.tables import Landing
from quayside.sources.warehouse import LEDGER_SCHEMA, MANIFEST_SCHEMA, REJECTED_SCHEMA, Warehouse

COMMITTED_FILES, ALERTS = "reports/committed_files", "reports/malformed_alerts"


def arrivals(spark: SparkSession, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    """Streaming DataFrame of listing rows appended (as Parquet files) to ``folder``."""
    reader = spark.readStream.schema(LISTING_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def start_ingest(
    wh: Warehouse, landing: Landing, arrived: DataFrame, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Starts the continuous load of arriving files."""

    def load_micro_batch(batch: DataFrame, epoch_id: int) -> None:
        fresh = new_files(batch, wh.ledger(), landing.landing_dir).select("file_path", "format")
        if fresh.isEmpty():
            return
        load_files(wh, landing, fresh)

    writer = arrived.writeStream.foreachBatch(load_micro_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 minutes")
    return writer.start()


def start_folder_ingest(
    wh: Warehouse, folder: str, checkpoint: str, files_per_trigger: int | None = None, available_now: bool = True
) -> StreamingQuery:
    """Watches a real folder and loads each file once as it appears, also across restarts.

    Only names, sizes and times are streamed; a micro-batch then opens the files that are not in the
    ledger. Files count however old they are. A file rewritten under its name is not loaded again. A
    folder-style Parquet dataset has to be moved into place whole, as it is loaded with its first part.
    """
    bound_listing(wh.spark)
    reader = wh.spark.readStream.format("binaryFile").schema(BINARY_FILES).option("recursiveFileLookup", True)
    # By default files a week older than the newest are passed over.
    reader = reader.option("maxFileAge", "36500d")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    found = reader.load(folder).select("path", "modificationTime", "length")

    def load_micro_batch(batch: DataFrame, epoch_id: int) -> None:
        listing = as_listing(batch, folder)
        if not new_files(listing, wh.ledger(), plain_folder(folder)).isEmpty():
            ingest_listed(wh, folder, listing)

    writer = found.writeStream.foreachBatch(load_micro_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 minutes")
    return writer.start()


def start_commit_feed(wh: Warehouse, checkpoint: str) -> StreamingQuery:
    """Adds the files of newly committed loads, with their record counts, to :func:`committed_files`.

    Only the ledger is streamed. A load writes its manifest before its ledger entries, so each micro-batch
    looks up the manifest of the loads it brings, and nothing has to wait in the stream's state, however late
    a load commits.
    """

    def look_up(batch: DataFrame, epoch_id: int) -> None:
        entries = batch.select(F.col("filename").alias("file_path"), "batch_id").dropna()
        loads = [r["batch_id"] for r in entries.select("batch_id").distinct().collect()]
        if loads:
            counted = wh.load_manifest(loads).join(entries, ["file_path", "batch_id"], "left_semi")
            counted.select(*MANIFEST_SCHEMA.fieldNames()).write.mode("append").parquet(f"{wh.root}/{COMMITTED_FILES}")

    entries = wh.spark.readStream.schema(LEDGER_SCHEMA).parquet(wh.ledger_path)
    return _until_caught_up(entries, look_up, checkpoint)


def committed_files(wh: Warehouse) -> DataFrame:
    """Manifest rows of all committed files that the feed has seen, each file as loaded last.

    A micro-batch that is run again adds the same rows a second time; they count once.
    """
    rows = _appended(wh, COMMITTED_FILES, MANIFEST_SCHEMA)
    return latest_per_key(rows, ["file_path"], ["loaded_at", "batch_id"])


def start_alert_feed(wh: Warehouse, checkpoint: str) -> StreamingQuery:
    """Adds newly refused files to :func:`malformed_file_alerts`."""

    def add(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("append").parquet(f"{wh.root}/{ALERTS}")

    return _until_caught_up(wh.spark.readStream.schema(REJECTED_SCHEMA).parquet(wh.rejected_path), add, checkpoint)


def malformed_file_alerts(wh: Warehouse) -> DataFrame:
    """One alert per refused file with the latest reason, however often loads refuse it."""
    rows = _appended(wh, ALERTS, REJECTED_SCHEMA)
    return latest_per_key(rows, ["file_path"], ["detected_at", "batch_id"]).select("file_path", "reason")


def _until_caught_up(stream: DataFrame, use, checkpoint: str) -> StreamingQuery:
    """Runs ``stream`` until the available input is processed; it goes on from ``checkpoint`` next time."""
    return stream.writeStream.foreachBatch(use).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def _appended(wh: Warehouse, name: str, schema: StructType) -> DataFrame:
    path = f"{wh.root}/{name}"
    wh.spark.createDataFrame([], schema).write.mode("ignore").parquet(path)
    return wh.spark.read.schema(schema).parquet(path)


def file_route_counts(files: DataFrame) -> DataFrame:
    """Valid, duplicate and invalid records of each of :func:`committed_files`."""
    return files.select(F.col("file_path").alias("source_file"), "valid_rows", "duplicate_rows", "invalid_rows")


def hourly_landing_counts(files: DataFrame) -> DataFrame:
    """Files and records per UTC hour of modification time, from :func:`committed_files`. A file arriving days
    late counts in its own hour."""
    records = F.col("valid_rows") + F.col("duplicate_rows") + F.col("invalid_rows")
    return files.groupBy(F.date_trunc("hour", "modified_at").alias("hour_start")).agg(
        F.count(F.lit(1)).cast("bigint").alias("files"), F.sum(records).cast("bigint").alias("records")
    )
