"""Continuous staging: raw rows read as a stream, upserted into the stored staging table.

A load writes its raw rows first and its ledger entries last, so rows usually arrive before they
count. Rows of loads that are not in the ledger yet are set aside in a folder of their load, and new
ledger entries start a micro-batch just as new rows do; the folder of a load is read once, when the load is
committed. Each micro-batch cleans the rows that are committed by then and merges them into the stored
staging table: per booking id the newest row by the staging order wins, whichever arrived first, so the
result equals a full rebuild and a replayed micro-batch changes nothing. The table is stored with the
winner's lineage (position and batch) so later rows can be compared exactly.

Staging is kept in buckets, and so is everything made from it. A micro-batch checks only the buckets it
changed and merges their results with those stored for the others. The mart takes over the buckets that
have changed since it was last published, as soon as no error check fails.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from quayside.bookings import STAGING_SUITE
from quayside.config import RAW_COLUMNS, RAW_SCHEMA, STAGING_COLUMNS, STAGING_SCHEMA, VALID
from quayside.operators.quality import gate_decision, merged_report, results_by_part
from quayside.plans.history import LINEAGE_SCHEMA, booking_bucket, upsert_stored_staging
from quayside.plans.staging import build_mart
from quayside.sources.warehouse import CHECK_RESULTS, LEDGER_SCHEMA, LINEAGE_TABLE, MART_TABLE, QUALITY_TABLE, Warehouse, utc_now

WAITING_ROWS = "staging/rows_awaiting_ledger"
WAITING_BATCHES = "staging/batches_awaiting_ledger"
WAITING_SCHEMA = "batch_id string, noted_at timestamp, merged boolean"
#: Loads that aren't committed by then have crashed, and their rows are no longer looked for.
PATIENCE = dt.timedelta(days=90)
RESULTS_SCHEMA = T.StructType().add("check_name", "string").add("value", "string").add("amount", "long")


def raw_rows(spark: SparkSession, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    """Streaming DataFrame of raw booking rows appended (as Parquet files) to ``folder``.

    Where rows carry a ``route``, as in the raw layer of a warehouse, only valid ones are read.
    """
    reader = spark.readStream.schema(T.StructType([*RAW_SCHEMA, T.StructField("route", T.StringType())]))
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder).where(F.coalesce("route", F.lit(VALID)) == VALID).select(*RAW_COLUMNS)


def _ledger_entries(wh: Warehouse) -> DataFrame:
    """New ledger entries as empty raw rows: they only start a micro-batch."""
    entries = wh.spark.readStream.schema(LEDGER_SCHEMA).parquet(wh.ledger_path)
    return entries.select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in RAW_SCHEMA])


class WaitingRows:
    """Rows of loads that the ledger doesn't hold yet, in one folder for each load."""

    def __init__(self, wh: Warehouse):
        self.spark = wh.spark
        self.rows, self.batches = f"{wh.root}/{WAITING_ROWS}", f"{wh.root}/{WAITING_BATCHES}"
        self.spark.createDataFrame([], RAW_SCHEMA).write.mode("ignore").partitionBy("batch_id").parquet(self.rows)
        self.spark.createDataFrame([], WAITING_SCHEMA).write.mode("ignore").parquet(self.batches)

    def add(self, rows: DataFrame) -> None:
        rows.write.mode("append").partitionBy("batch_id").parquet(self.rows)
        self._note(rows.select("batch_id").distinct(), merged=False)

    def due(self, committed: DataFrame) -> list[str]:
        """The loads that have been committed since their rows were set aside."""
        noted = self.spark.read.schema(WAITING_SCHEMA).parquet(self.batches).groupBy("batch_id")
        open_ = noted.agg(F.bool_or("merged").alias("merged"), F.max("noted_at").alias("noted_at")).where(
            ~F.col("merged") & (F.col("noted_at") > F.lit(utc_now() - PATIENCE))
        )
        return [r["batch_id"] for r in open_.join(committed, "batch_id", "left_semi").collect()]

    def of(self, batches: list[str]) -> DataFrame:
        return self.spark.read.schema(RAW_SCHEMA).parquet(self.rows).where(F.col("batch_id").isin(batches)).select(*RAW_COLUMNS)

    def close(self, batches: list[str]) -> None:
        self._note(self.spark.createDataFrame([(b,) for b in batches], "batch_id string"), merged=True)

    def _note(self, batches: DataFrame, merged: bool) -> None:
        noted = batches.select("batch_id", F.lit(utc_now()).alias("noted_at"), F.lit(merged).alias("merged"))
        noted.coalesce(1).write.mode("append").parquet(self.batches)


def start_staging(
    wh: Warehouse, rows: DataFrame, checkpoint: str, report: bool = False, publish: bool = False
) -> StreamingQuery:
    """Starts the continuous upsert of committed raw rows into staging.

    ``report`` brings the stored quality report up to date after every micro-batch; ``publish`` also
    updates the mart whenever no error check fails.
    """
    waiting = WaitingRows(wh)

    def merge(batch: DataFrame, epoch_id: int) -> None:
        # The ledger's files are listed here once, so a load that commits meanwhile waits as a whole.
        batches = wh.committed_batches()
        arrived = batch.where("batch_id is not null").select(*RAW_COLUMNS)
        waiting.add(arrived.join(batches, "batch_id", "left_anti").select(*RAW_COLUMNS))
        due = waiting.due(batches)
        committed = arrived.join(batches, "batch_id", "left_semi").select(*RAW_COLUMNS)
        if touched := upsert_stored_staging(wh, committed.union(waiting.of(due)) if due else committed):
            if report or publish:
                update_report(wh, touched)
            if publish:
                publish_changes(wh)
        # Only now, so that a micro-batch that is run again still finds its rows.
        if due:
            waiting.close(due)

    return (
        rows.union(_ledger_entries(wh)).writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start()
    )


def update_report(wh: Warehouse, buckets: list[int]) -> None:
    """Checks the given buckets of staging again and merges their results with those of the others."""
    changed = wh.read_buckets(LINEAGE_TABLE, LINEAGE_SCHEMA, buckets).withColumn("bucket", booking_bucket())
    wh.replace_buckets(CHECK_RESULTS, results_by_part(changed, STAGING_SUITE, "bucket"), buckets)
    wh.replace_table(QUALITY_TABLE, merged_report(wh.read_buckets(CHECK_RESULTS, RESULTS_SCHEMA), STAGING_SUITE))


def publish_changes(wh: Warehouse) -> None:
    """If no error check fails, brings those buckets of the mart up to date in which staging has changed."""
    if gate_decision(wh.read_table(QUALITY_TABLE)).first()["publish"]:
        changed = wh.buckets_behind(MART_TABLE, LINEAGE_TABLE)
        staging = wh.read_buckets(LINEAGE_TABLE, LINEAGE_SCHEMA, changed).select(*STAGING_COLUMNS)
        wh.replace_buckets(MART_TABLE, build_mart(staging).withColumn("bucket", booking_bucket()), changed)


def current_mart(wh: Warehouse) -> DataFrame:
    """The mart as last published by the stream; empty before that."""
    mart = wh.read_buckets(MART_TABLE, STAGING_SCHEMA)
    return wh.spark.createDataFrame([], STAGING_SCHEMA) if mart is None else mart
