"""The layered warehouse: raw, staging and mart tables as Parquet folders under one root.

Layout under ``root``:

* ``raw/records`` — every loaded record, partitioned by ``route`` and ``batch_id``. The partitions
  ``route=valid``, ``route=duplicate`` and ``route=invalid`` are the three raw tables; one load writes
  all three in a single job and each load's rows live in their own ``batch_id`` folders.
* ``raw/processed_files`` — the file ledger ``(filename, batch_id, processed_at)``, appended after the
  raw rows of a load. It is the commit record: raw rows count only if their batch is in it.
* ``raw/rejected_files`` — quarantine list of landed files a load refused, with the reason.
* ``raw/load_manifest`` — one row per accepted file of a load: its listed modification time and
  record counts per route. Written before the ledger, so it counts only for committed batches.
* ``<layer>/<table>/<version>`` — tables replaced in full (staging, mart, quality report). Each
  replacement writes a new version folder and then appends one row to ``_commits``; readers take the
  latest committed version, so they see the old or the new content, never a mix.

An existing warehouse kept elsewhere (or given as DataFrames) can be attached as *seed* tables:
reads then cover the seed rows plus everything written under ``root``.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.config import LEDGER_SCHEMA, RAW_COLUMNS, RAW_SCHEMA, VALID

RECORDS_SCHEMA = T.StructType(list(RAW_SCHEMA.fields) + [T.StructField("route", T.StringType())])
REJECTED_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("batch_id", T.StringType()),
        T.StructField("detected_at", T.TimestampType()),
    ]
)
MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("modified_at", T.TimestampType()),
        T.StructField("valid_rows", T.LongType()),
        T.StructField("duplicate_rows", T.LongType()),
        T.StructField("invalid_rows", T.LongType()),
        T.StructField("batch_id", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)
COMMITS_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("committed_at", T.TimestampType()),
        T.StructField("version", T.LongType()),
    ]
)


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def new_batch_id(ts: dt.datetime | None = None) -> str:
    """A load-attempt id: UTC time to the second plus a random suffix, sortable by time."""
    ts = ts or utc_now()
    return f"{ts.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:8]}"


class Warehouse:
    def __init__(
        self,
        spark: SparkSession,
        root: str,
        seed_raw_bookings: DataFrame | None = None,
        seed_raw_rejects: DataFrame | None = None,
        seed_ledger: DataFrame | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self._seed_raw_bookings = seed_raw_bookings
        self._seed_raw_rejects = seed_raw_rejects
        self._seed_ledger = seed_ledger

    # --- locations ----------------------------------------------------------------------------

    @property
    def records_path(self) -> str:
        return f"{self.root}/raw/records"

    @property
    def ledger_path(self) -> str:
        return f"{self.root}/raw/processed_files"

    @property
    def rejected_path(self) -> str:
        return f"{self.root}/raw/rejected_files"

    @property
    def manifest_path(self) -> str:
        return f"{self.root}/raw/load_manifest"

    @property
    def commits_path(self) -> str:
        return f"{self.root}/_commits"

    # --- setup --------------------------------------------------------------------------------

    def create_layers(self) -> "Warehouse":
        """Creates every table folder if absent; running it again changes nothing."""
        empty = self.spark.createDataFrame
        empty([], RECORDS_SCHEMA).write.mode("ignore").partitionBy("route", "batch_id").parquet(self.records_path)
        empty([], LEDGER_SCHEMA).write.mode("ignore").parquet(self.ledger_path)
        empty([], REJECTED_SCHEMA).write.mode("ignore").parquet(self.rejected_path)
        empty([], MANIFEST_SCHEMA).write.mode("ignore").partitionBy("batch_id").parquet(self.manifest_path)
        empty([], COMMITS_SCHEMA).write.mode("ignore").parquet(self.commits_path)
        return self

    # --- raw layer ----------------------------------------------------------------------------

    def raw_records(self) -> DataFrame:
        """All raw rows with their ``route``, committed or not, as stored (repeats included).

        Valid rows of compacted loads are read from the compacted table instead of the load's own files. The
        loads are named in the filter, so Spark leaves their folders out before it opens any file.
        """
        stored = self._loaded_records()
        compacted = self.read_table(COMPACTED_TABLE)
        if compacted is None:
            return stored
        moved = [r["batch_id"] for r in self.read_table(COMPACTED_BATCHES).collect()]
        return stored.where((F.col("route") != VALID) | ~F.col("batch_id").isin(moved)).unionByName(
            compacted.select(*RAW_COLUMNS, F.lit(VALID).alias("route"))
        )

    def replace_compacted(self, rows: DataFrame, partition_by: list[str]) -> None:
        """Makes ``rows``, the valid rows of whole committed loads, take the place of those loads' own files."""
        table = self._write_version(COMPACTED_TABLE, rows, partition_by)
        batches = self.spark.read.parquet(table).select("batch_id").distinct()
        self._commit({COMPACTED_TABLE: table, COMPACTED_BATCHES: self._write_version(COMPACTED_BATCHES, batches, None)})

    def _loaded_records(self) -> DataFrame:
        written = self.spark.read.schema(RECORDS_SCHEMA).parquet(self.records_path).select(*RAW_COLUMNS, "route")
        if self._seed_raw_bookings is not None:
            written = written.unionByName(self._seed_raw_bookings.select(*RAW_COLUMNS, F.lit(VALID).alias("route")))
        if self._seed_raw_rejects is not None:
            written = written.unionByName(self._seed_raw_rejects.select(*RAW_COLUMNS, "route"))
        return written

    def raw_bookings(self) -> DataFrame:
        """The valid raw table as stored."""
        return self.raw_records().filter(F.col("route") == VALID).select(*RAW_COLUMNS)

    def raw_rejects(self) -> DataFrame:
        """The duplicate and invalid raw tables as stored, with ``route``."""
        return self.raw_records().filter(F.col("route") != VALID).select("route", *RAW_COLUMNS)

    def ledger(self) -> DataFrame:
        written = self.spark.read.schema(LEDGER_SCHEMA).parquet(self.ledger_path)
        if self._seed_ledger is not None:
            written = written.unionByName(self._seed_ledger.select(*LEDGER_SCHEMA.fieldNames()))
        return written

    def committed_batches(self) -> DataFrame:
        return self.ledger().select("batch_id").filter(F.col("batch_id").isNotNull()).distinct()

    def committed(self, df: DataFrame) -> DataFrame:
        """Rows of ``df`` whose batch is recorded in the ledger (a semi join on batch_id)."""
        return df.join(self.committed_batches(), "batch_id", "left_semi")

    def committed_raw_bookings(self, distinct: bool = False) -> DataFrame:
        """Valid raw rows of committed loads but for withdrawn files; ``distinct`` collapses exact repeated appends."""
        rows = self.committed(self.raw_bookings())
        withdrawn = self.read_table(WITHDRAWN_FILES)
        if withdrawn is not None:
            rows = rows.join(withdrawn, ["source_file", "batch_id"], "left_anti")
        rows = rows.select(*RAW_COLUMNS)
        return rows.dropDuplicates(["batch_id", "source_file", "src_pos"]) if distinct else rows

    def append_raw(self, routed: DataFrame) -> None:
        """Appends routed rows (raw columns plus ``route``) to the three raw tables in one job."""
        routed.select(*RAW_COLUMNS, "route").write.mode("append").partitionBy("route", "batch_id").parquet(
            self.records_path
        )

    def record_files(self, files: DataFrame, batch_id: str, processed_at: dt.datetime) -> None:
        """Appends ``files`` (one ``filename`` column) to the ledger under ``batch_id``.

        As for the other file lists, only the short finished list goes to one task.
        """
        files.select(
            "filename", F.lit(batch_id).alias("batch_id"), F.lit(processed_at).cast("timestamp").alias("processed_at")
        ).repartition(1).write.mode("append").parquet(self.ledger_path)

    def rejected_files(self) -> DataFrame:
        return self.spark.read.schema(REJECTED_SCHEMA).parquet(self.rejected_path)

    def record_rejections(self, rejected: DataFrame, batch_id: str, detected_at: dt.datetime) -> None:
        rejected.select(
            "file_path", "reason", F.lit(batch_id).alias("batch_id"), F.lit(detected_at).cast("timestamp").alias("detected_at")
        ).repartition(1).write.mode("append").parquet(self.rejected_path)

    def record_manifest(self, manifest: DataFrame) -> None:
        rows = manifest.select(*MANIFEST_SCHEMA.fieldNames()).repartition(1)
        rows.write.mode("append").partitionBy("batch_id").parquet(self.manifest_path)

    def load_manifest(self, batches: list[str] | None = None) -> DataFrame:
        """Per-file load counts of committed batches, or of the given ones, whose files alone are then read."""
        rows = self.spark.read.schema(MANIFEST_SCHEMA).parquet(self.manifest_path).select(*MANIFEST_SCHEMA.fieldNames())
        return self.committed(rows) if batches is None else rows.where(F.col("batch_id").isin(batches))

    # --- tables replaced in full ----------------------------------------------------------------

    def replace_table(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Writes ``df`` as a new version of table ``name`` and commits it; returns its location."""
        location = self._write_version(name, df, partition_by)
        self._commit({name: location})
        return location

    def replace_tables(self, tables: dict[str, DataFrame]) -> None:
        """Replaces several tables in one commit, so that readers see all of them new or none."""
        self._commit({name: self._write_version(name, df, None) for name, df in tables.items()})

    def _write_version(self, name: str, df: DataFrame, partition_by: list[str] | None) -> str:
        location = f"{self.root}/{name}/v{utc_now().strftime('%Y%m%dT%H%M%S%f')}-{uuid.uuid4().hex[:8]}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(location)
        return location

    def _commit(self, locations: dict[str, str]) -> None:
        """Makes the given locations current, all at once."""
        now = utc_now()
        version = int(now.timestamp() * 1_000_000)
        rows = [(name, location, now, version) for name, location in locations.items()]
        self.spark.createDataFrame(rows, COMMITS_SCHEMA).coalesce(1).write.mode("append").parquet(self.commits_path)

    def replace_buckets(self, name: str, df: DataFrame, buckets: list[int], gathered: bool = False) -> None:
        """Replaces only the given buckets of table ``name``; ``df`` holds their rows and the column ``bucket``.

        Tasks get about equal amounts: small buckets share one, and a large one is written by several. With
        ``gathered`` the rows are already partitioned so, and are written as they are.
        """
        location = self._write_version(name, df if gathered else df.hint("rebalance", "bucket"), ["bucket"])
        filled = self.spark.read.schema(df.schema).parquet(location).select("bucket").distinct().collect()
        filled = {r["bucket"] for r in filled}
        self._commit({f"{name}/bucket={b}": f"{location}/bucket={b}" if b in filled else "" for b in buckets})

    def _buckets(self, name: str) -> dict[int, tuple[str, int]]:
        """Location and version of each bucket of ``name``. The location of an empty bucket is empty."""
        commits = self.spark.read.schema(COMMITS_SCHEMA).parquet(self.commits_path)
        own = commits.filter(F.col("table_name").startswith(f"{name}/bucket="))
        latest = own.groupBy("table_name").agg(F.max_by("location", "version").alias("location"), F.max("version").alias("version"))
        return {int(r["table_name"].rpartition("=")[2]): (r["location"], r["version"]) for r in latest.collect()}

    def buckets_behind(self, name: str, source: str) -> list[int]:
        """The buckets of table ``source`` that have changed since ``name`` last took them over."""
        own = self._buckets(name)
        return sorted(b for b, (_, version) in self._buckets(source).items() if b not in own or own[b][1] < version)

    def read_buckets(self, name: str, schema: T.StructType, buckets: list[int] | None = None) -> DataFrame | None:
        """The current rows of the given buckets, by default of all; None if the table was never written."""
        current = self._buckets(name)
        if not current:
            return None
        wanted = current if buckets is None else buckets
        locations = [current[b][0] for b in wanted if b in current and current[b][0]]
        return self.spark.read.schema(schema).parquet(*locations) if locations else self.spark.createDataFrame([], schema)

    def table_location(self, name: str) -> str | None:
        """Location of the latest committed version of ``name``, or None if it was never written."""
        rows = (
            self.spark.read.schema(COMMITS_SCHEMA)
            .parquet(self.commits_path)
            .filter(F.col("table_name") == name)
            .orderBy(F.col("version").desc())
            .limit(1)
            .collect()
        )
        return rows[0]["location"] if rows else None

    def read_table(self, name: str, schema: T.StructType | None = None) -> DataFrame | None:
        location = self.table_location(name)
        if location is None:
            return None if schema is None else self.spark.createDataFrame([], schema)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(location)


STAGING_TABLE = "staging/stg_bookings"
MART_TABLE = "marts/marts_bookings"
QUALITY_TABLE = "staging/quality_report"
QUARANTINE_TABLE = "raw/quarantined_ids"
QUARANTINED_BOOKINGS = "staging/quarantined_bookings"
WITHDRAWN_FILES = "raw/withdrawn_files"
WITHDRAWAL_CHANGES = "reports/withdrawal_changes"
COMPLETE_TABLE = "marts/complete_bookings"
PREFLIGHT_TABLE = "reports/preflight"
COMPACTED_TABLE = "raw/bookings_compacted"
COMPACTED_BATCHES = "raw/compacted_batches"
CHECK_RESULTS = "staging/check_results"
LINEAGE_TABLE = "staging/stg_bookings_lineage"
