"""Publishing: the gated staging → mart run, the mart split by type, raw compaction and the
end-to-end scheduled run."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.bookings import STAGING_SUITE
from quayside.config import APPROVED_TYPES, RAW_COLUMNS, STAGING_SCHEMA
from quayside.operators.quality import gate_decision, quality_report
from quayside.plans.ingest import LoadResult, ingest_new_files
from quayside.plans.staging import BUILD_MART_SQL, build_mart, build_staging
from quayside.sources.tables import Landing
from quayside.sources.warehouse import (
    MART_TABLE,
    QUALITY_TABLE,
    QUARANTINED_BOOKINGS,
    STAGING_TABLE,
    Warehouse,
)


class GateFailed(RuntimeError):
    """Raised by a scheduled run when an error-severity check fails; the old mart stays."""


@dataclass
class PublishResult:
    published: bool
    blocking_checks: list
    report: DataFrame
    mart: DataFrame


def gated_publish(wh: Warehouse, staging: DataFrame | None = None) -> PublishResult:
    """Rebuilds staging, checks it, and replaces the mart only if no error check fails.

    Staging is written first and the checks read what was written, so the report describes the
    stored table. The report is saved. Only the one-row gate decision reaches the driver. The mart
    is replaced by committing a new version, so readers see either the previous mart or the new one;
    on a failed gate the previous mart simply stays current.
    """
    return _publish_if_sound(wh, _store_staging(wh, staging))


def _store_staging(wh: Warehouse, staging: DataFrame | None = None) -> DataFrame:
    wh.replace_table(STAGING_TABLE, staging if staging is not None else build_staging(wh.committed_raw_bookings()))
    return wh.read_table(STAGING_TABLE, STAGING_SCHEMA)


def _publish_if_sound(wh: Warehouse, stored: DataFrame) -> PublishResult:
    wh.replace_table(QUALITY_TABLE, quality_report(stored, STAGING_SUITE))
    report = wh.read_table(QUALITY_TABLE)
    decision = gate_decision(report).collect()[0]
    if decision["publish"]:
        wh.replace_table(MART_TABLE, build_mart(stored))
    mart = wh.read_table(MART_TABLE, STAGING_SCHEMA)
    return PublishResult(bool(decision["publish"]), list(decision["blocking_checks"]), report, mart)


def quarantine_reason(booking_id: Column, type_: Column) -> Column:
    """Why a cleaned row cannot be published: it has no usable id, or its type is not approved. Otherwise NULL."""
    return F.when(booking_id.isNull(), "no_booking_id").when(~type_.isin(*APPROVED_TYPES), "unapproved_type")


def publish_after_quarantine(wh: Warehouse) -> PublishResult:
    """Rebuilds staging, sets bookings without a usable id or type aside, and publishes the others if they pass.

    The bookings set aside go to ``QUARANTINED_BOOKINGS`` with the ``reason``. They are left out
    altogether: no older version takes their place. The checks run on the remaining rows only.
    """
    judged = _store_staging(wh).withColumn("reason", quarantine_reason(F.col("booking_id"), F.col("type")))
    wh.replace_table(QUARANTINED_BOOKINGS, judged.filter(F.col("reason").isNotNull()))
    return _publish_if_sound(wh, judged.filter(F.col("reason").isNull()).drop("reason"))


def publish_by_type(wh: Warehouse, mart: DataFrame, name: str = "marts/marts_bookings_by_type") -> DataFrame:
    """Writes the mart to a folder with one subfolder per booking type and commits it atomically.

    The folder name is derived from the type, but folder names cannot carry every string (an empty
    type has no folder name of its own), so the exact ``type`` also stays in the data files and is
    what readers get back.
    """
    # A type can hold most of the mart, so partitions of a type are split where they grow large.
    out = mart.withColumn("type_part", F.col("type")).hint("rebalance", "type_part")
    location = wh.replace_table(name, out, partition_by=["type_part"])
    return wh.spark.read.parquet(location).drop("type_part").select(*STAGING_SCHEMA.fieldNames())


def compact_raw(wh: Warehouse) -> DataFrame:
    """Rewrites the valid raw rows of committed loads into fewer, larger files and returns the whole raw table.

    There is one folder per UTC load date. Rows are range-partitioned on (load date, file, position) so
    a date holding a large share of rows is split across tasks instead of landing in one. Every row is
    kept, repeats and withdrawn files included. The new files take the place of the old ones in one commit; loads that are
    still being written, or never finished, stay where they are.
    """
    order = ["load_date", "source_file", "src_pos"]
    rows = wh.committed(wh.raw_bookings()).select(*RAW_COLUMNS).withColumn("load_date", F.to_date("loaded_at"))
    laid_out = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    wh.replace_compacted(laid_out, partition_by=["load_date"])
    return wh.raw_bookings()


def next_load_time(wh: Warehouse) -> dt.datetime:
    """A load time later than every stored load time and not before now, whatever zone this host is in."""
    latest = wh.raw_records().agg(F.unix_micros(F.max("loaded_at"))).first()[0]
    now = dt.datetime.now(dt.timezone.utc)
    if latest is None:
        return now
    return max(now, dt.datetime.fromtimestamp(0, dt.timezone.utc) + dt.timedelta(microseconds=latest, seconds=1))


def scheduled_run(wh: Warehouse, landing: Landing, raise_on_failure: bool = False) -> tuple[LoadResult, PublishResult]:
    """One scheduled run: create layers, load and commit new files, rebuild staging, check it and
    publish the mart if the gate passes. Staging, checks and publishing run even without new files.
    With ``raise_on_failure`` a failed gate stops the chain with :class:`GateFailed`."""
    wh.create_layers()
    load = ingest_new_files(wh, landing, loaded_at=next_load_time(wh))
    result = gated_publish(wh)
    if raise_on_failure and not result.published:
        raise GateFailed(", ".join(result.blocking_checks))
    return load, result


# --- DuckDB statement of the mart after a quarantine, over the snapshot tables as views (used by the tests) ---

# With unusable ids and types gone, and prices and ids clean by construction, only an empty rest fails.
PUBLISH_AFTER_QUARANTINE_SQL = f"""
SELECT * FROM ({BUILD_MART_SQL})
WHERE booking_id IS NOT NULL AND type IN ({", ".join(f"'{t}'" for t in APPROVED_TYPES)})
"""
