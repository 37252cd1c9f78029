"""Runnable jobs: each takes a session and the folder holding the warehouse snapshot tables and
returns the job's result as a DataFrame.

Jobs that change the warehouse (loads, rebuilds, publishing) attach the folder's tables as the
existing state and write under a fresh warehouse root in the shared checkpoint folder, then return
what they wrote, read back from storage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.config import RAW_COLUMNS, STAGING_COLUMNS, STAGING_SCHEMA
from quayside.functions import try_int
from quayside.operators import quality as checks
from quayside.operators.dedup import rank_by_key
from quayside.operators.routing import route_counts as count_routes
from quayside.bookings import NOT_NULL_SEVERITIES, STAGING_SUITE
from quayside.config import APPROVED_TYPES, LANDING_DIR
from quayside.plans import analysis, corrections, history, reports
from quayside.plans.drift import load_value_drift as value_drift
from quayside.plans.ingest import (
    LoadInterrupted,
    backfill_files,
    ingest_in_parts,
    ingest_new_files,
    landed_files_in_ledger,
    load_files,
    preflight_new_files,
    resume_ingest,
)
from quayside.plans.publish import compact_raw, gated_publish, publish_after_quarantine, publish_by_type, scheduled_run
from quayside.plans.staging import build_mart, build_staging, build_staging_audit, clean_raw
from quayside.session import ensure_utc, materialize, scratch_path
from quayside.sources import external
from quayside.sources.landing import (
    conform_parquet_records,
    file_format,
    json_records,
    loadable_files,
    new_files,
    rejected_documents,
)
from quayside.sources.tables import open_landing, open_warehouse, table
from quayside.sources.warehouse import (
    COMPLETE_TABLE,
    MART_TABLE,
    QUALITY_TABLE,
    QUARANTINE_TABLE,
    STAGING_TABLE,
    Warehouse,
    new_batch_id,
    utc_now,
)

# Files of the feed that the withdrawal job takes back begin with this path.
FAULTY_FEED = f"{LANDING_DIR}/booking_data_latam_"
# Cut-off moment for the point-in-time jobs (staging as of, change set, incremental upsert).
AS_OF = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    return table(spark, folder, "raw_bookings")


def _ledger(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "processed_files")


def committed_raw(spark: SparkSession, folder: str, distinct: bool = False) -> DataFrame:
    """Valid raw rows of loads the ledger records; ``distinct`` keeps each stored row once."""
    raw = _raw(spark, folder)
    batches = _ledger(spark, folder).select("batch_id").filter(F.col("batch_id").isNotNull()).distinct()
    rows = raw.join(batches, "batch_id", "left_semi").select(*RAW_COLUMNS)
    return rows.dropDuplicates(["batch_id", "source_file", "src_pos"]) if distinct else rows


def _staging(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Staging with the given columns, by default all."""
    return build_staging(committed_raw(spark, folder), columns or STAGING_COLUMNS)


def _mart(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return build_mart(_staging(spark, folder, *columns))


def _json_records(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    return json_records(table(spark, folder, "landing_json"))


# --- reading landed files ----------------------------------------------------------------------


def scan_json_bookings(spark: SparkSession, folder: str) -> DataFrame:
    return _json_records(spark, folder)


def scan_parquet_bookings(spark: SparkSession, folder: str) -> DataFrame:
    return conform_parquet_records(table(spark, folder, "landing_rows"))


def list_new_files(spark: SparkSession, folder: str) -> DataFrame:
    land = open_landing(spark, folder)
    return new_files(land.listing, _ledger(spark, folder), land.landing_dir).select("file_path", "format", "modified_at")


def reject_malformed_files(spark: SparkSession, folder: str) -> DataFrame:
    land = open_landing(spark, folder)
    fresh = new_files(land.listing, _ledger(spark, folder), land.landing_dir).filter(F.col("format") == "json")
    wh = open_warehouse(spark, folder, with_raw=False)
    refused = rejected_documents(land.json_docs.join(fresh.select("file_path"), "file_path", "left_semi"))
    now = utc_now()
    wh.record_rejections(refused, new_batch_id(now), now)
    return wh.rejected_files().select("file_path", "reason")


# --- JSON analysis -----------------------------------------------------------------------------


def json_booking_analysis(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.json_analysis(_json_records(spark, folder))


def attraction_count(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.attraction_count(_json_records(spark, folder))


def distinct_raw_types(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.distinct_types(_json_records(spark, folder))


def attraction_details(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.attraction_details(_json_records(spark, folder))


def json_field_inventory(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    return analysis.json_field_inventory(table(spark, folder, "landing_json"))


def duplicate_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.duplicate_landed_files(table(spark, folder, "landing_json"))


# --- loading -----------------------------------------------------------------------------------


def ingest_new_files_job(spark: SparkSession, folder: str) -> DataFrame:
    wh = open_warehouse(spark, folder, with_raw=False)
    return ingest_new_files(wh, open_landing(spark, folder)).rows()


def ingest_invalid_first(spark: SparkSession, folder: str) -> DataFrame:
    wh = open_warehouse(spark, folder, with_raw=False)
    return ingest_new_files(wh, open_landing(spark, folder), invalid_first=True).rows()


def preflight_new_files_job(spark: SparkSession, folder: str) -> DataFrame:
    return preflight_new_files(open_warehouse(spark, folder), open_landing(spark, folder))


def route_counts(spark: SparkSession, folder: str) -> DataFrame:
    from quayside.operators.routing import route_counts as counts

    wh = open_warehouse(spark, folder, with_raw=False)
    land = open_landing(spark, folder)
    load = ingest_new_files(wh, land)
    accepted = wh.ledger().filter(F.col("batch_id") == load.batch_id).select(F.col("filename").alias("source_file"))
    return counts(load.rows(), files=accepted)


def backfill_reingest(spark: SparkSession, folder: str) -> DataFrame:
    wh = open_warehouse(spark, folder, with_raw=False)
    land = open_landing(spark, folder)
    return backfill_files(wh, land, landed_files_in_ledger(wh, land)).rows()


def resume_interrupted_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """A load stopped after its raw writes, then rerun: committed rows from the new files."""
    wh = open_warehouse(spark, folder)
    land = open_landing(spark, folder)
    try:
        ingest_new_files(wh, land, stop_after="raw")
    except LoadInterrupted:
        pass
    rerun = resume_ingest(wh, land)
    fresh = wh.ledger().filter(F.col("batch_id") == rerun.batch_id).select(F.col("filename").alias("source_file"))
    return wh.committed(wh.raw_records()).join(fresh, "source_file", "left_semi").select(
        "source_file", "src_pos", "route", "booking_id", "type", "location", "name", "category", "rating", "price"
    )


def bootstrap_from_landing(spark: SparkSession, folder: str) -> DataFrame:
    """First run on an empty warehouse: load every landed file, then build staging from it."""
    ensure_utc(spark)
    land = open_landing(spark, folder)
    wh = Warehouse(spark, scratch_path(spark, "warehouse")).create_layers()
    paths = land.json_docs.select("file_path").unionByName(land.parquet_rows.select("file_path")).distinct()
    files = paths.withColumn("format", file_format(F.col("file_path"))).filter(F.col("format").isNotNull())
    load_files(wh, land, files)
    wh.replace_table(STAGING_TABLE, build_staging(wh.committed_raw_bookings()))
    return wh.read_table(STAGING_TABLE, STAGING_SCHEMA)


# --- staging, mart and checks ------------------------------------------------------------------


def read_committed_raw(spark: SparkSession, folder: str) -> DataFrame:
    return committed_raw(spark, folder, distinct=True)


def build_staging_job(spark: SparkSession, folder: str) -> DataFrame:
    wh = open_warehouse(spark, folder)
    wh.replace_table(STAGING_TABLE, _staging(spark, folder))
    return wh.read_table(STAGING_TABLE, STAGING_SCHEMA)


def build_staging_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    audit = build_staging_audit(committed_raw(spark, folder))
    audit.createOrReplaceTempView("stg_bookings_duplicates")
    return spark.table("stg_bookings_duplicates")


def build_mart_job(spark: SparkSession, folder: str) -> DataFrame:
    wh = open_warehouse(spark, folder)
    wh.replace_table(MART_TABLE, _mart(spark, folder))
    return wh.read_table(MART_TABLE, STAGING_SCHEMA)


def rank_by_key_job(spark: SparkSession, folder: str) -> DataFrame:
    ranked = rank_by_key(_raw(spark, folder), ["booking_id"], ["loaded_at", "source_file", "src_pos", "batch_id"])
    return ranked.select("booking_id", "source_file", "src_pos", "batch_id", "loaded_at", F.col("row_num").cast("int"))


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    wh = open_warehouse(spark, folder)
    wh.replace_table(QUALITY_TABLE, checks.quality_report(_staging(spark, folder), STAGING_SUITE))
    return wh.read_table(QUALITY_TABLE)


def gate_decision(spark: SparkSession, folder: str) -> DataFrame:
    return checks.gate_decision(checks.quality_report(_staging(spark, folder), STAGING_SUITE))


def gated_publish_job(spark: SparkSession, folder: str) -> DataFrame:
    return gated_publish(open_warehouse(spark, folder)).mart


def publish_after_quarantine_job(spark: SparkSession, folder: str) -> DataFrame:
    return publish_after_quarantine(open_warehouse(spark, folder)).mart


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return checks.null_counts(_staging(spark, folder, *NOT_NULL_SEVERITIES), NOT_NULL_SEVERITIES)


def check_unique_ids(spark: SparkSession, folder: str) -> DataFrame:
    return checks.duplicate_keys(clean_raw(committed_raw(spark, folder)).select("booking_id"), "booking_id")


def check_rating_range(spark: SparkSession, folder: str) -> DataFrame:
    return checks.out_of_range_rows(_staging(spark, folder, "booking_id", "rating"), "rating", ["booking_id", "rating"])


def check_negative_price(spark: SparkSession, folder: str) -> DataFrame:
    return checks.negative_rows(build_staging_audit(committed_raw(spark, folder)), "price", ["booking_id", "price"])


def check_accepted_types(spark: SparkSession, folder: str) -> DataFrame:
    return checks.unaccepted_values(_staging(spark, folder, "type"), "type", APPROVED_TYPES)


def check_not_empty(spark: SparkSession, folder: str) -> DataFrame:
    return checks.not_empty(_staging(spark, folder, "booking_id"))


def scheduled_elt_run(spark: SparkSession, folder: str) -> DataFrame:
    wh = open_warehouse(spark, folder)
    _, result = scheduled_run(wh, open_landing(spark, folder))
    return result.report


# --- mart analytics ----------------------------------------------------------------------------


def mart_summary_by_type_location(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.mart_summary_by_type_location(_mart(spark, folder, "type", "location", "rating", "price"))


def top_locations(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.top_locations(_mart(spark, folder, "type", "location"))


def approx_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.approx_price_quantiles(_mart(spark, folder, "type", "price"))


def approx_top_locations(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.approx_top_locations(_mart(spark, folder, "type", "location"))


def approx_distinct_venues_per_location(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.approx_distinct_venues(_staging(spark, folder, "location", "name"))


def suspicious_prices(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.suspicious_prices(build_mart_job(spark, folder))


def venue_directory(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.venue_directory(build_mart_job(spark, folder))


def publish_mart_by_type(spark: SparkSession, folder: str) -> DataFrame:
    return publish_by_type(open_warehouse(spark, folder), _mart(spark, folder))


# --- raw-layer reports -------------------------------------------------------------------------


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    return reports.raw_column_profile(_raw(spark, folder))


def approx_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    return reports.raw_approx_column_profile(_raw(spark, folder))


def cast_failure_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.cast_failure_report(_raw(spark, folder))


def per_file_quality(spark: SparkSession, folder: str) -> DataFrame:
    return reports.per_file_quality(committed_raw(spark, folder, distinct=True))


def type_normalization_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.type_normalization_report(committed_raw(spark, folder, distinct=True))


def id_normalization_collisions(spark: SparkSession, folder: str) -> DataFrame:
    return reports.id_normalization_collisions(committed_raw(spark, folder))


def approx_distinct_bookings(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_distinct_ids(committed_raw(spark, folder))


def load_volume_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return reports.load_volume_by_day(_raw(spark, folder), table(spark, folder, "raw_rejects"))


def per_batch_quality_trend(spark: SparkSession, folder: str) -> DataFrame:
    return reports.per_batch_quality_trend(_raw(spark, folder), table(spark, folder, "raw_rejects"), _ledger(spark, folder))


def ledger_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return reports.ledger_reconciliation(_raw(spark, folder), table(spark, folder, "raw_rejects"), _ledger(spark, folder))


def ledger_duplicate_records(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    return reports.ledger_duplicate_records(_ledger(spark, folder))


def file_arrival_latency(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    return reports.file_arrival_latency(table(spark, folder, "landing_listing"), _ledger(spark, folder))


def compact_raw_tables(spark: SparkSession, folder: str) -> DataFrame:
    return compact_raw(open_warehouse(spark, folder))


def export_raw_to_external_table(spark: SparkSession, folder: str, url: str | None = None) -> DataFrame:
    """Appends every raw row to an external table over JDBC and reads the table back.

    Without ``url`` the target is a private in-memory Derby database, visible to this process only.
    """
    raw = _raw(spark, folder)
    url = url or f"jdbc:derby:memory:{scratch_path(spark, 'export').rsplit('/', 1)[-1]};create=true"
    props = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"} if url.startswith("jdbc:derby") else {}
    external.append_to_table(raw.select(*RAW_COLUMNS), url, "raw_bookings_export", props)
    return external.read_table(spark, url, "raw_bookings_export", props).select(*RAW_COLUMNS)


def record_fate_by_file(spark: SparkSession, folder: str) -> DataFrame:
    return reports.record_fate_by_file(_raw(spark, folder), table(spark, folder, "raw_rejects"), _ledger(spark, folder))


def load_value_drift(spark: SparkSession, folder: str) -> DataFrame:
    return value_drift(committed_raw(spark, folder, distinct=True))


# --- corrections -------------------------------------------------------------------------------


def repair_quarantined_bookings(spark: SparkSession, folder: str) -> DataFrame:
    return corrections.repair_quarantined(open_warehouse(spark, folder))


def withdraw_faulty_feed(spark: SparkSession, folder: str) -> DataFrame:
    return corrections.withdraw_feed(open_warehouse(spark, folder), FAULTY_FEED)


def complete_bookings(spark: SparkSession, folder: str) -> DataFrame:
    wh = open_warehouse(spark, folder)
    wh.replace_table(COMPLETE_TABLE, corrections.complete_bookings(committed_raw(spark, folder)))
    return wh.read_table(COMPLETE_TABLE)


# --- history -----------------------------------------------------------------------------------


def booking_change_history(spark: SparkSession, folder: str) -> DataFrame:
    return history.booking_change_history(committed_raw(spark, folder))


def booking_value_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return history.booking_value_by_month(booking_change_history(spark, folder))


def staging_as_of(spark: SparkSession, folder: str) -> DataFrame:
    return history.staging_as_of(committed_raw(spark, folder), AS_OF)


def staging_change_set(spark: SparkSession, folder: str) -> DataFrame:
    rows = committed_raw(spark, folder)
    return history.staging_change_set(history.staging_as_of(rows, AS_OF), build_staging(rows))


def incremental_staging_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Stores staging as of the cut-off moment, then upserts the rows committed after it."""
    rows = committed_raw(spark, folder)
    wh = open_warehouse(spark, folder)
    as_of = F.lit(AS_OF).cast("timestamp")
    history.upsert_stored_staging(wh, rows.filter(F.col("loaded_at") <= as_of))
    history.upsert_stored_staging(wh, rows.filter(F.col("loaded_at") > as_of))
    stored = history.stored_staging(wh)
    return spark.createDataFrame([], STAGING_SCHEMA) if stored is None else stored


def staging_replay_by_batch(spark: SparkSession, folder: str) -> DataFrame:
    return history.staging_replay_by_batch(committed_raw(spark, folder))


def staging_lineage(spark: SparkSession, folder: str) -> DataFrame:
    return history.staging_lineage(committed_raw(spark, folder))


def quarantine_non_numeric_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Sets raw rows without a numeric booking id aside and rebuilds staging from the others."""
    wh = open_warehouse(spark, folder)
    rows = committed_raw(spark, folder)
    wh.replace_table(QUARANTINE_TABLE, history.non_numeric_id_rows(rows))
    wh.replace_table(STAGING_TABLE, build_staging(rows.filter(try_int("booking_id").isNotNull())))
    return wh.read_table(QUARANTINE_TABLE)


def load_backlog_in_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Loads all new files, a tenth at a time, although the first run stops in its fourth load.

    Returns the committed records of each accepted file by route, and which run loaded it.
    """
    wh, land = open_warehouse(spark, folder, with_raw=False), open_landing(spark, folder)
    size = max(1, -(-new_files(land.listing, wh.ledger(), land.landing_dir).count() // 10))
    try:
        ingest_in_parts(wh, land, size, stop_in=4)
    except LoadInterrupted:
        pass
    first = materialize(wh.committed_batches().withColumn("run", F.lit(1)), "first-run")
    ingest_in_parts(wh, land, size)
    files = wh.load_manifest().select(F.col("file_path").alias("source_file"), "batch_id")
    files = files.join(first, "batch_id", "left").select("source_file", F.coalesce("run", F.lit(2)).alias("run"))
    return files.join(count_routes(wh.committed(wh.raw_records()), files=files.select("source_file")), "source_file")
