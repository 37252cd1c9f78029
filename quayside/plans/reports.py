"""Reports over the raw layer and the file ledger: profiles, cast failures, load volumes, batch
reconciliation and file latency. Each is one or two aggregations with map-side combining."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.config import APPROVED_TYPES, BUSINESS_COLUMNS, DUPLICATE, INVALID, UNKNOWN, VALID
from quayside.functions import out_of_range, try_float, try_int
from quayside.operators.profiling import approx_distinct, approx_distinct_profile, column_profile, value_failures
from quayside.plans.staging import (
    COMMITTED_RAW_SQL,
    DBL_SQL,
    INT_SQL,
    RANKED_STAGING_SQL,
    READ_COMMITTED_RAW_SQL,
    ROW_IDENTITY,
    build_staging,
)


def raw_column_profile(raw: DataFrame) -> DataFrame:
    return column_profile(raw, BUSINESS_COLUMNS)


def raw_approx_column_profile(raw: DataFrame) -> DataFrame:
    return approx_distinct_profile(raw, BUSINESS_COLUMNS)


def cast_failure_report(raw: DataFrame) -> DataFrame:
    """Raw texts that fail their numeric parse: ids and prices as integers, ratings as doubles."""
    return value_failures(
        raw,
        {"booking_id": try_int("booking_id"), "rating": try_float("rating"), "price": try_int("price")},
    )


def per_file_quality(committed_distinct: DataFrame) -> DataFrame:
    """Quality problems per source file of committed raw rows (each stored row once)."""
    bid, rating, price = try_int("booking_id"), try_float("rating"), try_int("price")
    lowered = F.lower("type")
    return committed_distinct.groupBy("source_file").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if(bid.isNull()).cast("bigint").alias("bad_id_rows"),
        F.count_if(rating.isNull()).cast("bigint").alias("null_rating_rows"),
        F.count_if(out_of_range(rating)).cast("bigint").alias("out_of_range_rating_rows"),
        F.count_if(F.col("price").isNotNull() & price.isNull()).cast("bigint").alias("bad_price_rows"),
        F.count_if(price < 0).cast("bigint").alias("negative_price_rows"),
        F.count_if(F.col("type").isNull()).cast("bigint").alias("unknown_type_rows"),
        F.count_if(lowered.isNotNull() & ~lowered.isin(list(APPROVED_TYPES))).cast("bigint").alias("unapproved_type_rows"),
    )


def type_normalization_report(committed_distinct: DataFrame) -> DataFrame:
    """How each raw type spelling maps into staging, and whether the result is approved."""
    staged = F.coalesce(F.lower("raw_type"), F.lit(UNKNOWN))
    return (
        committed_distinct.groupBy(F.col("type").alias("raw_type"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
        .select("raw_type", staged.alias("staged_type"), staged.isin(list(APPROVED_TYPES)).alias("accepted"), "rows")
    )


def id_normalization_collisions(committed_raw: DataFrame) -> DataFrame:
    """Id spellings staging merges: distinct texts grouped by their integer value (NULL together).

    Texts are de-duplicated per (value, text) first, with map-side combining, so each group's list
    holds distinct spellings only. Repeated rows change nothing.
    """
    texts = committed_raw.select(try_int("booking_id").alias("booking_id"), F.col("booking_id").alias("text")).distinct()
    return (
        texts.groupBy("booking_id")
        .agg(F.array_sort(F.collect_list("text")).alias("id_texts"))
        .withColumn("texts", F.size("id_texts").cast("bigint"))
        .filter(F.col("texts") >= 2)
    )


def _routes(raw_bookings: DataFrame, raw_rejects: DataFrame) -> DataFrame:
    cols = ["source_file", "loaded_at", "batch_id"]
    return raw_bookings.select(*cols, F.lit(VALID).alias("route")).unionByName(raw_rejects.select(*cols, "route"))


def _route_counts():
    return [
        F.count_if(F.col("route") == VALID).cast("bigint").alias("valid_rows"),
        F.count_if(F.col("route") == DUPLICATE).cast("bigint").alias("duplicate_rows"),
        F.count_if(F.col("route") == INVALID).cast("bigint").alias("invalid_rows"),
    ]


def load_volume_by_day(raw_bookings: DataFrame, raw_rejects: DataFrame) -> DataFrame:
    """Rows per UTC load date and route, with the number of distinct files, as stored."""
    rows = _routes(raw_bookings, raw_rejects)
    return rows.groupBy(F.to_date("loaded_at").alias("load_date")).agg(
        *_route_counts(), F.count_distinct("source_file").cast("bigint").alias("files")
    ).select("load_date", "valid_rows", "duplicate_rows", "invalid_rows", "files")


def per_batch_quality_trend(raw_bookings: DataFrame, raw_rejects: DataFrame, ledger: DataFrame) -> DataFrame:
    """Rows, files and routes per load batch, with whether the ledger committed it."""
    rows = _routes(raw_bookings, raw_rejects)
    committed = ledger.filter(F.col("batch_id").isNotNull()).select("batch_id").distinct().withColumn("committed", F.lit(True))
    per_batch = rows.groupBy("batch_id").agg(
        F.min("loaded_at").alias("loaded_at"),
        F.count_distinct("source_file").cast("bigint").alias("files"),
        *_route_counts(),
    )
    return per_batch.join(committed, "batch_id", "left").select(
        "batch_id", "loaded_at", F.coalesce("committed", F.lit(False)).alias("committed"),
        "files", "valid_rows", "duplicate_rows", "invalid_rows",
    )


def ledger_reconciliation(raw_bookings: DataFrame, raw_rejects: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per batch: files the ledger records, files its raw rows came from, rows, unrecorded files and
    a status ('ledger_only', 'uncommitted', 'partial' or 'committed')."""
    rows = _routes(raw_bookings, raw_rejects).filter(F.col("batch_id").isNotNull())
    raw_files = rows.groupBy("batch_id", "source_file").agg(F.count(F.lit(1)).alias("n"))
    ledger_files = ledger.filter(F.col("batch_id").isNotNull()).select("batch_id", F.col("filename").alias("source_file")).distinct()
    missing = raw_files.join(ledger_files, ["batch_id", "source_file"], "left_anti").groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("missing_files")
    )
    raw_side = raw_files.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("loaded_files"), F.sum("n").alias("raw_rows")
    )
    ledger_side = ledger_files.groupBy("batch_id").agg(F.count(F.lit(1)).alias("ledger_files"))
    out = ledger_side.join(raw_side, "batch_id", "full").join(missing, "batch_id", "left")
    out = out.select("batch_id", *[_zero_if_null(c) for c in ("ledger_files", "loaded_files", "raw_rows", "missing_files")])
    status = (
        F.when(F.col("raw_rows") == 0, "ledger_only")
        .when(F.col("ledger_files") == 0, "uncommitted")
        .when(F.col("missing_files") > 0, "partial")
        .otherwise("committed")
    )
    return out.withColumn("status", status)


def _zero_if_null(c: str):
    return F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)


def ledger_duplicate_records(ledger: DataFrame) -> DataFrame:
    """Files the ledger records more than once."""
    return (
        ledger.groupBy("filename")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("times_recorded"),
            F.count_distinct("batch_id").cast("bigint").alias("batches"),
            F.min("processed_at").alias("first_at"),
            F.max("processed_at").alias("last_at"),
        )
        .filter(F.col("times_recorded") >= 2)
    )


def file_arrival_latency(listing: DataFrame, ledger: DataFrame) -> DataFrame:
    """For listed files the ledger knows: first load time, recordings, delay, and rewrites after load."""
    per_file = ledger.groupBy(F.col("filename").alias("file_path")).agg(
        F.min("processed_at").alias("first_processed_at"), F.count(F.lit(1)).cast("bigint").alias("times_recorded")
    )
    return listing.select("file_path", "modified_at").join(per_file, "file_path").select(
        "file_path",
        "modified_at",
        "first_processed_at",
        "times_recorded",
        (F.unix_seconds("first_processed_at") - F.unix_seconds("modified_at")).cast("bigint").alias("delay_seconds"),
        (F.col("modified_at") > F.col("first_processed_at")).alias("rewritten_after_load"),
    )


def approx_distinct_ids(committed: DataFrame, lg_k: int = 16) -> DataFrame:
    """One row: a HyperLogLog estimate of distinct non-NULL integer booking ids (about 0.4% error)."""
    return committed.agg(approx_distinct(try_int("booking_id"), lg_k, text=False).alias("distinct_ids"))


def record_fate_by_file(raw: DataFrame, rejects: DataFrame, ledger: DataFrame) -> DataFrame:
    """Where every stored raw row of a file ended up; the counts of a file add up to ``stored``.

    A row is the first of these that fits: of a load that never committed, a repeat of another stored row,
    rejected, superseded by a newer row of its booking, dropped from the mart for its unknown type, or
    published. Winners are counted per file, so no row is joined back to the one that replaced it.
    """
    batches = ledger.select("batch_id").filter(F.col("batch_id").isNotNull()).distinct().withColumn("_committed", F.lit(True))
    both = raw.select(*ROW_IDENTITY, F.lit(False).alias("_rejected")).unionByName(
        rejects.select(*ROW_IDENTITY, F.lit(True).alias("_rejected"))
    )
    rows = both.groupBy(*ROW_IDENTITY, "_rejected").agg(F.count(F.lit(1)).alias("_n")).join(batches, "batch_id", "left")
    committed = F.col("_committed").isNotNull()
    per_file = rows.groupBy("source_file").agg(
        F.sum("_n").alias("stored"),
        F.sum(F.when(committed, 0).otherwise(F.col("_n"))).alias("uncommitted"),
        F.sum(F.when(committed, F.col("_n") - 1).otherwise(0)).alias("repeated"),
        F.count_if(committed & F.col("_rejected")).alias("rejected"),
        F.count_if(committed & ~F.col("_rejected")).alias("_candidates"),
    )
    current = build_staging(raw.join(batches, "batch_id", "left_semi"), ["source_file", "type"])
    unknown = F.col("type") == UNKNOWN
    winners = current.groupBy("source_file").agg(F.count_if(unknown).alias("unknown_type"), F.count_if(~unknown).alias("published"))
    return per_file.join(winners, "source_file", "left").na.fill(0, ["unknown_type", "published"]).select(
        "source_file", "stored", "uncommitted", "repeated", "rejected",
        (F.col("_candidates") - F.col("unknown_type") - F.col("published")).alias("superseded"),
        "unknown_type", "published",
    )


# --- DuckDB statements of the same reports, over the snapshot tables as views (used by the tests) ---

_APPROVED = "('attraction', 'hotel', 'restaurant', 'flight', 'unknown')"

COLUMN_PROFILE_SQL = """
SELECT 'booking_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE booking_id IS NULL) AS null_rows, count(*) FILTER (WHERE booking_id = '') AS empty_rows, count(DISTINCT booking_id) AS distinct_values, max(length(booking_id)) AS max_length FROM raw_bookings
UNION ALL SELECT 'type' AS column_name, count(*) AS rows, count(*) FILTER (WHERE type IS NULL) AS null_rows, count(*) FILTER (WHERE type = '') AS empty_rows, count(DISTINCT type) AS distinct_values, max(length(type)) AS max_length FROM raw_bookings
UNION ALL SELECT 'location' AS column_name, count(*) AS rows, count(*) FILTER (WHERE location IS NULL) AS null_rows, count(*) FILTER (WHERE location = '') AS empty_rows, count(DISTINCT location) AS distinct_values, max(length(location)) AS max_length FROM raw_bookings
UNION ALL SELECT 'name' AS column_name, count(*) AS rows, count(*) FILTER (WHERE name IS NULL) AS null_rows, count(*) FILTER (WHERE name = '') AS empty_rows, count(DISTINCT name) AS distinct_values, max(length(name)) AS max_length FROM raw_bookings
UNION ALL SELECT 'category' AS column_name, count(*) AS rows, count(*) FILTER (WHERE category IS NULL) AS null_rows, count(*) FILTER (WHERE category = '') AS empty_rows, count(DISTINCT category) AS distinct_values, max(length(category)) AS max_length FROM raw_bookings
UNION ALL SELECT 'rating' AS column_name, count(*) AS rows, count(*) FILTER (WHERE rating IS NULL) AS null_rows, count(*) FILTER (WHERE rating = '') AS empty_rows, count(DISTINCT rating) AS distinct_values, max(length(rating)) AS max_length FROM raw_bookings
UNION ALL SELECT 'price' AS column_name, count(*) AS rows, count(*) FILTER (WHERE price IS NULL) AS null_rows, count(*) FILTER (WHERE price = '') AS empty_rows, count(DISTINCT price) AS distinct_values, max(length(price)) AS max_length FROM raw_bookings
"""

CAST_FAILURE_REPORT_SQL = f"""
SELECT column_name, value, count(*) AS rows FROM (
  SELECT 'booking_id' AS column_name, booking_id AS value FROM raw_bookings
    WHERE booking_id IS NOT NULL AND {INT_SQL.format("booking_id")} IS NULL
  UNION ALL SELECT 'price', price FROM raw_bookings WHERE price IS NOT NULL AND {INT_SQL.format("price")} IS NULL
  UNION ALL SELECT 'rating', rating FROM raw_bookings WHERE rating IS NOT NULL AND {DBL_SQL.format("rating")} IS NULL
) GROUP BY column_name, value
"""

PER_FILE_QUALITY_SQL = f"""
SELECT source_file, count(*) AS rows,
  count(*) FILTER (WHERE {INT_SQL.format("booking_id")} IS NULL) AS bad_id_rows,
  count(*) FILTER (WHERE {DBL_SQL.format("rating")} IS NULL) AS null_rating_rows,
  count(*) FILTER (WHERE {DBL_SQL.format("rating")} < 0 OR {DBL_SQL.format("rating")} > 5
                   OR isnan({DBL_SQL.format("rating")})) AS out_of_range_rating_rows,
  count(*) FILTER (WHERE price IS NOT NULL AND {INT_SQL.format("price")} IS NULL) AS bad_price_rows,
  count(*) FILTER (WHERE {INT_SQL.format("price")} < 0) AS negative_price_rows,
  count(*) FILTER (WHERE type IS NULL) AS unknown_type_rows,
  count(*) FILTER (WHERE lower(type) IS NOT NULL AND lower(type) NOT IN {_APPROVED}) AS unapproved_type_rows
FROM ({READ_COMMITTED_RAW_SQL}) GROUP BY source_file
"""

TYPE_NORMALIZATION_REPORT_SQL = f"""
SELECT type AS raw_type, COALESCE(lower(type), 'unknown') AS staged_type,
       COALESCE(lower(type), 'unknown') IN {_APPROVED} AS accepted, count(*) AS rows
FROM ({READ_COMMITTED_RAW_SQL}) GROUP BY type
"""

ID_NORMALIZATION_COLLISIONS_SQL = f"""
SELECT booking_id, id_texts, len(id_texts) AS texts FROM (
  SELECT {INT_SQL.format("booking_id")} AS booking_id, list_sort(list(DISTINCT booking_id)) AS id_texts
  FROM ({READ_COMMITTED_RAW_SQL}) GROUP BY 1
) WHERE len(id_texts) >= 2
"""

_ROUTED_SQL = """
SELECT source_file, loaded_at, batch_id, 'valid' AS route FROM raw_bookings
UNION ALL SELECT source_file, loaded_at, batch_id, route FROM raw_rejects
"""

LOAD_VOLUME_BY_DAY_SQL = f"""
SELECT CAST(timezone('UTC', loaded_at) AS DATE) AS load_date,
  count(*) FILTER (WHERE route = 'valid') AS valid_rows,
  count(*) FILTER (WHERE route = 'duplicate') AS duplicate_rows,
  count(*) FILTER (WHERE route = 'invalid') AS invalid_rows,
  count(DISTINCT source_file) AS files
FROM ({_ROUTED_SQL}) GROUP BY 1
"""

PER_BATCH_QUALITY_TREND_SQL = f"""
SELECT batch_id, min(loaded_at) AS loaded_at,
  batch_id IN (SELECT batch_id FROM processed_files WHERE batch_id IS NOT NULL) AS committed,
  count(DISTINCT source_file) AS files,
  count(*) FILTER (WHERE route = 'valid') AS valid_rows,
  count(*) FILTER (WHERE route = 'duplicate') AS duplicate_rows,
  count(*) FILTER (WHERE route = 'invalid') AS invalid_rows
FROM ({_ROUTED_SQL}) GROUP BY batch_id
"""

LEDGER_RECONCILIATION_SQL = f"""
WITH r AS (SELECT * FROM ({_ROUTED_SQL}) WHERE batch_id IS NOT NULL),
l AS (SELECT DISTINCT batch_id, filename FROM processed_files WHERE batch_id IS NOT NULL),
ids AS (SELECT batch_id FROM r UNION SELECT batch_id FROM l),
agg AS (
  SELECT ids.batch_id,
    (SELECT count(*) FROM l WHERE l.batch_id = ids.batch_id) AS ledger_files,
    (SELECT count(DISTINCT source_file) FROM r WHERE r.batch_id = ids.batch_id) AS loaded_files,
    (SELECT count(*) FROM r WHERE r.batch_id = ids.batch_id) AS raw_rows,
    (SELECT count(DISTINCT source_file) FROM r WHERE r.batch_id = ids.batch_id
       AND NOT EXISTS (SELECT 1 FROM l WHERE l.batch_id = r.batch_id AND l.filename = r.source_file)) AS missing_files
  FROM ids
)
SELECT *, CASE WHEN raw_rows = 0 THEN 'ledger_only' WHEN ledger_files = 0 THEN 'uncommitted'
               WHEN missing_files > 0 THEN 'partial' ELSE 'committed' END AS status
FROM agg
"""

LEDGER_DUPLICATE_RECORDS_SQL = """
SELECT filename, count(*) AS times_recorded, count(DISTINCT batch_id) AS batches,
       min(processed_at) AS first_at, max(processed_at) AS last_at
FROM processed_files GROUP BY filename HAVING count(*) >= 2
"""

FILE_ARRIVAL_LATENCY_SQL = """
WITH p AS (SELECT filename, min(processed_at) AS first_processed_at, count(*) AS times_recorded
           FROM processed_files GROUP BY filename)
SELECT l.file_path, l.modified_at, p.first_processed_at, p.times_recorded,
       epoch(date_trunc('second', p.first_processed_at))::BIGINT - epoch(date_trunc('second', l.modified_at))::BIGINT AS delay_seconds,
       l.modified_at > p.first_processed_at AS rewritten_after_load
FROM landing_listing l JOIN p ON p.filename = l.file_path
"""

APPROX_DISTINCT_BOOKINGS_SQL = f"""
SELECT count(DISTINCT {INT_SQL.format("booking_id")})::DOUBLE AS distinct_ids FROM ({COMMITTED_RAW_SQL})
"""

RECORD_FATE_BY_FILE_SQL = f"""
WITH stored AS (
  SELECT *, 'valid' AS route, 'bookings' AS stored_in FROM raw_bookings
  UNION ALL BY NAME SELECT *, 'rejects' AS stored_in FROM raw_rejects
),
numbered AS (
  SELECT *, batch_id IN (SELECT batch_id FROM processed_files WHERE batch_id IS NOT NULL) AS committed,
    row_number() OVER (PARTITION BY stored_in, route, booking_id, type, location, name, category, rating, price,
                       loaded_at, source_file, src_pos, batch_id) AS copy
  FROM stored
),
fates AS (
  SELECT n.source_file, CASE WHEN NOT committed THEN 'uncommitted' WHEN copy > 1 THEN 'repeated'
    WHEN stored_in = 'rejects' THEN 'rejected' WHEN w.rn IS NULL THEN 'superseded'
    WHEN w.type = 'unknown' THEN 'unknown_type' ELSE 'published' END AS fate
  FROM numbered n LEFT JOIN (SELECT * FROM ({RANKED_STAGING_SQL}) WHERE rn = 1) w
    ON w.source_file = n.source_file AND w.src_pos = n.src_pos AND w.batch_id = n.batch_id
)
SELECT source_file, count(*) AS stored, count(*) FILTER (WHERE fate = 'uncommitted') AS uncommitted,
  count(*) FILTER (WHERE fate = 'repeated') AS repeated, count(*) FILTER (WHERE fate = 'rejected') AS rejected,
  count(*) FILTER (WHERE fate = 'superseded') AS superseded, count(*) FILTER (WHERE fate = 'unknown_type') AS unknown_type,
  count(*) FILTER (WHERE fate = 'published') AS published
FROM fates GROUP BY source_file
"""
