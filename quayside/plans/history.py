"""Staging over time: as-of rebuilds, change sets, incremental upserts, per-batch replay, lineage
and full version history of every booking."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.config import RAW_SCHEMA, STAGING_COLUMNS, STAGING_ORDER, STAGING_SCHEMA
from quayside.functions import try_int
from quayside.operators.dedup import latest_per_key, rank_by_key, split_hot_keys
from quayside.plans.staging import (
    BUILD_STAGING_SQL,
    COMMITTED_RAW_SQL,
    INT_SQL,
    READ_COMMITTED_RAW_SQL,
    ROW_IDENTITY,
    build_staging,
    clean_raw,
)
from quayside.sources.warehouse import LINEAGE_TABLE, Warehouse

KEY = "booking_id"
#: Staging rows with the position and load of the raw row they come from.
LINEAGE_SCHEMA = T.StructType([*STAGING_SCHEMA, RAW_SCHEMA["src_pos"], RAW_SCHEMA["batch_id"]])
#: Parts of the stored staging table that an upsert replaces on their own. Fixed once a table exists.
STAGING_BUCKETS = 64
#: About how many rows of a bucket one task merges and writes.
SLICE_ROWS = 1_000_000
VALUE_COLUMNS = [c for c in STAGING_COLUMNS if c != KEY]


def _same(a: Column, b: Column) -> Column:
    # NULL equals NULL; Spark's equality already treats NaN as equal to NaN.
    return a.eqNullSafe(b)


def _all_same(columns, left, right) -> Column:
    out = None
    for c in columns:
        same = _same(left(c), right(c))
        out = same if out is None else out & same
    return out


def staging_as_of(committed_raw: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Staging as it stood at ``as_of``: only committed rows loaded by then count."""
    return build_staging(committed_raw.filter(F.col("loaded_at") <= F.lit(as_of).cast("timestamp")))


def staging_change_set(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows of ``after`` that are new ('insert') or differ from ``before`` ('update') per booking_id.

    The NULL id is a key value like any other. Both sides hold one row per id, so the join is
    one-to-one and has no hot key. Staging comes partitioned by id, and a join on plain equality needs no
    further shuffle. The row of the NULL id, which equals nothing, is therefore matched apart from the others.
    """
    old = before.select(*[F.col(c).alias(f"_old_{c}") for c in STAGING_COLUMNS])
    old_id = F.col(f"_old_{KEY}")
    with_id = after.filter(F.col(KEY).isNotNull()).join(old.filter(old_id.isNotNull()), F.col(KEY) == old_id, "left")
    without = after.filter(F.col(KEY).isNull()).join(old.filter(old_id.isNull()), F.lit(True), "left")
    joined = with_id.unionByName(without)
    existed = F.col("_old_loaded_at").isNotNull()
    unchanged = _all_same(VALUE_COLUMNS, lambda c: joined[c], lambda c: joined[f"_old_{c}"])
    change = F.when(~existed, "insert").when(~unchanged, "update")
    return joined.select(KEY, change.alias("change_type"), *VALUE_COLUMNS).filter(F.col("change_type").isNotNull())


def upsert_staging(stored: DataFrame | None, new_rows: DataFrame, slices: int = 1) -> DataFrame:
    """Merges cleaned candidate rows into a stored staging table (both with lineage columns), if there is one.

    Per booking_id the newest candidate by the staging order replaces the stored row only if it is
    newer; ids not yet stored are inserted; all other stored rows pass through unchanged.

    One shuffle gathers the rows by ``bucket``, each in ``slices`` parts, and serves both the merge and writing
    the buckets. Ids with very many new rows (such as the NULL id) are reduced to one row before it.
    """
    rows, hot = split_hot_keys(new_rows, [KEY])
    if hot is not None:
        rows = rows.unionByName(latest_per_key(hot, [KEY], STAGING_ORDER))
    if stored is not None:
        rows = rows.unionByName(stored)
    part = F.pmod(F.hash(KEY), F.lit(slices)).alias("_slice")
    gathered = rows.select("*", booking_bucket(), part).repartition("bucket", "_slice")
    return latest_per_key(gathered, ["bucket", "_slice", KEY], STAGING_ORDER, gathered=True).drop("_slice")


def booking_bucket() -> Column:
    """The part of the stored staging table that holds a booking: a hash of its id."""
    return F.pmod(F.xxhash64(KEY), F.lit(STAGING_BUCKETS)).cast("int").alias("bucket")


def upsert_stored_staging(wh: Warehouse, committed_raw: DataFrame) -> list[int]:
    """Merges newly committed raw rows into the stored staging table and returns the buckets they touch.

    Only these are rewritten. Buckets without new rows keep their files.
    """
    new_rows = clean_raw(committed_raw).select(*LINEAGE_SCHEMA.fieldNames())
    found = {r["bucket"]: r["count"] for r in new_rows.groupBy(booking_bucket()).count().collect()}
    touched = list(found)
    if touched:
        stored = wh.read_buckets(LINEAGE_TABLE, LINEAGE_SCHEMA, touched)
        rows = sum(found.values()) + (stored.count() if stored is not None else 0)
        slices = 1 + rows // (len(touched) * SLICE_ROWS)
        wh.replace_buckets(LINEAGE_TABLE, upsert_staging(stored, new_rows, slices), touched, gathered=True)
    return touched


def stored_staging(wh: Warehouse) -> DataFrame | None:
    """The staging table as kept by :func:`upsert_stored_staging`; None before the first rows."""
    stored = wh.read_buckets(LINEAGE_TABLE, LINEAGE_SCHEMA)
    return stored and stored.select(*STAGING_COLUMNS)


def staging_lineage(committed_raw: DataFrame) -> DataFrame:
    """Per staging row: the winning raw row's file, position and batch, and how many distinct
    committed raw rows share its id. One aggregate computes both.

    Few rows are repeats, so they are looked for after the shuffle: before it, a task would have to hold
    all rows that it reads. These rows pack so well that partitions merged by size would be too large.
    """
    parts = int(committed_raw.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cleaned = committed_raw.select(try_int(KEY).alias(KEY), *STAGING_ORDER)
    cleaned = cleaned.repartition(parts, *ROW_IDENTITY).dropDuplicates(ROW_IDENTITY)
    best = F.max(F.struct(*[F.col(c) for c in STAGING_ORDER])).alias("_best")
    return cleaned.groupBy(KEY).agg(best, F.count(F.lit(1)).cast("bigint").alias("versions")).select(
        KEY, *[F.col(f"_best.{c}").alias(c) for c in ("source_file", "src_pos", "batch_id")], "versions"
    )


def booking_change_history(committed_raw: DataFrame) -> DataFrame:
    """Every committed version of each booking with its validity interval.

    Versions of an id are numbered in ascending staging order with :func:`rank_by_key`, which also
    drops repeats, tells when the next version was loaded, and spreads a hot id (such as the NULL id)
    over several tasks.
    """
    cleaned = clean_raw(committed_raw).drop("name", "category")
    versions = rank_by_key(
        cleaned, [KEY], STAGING_ORDER, name="version", descending=False, distinct=True, following="loaded_at"
    )
    return versions.select(
        KEY,
        F.col("version").cast("int").alias("version"),
        "type", "location", "rating", "price", "source_file",
        F.col("loaded_at").alias("valid_from"),
        F.col("_next.loaded_at").alias("valid_to"),
        F.col("_next").isNull().alias("is_current"),
    )


def booking_value_by_month(changes: DataFrame) -> DataFrame:
    """How the total booking value moved per UTC month, from the result of :func:`booking_change_history`.

    A version adds its price in the month it starts and, when the next one replaces it, takes it away
    again in the month it ends. That end is the start of the next version, so both meet in the
    month of the restatement, and no version has to be joined with the one before it.
    """
    first = F.col("version") == 1
    price = F.col("price").cast("decimal(20,0)")
    starts = F.struct(
        F.trunc("valid_from", "month").alias("month"),
        first.cast("int").alias("new"),
        F.when(first, price).alias("new_value"),
        (~first).cast("int").alias("restated"),
        F.when(~first, price).alias("restated_value"),
    )
    none = F.lit(None).cast("decimal(20,0)")
    ends = F.struct(
        F.trunc("valid_to", "month").alias("month"),
        F.lit(0).alias("new"),
        none.alias("new_value"),
        F.lit(0).alias("restated"),
        (-price).cast("decimal(20,0)").alias("restated_value"),
    )
    moves = changes.filter(F.col(KEY).isNotNull()).select(F.inline(F.array(starts, ends))).filter(F.col("month").isNotNull())
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("decimal(38,0)")
    months = moves.groupBy("month").agg(
        F.sum("new").cast("bigint").alias("new_bookings"),
        total("new_value").alias("new_value"),
        F.sum("restated").cast("bigint").alias("restatements"),
        total("restated_value").alias("restated_value"),
    )
    # One row per month.
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    closing = F.sum(F.col("new_value") + F.col("restated_value")).over(so_far).cast("decimal(38,0)")
    return months.withColumn("closing_value", closing)


def staging_replay_by_batch(committed_raw: DataFrame) -> DataFrame:
    """Applies committed batches one at a time (by earliest load time, then batch id) and reports,
    per batch, the ids it inserted, the ids whose staging row it changed, and staging's size after.

    No loop over batches: each id's best row per batch is found with one aggregate; a window over
    an id's per-batch candidates (at most one per batch, so bounded by the number of batches even
    for the NULL id) tells whether the candidate displaced the earlier winner. One shuffle by id serves
    both; ids with very many rows are first reduced to their candidates.
    """
    cleaned = clean_raw(committed_raw)
    batches = cleaned.groupBy("batch_id").agg(F.min("loaded_at").alias("batch_loaded_at"))
    seq = F.dense_rank().over(Window.orderBy("batch_loaded_at", "batch_id"))
    batches = batches.withColumn("seq", seq)
    ordered = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(STAGING_ORDER)], *[F.col(c) for c in VALUE_COLUMNS])
    ordinary, hot = split_hot_keys(cleaned, [KEY])
    best = lambda rows: rows.groupBy(KEY, "batch_id").agg(F.max(ordered).alias("cand"))
    w = Window.partitionBy(KEY).orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    numbers = F.broadcast(batches.select("batch_id", "seq"))
    replay = lambda rows: rows.join(numbers, "batch_id").withColumn("prev", F.max("cand").over(w))
    wins = F.col("prev").isNull() | (F.col("cand") > F.col("prev"))
    same_values = _all_same(VALUE_COLUMNS, lambda c: F.col(f"cand.{c}"), lambda c: F.col(f"prev.{c}"))
    outcome = [
        "batch_id",
        F.col("prev").isNull().alias("inserted"),
        (F.col("prev").isNotNull() & wins & ~same_values).alias("updated"),
    ]
    steps = replay(best(ordinary.repartition(KEY))).select(*outcome)
    if hot is not None:
        steps = steps.unionByName(replay(best(hot)).select(*outcome))
    counts = steps.groupBy("batch_id").agg(
        F.count_if("inserted").cast("bigint").alias("inserted"), F.count_if("updated").cast("bigint").alias("updated")
    )
    out = batches.join(counts, "batch_id", "left").select(
        "batch_id", F.col("batch_loaded_at").alias("loaded_at"), "seq",
        F.coalesce("inserted", F.lit(0)).cast("bigint").alias("inserted"),
        F.coalesce("updated", F.lit(0)).cast("bigint").alias("updated"),
    )
    running = F.sum("inserted").over(Window.orderBy("seq").rowsBetween(Window.unboundedPreceding, 0))
    return out.select("batch_id", "loaded_at", "inserted", "updated", running.cast("bigint").alias("staging_rows"))


def non_numeric_id_rows(committed_raw: DataFrame) -> DataFrame:
    """Committed raw rows whose booking id does not parse as an integer, each stored row once."""
    rows = committed_raw.filter(try_int(KEY).isNull()).select(KEY, "source_file", "src_pos", "batch_id", "loaded_at")
    return rows.dropDuplicates(ROW_IDENTITY)


# --- DuckDB statements of the same rules, over the snapshot tables as views (used by the tests) ---

_AS_OF_FILTER = " AND loaded_at <= TIMESTAMPTZ '2026-01-01 00:00:00+00'"

STAGING_AS_OF_SQL = BUILD_STAGING_SQL.replace(COMMITTED_RAW_SQL, COMMITTED_RAW_SQL + _AS_OF_FILTER)

_DIFFERS = " OR ".join(f"c.{c} IS DISTINCT FROM a.{c}" for c in VALUE_COLUMNS)

STAGING_CHANGE_SET_SQL = f"""
WITH a AS ({STAGING_AS_OF_SQL}), c AS ({BUILD_STAGING_SQL})
SELECT c.booking_id, CASE WHEN a.loaded_at IS NULL THEN 'insert' ELSE 'update' END AS change_type,
       c.type, c.location, c.name, c.category, c.rating, c.price, c.loaded_at, c.source_file
FROM c LEFT JOIN a ON c.booking_id IS NOT DISTINCT FROM a.booking_id
WHERE a.loaded_at IS NULL OR {_DIFFERS}
"""

_CLEANED_DISTINCT_SQL = f"""
SELECT {INT_SQL.format("booking_id")} AS booking_id, COALESCE(lower(type), 'unknown') AS type,
       COALESCE(location, 'unknown') AS location, name, category,
       CASE WHEN regexp_matches(rating, '[dDfF]\\s*$') THEN NULL ELSE TRY_CAST(trim(rating) AS DOUBLE) END AS rating,
       GREATEST(COALESCE({INT_SQL.format("price")}, 0), 0) AS price, loaded_at, source_file, src_pos, batch_id
FROM ({READ_COMMITTED_RAW_SQL})
"""

STAGING_LINEAGE_SQL = f"""
SELECT booking_id, source_file, src_pos, batch_id, versions FROM (
  SELECT *, row_number() OVER (PARTITION BY booking_id
             ORDER BY loaded_at DESC, source_file DESC, src_pos DESC, batch_id DESC) AS rn,
         count(*) OVER (PARTITION BY booking_id) AS versions
  FROM ({_CLEANED_DISTINCT_SQL})
) WHERE rn = 1
"""

BOOKING_CHANGE_HISTORY_SQL = f"""
SELECT booking_id,
  row_number() OVER w AS version, type, location, rating, price, source_file,
  loaded_at AS valid_from, lead(loaded_at) OVER w AS valid_to, lead(src_pos) OVER w IS NULL AS is_current
FROM ({_CLEANED_DISTINCT_SQL})
WINDOW w AS (PARTITION BY booking_id ORDER BY loaded_at, source_file, src_pos, batch_id)
"""

_SNAPSHOT_DIFFERS = " OR ".join(f"s.{c} IS DISTINCT FROM p.{c}" for c in VALUE_COLUMNS)

STAGING_REPLAY_BY_BATCH_SQL = f"""
WITH c AS ({_CLEANED_DISTINCT_SQL}),
b AS (SELECT batch_id, min(loaded_at) AS l, row_number() OVER (ORDER BY min(loaded_at), batch_id) AS seq
      FROM c GROUP BY batch_id),
cs AS (SELECT c.*, b.seq FROM c JOIN b USING (batch_id)),
snap AS (SELECT b.seq AS at_seq, cs.*, row_number() OVER (PARTITION BY b.seq, cs.booking_id
           ORDER BY cs.loaded_at DESC, cs.source_file DESC, cs.src_pos DESC, cs.batch_id DESC) AS rn
         FROM b JOIN cs ON cs.seq <= b.seq),
st AS (SELECT * FROM snap WHERE rn = 1)
SELECT b.batch_id, b.l AS loaded_at,
  (SELECT count(*) FROM st s WHERE s.at_seq = b.seq AND NOT EXISTS (
      SELECT 1 FROM st p WHERE p.at_seq = b.seq - 1 AND p.booking_id IS NOT DISTINCT FROM s.booking_id)) AS inserted,
  (SELECT count(*) FROM st s JOIN st p ON p.at_seq = b.seq - 1 AND p.booking_id IS NOT DISTINCT FROM s.booking_id
      WHERE s.at_seq = b.seq AND ({_SNAPSHOT_DIFFERS})) AS updated,
  (SELECT count(*) FROM st s WHERE s.at_seq = b.seq) AS staging_rows
FROM b
"""

QUARANTINE_NON_NUMERIC_IDS_SQL = f"""
SELECT booking_id, source_file, src_pos, batch_id, loaded_at FROM ({READ_COMMITTED_RAW_SQL})
WHERE {INT_SQL.format("booking_id")} IS NULL
"""

RANK_BY_KEY_SQL = """
SELECT booking_id, source_file, src_pos, batch_id, loaded_at,
  row_number() OVER (PARTITION BY booking_id ORDER BY loaded_at DESC, source_file DESC, src_pos DESC, batch_id DESC) AS row_num
FROM raw_bookings
"""

BOOKING_VALUE_BY_MONTH_SQL = f"""
WITH v AS (
  SELECT *, price::HUGEINT - lag(price) OVER (PARTITION BY booking_id ORDER BY version) AS change
  FROM ({BOOKING_CHANGE_HISTORY_SQL}) WHERE booking_id IS NOT NULL
),
m AS (
  SELECT date_trunc('month', valid_from)::DATE AS month,
    count(*) FILTER (WHERE version = 1) AS new_bookings, COALESCE(sum(price) FILTER (WHERE version = 1), 0) AS new_value,
    count(*) FILTER (WHERE version > 1) AS restatements, COALESCE(sum(change), 0) AS restated_value
  FROM v GROUP BY 1
)
SELECT *, sum(new_value + restated_value) OVER (ORDER BY month) AS closing_value FROM m
"""
