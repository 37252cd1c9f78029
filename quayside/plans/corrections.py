"""Corrections of loaded bookings. The append-only raw layer is never altered: repairs, withdrawals and
filled gaps only change what is built from it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.config import APPROVED_TYPES, STAGING_COLUMNS, STAGING_ORDER, UNKNOWN
from quayside.functions import fill_default, normalize_case, null_out_of_range, try_float, try_int
from quayside.operators.dedup import gather
from quayside.plans.publish import quarantine_reason
from quayside.plans.staging import (
    COMMITTED_RAW_SQL,
    DBL_SQL,
    INT_SQL,
    RANKED_STAGING_SQL,
    READ_COMMITTED_RAW_SQL,
    ROW_IDENTITY,
    clean_raw,
    current_rows,
)
from quayside.session import materialize
from quayside.sources.warehouse import (
    QUARANTINED_BOOKINGS,
    STAGING_TABLE,
    WITHDRAWAL_CHANGES,
    WITHDRAWN_FILES,
    Warehouse,
)

#: Columns of a booking whose gaps older versions can fill.
FILLABLE_COLUMNS = ["type", "location", "name", "category", "rating", "price"]


def _trimmed(column: str) -> Column:
    return F.regexp_replace(column, r"^[ \t\r\n]+|[ \t\r\n]+$", "")


def repair_quarantined(wh: Warehouse) -> DataFrame:
    """Repairs bookings whose id or type is only written wrongly, and replaces staging with them included.

    Only rows without a usable id or type are touched. White space around both goes, then one leading
    'BK-' of the id. Rows that stay unusable go to ``QUARANTINED_BOOKINGS`` with the ``reason``. They
    leave staging last, so no older version takes their place. Both tables change in one commit.

    Returns one row per row that was unusable, with its id and type after the repair and the ``status``
    'unrepaired', 'current' (staging holds it) or 'superseded' (staging holds another row of its id).
    """
    rows = wh.committed_raw_bookings()
    unusable = quarantine_reason(try_int("booking_id"), fill_default(normalize_case("type"), UNKNOWN)).isNotNull()
    tidied = rows.filter(unusable).dropDuplicates(ROW_IDENTITY).withColumns(
        {"booking_id": F.regexp_replace(_trimmed("booking_id"), "^BK-", ""), "type": _trimmed("type")}
    )
    reason = quarantine_reason(F.col("booking_id"), F.col("type"))
    touched = materialize(clean_raw(tidied).withColumn("reason", reason), "repaired")
    sound = clean_raw(rows.filter(~unusable)).withColumn("reason", F.lit(None).cast("string"))
    winners = materialize(current_rows(sound.unionByName(touched)), "repaired-staging")
    wh.replace_tables({
        STAGING_TABLE: winners.filter(F.col("reason").isNull()).select(*STAGING_COLUMNS),
        QUARANTINED_BOOKINGS: touched.filter(F.col("reason").isNotNull()),
    })
    held = winners.select(*ROW_IDENTITY, F.lit(True).alias("_held"))
    status = F.when(F.col("reason").isNotNull(), "unrepaired").when(F.col("_held"), "current").otherwise("superseded")
    return touched.join(held, ROW_IDENTITY, "left").select(
        "source_file", "src_pos", "batch_id", "booking_id", "type", status.alias("status")
    )


def withdraw_feed(wh: Warehouse, path_prefix: str) -> DataFrame:
    """Takes back every committed file whose path begins with ``path_prefix`` and returns the staging rows that change.

    The loads of these files are recorded as withdrawn, so later builds leave them out. A corrected file
    that is loaded again counts, as it belongs to a new load. The record, the new staging table and the
    changes are committed together, so a stopped withdrawal can simply be run again.

    A booking changes only if its current row comes from the feed. It is then a 'restore' with the newest
    row of the other files, or a 'delete' with NULLs. One aggregate finds both rows of each booking. A
    staging table that is kept up to date by upserts is not touched and must be rebuilt.
    """
    rows = wh.committed_raw_bookings()
    from_feed = lambda c: F.coalesce(F.startswith(F.col(c), F.lit(path_prefix)), F.lit(False))
    others = [c for c in STAGING_COLUMNS if c != "booking_id" and c not in STAGING_ORDER]
    remaining = F.when(~from_feed("source_file"), F.struct(*STAGING_ORDER, *others))
    # Gathered first, so that no task has to sort and spill a whole large file.
    found = gather(clean_raw(rows), ["booking_id"], STAGING_ORDER).groupBy("booking_id").agg(
        F.max(F.struct(*STAGING_ORDER)).alias("before"), F.max(remaining).alias("after")
    )
    found = materialize(found, "withdrawal")
    values = [F.col(f"after.{c}").alias(c) for c in STAGING_COLUMNS if c != "booking_id"]
    change = F.when(F.col("after").isNull(), "delete").otherwise("restore").alias("change_type")
    files = rows.filter(from_feed("source_file")).select("source_file", "batch_id").distinct()
    earlier = wh.read_table(WITHDRAWN_FILES)
    wh.replace_tables({
        WITHDRAWN_FILES: files if earlier is None else earlier.unionByName(files),
        WITHDRAWAL_CHANGES: found.filter(from_feed("before.source_file")).select("booking_id", change, *values),
        STAGING_TABLE: found.filter(F.col("after").isNotNull()).select("booking_id", *values),
    })
    return wh.read_table(WITHDRAWAL_CHANGES)


def complete_bookings(committed_raw: DataFrame) -> DataFrame:
    """One row per booking with the latest known value of each column, and how many were ``filled`` from older versions.

    Unknown types and locations, NULLs, ratings outside 0-5 and negative or unreadable prices are gaps. An
    empty text and a price of 0 are values. A gap that no version fills gets the default of staging; a
    booking that never had a type is left out, as is the NULL id.

    Each column takes the greatest (staging order, value) among the versions that have one. That is an
    aggregate with a step before the last shuffle, so a booking restated very often costs no more than
    others. Rows are gathered by booking first, so that no task has to sort and spill a whole large file.
    """
    price = try_int("price")
    known = {
        "type": F.nullif(normalize_case("type"), F.lit(UNKNOWN)),
        "location": F.nullif(F.col("location"), F.lit(UNKNOWN)),
        "name": F.col("name"),
        "category": F.col("category"),
        "rating": null_out_of_range(try_float("rating")),
        "price": F.when(price >= 0, price),
    }
    versions = committed_raw.select(
        try_int("booking_id").alias("booking_id"), F.struct(*STAGING_ORDER).alias("_at"), *[v.alias(c) for c, v in known.items()]
    ).filter(F.col("booking_id").isNotNull())
    latest = [F.max(F.when(F.col(c).isNotNull(), F.struct("_at", c))).alias(c) for c in FILLABLE_COLUMNS]
    found = gather(versions, ["booking_id"], ["_at"]).groupBy("booking_id").agg(F.max("_at").alias("_newest"), *latest).filter(F.col("type").isNotNull())
    older = [F.coalesce((F.col(f"{c}._at") < F.col("_newest")).cast("int"), F.lit(0)) for c in FILLABLE_COLUMNS]
    defaults = {"location": UNKNOWN, "price": 0}
    value = lambda c: fill_default(f"{c}.{c}", defaults[c]) if c in defaults else F.col(f"{c}.{c}")
    return found.select(
        "booking_id", *[value(c).alias(c) for c in FILLABLE_COLUMNS], "_newest.loaded_at", "_newest.source_file",
        sum(older[1:], older[0]).alias("filled"),
    )


# --- DuckDB statements of the same rules, over the snapshot tables as views (used by the tests) ---

_UNUSABLE_SQL = "(booking_id IS NULL OR type NOT IN ({}))".format(", ".join(f"'{t}'" for t in APPROVED_TYPES))
_WAS_UNUSABLE_SQL = _UNUSABLE_SQL.replace("booking_id", INT_SQL.format("booking_id")).replace("type", "COALESCE(lower(type), 'unknown')")
_TIDIED_RAW_SQL = f"""
SELECT * REPLACE (
  CASE WHEN {_WAS_UNUSABLE_SQL} THEN regexp_replace(trim(booking_id, E' \\t\\r\\n'), '^BK-', '') ELSE booking_id END AS booking_id,
  CASE WHEN {_WAS_UNUSABLE_SQL} THEN trim(type, E' \\t\\r\\n') ELSE type END AS type)
FROM ({READ_COMMITTED_RAW_SQL})
"""

REPAIR_QUARANTINED_BOOKINGS_SQL = f"""
WITH bad AS (SELECT source_file, src_pos, batch_id FROM ({READ_COMMITTED_RAW_SQL}) WHERE {_WAS_UNUSABLE_SQL}),
ranked AS ({RANKED_STAGING_SQL.replace(COMMITTED_RAW_SQL, _TIDIED_RAW_SQL)})
SELECT source_file, src_pos, batch_id, booking_id, type,
       CASE WHEN {_UNUSABLE_SQL} THEN 'unrepaired' WHEN rn = 1 THEN 'current' ELSE 'superseded' END AS status
FROM ranked JOIN bad USING (source_file, src_pos, batch_id)
"""

#: ``$prefix`` stands for the beginning of the withdrawn paths.
WITHDRAW_FEED_SQL = f"""
WITH b AS (SELECT * FROM ({RANKED_STAGING_SQL}) WHERE rn = 1),
a AS (SELECT * FROM ({RANKED_STAGING_SQL.replace(COMMITTED_RAW_SQL, COMMITTED_RAW_SQL + " AND NOT starts_with(source_file, '$prefix')")}) WHERE rn = 1)
SELECT b.booking_id, CASE WHEN a.loaded_at IS NULL THEN 'delete' ELSE 'restore' END AS change_type,
       a.type, a.location, a.name, a.category, a.rating, GREATEST(a.price, 0 * a.price) AS price, a.loaded_at, a.source_file
FROM b LEFT JOIN a ON a.booking_id IS NOT DISTINCT FROM b.booking_id
WHERE starts_with(b.source_file, '$prefix')
"""

_LATEST_KNOWN_SQL = ", ".join(f"arg_max({c}, v) FILTER ({c} IS NOT NULL) AS {c}" for c in FILLABLE_COLUMNS)
_FILLED_SQL = " + ".join(f"COALESCE((max(v) FILTER ({c} IS NOT NULL) < max(v))::INT, 0)" for c in FILLABLE_COLUMNS)

COMPLETE_BOOKINGS_SQL = f"""
WITH known AS (
  SELECT {INT_SQL.format("booking_id")} AS booking_id, nullif(lower(type), 'unknown') AS type,
    nullif(location, 'unknown') AS location, name, category,
    CASE WHEN {DBL_SQL.format("rating")} BETWEEN 0 AND 5 THEN {DBL_SQL.format("rating")} END AS rating,
    CASE WHEN {INT_SQL.format("price")} >= 0 THEN {INT_SQL.format("price")} END AS price,
    loaded_at, source_file, src_pos, batch_id
  FROM ({READ_COMMITTED_RAW_SQL})
),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY booking_id ORDER BY loaded_at, source_file, src_pos, batch_id) AS v
  FROM known WHERE booking_id IS NOT NULL
),
latest AS (
  SELECT booking_id, {_LATEST_KNOWN_SQL}, arg_max(loaded_at, v) AS loaded_at, arg_max(source_file, v) AS source_file,
    {_FILLED_SQL} AS filled
  FROM numbered GROUP BY booking_id
)
SELECT * REPLACE (COALESCE(location, 'unknown') AS location, COALESCE(price, 0) AS price) FROM latest WHERE type IS NOT NULL
"""
