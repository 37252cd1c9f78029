"""Raw → staging → mart.

Staging casts and defaults the raw text and keeps the current row of every booking id; the audit
view holds every committed raw row that lost; the mart drops unknown types and blanks ratings
outside 0–5. All three are single-pass aggregations and projections: no window, so a hot id (the
NULL id collects every unparseable spelling) is combined on the map side rather than in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.config import STAGING_COLUMNS, STAGING_ORDER, UNKNOWN
from quayside.functions import (
    clamp_non_negative,
    fill_default,
    normalize_case,
    null_out_of_range,
    try_float,
    try_int,
)
from quayside.operators.dedup import latest_per_key

ROW_IDENTITY = ["batch_id", "source_file", "src_pos"]


def clean_raw(raw: DataFrame, clamp_price: bool = True) -> DataFrame:
    """Casts and defaults raw text rows; lineage columns (``src_pos``, ``batch_id``) are kept.

    booking_id and price go through :func:`try_int`, rating through :func:`try_float`; type is
    lower-cased and, like location, defaults to 'unknown'. price NULL becomes 0, and with
    ``clamp_price`` negatives become 0 as well (the staging table); the audit view keeps them.
    """
    price = fill_default(try_int("price"), 0)
    if clamp_price:
        price = clamp_non_negative(price)
    return raw.select(
        try_int("booking_id").alias("booking_id"),
        fill_default(normalize_case("type"), UNKNOWN).alias("type"),
        fill_default("location", UNKNOWN).alias("location"),
        "name",
        "category",
        try_float("rating").alias("rating"),
        price.cast("bigint").alias("price"),
        "loaded_at",
        "source_file",
        "src_pos",
        "batch_id",
    )


def current_rows(cleaned: DataFrame) -> DataFrame:
    """The winning cleaned row per booking_id value (NULL ids form one group), lineage kept."""
    return latest_per_key(cleaned, ["booking_id"], STAGING_ORDER)


def build_staging(committed_raw: DataFrame, columns: Sequence[str] = STAGING_COLUMNS) -> DataFrame:
    """The staging table: one row per booking_id value, the newest by (loaded_at, source_file, src_pos).

    Exact repeated raw rows tie on every column, so they count once without a separate distinct.
    Callers that need few ``columns`` name them, so that no others are read and shuffled.
    """
    needed = dict.fromkeys(["booking_id", *STAGING_ORDER, *columns])
    return current_rows(clean_raw(committed_raw).select(*needed)).select(*columns)


def build_staging_audit(committed_raw: DataFrame) -> DataFrame:
    """Every committed raw row except the one staging keeps per booking_id, negatives unclamped.

    Staging rows plus audit rows equal the committed raw rows, exact repeats included: the kept
    row's extra copies land here. Copies share their row identity (batch, file, position), so one shuffle
    on that near-unique key brings them together and to the identity of the winner, which takes one.
    """
    cleaned = clean_raw(committed_raw, clamp_price=False)
    winners = current_rows(cleaned.select("booking_id", *STAGING_ORDER)).select(*ROW_IDENTITY, F.lit(True).alias("_won"))
    copies = Window.partitionBy(*ROW_IDENTITY).orderBy("loaded_at")
    numbered = cleaned.withColumn("_copy", F.row_number().over(copies))
    kept = F.coalesce("_won", F.lit(False)) & (F.col("_copy") == 1)
    return numbered.join(winners, ROW_IDENTITY, "left").filter(~kept).select(*STAGING_COLUMNS)


def build_mart(staging: DataFrame) -> DataFrame:
    """The business mart: rows typed exactly 'unknown' are dropped (other types stay, even unapproved
    or empty ones), ratings outside 0–5 and NaN become NULL, and negative prices 0. ``staging`` may have
    only some of its columns, ``type`` among them."""
    cleaned = {
        "rating": null_out_of_range("rating").alias("rating"),
        "price": clamp_non_negative("price").cast("bigint").alias("price"),
    }
    known = staging.filter(~F.col("type").eqNullSafe(UNKNOWN))
    return known.select(*[cleaned.get(c, F.col(c)) for c in staging.columns])


# --- DuckDB statements of the same rules, over the snapshot tables as views (used by the tests) ---

# Raw text to integer and to double, as try_int / try_float.
INT_SQL = "TRY_CAST(TRY_CAST(trim({0}) AS DECIMAL(38,0)) AS BIGINT)"
DBL_SQL = "CASE WHEN regexp_matches({0}, '[dDfF]\\s*$') THEN NULL ELSE TRY_CAST(trim({0}) AS DOUBLE) END"

COMMITTED_RAW_SQL = (
    "SELECT * FROM raw_bookings WHERE batch_id IN (SELECT batch_id FROM processed_files WHERE batch_id IS NOT NULL)"
)

READ_COMMITTED_RAW_SQL = f"SELECT DISTINCT * FROM ({COMMITTED_RAW_SQL})"

CLEANED_RAW_SQL = f"""
SELECT {INT_SQL.format("booking_id")} AS booking_id,
       COALESCE(lower(type), 'unknown') AS type,
       COALESCE(location, 'unknown') AS location,
       name, category,
       {DBL_SQL.format("rating")} AS rating,
       COALESCE({INT_SQL.format("price")}, 0) AS price,
       loaded_at, source_file, src_pos, batch_id
FROM ({COMMITTED_RAW_SQL})
"""

RANKED_STAGING_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY booking_id
    ORDER BY loaded_at DESC, source_file DESC, src_pos DESC, batch_id DESC) AS rn
FROM ({CLEANED_RAW_SQL})
"""

BUILD_STAGING_SQL = f"""
SELECT booking_id, type, location, name, category, rating, GREATEST(price, 0) AS price, loaded_at, source_file
FROM ({RANKED_STAGING_SQL}) WHERE rn = 1
"""

BUILD_STAGING_AUDIT_SQL = f"""
SELECT booking_id, type, location, name, category, rating, price, loaded_at, source_file
FROM ({RANKED_STAGING_SQL}) WHERE rn > 1
"""

BUILD_MART_SQL = f"""
SELECT booking_id, type, location, name, category,
       CASE WHEN rating >= 0 AND rating <= 5 AND NOT isnan(rating) THEN rating END AS rating,
       GREATEST(price, 0) AS price, loaded_at, source_file
FROM ({BUILD_STAGING_SQL}) WHERE type <> 'unknown'
"""
