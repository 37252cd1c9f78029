"""Booking-specific settings shared by every layer: column lists, schemas and the approved types.

Everything else in the package is generic and takes column names and values as arguments; this
module is the one place that knows the shape of a travel booking.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The seven business fields of a booking, in raw-table order.
BUSINESS_COLUMNS = ["booking_id", "type", "location", "name", "category", "rating", "price"]

# Lineage columns stamped on every raw row by a load.
LINEAGE_COLUMNS = ["loaded_at", "source_file", "src_pos", "batch_id"]

RAW_COLUMNS = BUSINESS_COLUMNS + LINEAGE_COLUMNS

# Columns of the staging table, the staging audit view and the mart.
STAGING_COLUMNS = [
    "booking_id", "type", "location", "name", "category", "rating", "price", "loaded_at", "source_file",
]

# Types the quality suite accepts; anything else (after lower-casing) is an unapproved type.
APPROVED_TYPES = ("attraction", "hotel", "restaurant", "flight", "unknown")

# Default written for a NULL type or location in staging.
UNKNOWN = "unknown"

# Order that decides which raw row of a booking id is the current one (all descending).
STAGING_ORDER = ["loaded_at", "source_file", "src_pos", "batch_id"]

# Route labels of the in-file load.
VALID, DUPLICATE, INVALID = "valid", "duplicate", "invalid"

# Reasons a landed JSON file is refused.
EMPTY_FILE, MALFORMED, NO_BOOKINGS_ARRAY = "empty_file", "malformed", "no_bookings_array"

RAW_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in BUSINESS_COLUMNS]
    + [
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("src_pos", T.LongType()),
        T.StructField("batch_id", T.StringType()),
    ]
)

STAGING_SCHEMA = T.StructType(
    [
        T.StructField("booking_id", T.LongType()),
        T.StructField("type", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("price", T.LongType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("source_file", T.StringType()),
    ]
)

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("filename", T.StringType()),
        T.StructField("batch_id", T.StringType()),
        T.StructField("processed_at", T.TimestampType()),
    ]
)

LISTING_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("is_dir", T.BooleanType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("modified_at", T.TimestampType()),
    ]
)

# A landed JSON document: one object holding a "bookings" array. Every element is kept as JSON
# text first and parsed on its own, so one malformed element cannot blank out its neighbours.
JSON_DOCUMENT_SCHEMA = "bookings STRING, _corrupt_record STRING"
JSON_ARRAY_SCHEMA = "bookings ARRAY<STRING>"

# One booking record. Every leaf is read as text, so numbers keep a value-preserving spelling and a
# field missing from every record still resolves to NULL rather than failing the read.
JSON_RECORD_SCHEMA = (
    "booking_id STRING, type STRING, location STRING, "
    "metadata STRUCT<name STRING, category STRING, rating STRING, price STRING>"
)

# Where each business column lives inside a JSON record.
JSON_FIELD_PATHS = {
    "booking_id": "booking_id",
    "type": "type",
    "location": "location",
    "name": "metadata.name",
    "category": "metadata.category",
    "rating": "metadata.rating",
    "price": "metadata.price",
}

# Landing folder the listing tables describe; loads consider files directly inside it only.
LANDING_DIR = "/data/landing"
