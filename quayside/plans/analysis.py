"""Ad-hoc analysis of landed JSON and analytics over the published mart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.config import UNKNOWN
from quayside.operators.dedup import rank_by_key
from quayside.operators.profiling import approx_distinct
from quayside.plans.staging import BUILD_MART_SQL, BUILD_STAGING_SQL
from quayside.sources.landing import JSON_ELEMENTS_SQL, SCAN_JSON_BOOKINGS_SQL, classify_documents

ATTRACTION = "attraction"


# --- landed JSON, before any cleaning -----------------------------------------------------------


def json_analysis(records: DataFrame) -> DataFrame:
    """One row: records typed exactly 'attraction', and distinct type values (NULL counts as one)."""
    return records.agg(
        F.count_if(F.col("type") == ATTRACTION).cast("bigint").alias("attraction_count"),
        (F.count_distinct("type") + F.coalesce(F.max(F.col("type").isNull()).cast("int"), F.lit(0))).cast("bigint").alias("distinct_types"),
    )


def attraction_count(records: DataFrame) -> DataFrame:
    return records.agg(F.count_if(F.col("type") == ATTRACTION).cast("bigint").alias("attraction_count"))


def distinct_types(records: DataFrame) -> DataFrame:
    """Distinct raw type values, exactly as written, NULL included (unlike ``collect_set``)."""
    return records.select("type").distinct()


def attraction_details(records: DataFrame) -> DataFrame:
    """Name and location of every record typed exactly 'attraction', repeats kept."""
    return records.filter(F.col("type") == ATTRACTION).select("name", "location")


def _json_kind(value: Column) -> Column:
    schema = F.schema_of_variant(value)
    return (
        F.when(value.isNull() | (schema == "VOID"), "null")
        .when(schema == "STRING", "string")
        .when(schema == "BOOLEAN", "boolean")
        .when(schema.startswith("OBJECT"), "object")
        .when(schema.startswith("ARRAY"), "array")
        .otherwise("number")
    )


def json_field_inventory(docs: DataFrame) -> DataFrame:
    """Per file, field path and JSON value kind: how many records carry that field with that kind.

    Paths are each record key and 'metadata.<key>' inside an object-valued metadata. Every record
    is parsed into a map of variants, so the kind is the value's own JSON type.
    """
    elements = classify_documents(docs).filter(F.col("reason").isNull()).select(
        F.col("file_path").alias("source_file"), F.posexplode("elements").alias("src_pos", "_element")
    )
    top = elements.select(
        "source_file", "src_pos", F.explode(F.from_json("_element", "MAP<STRING, VARIANT>")).alias("field", "_value")
    ).withColumn("kind", _json_kind(F.col("_value")))
    nested = top.filter((F.col("field") == "metadata") & (F.col("kind") == "object")).select(
        "source_file", "src_pos", F.explode(F.col("_value").try_cast("map<string, variant>")).alias("_key", "_value")
    ).select(
        "source_file", "src_pos", F.concat(F.lit("metadata."), F.col("_key")).alias("field"), "_value"
    ).withColumn("kind", _json_kind(F.col("_value")))
    both = top.select("source_file", "field", "kind").unionByName(nested.select("source_file", "field", "kind"))
    return both.groupBy("source_file", "field", "kind").agg(F.count(F.lit(1)).cast("bigint").alias("records"))


def duplicate_landed_files(docs: DataFrame) -> DataFrame:
    """Non-empty landed files whose bodies are identical to another file's.

    Bodies are compared through a content key (SHA-256, 64-bit xxHash and length together), so
    only small keys are shuffled rather than whole files. first_path is the group's smallest path in
    binary order, copies the group's size.
    """
    keyed = docs.filter(F.col("body") != "").select(
        "file_path",
        F.sha2("body", 256).alias("_sha"),
        F.xxhash64("body").alias("_xx"),
        F.length("body").alias("_len"),
    )
    key = ["_sha", "_xx", "_len"]
    groups = keyed.groupBy(*key).agg(
        F.min("file_path").alias("first_path"), F.count(F.lit(1)).cast("bigint").alias("copies")
    ).filter(F.col("copies") >= 2)
    return keyed.join(groups, key).select("file_path", "first_path", "copies")


# --- published mart -----------------------------------------------------------------------------


def mart_summary_by_type_location(mart: DataFrame) -> DataFrame:
    return mart.groupBy("type", "location").agg(
        F.count(F.lit(1)).cast("bigint").alias("bookings"),
        F.sum("price").cast("bigint").alias("total_price"),
        F.count("rating").cast("bigint").alias("rated"),
        F.avg("rating").alias("avg_rating"),
    )


def top_locations(mart: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` locations with the most rows; ties by location in binary order.

    The per-location counts are combined map-side, then ``orderBy().limit()`` keeps only a top-k
    per partition before the final merge; the rank is numbered over those ``k`` rows alone.
    """
    counts = mart.groupBy("location").agg(F.count(F.lit(1)).cast("bigint").alias("bookings"))
    top = counts.orderBy(F.col("bookings").desc(), F.col("location").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("bookings").desc(), F.col("location").asc()))
    return top.select(rank.cast("int").alias("rank"), "location", "bookings")


def _with_total(df: DataFrame, total: DataFrame) -> DataFrame:
    # ``total`` is a global aggregate: exactly one row, so broadcasting it is bounded.
    return df.withColumn("_k", F.lit(1)).join(F.broadcast(total.withColumn("_k", F.lit(1))), "_k").drop("_k")


def approx_price_quantiles(mart: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per type: exact row count and approximate 0.5 / 0.9 / 0.99 price quantiles (GK sketch,
    rank error at most rows/accuracy)."""
    q = F.percentile_approx("price", [0.5, 0.9, 0.99], accuracy)
    return mart.groupBy("type").agg(F.count(F.lit(1)).cast("bigint").alias("rows"), q.alias("_q")).select(
        "type", "rows", *[F.col("_q")[i].cast("bigint").alias(n) for i, n in enumerate(("p50", "p90", "p99"))]
    )


def approx_top_locations(mart: DataFrame, share: float = 0.0075) -> DataFrame:
    """Heavy-hitter locations: every location holding at least ``share`` of all rows.

    Per-location counts are combined map-side (one partial row per location per task), so a hot
    location costs nothing extra; the threshold sits between the 0.5% and 1% marks.
    """
    counts = mart.groupBy("location").agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n").alias("_total"))
    return _with_total(counts, total).filter(F.col("n") >= F.col("_total") * share).select(
        "location", F.col("n").cast("double").alias("approx_bookings")
    )


def approx_distinct_venues(staging: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per location: HyperLogLog estimate of distinct non-NULL venue names (exact for small counts)."""
    return staging.groupBy("location").agg(approx_distinct(F.col("name"), lg_k).alias("approx_venues"))


def suspicious_prices(mart: DataFrame, reach: int = 3) -> DataFrame:
    """Bookings priced more than ``reach`` quartile distances above the upper quartile of their type.

    Prices of 0 stand for missing ones and are left out. Quartiles are exact: the prices at the ranks
    that a quarter and three quarters of a type's rows make up. Ranks come from :func:`rank_by_key`,
    so a type that holds most bookings is spread over many tasks. ``mart`` is read several times and
    should be a stored table.
    """
    priced = mart.filter(F.col("price") > 0)
    sizes = priced.groupBy("type").agg(F.count(F.lit(1)).alias("_n"))
    ranked = rank_by_key(priced.select("type", "price"), ["type"], ["price"], name="_rank", descending=False)
    at = lambda quarters: F.max(F.when(F.col("_rank") == F.ceil(F.col("_n") * quarters / 4), F.col("price"))).cast("decimal(20,0)")
    quartiles = ranked.join(sizes, "type").groupBy("type").agg(at(1).alias("_q1"), at(3).alias("_q3"))
    limits = quartiles.select("type", (F.col("_q3") + reach * (F.col("_q3") - F.col("_q1"))).cast("decimal(38,0)").alias("upper_limit"))
    return priced.join(limits, "type").filter(F.col("price") > F.col("upper_limit")).select(
        "booking_id", "type", "location", "name", "price", "upper_limit", "source_file"
    )


def venue_directory(mart: DataFrame) -> DataFrame:
    """One row per venue: how many bookings it has, what it is, how it is rated and what it usually costs.

    A venue is a location and a name, whatever their case and white space; rows without either are left
    out. ``type`` and ``category`` are the most frequent ones, the smallest of those tied. ``usual_price``
    is the smallest price above 0 that at least half of the venue's prices do not exceed. Its window holds
    one row per distinct price of a venue, not one per booking. ``mart`` is read twice and should be a stored table.
    """
    plain = lambda c: F.trim(F.regexp_replace(F.lower(c), r"[ \t\r\n]+", " ")).alias(c)
    venue = ["location", "name"]
    named = mart.select(*[plain(c) for c in venue], "type", "category", "rating", "price").filter(
        (F.col("name") != "") & ~F.col("location").isin("", UNKNOWN)
    )
    venues = named.groupBy(*venue).agg(
        F.count("*").alias("bookings"),
        F.mode("type", True).alias("type"),
        F.mode("category", True).alias("category"),
        F.avg("rating").alias("avg_rating"),
    )
    prices = named.filter(F.col("price") > 0).groupBy(*venue, "price").agg(F.count("*").alias("_n"))
    of_venue = Window.partitionBy(*venue)
    upto, total = F.sum("_n").over(of_venue.orderBy("price")), F.sum("_n").over(of_venue)
    usual = prices.select(*venue, "price", (2 * upto >= total).alias("_half")).filter("_half")
    usual = usual.groupBy(*venue).agg(F.min("price").alias("usual_price"))
    return venues.join(usual, venue, "left").select(*venue, "bookings", "type", "category", "avg_rating", "usual_price")


# --- DuckDB statements of the same results, over the snapshot tables as views (used by the tests) ---

JSON_BOOKING_ANALYSIS_SQL = f"""
SELECT count(*) FILTER (WHERE type = 'attraction') AS attraction_count,
       count(DISTINCT type) + max(CASE WHEN type IS NULL THEN 1 ELSE 0 END) AS distinct_types
FROM ({SCAN_JSON_BOOKINGS_SQL})
"""

ATTRACTION_COUNT_SQL = f"SELECT count(*) AS attraction_count FROM ({SCAN_JSON_BOOKINGS_SQL}) WHERE type = 'attraction'"

DISTINCT_RAW_TYPES_SQL = f"SELECT DISTINCT type FROM ({SCAN_JSON_BOOKINGS_SQL})"

ATTRACTION_DETAILS_SQL = f"SELECT name, location FROM ({SCAN_JSON_BOOKINGS_SQL}) WHERE type = 'attraction'"

_KIND_SQL = """CASE WHEN {0} IS NULL THEN 'null' ELSE CASE json_type({0}) WHEN 'VARCHAR' THEN 'string'
  WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array'
  ELSE 'number' END END"""

_ENTRIES_SQL = """unnest(map_entries(json_transform({0}, '"MAP(VARCHAR, JSON)"')))"""

JSON_FIELD_INVENTORY_SQL = f"""
WITH el AS ({JSON_ELEMENTS_SQL}),
top AS (SELECT source_file, {_ENTRIES_SQL.format("e")} AS kv FROM el WHERE json_type(e) = 'OBJECT'),
nested AS (SELECT source_file, {_ENTRIES_SQL.format("kv.value")} AS mv FROM top
           WHERE kv.key = 'metadata' AND json_type(kv.value) = 'OBJECT'),
fields AS (
  SELECT source_file, kv.key AS field, {_KIND_SQL.format("kv.value")} AS kind FROM top
  UNION ALL
  SELECT source_file, 'metadata.' || mv.key AS field, {_KIND_SQL.format("mv.value")} AS kind FROM nested
)
SELECT source_file, field, kind, count(*) AS records FROM fields GROUP BY ALL
"""

DUPLICATE_LANDED_FILES_SQL = """
SELECT file_path, min(file_path) OVER (PARTITION BY body) AS first_path, count(*) OVER (PARTITION BY body) AS copies
FROM landing_json WHERE body <> '' QUALIFY count(*) OVER (PARTITION BY body) >= 2
"""

MART_SUMMARY_BY_TYPE_LOCATION_SQL = f"""
SELECT type, location, count(*) AS bookings, sum(price) AS total_price, count(rating) AS rated, avg(rating) AS avg_rating
FROM ({BUILD_MART_SQL}) GROUP BY type, location
"""

TOP_LOCATIONS_SQL = f"""
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY count(*) DESC, location) AS rank, location, count(*) AS bookings
  FROM ({BUILD_MART_SQL}) GROUP BY location
) WHERE rank <= 10
"""

# Exact values the approximate jobs estimate.
PRICE_QUANTILE_RANKS_SQL = f"""
SELECT type, price, row_number() OVER (PARTITION BY type ORDER BY price) AS rank, count(*) OVER (PARTITION BY type) AS rows
FROM ({BUILD_MART_SQL})
"""

LOCATION_SHARES_SQL = f"""
SELECT location, count(*) AS bookings, count(*) / sum(count(*)) OVER () AS share FROM ({BUILD_MART_SQL}) GROUP BY location
"""

DISTINCT_VENUES_PER_LOCATION_SQL = f"""
SELECT location, count(DISTINCT name) AS venues FROM ({BUILD_STAGING_SQL}) GROUP BY location
"""

SUSPICIOUS_PRICES_SQL = f"""
WITH m AS (SELECT * FROM ({BUILD_MART_SQL}) WHERE price > 0),
q AS (SELECT type, quantile_disc(price, 0.25)::HUGEINT AS q1, quantile_disc(price, 0.75)::HUGEINT AS q3 FROM m GROUP BY type)
SELECT booking_id, type, location, name, price, q3 + 3 * (q3 - q1) AS upper_limit, source_file
FROM m JOIN q USING (type) WHERE price > q3 + 3 * (q3 - q1)
"""

_PLAIN_SQL = "trim(regexp_replace(lower({0}), '[ \\t\\r\\n]+', ' ', 'g'))"
_MOST_FREQUENT_SQL = """(SELECT location, name, {0} FROM v WHERE {0} IS NOT NULL GROUP BY location, name, {0}
  QUALIFY row_number() OVER (PARTITION BY location, name ORDER BY count(*) DESC, {0}) = 1)"""

VENUE_DIRECTORY_SQL = f"""
WITH v AS (
  SELECT * FROM (SELECT * REPLACE ({_PLAIN_SQL.format("location")} AS location, {_PLAIN_SQL.format("name")} AS name) FROM ({BUILD_MART_SQL}))
  WHERE name <> '' AND location NOT IN ('', 'unknown')
),
g AS (
  SELECT location, name, count(*) AS bookings, avg(rating) AS avg_rating, quantile_disc(price, 0.5) FILTER (price > 0) AS usual_price
  FROM v GROUP BY location, name
)
SELECT * FROM g LEFT JOIN {_MOST_FREQUENT_SQL.format("type")} USING (location, name)
LEFT JOIN {_MOST_FREQUENT_SQL.format("category")} USING (location, name)
"""
