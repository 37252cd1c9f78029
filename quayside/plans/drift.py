"""How far the values of each load moved from all loads before it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.config import UNKNOWN
from quayside.functions import fill_default, normalize_case, try_float, try_int
from quayside.plans.staging import DBL_SQL, INT_SQL, READ_COMMITTED_RAW_SQL
from quayside.session import materialize


def _price_range(price: Column) -> Column:
    """The price with all but its first two digits set to 0, such as 1200 for 1234."""
    digits = price.cast("string")
    return F.rpad(F.left(digits, F.lit(2)), F.length(digits), F.lit("0")).cast("bigint")


def _own_and_earlier(counts: DataFrame, by: list[str], loads: int) -> DataFrame:
    """Rows of each load (``own``) and of all loads before it (``earlier``) per value of ``by``, from counts ``n``."""
    every = counts.select(*by).distinct().withColumn("load", F.explode(F.sequence(F.lit(1), F.lit(loads))))
    filled = every.join(counts.groupBy(*by, "load").agg(F.sum("n").alias("n")), [*by, "load"], "left")
    before = Window.partitionBy(*by).orderBy("load").rowsBetween(Window.unboundedPreceding, -1)
    both = F.array(
        F.struct(F.lit("own").alias("side"), F.col("n").alias("rows")),
        F.struct(F.lit("earlier").alias("side"), F.sum("n").over(before).alias("rows")),
    )
    return filled.select(*by, "load", both.alias("both")).select(*by, "load", F.inline("both")).filter("rows > 0")


def _median_prices(counts: DataFrame, loads: int) -> DataFrame:
    """Exact lower medians of each load's prices and of those before it, from rows (load, price, n).

    A first pass finds the price range in which each median lies, and a second one the price in it. Their
    windows hold one row per load, per range or per price of one range, never the rows of a load.
    """
    counts = counts.withColumn("range", _price_range(F.col("price")))
    reached = lambda unit: F.sum("rows").over(Window.partitionBy("load", "side").orderBy(unit))
    half = F.ceil(F.sum("rows").over(Window.partitionBy("load", "side")) / 2)
    ranges = _own_and_earlier(counts, ["range"], loads).withColumns({"upto": reached("range"), "half": half})
    ranges = ranges.filter((F.col("upto") >= F.col("half")) & (F.col("upto") - F.col("rows") < F.col("half"))).select(
        "load", "side", "range", (F.col("half") - F.col("upto") + F.col("rows")).alias("wanted")
    )
    ranges = materialize(ranges, "median-ranges")
    near = counts.join(ranges.select("range").distinct(), "range", "left_semi")
    prices = _own_and_earlier(near, ["range", "price"], loads).join(ranges, ["load", "side", "range"])
    found = prices.withColumn("upto", reached("price")).filter(F.col("upto") >= F.col("wanted"))
    of = lambda side: F.min(F.when(F.col("side") == side, F.col("price")))
    return found.groupBy("load").agg(of("own").alias("median_price"), of("earlier").alias("earlier_median_price"))


def load_value_drift(committed_distinct: DataFrame) -> DataFrame:
    """One row per load but the first: its typical price, missing ratings and types against all earlier loads.

    Loads are ordered by their earliest load time, then by batch id. Medians are exact: the smallest price
    that at least half of the prices above 0 do not exceed, NULL without any. ``type_shift`` is the share
    of rows that would have to change their type to give the earlier mix: 0 for the same mix, 1 for no common type.

    The rows are read once and reduced to counts per load, type and price, from which all else follows.
    """
    price = try_int("price")
    cells = committed_distinct.select(
        "batch_id", "loaded_at", fill_default(normalize_case("type"), UNKNOWN).alias("type"),
        F.when(price > 0, price).alias("price"), try_float("rating").isNull().cast("bigint").alias("unrated"),
    ).groupBy("batch_id", "type", "price").agg(
        F.count("*").alias("n"), F.sum("unrated").alias("unrated"), F.min("loaded_at").alias("loaded_at")
    )
    cells = materialize(cells, "load-cells")
    # One row per load.
    order = Window.orderBy("loaded_at", "batch_id")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    totals = cells.groupBy("batch_id").agg(F.min("loaded_at").alias("loaded_at"), F.sum("n").alias("rows"), F.sum("unrated").alias("unrated"))
    totals = materialize(totals.select(
        "batch_id", F.row_number().over(order).alias("load"), "rows", "unrated",
        F.sum("rows").over(earlier).alias("earlier_rows"), F.sum("unrated").over(earlier).alias("earlier_unrated"),
    ), "loads")
    numbered = cells.join(totals.select("batch_id", "load", "rows", "earlier_rows"), "batch_id")

    # Shares are compared as whole numbers, over the common denominator rows * earlier_rows.
    whole = lambda c: F.col(c).cast("decimal(19,0)")
    types = numbered.groupBy("type", "load", "rows", "earlier_rows").agg(F.sum("n").alias("n"))
    seen = F.sum("n").over(Window.partitionBy("type").orderBy("load").rowsBetween(Window.unboundedPreceding, -1))
    common = F.least(whole("n") * whole("earlier_rows"), whole("seen") * whole("rows"))
    kept = types.withColumn("seen", F.coalesce(seen, F.lit(0))).groupBy("load").agg(F.sum(common).alias("common"))

    priced = numbered.filter(F.col("price").isNotNull()).groupBy("load", "price").agg(F.sum("n").alias("n"))
    medians = _median_prices(priced, totals.count())
    all_pairs = whole("rows") * whole("earlier_rows")
    return totals.filter("load > 1").join(kept, "load").join(medians, "load", "left").select(
        "batch_id", "median_price", "earlier_median_price",
        (F.col("unrated") / F.col("rows")).alias("unrated_share"),
        (F.col("earlier_unrated") / F.col("earlier_rows")).alias("earlier_unrated_share"),
        ((all_pairs - F.col("common")).cast("double") / all_pairs.cast("double")).alias("type_shift"),
    )


# --- DuckDB statement of the same rules, over the snapshot tables as views (used by the tests) ---

LOAD_VALUE_DRIFT_SQL = f"""
WITH r AS (
  SELECT batch_id, loaded_at, COALESCE(lower(type), 'unknown') AS type, {DBL_SQL.format("rating")} IS NULL AS unrated,
    CASE WHEN {INT_SQL.format("price")} > 0 THEN {INT_SQL.format("price")} END AS price
  FROM ({READ_COMMITTED_RAW_SQL})
),
b AS (SELECT batch_id, row_number() OVER (ORDER BY min(loaded_at), batch_id) AS load FROM r GROUP BY batch_id),
own AS (SELECT load, batch_id, quantile_disc(price, 0.5) AS median_price, avg(unrated::INT) AS unrated_share
        FROM r JOIN b USING (batch_id) GROUP BY ALL),
old AS (SELECT b.load, quantile_disc(price, 0.5) AS earlier_median_price, avg(unrated::INT) AS earlier_unrated_share
        FROM b JOIN b e ON e.load < b.load JOIN r ON r.batch_id = e.batch_id GROUP BY ALL),
mix AS (SELECT load, type, count(*) / sum(count(*)) OVER (PARTITION BY load) AS share FROM r JOIN b USING (batch_id) GROUP BY load, type),
old_mix AS (SELECT b.load, type, count(*) / sum(count(*)) OVER (PARTITION BY b.load) AS share
            FROM b JOIN b e ON e.load < b.load JOIN r ON r.batch_id = e.batch_id GROUP BY b.load, type),
shift AS (SELECT load, sum(abs(COALESCE(mix.share, 0) - COALESCE(old_mix.share, 0))) / 2 AS type_shift
          FROM mix FULL JOIN old_mix USING (load, type) GROUP BY load)
SELECT * EXCLUDE (load) FROM own JOIN old USING (load) JOIN shift USING (load)
"""
