"""Shards of near-equal size through a fixed set of virtual slots.

Records hash into a few thousand slots whose number never changes. Bytes are summed per slot, and a
small map says which shard holds each slot. Balancing or adding shards edits that map, so only the
records of the moved slots change place. Every edit is stored as a new version of the map.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.session import materialize

SLOTS = 8192
MAP_SCHEMA = "version int, slot int, shard int"


def slot_of(*keys: Column, slots: int = SLOTS) -> Column:
    """The slot of a record, from the hash of its keys. NULL keys hash like any other value."""
    return F.pmod(F.xxhash64(*keys), F.lit(slots)).cast("int")


def slot_bytes(df: DataFrame, slot: str, size: str) -> dict[int, int]:
    """Bytes per slot: at most one number for each of the fixed slots, whatever the input."""
    return {r[0]: int(r[1]) for r in df.groupBy(slot).agg(F.sum(size)).collect()}


def rebalance(slot_map: dict[int, int], sizes: dict[int, int], shards: int) -> dict[int, int]:
    """``slot_map`` with as few bytes moved as bring the sizes of ``shards`` shards close together.

    While a slot of the fullest shard makes it and the emptiest more equal, the one that comes
    closest to evening them out moves. A new shard starts empty and so only takes slots.
    """
    new = dict(slot_map)
    held: list[dict[int, int]] = [{} for _ in range(shards)]
    for slot, shard in new.items():
        held[shard][slot] = sizes.get(slot, 0)
    totals = [sum(h.values()) for h in held]
    while True:
        fullest, emptiest = totals.index(max(totals)), totals.index(min(totals))
        gap = totals[fullest] - totals[emptiest]
        slot, size = min(
            ((s, n) for s, n in held[fullest].items() if 0 < n < gap), key=lambda x: abs(2 * x[1] - gap), default=(-1, 0)
        )
        if slot < 0:
            return new
        held[emptiest][slot] = held[fullest].pop(slot)
        totals[fullest] -= size
        totals[emptiest] += size
        new[slot] = emptiest


def store_map(spark: SparkSession, folder: str, version: int, slot_map: dict[int, int]) -> None:
    """Adds one version to the map kept in ``folder``; earlier versions stay readable."""
    rows = [(version, slot, shard) for slot, shard in sorted(slot_map.items())]
    spark.createDataFrame(rows, MAP_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def latest_version(spark: SparkSession, folder: str) -> int | None:
    return spark.read.schema(MAP_SCHEMA).parquet(folder).agg(F.max("version")).first()[0]


def load_map(spark: SparkSession, folder: str, version: int | None = None) -> DataFrame:
    """``slot`` and ``shard`` of one version, by default the latest."""
    versions = spark.read.schema(MAP_SCHEMA).parquet(folder)
    version = latest_version(spark, folder) if version is None else version
    return versions.where(F.col("version") == version).select("slot", "shard")


def assign_shards(df: DataFrame, size_col: str, keys: list[str], shards: int, map_folder: str) -> DataFrame:
    """Adds (or replaces) ``shard``, ``virtual_slot`` and ``place``, the row's number within its shard from 0.

    Shards have near-equal sums of ``size_col`` as long as no single slot outweighs a shard. The map
    is kept in ``map_folder``. Its first version deals the slots out in turn; each call balances the latest
    version for its input, so that few rows move, and stores the outcome as the next. ``df`` should be narrow, as its rows are shuffled once by slot. NULL sizes weigh
    nothing. Equal keys share a slot, repeated rows included, so pick keys that tell records apart.
    """
    spark = df.sparkSession
    names = [c for c in df.columns if c not in ("shard", "virtual_slot", "place")]
    # Other names while the work goes on, as a column may be called anything.
    kept = [f"c{k}" for k in range(len(names))]
    keys, size_col = [kept[names.index(k)] for k in keys], kept[names.index(size_col)]
    df = df.select(*names).toDF(*kept)
    placed = materialize(df.withColumn("virtual_slot", slot_of(*[F.col(k) for k in keys])), "slots")
    spark.createDataFrame([], MAP_SCHEMA).write.mode("ignore").parquet(map_folder)
    version = latest_version(spark, map_folder)
    if version is None:
        version = 0
        store_map(spark, map_folder, version, {slot: slot % shards for slot in range(SLOTS)})
    # Slots of shards that no longer exist are dealt out before balancing.
    held = {slot: shard if shard < shards else slot % shards for slot, shard in load_map(spark, map_folder, version).collect()}
    store_map(spark, map_folder, version + 1, rebalance(held, slot_bytes(placed, "virtual_slot", size_col), shards))
    slot_map = load_map(spark, map_folder, version + 1).withColumnRenamed("slot", "virtual_slot")

    # Places are counted within slots, and a slot begins where the slots before it in the shard end.
    counts = placed.groupBy("virtual_slot").agg(F.count("*").alias("rows")).join(F.broadcast(slot_map), "virtual_slot")
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    begins = counts.select("virtual_slot", "shard", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("begins"))
    within = Window.partitionBy("virtual_slot").orderBy(*keys)
    return (
        placed.withColumn("_place", F.row_number().over(within))
        .join(F.broadcast(begins), "virtual_slot")  # one row per slot
        .withColumn("place", F.col("begins") + F.col("_place") - 1)
        .select(*kept, "shard", "virtual_slot", "place")
        .toDF(*names, "shard", "virtual_slot", "place")
    )
