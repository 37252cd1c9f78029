"""Keep-one-per-key operators.

All of them shuffle whole rows once, by key. That sends every row of a key to one task, and a single hot
key (for example the NULL id every unparseable id collapses into) can hold a large share of all rows. Hot
keys are therefore counted first and set apart. Keep-one operators treat them with aggregations, which Spark
combines before the last shuffle, and joins on a near-unique row identity. ``rank_by_key`` range-partitions
them on (key, order), so each spans several tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.session import materialize


#: Keys with more rows than this are never left to one task.
HOT_ROWS = 1_000_000


def split_hot_keys(df: DataFrame, keys: Sequence[str], hot_rows: int = HOT_ROWS) -> tuple[DataFrame, DataFrame | None]:
    """The rows of ordinary keys, and those of keys (NULLs together) with over ``hot_rows`` rows, or None.

    The first can be shuffled by key once for all steps that need a key's rows together. There are few hot
    keys, at most one for every ``hot_rows`` rows, so their list is broadcast.
    """
    hot = materialize(df.groupBy(*keys).count().where(F.col("count") > hot_rows).select(F.struct(*keys).alias("_hot")), "hot-keys")
    if hot.isEmpty():
        return df, None
    is_hot = F.struct(*keys) == F.col("_hot")
    return df.join(F.broadcast(hot), is_hot, "left_anti"), df.join(F.broadcast(hot), is_hot, "left_semi")


def rank_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    name: str = "row_num",
    descending: bool = True,
    distinct: bool = False,
    following: str | None = None,
    hot_rows: int = HOT_ROWS,
) -> DataFrame:
    """Adds the long ``name``: the 1-based rank of each row among rows with equal ``keys`` (NULLs together).

    Rows are ordered by ``order``, descending by default. Rows tied on ``keys`` and ``order`` take
    consecutive numbers in either order; with ``distinct`` they are copies, and only one of them is kept.
    ``following`` names a column whose value in the next row of the key is added as the struct ``_next``,
    which is NULL for the last row.

    Plan: one shuffle by key, in which rows are also told from their copies. Only keys with over
    ``hot_rows`` rows are ranked in slices, by :func:`_rank_in_slices`.
    """
    direction = (lambda c: F.col(c).desc()) if descending else (lambda c: F.col(c).asc())
    sort = [direction(c) for c in order]
    ordinary, hot = split_hot_keys(df, keys, hot_rows)
    gathered = ordinary.repartition(*keys)
    if distinct:
        gathered = gathered.dropDuplicates([*keys, *order])
    of_key = Window.partitionBy(*keys).orderBy(*sort)
    added = [F.row_number().over(of_key).cast("long").alias(name)]
    if following:
        added.append(F.lead(F.struct(following)).over(of_key).alias("_next"))
    ranked = gathered.select(*df.columns, *added)
    if hot is None:
        return ranked
    sliced = _rank_in_slices(hot.dropDuplicates([*keys, *order]) if distinct else hot, keys, sort, name)
    if following:
        sliced = _with_following(sliced, keys, name, following)
    return ranked.unionByName(sliced)


def _with_following(ranked: DataFrame, keys: Sequence[str], name: str, column: str) -> DataFrame:
    """Finds the next row by its number, a unique key, rather than by a window over the hot key."""
    later = ranked.select(F.struct(*keys).alias("_key"), (F.col(name) - 1).alias("_before"), F.struct(column).alias("_next"))
    same = (F.struct(*keys) == F.col("_key")) & (F.col(name) == F.col("_before"))
    return ranked.join(later, same, "left").drop("_key", "_before")


def _rank_in_slices(df: DataFrame, keys: Sequence[str], order: Sequence[Column], name: str) -> DataFrame:
    """Ranks rows by key where keys have very many rows.

    One range shuffle on (keys, order) splits a key into slices, which are stored so that they stay
    fixed if an executor is lost. Rows are numbered within their slice of the key.
    Only a key that crosses from one range into the next needs an offset, the number of its rows in
    earlier ranges; there are at most two such keys for each range, so the offsets are broadcast.
    """
    sort = [F.col(k).asc() for k in keys] + list(order)
    sliced = materialize(df.repartitionByRange(*sort).withColumn("_part", F.spark_partition_id()), "ranges")

    key = F.struct(*keys)
    ends = sliced.groupBy("_part").agg(F.array_distinct(F.array(F.min(key), F.max(key))).alias("_ends"))
    crossing = ends.select("_part", F.explode("_ends").alias("_key")).groupBy("_key").count().where("count > 1")
    earlier = Window.partitionBy("_key").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        sliced.select("_part", key.alias("_key"))
        .join(F.broadcast(crossing.select("_key")), "_key", "left_semi")
        .groupBy("_part", "_key")
        .agg(F.count("*").alias("_n"))
        .select(F.col("_part").alias("_in"), "_key", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    )
    in_slice = F.row_number().over(Window.partitionBy("_part", *keys).orderBy(*order))
    numbered = sliced.withColumn("_row", in_slice)
    same = (F.col("_part") == F.col("_in")) & (key == F.col("_key"))
    rank = F.col("_row") + F.coalesce("_before", F.lit(0))
    return numbered.join(F.broadcast(offsets), same, "left").select(*df.columns, rank.cast("long").alias(name))


def gather(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Brings the rows of a key together in even parts, ahead of an aggregate that sorts whole rows.

    Rows without a key are spread by ``order``, and a part that other hot keys make large can be split. So a
    key may still lie in several parts, and the aggregate merges one row of each.
    """
    no_key = F.greatest(*[F.col(k).isNull() for k in keys], F.lit(False))
    spread = F.when(no_key, F.pmod(F.hash(*order), F.lit(256))).otherwise(0)
    return df.withColumn("_spread", spread).hint("rebalance", *keys, "_spread")


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], gathered: bool = False) -> DataFrame:
    """One row per distinct ``keys`` value (NULLs together): the greatest by ``order``.

    Computed as ``max(struct(order..., other columns...))`` per key. Such an aggregate sorts its input, and a
    task that reads a large file would spill all of it. Rows are therefore first shuffled by key, and the
    aggregate needs no other shuffle. Only keys with over ``HOT_ROWS`` rows are spread by :func:`gather`. Callers
    that have partitioned ``df`` by some of the ``keys`` say so with ``gathered``. Every column of ``df`` is
    carried along, so pass only those needed. The order columns must be non-NULL; ties on
    the full order keep any one of the tied rows.
    """
    others = [c for c in df.columns if c not in keys and c not in order]
    best = F.max(F.struct(*order, *others)).alias("_best")
    columns = [c if c in keys else F.col(f"_best.{c}") for c in df.columns]
    latest = lambda rows: rows.groupBy(*keys).agg(best).select(*columns)
    if gathered:
        return latest(df)
    ordinary, hot = split_hot_keys(df, keys)
    found = latest(ordinary.repartition(*keys))
    return found if hot is None else found.unionByName(latest(gather(hot, keys, order)))


def mark_first_per_key(df: DataFrame, keys: Sequence[str], position: str, flag: str) -> DataFrame:
    """Adds boolean ``flag``: true for one row of each ``keys`` value (NULLs together), that with the
    lowest ``position``.

    Where a position itself is repeated, only its first row, by all columns, is marked. Rows are shuffled once,
    by key. Only keys with over ``HOT_ROWS`` rows are spread, by :func:`_mark_first_of_hot_keys`.
    """
    ordinary, hot = split_hot_keys(df, keys)
    of_key = Window.partitionBy(*keys).orderBy(F.col(position).asc_nulls_last(), *df.columns)
    marked = ordinary.withColumn(flag, F.row_number().over(of_key) == 1)
    return marked if hot is None else marked.unionByName(_mark_first_of_hot_keys(hot, keys, position, flag))


def _mark_first_of_hot_keys(df: DataFrame, keys: Sequence[str], position: str, flag: str) -> DataFrame:
    """The lowest position per key comes from a map-side-combined aggregate and is joined back on keys
    and position together, so a hot key is spread over its positions. Rows of one position are numbered."""
    firsts = df.groupBy(*keys).agg(F.min(position).alias("_at")).select(
        *[F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)], "_at", F.lit(True).alias("_lowest")
    )
    copies = Window.partitionBy(*keys, position).orderBy(*df.columns)
    numbered = df.withColumn("_copy", F.row_number().over(copies))
    same = F.col(position).eqNullSafe(F.col("_at"))
    for i, k in enumerate(keys):
        same &= F.col(k).eqNullSafe(F.col(f"_key{i}"))
    first = F.coalesce(F.col("_lowest"), F.lit(False)) & (F.col("_copy") == 1)
    return numbered.join(firsts, same, "left").select(*df.columns, first.alias(flag))
