"""Column profiles over text tables, exact and approximate.

Exact profiles unpivot the columns into ``(column_name, value)`` pairs and count them with a
map-side-combined aggregate, so a value that fills a third of the table costs one partial row per
task rather than one hot reducer. Approximate profiles use HyperLogLog sketches (Apache
DataSketches, built into Spark): a single pass with a fixed-size, mergeable state per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def stack_columns(df: DataFrame, columns: Sequence[str], name: str = "column_name", value: str = "value") -> DataFrame:
    """Long form: one ``(name, value)`` row per input row and column, values cast to text."""
    return df.select(*[F.col(c).cast("string").alias(c) for c in columns]).unpivot([], list(columns), name, value)


def column_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: rows, null_rows, empty_rows, distinct_values (non-NULL, exact), max_length.

    An empty table gives a row of zeros per column.
    """
    counted = stack_columns(df, columns).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    v = F.col("value")
    # Summed up before the join, which would bring all distinct values of a column to one task.
    profiles = counted.groupBy("column_name").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(v.isNull(), F.col("n"))).alias("null_rows"),
        F.sum(F.when(v == "", F.col("n"))).alias("empty_rows"),
        F.count(v).alias("distinct_values"),
        F.max(F.char_length(v)).cast("int").alias("max_length"),
    )
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("rows", "null_rows", "empty_rows", "distinct_values")]
    return names.join(profiles, "column_name", "left").select("column_name", *counts, "max_length")


def approx_distinct(c: Column, lg_k: int = 14, text: bool = True) -> Column:
    """HyperLogLog estimate of distinct non-NULL values of ``c``.

    ``lg_k`` sets the sketch size (2^lg_k buckets): 12 gives about 1.6% relative standard error,
    14 about 0.8%, 16 about 0.4%. Small counts are kept exactly in the sketch's list mode.
    The sketch ignores empty strings, so ``text`` values get a one-character prefix first: the
    empty string still counts as a value, distinct texts stay distinct and NULL stays NULL.
    """
    value = F.concat(F.lit("~"), c) if text else c
    return F.hll_sketch_estimate(F.hll_sketch_agg(value, lg_k)).cast("double")


def approx_distinct_profile(df: DataFrame, columns: Sequence[str], lg_k: int = 14) -> DataFrame:
    """Per column: approx_distinct, a sketch estimate of distinct non-NULL values (compared as text)."""
    agg = df.agg(*[approx_distinct(F.col(c).cast("string"), lg_k).alias(c) for c in columns])
    return agg.unpivot([], list(columns), "column_name", "approx_distinct")


def value_failures(df: DataFrame, parsers: dict[str, Column]) -> DataFrame:
    """Per column and distinct failing text: how often a non-NULL value fails its parser.

    ``parsers`` maps a column name to the parsed expression of that column (NULL on failure).
    """
    parts = [
        df.filter(F.col(c).isNotNull() & parsed.isNull()).select(F.lit(c).alias("column_name"), F.col(c).alias("value"))
        for c, parsed in parsers.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("column_name", "value").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
