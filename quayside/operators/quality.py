"""Data-quality checks with severities, and the report that fuses them into one pass.

Every row-level check is a ``count_if`` inside a single aggregate, so a suite reads its table once
(plus one grouped aggregate for uniqueness). Each check is also available on its own, returning the
offending rows or values, for investigation.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions import out_of_range

ERROR, WARN = "error", "warn"
PASS, FAIL, WARNED = "pass", "fail", "warn"


@dataclass(frozen=True)
class Check:
    """One assertion about a table.

    kind is one of 'not_null', 'unique', 'range', 'non_negative', 'accepted', 'not_empty'.
    """

    name: str
    kind: str
    severity: str
    column: str | None = None
    values: tuple = field(default=())
    lo: float = 0.0
    hi: float = 5.0


# --- individual checks -------------------------------------------------------------------------


def null_counts(df: DataFrame, severities: dict[str, str]) -> DataFrame:
    """One row per column: (column_name, severity, null_rows). NaN is not NULL."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in severities])
    stacked = agg.unpivot([], list(severities), "column_name", "null_rows")
    sev = F.create_map(*[x for c, s in severities.items() for x in (F.lit(c), F.lit(s))])
    return stacked.select("column_name", sev[F.col("column_name")].alias("severity"), F.col("null_rows").cast("bigint"))


def duplicate_keys(df: DataFrame, key: str, count_name: str = "cnt") -> DataFrame:
    """Non-NULL key values occurring in more than one row, with their row counts."""
    return (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias(count_name))
        .filter(F.col(count_name) > 1)
    )


def out_of_range_rows(df: DataFrame, column: str, keep: Sequence[str], lo: float = 0.0, hi: float = 5.0) -> DataFrame:
    """Rows whose ``column`` is below ``lo``, above ``hi`` or NaN; NULL passes, both bounds pass."""
    return df.filter(out_of_range(column, lo, hi)).select(*keep)


def negative_rows(df: DataFrame, column: str, keep: Sequence[str]) -> DataFrame:
    """Rows whose ``column`` is below 0."""
    return df.filter(F.col(column) < 0).select(*keep)


def unaccepted_values(df: DataFrame, column: str, accepted: Sequence[str]) -> DataFrame:
    """Distinct values of ``column`` not exactly in ``accepted``; NULL passes."""
    return df.filter(~F.col(column).isin(list(accepted))).select(column).distinct()


def not_empty(df: DataFrame) -> DataFrame:
    """One row: (row_count, passed)."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        "row_count", (F.col("row_count") > 0).alias("passed")
    )


# --- fused report ------------------------------------------------------------------------------


def _row_level_failure(check: Check) -> Column:
    c = F.col(check.column) if check.column else None
    if check.kind == "not_null":
        return F.count_if(c.isNull())
    if check.kind == "range":
        return F.count_if(out_of_range(c, check.lo, check.hi))
    if check.kind == "non_negative":
        return F.count_if(c < 0)
    if check.kind == "accepted":
        return F.count_distinct(F.when(~c.isin(list(check.values)), c))
    if check.kind == "not_empty":
        return F.when(F.count(F.lit(1)) == 0, 1).otherwise(0)
    raise ValueError(f"not a row-level check: {check.kind}")


def quality_report(df: DataFrame, suite: Sequence[Check]) -> DataFrame:
    """Evaluates ``suite`` on ``df``: one row per check (check_name, severity, failures, status).

    status is 'pass' when failures is 0, else 'warn' for warn checks and 'fail' for error checks.
    """
    row_level = [c for c in suite if c.kind != "unique"]
    parts = []
    if row_level:
        agg = df.agg(*[_row_level_failure(c).cast("bigint").alias(c.name) for c in row_level])
        parts.append(agg.unpivot([], [c.name for c in row_level], "check_name", "failures"))
    for c in suite:
        if c.kind == "unique":
            dup = duplicate_keys(df.select(c.column), c.column)
            parts.append(dup.agg(F.count(F.lit(1)).cast("bigint").alias("failures")).select(
                F.lit(c.name).alias("check_name"), "failures"))
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return _judged(report, suite)


def _judged(counts: DataFrame, suite: Sequence[Check]) -> DataFrame:
    """Adds severity and status to ``check_name`` and ``failures``."""
    sev = F.create_map(*[x for c in suite for x in (F.lit(c.name), F.lit(c.severity))])
    severity = sev[F.col("check_name")]
    status = (
        F.when(F.col("failures") == 0, PASS).when(severity == WARN, WARNED).otherwise(FAIL)
    )
    return counts.select("check_name", severity.alias("severity"), "failures", status.alias("status"))


def results_by_part(df: DataFrame, suite: Sequence[Check], part: str) -> DataFrame:
    """What each part of a table adds to the report of ``suite``: (``part``, check_name, value, amount).

    ``part`` is a column that names the part of each row. Equal values of a 'unique' column must lie in one
    part. :func:`merged_report` makes the report of the whole table from the results of all parts, so a
    change to one part only needs that part to be checked again.
    """
    counted = [c for c in suite if c.kind not in ("unique", "accepted", "not_empty")]
    amounts = {c.name: _row_level_failure(c) for c in counted}
    amounts |= {c.name: F.count(F.lit(1)) for c in suite if c.kind == "not_empty"}
    none = F.lit(None).cast("string").alias("value")
    rows = []
    if amounts:
        counts = df.groupBy(part).agg(*[a.cast("bigint").alias(name) for name, a in amounts.items()])
        rows.append(counts.unpivot([part], list(amounts), "check_name", "amount").select(part, "check_name", none, "amount"))
    for c in suite:
        name, column = F.lit(c.name).alias("check_name"), F.col(c.column) if c.column else None
        if c.kind == "unique":
            repeated = df.where(column.isNotNull()).groupBy(part, c.column).count().where("count > 1")
            rows.append(repeated.groupBy(part).agg(F.count("*").alias("amount")).select(part, name, none, "amount"))
        if c.kind == "accepted":
            bad = df.where(~column.isin(list(c.values))).groupBy(part, column.cast("string").alias("value"))
            rows.append(bad.agg(F.count("*").alias("amount")).select(part, name, "value", "amount"))
    out = rows[0]
    for more in rows[1:]:
        out = out.unionByName(more)
    return out


def merged_report(results: DataFrame, suite: Sequence[Check]) -> DataFrame:
    """The :func:`quality_report` of a table from the :func:`results_by_part` of all its parts."""
    totals = results.groupBy("check_name").agg(F.sum("amount").alias("amount"), F.count_distinct("value").alias("values"))
    checks = results.sparkSession.createDataFrame([(c.name, c.kind) for c in suite], "check_name string, kind string")
    amount = F.coalesce("amount", F.lit(0))
    failures = (
        F.when(F.col("kind") == "accepted", F.coalesce("values", F.lit(0)))
        .when(F.col("kind") == "not_empty", (amount == 0).cast("bigint"))
        .otherwise(amount)
    )
    return _judged(checks.join(totals, "check_name", "left").select("check_name", failures.alias("failures")), suite)


def gate_decision(report: DataFrame) -> DataFrame:
    """One row: publish (no failing error check), blocking_checks (sorted names), warnings (count)."""
    blocking = F.array_sort(
        F.collect_list(F.when((F.col("severity") == ERROR) & (F.col("status") == FAIL), F.col("check_name")))
    )
    return report.agg(
        (F.size(blocking) == 0).alias("publish"),
        blocking.alias("blocking_checks"),
        F.count_if(F.col("status") == WARNED).cast("bigint").alias("warnings"),
    )
