"""In-file routing of landed records to the valid, duplicate and invalid raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.config import DUPLICATE, INVALID, VALID
from quayside.operators.dedup import mark_first_per_key


def route_records(
    records: DataFrame,
    file_col: str = "source_file",
    id_col: str = "booking_id",
    pos_col: str = "src_pos",
    invalid_first: bool = False,
) -> DataFrame:
    """Adds ``route`` to every record.

    Default: within a file, records with equal id text (NULLs together) form a group; its lowest
    position is kept and the rest are 'duplicate'; a kept record is 'invalid' when its id is NULL,
    else 'valid' (even when the id is not a number). So at most one NULL id per file is invalid.

    ``invalid_first=True`` routes every NULL id to 'invalid' before deduplicating the others, so no
    NULL id is ever a duplicate.

    Records without a file form one group of their own, and of records repeated at one position only
    one is kept. A very large file full of one repeated id never lands in one task.
    """
    marked = mark_first_per_key(records, [file_col, id_col], pos_col, "_first")
    is_null = F.col(id_col).isNull()
    if invalid_first:
        route = F.when(is_null, INVALID).when(F.col("_first"), VALID).otherwise(DUPLICATE)
    else:
        route = F.when(~F.col("_first"), DUPLICATE).when(is_null, INVALID).otherwise(VALID)
    return marked.withColumn("route", route).drop("_first")


def route_counts(routed: DataFrame, files: DataFrame | None = None, file_col: str = "source_file") -> DataFrame:
    """Valid, duplicate and invalid counts per file, in one aggregate.

    ``files`` (one ``file_col`` column) adds files without records, with zero counts.
    """
    counts = routed.groupBy(file_col).agg(
        F.count_if(F.col("route") == VALID).cast("bigint").alias("valid_rows"),
        F.count_if(F.col("route") == DUPLICATE).cast("bigint").alias("duplicate_rows"),
        F.count_if(F.col("route") == INVALID).cast("bigint").alias("invalid_rows"),
    )
    if files is None:
        return counts
    return files.select(file_col).distinct().join(counts, file_col, "left").select(
        file_col, *[F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in ("valid_rows", "duplicate_rows", "invalid_rows")]
    )
