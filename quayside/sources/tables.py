"""Opening a folder of warehouse snapshot tables (one Parquet dataset per table).

The folder holds the landing folder's listing and content (``landing_listing``, ``landing_json``,
``landing_rows``) and the warehouse's own state (``processed_files``, ``raw_bookings``,
``raw_rejects``). Jobs read the landing tables as their input and attach the state tables to a
:class:`~quayside.sources.warehouse.Warehouse` as seeds, writing only under the warehouse root.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from quayside.config import LANDING_DIR
from quayside.session import ensure_utc, scratch_path
from quayside.sources.warehouse import Warehouse


@dataclass
class Landing:
    """What the landing folder holds: the listing, JSON bodies and flat Parquet records."""

    listing: DataFrame
    json_docs: DataFrame
    parquet_rows: DataFrame
    landing_dir: str = LANDING_DIR


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def open_landing(spark: SparkSession, folder: str, landing_dir: str = LANDING_DIR) -> Landing:
    ensure_utc(spark)
    return Landing(
        listing=table(spark, folder, "landing_listing"),
        json_docs=table(spark, folder, "landing_json"),
        parquet_rows=table(spark, folder, "landing_rows"),
        landing_dir=landing_dir,
    )


def open_warehouse(spark: SparkSession, folder: str, root: str | None = None, with_raw: bool = True) -> Warehouse:
    """A warehouse seeded with the folder's ledger (and raw tables unless ``with_raw`` is False),
    writing under ``root`` (default: a new folder under the shared checkpoint root)."""
    ensure_utc(spark)
    root = root or scratch_path(spark, "warehouse")
    wh = Warehouse(
        spark,
        root,
        seed_raw_bookings=table(spark, folder, "raw_bookings") if with_raw else None,
        seed_raw_rejects=table(spark, folder, "raw_rejects") if with_raw else None,
        seed_ledger=table(spark, folder, "processed_files"),
    )
    return wh.create_layers()
