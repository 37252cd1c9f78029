"""How the warehouse lays out, skips and rewrites its files. All rows here are made up for the test."""

import datetime as dt
import glob
import json

import pytest
from pyspark.sql import functions as F

from quayside.bookings import STAGING_SUITE
from quayside.config import LISTING_SCHEMA
from quayside.operators.quality import merged_report, quality_report, results_by_part
from quayside.plans.history import stored_staging
from quayside.session import LISTING_TASKS
from quayside.sources.tables import Landing
from quayside.sources.warehouse import  Warehouse
from quayside.streaming import landing_stream

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
ROWS = "file_path string, row_index long, booking_id long, type string, location string, name string, category string, rating double, price double"


@pytest.fixture
def wh(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "wh")).create_layers()


def body(ids, type="hotel", price=10, rating=4):
    metadata = {"name": "n", "category": "c", "rating": rating, "price": price}
    return json.dumps({"bookings": [{"booking_id": i, "type": type, "location": "Oslo", "metadata": metadata} for i in ids]})


def landing(spark, files):
    listing = spark.createDataFrame([(p, False, len(b), T0) for p, b in files.items()], LISTING_SCHEMA)
    docs = spark.createDataFrame(list(files.items()), "file_path string, body string")
    return Landing(listing=listing, json_docs=docs, parquet_rows=spark.createDataFrame([], ROWS), landing_dir="/land")


def test_a_large_bucket_is_written_by_several_tasks(spark, wh):
    rows = spark.range(200_000).select(F.sha2(F.col("id").cast("string"), 256).alias("text"), F.when(F.col("id") < 50, 1).otherwise(0).alias("bucket"))
    before = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1m")
    try:
        wh.replace_buckets("t", rows, [0, 1, 2])
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", before)
    files = [len(glob.glob(f"{wh.root}/t/*/bucket={b}/*.parquet")) for b in (0, 1)]
    assert files[0] > 3 and files[1] == 1
    read = lambda *buckets: wh.read_buckets("t", rows.drop("bucket").schema, list(buckets) or None).count()
    assert (read(), read(1), read(2)) == (200_000, 50, 0)


def test_results_of_parts_make_the_report_of_the_whole(spark):
    schema = "booking_id long, type string, location string, rating double, price long, part int"
    rows = [(1, "hotel", "Oslo", 9.0, 5, 0), (1, "cruise", None, None, -5, 0), (None, "tour", "Rome", float("nan"), None, 1), (2, "cruise", "x", 1.0, 1, 1)]
    for given in (rows, rows[:1], []):
        df = spark.createDataFrame(given, schema)
        merged = merged_report(results_by_part(df, STAGING_SUITE, "part").drop("part"), STAGING_SUITE)
        assert sorted(merged.collect()) == sorted(quality_report(df, STAGING_SUITE).collect())


def most_tasks(spark, group):
    """Tasks of the largest stage among the jobs of a group."""
    tracker = spark.sparkContext.statusTracker()
    stages = [s for j in tracker.getJobIdsForGroup(group) for s in tracker.getJobInfo(j).stageIds]
    return max(info.numTasks for s in stages if (info := tracker.getStageInfo(s)))


def test_a_streamed_folder_is_not_looked_up_file_by_file(spark, wh, tmp_path):
    folder = tmp_path / "land"
    folder.mkdir()
    for n in range(LISTING_TASKS + 20):
        (folder / f"{n}.json").write_text(body([n]))
    query = landing_stream.start_folder_ingest(wh, str(folder), str(tmp_path / "ckpt"))
    query.awaitTermination()
    assert wh.committed_raw_bookings().count() == LISTING_TASKS + 20
    assert most_tasks(spark, query.runId) <= LISTING_TASKS
