"""Load, stage, check and publish a small hand-built landing folder, including reruns, a stopped
load, a failed gate and refused files. All rows here are made up for the test."""

import datetime as dt
import json
import os

import pytest
from quayside.config import LISTING_SCHEMA, RAW_SCHEMA
from quayside.operators.quality import quality_report
from quayside.operators.routing import route_records
from quayside.plans.history import stored_staging, upsert_stored_staging
from quayside.plans.staging import build_staging
from quayside.session import scratch_path
from quayside.sources import landing as lnd
from quayside.sources.tables import Landing
from quayside.sources.warehouse import Warehouse
from quayside.streaming import landing_stream, staging_stream

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 1, 1, tzinfo=UTC)


def record(i, t, loc, rating, price, name="n", cat="c"):
    return {"booking_id": i, "type": t, "location": loc, "metadata": {"name": name, "category": cat, "rating": rating, "price": price}}


A_JSON = json.dumps({"bookings": [
    record(1, "hotel", "Paris", 4.5, 200),
    record(2, "ATTRACTION", "Rome", 4.0, "free"),
    record(3, None, None, None, -50),
    record(4, "flight", "Oslo", 7, 199.5),
    record(1, "hotel", "Paris", 4.5, 250),
    record(None, "attraction", "Lima", 3, 10),
    record(None, "hotel", "Kyiv", 3, 20),
    record(5, "cruise", "Split", -1, None),
    record(6, "attraction", "Cairo", 5, -30),
]}, indent=2)

B_ROWS = [
    ("/land/b.parquet", 0, 6, "attraction", "Cairo", "n", "c", 0.0, 35.0),
    ("/land/b.parquet", 1, 7, "restaurant", None, "n", "c", None, -5.0),
]
ROWS_SCHEMA = ("file_path STRING, row_index BIGINT, booking_id BIGINT, type STRING, location STRING, name STRING, "
               "category STRING, rating DOUBLE, price DOUBLE")


def make_landing(spark, docs, rows, extra_listing=()):
    paths = [p for p, _ in docs] + sorted({r[0] for r in rows}) + list(extra_listing)
    listing = spark.createDataFrame([(p, False, 1, T0) for p in paths], LISTING_SCHEMA)
    return Landing(
        listing=listing,
        json_docs=spark.createDataFrame(docs, "file_path STRING, body STRING"),
        parquet_rows=spark.createDataFrame(rows, ROWS_SCHEMA),
        landing_dir="/land",
    )


@pytest.fixture()
def wh(spark):
    return Warehouse(spark, scratch_path(spark, "test-warehouse")).create_layers()


def staged(wh):
    return {r["booking_id"]: r for r in build_staging(wh.committed_raw_bookings()).collect()}


def test_creating_layers_again_changes_nothing(spark, tmp_path):
    files = lambda: sorted(str(p) for p in tmp_path.rglob("*"))
    wh = Warehouse(spark, str(tmp_path / "wh")).create_layers()
    before = files()
    assert wh.create_layers().raw_records().count() == 0 and files() == before


def test_a_watched_folder_is_loaded_once_whatever_the_order(spark, wh, tmp_path):
    folder = tmp_path / "zone"
    folder.mkdir()

    def arrive(name, text, days_old):
        (folder / name).write_text(text)
        at = (T0 - dt.timedelta(days=days_old)).timestamp()
        os.utime(folder / name, (at, at))

    def files():
        landing_stream.start_folder_ingest(wh, str(folder), str(tmp_path / "ckpt"), files_per_trigger=1).awaitTermination()
        return sorted(r["source_file"].rpartition("/")[2] for r in wh.committed(wh.raw_records()).collect())

    one = lambda i: json.dumps({"bookings": [record(i, "hotel", "Paris", 4, 10)]})
    arrive("new.json", one(1), 0)
    arrive("broken.json", "{", 0)  # deliberately cut off, made up for the test
    arrive("notes.txt", "no bookings", 0)
    assert files() == ["new.json"]
    arrive("old.json", one(2), 300)
    arrive("new.json", one(3), -1)
    spark.createDataFrame(B_ROWS, ROWS_SCHEMA).repartition(2, "booking_id").write.parquet(str(folder / "set.parquet"))
    assert files() == ["new.json", "old.json", "set.parquet", "set.parquet"]
    assert [r["reason"] for r in wh.rejected_files().collect()] == ["malformed"]
    assert files() == ["new.json", "old.json", "set.parquet", "set.parquet"]


def test_only_whole_standard_json_documents_are_accepted(spark):
    # Deliberately broken documents, made up for the test.
    expected = {
        '{"bookings": []}': None,
        ' {"bookings": [{"booking_id": 1}], "more": {"a": [1]}}\n': None,
        '{"bookings": []} xyz': "malformed",
        '{"bookings": []} {"bookings": []}': "malformed",
        '{"bookings": []}, {"bookings": []}': "malformed",
        "{'bookings': []}": "malformed",
        '{"bookings": [{"booking_id": NaN}]}': "malformed",
        '{"bookings": [': "malformed",
        '{"bookings": {}}': "no_bookings_array",
        '[{"bookings": []}]': "no_bookings_array",
        '{"other": 1}': "no_bookings_array",
        "null": "no_bookings_array",
        "7": "no_bookings_array",
        "": "empty_file",
    }
    docs = spark.createDataFrame([(body, body) for body in expected], "file_path string, body string")
    assert {r["file_path"]: r["reason"] for r in lnd.classify_documents(docs).collect()} == expected


def test_rows_that_arrive_before_their_ledger_entry_reach_staging(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "wh")).create_layers()
    schema = RAW_SCHEMA.simpleString()[7:-1].replace(":", " ") + ", route string"
    raw = lambda batch, rows: spark.createDataFrame(
        [(i, "hotel", "Oslo", "n", "c", "4", price, T0, f"/{batch}", k, batch, route) for k, (i, price, route) in enumerate(rows)],
        schema,
    )

    def run():
        rows = staging_stream.raw_rows(spark, warehouse.records_path)
        staging_stream.start_staging(warehouse, rows, str(tmp_path / "ckpt")).awaitTermination()
        stored = stored_staging(warehouse)
        return sorted((r.booking_id, r.price) for r in stored.collect()) if stored else []

    warehouse.append_raw(raw("b1", [("1", "200", "valid"), ("1", "250", "duplicate"), (None, "9", "invalid")]))
    assert run() == []
    warehouse.record_files(spark.createDataFrame([("/b1",)], "filename string"), "b1", T0)
    assert run() == [(1, 200)]
    warehouse.append_raw(raw("b2", [("2", "50", "valid")]))
    warehouse.record_files(spark.createDataFrame([("/b2",)], "filename string"), "b2", T0)
    assert run() == [(1, 200), (2, 50)]
    assert build_staging(warehouse.committed_raw_bookings()).count() == 2


def test_only_one_of_repeated_or_fileless_records_is_kept(spark):
    rows = [("f", "1", 0), ("f", "1", 0), ("f", "1", 3), (None, "1", 5), (None, "1", 6), (None, None, 7), ("f", None, None)]
    routed = route_records(spark.createDataFrame(rows, "source_file string, booking_id string, src_pos long"))
    got = sorted((r.route, r.source_file or "", r.src_pos or 0) for r in routed.collect())
    assert got == [
        ("duplicate", "", 6),
        ("duplicate", "f", 0),
        ("duplicate", "f", 3),
        ("invalid", "", 7),
        ("invalid", "f", 0),
        ("valid", "", 5),
        ("valid", "f", 0),
    ]
