"""Withdrawn feeds, repaired bookings and drift of loads, on small tables. All rows here are made up for the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quayside.config import LEDGER_SCHEMA, RAW_SCHEMA, STAGING_SCHEMA
from quayside.plans.corrections import complete_bookings, repair_quarantined, withdraw_feed
from quayside.plans.drift import load_value_drift
from quayside.plans.publish import compact_raw, gated_publish
from quayside.session import scratch_path
from quayside.sources.warehouse import QUARANTINED_BOOKINGS, STAGING_TABLE, Warehouse

DAY = [dt.datetime(2026, 1, d, tzinfo=dt.timezone.utc) for d in range(1, 10)]


def row(booking, day, file, pos=0, type_="hotel", price="100", rating="4", name="n"):
    return (booking, type_, "Rome", name, "c", rating, price, DAY[day], file, pos, f"load-{day}")


@pytest.fixture()
def load(spark):
    """Writes raw rows to a warehouse and records their files as loaded."""

    def write(rows, wh=None):
        wh = wh or Warehouse(spark, scratch_path(spark, "test-corrections")).create_layers()
        wh.append_raw(spark.createDataFrame(rows, RAW_SCHEMA).withColumn("route", F.lit("valid")))
        files = sorted({(r[8], r[10], r[7]) for r in rows})
        spark.createDataFrame(files, LEDGER_SCHEMA).write.mode("append").parquet(wh.ledger_path)
        return wh

    return write


def staged(wh):
    return {r["booking_id"]: r["source_file"] for r in wh.read_table(STAGING_TABLE, STAGING_SCHEMA).collect()}


def test_withdrawal_holds_for_later_builds_and_leaves_raw_alone(load):
    wh = load([row("1", 0, "/in/good"), row("1", 1, "/in/bad_a"), row("2", 1, "/in/bad_a", 1), row("3", 1, "/in/good_b")])
    changes = {r["booking_id"]: (r["change_type"], r["source_file"]) for r in withdraw_feed(wh, "/in/bad_").collect()}
    assert changes == {1: ("restore", "/in/good"), 2: ("delete", None)}
    assert staged(wh) == {1: "/in/good", 3: "/in/good_b"}
    assert wh.raw_bookings().count() == 4
    assert compact_raw(wh).count() == 4  # compaction keeps withdrawn rows
    gated_publish(wh)
    assert staged(wh) == {1: "/in/good", 3: "/in/good_b"}
    # The corrected file comes in a new load and counts.
    load([row("2", 2, "/in/bad_a")], wh)
    gated_publish(wh)
    assert staged(wh) == {1: "/in/good", 2: "/in/bad_a", 3: "/in/good_b"}
    assert withdraw_feed(wh, "/in/nothing").count() == 0
    assert {r["booking_id"] for r in withdraw_feed(wh, "/in/good_b").collect()} == {3}
    assert staged(wh) == {1: "/in/good", 2: "/in/bad_a"}


def test_repair_returns_bookings_and_keeps_the_rest_in_quarantine(load):
    wh = load([
        row("BK-1", 0, "/in/a"), row(" BK-2\n", 0, "/in/a", 1, type_="\tHotel "), row("2", 1, "/in/b"),
        row("3", 0, "/in/a", 2), row("3", 1, "/in/b", 1, type_="cruise"), row("BK-BK-4", 0, "/in/a", 3), row(None, 0, "/in/a", 4),
    ])
    found = {(r["source_file"], r["src_pos"]): (r["booking_id"], r["type"], r["status"]) for r in repair_quarantined(wh).collect()}
    assert found == {
        ("/in/a", 0): (1, "hotel", "current"), ("/in/a", 1): (2, "hotel", "superseded"), ("/in/b", 1): (3, "cruise", "unrepaired"),
        ("/in/a", 3): (None, "hotel", "unrepaired"), ("/in/a", 4): (None, "hotel", "unrepaired"),
    }
    assert staged(wh) == {1: "/in/a", 2: "/in/b"}  # no older version stands in for booking 3
    reasons = sorted(r["reason"] for r in wh.read_table(QUARANTINED_BOOKINGS).collect())
    assert reasons == ["no_booking_id", "no_booking_id", "unapproved_type"]


def test_gaps_are_filled_from_older_versions(spark):
    rows = [row("1", 0, "/in/a", rating="3"), row("1", 1, "/in/b", type_=None, price="-5", rating="NaN", name=""),
            row("2", 0, "/in/a", 1, type_="unknown"), row("3", 0, "/in/a", 2, price="free", name=None)]
    got = {r["booking_id"]: r for r in complete_bookings(spark.createDataFrame(rows, RAW_SCHEMA)).collect()}
    assert set(got) == {1, 3}
    assert (got[1]["type"], got[1]["price"], got[1]["rating"], got[1]["name"], got[1]["filled"]) == ("hotel", 100, 3.0, "", 3)
    assert (got[1]["source_file"], got[3]["price"], got[3]["name"], got[3]["filled"]) == ("/in/b", 0, None, 0)


def test_drift_shows_prices_sent_in_cents_and_new_types(spark):
    rows = [row(str(i), 0, "/in/a", i, price=str(100 + i)) for i in range(10)]
    rows += [row(str(i), 1, "/in/b", i, price=str(10000 + 100 * i)) for i in range(4)]
    rows += [row("1", 2, "/in/c", 0, type_="flight", price="free", rating="n/a")]
    got = {r["batch_id"]: tuple(r)[1:] for r in load_value_drift(spark.createDataFrame(rows, RAW_SCHEMA)).collect()}
    assert got == {"load-1": (10100, 104, 0.0, 0.0, 0.0), "load-2": (None, 106, 1.0, 0.0, 1.0)}


def test_empty_raw_layer(spark, load):
    empty = spark.createDataFrame([], RAW_SCHEMA)
    assert load_value_drift(empty).count() == 0
    assert complete_bookings(empty).count() == 0
    wh = Warehouse(spark, scratch_path(spark, "test-corrections")).create_layers()
    assert repair_quarantined(wh).count() == 0
    assert withdraw_feed(wh, "/in/").count() == 0
