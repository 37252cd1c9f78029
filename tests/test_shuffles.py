"""What wide steps carry: no row, value or copy is moved that a result does not need. All rows are made up for the test."""

import datetime as dt
from functools import partial

import pytest

from quayside import jobs
from quayside.config import LEDGER_SCHEMA, RAW_SCHEMA
from quayside.operators import dedup
from quayside.operators.dedup import latest_per_key, rank_by_key, split_hot_keys
from quayside.operators.profiling import column_profile
from quayside.operators.routing import route_records
from quayside.plans import corrections, history
from quayside.plans.history import non_numeric_id_rows
from quayside.plans.staging import build_staging, build_staging_audit


def optimized_plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_profiles_are_summed_up_before_they_meet_the_column_names(spark):
    df = spark.createDataFrame([("a", None), ("", None), ("a", None)], "x string, y string")
    found = column_profile(df, ["x", "y"])
    assert sorted(map(tuple, found.collect())) == [("x", 3, 0, 1, 2, 1), ("y", 3, 3, 0, 0, None)]
    plan = optimized_plan(found)
    assert plan.index("Join") < plan.index("Aggregate")


def raw_row(booking, pos):
    at = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    return booking, "hotel", "Oslo", "Inn", None, "4", "9", at, "a.json", pos, "b1"


def test_id_spellings_are_compared_without_shuffling_whole_rows(spark, tmp_path):
    rows = [raw_row("7", 0), raw_row("7", 0), raw_row("7.0", 1), raw_row("8", 2)]
    spark.createDataFrame(rows, RAW_SCHEMA).write.parquet(f"{tmp_path}/raw_bookings.parquet")
    ledger = spark.createDataFrame([("a.json", "b1", rows[0][7])], LEDGER_SCHEMA)
    ledger.write.parquet(f"{tmp_path}/processed_files.parquet")
    found = jobs.id_normalization_collisions(spark, str(tmp_path))
    assert list(map(tuple, found.collect())) == [(7, ["7", "7.0"], 2)]
    assert not [step for step in optimized_plan(found).splitlines() if "src_pos" in step and "Relation" not in step]


def test_a_repeated_row_without_numeric_id_is_quarantined_once(spark):
    raw = spark.createDataFrame([raw_row("x1", 0), raw_row("x1", 0), raw_row("x1", 1), raw_row("7", 2)], RAW_SCHEMA)
    assert sorted((r["booking_id"], r["src_pos"]) for r in non_numeric_id_rows(raw).collect()) == [("x1", 0), ("x1", 1)]


def steps(df, *names):
    """The named steps of the optimized plan, last first."""
    words = [line.replace("+-", " ").replace(":", " ").split()[0] for line in optimized_plan(df).splitlines() if line.strip()]
    return [w for w in words if w in names]


WIDE = ("Join", "Aggregate", "RebalancePartitions", "RepartitionByExpression")


@pytest.fixture
def versions(spark):
    """Three versions of booking 7, one stored twice, three rows without a usable id, and booking 8."""
    rows = [raw_row("7", 0), raw_row("7", 1), raw_row("7.0", 2), raw_row("7", 1), raw_row("x", 3), raw_row("y", 4), raw_row("z", 5)]
    later = dt.datetime(2025, 2, 1, tzinfo=dt.timezone.utc)
    rows += [raw_row("8", 6), (*raw_row("7", 0)[:7], later, "b.json", 0, "b2"), (*raw_row("x", 0)[:7], later, "b.json", 1, "b2")]
    return spark.createDataFrame(rows, RAW_SCHEMA)


def test_rows_are_gathered_by_key_before_whole_rows_are_compared(versions):
    found = latest_per_key(versions.select("booking_id", "src_pos", "name"), ["booking_id"], ["src_pos"])
    assert steps(found, *WIDE) == ["Aggregate", "RepartitionByExpression"]
    assert sorted((r["booking_id"], r["src_pos"]) for r in found.collect()) == [
        ("7", 1), ("7.0", 2), ("8", 6), ("x", 3), ("y", 4), ("z", 5)
    ]
    staging = build_staging(versions)
    assert steps(staging, *WIDE) == ["Aggregate", "RepartitionByExpression"]
    assert staging._jdf.queryExecution().sparkPlan().toString().count("HashAggregate") == 0
    assert staging._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1


def test_gaps_are_filled_after_rows_are_gathered_by_booking(versions):
    found = corrections.complete_bookings(versions)
    assert steps(found, *WIDE) == ["Aggregate", "RebalancePartitions"]
    assert sorted((r["booking_id"], r["source_file"]) for r in found.collect()) == [(7, "b.json"), (8, "a.json")]


def test_hot_keys_get_the_same_ranks_as_others(spark):
    rows = [(k, n % 7, n) for k in ("a", "b", None) for n in range(20)] + [("c", 1, 1), ("a", 3, 3)]
    df = spark.createDataFrame(rows, "k string, x int, y int")
    rank = partial(rank_by_key, df, ["k"], ["x", "y"], distinct=True, following="y")
    found = [sorted(map(str, rank(hot_rows=most).collect())) for most in (1000, 5)]
    assert found[0] == found[1] and len(found[0]) == 61
    assert sum("_next=None" in row for row in found[0]) == 4


def test_the_latest_row_of_a_hot_key_is_found_like_others(versions, monkeypatch):
    found = [sorted(map(str, build_staging(versions).collect()))]
    monkeypatch.setattr(dedup, "split_hot_keys", partial(split_hot_keys, hot_rows=2))
    found.append(sorted(map(str, build_staging(versions).collect())))
    assert found[0] == found[1] and len(found[0]) == 3


def test_records_are_routed_in_one_shuffle_and_hot_ids_alike(spark, monkeypatch):
    rows = [("a", None, 2), ("a", None, 1), ("a", "7", 4), ("a", "7", 3), ("a", "7", 3), ("a", "8", None), ("b", "7", 9), (None, "7", 0)]
    records = spark.createDataFrame(rows, "source_file string, booking_id string, src_pos long")
    routed = route_records(records)
    assert routed._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
    found = [sorted(map(str, routed.collect()))]
    monkeypatch.setattr(dedup, "split_hot_keys", partial(split_hot_keys, hot_rows=1))
    found.append(sorted(map(str, route_records(records).collect())))
    assert found[0] == found[1]
    assert [sum(f"route='{route}'" in row for row in found[0]) for route in ("valid", "invalid", "duplicate")] == [4, 1, 3]


def test_history_needs_no_join_to_find_the_next_version(versions):
    found = history.booking_change_history(versions)
    assert "Join" not in steps(found, *WIDE)
    seven = sorted((r for r in found.collect() if r["booking_id"] == 7), key=lambda r: r["version"])
    assert [(r["version"], r["valid_to"] is None, r["is_current"]) for r in seven] == [
        (1, False, False), (2, False, False), (3, False, False), (4, True, True)
    ]


def test_monthly_values_need_no_join(versions):
    found = history.booking_value_by_month(history.booking_change_history(versions))
    assert "Join" not in steps(found, *WIDE)
    assert [(r["new_bookings"], r["restatements"], int(r["closing_value"])) for r in found.orderBy("month").collect()] == [
        (2, 2, 18), (0, 1, 18)
    ]


def test_the_audit_shuffles_whole_rows_once(versions):
    found = build_staging_audit(versions)
    assert steps(found, *WIDE) == ["Join", "Aggregate", "RepartitionByExpression"]
    assert found.count() == versions.count() - 3


def test_lineage_looks_for_repeats_after_the_shuffle(versions):
    found = history.staging_lineage(versions)
    assert steps(found, *WIDE) == ["Aggregate", "Aggregate", "RepartitionByExpression"]
    assert sorted((str(r["booking_id"]), r["versions"]) for r in found.collect()) == [("7", 4), ("8", 1), ("None", 4)]


def test_a_replay_shuffles_by_id_once_and_treats_hot_ids_alike(versions, monkeypatch):
    found = [sorted(map(tuple, history.staging_replay_by_batch(versions).collect()))]
    monkeypatch.setattr(history, "split_hot_keys", partial(split_hot_keys, hot_rows=2))
    found.append(sorted(map(tuple, history.staging_replay_by_batch(versions).collect())))
    assert found[0] == found[1]
    assert [row[2:] for row in found[0]] == [(3, 0, 3), (0, 2, 3)]


def test_an_upsert_gathers_stored_and_new_rows_in_one_shuffle(versions, monkeypatch):
    monkeypatch.setattr(history, "split_hot_keys", partial(split_hot_keys, hot_rows=2))
    new = history.clean_raw(versions).select(*history.LINEAGE_SCHEMA.fieldNames())
    stored = new.where("batch_id = 'b1' and booking_id = 8")
    found = history.upsert_staging(stored, new.where("booking_id is null or booking_id = 7"), slices=3)
    assert steps(found, *WIDE)[:2] == ["Aggregate", "RepartitionByExpression"]
    assert sorted((str(r["booking_id"]), r["batch_id"]) for r in found.collect()) == [("7", "b2"), ("8", "b1"), ("None", "b2")]


def test_changes_are_found_without_shuffling_staging_again(spark, versions):
    before = build_staging(versions.where("batch_id = 'b1' and booking_id <> '8'"))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        found = history.staging_change_set(before, build_staging(versions))
        plan = found._jdf.queryExecution().executedPlan().toString()
        changes = sorted((str(r["booking_id"]), r["change_type"], r["source_file"]) for r in found.collect())
        unchanged = history.staging_change_set(before, before).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert [("7", "update", "b.json"), ("8", "insert", "a.json"), ("None", "update", "b.json")] == changes
    assert unchanged == []
    # Building staging takes one shuffle, for each side and both for rows with an id and for those without. The join takes none.
    assert plan.count("SortMergeJoin") == 1 and plan.count("Exchange hashpartitioning") == 4
