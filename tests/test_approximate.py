"""Approximate jobs against exact answers computed by DuckDB, within the stated error bounds."""

import pytest

from quayside import jobs
from quayside.plans import analysis, reports
from tests.compare import duck

SNAPSHOTS = ["sf0.01", "odd"]


@pytest.mark.parametrize("snapshot", SNAPSHOTS)
def test_approx_distinct_bookings(spark, root, snapshot):
    folder = f"{root}/{snapshot}"
    exact = duck(folder).sql(reports.APPROX_DISTINCT_BOOKINGS_SQL).fetchall()[0][0]
    est = jobs.approx_distinct_bookings(spark, folder).collect()[0]["distinct_ids"]
    assert abs(est - exact) <= 0.02 * exact


@pytest.mark.parametrize("snapshot", SNAPSHOTS)
def test_approx_column_profile(spark, root, snapshot):
    folder = f"{root}/{snapshot}"
    exact = {r[0]: r[4] for r in duck(folder).sql(reports.COLUMN_PROFILE_SQL).fetchall()}
    est = {r["column_name"]: r["approx_distinct"] for r in jobs.approx_column_profile(spark, folder).collect()}
    assert set(est) == set(exact)
    for c, n in exact.items():
        assert abs(est[c] - n) <= 0.05 * n, c


@pytest.mark.parametrize("snapshot", SNAPSHOTS)
def test_approx_distinct_venues(spark, root, snapshot):
    folder = f"{root}/{snapshot}"
    exact = {r[0]: r[1] for r in duck(folder).sql(analysis.DISTINCT_VENUES_PER_LOCATION_SQL).fetchall()}
    est = {r["location"]: r["approx_venues"] for r in jobs.approx_distinct_venues_per_location(spark, folder).collect()}
    assert set(est) == set(exact)
    for loc, n in exact.items():
        assert abs(est[loc] - n) <= (1 if n < 20 else 0.05 * n), loc


@pytest.mark.parametrize("snapshot", SNAPSHOTS)
def test_approx_price_quantiles(spark, root, snapshot):
    folder = f"{root}/{snapshot}"
    ranks = {}
    for t, price, rank, rows in duck(folder).sql(analysis.PRICE_QUANTILE_RANKS_SQL).fetchall():
        ranks.setdefault(t, {"rows": rows, "ranks": {}})["ranks"].setdefault(price, []).append(rank)
    got = jobs.approx_price_quantiles(spark, folder).collect()
    assert {r["type"] for r in got} == set(ranks)
    for r in got:
        info = ranks[r["type"]]
        n = info["rows"]
        assert r["rows"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = q * n
            assert any(abs(k - target) <= 0.01 * n + 1 for k in info["ranks"][r[col]]), (r["type"], col)


@pytest.mark.parametrize("snapshot", SNAPSHOTS)
def test_approx_top_locations(spark, root, snapshot):
    folder = f"{root}/{snapshot}"
    shares = {r[0]: (r[1], r[2]) for r in duck(folder).sql(analysis.LOCATION_SHARES_SQL).fetchall()}
    total = sum(b for b, _ in shares.values())
    got = {r["location"]: r["approx_bookings"] for r in jobs.approx_top_locations(spark, folder).collect()}
    for loc, (bookings, share) in shares.items():
        if share >= 0.01:
            assert loc in got
        if share < 0.005:
            assert loc not in got
    for loc, est in got.items():
        assert abs(est - shares[loc][0]) <= 0.005 * total
