"""Approximate jobs stay within their stated error against exact answers."""

from __future__ import annotations

import math

from support import duck

from daybatch.jobs import sketches


def test_distinct_members_within_five_percent(spark, small_dir):
    got = {r["order_date"]: r["approx_members"] for r in sketches.approx_distinct_members(spark, small_dir).collect()}
    exact = dict(duck(small_dir).execute(
        "SELECT strftime(make_timestamp((createtime + 28800) * 1000000), '%Y%m%d'), count(DISTINCT member_id) "
        "FROM oms_orders GROUP BY 1").fetchall())
    assert got.keys() == exact.keys()
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v


def test_column_profile_within_five_percent(spark, small_dir):
    con = duck(small_dir)
    for r in sketches.approx_column_profile(spark, small_dir).collect():
        c = r["column_name"]
        n, nulls, distinct = con.execute(
            f"SELECT count(*), count(*) - count({c}), count(DISTINCT {c}) FROM oms_products").fetchone()
        assert (r["n_rows"], r["n_null"]) == (n, nulls)
        assert abs(r["approx_distinct"] - distinct) <= 0.05 * distinct


def test_price_quantiles_rank_error(spark, small_dir):
    con = duck(small_dir)
    for r in sketches.approx_price_quantiles(spark, small_dir).collect():
        prices = sorted(float(p) for (p,) in con.execute(
            f"SELECT price FROM oms_products WHERE brand_id = {r['brand_id']} AND price IS NOT NULL").fetchall())
        assert r["n"] == len(prices)
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"])):
            target = math.ceil(q * len(prices))
            tol = max(1, 0.01 * len(prices))
            ranks = [i + 1 for i, p in enumerate(prices) if p == v]
            assert any(abs(rank - target) <= tol for rank in ranks)
