"""Forecast and volume checks against brute-force versions."""

from __future__ import annotations

import datetime as dt

from support import duck

from daybatch.jobs.planning import SMOOTHING, load_volume_anomaly, stock_demand_forecast

DAILY_SQL = r"""
SELECT l.product_id, strftime(make_timestamp((o.createtime + 28800) * 1000000), '%Y%m%d') AS d, sum(l.quantity) AS q
FROM oms_order_lines l JOIN oms_orders o ON l.order_id = o.order_id
WHERE l.product_id IS NOT NULL
  AND NOT coalesce(lower(regexp_replace(l.is_deleted, '^\s+|\s+$', '', 'g')) = 'true', false)
GROUP BY 1, 2
"""


def test_forecast_equals_sequential_smoothing(spark, small_dir):
    rows = duck(small_dir).execute(DAILY_SQL).fetchall()
    end = max(d for _, d, _ in rows)
    series: dict[int, dict[str, float]] = {}
    for p, d, q in rows:
        series.setdefault(p, {})[d] = float(q)
    got = {r["product_id"]: r["forecast_qty"] for r in stock_demand_forecast(spark, small_dir).collect()}
    assert set(got) == set(series)
    for p, by_day in series.items():
        day = dt.datetime.strptime(min(by_day), "%Y%m%d")
        last = dt.datetime.strptime(end, "%Y%m%d")
        level = None
        while day <= last:
            x = by_day.get(day.strftime("%Y%m%d"), 0.0)
            level = x if level is None else SMOOTHING * x + (1 - SMOOTHING) * level
            day += dt.timedelta(days=1)
        assert abs(got[p] - level) < 1e-6 * max(1.0, level)


def test_volume_counts_and_flags(spark, small_dir):
    out = {(r["table_name"], r["pt"]): r for r in load_volume_anomaly(spark, small_dir).collect()}
    exact = dict(((t, p), n) for t, p, n in duck(small_dir).execute(
        "SELECT 'ods_product_log', pt, count(*) FROM ods_product_log GROUP BY pt").fetchall())
    for key, n in exact.items():
        assert out[key]["n_rows"] == n
    assert all(r["status"] in {"normal", "high", "low", "missing", "no_history"} for r in out.values())
    assert all(r["status"] == "missing" for r in out.values() if r["n_rows"] == 0)
