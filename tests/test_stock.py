"""Stock counts from files of several layouts, and what goes missing between counts.  All lines are made up for the test."""

from __future__ import annotations

import datetime as dt

from daybatch.jobs.stock import latest_counts, load_stock_counts, stock_losses
from daybatch.sinks.tables import Warehouse

LINES = "file_path string, line_no bigint, line string, landed_at timestamp"
FILES = {
    "n/store_stock_20240101.csv": ["﻿branch_bn,product_bn,qty,counted_at\r", "s1,p1,10,2024-01-01 10:00:00\r", " S1 ,p2,7,2024-01-01T10:00:00", "", "S1,P3,x,2024-01-01 10:00:00"],
    "n/store_stock_20240102.csv": ["branch_bn,product_bn,qty,counted_at", "S1,P1,999,2024-01-02 10:00:00"],
    "n/store_stock_20240102_v2.csv": ["Note, PRODUCT_BN ,branch_bn,counted_at,qty", '"a, b",P1,S1,2024/01/02 10:00,6', "short,P2,S1"],
    "s/store_stock_20240102.csv": ["branch_bn,product_bn,qty,counted_at", "S1,P2,7,2024-02-30 10:00:00", "S2,P1,1,2024-01-02 10:00:00"],
    "s/store_stock_20240103.json": ['{"branch_bn": "S1", "product_bn": "P2", "qty": 4, "counted_at": "2024-01-03 10:00:00"}', '{"qty": "4"}', "{cut"],
    "s/other_20240103.csv": ["branch_bn,product_bn,qty,counted_at", "S9,P9,1,2024-01-03 10:00:00"],
}


def _at(day, hour=2):
    return dt.datetime(2024, 1, day, hour)


def test_counts_bind_by_header_and_losses_follow_sales(spark):
    rows = [(path, n, line, _at(9)) for path, lines in FILES.items() for n, line in enumerate(lines, 1)]
    wh = Warehouse(spark)
    table = load_stock_counts(spark, spark.createDataFrame(rows, LINES).repartition(3), wh)
    counts = spark.table(table.name)
    found = {(r["branch_bn"], r["product_bn"]): (r["qty"], r["counted_at"]) for r in latest_counts(counts).collect()}
    assert found == {("S1", "P1"): (6, _at(2)), ("S1", "P2"): (4, _at(3)), ("S2", "P1"): (1, _at(2))}
    aside = spark.table(wh.table_id("report.store_stock_aside")).select("line").collect()
    assert sorted(r["line"] for r in aside) == sorted(["S1,P3,x,2024-01-01 10:00:00", "short,P2,S1", "S1,P2,7,2024-02-30 10:00:00", '{"qty": "4"}', "{cut"])

    def epoch(day, hour=2):
        return int(_at(day, hour).replace(tzinfo=dt.timezone.utc).timestamp())

    orders = spark.createDataFrame([(1, 1, epoch(2)), (2, 1, epoch(1)), (3, 1, epoch(3, 3)), (4, None, epoch(2))], "order_id bigint, shop_id bigint, createtime bigint")
    lines = [(1, " p1", 2, None), (1, "P1", 1, "true"), (2, "P1", 50, None), (3, "P2", 9, None), (4, "P1", 9, None), (1, "P2", -1, None), (1, "P2", None, None)]
    lines = spark.createDataFrame(lines, "order_id bigint, bn string, quantity bigint, is_deleted string")
    shops = spark.createDataFrame([(1, "s1 ")], "shop_id bigint, shop_bn string")
    lost = {(r["branch_bn"], r["product_bn"]): tuple(r)[2:] for r in stock_losses(counts, lines, orders, shops).collect()}
    assert lost == {("S1", "P1"): (_at(1), _at(2), 10, 2, 6, 2), ("S1", "P2"): (_at(1), _at(3), 7, -1, 4, 4)}
