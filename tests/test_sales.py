"""Baskets, discounts, facts and cohorts against plain versions, on orders made up for the test."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations

import pytest
from daybatch.jobs.sales import allocate_discounts, bought_together, cohort_retention, sales_facts
from daybatch.sinks.tables import Warehouse, create_table, write_outcomes

LINES = "line_id bigint, order_id bigint, product_id bigint, quantity bigint, amount decimal(20,3), is_deleted string, last_modified bigint"
ORDERS = "order_id bigint, shop_id bigint, member_id bigint, status string, discount decimal(20,3), createtime bigint"
UNIT = Decimal("0.001")


def _lines():
    rng, rows = random.Random(2), []
    for order in range(60):
        for _ in range(rng.randint(0, 9)):
            product = rng.choice([1, 1, 2, 3, 4, 5, None, rng.randint(6, 40)])
            amount = rng.choice([None, Decimal(-3), Decimal(0), rng.randint(1, 99999) * UNIT, Decimal("10.000")])
            rows.append((len(rows), order, product, rng.choice([1, 2, 0, -1, None]), amount, rng.choice(["false", None, " TRUE", "x"]), 1704067200))
    big = Decimal("99999999999999999.999")
    return rows + [(900 + i, 90, i, 1, big if i else UNIT, None, None) for i in range(4)] + [(990, 12345, 1, 1, Decimal(1), None, None)]


def _orders():
    rng = random.Random(3)
    amounts = [None, Decimal(0), Decimal("1.000"), Decimal("-0.010"), Decimal("7.777")]
    week = 7 * 86400
    rows = [(o, rng.choice([1, 2, None, 9]), rng.choice([None, 1, 2, 3, 4]), rng.choice(["active", " Dead", None]), rng.choice(amounts),
             1704038400 + rng.randrange(6 * week)) for o in range(60)]
    return rows + [(90, 1, 5, None, Decimal("99999999999999999.998"), 1704038399)]


@pytest.fixture(scope="module")
def tables(spark):
    return spark.createDataFrame(_lines(), LINES).repartition(4), spark.createDataFrame(_orders(), ORDERS)


def _live():
    return [r for r in _lines() if (r[5] or "").strip().lower() != "true"]


def test_pairs_match_a_plain_count(tables):
    baskets = defaultdict(set)
    known = {o[0] for o in _orders()}
    for _, order, product, *_ in _live():
        if order in known and product is not None:
            baskets[order].add(product)
    each = Counter(p for b in baskets.values() for p in b)
    both = Counter(pair for b in baskets.values() for pair in combinations(sorted(b), 2))
    want = {pair: (n, each[pair[0]], each[pair[1]], pytest.approx(n * len(baskets) / (each[pair[0]] * each[pair[1]]))) for pair, n in both.items() if n >= 2}
    assert {(r[0], r[1]): tuple(r)[2:] for r in bought_together(*tables).collect()} == want and want


def test_discount_shares_add_up_exactly(tables):
    discounts = {o[0]: o[4] or Decimal(0) for o in _orders()}
    own = defaultdict(list)
    for line, order, _, _, amount, *_ in _live():
        if order in discounts:
            own[order].append((line, int(max(amount or 0, 0) / UNIT)))
    want = {}
    for order, lines in own.items():
        owed, total = int(abs(discounts[order]) / UNIT), sum(w for _, w in lines)
        shares = {line: owed * w // total if total else 0 for line, w in lines}
        ranked = sorted(lines, key=lambda x: (-(owed * x[1] % total) if total else 0, x[0]))
        for line, _ in ranked[: owed - sum(shares.values())] if total else ():
            shares[line] += 1
        if not total:
            shares[ranked[0][0]] = owed
        assert sum(shares.values()) == owed
        want |= {line: (-n if discounts[order] < 0 else n) for line, n in shares.items()}
    got = allocate_discounts(*tables).collect()
    assert {r["line_id"]: int(r["discount_share"] / UNIT) for r in got} == want
    assert all(r["net_amount"] == (None if r["amount"] is None else r["amount"] - r["discount_share"]) for r in got)


def test_every_live_line_is_a_fact_or_set_aside(spark, tables):
    shops = spark.createDataFrame([(1, "online", "Wuhan"), (2, "store", None)], "shop_id bigint, channel string, city string")
    products = spark.createDataFrame([(1, 10, 100, Decimal("0.500")), (2, 20, None, None)], "product_id bigint, goods_id bigint, brand_id bigint, cost decimal(20,3)")
    facts = sales_facts(*tables, shops, products)
    wh = Warehouse(spark)
    wh.ensure_database("report.f")
    schema = facts.drop("outcome").schema
    made = {o: create_table(spark, wh.table_id(f"report.{o}"), schema, wh.location(f"report.{o}"), "order_date") for o in ("fact", "unknown_order")}
    for _ in range(2):  # a second run replaces the first
        report = write_outcomes(facts, "outcome", made)
    live = _live()
    assert (report["fact"].rows, report["unknown_order"].rows) == (len(live) - 1, 1)
    written = {r["line_id"]: r for r in spark.table(made["fact"].name).collect()}
    assert set(written) == {r[0] for r in live} - {990}
    assert [r["line_id"] for r in spark.table(made["unknown_order"].name).collect()] == [990]
    for line, _, product, quantity, amount, *_ in live[:-1]:
        exact = None if None in (quantity, amount) or product != 1 else amount - quantity * Decimal("0.5")
        assert written[line]["margin"] == exact and written[line]["goods_id"] == {1: 10, 2: 20}.get(product)


def test_cohorts_match_a_plain_count(tables):
    weeks = defaultdict(set)
    for _, _, member, status, _, created in _orders():
        if member is not None and (status or "").strip().lower() != "dead":
            day = (dt.datetime(1970, 1, 1) + dt.timedelta(seconds=created + 28800)).date()
            weeks[member].add(day - dt.timedelta(days=day.weekday()))
    size = Counter(min(w) for w in weeks.values())
    active = Counter((min(own), (w - min(own)).days // 7) for own in weeks.values() for w in own)
    want = {key: (n, size[key[0]], n / size[key[0]]) for key, n in active.items()}
    assert {(r[0], r[1]): tuple(r)[2:] for r in cohort_retention(tables[1]).collect()} == want
