"""Neighbouring versions and components, against plain Python on rows that the test makes up."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from daybatch.jobs import product_log
from daybatch.operators.graph import connected_components
from daybatch.operators.versions import with_neighbour
from daybatch.sinks.tables import Warehouse, compact_partitions, create_table, partition_inventory, write_partitions


def test_neighbours_cross_time_stretches(spark):
    rng = random.Random(1)
    rows = [(k, rng.randrange(0, 500), i, i % 7) for k in (1, 1, 1, 2, 3) for i in range(k * 100, k * 100 + 40)]
    rows = [(k, t, i + 1000 * n, v if v else None) for n, (k, t, i, v) in enumerate(rows)]
    df = spark.createDataFrame(rows, "k bigint, t bigint, i bigint, v bigint")
    for after in (False, True):
        got = {r["i"]: r["near"] for r in with_neighbour(df, "k", "t", ["i"], F.col("v"), "near", after, span=50).collect()}
        for key in (1, 2, 3):
            own = sorted((r for r in rows if r[0] == key), key=lambda r: (r[1], r[2]), reverse=after)
            assert [got[r[2]] for r in own] == [None, *[r[3] for r in own[:-1]]]


def test_long_chain_is_one_component(spark):
    links = spark.range(1000).select(F.explode(F.array("id", F.col("id") + 1)).alias("value"), F.col("id").alias("entity"))
    out = connected_components(links.select("entity"), links, "entity", "value").groupBy("component").count().collect()
    assert [tuple(r) for r in out] == [(0, 1000)]


def test_stopped_write_stays_hidden_and_empty_batch_publishes_nothing(spark):
    wh = Warehouse(spark)
    wh.ensure_database("raw.h")
    df = spark.createDataFrame([(1, "a")], "k bigint, pt string")
    table = create_table(spark, wh.table_id("raw.h"), df.schema, wh.location("raw.h"))
    write_partitions(df, table, ["a"])
    # a load that stopped after writing its files, before the catalog learned of them
    spark.createDataFrame([(9,)], "k bigint").write.orc(f"{table.location}/pt=b")
    write_partitions(df.limit(0), table, ["c"])
    assert [tuple(r) for r in spark.table(table.name).collect()] == [(1, "a")]


def test_compaction_leaves_partitions_that_cannot_shrink(spark):
    wh = Warehouse(spark)
    wh.ensure_database("raw.c")
    df = spark.range(60_000).select(F.xxhash64("id").alias("k"), F.lit("a").alias("pt"))
    table = create_table(spark, wh.table_id("raw.c"), df.schema, wh.location("raw.c"))
    write_partitions(df.repartition(2), table, ["a"], rebalance=False)
    size = partition_inventory(spark, table.name).first()["n_bytes"]
    report = compact_partitions(spark, table.name, target_bytes=size // 2 + size // 50)
    assert report.after == report.before == {"a": 2}


def test_availability_is_cut_at_midnight_and_skips_unknown_stock(spark):
    noon = 1704081600  # of 2024-01-01 at UTC+8
    rows = [(1, noon, 1, 5, 0), (1, noon + 86400, 1, 5, 5), (1, noon + 90000, 1, None, 0), (1, noon + 90000, 2, 3, 1), (2, noon, 1, None, 1), (None, noon, 1, 1, 0), (3, None, 1, 1, 0)]
    log = spark.createDataFrame(rows * 2, "product_id bigint, last_modified bigint, hive_create_at bigint, store bigint, store_freeze bigint")
    found = {(r[0], r[1]): (r[2], r[3]) for r in product_log.availability(log, "20240101", "20240102").collect()}
    assert found == {
        (1, "20240101"): (43200, 43200), (1, "20240102"): (86400, 86400 - 3600), (2, "20240101"): (0, 0), (2, "20240102"): (0, 0),
    }
