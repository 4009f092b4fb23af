"""Laws of the table sinks and load jobs, on small tables built by the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from daybatch.jobs import storage
from daybatch.jobs.raw import raw_schema
from daybatch.jobs.storage import dedupe_partitions, written_files
from daybatch.plans.jobs import backfill, ingest
from daybatch.sinks import tables
from daybatch.sinks.tables import (
    Warehouse,
    catalog_partitions,
    compact_partitions,
    create_table,
    gathered_partitions,
    partition_inventory,
    partition_location,
    sync_partitions,
    write_partitions,
)
from daybatch.sources.tables import read_table

SCHEMA = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.StringType()),
                       T.StructField("pt", T.StringType())])


def _table(spark, props=None):
    wh = Warehouse(spark)
    wh.ensure_database("raw.t")
    return create_table(spark, wh.table_id("raw.t"), SCHEMA, wh.location("raw.t"), properties=props)


def _rows(spark, name):
    return sorted(tuple(r) for r in spark.table(name).collect())


def _rows_with_nulls(spark, name):
    return sorted((tuple(r) for r in spark.table(name).collect()), key=str)


def test_dynamic_overwrite_keeps_other_days_and_empty_batch(spark):
    t = _table(spark)
    write_partitions(spark.createDataFrame([(1, "a", "20240101")], SCHEMA), t, ["20240101"])
    write_partitions(spark.createDataFrame([(2, "b", "20240102")], SCHEMA), t, ["20240102"])
    res = write_partitions(spark.createDataFrame([(3, "c", "20240102")], SCHEMA), t, ["20240102"])
    assert res.rows == 1
    assert _rows(spark, t.name) == [(1, "a", "20240101"), (3, "c", "20240102")]
    empty = write_partitions(spark.createDataFrame([], SCHEMA), t, ["20240101"])
    assert empty.rows == 0
    assert _rows(spark, t.name) == [(1, "a", "20240101"), (3, "c", "20240102")]


def test_static_overwrite_replaces_table(spark):
    t = _table(spark)
    write_partitions(spark.createDataFrame([(1, "a", "A"), (2, "b", "B")], SCHEMA), t)
    write_partitions(spark.createDataFrame([(3, "c", "C")], SCHEMA), t, ["C"], replace="table")
    assert _rows(spark, t.name) == [(3, "c", "C")]
    assert [r["value"] for r in catalog_partitions(spark, t.name).collect()] == ["C"]


def test_file_row_cap(spark):
    t = _table(spark)
    df = spark.range(25).select(F.col("id").alias("k"), F.lit("x").alias("v"), F.lit("D").alias("pt"))
    write_partitions(df.repartition(1), t, ["D"], rows_per_file=10)
    sizes = [r["rows"] for r in written_files(spark, t.name).collect()]
    assert sum(sizes) == 25 and max(sizes) <= 10


def test_sync_and_compaction(spark):
    t = _table(spark)
    df = spark.range(40).select(F.col("id").alias("k"), F.lit("x").alias("v"),
                                F.when(F.col("id") < 20, "A").otherwise("B").alias("pt"))
    write_partitions(df.repartition(8), t, rebalance=False)
    before = {r["pt"]: r["n_files"] for r in partition_inventory(spark, t.name).collect()}
    report = compact_partitions(spark, t.name)
    assert all(report.after[p] < before[p] for p in before if before[p] > 1)
    assert sorted(r["k"] for r in spark.table(t.name).collect()) == list(range(40))
    spark.range(2).select(F.col("id").alias("k"), F.lit("y").alias("v")).write.orc(t.location + "/pt=C")
    sync_partitions(spark, t.name)
    assert sorted(r["value"] for r in catalog_partitions(spark, t.name).collect()) == ["A", "B", "C"]


def test_compaction_writes_each_file_in_a_task_of_its_own(spark):
    t = _table(spark)
    df = spark.range(240).select(F.col("id").alias("k"), F.lit("x").alias("v"), (F.col("id") % 12).cast("string").alias("pt"))
    write_partitions(df.repartition(2), t, rebalance=False)
    report = compact_partitions(spark, t.name)
    assert set(report.before.values()) == {2} and set(report.after.values()) == {1}
    task = F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1)
    assert spark.table(t.name).select(task).distinct().count() == 12
    assert sorted(r["k"] for r in spark.table(t.name).collect()) == list(range(240))


def test_compaction_gathers_files_without_a_shuffle(spark):
    t = _table(spark)
    df = spark.range(90).select(F.col("id").alias("k"), F.when(F.col("id") % 4 > 0, "x").alias("v"),
                                F.when(F.col("id") < 60, "A").when(F.col("id") < 89, "it's B").otherwise("C").alias("pt"))
    write_partitions(df.union(df).repartition(9), t, rebalance=False)
    gathered = gathered_partitions(spark, t, {"A": 3, "it's B": 1})
    assert "Exchange" not in gathered._jdf.queryExecution().executedPlan().toString()
    assert gathered.rdd.getNumPartitions() <= 4
    rows = _rows_with_nulls(spark, t.name)
    size = {r["pt"]: r["n_bytes"] for r in partition_inventory(spark, t.name).collect()}
    report = compact_partitions(spark, t.name, target_bytes=size["A"] // 2)
    assert 1 < report.before["A"] and report.after["A"] <= 3
    assert _rows_with_nulls(spark, t.name) == rows


def test_compaction_in_several_jobs_keeps_all_partitions(spark, monkeypatch):
    monkeypatch.setattr(tables, "PARTITIONS_PER_JOB", 2)
    t = _table(spark)
    df = spark.range(50).select(F.col("id").alias("k"), F.lit("x").alias("v"), (F.col("id") % 5).cast("string").alias("pt"))
    write_partitions(df.repartition(3), t, rebalance=False)
    assert set(compact_partitions(spark, t.name).after.values()) == {1}
    assert sorted(r["k"] for r in spark.table(t.name).collect()) == list(range(50))


def test_ingest_rejects_incomplete_policy(spark):
    t = _table(spark, {"pt_key": "pt", "mode": "inc"})
    src = spark.createDataFrame([(1, "a")], "k bigint, v string")
    with pytest.raises(ValueError):
        ingest(spark, src, t.name, "job", "20240115")
    assert spark.table(t.name).count() == 0


def test_backfill_equals_daily_loads(spark, small_dir):
    orders = read_table(spark, small_dir, "oms_orders")
    props = {"pt_key": "pt", "pt_value": "to_char(to_timestamp(last_modified) + interval '8 hours','yyyymmdd')",
             "mode": "inc"}
    schema = T.StructType([*orders.schema.fields, *[
        T.StructField(n, t) for n, t in [("hive_create_at", T.TimestampType()), ("hive_create_by", T.StringType()),
                                         ("hive_update_at", T.TimestampType()), ("hive_update_by", T.StringType()),
                                         ("batch_id", T.StringType()), ("pt", T.StringType())]]])
    wh = Warehouse(spark)
    wh.ensure_database("raw.a")
    a = create_table(spark, wh.table_id("raw.a"), schema, wh.location("raw.a"), properties=props)
    b = create_table(spark, wh.table_id("raw.b"), schema, wh.location("raw.b"), properties=props)
    backfill(spark, orders, a.name, "job", "20240110", "20240112", 0)
    for d in ("20240110", "20240111", "20240112"):
        ingest(spark, orders, b.name, "job", d, 0)
    assert _rows(spark, a.name) == _rows(spark, b.name)
    assert spark.table(a.name).count() > 0


def test_ingest_of_an_empty_source_reports_no_losses(spark):
    for empty in (spark.createDataFrame([], "k long, v string"), spark.range(3).selectExpr("id k", "'a' v").where("k > 5")):
        wh = Warehouse(spark)
        wh.ensure_database("raw.e")
        table = create_table(spark, wh.table_id("raw.e"), raw_schema(empty.schema), wh.location("raw.e"),
                             properties={"pt_key": "pt", "pt_value": "pt", "mode": "full"})
        result = ingest(spark, empty, table.name, "load", "20240101")
        assert (result.rows, result.lost) == (0, {})


def test_only_partitions_with_copies_are_rewritten(spark):
    wh = Warehouse(spark)
    wh.ensure_database("raw.copies")
    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.StringType()),
                           T.StructField("loaded", T.LongType()), T.StructField("pt", T.StringType())])
    table = create_table(spark, wh.table_id("raw.copies"), schema, wh.location("raw.copies"))
    rows = [(1, None, 5, "20240101"), (1, None, 3, "20240101"), (None, "a", 1, "20240101"),
            (1, "a", 1, "20240102"), (1, None, 1, "20240102"), (None, "a", 1, "20240102")]
    write_partitions(spark.createDataFrame(rows, schema), table)
    before = {p: partition_location(spark, table, p) for p in ("20240101", "20240102")}
    assert dedupe_partitions(spark, table.name, ["k", "v"], ["loaded"]) == ["20240101"]
    assert sorted(map(tuple, spark.table(table.name).collect()), key=str) == sorted(rows[1:], key=str)
    assert partition_location(spark, table, "20240102") == before["20240102"]
    assert partition_location(spark, table, "20240101") != before["20240101"]
    assert dedupe_partitions(spark, table.name, ["k", "v"], ["loaded"]) == []


def test_rows_without_copies_are_not_shuffled(spark):
    rows = spark.range(20).selectExpr("id % 15 AS k", "id AS loaded", "'A' AS pt")
    row_hash = F.xxhash64("k").alias("row_hash")
    repeated = F.broadcast(rows.groupBy(row_hash).count().where("count > 1").select("row_hash"))
    out = storage.first_copies(rows, row_hash, repeated, "pt", ["k"], ["loaded"])
    single, several = (out._jdf.queryExecution().executedPlan().initialPlan().children().apply(i).toString() for i in (0, 1))
    assert "LeftAnti" in single and "Exchange hashpartitioning(pt" not in single and "SortMergeJoin" not in single
    assert "LeftSemi" in several and "Exchange hashpartitioning" in several
    assert sorted(map(tuple, out.collect())) == [(k, k, "A") for k in range(15)]


@pytest.mark.parametrize("most", [1, 5, 1000])
def test_copies_are_removed_whatever_their_number(spark, monkeypatch, most):
    monkeypatch.setattr(storage, "HASHES_PER_JOB", most)
    wh = Warehouse(spark)
    wh.ensure_database("raw.many")
    table = create_table(spark, wh.table_id("raw.many"), SCHEMA, wh.location("raw.many"))
    keys = [None, *range(10)]
    rows = [(k, "second", pt) for k in keys for pt in "1234"]
    again = [(k, "first", pt) for k in keys[:3] for pt in "123"]
    write_partitions(spark.createDataFrame(rows + again + again, SCHEMA), table)
    assert dedupe_partitions(spark, table.name, ["k"], ["v"]) == ["1", "2", "3"]
    assert _rows_with_nulls(spark, table.name) == sorted(again + [r for r in rows if (r[0], "first", r[2]) not in again], key=str)


def test_partitions_share_a_job_up_to_its_size():
    assert storage.jobs_of_partitions({"c": 9, "a": 1, "b": 2, "d": 1, "e": 3}, 3) == [["a", "b"], ["c"], ["d"], ["e"]]
    assert storage.jobs_of_partitions({}, 3) == []
