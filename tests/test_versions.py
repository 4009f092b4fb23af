"""Replaced versions of partitions: what is removed, what stays, and partition values with special characters."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from daybatch.sinks.tables import Warehouse, catalog_partitions, create_table, partition_inventory, write_partitions, write_version
from daybatch.sinks.versions import remove_unused, rows_in_storage, unused_versions

SCHEMA = "k bigint, v string, pt string"


def _table(spark):
    wh = Warehouse(spark)
    wh.ensure_database("raw.v")
    schema = spark.createDataFrame([], SCHEMA).schema
    return create_table(spark, wh.table_id("raw.v"), schema, wh.location("raw.v"))


def _write(spark, table, rows, **options):
    return write_partitions(spark.createDataFrame(rows, SCHEMA), table, **options)


def _folders(table):
    return sorted(d for _, dirs, _ in os.walk(table.location.removeprefix("file:")) for d in dirs if d.startswith("pt="))


def _rows(spark, table):
    return sorted(tuple(r) for r in spark.table(table.name).collect())


def test_a_whole_table_write_leaves_one_version_in_storage(spark):
    table = _table(spark)
    _write(spark, table, [(1, "a", "A"), (2, "b", "B")])
    _write(spark, table, [(3, "b", "B")])
    _write(spark, table, [(4, "c", "C")], replace="table")
    assert _rows(spark, table) == [(4, "c", "C")] and _folders(table) == ["pt=C"]
    assert unused_versions(spark, table.name, table.location).count() == 0


def test_unused_versions_go_after_their_grace_period(spark):
    table = _table(spark)
    _write(spark, table, [(1, "a", "A"), (2, "b", "B"), (3, "c", "C")])
    _write(spark, table, [(1, "new", "A")])
    spark.sql(f"ALTER TABLE {table.name} DROP PARTITION (pt = 'C')")
    write_version(spark.createDataFrame([(9, "stopped", "B")], SCHEMA), table)
    assert remove_unused(spark, table.name, table.location, grace_seconds=3600).folders == []
    assert unused_versions(spark, table.name, table.location).count() == 3
    before = _rows(spark, table)
    removed = remove_unused(spark, table.name, table.location)
    assert sorted(f.rsplit("=", 1)[1] for f in removed.folders) == ["A", "B", "C"] and removed.files >= 3 and removed.bytes > 0
    assert _rows(spark, table) == before == [(1, "new", "A"), (2, "b", "B")]
    assert sorted(map(tuple, rows_in_storage(spark, table.name, table.location, "pt").collect())) == [("A", 1, 1), ("B", 1, 1)]
    assert remove_unused(spark, table.name, table.location).folders == []


def test_folders_of_others_are_listed_but_never_removed(spark):
    table = _table(spark)
    _write(spark, table, [(1, "a", "A")])
    other = f"{table.location}/_versions/earlier-run/pt=A"
    spark.range(3).write.orc(other)
    assert [r["folder"].endswith("earlier-run/pt=A") for r in unused_versions(spark, table.name, table.location).collect()] == [True]
    assert remove_unused(spark, table.name, table.location).folders == [] and spark.read.orc(other).count() == 3


def test_partition_values_with_special_characters_are_replaced(spark):
    table, odd = _table(spark), ["10:00", "a b+c%", "x=y/z", "ü#?"]
    _write(spark, table, [(1, "old", value) for value in odd])
    _write(spark, table, [(2, "new", value) for value in odd])
    assert _rows(spark, table) == sorted((2, "new", value) for value in odd)
    assert sorted(r["value"] for r in catalog_partitions(spark, table.name).collect()) == sorted(odd)
    assert all(r["n_rows"] == 1 for r in partition_inventory(spark, table.name).collect())
    stored = rows_in_storage(spark, table.name, table.location, "pt").where(F.col("storage_rows") == 2)
    assert sorted(r["pt"] for r in stored.collect()) == sorted(odd)
    _write(spark, table, [(3, "only", "10:00")], replace="table")
    assert _rows(spark, table) == [(3, "only", "10:00")] and _folders(table) == ["pt=10%3A00"]
