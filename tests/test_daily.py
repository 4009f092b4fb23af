"""A whole warehouse day, and erasing people from a partitioned table."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql import types as T

from daybatch.jobs.daily import build_curated, run_day
from daybatch.jobs.erasure import erase_people
from daybatch.sinks.tables import Warehouse, create_table, partition_location, write_partitions
from daybatch.sinks.versions import rows_in_storage
from daybatch.sources.tables import read_table


def _report(df):
    return {(r["stage"], r["job"]): (r["target_table"], r["status"], r["rows_written"]) for r in df.collect()}


def test_a_day_builds_on_its_own_raw_loads_and_can_be_repeated(spark, small_dir):
    wh = Warehouse(spark)
    report = _report(run_day(spark, small_dir, "20240113", "nightly", wh, 0))
    products = read_table(spark, small_dir, "oms_products")
    changed = products.where(F.from_unixtime(F.col("last_modified") + 28800, "yyyyMMdd") == "20240113").count()
    assert report["raw", "raw_oms_products"] == ("raw.oms_products", "loaded", products.count())
    assert report["raw", "raw_ods_product_log"] == ("raw.ods_product_log", "loaded", changed)
    assert report["curated", "curated_products_daily"] == ("curated.products_daily", "loaded", changed)
    assert report["curated", "curated_products_current"] == ("curated.products_current", "loaded", changed)
    # the shops' load policy has an unknown mode, so nothing is there to curate
    assert report["raw", "raw_oms_shops"] == (None, "rejected: unknown_mode", None)
    assert report["curated", "curated_shops"] == ("curated.shops", "blocked", None)
    assert report["curated", "curated_broken_json"] == (None, "skipped: bad_json", None)
    current = wh.table_id("curated.products_current")
    before = sorted(map(tuple, spark.table(current).collect()), key=str)
    assert _report(run_day(spark, small_dir, "20240113", "nightly", wh, 0)) == report
    assert sorted(map(tuple, spark.table(current).collect()), key=str) == before
    run_day(spark, small_dir, "20240114", "nightly", wh, 0)
    assert sorted(map(tuple, spark.table(current).where("pt = '20240113'").collect()), key=str) == before


def test_specs_with_one_target_are_refused(spark, small_dir):
    specs = read_table(spark, small_dir, "mapping_specs").where("spec_name = 'curated_orders'")
    twice = specs.unionByName(specs.withColumn("spec_name", F.lit("again")))
    report = build_curated(spark, twice, {"raw.oms_orders": 1}, "20240113", Warehouse(spark), "nightly")
    assert [(r[0], r[2]) for r in report] == [("again", "skipped: shared_target"), ("curated_orders", "skipped: shared_target")]


def test_erased_values_leave_the_storage_and_other_partitions_stay(spark):
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("who", T.LongType()),
                           T.StructField("note", T.StringType()), T.StructField("pt", T.StringType())])
    wh = Warehouse(spark)
    wh.ensure_database("raw.people")
    table = create_table(spark, wh.table_id("raw.people"), schema, wh.location("raw.people"))
    rows = [(1, 7, "a", "A"), (2, 8, "b", "A"), (3, None, "c", "A"), (4, 8, "d", "B"), (5, None, None, "B"), (6, 7, "e", "C")]
    write_partitions(spark.createDataFrame(rows, schema), table)
    untouched = partition_location(spark, table, "B")
    people = spark.createDataFrame([(7,), (9,)], "who bigint")
    assert erase_people(spark, table, people, "who", ["note"]) == {"A": 1, "C": 1}
    after = [(1, None, None, "A"), *rows[1:5], (6, None, None, "C")]
    assert sorted(map(tuple, spark.table(table.name).collect())) == after
    assert partition_location(spark, table, "B") == untouched
    stored = rows_in_storage(spark, table.name, table.location, "pt").collect()
    assert all(r["table_rows"] == r["storage_rows"] for r in stored)
    assert erase_people(spark, table, people, "who", ["note"]) == {}
