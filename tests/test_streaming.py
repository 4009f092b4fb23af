"""Streams that stop in the middle of a micro-batch and start again."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daybatch.jobs.raw import raw_schema
from daybatch.sinks.tables import Warehouse
from daybatch.sinks.versions import partition_locations
from daybatch.streaming import ingest
from daybatch.streaming.folding import fold_batches
LINES = T.StructType([
    T.StructField("line_id", T.LongType()), T.StructField("last_modified", T.LongType()),
])
PRODUCTS = T.StructType([
    T.StructField("product_id", T.LongType()), T.StructField("last_modified", T.LongType()),
    T.StructField("name", T.StringType()),
])
ORDERS = T.StructType([
    T.StructField("createtime", T.LongType()), T.StructField("shop_id", T.LongType()),
    T.StructField("total_amount", T.DecimalType(20, 3)),
])


def stop_after_write(monkeypatch, name):
    """Let the writer ``name`` finish its second write and then fail, once."""
    write = getattr(ingest, name)
    calls = []

    def failing(*args, **kwargs):
        result = write(*args, **kwargs)
        calls.append(1)
        if len(calls) == 2:
            raise RuntimeError("stopped")
        return result

    monkeypatch.setattr(ingest, name, failing)


def run_twice(start):
    with pytest.raises(Exception, match="stopped"):
        start().awaitTermination()
    start().awaitTermination()
    start().awaitTermination()


def new_table(spark, name, schema, create=ingest.create_stream_table, **options):
    wh = Warehouse(spark)
    wh.ensure_database(name)
    return create(spark, wh.table_id(name), schema, wh.location(name), **options)


def test_line_numbers_of_a_file_read_by_many_tasks(spark, tmp_path):
    path = tmp_path / "long.txt"
    path.write_text("".join(f"line {i}\n" for i in range(1, 5001)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        read = spark.read.text(str(path), lineSep="\n").select(
            "_metadata.file_path", F.col("_metadata.file_block_start").alias("block_start"), F.col("value").alias("line"))
        assert read.rdd.getNumPartitions() > 1
        numbered = ingest.numbered_lines(read)
        assert numbered.count() == 5000
        assert numbered.where(F.concat(F.lit("line "), F.col("line_no").cast("string")) != F.col("line")).count() == 0
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def write_parts(spark, folder, schema, parts):
    for i, rows in enumerate(parts):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{i}")


def test_order_lines_land_once(spark, tmp_path, monkeypatch):
    source = str(tmp_path / "lines")
    write_parts(spark, source, LINES, [[(1, 1704067200), (2, None)], [(3, 1704067200)], [(4, 1704153600), (4, 1704153600)]])
    table = new_table(spark, "raw.lines", raw_schema(LINES))
    stop_after_write(monkeypatch, "append_batch")
    run_twice(lambda: ingest.start_order_line_ingest(spark, source, LINES, table, str(tmp_path / "cp"), "load", files_per_batch=1))
    got = sorted((r["line_id"], r["pt"]) for r in spark.table(table.name).collect())
    assert got == [(1, "20240101"), (2, "unknown"), (3, "20240101"), (4, "20240102"), (4, "20240102")]


def test_upsert_keeps_the_newest_version(spark, tmp_path, monkeypatch):
    source = str(tmp_path / "products")
    write_parts(spark, source, PRODUCTS, [[(1, 10, "a"), (2, 10, "b")], [(1, 30, "c"), (None, 5, "x")], [(1, 20, "late")]])
    table = new_table(spark, "curated.products", T.StructType([*PRODUCTS.fields, T.StructField("bucket", T.StringType())]),
                      pt_key="bucket")
    stop_after_write(monkeypatch, "append_batch")
    run_twice(lambda: ingest.start_product_upsert(spark, source, PRODUCTS, table, str(tmp_path / "cp"), ["last_modified"],
                                                  files_per_batch=1))
    def current():
        return sorted(tuple(r)[:3] for r in ingest.current_products(spark.table(table.name), ["last_modified"]).collect())

    assert current() == [(1, 30, "c"), (2, 10, "b")]
    assert spark.table(table.name).count() == 4  # a micro-batch adds its own rows only
    fold_batches(spark, table, str(tmp_path / "cp"), lambda rows: ingest.current_products(rows, ["last_modified"]))
    assert current() == [(1, 30, "c"), (2, 10, "b")] and spark.table(table.name).count() == 2


def test_daily_counts_count_each_order_once(spark, tmp_path, monkeypatch):
    source = str(tmp_path / "orders")
    write_parts(spark, source, ORDERS, [[(1704067200, 1, Decimal(2)), (1704067200, None, None)], [(1704067200, 1, Decimal(3))], [(1704153600, 1, Decimal(1))]])
    schema = T.StructType([
        T.StructField("order_date", T.StringType()), T.StructField("shop_id", T.LongType()),
        T.StructField("n_orders", T.LongType()), T.StructField("total_amount", T.DecimalType(30, 3)),
        T.StructField("day", T.StringType()),
    ])
    table = new_table(spark, "curated.counts", schema, pt_key="day")
    stop_after_write(monkeypatch, "append_batch")
    run_twice(lambda: ingest.start_daily_order_counts(spark, source, ORDERS, table, str(tmp_path / "cp"), files_per_batch=1))
    for _ in range(2):
        rows = ingest.current_counts(spark.table(table.name)).collect()
        got = {(r["order_date"], r["shop_id"]): (r["n_orders"], int(r["total_amount"])) for r in rows}
        assert got == {("20240101", 1): (2, 5), ("20240101", None): (1, 0), ("20240102", 1): (1, 1)}
        fold_batches(spark, table, str(tmp_path / "cp"), ingest.current_counts)


def test_folding_keeps_every_row_and_repairs_a_stopped_run(spark, tmp_path):
    source, checkpoint = str(tmp_path / "lines"), str(tmp_path / "cp")
    write_parts(spark, source, LINES, [[(1, 1704067200)], [(2, 1704067200), (3, None)], [(4, 1704067200)], [(4, 1704067200)]])
    table = new_table(spark, "raw.folded", raw_schema(LINES))
    ingest.start_order_line_ingest(spark, source, LINES, table, checkpoint, "load", files_per_batch=1).awaitTermination()

    def lines():
        return sorted((r["line_id"], r["pt"]) for r in spark.table(table.name).collect())

    before, folders = lines(), partition_locations(spark, table.name)
    # a micro-batch that was written but not committed is left alone
    first = spark.table(table.name).where("line_id = 1").drop(ingest.MICRO_BATCH)
    ingest.append_batch(spark.createDataFrame(first.collect(), first.schema), table, checkpoint, 9)
    assert fold_batches(spark, table, checkpoint) == {"20240101": 4}
    assert lines() == sorted([*before, (1, "20240101")])
    assert len(partition_locations(spark, table.name)) == 3
    (values, place), *_ = [x for x in folders.items() if x[0][0].endswith("-0")]
    spark.sql(f"ALTER TABLE {table.name} ADD PARTITION (micro_batch = '{values[0]}', pt = '{values[1]}') LOCATION '{place}'")
    assert fold_batches(spark, table, checkpoint) == {} and lines() == sorted([*before, (1, "20240101")])
