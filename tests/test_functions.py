"""Edge cases of the column functions and the schema conformer."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daybatch.functions import dates, text
from daybatch.operators.columns import audit_columns, conform_schema, lost_value_counts


def _one(spark, expr_col, value, dtype):
    df = spark.createDataFrame([(value,)], T.StructType([T.StructField("x", dtype)]))
    return df.select(expr_col(F.col("x")).alias("y")).collect()[0][0]


def test_business_date_turns_at_1600_utc(spark):
    before = int(dt.datetime(2024, 1, 14, 15, 59, 59, tzinfo=dt.timezone.utc).timestamp())
    after = before + 1
    assert _one(spark, dates.business_date, before, T.LongType()) == "20240114"
    assert _one(spark, dates.business_date, after, T.LongType()) == "20240115"
    assert _one(spark, dates.business_date, None, T.LongType()) is None


def test_business_date_beyond_calendar_is_null(spark):
    assert _one(spark, dates.business_date, 10**15, T.LongType()) is None
    assert _one(spark, dates.business_date, 2**63 - 1, T.LongType()) is None
    assert _one(spark, dates.beyond_calendar, 10**15, T.LongType()) is True


@pytest.mark.parametrize(
    "text_in,key",
    [("20240115", "20240115"), ("2024-01-15", "20240115"), ("20240230", None), ("2024/01/15", None),
     (" 20240115", None), (None, None), ("2024-02-30", None)],
)
def test_partition_key(spark, text_in, key):
    assert _one(spark, dates.partition_key, text_in, T.StringType()) == key


def test_epoch_to_timestamp(spark):
    df = spark.createDataFrame([(0,), (1705276800,), (None,), (2**62,)], "x bigint")
    got = [r[0] for r in df.select(F.unix_seconds(dates.epoch_to_timestamp("x"))).collect()]
    assert got == [0, 1705276800, None, None]


def test_business_day_range_is_pushed_to_parquet(spark, tmp_path):
    path = str(tmp_path / "t")
    spark.range(10).withColumn("last_modified", F.col("id") * 86400 + 1704067200).write.parquet(path)
    df = spark.read.parquet(path).where(dates.business_day_range("last_modified", "20240102", "20240103"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "GreaterThanOrEqual(last_modified" in plan
    assert df.count() == 2


def test_strict_integer(spark):
    values = ["12", " 12", "-3", "x", "", "1.5", "１２", None, "+4"]
    df = spark.createDataFrame([(v,) for v in values], "x string")
    got = [r[0] for r in df.select(text.strict_integer("x")).collect()]
    assert got == [12, 12, -3, None, None, None, None, None, None]


def test_conform_casts_and_reorders(spark):
    df = spark.createDataFrame([("1.9", "x", "1.2345", 9, "extra")], "a string, b string, d string, c bigint, e string")
    schema = T.StructType([
        T.StructField("c", T.IntegerType()), T.StructField("a", T.LongType()),
        T.StructField("b", T.LongType()), T.StructField("d", T.DecimalType(20, 3)),
    ])
    row = conform_schema(df, schema).collect()[0]
    assert row.asDict() == {"c": 9, "a": None, "b": None, "d": Decimal("1.235")}
    counts = {r["column_name"]: r["n_lost"] for r in lost_value_counts(df, schema).collect()}
    assert counts == {"c": 0, "a": 1, "b": 1, "d": 0}


def test_conform_decimal_overflow_and_missing(spark):
    df = spark.createDataFrame([("1e18",)], "d string")
    schema = T.StructType([T.StructField("d", T.DecimalType(20, 3))])
    assert conform_schema(df, schema).collect()[0][0] is None
    with pytest.raises(ValueError):
        conform_schema(df, T.StructType([T.StructField("missing", T.LongType())]))


def test_conform_fail_mode_raises(spark):
    df = spark.createDataFrame([("x",)], "a string")
    schema = T.StructType([T.StructField("a", T.LongType())])
    with pytest.raises(Exception):
        conform_schema(df, schema, on_error="fail").collect()


def test_conform_is_idempotent_and_noop_when_matching(spark):
    df = spark.createDataFrame([("1", 2)], "a string, b bigint")
    schema = T.StructType([T.StructField("b", T.IntegerType()), T.StructField("a", T.LongType())])
    once = conform_schema(df, schema)
    assert conform_schema(once, schema) is once
    assert once.collect() == conform_schema(once, schema).collect()


def test_audit_columns_replace_existing(spark):
    df = spark.createDataFrame([(1, "old")], "id bigint, batch_id string")
    row = audit_columns(df, "daily_load", 1705276800).collect()[0]
    assert row["batch_id"] == "NULL"
    assert row["hive_create_by"] == "daily_load" and row["hive_update_by"] == "daily_load"
    assert row["hive_create_at"] == row["hive_update_at"]
