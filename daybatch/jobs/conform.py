"""Conforming source rows to a target table's schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from daybatch.operators.columns import conform_schema, lost_value_counts
from daybatch.sources.tables import read_table

# Target schema of the conformed order headers, in target order.
ORDER_TARGET_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("shop_id", T.IntegerType()),
        T.StructField("order_bn", T.LongType()),
        T.StructField("total_amount", T.DecimalType(12, 2)),
        T.StructField("pay_status", T.IntegerType()),
        T.StructField("createtime", T.TimestampType()),
    ]
)


def conform_orders(spark: SparkSession, data_dir: str, on_error: str = "null") -> DataFrame:
    """Order headers conformed by name to the target schema; bad values become NULL."""
    return conform_schema(read_table(spark, data_dir, "oms_orders"), ORDER_TARGET_SCHEMA, on_error)


def conform_orders_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per target column, how many values conforming the order headers turns NULL."""
    return lost_value_counts(read_table(spark, data_dir, "oms_orders"), ORDER_TARGET_SCHEMA)


CONFORM_ORDERS_SQL = r"""
SELECT order_id,
       TRY_CAST(shop_id AS INTEGER) AS shop_id,
       CASE WHEN regexp_matches(regexp_replace(order_bn, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+$')
            THEN TRY_CAST(regexp_replace(order_bn, '^\s+|\s+$', '', 'g') AS BIGINT) END AS order_bn,
       TRY_CAST(total_amount AS DECIMAL(12,2)) AS total_amount,
       CASE WHEN regexp_matches(regexp_replace(pay_status, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+$')
            THEN TRY_CAST(regexp_replace(pay_status, '^\s+|\s+$', '', 'g') AS INTEGER) END AS pay_status,
       make_timestamp(createtime * 1000000) AS createtime
FROM oms_orders
"""
