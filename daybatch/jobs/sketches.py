"""Approximate profiles and estimates that stay cheap at any scale.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles
use the Greenwald-Khanna sketch behind ``percentile_approx``; both combine
partial sketches map-side, so no group is ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybatch.functions.dates import business_date
from daybatch.sources.tables import read_table

# Relative standard deviation asked of HyperLogLog++; well inside a 5% error bound.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10000


def approx_distinct_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct ordering members per business date of order."""
    orders = read_table(spark, data_dir, "oms_orders")
    return (
        orders.withColumn("order_date", business_date("createtime"))
        .groupBy("order_date")
        .agg(
            F.count("*").alias("n_orders"),
            F.approx_count_distinct("member_id", DISTINCT_RSD).cast("double").alias("approx_members"),
        )
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median and 90th percentile selling price per brand."""
    products = read_table(spark, data_dir, "oms_products").where(
        F.col("brand_id").isNotNull() & F.col("price").isNotNull()
    )
    q = F.percentile_approx("price", [0.5, 0.9], QUANTILE_ACCURACY)
    return products.groupBy("brand_id").agg(F.count("*").alias("n"), q.alias("q")).select(
        "brand_id", "n", F.col("q")[0].cast("double").alias("p50"), F.col("q")[1].cast("double").alias("p90")
    )


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every product-master column: exact rows and NULLs, estimated distinct values.

    Columns are stacked into (column_name, value-as-text) rows so each group
    carries a single HyperLogLog++ buffer; text keeps distinctness exact for
    every column type of the table.
    """
    products = read_table(spark, data_dir, "oms_products")
    stacked = products.select(
        F.explode(
            F.array(
                *[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("string").alias("value"))
                  for c in products.columns]
            )
        ).alias("c")
    ).select("c.column_name", "c.value")
    return stacked.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("n_null"),
        F.approx_count_distinct("value", DISTINCT_RSD).cast("double").alias("approx_distinct"),
    )


HEAVY_SHARE = 0.01


def approx_heavy_products(spark: SparkSession, data_dir: str, share: float = HEAVY_SHARE) -> DataFrame:
    """Products on at least ``share`` of all order lines, with their line counts.

    Counts per product combine map-side, so the shuffle carries at most one
    row per product per task; the total comes from a scalar subquery.  The
    counts are exact, which is within any stated error.
    """
    lines = read_table(spark, data_dir, "oms_order_lines").where(F.col("product_id").isNotNull())
    per_product = lines.groupBy("product_id").agg(F.count("*").alias("n"))
    total = lines.agg(F.count("*")).scalar()
    return per_product.where(F.col("n") >= total * share).select(
        "product_id", F.col("n").cast("double").alias("est_lines"), (F.col("n") / total).alias("est_share")
    )


APPROX_HEAVY_PRODUCTS_SQL = """
WITH c AS (SELECT product_id, count(*) AS n FROM oms_order_lines WHERE product_id IS NOT NULL GROUP BY product_id),
t AS (SELECT count(*) AS total FROM oms_order_lines WHERE product_id IS NOT NULL)
SELECT product_id, CAST(n AS DOUBLE) AS est_lines, n / total AS est_share FROM c, t WHERE n >= total * 0.01
"""
