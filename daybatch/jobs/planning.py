"""Operational checks and planning aids built on the daily loads.

``load_volume_anomaly`` learns each table's normal daily change volume from a
trailing window and flags dates whose counts look abnormal before curated
loads run.  ``stock_demand_forecast`` forecasts next-day quantity sold per
product with exponential smoothing, to set stock alert levels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybatch.functions.dates import business_date, key_to_date
from daybatch.jobs.orders import live_lines
from daybatch.functions.text import code_key
from daybatch.sources.tables import read_table

BASELINE_DAYS = 7
Z_LIMIT = 3.0
MIN_RELATIVE_CHANGE = 0.5


def daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows loaded per table and batch date: raw product partitions, and order
    headers and lines by business date of change (what the daily loads take)."""
    log = read_table(spark, data_dir, "ods_product_log").select(F.lit("ods_product_log").alias("table_name"), "pt")
    orders = read_table(spark, data_dir, "oms_orders").select(
        F.lit("oms_orders").alias("table_name"), business_date("last_modified").alias("pt"))
    lines = read_table(spark, data_dir, "oms_order_lines").select(
        F.lit("oms_order_lines").alias("table_name"), business_date("last_modified").alias("pt"))
    return (
        log.unionByName(orders).unionByName(lines)
        .where(F.col("pt").isNotNull())
        .groupBy("table_name", "pt")
        .agg(F.count("*").alias("n_rows"))
    )


def load_volume_anomaly(spark: SparkSession, data_dir: str, first: str = "20240101", last: str = "20240121",
                        baseline_days: int = BASELINE_DAYS) -> DataFrame:
    """Per table and batch date in ``first..last``: loaded rows against the trailing
    ``baseline_days`` days, with a status of normal, high, low, missing or
    no_history.  Dates without rows appear with zero rows."""
    # one entry per date, so a table's counts fit in a row, and each table is scanned once
    counts = daily_counts(spark, data_dir).groupBy("table_name").agg(
        F.map_from_entries(F.collect_list(F.struct("pt", "n_rows"))).alias("counts"))
    # History before the range also feeds the baseline of the first days.
    history = F.filter(F.map_keys("counts"), lambda pt: pt < first)
    days = F.transform(F.sequence(key_to_date(F.lit(first)), key_to_date(F.lit(last))), lambda d: F.date_format(d, "yyyyMMdd"))
    series = counts.select("table_name", "counts", F.explode(F.concat(history, days)).alias("pt")).select(
        "table_name", "pt", F.coalesce(F.try_element_at("counts", F.col("pt")), F.lit(0)).alias("n_rows"))
    w = Window.partitionBy("table_name").orderBy("pt").rowsBetween(-baseline_days, -1)
    stats = series.select(
        "table_name", "pt", "n_rows",
        F.avg("n_rows").over(w).alias("baseline_mean"),
        F.stddev_samp("n_rows").over(w).alias("baseline_std"),
        F.count("n_rows").over(w).alias("history_days"),
    ).where(F.col("pt").between(first, last))
    dev = F.col("n_rows") - F.col("baseline_mean")
    z = F.when(F.col("baseline_std") > 0, dev / F.col("baseline_std"))
    big = F.abs(dev) > F.greatest(F.coalesce(F.col("baseline_std"), F.lit(0.0)) * Z_LIMIT,
                                  F.col("baseline_mean") * MIN_RELATIVE_CHANGE)
    status = (
        F.when(F.col("n_rows") == 0, "missing")
        .when(F.col("history_days") < 3, "no_history")
        .when(big & (dev > 0), "high")
        .when(big & (dev < 0), "low")
        .otherwise("normal")
    )
    return stats.select("table_name", "pt", F.col("n_rows").cast("bigint"), "baseline_mean", "baseline_std",
                        z.alias("z_score"), status.alias("status"))


SMOOTHING = 0.3
SERVICE_Z = 1.65  # about 95% of days covered when demand is roughly normal


def stock_demand_forecast(spark: SparkSession, data_dir: str, as_of: str | None = None,
                          alpha: float = SMOOTHING) -> DataFrame:
    """Next-day quantity forecast per product by exponential smoothing of daily sales.

    Daily quantities come from live lines of known orders by business date of
    order.  Days without sales count as zero from a product's first sale to
    ``as_of`` (default: the last sales date).  The smoothed level is a
    weighted sum with weight ``alpha * (1 - alpha) ** age`` plus the remaining
    weight on the first day, computed as one aggregation per product (map-side
    combined), so a best-selling product never lands in one task.  The
    suggested alert level covers one day of demand at about 95%.
    """
    daily = (
        live_lines(spark, data_dir).groupBy("product_id", "order_date")
        .agg(F.sum("quantity").alias("q"))
    )
    end = F.lit(as_of) if as_of else daily.agg(F.max("order_date")).scalar()
    end_day = F.unix_date(key_to_date(end))
    first = daily.groupBy("product_id").agg(F.min("order_date").alias("first_date"))
    with_age = daily.join(first, "product_id").withColumn("day", F.unix_date(key_to_date("order_date"))).where(
        F.col("day") <= end_day
    )
    age = end_day - F.col("day")
    n_days = end_day - F.unix_date(key_to_date("first_date")) + 1
    beta = 1.0 - alpha
    # Weight of an observation of age a in a series of n days: alpha*beta^a, except the
    # oldest day, which keeps beta^(n-1) so the weights sum to one.
    weight = F.when(age == n_days - 1, F.pow(F.lit(beta), age)).otherwise(F.lit(alpha) * F.pow(F.lit(beta), age))
    agg = with_age.groupBy("product_id").agg(
        F.sum(F.col("q") * weight).alias("forecast_qty"),
        F.first(n_days).alias("history_days"),
        F.sum("q").alias("total_qty"),
        F.sum(F.col("q") * F.col("q")).alias("sum_sq"),
    )
    mean = F.col("total_qty") / F.col("history_days")
    var = F.greatest(F.col("sum_sq") / F.col("history_days") - mean * mean, F.lit(0.0))
    products = read_table(spark, data_dir, "oms_products").select("product_id", code_key("bn").alias("product_bn"),
                                                                     "alert_store")
    out = agg.join(products, "product_id", "left").select(
        "product_id",
        "product_bn",
        F.date_format(F.date_add(key_to_date(end), 1), "yyyyMMdd").alias("forecast_date"),
        F.col("history_days").cast("int"),
        mean.alias("mean_daily"),
        F.sqrt(var).alias("std_daily"),
        F.col("forecast_qty"),
        F.ceil(F.col("forecast_qty") + F.lit(SERVICE_Z) * F.sqrt(var)).cast("bigint").alias("suggested_alert_store"),
        F.col("alert_store").alias("current_alert_store"),
    )
    return out
