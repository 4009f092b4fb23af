"""Order and sales reports on the business-date calendar.

Order dates are business dates of the order's creation time.  Joins between
order lines and headers are on ``order_id`` and let the planner choose the
strategy (AQE broadcasts a side only after measuring it).  Aggregations on the
hot product and the flagship shop combine map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybatch.functions.dates import business_date, epoch_to_timestamp, partition_key
from daybatch.functions.text import flag_key
from daybatch.sources.tables import read_table


def business_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business dates of each order's creation and last change."""
    orders = read_table(spark, data_dir, "oms_orders")
    created = business_date("createtime")
    modified = business_date("last_modified")
    return orders.select(
        "order_id",
        created.alias("created_date"),
        modified.alias("modified_date"),
        (modified > created).alias("modified_later"),
    )


BUSINESS_DATES_SQL = """
SELECT order_id,
       strftime(make_timestamp((createtime + 28800) * 1000000), '%Y%m%d') AS created_date,
       strftime(make_timestamp((last_modified + 28800) * 1000000), '%Y%m%d') AS modified_date,
       strftime(make_timestamp((last_modified + 28800) * 1000000), '%Y%m%d')
         > strftime(make_timestamp((createtime + 28800) * 1000000), '%Y%m%d') AS modified_later
FROM oms_orders
"""


def epoch_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven epoch-second product columns as timestamps."""
    products = read_table(spark, data_dir, "oms_products")
    cols = (
        "uptime",
        "last_modified",
        "real_store_lastmodify",
        "max_store_lastmodify",
        "regional_sales_lastmodify",
        "omni_commerce_lastmodify",
        "itemstore_banding_lastmodify",
    )
    return products.select("product_id", *[epoch_to_timestamp(c).alias(c) for c in cols])


EPOCH_TIMESTAMPS_SQL = """
SELECT product_id, make_timestamp(uptime * 1000000) AS uptime,
       make_timestamp(last_modified * 1000000) AS last_modified,
       make_timestamp(real_store_lastmodify * 1000000) AS real_store_lastmodify,
       make_timestamp(max_store_lastmodify * 1000000) AS max_store_lastmodify,
       make_timestamp(regional_sales_lastmodify * 1000000) AS regional_sales_lastmodify,
       make_timestamp(omni_commerce_lastmodify * 1000000) AS omni_commerce_lastmodify,
       make_timestamp(itemstore_banding_lastmodify * 1000000) AS itemstore_banding_lastmodify
FROM oms_products
"""


def shop_partition_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each shop's opening date text as a ``yyyyMMdd`` key, NULL when not a real date."""
    shops = read_table(spark, data_dir, "oms_shops")
    return shops.select("shop_id", "open_date", partition_key("open_date").alias("pt_key"))


SHOP_PARTITION_KEYS_SQL = """
SELECT shop_id, open_date,
       CASE WHEN regexp_full_match(open_date, '[0-9]{8}') AND try_strptime(open_date, '%Y%m%d') IS NOT NULL
              THEN open_date
            WHEN regexp_full_match(open_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 AND try_strptime(open_date, '%Y-%m-%d') IS NOT NULL
              THEN strftime(try_strptime(open_date, '%Y-%m-%d'), '%Y%m%d') END AS pt_key
FROM oms_shops
"""


def daily_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per business date of creation and shop, with the shop's city."""
    orders = read_table(spark, data_dir, "oms_orders")
    shops = read_table(spark, data_dir, "oms_shops").select("shop_id", "city")
    summary = (
        orders.withColumn("order_date", business_date("createtime"))
        .groupBy("order_date", "shop_id")
        .agg(
            F.count("*").alias("n_orders"),
            F.count(F.when(F.col("pay_status") == "1", 1)).alias("n_paid"),
            F.count(F.when(flag_key("status") == "dead", 1)).alias("n_cancelled"),
            F.coalesce(F.sum("total_amount"), F.lit(0).cast("decimal(30,3)")).alias("total_amount"),
            F.coalesce(F.sum("payed"), F.lit(0).cast("decimal(30,3)")).alias("paid_amount"),
            F.count_distinct("member_id").alias("n_members"),
        )
    )
    return summary.join(shops, "shop_id", "left").select(
        "order_date", "shop_id", "city", "n_orders", "n_paid", "n_cancelled", "total_amount", "paid_amount", "n_members"
    )


DAILY_ORDER_SUMMARY_SQL = r"""
SELECT strftime(make_timestamp((o.createtime + 28800) * 1000000), '%Y%m%d') AS order_date, o.shop_id,
       any_value(s.city) AS city, count(*) AS n_orders,
       count(*) FILTER (WHERE pay_status = '1') AS n_paid,
       count(*) FILTER (WHERE lower(regexp_replace(o.status, '^\s+|\s+$', '', 'g')) = 'dead') AS n_cancelled,
       CAST(coalesce(sum(total_amount), 0) AS DECIMAL(30,3)) AS total_amount,
       CAST(coalesce(sum(payed), 0) AS DECIMAL(30,3)) AS paid_amount,
       count(DISTINCT member_id) AS n_members
FROM oms_orders o LEFT JOIN oms_shops s ON o.shop_id = s.shop_id
GROUP BY 1, 2
"""


def live_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines of known orders that are not soft-deleted and name a product,
    with the order's business date."""
    lines = read_table(spark, data_dir, "oms_order_lines")
    orders = read_table(spark, data_dir, "oms_orders").select("order_id", "createtime")
    live = lines.where(F.col("product_id").isNotNull() & ~F.coalesce(flag_key("is_deleted") == "true", F.lit(False)))
    return live.join(orders, "order_id").withColumn("order_date", business_date("createtime"))


def product_sales_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantity, revenue, orders and lines per product and business date of order."""
    return (
        live_lines(spark, data_dir)
        .groupBy("order_date", "product_id")
        .agg(
            F.coalesce(F.sum("quantity"), F.lit(0)).alias("quantity"),
            F.coalesce(F.sum("amount"), F.lit(0).cast("decimal(30,3)")).alias("revenue"),
            F.count_distinct("order_id").alias("n_orders"),
            F.count("*").alias("n_lines"),
        )
    )


_LIVE_LINES_SQL = r"""
WITH live AS (
  SELECT l.*, strftime(make_timestamp((o.createtime + 28800) * 1000000), '%Y%m%d') AS order_date
  FROM oms_order_lines l JOIN oms_orders o ON l.order_id = o.order_id
  WHERE l.product_id IS NOT NULL
    AND NOT coalesce(lower(regexp_replace(l.is_deleted, '^\s+|\s+$', '', 'g')) = 'true', false))
"""

PRODUCT_SALES_DAILY_SQL = _LIVE_LINES_SQL + """
SELECT order_date, product_id, coalesce(sum(quantity), 0)::BIGINT AS quantity,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(30,3)) AS revenue,
       count(DISTINCT order_id) AS n_orders, count(*) AS n_lines
FROM live GROUP BY order_date, product_id
"""


def top_products_by_revenue(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest revenue over live lines of known orders."""
    per_product = (
        live_lines(spark, data_dir)
        .groupBy("product_id")
        .agg(F.sum("amount").alias("revenue"), F.sum("quantity").alias("quantity"))
    )
    order = [F.col("revenue").desc_nulls_last(), F.col("product_id").asc()]
    top = per_product.orderBy(*order).limit(k)
    # Only k rows reach this window, so a single partition is fine.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "product_id", F.col("revenue").cast("decimal(30,3)").alias("revenue"), "quantity")


TOP_PRODUCTS_BY_REVENUE_SQL = _LIVE_LINES_SQL + """
SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, product_id) AS INTEGER) AS rank,
       product_id, revenue, quantity
FROM (SELECT product_id, CAST(sum(amount) AS DECIMAL(30,3)) AS revenue, sum(quantity)::BIGINT AS quantity
      FROM live GROUP BY product_id) t
ORDER BY revenue DESC NULLS LAST, product_id LIMIT 10
"""


def order_lines_product_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order line with the product version in force when its order was created."""
    from daybatch.jobs.product_log import VERSION_ORDER
    from daybatch.operators.asof import asof_latest
    from daybatch.operators.versions import latest_per_key

    lines = read_table(spark, data_dir, "oms_order_lines").select("line_id", "order_id", "product_id",
                                                                   F.col("price").alias("line_price"))
    orders = read_table(spark, data_dir, "oms_orders").select("order_id", "createtime")
    known = lines.join(orders, "order_id")
    log = read_table(spark, data_dir, "ods_product_log")
    # one version per product and moment, so that two columns are enough from here on
    versions = latest_per_key(log, ["product_id", "last_modified"], VERSION_ORDER).select("product_id", "last_modified", "price")
    version = F.struct("last_modified", "price")
    matched = asof_latest(known, versions, "line_id", ["product_id"], "createtime", "last_modified", version, match_name="v")
    vprice = F.col("v.price")
    return matched.select(
        "line_id",
        "product_id",
        "createtime",
        F.col("v.last_modified").alias("version_last_modified"),
        vprice.alias("version_price"),
        "line_price",
        F.when(vprice.isNotNull() & F.col("line_price").isNotNull(), vprice != F.col("line_price")).alias("price_differs"),
    )


ORDER_LINES_PRODUCT_ASOF_SQL = """
WITH l AS (SELECT l.line_id, l.product_id, l.price AS line_price, o.createtime
           FROM oms_order_lines l JOIN oms_orders o ON l.order_id = o.order_id),
v AS (SELECT l.line_id, p.last_modified, p.price,
             row_number() OVER (PARTITION BY l.line_id ORDER BY p.last_modified DESC, p.hive_create_at DESC NULLS LAST,
               p.product_id DESC NULLS LAST, p.goods_id DESC NULLS LAST, p.title DESC NULLS LAST, p.bn DESC NULLS LAST,
               p.name DESC NULLS LAST, p.spec_info DESC NULLS LAST, p.store DESC NULLS LAST,
               p.store_freeze DESC NULLS LAST, p.price DESC NULLS LAST, p.cost DESC NULLS LAST,
               p.mktprice DESC NULLS LAST, p.weight DESC NULLS LAST, p.barcode DESC NULLS LAST, p.unit DESC NULLS LAST,
               p.spec_desc DESC NULLS LAST, p.uptime DESC NULLS LAST, p.disabled DESC NULLS LAST,
               p.marketable DESC NULLS LAST, p.sku_property DESC NULLS LAST, p.alert_store DESC NULLS LAST,
               p.limit_day DESC NULLS LAST, p.real_store_lastmodify DESC NULLS LAST,
               p.max_store_lastmodify DESC NULLS LAST, p.taobao_sku_id DESC NULLS LAST, p.picurl DESC NULLS LAST,
               p.visibility DESC NULLS LAST, p.type DESC NULLS LAST, p.brand_id DESC NULLS LAST,
               p.sync_ftp DESC NULLS LAST, p.ftp_file DESC NULLS LAST, p.is_regional_sales DESC NULLS LAST,
               p.regional_sales_lastmodify DESC NULLS LAST, p.is_omni_commerce DESC NULLS LAST,
               p.omni_commerce_lastmodify DESC NULLS LAST, p.itemstore_banding_lastmodify DESC NULLS LAST,
               p.full_region DESC NULLS LAST, p.hive_create_by DESC NULLS LAST, p.hive_update_at DESC NULLS LAST,
               p.hive_update_by DESC NULLS LAST, p.batch_id DESC NULLS LAST, p.pt DESC NULLS LAST) AS rn
      FROM l JOIN ods_product_log p ON p.product_id = l.product_id AND p.last_modified <= l.createtime)
SELECT l.line_id, l.product_id, l.createtime, v.last_modified AS version_last_modified, v.price AS version_price,
       l.line_price, CASE WHEN v.price IS NOT NULL AND l.line_price IS NOT NULL THEN v.price <> l.line_price END
         AS price_differs
FROM l LEFT JOIN v ON v.line_id = l.line_id AND v.rn = 1
"""
