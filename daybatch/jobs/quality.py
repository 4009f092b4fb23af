"""Data-quality checks over the order-management source tables.

Each job reads the tables of a data folder and returns a DataFrame of findings.
The reference SQL beside each job states the same result for DuckDB over the
same tables; tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybatch.functions.dates import beyond_calendar, business_date, epoch_to_timestamp
from daybatch.functions.text import barcode_key, code_key, flag_key, is_true_flag
from daybatch.sources.tables import read_table

# Text flag columns of the product master.
PRODUCT_FLAG_COLUMNS = ("disabled", "marketable", "visibility", "is_regional_sales", "is_omni_commerce", "full_region")


def line_amount_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines whose amount differs from quantity x price - discount, or with NULL inputs."""
    lines = read_table(spark, data_dir, "oms_order_lines")
    expected = (F.col("quantity").cast("decimal(20,0)") * F.col("price")).cast("decimal(38,3)") - F.col("pmt_price")
    any_null = (
        F.col("quantity").isNull() | F.col("price").isNull() | F.col("pmt_price").isNull() | F.col("amount").isNull()
    )
    checked = lines.select(
        "line_id",
        "order_id",
        expected.cast("decimal(38,3)").alias("expected"),
        "amount",
        any_null.alias("any_null"),
    )
    return checked.where(F.col("any_null") | (F.col("amount") != F.col("expected"))).select(
        "line_id",
        "order_id",
        "expected",
        "amount",
        (F.col("amount") - F.col("expected")).cast("decimal(38,3)").alias("diff"),
        F.when(F.col("any_null"), "null_input").otherwise("mismatch").alias("status"),
    )


LINE_AMOUNT_CHECK_SQL = """
SELECT line_id, order_id, expected, amount, CAST(amount - expected AS DECIMAL(38,3)) AS diff,
       CASE WHEN quantity IS NULL OR price IS NULL OR pmt_price IS NULL OR amount IS NULL
            THEN 'null_input' ELSE 'mismatch' END AS status
FROM (SELECT *, CAST(CAST(quantity AS DECIMAL(20,0)) * price - pmt_price AS DECIMAL(38,3)) AS expected
      FROM oms_order_lines) t
WHERE quantity IS NULL OR price IS NULL OR pmt_price IS NULL OR amount IS NULL OR amount <> expected
"""


def barcode_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Barcodes and product codes shared by two or more products."""
    products = read_table(spark, data_dir, "oms_products")
    keyed = products.select(
        "product_id",
        F.explode(
            F.array(
                F.struct(F.lit("barcode").alias("kind"), barcode_key("barcode").alias("value")),
                F.struct(F.lit("bn").alias("kind"), code_key("bn").alias("value")),
            )
        ).alias("k"),
    ).select("k.kind", "k.value", "product_id")
    pairs = keyed.where(F.col("value").isNotNull() & (F.col("value") != "")).distinct()
    shared = pairs.groupBy("kind", "value").agg(F.count("*").alias("n_products"), F.collect_list("product_id").alias("ids"))
    return shared.where(F.col("n_products") >= 2).select(
        "kind", "value", "n_products", F.array_sort("ids").alias("product_ids")
    )


BARCODE_CONFLICTS_SQL = r"""
WITH k AS (
  SELECT 'barcode' AS kind, regexp_replace(barcode, '\s', '', 'g') AS value, product_id FROM oms_products
  UNION ALL
  SELECT 'bn', upper(regexp_replace(bn, '^\s+|\s+$', '', 'g')), product_id FROM oms_products),
d AS (SELECT DISTINCT kind, value, product_id FROM k WHERE value IS NOT NULL AND value <> '')
SELECT kind, value, count(*) AS n_products, list_sort(list(product_id)) AS product_ids
FROM d GROUP BY kind, value HAVING count(*) >= 2
"""


def goods_variant_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per goods: variants, total stock, price range and disabled variants."""
    products = read_table(spark, data_dir, "oms_products")
    return (
        products.where(F.col("goods_id").isNotNull())
        .groupBy("goods_id")
        .agg(
            F.count("*").alias("n_variants"),
            F.sum("store").alias("total_store"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            F.count(F.when(is_true_flag("disabled"), 1)).alias("n_disabled"),
        )
    )


GOODS_VARIANT_ROLLUP_SQL = r"""
SELECT goods_id, count(*) AS n_variants, sum(store)::BIGINT AS total_store, min(price) AS min_price,
       max(price) AS max_price,
       count(*) FILTER (WHERE lower(regexp_replace(disabled, '^\s+|\s+$', '', 'g')) = 'true') AS n_disabled
FROM oms_products WHERE goods_id IS NOT NULL GROUP BY goods_id
"""


def flag_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of every raw value of the product flag columns, with its clean reading."""
    products = read_table(spark, data_dir, "oms_products")
    long = products.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in PRODUCT_FLAG_COLUMNS])
        ).alias("f")
    ).select("f.column_name", "f.value")
    counted = long.groupBy("column_name", "value").agg(F.count("*").alias("n"))
    norm = flag_key("value")
    return counted.select(
        "column_name",
        "value",
        "n",
        F.when(norm.isin("true", "false"), norm).alias("normalized"),
        F.coalesce(F.col("value").isin("true", "false"), F.lit(False)).alias("is_clean"),
    )


FLAG_VALUE_AUDIT_SQL = r"""
WITH l AS (
  SELECT 'disabled' AS column_name, disabled AS value FROM oms_products
  UNION ALL SELECT 'marketable', marketable FROM oms_products
  UNION ALL SELECT 'visibility', visibility FROM oms_products
  UNION ALL SELECT 'is_regional_sales', is_regional_sales FROM oms_products
  UNION ALL SELECT 'is_omni_commerce', is_omni_commerce FROM oms_products
  UNION ALL SELECT 'full_region', full_region FROM oms_products)
SELECT column_name, value, count(*) AS n,
       CASE WHEN lower(regexp_replace(value, '^\s+|\s+$', '', 'g')) IN ('true', 'false')
            THEN lower(regexp_replace(value, '^\s+|\s+$', '', 'g')) END AS normalized,
       coalesce(value IN ('true', 'false'), false) AS is_clean
FROM l GROUP BY column_name, value
"""


def low_stock_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enabled products whose stock less frozen stock is at or below the alert level."""
    products = read_table(spark, data_dir, "oms_products")
    available = F.col("store") - F.col("store_freeze")
    return products.where(
        F.col("store").isNotNull()
        & F.col("store_freeze").isNotNull()
        & F.col("alert_store").isNotNull()
        & (available <= F.col("alert_store"))
        & ~is_true_flag("disabled")
    ).select("product_id", code_key("bn").alias("product_bn"), available.alias("available"), "alert_store")


LOW_STOCK_ALERTS_SQL = r"""
SELECT product_id, upper(regexp_replace(bn, '^\s+|\s+$', '', 'g')) AS product_bn,
       store - store_freeze AS available, alert_store
FROM oms_products
WHERE store IS NOT NULL AND store_freeze IS NOT NULL AND alert_store IS NOT NULL
  AND store - store_freeze <= alert_store
  AND NOT coalesce(lower(regexp_replace(disabled, '^\s+|\s+$', '', 'g')) = 'true', false)
"""


def empty_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders without lines, and lines whose order header is missing."""
    orders = read_table(spark, data_dir, "oms_orders").select("order_id")
    lines = read_table(spark, data_dir, "oms_order_lines").select("line_id", "order_id")
    no_lines = orders.join(lines.select("order_id"), "order_id", "left_anti").select(
        F.lit("no_lines").alias("kind"), "order_id", F.lit(None).cast("bigint").alias("line_id")
    )
    orphans = lines.join(orders, "order_id", "left_anti").select(
        F.lit("orphan_line").alias("kind"), "order_id", "line_id"
    )
    return no_lines.unionByName(orphans)


EMPTY_ORDERS_SQL = """
SELECT 'no_lines' AS kind, o.order_id, CAST(NULL AS BIGINT) AS line_id FROM oms_orders o
WHERE NOT EXISTS (SELECT 1 FROM oms_order_lines l WHERE l.order_id = o.order_id)
UNION ALL
SELECT 'orphan_line', l.order_id, l.line_id FROM oms_order_lines l
WHERE l.order_id IS NULL OR NOT EXISTS (SELECT 1 FROM oms_orders o WHERE o.order_id = l.order_id)
"""

# Epoch values above this are treated as corrupt (milliseconds or worse).
CORRUPT_EPOCH = 100000000000


def freshness_report(spark: SparkSession, data_dir: str, as_of: str = "20240121") -> DataFrame:
    """Per source table: newest sane change time and rows changed on the last three dates."""
    from daybatch.functions.dates import shift_key

    d0, d1, d2 = as_of, shift_key(as_of, -1), shift_key(as_of, -2)
    parts = [
        read_table(spark, data_dir, t).select(F.lit(t).alias("table_name"), F.col("last_modified").alias("lm"))
        for t in ("oms_products", "oms_orders", "oms_order_lines")
    ]
    changes = parts[0].unionByName(parts[1]).unionByName(parts[2]).withColumn("bd", business_date("lm"))
    return changes.groupBy("table_name").agg(
        epoch_to_timestamp(F.max(F.when(F.col("lm") <= CORRUPT_EPOCH, F.col("lm")))).alias("max_modified"),
        F.count(F.when(F.col("bd") == d0, 1)).alias("n_d0"),
        F.count(F.when(F.col("bd") == d1, 1)).alias("n_d1"),
        F.count(F.when(F.col("bd") == d2, 1)).alias("n_d2"),
        F.count(F.when(F.col("lm") > CORRUPT_EPOCH, 1)).alias("n_corrupt"),
        F.count(F.when(F.col("lm").isNull(), 1)).alias("n_null"),
    )


FRESHNESS_REPORT_SQL = """
WITH c AS (
  SELECT 'oms_products' AS table_name, last_modified AS lm FROM oms_products
  UNION ALL SELECT 'oms_orders', last_modified FROM oms_orders
  UNION ALL SELECT 'oms_order_lines', last_modified FROM oms_order_lines),
b AS (SELECT *, CASE WHEN lm BETWEEN -60000000000 AND 250000000000
                     THEN strftime(make_timestamp((lm + 28800) * 1000000), '%Y%m%d') END AS bd FROM c)
SELECT table_name,
       make_timestamp(max(lm) FILTER (WHERE lm <= 100000000000) * 1000000) AS max_modified,
       count(*) FILTER (WHERE bd = '20240121') AS n_d0,
       count(*) FILTER (WHERE bd = '20240120') AS n_d1,
       count(*) FILTER (WHERE bd = '20240119') AS n_d2,
       count(*) FILTER (WHERE lm > 100000000000) AS n_corrupt,
       count(*) FILTER (WHERE lm IS NULL) AS n_null
FROM b GROUP BY table_name
"""


def late_row_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw product rows loaded under a batch date other than their change date."""
    log = read_table(spark, data_dir, "ods_product_log")
    bd = business_date("last_modified")
    rows = log.select("pt", "product_id", "last_modified", bd.alias("business_date"),
                      beyond_calendar("last_modified").alias("beyond"))
    off = rows.where(F.col("business_date").isNull() | (F.col("business_date") != F.col("pt")))
    status = (
        F.when(F.col("last_modified").isNull(), "missing")
        .when(F.col("beyond") | (F.col("business_date") > F.col("pt")), "future")
        .otherwise("late")
    )
    days = F.datediff(F.to_date("pt", "yyyyMMdd"), F.to_date("business_date", "yyyyMMdd"))
    return off.select(
        "pt",
        "product_id",
        "last_modified",
        "business_date",
        status.alias("status"),
        F.when(status == "late", days).cast("int").alias("days_late"),
    )


LATE_ROW_REPORT_SQL = """
WITH b AS (
  SELECT pt, product_id, last_modified,
         CASE WHEN last_modified <= 253402271999 - 28800
              THEN strftime(make_timestamp((last_modified + 28800) * 1000000), '%Y%m%d') END AS business_date
  FROM ods_product_log)
SELECT pt, product_id, last_modified, business_date,
       CASE WHEN last_modified IS NULL THEN 'missing'
            WHEN business_date IS NULL OR business_date > pt THEN 'future' ELSE 'late' END AS status,
       CASE WHEN business_date < pt
            THEN CAST(date_diff('day', strptime(business_date, '%Y%m%d'), strptime(pt, '%Y%m%d')) AS INTEGER)
       END AS days_late
FROM b WHERE business_date IS NULL OR business_date <> pt
"""


def product_barcode_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products linked directly or through others by a shared barcode or product code."""
    from daybatch.operators.graph import connected_components

    products = read_table(spark, data_dir, "oms_products")
    links = products.select(
        "product_id",
        F.explode(
            F.array(
                F.concat(F.lit("barcode:"), F.nullif(barcode_key("barcode"), F.lit(""))),
                F.concat(F.lit("bn:"), F.nullif(code_key("bn"), F.lit(""))),
            )
        ).alias("value"),
    ).where(F.col("value").isNotNull())
    comps = connected_components(products.select("product_id"), links, "product_id", "value")
    sizes = comps.groupBy("component").agg(F.count("*").alias("cluster_size"))
    return comps.join(sizes, "component").select(
        "product_id", F.col("component").alias("cluster_id"), "cluster_size"
    )


PRODUCT_BARCODE_CLUSTERS_SQL = r"""
WITH RECURSIVE k AS (
  SELECT product_id, 'barcode:' || nullif(regexp_replace(barcode, '\s', '', 'g'), '') AS v FROM oms_products
  UNION ALL
  SELECT product_id, 'bn:' || nullif(upper(regexp_replace(bn, '^\s+|\s+$', '', 'g')), '') FROM oms_products),
e AS (SELECT DISTINCT a.product_id AS a, b.product_id AS b FROM k a JOIN k b ON a.v = b.v
      WHERE a.v IS NOT NULL AND a.product_id <> b.product_id),
r(p, l) AS (SELECT product_id, product_id FROM oms_products
            UNION SELECT e.b, r.l FROM r JOIN e ON r.p = e.a),
c AS (SELECT p AS product_id, min(l) AS cluster_id FROM r GROUP BY p)
SELECT product_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM c
"""
