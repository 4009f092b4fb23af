"""Raw loads of the order-management source tables.

The source tables of a data folder stand for the source database.  Each job
creates the raw target in a fresh environment with the load policy that
``target_properties`` records for it, runs the load, and returns the written
partition read back through the catalog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daybatch.functions.dates import business_date
from daybatch.operators.columns import AUDIT_SCHEMA, stamp_batch
from daybatch.plans.jobs import backfill, batch_filter, ingest
from daybatch.sinks.tables import TableRef, Warehouse, create_table
from daybatch.sources.tables import read_table

DEFAULT_JOB = "daily_load"
DEFAULT_LOAD_TIME = 1705276800  # 2024-01-15 00:00:00 UTC


def raw_schema(source: T.StructType, pt_key: str = "pt") -> T.StructType:
    """Business columns, then the audit columns, then the partition column."""
    return T.StructType([*source.fields, *AUDIT_SCHEMA.fields, T.StructField(pt_key, T.StringType())])


def policy_properties(spark: SparkSession, data_dir: str, table_name: str) -> dict[str, str]:
    """Table properties recorded for ``table_name`` (a handful of metadata rows)."""
    rows = read_table(spark, data_dir, "target_properties").where(F.col("table_name") == table_name).collect()
    return {r["prop_key"]: r["prop_value"] for r in rows}


def raw_target(spark: SparkSession, wh: Warehouse, data_dir: str, table_name: str, source: DataFrame) -> TableRef:
    """Create raw table ``table_name`` in the environment with its recorded policy."""
    props = policy_properties(spark, data_dir, table_name)
    pt_key = props.get("pt_key", "pt")
    wh.ensure_database(table_name)
    return create_table(spark, wh.table_id(table_name), raw_schema(source.schema, pt_key), wh.location(table_name),
                        pt_key, props)


def _load(spark: SparkSession, data_dir: str, source_name: str, table_name: str, batch_date: str, job_name: str,
          load_time) -> DataFrame:
    source = read_table(spark, data_dir, source_name)
    wh = Warehouse(spark)
    table = raw_target(spark, wh, data_dir, table_name, source)
    ingest(spark, source, table.name, job_name, batch_date, load_time)
    return spark.table(table.name).where(F.col(table.pt_key) == batch_date)


def raw_full_load(spark: SparkSession, data_dir: str, batch_date: str = "20240115", job_name: str = DEFAULT_JOB,
                  load_time=DEFAULT_LOAD_TIME) -> DataFrame:
    """Copy the whole product source into partition ``batch_date`` of the raw product table."""
    return _load(spark, data_dir, "oms_products", "raw.oms_products", batch_date, job_name, load_time)


def raw_incremental_load(spark: SparkSession, data_dir: str, batch_date: str = "20240115", job_name: str = DEFAULT_JOB,
                         load_time=DEFAULT_LOAD_TIME) -> DataFrame:
    """Load order headers changed on ``batch_date`` into that raw partition."""
    return _load(spark, data_dir, "oms_orders", "raw.oms_orders", batch_date, job_name, load_time)


def raw_order_lines_load(spark: SparkSession, data_dir: str, batch_date: str = "20240115",
                         job_name: str = DEFAULT_JOB, load_time=DEFAULT_LOAD_TIME) -> DataFrame:
    """Load order lines changed on ``batch_date`` into that raw partition."""
    return _load(spark, data_dir, "oms_order_lines", "raw.oms_order_lines", batch_date, job_name, load_time)


def raw_product_incremental_load(spark: SparkSession, data_dir: str, batch_date: str = "20240115",
                                 job_name: str = DEFAULT_JOB, load_time=DEFAULT_LOAD_TIME) -> DataFrame:
    """Load products changed on ``batch_date`` into the raw incremental product table."""
    return _load(spark, data_dir, "oms_products", "raw.ods_product_log", batch_date, job_name, load_time)


def raw_backfill(spark: SparkSession, data_dir: str, first: str = "20240101", last: str = "20240121",
                 job_name: str = DEFAULT_JOB, load_time=DEFAULT_LOAD_TIME) -> DataFrame:
    """Load a range of batch dates of order headers in one job; return those partitions."""
    source = read_table(spark, data_dir, "oms_orders")
    wh = Warehouse(spark)
    table = raw_target(spark, wh, data_dir, "raw.oms_orders", source)
    backfill(spark, source, table.name, job_name, first, last, load_time)
    return spark.table(table.name).where(F.col(table.pt_key).between(first, last))


def order_batches(spark: SparkSession, data_dir: str, first: str, last: str, job_name: str = DEFAULT_JOB,
                  load_time=DEFAULT_LOAD_TIME) -> DataFrame:
    """The raw order rows a backfill of ``first..last`` writes, each with its batch date, unwritten."""
    orders = read_table(spark, data_dir, "oms_orders")
    picked = orders.where(batch_filter("to_char(to_timestamp(last_modified) + interval '8 hours','yyyymmdd')", first, last))
    return stamp_batch(picked, job_name, first, "pt", load_time).withColumn("pt", business_date("last_modified"))


def line_batches(spark: SparkSession, data_dir: str, first: str, last: str, job_name: str = DEFAULT_JOB,
                 load_time=DEFAULT_LOAD_TIME) -> DataFrame:
    """The raw order-line rows of batch dates ``first..last``, unwritten."""
    lines = read_table(spark, data_dir, "oms_order_lines")
    picked = lines.where(batch_filter("date_format(from_unixtime(last_modified + 28800),'%Y%m%d')", first, last))
    return stamp_batch(picked, job_name, first, "pt", load_time).withColumn("pt", business_date("last_modified"))


def preview_rows(spark: SparkSession, data_dir: str, batch_date: str = "20240115", job_name: str = DEFAULT_JOB,
                 load_time=DEFAULT_LOAD_TIME, n: int = 10) -> DataFrame:
    """A repeatable preview: the ``n`` stamped batch rows with the smallest order_id."""
    batch = order_batches(spark, data_dir, batch_date, batch_date, job_name, load_time)
    return batch.orderBy("order_id").limit(n)


def reconcile_orders(source: DataFrame, raw: DataFrame, first: str, last: str) -> DataFrame:
    """Per batch date: source rows and amounts against those in the raw partitions."""
    from daybatch.functions.dates import batch_dates

    spark = source.sparkSession
    days = spark.createDataFrame([(d,) for d in batch_dates(first, last)], "pt string")
    src = (
        source.withColumn("pt", business_date("last_modified"))
        .where(F.col("pt").between(first, last))
        .groupBy("pt")
        .agg(F.count("*").alias("source_rows"), F.sum("total_amount").alias("source_amount"))
    )
    landed = raw.where(F.col("pt").between(first, last)).groupBy("pt").agg(
        F.count("*").alias("raw_rows"), F.sum("total_amount").alias("raw_amount")
    )
    zero_amount = F.lit(0).cast("decimal(30,3)")
    out = days.join(src, "pt", "left").join(landed, "pt", "left").select(
        "pt",
        F.coalesce("source_rows", F.lit(0)).cast("bigint").alias("source_rows"),
        F.coalesce("raw_rows", F.lit(0)).cast("bigint").alias("raw_rows"),
        F.coalesce(F.col("source_amount").cast("decimal(30,3)"), zero_amount).alias("source_amount"),
        F.coalesce(F.col("raw_amount").cast("decimal(30,3)"), zero_amount).alias("raw_amount"),
    )
    return out.withColumn(
        "ok", (F.col("source_rows") == F.col("raw_rows")) & (F.col("source_amount") == F.col("raw_amount"))
    )


def source_raw_reconciliation(spark: SparkSession, data_dir: str, first: str = "20240101",
                              last: str = "20240121") -> DataFrame:
    """Reconcile source order rows and amounts with a raw orders table backfilled from it."""
    raw = raw_backfill(spark, data_dir, first, last)
    return reconcile_orders(read_table(spark, data_dir, "oms_orders"), raw, first, last)


_AUDIT_SQL = """TIMESTAMPTZ '2024-01-15 00:00:00+00' AS hive_create_at, 'daily_load' AS hive_create_by,
       TIMESTAMPTZ '2024-01-15 00:00:00+00' AS hive_update_at, 'daily_load' AS hive_update_by, 'NULL' AS batch_id"""
_BD_SQL = "strftime(make_timestamp((last_modified + 28800) * 1000000), '%Y%m%d')"
_IN_RANGE = "last_modified BETWEEN -60000000000 AND 250000000000"

RAW_FULL_LOAD_SQL = f"SELECT *, {_AUDIT_SQL}, '20240115' AS pt FROM oms_products"
RAW_INCREMENTAL_LOAD_SQL = (
    f"SELECT *, {_AUDIT_SQL}, '20240115' AS pt FROM oms_orders WHERE {_IN_RANGE} AND {_BD_SQL} = '20240115'"
)
RAW_ORDER_LINES_LOAD_SQL = (
    f"SELECT *, {_AUDIT_SQL}, '20240115' AS pt FROM oms_order_lines WHERE {_IN_RANGE} AND {_BD_SQL} = '20240115'"
)
RAW_PRODUCT_INCREMENTAL_LOAD_SQL = (
    f"SELECT *, {_AUDIT_SQL}, '20240115' AS pt FROM oms_products WHERE {_IN_RANGE} AND {_BD_SQL} = '20240115'"
)
RAW_BACKFILL_SQL = (
    f"SELECT *, {_AUDIT_SQL}, {_BD_SQL} AS pt FROM oms_orders "
    f"WHERE {_IN_RANGE} AND {_BD_SQL} BETWEEN '20240101' AND '20240121'"
)
PREVIEW_ROWS_SQL = RAW_INCREMENTAL_LOAD_SQL + " ORDER BY order_id LIMIT 10"
SOURCE_RAW_RECONCILIATION_SQL = f"""
WITH d AS (SELECT strftime(x, '%Y%m%d') AS pt FROM range(DATE '2024-01-01', DATE '2024-01-22', INTERVAL 1 DAY) t(x)),
s AS (SELECT {_BD_SQL} AS pt, count(*) AS n, CAST(coalesce(sum(total_amount), 0) AS DECIMAL(30,3)) AS a
      FROM oms_orders WHERE {_IN_RANGE} GROUP BY 1)
SELECT d.pt, coalesce(s.n, 0) AS source_rows, coalesce(s.n, 0) AS raw_rows,
       coalesce(s.a, 0)::DECIMAL(30,3) AS source_amount, coalesce(s.a, 0)::DECIMAL(30,3) AS raw_amount, true AS ok
FROM d LEFT JOIN s USING (pt)
"""
