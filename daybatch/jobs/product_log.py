"""Checks and histories over the raw product change log.

The raw product table holds one row per captured product version, with the
loader's audit columns and the batch-date partition ``pt``.  Versions of a
product are ordered by ``last_modified``, then ``hive_create_at``, then the
whole row in table order (NULL lowest).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybatch.functions.dates import DEFAULT_OFFSET_HOURS, SECONDS_PER_DAY, day_to_key, epoch_to_timestamp, key_to_date
from daybatch.operators.columns import AUDIT_COLUMNS
from daybatch.operators.versions import latest_per_key, number_ties, version_struct, with_neighbour
from daybatch.sources.tables import read_table

# The 37 business columns of the product source, in table order.
PRODUCT_COLUMNS = (
    "product_id", "goods_id", "title", "bn", "name", "spec_info", "store", "store_freeze", "price", "cost",
    "mktprice", "weight", "barcode", "unit", "spec_desc", "uptime", "last_modified", "disabled", "marketable",
    "sku_property", "alert_store", "limit_day", "real_store_lastmodify", "max_store_lastmodify", "taobao_sku_id",
    "picurl", "visibility", "type", "brand_id", "sync_ftp", "ftp_file", "is_regional_sales",
    "regional_sales_lastmodify", "is_omni_commerce", "omni_commerce_lastmodify", "itemstore_banding_lastmodify",
    "full_region",
)
VERSION_ORDER = ("last_modified", "hive_create_at")
# Change times above this are milliseconds and are scaled down to seconds.
MILLIS_THRESHOLD = 100000000000
SECONDS_PER_HOUR = 3600


def product_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ods_product_log")


def _q(c: str) -> Column:
    return F.col(f"`{c}`")


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per partition, product keys that are NULL or on more than one row."""
    log = product_log(spark, data_dir)
    counts = log.groupBy("pt", "product_id").agg(F.count("*").alias("n_rows"))
    found = counts.where(F.col("product_id").isNull() | (F.col("n_rows") > 1)).alias("k")
    # Only rows of the keys found are compared as a whole.
    same_key = F.col("l.pt").eqNullSafe(F.col("k.pt")) & F.col("l.product_id").eqNullSafe(F.col("k.product_id"))
    rows = log.alias("l").join(found, same_key, "left_semi")
    per_row = rows.groupBy(*[_q(c) for c in log.columns]).agg(F.count("*").alias("__n"))
    return per_row.groupBy("pt", "product_id").agg(F.sum("__n").alias("n_rows"), F.count("*").alias("n_distinct"))


PRIMARY_KEY_VIOLATIONS_SQL = """
WITH d AS (SELECT *, count(*) AS n FROM ods_product_log GROUP BY ALL)
SELECT pt, product_id, sum(n)::BIGINT AS n_rows, count(*) AS n_distinct
FROM d GROUP BY pt, product_id HAVING product_id IS NULL OR sum(n) > 1
"""


def duplicate_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product versions loaded more than once into the same partition."""
    log = product_log(spark, data_dir)
    groups = log.groupBy("pt", *[_q(c) for c in PRODUCT_COLUMNS]).agg(
        F.count("*").alias("n_copies"),
        F.count_distinct("hive_create_at").alias("n_runs"),
        F.min("hive_create_at").alias("first_load"),
        F.max("hive_create_at").alias("last_load"),
    )
    return groups.where(F.col("n_copies") >= 2).select(
        "pt", "product_id", "last_modified", "n_copies", "n_runs", "first_load", "last_load"
    )


def partition_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per partition and business column: rows, NULLs and exact distinct values."""
    log = product_log(spark, data_dir)
    # One row per (pt, column, value) after a map-side combine; values are typed as text
    # only for stacking, which keeps distinctness exact for every column type here.
    long = log.select(
        "pt",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), _q(c).cast("string").alias("value"))
                    for c in PRODUCT_COLUMNS
                ]
            )
        ).alias("c"),
    ).select("pt", "c.column_name", "c.value")
    per_value = long.groupBy("pt", "column_name", "value").agg(F.count("*").alias("n"))
    return per_value.groupBy("pt", "column_name").agg(
        F.sum("n").alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("n_null"),
        F.count("value").alias("n_distinct"),
    ).select("pt", "column_name", F.col("n_rows").cast("bigint"), F.col("n_null").cast("bigint"), "n_distinct")


def batch_row_count(spark: SparkSession, data_dir: str, rows_per_file: int = 2_000_000) -> DataFrame:
    """Rows per raw product partition and the output files a capped write needs."""
    log = product_log(spark, data_dir)
    counts = log.groupBy("pt").agg(F.count("*").alias("n_rows"))
    return counts.select("pt", "n_rows", (F.floor(F.col("n_rows") / rows_per_file) + 1).cast("bigint").alias("n_files_needed"))


BATCH_ROW_COUNT_SQL = """
SELECT pt, count(*) AS n_rows, (count(*) // 2000000 + 1)::BIGINT AS n_files_needed
FROM ods_product_log GROUP BY pt
"""


def latest_product_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest captured version of each product across all raw partitions."""
    return latest_per_key(product_log(spark, data_dir), ["product_id"], VERSION_ORDER)


def product_state_diff(spark: SparkSession, data_dir: str, first: str = "20240114", second: str = "20240115") -> DataFrame:
    """Products added or changed between the product states at two batch dates.

    Both states come from one scan and one aggregation: each is the newest
    version among partitions up to its date.
    """
    log = product_log(spark, data_dir).where(F.col("product_id").isNotNull() & (F.col("pt") <= max(first, second)))
    columns = log.columns
    v = version_struct(columns, VERSION_ORDER)
    states = log.groupBy("product_id").agg(
        F.max(F.when(F.col("pt") <= first, v)).alias("a"),
        F.max(F.when(F.col("pt") <= second, v)).alias("b"),
    ).where(F.col("b").isNotNull())
    changed = F.array_compact(
        F.array(*[F.when(~F.col(f"a.`{c}`").eqNullSafe(F.col(f"b.`{c}`")), F.lit(c)) for c in PRODUCT_COLUMNS])
    )
    diff = states.select(
        "product_id",
        F.when(F.col("a").isNull(), "added").otherwise("changed").alias("change"),
        F.when(F.col("a").isNull(), F.array().cast("array<string>")).otherwise(changed).alias("changed_columns"),
    )
    return diff.where((F.col("change") == "added") | (F.size("changed_columns") > 0))


def _seconds(c: str) -> Column:
    lm = F.col(c)
    return F.when(lm > MILLIS_THRESHOLD, F.floor(lm / 1000)).otherwise(lm).cast("bigint")


def _in_order(log: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The given columns of each version with what puts versions in order: ``__t``, ``hive_create_at`` and ``__n``."""
    numbered = number_ties(log.withColumn("__t", _seconds("last_modified")), ["product_id", "__t", "hive_create_at"], "__n")
    return numbered.select("product_id", "__t", "hive_create_at", "__n", *columns)


# Product attributes whose history is kept as validity intervals.
TRACKED_COLUMNS = ("title", "price", "cost", "mktprice", "disabled", "marketable", "visibility")


def product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity intervals of tracked product attributes from the raw change log."""
    log = product_log(spark, data_dir).where(F.col("product_id").isNotNull() & F.col("last_modified").isNotNull())
    timed = _in_order(log, TRACKED_COLUMNS)
    tracked = F.struct(*[_q(c) for c in TRACKED_COLUMNS])
    marked = with_neighbour(timed, "product_id", "__t", ["hive_create_at", "__n"], tracked, "__before")
    starts = marked.where(F.col("__before").isNull() | ~tracked.eqNullSafe(F.col("__before"))).drop("__before")
    periods = with_neighbour(starts, "product_id", "__t", ["hive_create_at", "__n"], F.col("__t"), "__next", after=True)
    periods = periods.withColumn("valid_from", epoch_to_timestamp("__t")).withColumn("valid_to", epoch_to_timestamp("__next"))
    return periods.select(
        "product_id", *TRACKED_COLUMNS, "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current")
    )


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change of a product's selling price, with old and new price."""
    log = product_log(spark, data_dir).where(
        F.col("product_id").isNotNull() & F.col("price").isNotNull() & F.col("last_modified").isNotNull()
    )
    paired = with_neighbour(_in_order(log, ["price"]), "product_id", "__t", ["hive_create_at", "__n"], F.col("price"), "old_price")
    changed = paired.where(F.col("old_price").isNotNull() & (F.col("old_price") != F.col("price")))
    pct = F.when(
        F.col("old_price") != 0,
        (F.col("price").cast("double") - F.col("old_price").cast("double")) / F.col("old_price").cast("double") * 100.0,
    )
    return changed.select(
        "product_id",
        epoch_to_timestamp("__t").alias("changed_at"),
        "old_price",
        F.col("price").alias("new_price"),
        pct.alias("pct_change"),
    )


def availability(log: DataFrame, first: str, last: str) -> DataFrame:
    """For how many seconds of each business date every product was in stock.

    A version holds until the next one of its product, the newest until ``last``
    ends; of several at one moment the last in order counts.  Its time is cut at
    midnight and added up per date.  Stock is known where neither the stock nor the
    frozen stock is NULL.
    """
    known = log.where(F.col("product_id").isNotNull() & F.col("last_modified").isNotNull())
    timed = latest_per_key(known.withColumn("__t", _seconds("last_modified")), ["product_id", "__t"], ["hive_create_at"])
    slim = timed.select("product_id", "__t", "store", "store_freeze")
    held = with_neighbour(slim, "product_id", "__t", [], F.col("__t"), "__next", after=True)

    def local(seconds: Column) -> Column:
        return seconds + DEFAULT_OFFSET_HOURS * SECONDS_PER_HOUR

    start, end = (F.unix_date(key_to_date(F.lit(d))).cast("bigint") * SECONDS_PER_DAY for d in (first, last))
    begin = F.greatest(local(F.col("__t")), start)
    stop = F.least(F.coalesce(local(F.col("__next")), end + SECONDS_PER_DAY), end + SECONDS_PER_DAY)
    clipped = held.select("*", begin.alias("begin"), stop.alias("stop")).where("begin < stop")
    days = F.sequence(F.floor(F.col("begin") / SECONDS_PER_DAY), F.floor((F.col("stop") - 1) / SECONDS_PER_DAY))
    daily = clipped.withColumn("day", F.explode(days))
    low = F.col("day") * SECONDS_PER_DAY
    spent = F.least("stop", low + SECONDS_PER_DAY) - F.greatest("begin", low)
    free = F.col("store") - F.col("store_freeze")
    return daily.groupBy("product_id", day_to_key("day").alias("business_date")).agg(
        F.sum(F.when(free.isNotNull(), spent).otherwise(0)).alias("seconds_known"),
        F.sum(F.when(free > 0, spent).otherwise(0)).alias("seconds_in_stock"),
    )


def product_availability_daily(spark: SparkSession, data_dir: str, first: str = "20240101", last: str = "20240121") -> DataFrame:
    """For how much of each business day every product was in stock, from the raw change log."""
    return availability(product_log(spark, data_dir), first, last)


def _cols(prefix: str = "", cols=PRODUCT_COLUMNS) -> str:
    return ", ".join(f"{prefix}{c}" for c in cols)


_ALL_LOG_COLUMNS = (*PRODUCT_COLUMNS, *AUDIT_COLUMNS, "pt")
_DESC_ROW = ", ".join(f"{c} DESC NULLS LAST" for c in _ALL_LOG_COLUMNS)
_ASC_ROW = ", ".join(f"{c} ASC NULLS FIRST" for c in _ALL_LOG_COLUMNS)

LATEST_PRODUCT_VERSIONS_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id
           ORDER BY last_modified DESC NULLS LAST, hive_create_at DESC NULLS LAST, {_DESC_ROW}) AS rn
  FROM ods_product_log WHERE product_id IS NOT NULL) t
WHERE rn = 1
"""

DUPLICATE_VERSIONS_SQL = f"""
SELECT pt, product_id, last_modified, count(*) AS n_copies, count(DISTINCT hive_create_at) AS n_runs,
       min(hive_create_at) AS first_load, max(hive_create_at) AS last_load
FROM ods_product_log GROUP BY pt, {_cols()} HAVING count(*) >= 2
"""


PARTITION_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT pt, '{c}' AS column_name, count(*) AS n_rows, count(*) - count({c}) AS n_null, "
    f"count(DISTINCT {c}) AS n_distinct FROM ods_product_log GROUP BY pt"
    for c in PRODUCT_COLUMNS
)


def _state_sql(as_of: str) -> str:
    return (
        f"SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY product_id "
        f"ORDER BY last_modified DESC NULLS LAST, hive_create_at DESC NULLS LAST, {_DESC_ROW}) AS rn "
        f"FROM ods_product_log WHERE product_id IS NOT NULL AND pt <= '{as_of}') t WHERE rn = 1"
    )


_CHANGED_LIST = ", ".join(f"CASE WHEN a.{c} IS DISTINCT FROM b.{c} THEN '{c}' END" for c in PRODUCT_COLUMNS)
PRODUCT_STATE_DIFF_SQL = f"""
WITH a AS ({_state_sql('20240114')}), b AS ({_state_sql('20240115')}),
d AS (
  SELECT b.product_id, a.product_id IS NULL AS added,
         list_filter([{_CHANGED_LIST}], lambda x: x IS NOT NULL) AS changed
  FROM b LEFT JOIN a ON a.product_id = b.product_id)
SELECT product_id, CASE WHEN added THEN 'added' ELSE 'changed' END AS change,
       CASE WHEN added THEN []::VARCHAR[] ELSE changed END AS changed_columns
FROM d WHERE added OR len(changed) > 0
"""

_TIMED_SQL = f"""
WITH t AS (
  SELECT *, CASE WHEN last_modified > 100000000000 THEN last_modified // 1000 ELSE last_modified END AS t
  FROM ods_product_log WHERE {{where}}),
o AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY t, hive_create_at NULLS FIRST, {_ASC_ROW}) AS rn
      FROM t)
"""
_TRACKED_DIFF = " OR ".join(f"p_{c} IS DISTINCT FROM {c}" for c in TRACKED_COLUMNS)
_TRACKED_LAGS = ", ".join(f"lag({c}) OVER w AS p_{c}" for c in TRACKED_COLUMNS)
PRODUCT_HISTORY_SQL = _TIMED_SQL.format(where="product_id IS NOT NULL AND last_modified IS NOT NULL") + f"""
, m AS (SELECT *, {_TRACKED_LAGS}, rn = 1 AS first_row FROM o WINDOW w AS (PARTITION BY product_id ORDER BY rn)),
s AS (SELECT * FROM m WHERE first_row OR {_TRACKED_DIFF})
SELECT product_id, {', '.join(TRACKED_COLUMNS)}, make_timestamp(t * 1000000) AS valid_from,
       lead(make_timestamp(t * 1000000)) OVER (PARTITION BY product_id ORDER BY rn) AS valid_to,
       lead(t) OVER (PARTITION BY product_id ORDER BY rn) IS NULL AS is_current
FROM s
"""

PRICE_CHANGES_SQL = _TIMED_SQL.format(
    where="product_id IS NOT NULL AND price IS NOT NULL AND last_modified IS NOT NULL"
) + """
, p AS (SELECT product_id, t, price, lag(price) OVER (PARTITION BY product_id ORDER BY rn) AS old_price FROM o)
SELECT product_id, make_timestamp(t * 1000000) AS changed_at, old_price, price AS new_price,
       CASE WHEN old_price <> 0 THEN (CAST(price AS DOUBLE) - CAST(old_price AS DOUBLE))
                                     / CAST(old_price AS DOUBLE) * 100.0 END AS pct_change
FROM p WHERE old_price IS NOT NULL AND old_price <> price
"""

PRODUCT_AVAILABILITY_DAILY_SQL = _TIMED_SQL.format(where="product_id IS NOT NULL AND last_modified IS NOT NULL") + """
, v AS (SELECT product_id, t + 28800 AS t, store - store_freeze AS free FROM o
        QUALIFY row_number() OVER (PARTITION BY product_id, t ORDER BY rn DESC) = 1),
h AS (SELECT *, coalesce(lead(t) OVER (PARTITION BY product_id ORDER BY t), 1705881600) AS stop FROM v),
d AS (SELECT epoch(day)::BIGINT AS low, strftime(day, '%Y%m%d') AS business_date
      FROM generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2024-01-21', INTERVAL 1 DAY) g(day)),
s AS (SELECT product_id, business_date, free, least(stop, low + 86400) - greatest(t, low) AS spent
      FROM h JOIN d ON t < low + 86400 AND stop > low)
SELECT product_id, business_date, coalesce(sum(spent) FILTER (WHERE free IS NOT NULL), 0)::BIGINT AS seconds_known,
       coalesce(sum(spent) FILTER (WHERE free > 0), 0)::BIGINT AS seconds_in_stock
FROM s WHERE spent > 0 GROUP BY ALL
"""
