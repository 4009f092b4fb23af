"""Counted store stock from all landed count files, whatever their format and column order.

Fields bind by the names in each file's own header, so files with moved or added
columns count like the others.  A corrected file replaces the original of its
folder and date.  Valid counts go to a table of their own, and lines without one
are set aside, both in one pass; what is built on the counts reads that table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daybatch.functions.dates import DEFAULT_OFFSET_HOURS
from daybatch.functions.text import code_key, strict_integer
from daybatch.jobs.sales import live
from daybatch.sinks.tables import TableRef, Warehouse, create_table, write_outcomes
from daybatch.sources.landed import (
    STOCK_COLUMNS,
    data_lines,
    file_name,
    folder,
    header_names,
    parse_json_lines,
    split_fields,
)
from daybatch.sources.tables import read_table

COUNT_TABLE = "report.store_stock_counts"
ASIDE_TABLE = "report.store_stock_aside"
COUNT_FILE = r"^store_stock_([0-9]{8})(\.csv|_v2\.csv|\.json)$"
PLACE = ("file_path", "line_no", "landed_at")
COUNT_SCHEMA = (
    "file_path string, line_no bigint, landed_at timestamp, branch_bn string, product_bn string, qty bigint, "
    "counted_at timestamp, pt string"
)
ASIDE_SCHEMA = "file_path string, line_no bigint, landed_at timestamp, line string, pt string"


def local_time(text: Column) -> Column:
    """The instant of a local time as the shops write it; NULL for other text and impossible times.

    ``yyyy-MM-dd HH:mm:ss`` (also with a ``T``) and ``yyyy/MM/dd HH:mm`` are known.
    """
    full = text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}\z")
    short = text.rlike(r"^[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}\z")
    plain = F.when(full, F.translate(text, "T", " ")).when(short, F.concat(F.translate(text, "/", "-"), F.lit(":00")))
    start = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    seconds = F.timestamp_diff("SECOND", start, plain.try_cast("timestamp_ntz"))
    return F.timestamp_seconds(seconds - DEFAULT_OFFSET_HOURS * 3600)


def count_lines(lines: DataFrame) -> DataFrame:
    """Lines of stock count files with ``pt`` and ``kind``, without files that a corrected one replaces."""
    name = file_name("file_path")
    files = lines.withColumn("kind", F.regexp_extract(name, COUNT_FILE, 2)).where(F.col("kind") != "")
    files = files.withColumn("pt", F.regexp_extract(name, COUNT_FILE, 1)).withColumn("folder", folder("file_path"))
    corrected = files.where(F.col("kind") == "_v2.csv").select("folder", "pt", F.lit(".csv").alias("kind")).distinct()
    return files.join(corrected, ["folder", "pt", "kind"], "left_anti").drop("folder")


def stock_counts(lines: DataFrame) -> DataFrame:
    """One row per data line of all count files: its fields, and in ``outcome`` whether it is a valid count.

    A count has a shop, a product, a whole quantity and a real time.
    """
    files = count_lines(lines)
    csv = files.where(F.col("kind") != ".json")
    headers = csv.where(F.col("line_no") == 1).groupBy("file_path").agg(F.min(header_names("line")).alias("names"))
    split = data_lines(csv).withColumn("fields", split_fields("line")).join(headers, "file_path", "left")

    def named(column: str) -> Column:
        place = F.nullif(F.array_position("names", column), F.lit(0))
        return F.nullif(F.try_element_at("fields", place.cast("int")), F.lit("")).alias(column)

    bound = split.select(*PLACE, "line", "pt", *[named(c) for c in STOCK_COLUMNS]).withColumn("qty", strict_integer("qty"))
    json = parse_json_lines(files.where(F.col("kind") == ".json"), keep=(*PLACE, "line", "pt"))
    both = bound.unionByName(json)
    both = both.withColumns({c: F.nullif(code_key(c), F.lit("")) for c in ("branch_bn", "product_bn")})
    both = both.withColumn("counted_at", local_time(F.col("counted_at")))
    valid = F.col("branch_bn").isNotNull() & F.col("product_bn").isNotNull() & F.col("qty").isNotNull() & F.col("counted_at").isNotNull()
    return both.withColumn("outcome", F.when(valid, "count").otherwise("aside"))


def load_stock_counts(spark: SparkSession, lines: DataFrame, wh: Warehouse) -> TableRef:
    """Write all valid counts by file date, and set aside lines without one; return the table of counts."""
    wh.ensure_database(COUNT_TABLE)
    tables = {
        outcome: create_table(spark, wh.table_id(name), T.StructType.fromDDL(schema), wh.location(name))
        for outcome, name, schema in (("count", COUNT_TABLE, COUNT_SCHEMA), ("aside", ASIDE_TABLE, ASIDE_SCHEMA))
    }
    write_outcomes(stock_counts(lines), "outcome", tables)
    return tables["count"]


def landed_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = read_table(spark, data_dir, "landed_files").unionByName(read_table(spark, data_dir, "landed_json_files"))
    return spark.table(load_stock_counts(spark, lines, Warehouse(spark)).name)


def latest_counts(counts: DataFrame, keys: tuple[str, ...] = ("branch_bn", "product_bn")) -> DataFrame:
    """The newest count per shop and product; of several with one time, that of the file that landed last."""
    newest = F.max(F.struct("counted_at", "landed_at", "file_path", "line_no", "qty")).alias("newest")
    found = counts.groupBy(*keys).agg(newest)
    return found.select(*keys, "newest.qty", *[F.col("newest.counted_at")] * ("counted_at" not in keys))


def store_stock_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current counted stock per shop and product, from all count files landed so far."""
    return latest_counts(landed_counts(spark, data_dir))


def stock_losses(counts: DataFrame, lines: DataFrame, orders: DataFrame, shops: DataFrame) -> DataFrame:
    """Units that went missing between two counts of a product in a shop and that no sale explains.

    Counts and sales of a shop's product are put in order of time, and running
    sums of the units sold give the sales between any two counts.  Sales of one
    moment are added up first.
    """
    branches = shops.select("shop_id", code_key("shop_bn").alias("branch_bn"))
    sold = (
        live(lines)
        .select("order_id", code_key("bn").alias("product_bn"), F.coalesce("quantity", F.lit(0)).alias("quantity"))
        .join(orders.select("order_id", "shop_id", "createtime"), "order_id")
        .join(branches, "shop_id")
        .groupBy("branch_bn", "product_bn", F.timestamp_seconds("createtime").alias("at"))
        .agg(F.sum("quantity").alias("sold"))
    )
    counted = latest_counts(counts, ("branch_bn", "product_bn", "counted_at")).withColumnRenamed("counted_at", "at")
    events = counted.withColumn("sold", F.lit(0).cast("bigint")).unionByName(sold.withColumn("qty", F.lit(None).cast("bigint")))
    own = Window.partitionBy("branch_bn", "product_bn")
    # sales at the moment of a count belong before it
    total = F.sum("sold").over(own.orderBy("at", F.col("qty").isNotNull()).rowsBetween(Window.unboundedPreceding, 0))
    before = own.orderBy("at")
    steps = events.withColumn("total", total).where("qty IS NOT NULL")
    steps = steps.select(
        "branch_bn", "product_bn", F.lag("at").over(before).alias("counted_before"), F.col("at").alias("counted_at"),
        F.lag("qty").over(before).alias("qty_before"), (F.col("total") - F.lag("total").over(before)).alias("sold"),
        F.col("qty").alias("qty_counted"),
    )
    return steps.withColumn("lost", F.col("qty_before") - F.col("sold") - F.col("qty_counted")).where("lost > 0")


def store_stock_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock missing in shops: units gone between two counts that sales don't explain."""
    tables = [read_table(spark, data_dir, t) for t in ("oms_order_lines", "oms_orders", "oms_shops")]
    return stock_losses(landed_counts(spark, data_dir), *tables)


_COUNTS_SQL = r"""
WITH f AS (
  SELECT *, regexp_extract(file_path, '[^/]*$') AS name, regexp_extract(file_path, '^(.*/)?') AS folder
  FROM (SELECT * FROM landed_files UNION ALL SELECT * FROM landed_json_files) t),
s AS (
  SELECT *, regexp_extract(name, '^store_stock_([0-9]{8})(\.csv|_v2\.csv|\.json)$', 1) AS day,
         regexp_extract(name, '^store_stock_([0-9]{8})(\.csv|_v2\.csv|\.json)$', 2) AS kind, regexp_replace(line, '\r$', '') AS l FROM f),
u AS (
  SELECT * FROM s WHERE kind <> '' AND NOT (kind = '.csv' AND EXISTS (
    SELECT 1 FROM s v WHERE v.kind = '_v2.csv' AND v.folder = s.folder AND v.day = s.day))),
h AS (
  SELECT file_path, list_transform(string_split(regexp_replace(l, '^' || chr(65279), ''), ','),
                                   lambda x: lower(regexp_replace(x, '^\s+|\s+$', '', 'g'))) AS names
  FROM u WHERE line_no = 1 AND kind <> '.json'),
d AS (
  SELECT u.*, h.names, list_transform(regexp_extract_all(l, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1),
              lambda x: CASE WHEN regexp_matches(x, '^".*"$') THEN replace(x[2:-2], '""', '"') ELSE x END) AS fs
  FROM u JOIN h USING (file_path) WHERE line_no > 1 AND regexp_replace(l, '^\s+|\s+$', '', 'g') <> ''),
j AS (SELECT *, CASE WHEN json_valid(line) THEN line END AS o FROM u WHERE kind = '.json'),
r AS (
  SELECT file_path, line_no, landed_at, fs[list_position(names, 'branch_bn')] AS branch,
         fs[list_position(names, 'product_bn')] AS product,
         CASE WHEN regexp_full_match(trim(fs[list_position(names, 'qty')]), '-?[0-9]+')
              THEN TRY_CAST(trim(fs[list_position(names, 'qty')]) AS BIGINT) END AS qty,
         fs[list_position(names, 'counted_at')] AS t FROM d
  UNION ALL
  SELECT file_path, line_no, landed_at, o->>'$.branch_bn', o->>'$.product_bn',
         CASE WHEN json_type(o, '$.qty') IN ('BIGINT', 'UBIGINT') THEN CAST(o->>'$.qty' AS BIGINT) END, o->>'$.counted_at' FROM j),
c AS (
  SELECT file_path, line_no, landed_at, upper(regexp_replace(branch, '^\s+|\s+$', '', 'g')) AS branch_bn,
         upper(regexp_replace(product, '^\s+|\s+$', '', 'g')) AS product_bn, qty,
         coalesce(CASE WHEN regexp_full_match(t, '[0-9-]{10}[ T][0-9:]{8}') THEN try_strptime(replace(t, 'T', ' '), '%Y-%m-%d %H:%M:%S') END,
                  CASE WHEN regexp_full_match(t, '[0-9/]{10} [0-9:]{5}') THEN try_strptime(t, '%Y/%m/%d %H:%M') END)
           - INTERVAL 8 HOUR AS counted_at
  FROM r),
v AS (SELECT * FROM c WHERE branch_bn <> '' AND product_bn <> '' AND qty IS NOT NULL AND counted_at IS NOT NULL)
"""

STORE_STOCK_CURRENT_SQL = _COUNTS_SQL + """
SELECT branch_bn, product_bn, qty, counted_at FROM v
QUALIFY row_number() OVER (PARTITION BY branch_bn, product_bn
                           ORDER BY counted_at DESC, landed_at DESC, file_path DESC, line_no DESC) = 1
"""

STORE_STOCK_LOSSES_SQL = _COUNTS_SQL + r"""
, k AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY branch_bn, product_bn, counted_at
                                                   ORDER BY landed_at DESC, file_path DESC, line_no DESC) = 1),
p AS (SELECT branch_bn, product_bn, counted_at, qty, lag(counted_at) OVER w AS counted_before, lag(qty) OVER w AS qty_before
      FROM k WINDOW w AS (PARTITION BY branch_bn, product_bn ORDER BY counted_at)),
x AS (
  SELECT upper(regexp_replace(shop_bn, '^\s+|\s+$', '', 'g')) AS branch_bn, upper(regexp_replace(l.bn, '^\s+|\s+$', '', 'g')) AS product_bn,
         make_timestamp(o.createtime * 1000000) AS at, coalesce(quantity, 0) AS quantity
  FROM oms_order_lines l JOIN oms_orders o ON l.order_id = o.order_id JOIN oms_shops s ON o.shop_id = s.shop_id
  WHERE NOT coalesce(lower(regexp_replace(is_deleted, '^\s+|\s+$', '', 'g')) = 'true', false)),
y AS (
  SELECT p.*, coalesce((SELECT sum(quantity) FROM x WHERE x.branch_bn = p.branch_bn AND x.product_bn = p.product_bn
                        AND x.at > p.counted_before AND x.at <= p.counted_at), 0)::BIGINT AS sold
  FROM p WHERE counted_before IS NOT NULL)
SELECT branch_bn, product_bn, counted_before, counted_at, qty_before, sold, qty AS qty_counted, qty_before - sold - qty AS lost
FROM y WHERE qty_before - sold - qty > 0
"""
