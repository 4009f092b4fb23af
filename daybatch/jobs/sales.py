"""Sales reporting over order lines: the fact table, discounts per line, baskets and returning members.

A line is live unless its delete flag says ``true``.  Order lines and headers
join on ``order_id``; what follows per order keeps that partitioning and needs no
further shuffle.  A product on a tenth of all lines is never a join key of lines
that the planner can't split.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daybatch.functions.dates import business_date, business_day_number
from daybatch.functions.text import flag_key, is_true_flag
from daybatch.sinks.tables import Warehouse, create_table, write_outcomes
from daybatch.sources.tables import read_table

FACT_TABLE = "report.sales_fact"
ORPHAN_TABLE = "report.sales_unknown_orders"
AMOUNT = T.DecimalType(20, 3)
MARGIN = T.DecimalType(38, 3)
LIMB = Decimal(10**10)


def live(lines: DataFrame) -> DataFrame:
    return lines.where(~is_true_flag("is_deleted"))


# ------------------------------------------------------------ baskets


def bought_together(lines: DataFrame, orders: DataFrame, least: int = 2) -> DataFrame:
    """Pairs of products that share at least ``least`` baskets, and how much more often than by chance.

    A basket is the set of products on an order's live lines.  Pairs are formed
    within an order and counted where they arise, so a product in most baskets
    sends one count per partner and task.
    """
    known = live(lines).where("product_id IS NOT NULL").select("order_id", "product_id")
    held = known.join(orders.select("order_id"), "order_id", "left_semi").distinct()
    one, two = held.alias("one"), held.alias("two")
    same_order = (F.col("one.order_id") == F.col("two.order_id")) & (F.col("one.product_id") < F.col("two.product_id"))
    pairs = (
        one.join(two, same_order)
        .groupBy(F.col("one.product_id").alias("product_a"), F.col("two.product_id").alias("product_b"))
        .agg(F.count("*").alias("n_both"))
        .where(F.col("n_both") >= least)
    )
    each = held.groupBy("product_id").agg(F.count("*").alias("n")).where(F.col("n") >= least)
    baskets = held.select(F.count_distinct("order_id").cast("double")).scalar()
    lift = F.col("n_both") * baskets / (F.col("n_a").cast("double") * F.col("n_b"))
    return (
        pairs.join(each.select(F.col("product_id").alias("product_a"), F.col("n").alias("n_a")), "product_a")
        .join(each.select(F.col("product_id").alias("product_b"), F.col("n").alias("n_b")), "product_b")
        .select("product_a", "product_b", "n_both", "n_a", "n_b", lift.alias("lift"))
    )


def products_bought_together(spark: SparkSession, data_dir: str, least: int = 2) -> DataFrame:
    """Product pairs in shared baskets, for recommendations and shelf placement."""
    return bought_together(read_table(spark, data_dir, "oms_order_lines"), read_table(spark, data_dir, "oms_orders"), least)


_LIVE_SQL = r"NOT coalesce(lower(regexp_replace(is_deleted, '^\s+|\s+$', '', 'g')) = 'true', false)"

PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH held AS (SELECT DISTINCT order_id, product_id FROM oms_order_lines
              WHERE {_LIVE_SQL} AND product_id IS NOT NULL AND order_id IN (SELECT order_id FROM oms_orders)),
each AS (SELECT product_id, count(*) AS n FROM held GROUP BY product_id),
pairs AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS n_both
          FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id < b.product_id
          GROUP BY ALL HAVING count(*) >= 2)
SELECT product_a, product_b, n_both, x.n AS n_a, y.n AS n_b,
       n_both * (SELECT count(DISTINCT order_id) FROM held)::DOUBLE / (x.n::DOUBLE * y.n) AS lift
FROM pairs JOIN each x ON x.product_id = product_a JOIN each y ON y.product_id = product_b
"""


# ------------------------------------------------------------ discounts


def _units(amount: Column) -> Column:
    """An amount in thousandths, as a whole number of up to 20 digits."""
    return (amount * 1000).cast("decimal(20,0)")


def allocate_discounts(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Spread each order's discount over its live lines in proportion to their amounts.

    Shares are cut to thousandths, and the thousandths left over go to the lines
    with the largest part cut off, so the shares of an order always add up to its
    discount.  Negative amounts weigh nothing; without any weight, the first line
    takes all.  The products of two amounts can have 40 digits, more than a
    decimal holds, so the discount is multiplied in two halves of ten digits.
    """
    amount = F.coalesce(F.greatest(F.col("amount"), F.lit(0)), F.lit(0)).cast(AMOUNT)
    sized = live(lines).select("line_id", "order_id", F.col("amount").cast(AMOUNT).alias("amount"), _units(amount).alias("weight"))
    joined = sized.join(orders.select("order_id", F.coalesce(F.col("discount"), F.lit(0)).cast(AMOUNT).alias("discount")), "order_id")
    order = Window.partitionBy("order_id")

    def whole(a: Column, b: Column) -> Column:
        return F.call_function("div", a, b).cast("decimal(20,0)")

    limb = F.lit(LIMB)
    total = F.nullif(F.sum("weight").over(order).cast("decimal(28,0)"), F.lit(0).cast("decimal(28,0)"))
    split = joined.withColumn("total", total).withColumn("owed", _units(F.abs("discount")))
    high = (whole(F.col("owed"), limb) * F.col("weight")).cast("decimal(38,0)")
    split = split.withColumn("high", high)
    rest = (F.col("high") % F.col("total")).cast("decimal(28,0)") * limb + (F.col("owed") % limb) * F.col("weight")
    split = split.withColumn("low", rest.cast("decimal(38,0)"))
    share = (whole(F.col("high"), F.col("total")) * limb + whole(F.col("low"), F.col("total"))).cast("decimal(20,0)")
    split = split.withColumn("share", share).withColumn("cut_off", F.col("low") % F.col("total"))
    turn = F.row_number().over(order.orderBy(F.desc_nulls_last("cut_off"), "line_id"))
    split = split.withColumn("turn", turn).withColumn("left", F.col("owed") - F.coalesce(F.sum("share").over(order), F.lit(0)))
    extra = F.when(F.col("total").isNull(), F.when(F.col("turn") == 1, F.col("owed"))).when(F.col("turn") <= F.col("left"), 1)
    units = F.coalesce("share", F.lit(0)) + F.coalesce(extra, F.lit(0))
    signed = (F.when(F.col("discount") < 0, -units).otherwise(units) * F.lit(Decimal("0.001"))).cast(AMOUNT)
    return split.withColumn("discount_share", signed).select(
        "line_id", "order_id", "amount", "discount_share", (F.col("amount") - F.col("discount_share")).cast(MARGIN).alias("net_amount")
    )


def order_discount_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each live order line's share of its order's discount, and its net amount."""
    return allocate_discounts(read_table(spark, data_dir, "oms_order_lines"), read_table(spark, data_dir, "oms_orders"))


ORDER_DISCOUNT_ALLOCATION_SQL = f"""
WITH l AS (
  SELECT line_id, l.order_id, amount, CAST(greatest(coalesce(amount, 0), 0) * 1000 AS HUGEINT) AS w,
         CAST(abs(coalesce(discount, 0)) * 1000 AS HUGEINT) AS d, coalesce(discount, 0) < 0 AS negative
  FROM oms_order_lines l JOIN oms_orders o ON l.order_id = o.order_id WHERE {_LIVE_SQL}),
t AS (SELECT *, CAST(sum(w) OVER (PARTITION BY order_id) AS HUGEINT) AS total FROM l),
s AS (SELECT *, CASE WHEN total > 0 THEN d * w // total ELSE 0 END AS share,
             CASE WHEN total > 0 THEN d * w % total ELSE 0 END AS cut_off FROM t),
r AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY cut_off DESC, line_id) AS turn,
             d - sum(share) OVER (PARTITION BY order_id) AS rest FROM s),
u AS (SELECT *, share + CASE WHEN total = 0 THEN CASE WHEN turn = 1 THEN d ELSE 0 END
                             WHEN turn <= rest THEN 1 ELSE 0 END AS units FROM r),
f AS (SELECT *, CAST(CASE WHEN negative THEN -units ELSE units END AS DECIMAL(20,0)) * 0.001 AS part FROM u)
SELECT line_id, order_id, amount, CAST(part AS DECIMAL(20,3)) AS discount_share,
       CAST(amount - CAST(part AS DECIMAL(20,3)) AS DECIMAL(38,3)) AS net_amount
FROM f
"""


# ------------------------------------------------------------ fact table

FACT_SCHEMA = (
    "line_id bigint, order_id bigint, shop_id bigint, channel string, city string, member_id bigint, product_id bigint, "
    "goods_id bigint, brand_id bigint, quantity bigint, amount decimal(20,3), margin decimal(38,3), order_date string"
)
ORPHAN_SCHEMA = "line_id bigint, order_id bigint, product_id bigint, quantity bigint, amount decimal(20,3), order_date string"


def sales_facts(lines: DataFrame, orders: DataFrame, shops: DataFrame, products: DataFrame) -> DataFrame:
    """Live order lines with the attributes of their order, shop and product.

    ``outcome`` is ``fact``, or ``unknown_order`` for a line whose order is
    missing; those have the business date of their last change as ``order_date``.
    Unknown shops and products give NULL attributes.
    """
    known = orders.select("order_id", "shop_id", "member_id", "createtime", F.lit(True).alias("known"))
    costs = products.select("product_id", "goods_id", "brand_id", "cost")
    joined = (
        live(lines)
        .select("line_id", "order_id", "product_id", "quantity", "amount", "last_modified")
        .join(known, "order_id", "left")
        .join(shops.select("shop_id", "channel", "city"), "shop_id", "left")
        .join(costs, "product_id", "left")
    )
    is_known = F.col("known").isNotNull()
    margin = (F.col("amount") - F.col("quantity") * F.col("cost")).cast(MARGIN)
    date = F.when(is_known, business_date("createtime")).otherwise(business_date("last_modified"))
    return joined.withColumns(
        {
            "margin": margin,
            "order_date": F.coalesce(date, F.lit("unknown")),
            "outcome": F.when(is_known, "fact").otherwise("unknown_order"),
        }
    ).drop("known", "createtime", "last_modified", "cost")


def sales_fact_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales fact table by order date, and a table of lines whose order is unknown; return the facts."""
    wh = Warehouse(spark)
    wh.ensure_database(FACT_TABLE)
    tables = {
        outcome: create_table(spark, wh.table_id(name), T.StructType.fromDDL(schema), wh.location(name), "order_date")
        for outcome, name, schema in (("fact", FACT_TABLE, FACT_SCHEMA), ("unknown_order", ORPHAN_TABLE, ORPHAN_SCHEMA))
    }
    source = [read_table(spark, data_dir, t) for t in ("oms_order_lines", "oms_orders", "oms_shops", "oms_products")]
    write_outcomes(sales_facts(*source), "outcome", tables)
    columns = ("line_id", "order_id", "order_date", "shop_id", "channel", "city", "member_id", "product_id", "goods_id", "brand_id")
    return spark.table(tables["fact"].name).select(*columns, "quantity", "amount", "margin")


SALES_FACT_BUILD_SQL = f"""
SELECT l.line_id, l.order_id, strftime(make_timestamp((o.createtime + 28800) * 1000000), '%Y%m%d') AS order_date,
       o.shop_id, s.channel, s.city, o.member_id, l.product_id, p.goods_id, p.brand_id, l.quantity, l.amount,
       CAST(l.amount - l.quantity * p.cost AS DECIMAL(38,3)) AS margin
FROM oms_order_lines l JOIN oms_orders o ON l.order_id = o.order_id
LEFT JOIN oms_shops s ON o.shop_id = s.shop_id LEFT JOIN oms_products p ON l.product_id = p.product_id
WHERE {_LIVE_SQL}
"""


# ------------------------------------------------------------ returning members


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Members by the week of their first order and how many of them order again, week by week.

    Weeks begin on Monday of the business calendar.  Orders are reduced to the
    weeks in which a member ordered before anything else, so a member with very
    many orders is no heavier than one who orders every week.
    """
    counted = orders.where(F.col("member_id").isNotNull() & ~F.coalesce(flag_key("status") == "dead", F.lit(False)))
    day = business_day_number("createtime")
    weeks = counted.select("member_id", F.floor((day + 3) / 7).alias("week")).distinct()
    first = F.min("week").over(Window.partitionBy("member_id"))
    active = weeks.withColumn("cohort", first).groupBy("cohort", (F.col("week") - F.col("cohort")).alias("after")).agg(
        F.count("*").alias("n_members")
    )
    size = F.max(F.when(F.col("after") == 0, F.col("n_members"))).over(Window.partitionBy("cohort"))
    return active.withColumn("cohort_size", size).select(
        F.date_from_unix_date((F.col("cohort") * 7 - 3).cast("int")).alias("cohort_week"),
        F.col("after").cast("int").alias("weeks_after"),
        "n_members",
        "cohort_size",
        (F.col("n_members") / F.col("cohort_size")).alias("share"),
    )


def member_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many members of each weekly first-order cohort order again in the weeks that follow."""
    return cohort_retention(read_table(spark, data_dir, "oms_orders"))


MEMBER_COHORT_RETENTION_SQL = r"""
WITH w AS (
  SELECT DISTINCT member_id, CAST(date_trunc('week', make_timestamp((createtime + 28800) * 1000000)) AS DATE) AS week
  FROM oms_orders
  WHERE member_id IS NOT NULL AND NOT coalesce(lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) = 'dead', false)),
c AS (SELECT *, min(week) OVER (PARTITION BY member_id) AS cohort_week FROM w),
n AS (SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_after, count(*) AS n_members FROM c GROUP BY ALL),
s AS (SELECT cohort_week, n_members AS cohort_size FROM n WHERE weeks_after = 0)
SELECT cohort_week, weeks_after, n_members, cohort_size, n_members / cohort_size AS share FROM n JOIN s USING (cohort_week)
"""
