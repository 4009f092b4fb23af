"""Erasing personal data from partitioned tables while keeping the rows for reporting.

Only partitions that hold a person to forget are rewritten.  The versions they
replace still hold the erased values, so they are removed as soon as the new ones
are in place.  Versions that earlier runs wrote are listed by
``daybatch.sinks.versions.unused_versions`` for the storage's own retention rules.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybatch.functions.dates import business_date, day_start_epoch
from daybatch.jobs.raw import DEFAULT_JOB, DEFAULT_LOAD_TIME, raw_target
from daybatch.operators.columns import AUDIT_COLUMNS, stamp_batch
from daybatch.sinks import versions
from daybatch.sinks.tables import TableRef, Warehouse, quote_ident, write_partitions
from daybatch.sources.tables import read_table

#: Tasks over which the rows without a person are spread when they meet the list of people.
GUEST_SPREAD = 1024


def inactive_members(orders: DataFrame, cutoff: str) -> DataFrame:
    """Members with no order created on or after the business date ``cutoff``."""
    newest = orders.where("member_id IS NOT NULL").groupBy("member_id").agg(F.max("createtime").alias("newest"))
    return newest.where(F.col("newest") < day_start_epoch(cutoff)).select("member_id")


def erase_people(spark: SparkSession, table: TableRef, people: DataFrame, key: str, columns: Sequence[str]) -> dict[str, int]:
    """Set ``key`` and ``columns`` to NULL in every row of ``people``; return the rows erased per partition.

    ``people`` holds each value of ``key`` to forget once.  It may derive from
    the table itself and isn't stored anywhere.  Partitions without any of them
    keep their files.  Nothing may be reading the table, as replaced versions are
    removed at once.
    """
    rows, pt = spark.table(table.name), F.col(quote_ident(table.pt_key))
    counted = rows.where(F.col(key).isNotNull()).groupBy(pt.alias("pt"), key).agg(F.count("*").alias("n"))
    found = counted.join(people, key).groupBy("pt").agg(F.sum("n").alias("n"))
    erased = {r["pt"]: r["n"] for r in found.collect()}
    if erased:
        # rows without a person match nobody; the second key keeps them from meeting in one task
        spread = F.when(F.col(key).isNull(), F.pmod(F.xxhash64(*map(quote_ident, rows.columns)), F.lit(GUEST_SPREAD)))
        affected = rows.where(pt.isin(list(erased))).withColumn("__spread", F.coalesce(spread, F.lit(0).cast("long")))
        listed = people.select(key, F.lit(0).cast("long").alias("__spread"), F.lit(True).alias("__forget"))
        joined = affected.join(listed, [key, "__spread"], "left")
        forget = [F.when(F.col("__forget").isNull(), F.col(quote_ident(c))).alias(c) if c in (key, *columns)
                  else F.col(quote_ident(c)) for c in rows.columns]
        write_partitions(joined.select(*forget), table, list(erased))
    versions.remove_unused(spark, table.name, table.location)
    return erased


def inactive_member_erasure(spark: SparkSession, data_dir: str, cutoff: str = "20240108") -> DataFrame:
    """Erase members without orders since ``cutoff`` from the raw orders table; return the table afterwards."""
    orders = read_table(spark, data_dir, "oms_orders")
    table = raw_target(spark, Warehouse(spark), data_dir, "raw.oms_orders", orders)
    stamped = stamp_batch(orders, DEFAULT_JOB, cutoff, table.pt_key, DEFAULT_LOAD_TIME)
    write_partitions(stamped.withColumn(table.pt_key, business_date("last_modified")), table)
    people = inactive_members(spark.table(table.name), cutoff)
    erase_people(spark, table, people, "member_id", ["ship_area", "memo"])
    return spark.table(table.name).drop(*AUDIT_COLUMNS)


INACTIVE_MEMBER_ERASURE_SQL = """
WITH gone AS (
  SELECT member_id FROM oms_orders WHERE member_id IS NOT NULL GROUP BY member_id
  HAVING max(createtime) < epoch(TIMESTAMP '2024-01-08') - 28800)
SELECT o.* REPLACE (CASE WHEN g.member_id IS NULL THEN o.member_id END AS member_id,
                    CASE WHEN g.member_id IS NULL THEN ship_area END AS ship_area,
                    CASE WHEN g.member_id IS NULL THEN memo END AS memo),
       strftime(make_timestamp((last_modified + 28800) * 1000000), '%Y%m%d') AS pt
FROM oms_orders o LEFT JOIN gone g ON o.member_id = g.member_id
"""
