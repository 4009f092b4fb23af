"""Filtering of web captures by dated URL lists.

A list changes over time: entries are added and removed.  Its log becomes one
validity interval per period in which an entry was on the list.  Each capture is
then judged by the entries that were active when it was fetched.

An entry is a host and covers its subdomains, so a capture is looked up under
its host and every parent domain.  That makes an equality join with a time
bound, in which Spark can split a host with many captures.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def host_of(url: Column) -> Column:
    """Host of a URL in lower case, without user, port and final dot; NULL if there is none.

    An IPv6 address keeps its brackets.
    """
    host = F.regexp_extract(url, r"^\s*[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?(\[[^\]/?#@\s]+\]|[^/?#:@\s\[]+)", 1)
    return F.nullif(F.rtrim(F.lower(host), F.lit(".")), F.lit(""))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Periods ``[valid_from, valid_to)`` in which each ``host`` was on the list.

    ``entries`` has ``host``, ``changed_at`` and ``listed`` (true: added, false:
    removed).  Repeated additions continue a period.  Of an addition and a
    removal at the same moment, the addition counts.  Rows with a NULL are
    ignored.  An entry that was never removed has a NULL ``valid_to``.
    """
    log = (
        entries.select(F.rtrim(F.lower(F.trim("host")), F.lit(".")).alias("host"), "changed_at", "listed")
        .where("host <> '' and changed_at is not null and listed is not null")
        .groupBy("host", "changed_at")
        .agg(F.max("listed").alias("listed"))
    )
    history = Window.partitionBy("host").orderBy("changed_at")
    changes = log.withColumn("was", F.lag("listed").over(history)).where(~F.col("listed").eqNullSafe(F.col("was")))
    return (
        changes.withColumn("valid_to", F.lead("changed_at").over(history))
        .where("listed")
        .select("host", F.col("changed_at").alias("valid_from"), "valid_to")
    )


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Which captures were blocked by the list as it stood when they were fetched.

    ``captures`` has ``page_id``, ``url`` and ``fetched_at``.  Returns those with
    ``host``, ``blocked_by`` (the most specific active entry, else NULL) and
    ``allowed``.  Repeated captures give one row.  A URL without a host, or a
    capture without a time, matches no entry and is allowed.
    """
    labels = F.split("host", r"\.")
    parents = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    looked_up = captures.select("page_id", "url", "fetched_at", host_of(F.col("url")).alias("host")).withColumn(
        "key", F.explode_outer(parents)
    )
    periods = validity_intervals(entries).withColumnRenamed("host", "entry")
    active = (
        (F.col("key") == F.col("entry"))
        & (F.col("fetched_at") >= F.col("valid_from"))
        & (F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to")))
    )
    most_specific = F.max(F.when(F.col("entry").isNotNull(), F.struct(F.length("entry").alias("n"), "entry")))
    return (
        looked_up.join(periods, active, "left")
        .groupBy("page_id", "url", "fetched_at", "host")
        .agg(most_specific["entry"].alias("blocked_by"))
        .withColumn("allowed", F.col("blocked_by").isNull())
    )
