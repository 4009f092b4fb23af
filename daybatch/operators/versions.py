"""Version-ordered operations over change logs.

A raw incremental table holds many versions of each key.  Versions are ordered
by a list of columns and, to break every tie, by the whole row compared column
by column in table order with NULL lowest.  Picking the newest version is a
``max`` over a struct of those values: the aggregate combines map-side before
the shuffle, so a key with a third of all rows still costs one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def version_struct(columns: Sequence[str], order_by: Sequence, prefix: str = "__o") -> Column:
    """Struct whose ordering is the version order: ``order_by`` then all ``columns``."""
    parts = []
    for i, c in enumerate(order_by):
        col = _q(c) if isinstance(c, str) else c
        parts.append(col.alias(f"{prefix}{i}"))
    parts += [_q(c) for c in columns]
    return F.struct(*parts)


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence) -> DataFrame:
    """Newest version of each non-NULL key; all columns of that row, unchanged.

    ``order_by`` lists columns (or expressions) compared first; remaining ties
    go to the row that sorts later comparing every column in table order, NULL
    lowest.  The result does not depend on the order of rows in storage.
    """
    columns = df.columns
    filtered = df.where(_all_not_null(keys))
    agg = filtered.groupBy(*[_q(k) for k in keys]).agg(F.max(version_struct(columns, order_by)).alias("__v"))
    return agg.select(*[F.col(f"__v.`{c}`").alias(c) for c in columns])


def _all_not_null(keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & _q(k).isNotNull()
    return cond


def version_window(keys: Sequence[str], columns: Sequence[str], order_by: Sequence):
    """Window over each key's versions, oldest first, ties broken by whole rows."""
    order = [(_q(c) if isinstance(c, str) else c).asc_nulls_first() for c in order_by]
    order += [_q(c).asc_nulls_first() for c in columns]
    return Window.partitionBy(*[_q(k) for k in keys]).orderBy(*order)


def number_ties(df: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Add ``name``: the place of each row among those equal in ``keys``, by the whole row with NULL lowest.

    Afterwards ``keys`` and ``name`` put the rows in order, so later steps can do
    without the other columns.
    """
    return df.withColumn(name, F.row_number().over(version_window(keys, df.columns, [])))


def with_neighbour(df: DataFrame, key: str, seconds: str, order_by: Sequence[str], value: Column, name: str,
                   after: bool = False, span: int = 86_400) -> DataFrame:
    """Add ``name``: ``value`` of the version before (or ``after``) each one of its key, NULL at the end.

    ``seconds`` is the first column of the version order and never NULL.  Time
    is cut into stretches of ``span`` seconds.  Versions are compared inside a
    stretch, and only one value per stretch is handed on to the next, so a key
    with many versions spreads over many tasks.
    """
    columns = df.columns
    timed = df.withColumn("__span", F.floor(_q(seconds) / span)).withColumn("__value", F.struct(value.alias("v")))
    inside = version_window([key, "__span"], columns, [seconds, *order_by])
    edge = F.min if after else F.max
    ends = timed.groupBy(_q(key), "__span").agg(
        edge(F.struct(version_struct(columns, [seconds, *order_by]).alias("o"), F.col("__value").alias("value"))).alias("__end")
    )
    step = F.lead if after else F.lag
    over_spans = Window.partitionBy(_q(key)).orderBy("__span")
    handed = ends.select(_q(key), "__span", step(F.col("__end.value")).over(over_spans).alias("__handed"))
    near = timed.withColumn("__near", step("__value").over(inside)).join(handed, [key, "__span"])
    return near.select(*[_q(c) for c in columns], F.coalesce("__near", "__handed")["v"].alias(name))


def dedupe_copies(df: DataFrame, content: Sequence[str], keep_first_by: Sequence[str]) -> DataFrame:
    """One row per group of rows equal on ``content`` (NULL equal to NULL).

    The kept row takes ``keep_first_by`` columns from the copy that sorts first
    on them, in the given order, NULL lowest.  Output keeps the input's column
    order.
    """
    agg = df.groupBy(*[_q(c) for c in content]).agg(
        F.min(F.struct(*[_q(c) for c in keep_first_by])).alias("__first")
    )
    return agg.select(*[(_q(c) if c in content else F.col(f"__first.`{c}`").alias(c)) for c in df.columns])
