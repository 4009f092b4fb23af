"""Row stamping and schema conforming for raw loads.

A raw table holds the source's business columns, then five audit columns, then
the partition column holding the batch date.  ``conform_schema`` makes any
DataFrame fit a target schema by column name in a single projection.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daybatch.functions.dates import epoch_to_timestamp, iso_date
from daybatch.functions.text import strip_ws

AUDIT_COLUMNS = ("hive_create_at", "hive_create_by", "hive_update_at", "hive_update_by", "batch_id")
AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("hive_create_at", T.TimestampType()),
        T.StructField("hive_create_by", T.StringType()),
        T.StructField("hive_update_at", T.TimestampType()),
        T.StructField("hive_update_by", T.StringType()),
        T.StructField("batch_id", T.StringType()),
    ]
)
# The loader writes this four-letter text, not a SQL NULL, into batch_id.
NO_BATCH_ID = "NULL"


def load_time_column(load_time=None) -> Column:
    """The load clock as a column: ``current_timestamp()`` or a fixed instant.

    ``load_time`` may be an aware or naive-UTC datetime, or epoch seconds.
    """
    if load_time is None:
        return F.current_timestamp()
    if isinstance(load_time, _dt.datetime):
        if load_time.tzinfo is None:
            load_time = load_time.replace(tzinfo=_dt.timezone.utc)
        micros = int(load_time.timestamp()) * 1_000_000 + load_time.microsecond
        return F.timestamp_micros(F.lit(micros))
    return F.timestamp_seconds(F.lit(int(load_time)))


def audit_columns(df: DataFrame, job_name: str, load_time=None, batch_id: str = NO_BATCH_ID) -> DataFrame:
    """Add or replace the five audit columns: load time twice, job name twice, batch id."""
    now = load_time_column(load_time)
    return df.withColumns(
        {
            "hive_create_at": now,
            "hive_create_by": F.lit(job_name),
            "hive_update_at": now,
            "hive_update_by": F.lit(job_name),
            "batch_id": F.lit(batch_id),
        }
    )


def stamp_partition(df: DataFrame, pt_key: str, batch_date: str) -> DataFrame:
    """Set the partition column to the batch date on every row."""
    return df.withColumn(pt_key, F.lit(batch_date))


def stamp_batch(df: DataFrame, job_name: str, batch_date: str, pt_key: str = "pt", load_time=None) -> DataFrame:
    """Audit columns then the partition column, as a raw load writes them."""
    return stamp_partition(audit_columns(df, job_name, load_time), pt_key, batch_date)


_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def convert(c: Column, source: T.DataType, target: T.DataType) -> Column:
    """Convert a column to ``target``; values that cannot convert become NULL.

    Text to integer accepts an optional sign and ASCII digits with white space
    around; text to date accepts only ``yyyy-MM-dd``; integers to timestamp
    read epoch seconds; decimals round half away from zero; out-of-range
    values give NULL.
    """
    if source == target:
        return c
    if isinstance(source, T.StringType) and isinstance(target, _INTEGRAL):
        s = strip_ws(c)
        return F.when(s.rlike(r"^[+-]?[0-9]+$"), s.try_cast(target))
    if isinstance(source, _INTEGRAL) and isinstance(target, T.TimestampType):
        return epoch_to_timestamp(c)
    if isinstance(source, T.StringType) and isinstance(target, T.DateType):
        return iso_date(c)
    return c.try_cast(target)


def _fail_on_loss(src: Column, conv: Column, name: str) -> Column:
    msg = F.concat(F.lit(f"cannot convert column {name} value "), src.cast("string"))
    return F.when(src.isNotNull() & conv.isNull(), F.raise_error(msg)).otherwise(conv)


def conform_schema(
    df: DataFrame, schema: T.StructType, on_error: str = "null", observation: Observation | None = None
) -> DataFrame:
    """Select target columns by name, in target order, converted to target types.

    Extra columns are dropped; a missing column raises ValueError before any
    data is read.  With ``on_error="null"`` unconvertible values become NULL;
    with ``"fail"`` the job raises instead.  When names, types and order already
    match, ``df`` is returned unchanged.  An ``observation`` collects, during
    whatever action runs next, how many values became NULL in each column.
    """
    if on_error not in ("null", "fail"):
        raise ValueError(f"on_error must be 'null' or 'fail', not {on_error!r}")
    current = [(f.name, f.dataType) for f in df.schema.fields]
    wanted = [(f.name, f.dataType) for f in schema.fields]
    if current == wanted and observation is None:
        return df
    have = {f.name: f.dataType for f in df.schema.fields}
    missing = [n for n, _ in wanted if n not in have]
    if missing:
        raise ValueError(f"source lacks target columns: {missing}")
    cols = []
    for name, dtype in wanted:
        src = F.col(f"`{name}`")
        conv = convert(src, have[name], dtype)
        if on_error == "fail" and have[name] != dtype:
            conv = _fail_on_loss(src, conv, name)
        cols.append(conv.alias(name))
    if observation is not None:
        return _observe_lost(df, cols, wanted, observation)
    return df.select(*cols)


def _observe_lost(df: DataFrame, cols, wanted, observation: Observation) -> DataFrame:
    # Keep source values next to converted ones in one projection, count losses, then drop them.
    pairs = [F.col(f"`{name}`").alias(f"__src_{name}") for name, _ in wanted]
    staged = df.select(*cols, *pairs)
    metrics = [
        F.sum(F.when(F.col(f"`__src_{n}`").isNotNull() & F.col(f"`{n}`").isNull(), 1).otherwise(0)).alias(f"lost_{n}")
        for n, _ in wanted
    ]
    return staged.observe(observation, *metrics).select(*[F.col(f"`{n}`") for n, _ in wanted])


def lost_value_counts(df: DataFrame, schema: T.StructType) -> DataFrame:
    """One row per target column: how many non-NULL values conforming turns NULL."""
    have = {f.name: f.dataType for f in df.schema.fields}
    aggs = []
    names = []
    for f in schema.fields:
        if f.name not in have:
            raise ValueError(f"source lacks target column {f.name}")
        src = F.col(f"`{f.name}`")
        conv = convert(src, have[f.name], f.dataType)
        aggs.append(F.sum(F.when(src.isNotNull() & conv.isNull(), 1).otherwise(0)).cast("bigint"))
        names.append(f.name)
    row = df.agg(F.array(*[F.struct(F.lit(n).alias("column_name"), a.alias("n_lost")) for n, a in zip(names, aggs)]).alias("r"))
    return row.select(F.inline("r"))
