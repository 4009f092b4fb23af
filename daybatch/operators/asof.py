"""As-of join: attach to each left row the newest right row not after its time.

A plain join on the key followed by a filter would pair every left row with
every right row of its key, and a single window per key would put a hot key
(a product on a tenth of all order lines) in one task.  Instead time is cut
into buckets:

1. Right rows are reduced to the newest version per (key, bucket) - a
   map-side combined aggregate.
2. For each (key, bucket) that has left rows, the newest right version in
   any *earlier* bucket is carried in with a running max over a window per
   key.  That window holds at most one row per bucket per side, not per row.
3. Left rows join their (key, bucket) carry-in on equality, and right rows of
   the same bucket are merged in by a running max over a window per
   (key, bucket), ordered by time with right rows first on ties.

A hot key is thus spread over as many tasks as it has buckets.  No pairs are
formed, and only the bucket width bounds the work of one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_SECONDS = 3600


def asof_latest(
    left: DataFrame,
    right: DataFrame,
    left_id: str,
    by: Sequence[str],
    left_time: str,
    right_time: str,
    right_version: Column,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    match_name: str = "match",
) -> DataFrame:
    """Left rows with ``match_name``: the greatest ``right_version`` among right
    rows of the same ``by`` key whose ``right_time`` is not after ``left_time``;
    NULL when none.  ``right_version`` is an orderable column (usually a struct
    holding the ordering fields first, then the payload).  Left rows with a
    NULL key or time get NULL.  ``left_id`` must identify left rows uniquely.
    """
    by = list(by)
    b = F.lit(bucket_seconds)
    key_ok = F.lit(True)
    for k in by:
        key_ok = key_ok & F.col(k).isNotNull()

    lrows = left.withColumn("__lid", F.col(left_id))
    lkeyed = lrows.where(key_ok & F.col(left_time).isNotNull()).withColumn("__b", F.floor(F.col(left_time) / b))
    rkeyed = (
        right.where(key_ok & F.col(right_time).isNotNull())
        .select(*by, F.col(right_time).alias("__t"), right_version.alias("__v"))
        .withColumn("__b", F.floor(F.col("__t") / b))
    )

    # 1. newest right version per (key, bucket)
    per_bucket = rkeyed.groupBy(*by, "__b").agg(F.max("__v").alias("__v"))
    # 2. carry-in: newest version of any earlier bucket, for buckets holding left rows
    wanted = lkeyed.select(*by, "__b").distinct()
    marks = wanted.select(*by, "__b", F.lit(0).alias("__side"), F.lit(None).cast(per_bucket.schema["__v"].dataType).alias("__v"))
    vers = per_bucket.select(*by, "__b", F.lit(1).alias("__side"), "__v")
    w_key = Window.partitionBy(*by).orderBy("__b", "__side").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carry = (
        marks.unionByName(vers)
        .withColumn("__carry", F.max("__v").over(w_key))
        .where(F.col("__side") == 0)
        .select(*by, "__b", "__carry")
    )
    # 3. merge same-bucket right rows in time order, right rows first on ties
    in_bucket = rkeyed.join(wanted, [*by, "__b"], "left_semi")
    lside = lkeyed.join(carry, [*by, "__b"], "left").select(
        *by, "__b", F.col(left_time).alias("__t"), F.lit(1).alias("__side"), "__lid", "__carry",
        F.lit(None).cast(per_bucket.schema["__v"].dataType).alias("__v"),
    )
    rside = in_bucket.select(
        *by, "__b", "__t", F.lit(0).alias("__side"), F.lit(None).cast(lrows.schema["__lid"].dataType).alias("__lid"),
        F.lit(None).cast(per_bucket.schema["__v"].dataType).alias("__carry"), "__v",
    )
    w_bucket = Window.partitionBy(*by, "__b").orderBy("__t", "__side").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    matched = (
        lside.unionByName(rside)
        .withColumn("__best", F.max("__v").over(w_bucket))
        .where(F.col("__side") == 1)
        .select("__lid", F.greatest("__carry", "__best").alias(match_name))
    )
    return lrows.join(matched, "__lid", "left").drop("__lid")
