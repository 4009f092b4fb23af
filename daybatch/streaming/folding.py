"""Merging the many small partitions that micro-batches write.

A table from ``create_stream_table`` gets partitions per micro-batch.  Folding
replaces those of one ``pt_key`` value by a single partition, under the number
of the newest micro-batch in it.  Only micro-batches that the stream has committed
are folded; it never writes those again, so a replay after a failure changes
nothing here.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybatch.sinks.tables import TableRef, quote_ident, quote_table, sql_string, write_version, written_partitions
from daybatch.sinks.versions import VERSIONS, partition_locations
from daybatch.streaming.ingest import MICRO_BATCH, stream_name


def last_committed(spark: SparkSession, checkpoint: str) -> int:
    """Number of the newest micro-batch that a stream has committed, or -1."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{checkpoint}/commits")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [f.getPath().getName() for f in fs.listStatus(path)] if fs.exists(path) else []
    return max((int(n) for n in names if n.isdigit()), default=-1)


def fold_batches(
    spark: SparkSession, table: TableRef, checkpoint: str, reduce: Callable[[DataFrame], DataFrame] | None = None, least: int = 2
) -> dict[str, int]:
    """Merge the committed partitions of a stream where ``least`` or more share a ``pt_key`` value.

    ``reduce`` may drop rows that later ones replace; it gets all columns,
    ``micro_batch`` included.  Returns how many partitions were merged per value.

    The merged partition appears first and the old ones leave the catalog next, so
    for a moment a reader can see rows twice.  A run that stops in between is put
    right by the next one, as a merged partition stands for all before it.
    """
    stream, newest = stream_name(checkpoint), last_committed(spark, checkpoint)
    keys = [c.name for c in spark.catalog.listColumns(table.name) if c.isPartition]
    found: dict[str, dict[int, str]] = defaultdict(dict)
    for values, folder in partition_locations(spark, table.name).items():
        named = dict(zip(keys, values, strict=True))
        owner, _, number = named[MICRO_BATCH].rpartition("-")
        if owner == stream and int(number) <= newest:
            found[named[table.pt_key]][int(number)] = folder

    for value, batches in found.items():
        merged = max((n for n, folder in batches.items() if f"/{VERSIONS}/" in folder), default=-1)
        stale = [n for n in batches if n < merged]
        _drop(spark, table, stream, value, stale)
        for n in stale:
            del batches[n]

    chosen = {value: sorted(batches) for value, batches in found.items() if len(batches) >= least}
    if not chosen:
        return {}
    numbers = sorted({n for batches in chosen.values() for n in batches})
    rows = spark.table(table.name).where(
        F.col(table.pt_key).isin(list(chosen)) & F.col(MICRO_BATCH).isin([f"{stream}-{n}" for n in numbers])
    )
    rows = reduce(rows) if reduce else rows
    written = written_partitions(spark, table, write_version(rows.drop(MICRO_BATCH), table))
    for value, batches in chosen.items():
        if value in written:
            place = sql_string(written[value])
            spark.sql(f"ALTER TABLE {quote_table(table.name)} {_partition(table, stream, value, batches.pop())} SET LOCATION {place}")
        _drop(spark, table, stream, value, batches)
    spark.sql(f"REFRESH TABLE {quote_table(table.name)}")
    return {value: len(found[value]) for value in chosen}


def _partition(table: TableRef, stream: str, value: str, number: int) -> str:
    batch = sql_string(f"{stream}-{number}")
    return f"PARTITION ({MICRO_BATCH} = {batch}, {quote_ident(table.pt_key)} = {sql_string(value)})"


def _drop(spark: SparkSession, table: TableRef, stream: str, value: str, numbers: list[int]) -> None:
    if numbers:
        gone = ", ".join(_partition(table, stream, value, n) for n in numbers)
        spark.sql(f"ALTER TABLE {quote_table(table.name)} DROP IF EXISTS {gone}")
