"""Storage jobs: capped file writes, removal of repeated loads, and key checks on written snapshots."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybatch.functions.dates import business_date
from daybatch.jobs.raw import raw_schema
from daybatch.operators.columns import stamp_batch
from daybatch.operators.versions import dedupe_copies
from daybatch.session import reliable_checkpoint
from daybatch.sinks.tables import DEFAULT_ROWS_PER_FILE, Warehouse, create_table, quote_ident, table_ref, write_partitions
from daybatch.sources.tables import read_table

HASHES_PER_JOB = 200_000  # of repeated rows, at most, that are broadcast to tell them from the others

def written_files(spark: SparkSession, table: str, pt_key: str = "pt") -> DataFrame:
    """Rows per data file of a table, from file metadata (no data column decoded)."""
    return (
        spark.table(table)
        .select(F.col(pt_key).alias("pt"), F.col("_metadata.file_path").alias("file_path"))
        .groupBy("pt", "file_path")
        .agg(F.count("*").alias("rows"))
    )


def sized_file_write(spark: SparkSession, data_dir: str, rows_per_file: int = DEFAULT_ROWS_PER_FILE) -> DataFrame:
    """Write order lines partitioned by business date of change with at most
    ``rows_per_file`` rows per file; report rows and files per partition.

    The total row count is observed during the write; the per-partition
    report reads only the written files' metadata, never the source again.
    """
    lines = read_table(spark, data_dir, "oms_order_lines")
    wh = Warehouse(spark)
    name = "raw.oms_order_lines"
    wh.ensure_database(name)
    table = create_table(spark, wh.table_id(name), raw_schema(lines.schema), wh.location(name))
    batch = stamp_batch(lines, "daily_load", "19700101", "pt").withColumn(
        "pt", F.coalesce(business_date("last_modified"), F.lit("unknown"))
    )
    write_partitions(batch, table, rows_per_file=rows_per_file, rebalance=True)
    return (
        written_files(spark, table.name)
        .groupBy("pt")
        .agg(F.sum("rows").cast("bigint").alias("n_rows"), F.count("*").alias("n_files"),
             F.max("rows").cast("bigint").alias("max_file_rows"))
    )


def dedupe_partitions(spark: SparkSession, name: str, content: Sequence[str], keep_first_by: Sequence[str]) -> list[str]:
    """Leave one of the rows of a partition that are equal on ``content`` (NULL equal to
    NULL): the one that sorts first on ``keep_first_by``, the table's other columns.

    Only partitions that hold copies are rewritten; returns their values.  Copies
    are found by a hash of each row, and only rows whose hash occurs again are
    compared as a whole.  The others go from the old files straight to the new ones.
    """
    table = table_ref(spark, name)
    rows = spark.table(name)
    values = [F.col(quote_ident(c)) for c in [table.pt_key, *content]]
    row_hash = F.xxhash64(*values, *[v.isNull() for v in values]).alias("row_hash")
    counts = rows.groupBy(table.pt_key, row_hash).agg(F.count("*").alias("n"))
    repeated = reliable_checkpoint(counts.where("n > 1").select(table.pt_key, "row_hash"))
    found = {r[0]: r["n"] for r in repeated.groupBy(table.pt_key).agg(F.count("*").alias("n")).collect()}
    for some in jobs_of_partitions(found, HASHES_PER_JOB):
        held = rows.where(F.col(table.pt_key).isin(some))
        hashes = repeated.where(F.col(table.pt_key).isin(some)).select("row_hash")
        if sum(found[pt] for pt in some) <= HASHES_PER_JOB:
            hashes = F.broadcast(hashes)
        write_partitions(first_copies(held, row_hash, hashes, table.pt_key, content, keep_first_by), table, some, rebalance=False)
    return sorted(found)


def jobs_of_partitions(sizes: Mapping[str, int], most: int) -> list[list[str]]:
    """The partitions in order, put together as long as their sizes add up to ``most``; a larger one stands alone."""
    jobs: list[list[str]] = []
    total = 0
    for pt in sorted(sizes):
        if not jobs or total + sizes[pt] > most:
            jobs.append([])
            total = 0
        jobs[-1].append(pt)
        total += sizes[pt]
    return jobs


def first_copies(rows: DataFrame, row_hash: Column, repeated: DataFrame, pt_key: str, content: Sequence[str],
                 keep_first_by: Sequence[str]) -> DataFrame:
    """``rows`` with one row for all that are equal on ``content`` and ``pt_key``; ``repeated`` has the ``row_hash`` of all such rows."""
    hashed = rows.select("*", row_hash)
    single = hashed.join(repeated, "row_hash", "left_anti").select(rows.columns)
    several = hashed.join(repeated, "row_hash", "left_semi").select(rows.columns)
    # few rows are left of the copies, so each partition gets them in one file
    return single.union(dedupe_copies(several, [*content, pt_key], keep_first_by).hint("rebalance", pt_key))


def snapshot_key_check(snapshots: DataFrame, key: str, pt_key: str = "pt") -> DataFrame:
    """Per snapshot partition: rows, distinct non-NULL keys, NULL keys and repeated keys."""
    per_key = snapshots.groupBy(pt_key, key).agg(F.count("*").alias("n"))
    return per_key.groupBy(F.col(pt_key).alias("pt")).agg(
        F.sum("n").cast("bigint").alias("n_rows"),
        F.count(key).alias("n_keys"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("n_null_keys"),
        F.count(F.when(F.col(key).isNotNull() & (F.col("n") > 1), 1)).alias("n_repeated"),
    )
