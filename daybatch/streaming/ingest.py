"""Structured Streaming jobs that keep raw and current tables up to date.

Sources are file streams with a checkpoint, so a restarted query resumes after
the last committed micro-batch.  Raw tables only grow: each micro-batch has
partitions of its own in a table made by ``create_stream_table``, and a replay
after a failure replaces exactly those.  Current tables work the same way: a
micro-batch writes the rows it changes and nothing else, and ``current_products``
and ``current_counts`` merge them when they are read.  ``folding`` turns many
small partitions into few.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daybatch.functions.dates import business_date
from daybatch.operators.columns import audit_columns
from daybatch.operators.versions import latest_per_key
from daybatch.sinks.tables import TableRef, create_table, quote_ident, quote_table, sql_string
from daybatch.sources.landed import STOCK_SCHEMA, parse_csv_lines

DEFAULT_BUCKETS = 16
FILES_PER_BATCH = 100
MICRO_BATCH = "micro_batch"


# ------------------------------------------------------------ tables that only grow


def create_stream_table(spark: SparkSession, name: str, schema: T.StructType, location: str, pt_key: str = "pt") -> TableRef:
    """Create a table for ``append_batch``: partitioned by micro-batch, then by ``pt_key``."""
    return create_table(spark, name, schema, location, pt_key, outer_key=MICRO_BATCH)


def stream_name(checkpoint: str) -> str:
    """Short name of the stream that has this checkpoint folder."""
    return hashlib.sha256(checkpoint.encode()).hexdigest()[:12]


def append_batch(rows: DataFrame, table: TableRef, checkpoint: str, batch_id: int) -> None:
    """Add the rows of one micro-batch to ``table``; stored rows are neither read nor written.

    The stream's checkpoint folder and the number of the micro-batch name its
    partitions, so a micro-batch that is written again replaces its first try.
    """
    spark = rows.sparkSession
    columns = [c for c in spark.table(table.name).columns if c != MICRO_BATCH]
    spark.sql(
        f"INSERT OVERWRITE TABLE {quote_table(table.name)} "
        f"PARTITION ({MICRO_BATCH} = {sql_string(f'{stream_name(checkpoint)}-{batch_id}')}, {quote_ident(table.pt_key)}) SELECT * FROM {{rows}}",
        rows=rows.select(*columns).hint("rebalance", table.pt_key),
    )


# ------------------------------------------------------------ stock files


def numbered_lines(read: DataFrame) -> DataFrame:
    """Lines ``(file_path, line_no, line)`` of text files read as ``(file_path, block_start, line)``.

    One task reads the lines of a block in order, so ids that grow by one number
    them, and the line counts of a file's earlier blocks are added.  A large
    file is thus read by many tasks.
    """
    ids = read.withColumn("id", F.monotonically_increasing_id())
    blocks = ids.groupBy("file_path", "block_start").agg(F.min("id").alias("first_id"), F.count("*").alias("n"))
    earlier = Window.partitionBy("file_path").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select(
        "file_path", "block_start", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first_id") + 1).alias("shift")
    )
    return ids.join(starts, ["file_path", "block_start"]).select(
        "file_path", (F.col("id") + F.col("shift")).alias("line_no"), "line"
    )


def stock_file_rows(lines: DataFrame) -> DataFrame:
    """Rows of stock files, one per data line, keyed by ``(source_file, line_no)``,
    with ``pt`` the date in the file name; other files give none."""
    date = F.regexp_extract(F.col("file_path"), r"store_stock_([0-9]{8})(_v2)?\.csv$", 1)
    taken = lines.withColumn("pt", date).where(F.col("pt") != "")
    parsed = parse_csv_lines(taken, STOCK_SCHEMA, keep=["file_path", "line_no", "pt"])
    return parsed.select(F.col("file_path").alias("source_file"), "line_no", *STOCK_SCHEMA.fieldNames(), "pt")


def start_stock_file_ingest(spark: SparkSession, landing: str, table: TableRef, checkpoint: str,
                            files_per_batch: int = FILES_PER_BATCH):
    """Start ingesting stock files as they land; each file into its date's partition.

    Files named ``store_stock_<yyyyMMdd>.csv`` or ``..._v2.csv`` are taken.
    ``table`` comes from ``create_stream_table``.  Returns the running query,
    which stops once every file present has been committed.
    """
    stream = (
        spark.readStream.format("text")
        .option("lineSep", "\n")
        .option("pathGlobFilter", "store_stock_*.csv")
        .option("recursiveFileLookup", "true")
        .option("maxFilesPerTrigger", files_per_batch)
        .load(landing)
        .select("_metadata.file_path", F.col("_metadata.file_block_start").alias("block_start"), F.col("value").alias("line"))
    )

    def commit(batch: DataFrame, batch_id: int) -> None:
        read = batch.persist()
        append_batch(stock_file_rows(numbered_lines(read)), table, checkpoint, batch_id)
        read.unpersist()

    return stream.writeStream.foreachBatch(commit).option("checkpointLocation", checkpoint).trigger(
        availableNow=True
    ).start()


# ------------------------------------------------------------ order lines


def start_order_line_ingest(spark: SparkSession, source: str, schema: T.StructType, table: TableRef, checkpoint: str,
                            job_name: str, files_per_batch: int = FILES_PER_BATCH):
    """Stream order-line changes into a raw table from ``create_stream_table``, partitioned
    by business date of change (``unknown`` when NULL).  Each source row lands once."""
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source.rstrip("/") + "/*")

    def commit(batch: DataFrame, batch_id: int) -> None:
        stamped = audit_columns(batch, job_name).withColumn(
            table.pt_key, F.coalesce(business_date("last_modified"), F.lit("unknown"))
        )
        append_batch(stamped, table, checkpoint, batch_id)

    return stream.writeStream.foreachBatch(commit).option("checkpointLocation", checkpoint).trigger(
        availableNow=True
    ).start()


# ------------------------------------------------------------ current products


def start_product_upsert(spark: SparkSession, source: str, schema: T.StructType, table: TableRef, checkpoint: str,
                         version_order: Sequence[str], buckets: int = DEFAULT_BUCKETS, files_per_batch: int = FILES_PER_BATCH):
    """Stream product versions into a table from ``create_stream_table``, for ``current_products``.

    A micro-batch adds its newest version per product, dealt into ``buckets``, so
    it writes in proportion to its own rows however large the table is.
    """
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source.rstrip("/") + "/*")

    def commit(batch: DataFrame, batch_id: int) -> None:
        bucket = F.pmod(F.xxhash64("product_id"), F.lit(buckets)).cast("string")
        newest = latest_per_key(batch, ["product_id"], version_order)
        append_batch(newest.withColumn(table.pt_key, bucket), table, checkpoint, batch_id)

    return stream.writeStream.foreachBatch(commit).option("checkpointLocation", checkpoint).trigger(
        availableNow=True
    ).start()


def current_products(rows: DataFrame, version_order: Sequence[str]) -> DataFrame:
    """The newest version of each product among the rows of a stream table.

    A late or repeated version never hides a newer one.
    """
    columns = [c for c in rows.columns if c != MICRO_BATCH]
    return latest_per_key(rows.select(*columns, MICRO_BATCH), ["product_id"], version_order)


# ------------------------------------------------------------ running counts


def start_daily_order_counts(spark: SparkSession, source: str, schema: T.StructType, table: TableRef, checkpoint: str,
                             files_per_batch: int = FILES_PER_BATCH):
    """Running order counts and amounts per business date of creation and shop, for ``current_counts``.

    A stateful streaming aggregation without a watermark: late orders update
    their day's counts whenever they arrive.  A micro-batch adds the counts that
    it changed, to a table from ``create_stream_table``.
    """
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source.rstrip("/") + "/*")
    counts = (
        stream.withColumn("order_date", business_date("createtime"))
        .groupBy("order_date", "shop_id")
        .agg(F.count("*").alias("n_orders"), F.sum("total_amount").alias("total_amount"))
    )

    def commit(batch: DataFrame, batch_id: int) -> None:
        changed = batch.select(
            "order_date", "shop_id", "n_orders",
            F.coalesce(F.col("total_amount").cast("decimal(30,3)"), F.lit(0).cast("decimal(30,3)")).alias("total_amount"),
            F.coalesce(F.col("order_date"), F.lit("unknown")).alias(table.pt_key),
        )
        append_batch(changed, table, checkpoint, batch_id)

    return counts.writeStream.outputMode("update").foreachBatch(commit).option(
        "checkpointLocation", checkpoint
    ).trigger(availableNow=True).start()


def current_counts(rows: DataFrame) -> DataFrame:
    """The counts of each date and shop as the newest micro-batch with them left them."""
    batch = F.substring_index(F.col(MICRO_BATCH), "-", -1).cast("bigint")
    newest = rows.groupBy("order_date", "shop_id").agg(F.max(F.struct(batch.alias("batch"), F.struct("*").alias("row"))).alias("newest"))
    return newest.select("newest.row.*")
