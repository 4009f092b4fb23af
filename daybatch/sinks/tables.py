"""Partitioned columnar tables: create, overwrite partitions, register, compact.

Every write goes to a new folder below the table's location.  When all files are
there, the catalog's entry of each written partition is pointed to its new
folder.  Readers therefore see either the old or the new partition, a run that
stops before the switch changes nothing, and only partitions that the write
produced are registered.  Replaced versions stay in storage until
``daybatch.sinks.versions`` removes them; a whole-table write does so itself.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daybatch.session import new_run_id, warehouse_root
from daybatch.sinks import versions

DEFAULT_ROWS_PER_FILE = 2_000_000
SMALL_FILE_BYTES = 64 * 1024 * 1024
PARTITIONS_PER_JOB = 100  # that compaction rewrites together, as each adds a scan to the plan


def quote_ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def quote_table(name: str) -> str:
    return ".".join(quote_ident(p) for p in name.split("."))


def sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


class Warehouse:
    """Names and locations of the tables of one environment.

    A table named ``db.table`` in a spec lives in catalog database
    ``db_<env>`` at ``<root>/warehouse/<env>/<db>/<table>``, which is how the
    ``${ENV_NAME}`` placeholder of a spec's ``table_location`` resolves.
    """

    def __init__(self, spark: SparkSession, env: str | None = None, root: str | None = None):
        self.spark = spark
        self.env = env or ("run" + new_run_id())
        self.root = (root or warehouse_root(spark)).rstrip("/")

    def table_id(self, name: str) -> str:
        db, tbl = _split(name)
        return f"{db}_{self.env}.{tbl}"

    def spec_name(self, table_id: str) -> str:
        """The ``db.table`` name whose ``table_id`` this is."""
        db, tbl = _split(table_id)
        return f"{db.removesuffix('_' + self.env)}.{tbl}"

    def location(self, name: str, template: str | None = None) -> str:
        if template:
            path = template.replace("${ENV_NAME}", self.env)
            return path if "://" in path or path.startswith("/") else f"{self.root}/{path}"
        db, tbl = _split(name)
        return f"{self.root}/warehouse/{self.env}/{db}/{tbl}"

    def ensure_database(self, name: str) -> None:
        db = self.table_id(name).split(".")[0]
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_ident(db)}")


def _split(name: str) -> tuple[str, str]:
    parts = name.split(".")
    if len(parts) != 2 or not all(parts):
        raise ValueError(f"table name must be db.table, got {name!r}")
    return parts[0], parts[1]


@dataclass(frozen=True)
class TableRef:
    """A catalog table with its storage location and partition column."""

    name: str
    location: str
    pt_key: str = "pt"
    fmt: str = "orc"

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.table(self.name)


def create_table(
    spark: SparkSession,
    name: str,
    schema: T.StructType,
    location: str,
    pt_key: str = "pt",
    properties: dict | None = None,
    fmt: str = "orc",
    outer_key: str | None = None,
) -> TableRef:
    """Create a partitioned external table if it does not exist yet.

    With ``outer_key``, a text column of that name partitions the table first,
    and ``pt_key`` within it.
    """
    if pt_key not in schema.fieldNames():
        schema = T.StructType([*schema.fields, T.StructField(pt_key, T.StringType())])
    fields = [f for f in schema.fields if f.name != pt_key] + [schema[pt_key]]
    cols = ", ".join(f"{quote_ident(f.name)} {f.dataType.simpleString()}" for f in fields)
    keys = [quote_ident(pt_key)]
    if outer_key:
        cols += f", {quote_ident(outer_key)} string"
        keys.insert(0, quote_ident(outer_key))
    props = ""
    if properties:
        props = " TBLPROPERTIES (" + ", ".join(f"{sql_string(k)} = {sql_string(v)}" for k, v in properties.items()) + ")"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {quote_table(name)} ({cols}) USING {fmt} "
        f"PARTITIONED BY ({', '.join(keys)}) LOCATION {sql_string(location)}{props}"
    )
    return TableRef(name, location, pt_key, fmt)


def table_ref(spark: SparkSession, name: str) -> TableRef:
    """Describe an existing catalog table: location, partition column and format."""
    detail = spark.sql(f"DESCRIBE TABLE EXTENDED {quote_table(name)}").collect()
    info = {r[0]: r[1] for r in detail}
    parts = spark.catalog.listColumns(name)
    pts = [c.name for c in parts if c.isPartition]
    if len(pts) != 1:
        raise ValueError(f"{name} must have exactly one partition column, has {pts}")
    fmt = (info.get("Provider") or "orc").lower()
    return TableRef(name, info["Location"], pts[0], fmt)


def table_properties(spark: SparkSession, name: str) -> dict[str, str]:
    """All table properties of ``name`` as a dict (key, value), read once."""
    rows = spark.sql(f"SHOW TBLPROPERTIES {quote_table(name)}").collect()
    return {r["key"]: r["value"] for r in rows}


@dataclass
class WriteResult:
    rows: int
    partitions: list[str]


def write_partitions(
    df: DataFrame,
    table: TableRef,
    batch_dates: list[str] | None = None,
    rows_per_file: int = DEFAULT_ROWS_PER_FILE,
    rebalance: bool | None = None,
    replace: str = "partitions",
) -> WriteResult:
    """Write ``df`` into ``table``, replacing only the partitions it holds.

    ``batch_dates`` names the partitions the batch may hold, when known; an
    empty batch changes nothing.  Files hold at most ``rows_per_file`` rows (0:
    any number).  A batch spanning several partitions is rebalanced by the
    partition column first, so each task writes few partitions and AQE splits a
    heavy partition over several tasks; a single-partition batch is written
    without a shuffle.  With ``replace="table"`` every other partition leaves the
    catalog, and all versions that this run wrote before leave storage, so nothing
    may be reading the table.  The row count is observed during the write, not by a
    second pass over the source.
    """
    spark = df.sparkSession
    if replace not in ("partitions", "table"):
        raise ValueError("replace must be 'partitions' or 'table'")
    folder = f"{table.location}/{versions.VERSIONS}/{new_run_id()}"
    versions.begin_write(table.location, folder)
    replaced: list[str] = []
    try:
        rows = _write_version(df, table, folder, batch_dates, rows_per_file, rebalance)
        written = written_partitions(spark, table, folder)
        known = {value: place for (value,), place in versions.partition_locations(spark, table.name).items()}
        _switch_partitions(spark, table, written, known)
        if replace == "table":
            for value in sorted(set(known) - set(written)):
                spark.sql(f"ALTER TABLE {quote_table(table.name)} DROP IF EXISTS {_partition(table, value)}")
        spark.sql(f"REFRESH TABLE {quote_table(table.name)}")
        replaced = [place for value, place in known.items() if value in written or replace == "table"]
    finally:
        versions.end_write(table.location, folder, replaced)
    if replace == "table":
        versions.remove_unused(spark, table.name, table.location)
    return WriteResult(rows, sorted(written))


def write_version(df: DataFrame, table: TableRef) -> str:
    """Write the rows of ``df`` below the table's location without making them part of the table; return the folder."""
    folder = f"{table.location}/{versions.VERSIONS}/{new_run_id()}"
    versions.begin_write(table.location, folder)
    try:
        _write_version(df, table, folder, None, DEFAULT_ROWS_PER_FILE, None)
    finally:
        versions.end_write(table.location, folder)
    return folder


def _write_version(
    df: DataFrame, table: TableRef, folder: str, batch_dates: list[str] | None, rows_per_file: int, rebalance: bool | None
) -> int:
    """Write one version's files and return the number of rows."""
    ordered = df.select(*[c for c in df.columns if c != table.pt_key], table.pt_key)
    if rebalance is None:
        rebalance = batch_dates is None or len(batch_dates) > 1
    if rebalance:
        ordered = ordered.hint("rebalance", table.pt_key)
    obs = Observation(f"write_{new_run_id()}")
    observed = ordered.observe(obs, F.count(F.lit(1)).alias("rows"))
    (
        observed.write.format(table.fmt)
        .option("maxRecordsPerFile", rows_per_file)
        .partitionBy(table.pt_key)
        .save(folder)
    )
    return int(obs.get.get("rows", 0))


def write_outcomes(df: DataFrame, outcome: str, tables: Mapping[str, TableRef]) -> dict[str, WriteResult]:
    """Write each row to the table that its column ``outcome`` names, all in one pass over ``df``.

    Every table gets those of its columns that ``df`` has, and only the partitions
    with new rows are replaced.  Rows with another or no outcome are left out.
    The tables share their partition column and format.  The files are written
    together and each table's part is then moved below its location, which an
    object store does by copying.
    """
    spark, run = df.sparkSession, new_run_id()
    first = next(iter(tables.values()))
    if any((t.pt_key, t.fmt) != (first.pt_key, first.fmt) for t in tables.values()):
        raise ValueError("tables written together must have the same partition column and format")
    folders = {name: f"{table.location}/{versions.VERSIONS}/{run}" for name, table in tables.items()}
    staged = f"{first.location}/{versions.VERSIONS}/{run}-all"
    obs = Observation(f"write_{run}")
    counts = [F.count(F.when(F.col(outcome) == name, 1)).alias(f"n{i}") for i, name in enumerate(tables)]
    columns = {name: set(spark.table(table.name).columns) for name, table in tables.items()}
    takers = {c: [name for name in tables if c in columns[name]] for c in df.columns if c != outcome}
    # a value is stored only where the row's own table has its column
    kept = [F.when(F.col(outcome).isin(takers[c]), F.col(quote_ident(c))).alias(c) for c in takers if takers[c]]
    chosen = df.where(F.col(outcome).isin(list(tables))).select(outcome, *kept).observe(obs, *counts)
    for table, folder in ((first, staged), *((t, folders[n]) for n, t in tables.items())):
        versions.begin_write(table.location, folder)
    known: dict[str, dict[str, str]] = {name: {} for name in tables}
    written: dict[str, dict[str, str]] = {name: {} for name in tables}
    try:
        chosen.hint("rebalance", outcome, first.pt_key).write.format(first.fmt).partitionBy(outcome, first.pt_key).save(staged)
        hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
        fs = hadoop.Path(staged).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        for name, table in tables.items():
            part = hadoop.Path(f"{staged}/{outcome}={name}")
            if not fs.exists(part):
                continue
            fs.mkdirs(hadoop.Path(folders[name]).getParent())
            if not fs.rename(part, hadoop.Path(folders[name])):
                raise OSError(f"cannot move {part.toString()} to {folders[name]}")
            written[name] = written_partitions(spark, table, folders[name])
            known[name] = {value: place for (value,), place in versions.partition_locations(spark, table.name).items()}
            _switch_partitions(spark, table, written[name], known[name])
            spark.sql(f"REFRESH TABLE {quote_table(table.name)}")
    finally:
        versions.end_write(first.location, staged)
        for name, table in tables.items():
            replaced = [place for value, place in known[name].items() if value in written[name]]
            versions.end_write(table.location, folders[name], replaced)
    return {name: WriteResult(int(obs.get.get(f"n{i}", 0)), sorted(written[name])) for i, name in enumerate(tables)}


def _partition(table: TableRef, value: str) -> str:
    return f"PARTITION ({quote_ident(table.pt_key)} = {sql_string(value)})"


def written_partitions(spark: SparkSession, table: TableRef, folder: str) -> dict[str, str]:
    """Partition values that one write produced, with their folders."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    unescape = jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.unescapePathName
    found = {}
    for status in path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path):
        key, equals, value = status.getPath().getName().partition("=")
        if equals and key == table.pt_key:
            found[unescape(value)] = status.getPath().toString()
    return found


def _switch_partitions(spark: SparkSession, table: TableRef, written: dict[str, str], known: Collection[str]) -> None:
    """Point each written partition to its new folder: one catalog change per partition."""
    name = quote_table(table.name)
    new = " ".join(f"{_partition(table, v)} LOCATION {sql_string(p)}" for v, p in written.items() if v not in known)
    if new:
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {new}")
    for value in sorted(set(written) & set(known)):
        spark.sql(f"ALTER TABLE {name} {_partition(table, value)} SET LOCATION {sql_string(written[value])}")


def partition_location(spark: SparkSession, table: TableRef, value: str) -> str:
    """Folder that holds the current files of a partition."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {quote_table(table.name)} {_partition(table, value)}").collect()
    return next(r[1] for r in rows if r[0] == "Location")


def sync_partitions(spark: SparkSession, name: str) -> None:
    """Register partition folders found in storage and drop ones that vanished."""
    spark.sql(f"MSCK REPAIR TABLE {quote_table(name)} SYNC PARTITIONS")
    spark.sql(f"REFRESH TABLE {quote_table(name)}")


def catalog_partitions(spark: SparkSession, name: str) -> DataFrame:
    """Partition values the catalog lists, as plain text in ``value``; ``key`` names the column."""
    shown = spark.sql(f"SHOW PARTITIONS {quote_table(name)}")
    key_value = F.split(F.col("partition"), "=", 2)
    return shown.select(key_value.getItem(0).alias("key"), versions.plain_value(key_value.getItem(1)).alias("value"))


def partition_inventory(spark: SparkSession, name: str, small_bytes: int = SMALL_FILE_BYTES) -> DataFrame:
    """Per catalog partition: rows, data files, bytes and files under ``small_bytes``.

    Only file metadata and row counts are read; no data column is decoded.
    """
    ref = table_ref(spark, name)
    files = spark.table(name).select(
        F.col(ref.pt_key).alias("pt"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_size").alias("file_size"),
    )
    per_file = files.groupBy("pt", "file_path", "file_size").agg(F.count("*").alias("n"))
    per_part = per_file.groupBy("pt").agg(
        F.sum("n").alias("n_rows"),
        F.count("*").alias("n_files"),
        F.sum("file_size").alias("n_bytes"),
        F.count(F.when(F.col("file_size") < small_bytes, 1)).alias("n_small"),
    )
    listed = catalog_partitions(spark, name).select(F.col("value").alias("pt"))
    zero = F.lit(0).cast("bigint")
    return listed.join(per_part, "pt", "left").select(
        "pt",
        F.coalesce(F.col("n_rows").cast("bigint"), zero).alias("n_rows"),
        F.coalesce(F.col("n_files").cast("bigint"), zero).alias("n_files"),
        F.coalesce(F.col("n_bytes").cast("bigint"), zero).alias("n_bytes"),
        F.coalesce(F.col("n_small").cast("bigint"), zero).alias("n_small"),
    )


@dataclass
class CompactionReport:
    before: dict[str, int]
    after: dict[str, int]


def gathered_partitions(spark: SparkSession, table: TableRef, tasks: Mapping[str, int]) -> DataFrame:
    """The rows of the partitions in ``tasks``, each partition read by at most that many tasks of its own."""
    rows = table.read(spark)
    parts = [rows.where(F.col(table.pt_key) == pt).coalesce(n) for pt, n in tasks.items()]
    # Spark reads a union of nothing but single-task parts in one task, so it starts with a plain scan, of no partition
    return reduce(DataFrame.union, parts, rows.where(F.col(table.pt_key) == ""))


def compact_partitions(spark: SparkSession, name: str, target_bytes: int = SMALL_FILE_BYTES) -> CompactionReport:
    """Rewrite partitions holding more than one file under ``target_bytes`` into
    at most ``ceil(bytes / target_bytes)`` files each, rows unchanged.

    A partition that would not end with fewer files is left alone.  Candidates
    are found from file metadata; only they are read and replaced, by the same
    switch as a load, so readers never see a partition half rewritten.  Returns
    file counts per partition before and after.  Only per-partition counts
    reach the driver.  Each new file is written by a task of its own, which reads
    the small files that go into it, so no row is shuffled.
    """
    ref = table_ref(spark, name)
    inv = partition_inventory(spark, name, target_bytes)
    stats = {r["pt"]: (r["n_files"], r["n_small"], r["n_bytes"]) for r in inv.collect()}
    wanted = {pt: max(1, math.ceil(b / target_bytes)) for pt, (nf, ns, b) in stats.items() if ns > 1}
    chosen = {pt: k for pt, k in wanted.items() if k < stats[pt][0]}
    before = {pt: s[0] for pt, s in stats.items()}
    if not chosen:
        return CompactionReport(before, dict(before))
    for some in batched(sorted(chosen), PARTITIONS_PER_JOB):
        gathered = gathered_partitions(spark, ref, {pt: chosen[pt] for pt in some})
        write_partitions(gathered, ref, batch_dates=list(some), rows_per_file=0, rebalance=False)
    after_rows = partition_inventory(spark, name, target_bytes).collect()
    return CompactionReport(before, {r["pt"]: r["n_files"] for r in after_rows})
