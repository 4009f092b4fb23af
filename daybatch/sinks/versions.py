"""Replaced versions of partitions: which folders no partition uses, and removing them.

Every write to a table makes a folder of its own, and the catalog says which
folder each partition is read from.  All others below the table's location are
left over: versions that a later write replaced, partitions dropped from the
catalog, and what a stopped write had got to.  ``unused_versions`` lists them.

``remove_unused`` deletes only what this run wrote itself, and of that only what
has been unused for a grace period, so that queries still reading a replaced
version can finish.  What earlier runs left is listed, with its size, for the
storage's own retention rules.
"""

from __future__ import annotations

import threading
import time
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

VERSIONS = "_versions"
UNUSED_SCHEMA = "folder string, files bigint, bytes bigint, modified_at timestamp"


@dataclass
class _Writes:
    """What this run wrote to one table."""

    under_way: set[str] = field(default_factory=set)
    ended: set[str] = field(default_factory=set)
    unused_since: dict[str, float] = field(default_factory=dict)


@dataclass
class Removed:
    folders: list[str]
    files: int
    bytes: int


_written: defaultdict[str, _Writes] = defaultdict(_Writes)
_lock = threading.Lock()


def begin_write(location: str, folder: str) -> None:
    """Note that this run is about to make ``folder`` below a table's location."""
    with _lock:
        _written[location].under_way.add(folder)


def end_write(location: str, folder: str, replaced: Iterable[str] = ()) -> None:
    """From now on the folder is in use only where the catalog says so, and those in ``replaced`` no longer are."""
    now = time.time()
    with _lock:
        table = _written[location]
        table.under_way.discard(folder)
        table.ended.add(folder)
        for old in replaced:
            table.unused_since.setdefault(old, now)


def plain_value(text: Column) -> Column:
    """A partition value as the catalog and folder names write it, special characters restored."""
    # escapes are those of a URL, but a plus sign stands for itself
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def _file_system(spark: SparkSession, path: str):
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop


def partition_locations(spark: SparkSession, name: str) -> dict[tuple[str, ...], str]:
    """The folder of each partition in the catalog, by its key values as plain text."""
    state, jvm = spark._jsparkSession.sessionState(), spark.sparkContext._jvm
    keys = [c.name for c in spark.catalog.listColumns(name) if c.isPartition]
    quoted = ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))
    found = state.catalog().listPartitions(state.sqlParser().parseTableIdentifier(quoted), jvm.scala.Option.apply(None))
    out = {}
    for i in range(found.size()):
        partition = found.apply(i)
        fs, path = _file_system(spark, jvm.org.apache.hadoop.fs.Path(partition.location()).toString())
        out[tuple(partition.spec().apply(k) for k in keys)] = fs.makeQualified(path).toString()
    return out


def _unused(fs, path, live: set[str]) -> Iterator:
    """Folders at or below ``path`` that hold no partition; a folder without any live one below counts as a whole
    only where it has no folders itself, as its parts may have gone out of use at different times."""
    if fs.makeQualified(path).toString() in live:
        return
    entries = fs.listStatus(path)
    folders = [e.getPath() for e in entries if e.isDirectory()]
    if not folders or any(f.getName() == "_temporary" for f in folders):  # the latter is a write that hasn't ended
        yield path
        return
    for folder in folders:
        yield from _unused(fs, folder, live)


def unused_versions(spark: SparkSession, name: str, location: str) -> DataFrame:
    """Folders below a table's location that no partition uses, whoever wrote them, with their files and bytes.

    Writes that are still under way are among them.
    """
    fs, root = _file_system(spark, location)
    live = set(partition_locations(spark, name).values())
    rows = []
    for path in _unused(fs, root, live) if fs.exists(root) else ():
        size = fs.getContentSummary(path)
        if size.getFileCount():
            rows.append((fs.makeQualified(path).toString(), size.getFileCount(), size.getLength(), fs.getFileStatus(path).getModificationTime()))
    found = spark.createDataFrame(rows, "folder string, files bigint, bytes bigint, modified bigint")
    return found.select("folder", "files", "bytes", F.timestamp_millis("modified").alias("modified_at"))


def remove_unused(spark: SparkSession, name: str, location: str, grace_seconds: float = 0.0) -> Removed:
    """Delete the versions that this run wrote and that no partition has used for ``grace_seconds``.

    Time counts from when a version was first seen out of use: at the write that
    replaced it, or else here.  With a grace period of 0 no query may still be
    reading the table.  Writes under way are never touched, and neither is any
    folder that this run didn't make.
    """
    with _lock:
        table = _written[location]
        ended = sorted(table.ended)
    live, now, removed = set(partition_locations(spark, name).values()), time.time(), Removed([], 0, 0)
    for written in ended:
        fs, folder = _file_system(spark, written)
        for path in list(_unused(fs, folder, live)) if fs.exists(folder) else ():
            place = fs.makeQualified(path).toString()
            if now - table.unused_since.setdefault(place, now) < grace_seconds:
                continue
            size = fs.getContentSummary(path)
            fs.delete(path, True)
            removed.folders.append(place)
            removed.files += size.getFileCount()
            removed.bytes += size.getLength()
        if fs.exists(folder) and not any(e.isDirectory() or e.getLen() for e in fs.listStatus(folder)):
            fs.delete(folder, True)  # nothing but the write's success mark is left
        if not fs.exists(folder):
            with _lock:
                table.ended.discard(written)
    return removed


def rows_in_storage(spark: SparkSession, name: str, location: str, key: str, fmt: str = "orc") -> DataFrame:
    """Per partition, the rows that the table returns and those in all files written for it.

    The two differ by what replaced versions still hold.
    """
    held = spark.table(name).groupBy(F.col(f"`{key}`").alias(key)).agg(F.count("*").alias("table_rows"))
    fs, root = _file_system(spark, f"{location}/{VERSIONS}")
    stored = spark.createDataFrame([], f"`{key}` string, storage_rows bigint")
    if fs.exists(root) and fs.getContentSummary(root).getFileCount():
        files = spark.read.format(fmt).option("recursiveFileLookup", "true").load(root.toString())
        # the path is given as a URL, so a folder's own escapes are escaped once more
        folder = F.regexp_extract(F.col("_metadata.file_path"), rf"/{key}=([^/]*)/", 1)
        stored = files.groupBy(plain_value(plain_value(folder)).alias(key)).agg(F.count("*").alias("storage_rows"))
    zero = F.lit(0).cast("bigint")
    return held.join(stored, key, "full").select(
        key, F.coalesce("table_rows", zero).alias("table_rows"), F.coalesce("storage_rows", zero).alias("storage_rows")
    )
