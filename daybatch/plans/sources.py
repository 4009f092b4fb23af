"""Loading what a configuration names from where it lies: a database or files in a store.

The target table says what is loaded: its columns give the schema of files, and
its properties the partition column, the load mode and the source date
expression.  That expression is SQL of the source database, so an incremental
load hands it over with the batch date and reads only the rows that match.  Files
are read from the path that the batch date completes, in the configured format
and with every reader option of the configuration.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from daybatch.operators.columns import AUDIT_COLUMNS
from daybatch.plans.jobs import LoadPolicy, LoadResult, ingest, read_policy
from daybatch.plans.specs import LoadConfig, parse_load_config, validate_load_configs
from daybatch.sinks.tables import table_properties
from daybatch.sources.files import dated_path_scan
from daybatch.sources.jdbc import Connection, batch_query, jdbc_full_scan, jdbc_parallel_scan

REPORT_SCHEMA = "config_name string, target_table string, source_kind string, status string, rows_written bigint"
#: Options of a database configuration that split the read; all others go to the JDBC reader.
SPLIT_OPTIONS = ("split_column", "num_partitions")


@dataclass(frozen=True)
class Stores:
    """Databases and root paths of file stores, by the ``vault_folder`` that configurations give."""

    databases: Mapping[str, Connection] = field(default_factory=dict)
    folders: Mapping[str, str] = field(default_factory=dict)


def database_query(config: LoadConfig, policy: LoadPolicy, batch_date: str) -> str:
    """What to read: the table, or in mode ``inc`` a query for the rows of the batch date."""
    if policy.mode == "full":
        return config.source_table
    return batch_query(config.source_table, policy.pt_value, batch_date)


def database_source(spark: SparkSession, config: LoadConfig, policy: LoadPolicy, batch_date: str, connection: Connection) -> DataFrame:
    """Rows that the database selects; with a ``split_column``, read in ranges by as many tasks as ``num_partitions`` says."""
    query, options = database_query(config, policy, batch_date), dict(config.file_options)
    split, tasks = (options.pop(name, None) for name in SPLIT_OPTIONS)
    connection = connection.with_options(options)
    if split is None:
        return jdbc_full_scan(spark, connection, query)
    return jdbc_parallel_scan(spark, connection, query, split, int(tasks or 10))


def file_source(spark: SparkSession, config: LoadConfig, target: str, pt_key: str, batch_date: str, root: str) -> DataFrame:
    """The batch's files with the target's columns, less those that the load adds."""
    schema = spark.table(target).drop(*AUDIT_COLUMNS, pt_key).schema
    options = {k: v for k, v in config.file_options.items() if k != "file_type"}
    kind = (config.file_options.get("file_type") or "csv").strip().lower()
    return dated_path_scan(spark, root, config.source_table, batch_date, kind, schema, **options)


def load_source(
    spark: SparkSession, config: LoadConfig, target: str, stores: Stores, job_name: str, batch_date: str, load_time=None
) -> LoadResult:
    """Load one configuration's source into partition ``batch_date`` of the existing table ``target``."""
    is_file = config.source_kind == "file"
    policy = read_policy(spark, target, needs_mode=not is_file)
    place = (stores.folders if is_file else stores.databases).get(config.vault_folder or "")
    if place is None:
        raise ValueError(f"no {config.source_kind} store is known as {config.vault_folder!r}")
    if is_file:
        source = file_source(spark, config, target, policy.pt_key, batch_date, place)
    else:
        source = database_source(spark, config, policy, batch_date, place)
    return ingest(spark, source, target, job_name, batch_date, load_time, prefiltered=True)


def load_sources(
    spark: SparkSession,
    configs: DataFrame,
    stores: Stores,
    job_name: str,
    batch_date: str,
    table_name: Callable[[str], str] = str,
    load_time=None,
) -> DataFrame:
    """Run every configuration ``(config_name, body)`` for a batch date; one report row each.

    ``table_name`` turns a configuration's target into the name of the catalog
    table.  ``status`` is ``loaded``, ``rejected: …`` for a configuration with a
    fault, which writes nothing, or ``failed: …`` where the source can't be read;
    the other configurations are loaded all the same.
    """
    bodies = {r["config_name"]: r["body"] for r in configs.select("config_name", "body").collect()}
    targets = {c.target_table for c in map(_parsed, bodies.values()) if c and c.target_table}
    properties = [
        (target, key, value)
        for target in sorted(targets)
        if target.count(".") == 1 and spark.catalog.tableExists(table_name(target))
        for key, value in table_properties(spark, table_name(target)).items()
    ]
    known = spark.createDataFrame(properties, "table_name string, prop_key string, prop_value string")
    report = []
    for r in validate_load_configs(configs, known, files_need_mode=False).orderBy("config_name").collect():
        name, kind = r["config_name"], r["source_kind"]
        if not r["valid"]:
            report.append((name, None, kind, f"rejected: {r['reason']}", 0))
            continue
        config = parse_load_config(bodies[name])
        target = table_name(config.target_table)
        try:
            rows, status = load_source(spark, config, target, stores, job_name, batch_date, load_time).rows, "loaded"
        except (PySparkException, ValueError) as error:
            rows, status = 0, f"failed: {str(error).splitlines()[0]}"
        report.append((name, target, kind, status, rows))
    return spark.createDataFrame(report, REPORT_SCHEMA)


def _parsed(body: str) -> LoadConfig | None:
    try:
        return parse_load_config(body)
    except (ValueError, KeyError, TypeError, AttributeError):
        return None
