"""A whole warehouse day: every configured raw load, then every curated load that builds on them.

A curated load reads what this run's raw loads wrote for the batch date, so it
needs one of them to have loaded its source table.  A load that can't run is
reported and holds up only those that need it.  A run can be repeated: each
load replaces its own partition of the batch date and nothing else.
"""

from __future__ import annotations

import argparse
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybatch.functions.dates import validate_batch_date
from daybatch.jobs.configured import load_folder_configs
from daybatch.jobs.curated import PRODUCT_VERSION_ORDER
from daybatch.plans.jobs import LoadResult, curate, merge_snapshot
from daybatch.plans.specs import MappingSpec, parse_mapping_spec, validate_mapping_specs
from daybatch.sinks.tables import Warehouse, table_ref
from daybatch.sources.tables import read_table

REPORT_SCHEMA = "stage string, job string, target_table string, status string, rows_written bigint"


def _curate(spark: SparkSession, wh: Warehouse, spec: MappingSpec, source: DataFrame, batch_date: str, job_name: str,
            load_time) -> LoadResult:
    name = spec.target.table_name
    wh.ensure_database(name)
    target, location = wh.table_id(name), wh.location(name, spec.target.table_location)
    if spec.target.mode == "inc":
        newest = [c for c in PRODUCT_VERSION_ORDER if c in source.columns]
        return merge_snapshot(spark, spec, source, target, location, batch_date, newest)
    return curate(spark, spec, source, target, location, batch_date, select_partition=False, job_name=job_name,
                  load_time=load_time)


def build_curated(spark: SparkSession, specs: DataFrame, loaded: dict[str, int], batch_date: str, wh: Warehouse,
                  job_name: str, load_time=None) -> list[tuple]:
    """Run every mapping spec over partition ``batch_date`` of its source; return (spec, target, status, rows) each.

    ``loaded`` holds the raw tables that were loaded for the date, with their
    rows.  ``status`` is ``loaded``, ``blocked`` where the source isn't among
    them, or ``skipped: …`` for a faulty spec; specs that share a target are
    faulty, as each would replace the other's rows.
    """
    bodies = {r["spec_name"]: r["body"] for r in specs.select("spec_name", "body").collect()}
    checks = sorted(validate_mapping_specs(specs).collect(), key=lambda r: r["spec_name"])
    parsed = {r["spec_name"]: parse_mapping_spec(bodies[r["spec_name"]]) for r in checks if r["valid"]}
    writers = Counter(spec.target.table_name.lower() for spec in parsed.values())
    report = []
    for check in checks:
        name, spec = check["spec_name"], parsed.get(check["spec_name"])
        if spec is None:
            report.append((name, None, "skipped: " + check["reason"], None))
            continue
        target, raw = spec.target.table_name, spec.source.table_name
        if writers[target.lower()] > 1:
            report.append((name, target, "skipped: shared_target", None))
            continue
        if raw not in loaded:
            report.append((name, target, "blocked", None))
            continue
        table = table_ref(spark, wh.table_id(raw))
        # a load without rows leaves an earlier partition in place, which isn't this run's
        written = F.col(table.pt_key) == batch_date if loaded[raw] else F.lit(False)
        result = _curate(spark, wh, spec, spark.table(table.name).where(written), batch_date, job_name, load_time)
        report.append((name, target, "loaded", result.rows))
    return report


def run_day(spark: SparkSession, data_dir: str, batch_date: str, job_name: str, wh: Warehouse, load_time=None) -> DataFrame:
    """Load the raw tables and build the curated ones for ``batch_date``; one report row per configuration and spec."""
    validate_batch_date(batch_date)
    loaded: Counter = Counter()
    report = []
    for r in load_folder_configs(spark, data_dir, batch_date, wh, job_name, load_time).collect():
        done = r["status"] == "loaded"
        target = wh.spec_name(r["target_table"]) if r["target_table"] else None
        if done:
            loaded[target] += r["rows_written"]
        report.append(("raw", r["config_name"], target, r["status"], r["rows_written"] if done else None))
    specs = read_table(spark, data_dir, "mapping_specs")
    report += [("curated", *row) for row in build_curated(spark, specs, loaded, batch_date, wh, job_name, load_time)]
    return spark.createDataFrame(report, REPORT_SCHEMA)


def daily_warehouse_run(spark: SparkSession, data_dir: str, batch_date: str = "20240113", job_name: str = "daily_load",
                        load_time=1705276800) -> DataFrame:
    """Run one whole day into a new, empty warehouse and report every load."""
    return run_day(spark, data_dir, batch_date, job_name, Warehouse(spark), load_time)


def main(arguments: list[str] | None = None) -> None:
    """Run a day as a Spark application and print its report."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("job_name")
    parser.add_argument("batch_date", help="yyyyMMdd")
    parser.add_argument("data_dir", help="folder with the source tables, configurations and specs")
    parser.add_argument("--env", default="prod", help="environment whose tables are written")
    options = parser.parse_args(arguments)
    spark = SparkSession.builder.appName(options.job_name).getOrCreate()
    run_day(spark, options.data_dir, options.batch_date, options.job_name, Warehouse(spark, options.env)).show(1000, False)


if __name__ == "__main__":
    main()
