"""Loads by configuration from files that the tests write, and the queries that databases get."""

from __future__ import annotations

import json
from decimal import Decimal

import pytest

from daybatch.jobs.raw import raw_schema
from daybatch.plans.sources import Stores, load_sources
from daybatch.sinks.tables import Warehouse, catalog_partitions, create_table

COLUMNS = "id bigint, note string, price decimal(20,3)"
#: Texts that loads tend to change, made up for the test.
ROWS = [(1, ' outer spaces, "quotes" ', Decimal("0.100")), (2, "two\nlines; a|b\\", Decimal("12345678901234567.891")), (3, "", None), (4, None, Decimal("-1.000"))]


def _config(name, target, kind="oss", folder="in", **options):
    source = {"table_name": name, "vault_folder": folder, "para": options}
    return json.dumps({"source_type": kind, "source_table": source, "target_table": {"table_name": target}})


@pytest.fixture(scope="module")
def loaded(spark):
    wh = Warehouse(spark)
    root = f"{wh.root}/in/{wh.env}"
    rows = spark.createDataFrame(ROWS, COLUMNS).coalesce(1)
    csv = {"sep": ";", "quote": "'", "escape": "'", "nullValue": "-", "lineSep": "\n", "encoding": "UTF-16LE"}
    kept = {"header": "true", "quoteAll": "true", "emptyValue": "", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    for day, table in (("20240115", rows), ("20240116", rows.limit(1))):
        table.write.options(**csv, **kept).csv(f"{root}/deep/notes_{day}.csv")
        table.write.json(f"{root}/notes_{day}.json")
        table.select("price", "id", "note").write.parquet(f"{root}/notes_{day}.parquet")
    configs = [
        ("as_csv", _config("deep/notes_{execution_date}.csv", "raw.as_csv", file_type="CSV", multiLine=True, **csv)),
        ("as_json", _config("notes_{execution_date}.json", "raw.as_json", " OSS ", file_type="json")),
        ("as_parquet", _config("notes_{execution_date}.parquet", "raw.as_parquet", file_type="parquet")),
        ("no_file", _config("other_{execution_date}.csv", "raw.as_csv", file_type="csv")),
        ("no_store", _config("notes.json", "raw.as_json", folder="elsewhere", file_type="json")),
        ("no_table", _config("notes.json", "raw.unknown", file_type="json")),
        ("not_json", "{"),
    ]
    wh.ensure_database("raw.notes")
    for kind in ("csv", "json", "parquet"):
        name = f"raw.as_{kind}"
        schema = raw_schema(spark.createDataFrame([], COLUMNS).schema, "day")
        create_table(spark, wh.table_id(name), schema, wh.location(name), "day", {"pt_key": "day", "pt_value": "day"})
    table = spark.createDataFrame(configs, "config_name string, body string")
    reports = {
        day: {r["config_name"]: r for r in load_sources(spark, table, Stores(folders={"in": root}), "job", day, wh.table_id).collect()}
        for day in ("20240115", "20240116")
    }
    return wh, reports


@pytest.mark.parametrize("kind", ["csv", "json", "parquet"])
def test_files_of_any_format_load_exactly(spark, loaded, kind):
    wh, reports = loaded
    table = wh.table_id(f"raw.as_{kind}")
    found = spark.table(table).where("day = '20240115' AND hive_create_by = 'job'").select("id", "note", "price")
    assert sorted(map(tuple, found.collect())) == ROWS
    assert [reports[d][f"as_{kind}"]["rows_written"] for d in ("20240115", "20240116")] == [4, 1]
    assert sorted(r["value"] for r in catalog_partitions(spark, table).collect()) == ["20240115", "20240116"]


def test_a_fault_stops_only_its_own_load(loaded):
    report = loaded[1]["20240115"]
    assert report["no_file"]["status"].startswith("failed: ") and report["no_store"]["status"].startswith("failed: no file store")
    assert report["no_table"]["status"] == "rejected: missing_property" and report["not_json"]["status"] == "rejected: bad_json"
