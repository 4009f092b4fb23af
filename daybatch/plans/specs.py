"""Load configurations, load policies and mapping specs.

Three kinds of metadata drive the loads:

* a raw-load configuration names the source (database table or file pattern),
  its type and the raw target table;
* the raw target's table properties hold its load policy: partition column
  (``pt_key``), source date expression (``pt_value``) and mode (``full``/``inc``);
* a mapping spec lists, in order, how each curated column is computed from a
  raw column or SQL expression and which columns form the primary key.

Validation runs as Spark jobs over the tables that hold this metadata, so a
catalog of thousands of specs is checked in parallel.  A single spec used by a
load is parsed on the driver into a small dataclass.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daybatch.functions.text import strip_ws

DATABASE_TYPES = ("postgresql", "mysql")
FILE_TYPES = ("oss",)
LOAD_MODES = ("full", "inc")
POLICY_KEYS = ("pt_key", "pt_value", "mode")

# SQL type names a mapping spec may use: Spark's primitive type names and decimal(p,s).
SQL_TYPE_PATTERN = (
    r"(?i)^\s*(tinyint|smallint|int|integer|bigint|long|short|byte|float|real|double|string|boolean|date"
    r"|timestamp|timestamp_ntz|timestamp_ltz|binary|decimal|numeric|dec"
    r"|(decimal|numeric|dec)\s*\(\s*[0-9]+\s*(,\s*[0-9]+\s*)?\)"
    r"|(varchar|char)\s*\(\s*[0-9]+\s*\))\s*$"
)
TWO_PART_NAME = r"^[^.]+\.[^.]+$"


# ---------------------------------------------------------------- load policy


def load_policies(properties: DataFrame) -> DataFrame:
    """One row per table: its load policy read from (table_name, prop_key, prop_value) rows.

    A key present more than once gives NULL and marks the policy incomplete.
    """
    aggs = []
    for key in POLICY_KEYS:
        aggs.append(F.count(F.when(F.col("prop_key") == key, 1)).alias(f"__n_{key}"))
        aggs.append(F.max(F.when(F.col("prop_key") == key, F.col("prop_value"))).alias(f"__v_{key}"))
    grouped = properties.groupBy("table_name").agg(*aggs)
    complete = (F.col("__n_pt_key") == 1) & (F.col("__n_pt_value") == 1) & (F.col("__n_mode") == 1)
    return grouped.select(
        "table_name",
        *[F.when(F.col(f"__n_{k}") == 1, F.col(f"__v_{k}")).alias(k) for k in POLICY_KEYS],
        complete.alias("complete"),
    )


# ---------------------------------------------------------------- load configs

_CONFIG_SCHEMA = T.StructType(
    [
        T.StructField("source_type", T.StringType()),
        T.StructField(
            "source_table",
            T.StructType(
                [
                    T.StructField("table_name", T.StringType()),
                    T.StructField("vault_folder", T.StringType()),
                    T.StructField("para", T.MapType(T.StringType(), T.StringType())),
                ]
            ),
        ),
        T.StructField("target_table", T.StructType([T.StructField("table_name", T.StringType())])),
    ]
)


def is_json_object(body: Column) -> Column:
    """True when text is a valid JSON object."""
    return F.json_object_keys(body).isNotNull()


def validate_load_configs(configs: DataFrame, properties: DataFrame, keep: Sequence[str] = ("config_name",),
                          files_need_mode: bool = True) -> DataFrame:
    """First problem that would stop each raw-load configuration, or NULL.

    The columns in ``keep`` come first.  File loads always replace the batch's
    partition, so a caller that runs only those can do without a load mode.
    """
    parsed = configs.select(
        *keep, is_json_object(F.col("body")).alias("ok_json"), F.from_json("body", _CONFIG_SCHEMA).alias("c")
    )
    stype = F.lower(strip_ws(F.col("c.source_type")))
    kind = F.when(~F.col("ok_json"), None).when(stype.isin(*DATABASE_TYPES), "database").when(
        stype.isin(*FILE_TYPES), "file"
    )
    target = F.col("c.target_table.table_name")
    policy = properties.groupBy("table_name").agg(
        *[F.count(F.when(F.col("prop_key") == k, 1)).alias(f"n_{k}") for k in POLICY_KEYS],
        F.count(F.when((F.col("prop_key") == "mode") & ~F.col("prop_value").isin(*LOAD_MODES), 1)).alias("bad_mode"),
    )
    joined = parsed.select(*keep, "ok_json", kind.alias("source_kind"), target.alias("target"),
                           F.col("c.source_table.table_name").alias("source")).join(
        policy, F.col("target") == F.col("table_name"), "left"
    )
    bad_name = ~F.coalesce(F.col("target").rlike(TWO_PART_NAME), F.lit(False)) | (
        (F.col("source_kind") == "database") & ~F.coalesce(F.col("source").rlike(TWO_PART_NAME), F.lit(False))
    )
    no_mode = (F.col("n_mode") == 0) & (F.lit(files_need_mode) | (F.col("source_kind") == "database"))
    missing_prop = F.coalesce((F.col("n_pt_key") == 0) | (F.col("n_pt_value") == 0) | no_mode, F.lit(True))
    reason = (
        F.when(~F.col("ok_json"), "bad_json")
        .when(F.col("target").isNull(), "missing_target")
        .when(F.col("source_kind").isNull(), "unknown_source_type")
        .when(bad_name, "bad_table_name")
        .when(missing_prop, "missing_property")
        .when((F.col("source_kind") == "database") & (F.col("bad_mode") > 0), "unknown_mode")
    )
    return joined.select(*keep, reason.isNull().alias("valid"), reason.alias("reason"), "source_kind")


# ---------------------------------------------------------------- mapping specs

_SIDE = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("table_location", T.StringType()),
        T.StructField("pt_key", T.StringType()),
        T.StructField("pt_vaule", T.StringType()),
        T.StructField("pt_value", T.StringType()),
        T.StructField("mode", T.StringType()),
    ]
)
_ENTRY = T.StructType(
    [
        T.StructField("source_name", T.StringType()),
        T.StructField("source_type", T.StringType()),
        T.StructField("target_name", T.StringType()),
        T.StructField("target_type", T.StringType()),
        T.StructField("is_primary", T.StringType()),
    ]
)
_SPEC_SCHEMA = T.StructType(
    [
        T.StructField("source_table", _SIDE),
        T.StructField("target_table", _SIDE),
        T.StructField("schema", T.ArrayType(_ENTRY)),
    ]
)


def validate_mapping_specs(specs: DataFrame) -> DataFrame:
    """First problem of each mapping spec, its primary-key columns and entry count."""
    parsed = specs.select("spec_name", is_json_object(F.col("body")).alias("ok"), F.from_json("body", _SPEC_SCHEMA).alias("s"))
    entries = F.coalesce(F.col("s.schema"), F.array().cast(T.ArrayType(_ENTRY)))

    def side_missing_table(side: str) -> Column:
        return F.col(f"s.{side}.table_name").isNull()

    def side_missing_pt(side: str) -> Column:
        return F.col(f"s.{side}.pt_key").isNull() | (
            F.col(f"s.{side}.pt_vaule").isNull() & F.col(f"s.{side}.pt_value").isNull()
        )

    def type_ok(c: Column) -> Column:
        return F.coalesce(c.rlike(SQL_TYPE_PATTERN), F.lit(False))

    unknown_type = F.exists(entries, lambda e: ~type_ok(e["source_type"]) | ~type_ok(e["target_type"]))
    lowered = F.transform(entries, lambda e: F.lower(e["target_name"]))
    duplicate = F.size(F.array_distinct(lowered)) < F.size(lowered)
    missing_flag = F.exists(entries, lambda e: e["is_primary"].isNull())

    def is_primary(e: Column) -> Column:
        return F.coalesce(F.lower(e["is_primary"]) == "true", F.lit(False))

    no_key = ~F.exists(entries, is_primary)
    reason = (
        F.when(~F.col("ok"), "bad_json")
        .when(side_missing_table("source_table") | side_missing_table("target_table"), "missing_table")
        .when(side_missing_pt("source_table") | side_missing_pt("target_table"), "missing_partition_key")
        .when(unknown_type, "unknown_type")
        .when(duplicate, "duplicate_target")
        .when(missing_flag, "missing_primary_flag")
        .when(no_key, "no_primary_key")
    )
    keys = F.when(F.col("ok"), F.transform(F.filter(entries, is_primary), lambda e: e["target_name"])).otherwise(
        F.array().cast("array<string>")
    )
    return parsed.select(
        "spec_name",
        reason.isNull().alias("valid"),
        reason.alias("reason"),
        keys.alias("primary_keys"),
        F.when(F.col("ok"), F.size(entries)).cast("int").alias("n_columns"),
    )


# ---------------------------------------------------------------- parsed specs for loads


@dataclass(frozen=True)
class ColumnMapping:
    source_name: str
    source_type: str
    target_name: str
    target_type: str
    is_primary: bool


@dataclass(frozen=True)
class TableSide:
    table_name: str
    table_location: str | None
    pt_key: str
    pt_value: str | None
    mode: str | None


@dataclass(frozen=True)
class MappingSpec:
    source: TableSide
    target: TableSide
    columns: tuple[ColumnMapping, ...] = field(default_factory=tuple)

    @property
    def primary_keys(self) -> list[str]:
        return [c.target_name for c in self.columns if c.is_primary]


def _flag(value) -> bool:
    if isinstance(value, bool):
        return value
    if isinstance(value, str):
        return value.strip().lower() == "true"
    return False


def _side(d: dict, what: str) -> TableSide:
    if not isinstance(d, dict) or not d.get("table_name"):
        raise ValueError(f"mapping spec {what} lacks table_name")
    if not d.get("pt_key"):
        raise ValueError(f"mapping spec {what} lacks pt_key")
    # Both spellings of the partition-value key are accepted.
    pt_value = d.get("pt_vaule", d.get("pt_value"))
    return TableSide(d["table_name"], d.get("table_location"), d["pt_key"], pt_value, d.get("mode"))


def parse_mapping_spec(body: str | dict) -> MappingSpec:
    """Parse and check one mapping spec; raise ValueError on the first problem."""
    data = json.loads(body) if isinstance(body, str) else body
    if not isinstance(data, dict):
        raise ValueError("mapping spec is not a JSON object")
    source = _side(data.get("source_table"), "source_table")
    target = _side(data.get("target_table"), "target_table")
    entries = []
    seen = set()
    for e in data.get("schema") or []:
        for k in ("source_name", "source_type", "target_name", "target_type"):
            if not e.get(k):
                raise ValueError(f"mapping entry lacks {k}: {e}")
        for k in ("source_type", "target_type"):
            if not re.match(SQL_TYPE_PATTERN, e[k]):
                raise ValueError(f"unknown type {e[k]!r} in mapping entry {e['target_name']}")
        low = e["target_name"].lower()
        if low in seen:
            raise ValueError(f"duplicate target column {e['target_name']}")
        seen.add(low)
        entries.append(
            ColumnMapping(e["source_name"], e["source_type"], e["target_name"], e["target_type"], _flag(e.get("is_primary")))
        )
    if not entries:
        raise ValueError("mapping spec has no columns")
    return MappingSpec(source, target, tuple(entries))


@dataclass(frozen=True)
class LoadConfig:
    source_type: str
    source_table: str
    target_table: str
    file_options: dict
    vault_folder: str | None = None

    @property
    def source_kind(self) -> str:
        return "database" if self.source_type in DATABASE_TYPES else "file"


def parse_load_config(body: str | dict) -> LoadConfig:
    """Parse and check one raw-load configuration; raise ValueError when unusable."""
    data = json.loads(body) if isinstance(body, str) else body
    if not isinstance(data, dict):
        raise ValueError("load config is not a JSON object")
    target = (data.get("target_table") or {}).get("table_name")
    if not target:
        raise ValueError("load config lacks target_table.table_name")
    stype = str(data.get("source_type", "")).strip().lower()
    if stype not in DATABASE_TYPES + FILE_TYPES:
        raise ValueError(f"unknown source type {data.get('source_type')!r}")
    source = (data.get("source_table") or {}).get("table_name")
    if not source:
        raise ValueError("load config lacks source_table.table_name")
    if not re.match(TWO_PART_NAME, target) or (stype in DATABASE_TYPES and not re.match(TWO_PART_NAME, source)):
        raise ValueError("table names must be schema.table")
    para = dict(data["source_table"].get("para") or {})
    return LoadConfig(stype, source, target, para, data["source_table"].get("vault_folder"))
