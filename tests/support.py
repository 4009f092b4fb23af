"""Helpers shared by the tests: a local session and result comparison with DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SOURCE_TABLES = (
    "oms_products", "ods_product_log", "oms_orders", "oms_order_lines", "oms_shops", "landed_files", "landed_json_files",
    "load_configs", "mapping_specs", "target_properties",
)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in SOURCE_TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _spark_comparable(df: DataFrame) -> DataFrame:
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            c = F.unix_micros(c.cast("timestamp"))
        elif isinstance(f.dataType, T.DateType):
            c = F.unix_date(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def _norm(v, ndigits):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).normalize() if v == v else v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, ndigits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, ndigits) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return int((v - dt.datetime(1970, 1, 1)).total_seconds() * 1_000_000)
    if isinstance(v, dt.date):
        return (v - dt.date(1970, 1, 1)).days
    if isinstance(v, int):
        return decimal.Decimal(v).normalize()
    return v


def spark_rows(df: DataFrame, ndigits: int = 6) -> Counter:
    return Counter(tuple(_norm(x, ndigits) for x in r) for r in _spark_comparable(df).collect())


def duck_rows(con, sql: str, ndigits: int = 6) -> tuple[list[str], Counter]:
    described = con.execute(f"DESCRIBE {sql}").fetchall()
    parts = []
    for name, dtype, *_ in described:
        q = '"' + name.replace('"', '""') + '"'
        if dtype.startswith("TIMESTAMP"):
            parts.append(f"epoch_us({q}) AS {q}")
        elif dtype == "DATE":
            parts.append(f"CAST({q} - DATE '1970-01-01' AS BIGINT) AS {q}")
        else:
            parts.append(q)
    rel = con.execute(f"SELECT {', '.join(parts)} FROM ({sql}) __q")
    names = [d[0] for d in rel.description]
    rows = rel.fetchall()
    return names, Counter(tuple(_norm(x, ndigits) for x in r) for r in rows)


def assert_same(df: DataFrame, con, sql: str, ndigits: int = 6) -> None:
    names, expected = duck_rows(con, sql, ndigits)
    assert [n.lower() for n in df.columns] == [n.lower() for n in names], (df.columns, names)
    got = spark_rows(df, ndigits)
    if got != expected:
        missing = list((expected - got).items())[:5]
        extra = list((got - expected).items())[:5]
        raise AssertionError(f"rows differ: {sum((expected-got).values())} missing e.g. {missing}; "
                             f"{sum((got-expected).values())} extra e.g. {extra}")
