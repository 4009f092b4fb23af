"""End-to-end load jobs: raw ingest, curated load, backfill and snapshot merge.

Each job is one Spark plan from source to a single write, followed by
partition registration.  Only metadata reaches the driver: table properties,
specs, written row counts and partition names.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from daybatch.functions.dates import business_day_range, validate_batch_date
from daybatch.operators.columns import audit_columns, conform_schema, stamp_batch
from daybatch.plans.mapping import project, resolve_partition_value
from daybatch.plans.specs import LOAD_MODES, MappingSpec
from daybatch.sinks.tables import (
    DEFAULT_ROWS_PER_FILE,
    TableRef,
    catalog_partitions,
    create_table,
    table_properties,
    table_ref,
    write_partitions,
)
from daybatch.session import new_run_id


@dataclass
class LoadResult:
    """What a load wrote: rows, partitions and per-column conversion losses."""

    table: str
    rows: int
    partitions: list[str]
    lost: dict = field(default_factory=dict)
    rejected: int = 0


@dataclass(frozen=True)
class LoadPolicy:
    pt_key: str
    pt_value: str
    mode: str


def read_policy(spark: SparkSession, table: str, needs_mode: bool = True) -> LoadPolicy:
    """The load policy in a raw table's properties; raises when incomplete or unknown.

    Loads that don't choose rows themselves can do without a mode.
    """
    props = table_properties(spark, table)
    missing = [k for k in ("pt_key", "pt_value", "mode") if k not in props and (needs_mode or k != "mode")]
    if missing:
        raise ValueError(f"{table} lacks load policy properties {missing}")
    if not needs_mode:
        return LoadPolicy(props["pt_key"], props["pt_value"], props.get("mode", "full"))
    if props["mode"] not in LOAD_MODES:
        raise ValueError(f"{table} has unknown load mode {props['mode']!r}")
    return LoadPolicy(props["pt_key"], props["pt_value"], props["mode"])


# Source date expressions that state "business date of an epoch-seconds column"
# in the PostgreSQL and MySQL dialects.
_EPOCH_DATE_PATTERNS = (
    re.compile(r"^\s*to_char\s*\(\s*to_timestamp\s*\(\s*(\w+)\s*\)\s*\+\s*interval\s*'8 hours?'\s*,\s*'yyyymmdd'\s*\)\s*$", re.I),
    re.compile(r"^\s*date_format\s*\(\s*from_unixtime\s*\(\s*(\w+)\s*\+\s*28800\s*\)\s*,\s*'%Y%m%d'\s*\)\s*$", re.I),
)


def change_column_of(date_expr: str) -> str | None:
    """The epoch column a source date expression takes the business date of, if it does."""
    for p in _EPOCH_DATE_PATTERNS:
        m = p.match(date_expr)
        if m:
            return m.group(1)
    return None


def batch_filter(date_expr: str, first: str, last: str) -> Column:
    """Spark predicate selecting rows of batch dates ``first..last`` by a policy's date
    expression: a range on the epoch column (pushed to the scan) or a plain column."""
    col = change_column_of(date_expr)
    if col is not None:
        return business_day_range(col, first, last)
    if re.fullmatch(r"\s*\w+\s*", date_expr):
        c = F.col(date_expr.strip())
        return (c >= first) & (c <= last)
    raise ValueError(f"cannot evaluate source date expression {date_expr!r} outside its database")


def ingest(
    spark: SparkSession,
    source: DataFrame,
    table: str,
    job_name: str,
    batch_date: str,
    load_time=None,
    on_error: str = "null",
    rows_per_file: int = DEFAULT_ROWS_PER_FILE,
    prefiltered: bool = False,
) -> LoadResult:
    """Raw load of one batch date into ``table`` following its load policy.

    ``full`` copies every source row; ``inc`` keeps rows whose source date
    expression equals the batch date (unless the source was already filtered
    at the database, ``prefiltered``).  Rows get audit columns and the batch
    date, are conformed to the table's schema, and replace only partition
    ``batch_date``.  Raises before writing when the policy is incomplete.
    """
    validate_batch_date(batch_date)
    policy = read_policy(spark, table, needs_mode=not prefiltered)
    ref = table_ref(spark, table)
    if policy.mode == "inc" and not prefiltered:
        source = source.where(batch_filter(policy.pt_value, batch_date, batch_date))
    stamped = stamp_batch(source, job_name, batch_date, policy.pt_key, load_time)
    obs = Observation(f"conform_{new_run_id()}")
    conformed = conform_schema(stamped, spark.table(table).schema, on_error, observation=obs)
    written = write_partitions(conformed, ref, [batch_date], rows_per_file=rows_per_file)
    return LoadResult(table, written.rows, [batch_date], _lost(obs))


def backfill(
    spark: SparkSession,
    source: DataFrame,
    table: str,
    job_name: str,
    first: str,
    last: str,
    load_time=None,
    on_error: str = "null",
) -> LoadResult:
    """Load every batch date in ``first..last`` from one scan of the source.

    Each row lands in the partition of its own batch date; partitions in the
    range without rows keep their contents, those outside are untouched.
    Full-mode sources are refused: a database holds no past snapshots.
    """
    from daybatch.functions.dates import batch_dates

    policy = read_policy(spark, table)
    if policy.mode != "inc":
        raise ValueError(f"{table} is loaded in {policy.mode} mode; only incremental sources can be backfilled")
    ref = table_ref(spark, table)
    col = change_column_of(policy.pt_value)
    picked = source.where(batch_filter(policy.pt_value, first, last))
    if col is not None:
        from daybatch.functions.dates import business_date

        pt = business_date(col)
    else:
        pt = F.col(policy.pt_value.strip()).cast("string")
    stamped = stamp_batch(picked, job_name, first, policy.pt_key, load_time).withColumn(policy.pt_key, pt)
    obs = Observation(f"conform_{new_run_id()}")
    conformed = conform_schema(stamped, spark.table(table).schema, on_error, observation=obs)
    dates = batch_dates(first, last)
    written = write_partitions(conformed, ref, dates)
    return LoadResult(table, written.rows, dates, _lost(obs))


def _observed(obs: Observation) -> dict | None:
    """What was counted during a finished write; None where Spark left the counted part out, as it gave no rows."""
    try:
        return obs.get
    except Py4JJavaError:
        return None


def _lost(obs: Observation) -> dict:
    return {k[5:]: int(v or 0) for k, v in (_observed(obs) or {}).items() if k.startswith("lost_") and v}


# ------------------------------------------------------------------ curated loads


def ensure_target(spark: SparkSession, spec: MappingSpec, name: str, location: str, sample: DataFrame) -> TableRef:
    """Create the curated target from the spec's columns if it does not exist."""
    pt_key = spec.target.pt_key
    return create_table(
        spark, name, sample.schema, location, pt_key,
        properties={"primary_key": ",".join(spec.primary_keys), "mode": spec.target.mode or "full"},
    )


def source_partition(source: DataFrame, spec: MappingSpec, batch_date: str) -> DataFrame:
    """The source partition a spec names for the batch date (pruned at the scan)."""
    value = resolve_partition_value(spec.source.pt_value or "", batch_date)
    if value is None:
        raise ValueError(f"cannot resolve source partition expression {spec.source.pt_value!r}")
    return source.where(F.col(spec.source.pt_key) == value)


def target_partition_column(spec: MappingSpec, batch_date: str) -> Column:
    """Target partition value: a literal the spec resolves to, or a per-row expression."""
    expr_text = spec.target.pt_value or spec.target.pt_key
    value = resolve_partition_value(expr_text, batch_date)
    return F.lit(value) if value is not None else F.expr(expr_text).cast("string")


def curate(
    spark: SparkSession,
    spec: MappingSpec,
    source: DataFrame,
    target: str,
    location: str,
    batch_date: str,
    select_partition: bool = True,
    job_name: str | None = None,
    load_time=None,
) -> LoadResult:
    """Raw-to-curated load of one batch date.

    Audit columns that the target declares are stamped with ``job_name`` and
    ``load_time`` when a job name is given.

    Picks the source partition, projects and converts columns in one
    ``select``, creates the target from the spec if missing, and replaces only
    the written partition.  Conversion losses are counted during the write.
    """
    validate_batch_date(batch_date)
    picked = source_partition(source, spec, batch_date) if select_partition else source
    obs = Observation(f"map_{new_run_id()}")
    mapped = project(picked, spec, spec.target.pt_key, target_partition_column(spec, batch_date), obs)
    if job_name is not None:
        mapped = audit_columns(mapped, job_name, load_time).select(mapped.columns)
    ref = ensure_target(spark, spec, target, location, mapped)
    written = write_partitions(mapped, ref, [batch_date])
    return LoadResult(target, written.rows, [batch_date], _lost(obs))


def curate_range(
    spark: SparkSession, spec: MappingSpec, source: DataFrame, target: str, location: str, first: str, last: str
) -> LoadResult:
    """Curated load of every source partition in ``first..last`` from one scan."""
    from daybatch.functions.dates import batch_dates

    picked = source.where(F.col(spec.source.pt_key).between(first, last))
    obs = Observation(f"map_{new_run_id()}")
    mapped = project(picked, spec, spec.target.pt_key, F.col(spec.source.pt_key), obs)
    ref = ensure_target(spark, spec, target, location, mapped)
    dates = batch_dates(first, last)
    written = write_partitions(mapped, ref, dates)
    return LoadResult(target, written.rows, dates, _lost(obs))


def _existing_partitions(spark: SparkSession, table: str) -> list[str]:
    if not spark.catalog.tableExists(table):
        return []
    return sorted(r["value"] for r in catalog_partitions(spark, table).collect())


def snapshot_delta(source: DataFrame, spec: MappingSpec, version_order: list[str], key_cols: list[str]) -> DataFrame:
    """One row per key: the newest row by source partition, then ``version_order``,
    then the whole row (NULL lowest).  Combines map-side, so a hot key costs one
    row per task before the shuffle."""
    from daybatch.operators.versions import latest_per_key

    return latest_per_key(source, key_cols, [spec.source.pt_key, *version_order])


def merge_snapshot(
    spark: SparkSession,
    spec: MappingSpec,
    source: DataFrame,
    target: str,
    location: str,
    batch_date: str,
    version_order: list[str],
) -> LoadResult:
    """Incremental curated merge: the snapshot for ``batch_date``.

    Starts from the newest earlier snapshot partition of the target (empty if
    none), takes the source partitions after it up to ``batch_date``, keeps one
    row per key from them and lets those rows replace snapshot rows with the
    same key; other keys are kept, nothing is deleted.  Rows with a NULL key
    are rejected and counted.  Writes the result as partition ``batch_date``;
    earlier snapshot partitions stay.  Re-running a date gives the same result.
    """
    validate_batch_date(batch_date)
    pt_key = spec.source.pt_key
    keys_src = [c.source_name for c in spec.columns if c.is_primary]
    keys_tgt = spec.primary_keys
    if not keys_src:
        raise ValueError("an incremental merge needs a primary key in the spec")
    earlier = [p for p in _existing_partitions(spark, target) if p < batch_date]
    window = source.where(F.col(pt_key) <= batch_date)
    if earlier:
        window = window.where(F.col(pt_key) > earlier[-1])
    null_key = F.lit(False)
    for k in keys_src:
        null_key = null_key | F.col(k).isNull()
    rejected = Observation(f"rejected_{new_run_id()}")
    counted = window.observe(rejected, F.count(F.when(null_key, 1)).alias("rejected"))
    delta = snapshot_delta(counted, spec, version_order, keys_src)
    obs = Observation(f"map_{new_run_id()}")
    mapped_delta = project(delta, spec, spec.target.pt_key, F.lit(batch_date), obs)
    if earlier:
        previous = spark.table(target).where(F.col(spec.target.pt_key) == earlier[-1])
        kept = previous.join(mapped_delta.select(*keys_tgt), keys_tgt, "left_anti").withColumn(
            spec.target.pt_key, F.lit(batch_date)
        )
        snapshot = kept.unionByName(mapped_delta)
    else:
        snapshot = mapped_delta
    ref = ensure_target(spark, spec, target, location, snapshot)
    written = write_partitions(snapshot, ref, [batch_date])
    counts = _observed(rejected)
    without_key = window.where(null_key).count() if counts is None else int(counts.get("rejected") or 0)
    return LoadResult(target, written.rows, [batch_date], _lost(obs), without_key)
