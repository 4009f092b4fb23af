"""Mapping specs and load configurations: validation and parsing."""

from __future__ import annotations

import pytest
from daybatch.plans.specs import parse_load_config, parse_mapping_spec, validate_mapping_specs
from daybatch.sources.tables import read_table


def test_spec_validation_reasons(spark, small_dir):
    got = {r["spec_name"]: (r["valid"], r["reason"], list(r["primary_keys"]), r["n_columns"])
           for r in validate_mapping_specs(read_table(spark, small_dir, "mapping_specs")).collect()}
    assert got["curated_products_daily"] == (True, None, ["product_id"], 37)
    assert got["curated_order_lines"] == (True, None, ["line_id"], 9)
    assert got["curated_orders_bad_type"][1] == "unknown_type"
    assert got["curated_lines_dup_target"][1] == "duplicate_target"
    assert got["curated_products_no_key"][:3] == (False, "no_primary_key", [])
    assert got["curated_broken_json"] == (False, "bad_json", [], None)


def test_parse_spec_accepts_both_partition_spellings(spark, small_dir):
    bodies = {r["spec_name"]: r["body"] for r in read_table(spark, small_dir, "mapping_specs").collect()}
    orders = parse_mapping_spec(bodies["curated_orders"])
    lines = parse_mapping_spec(bodies["curated_order_lines"])
    assert orders.source.pt_value and lines.source.pt_value
    assert lines.primary_keys == ["line_id"]
    with pytest.raises(ValueError):
        parse_mapping_spec(bodies["curated_orders_bad_type"])
    with pytest.raises(ValueError):
        parse_mapping_spec(bodies["curated_broken_json"])


def test_load_config_parsing(spark, small_dir):
    bodies = {r["config_name"]: r["body"] for r in read_table(spark, small_dir, "load_configs").collect()}
    cfg = parse_load_config(bodies["raw_oms_orders"])
    assert (cfg.source_type, cfg.source_kind, cfg.target_table) == ("postgresql", "database", "raw.oms_orders")
    assert parse_load_config(bodies["raw_store_stock"]).file_options["file_type"] == "csv"
    for bad in ("raw_truncated", "raw_no_target", "raw_price_feed", "raw_bad_table_name"):
        with pytest.raises(ValueError):
            parse_load_config(bodies[bad])
