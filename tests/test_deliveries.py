"""Tests for landing, end-to-end runs, restarts and bad-record handling on synthetic deliveries."""

from dataclasses import replace

import pytest
from sales_margin.jobs.salvage import load_with_schema_evolution, quarantine
from sales_margin.sources.scratch import unique_name
from tests.helpers import (
    make_delivery_dfs,
    get_file_mtimes,
    to_sorted_tuples,
    write_text,
)

SALES = "VIN,Options_Code,Model_Text,Sales_Price"
COSTS_HEADER = "Options_Code,Model,Material_Cost"


def make_delivery(delivery_id, *sales_lines, cost=30):
    return [
        (delivery_id, "sales", SALES, *sales_lines),
        (delivery_id, "options", COSTS_HEADER, f"A,K412,{cost}"),
    ]


def test_quarantine_rejects_bad_lines_and_keeps_valid_ones(spark, folder):
    lines = [
        "v1,A,K412,1",
        'v2,"A,K412,2',
        "v3,A",
        "",
        "v4,A,K412,4,4",
        "v5,A,K412,tbc",
    ]
    delivery_dfs = make_delivery_dfs(
        spark, *make_delivery(1, *lines), (2, "sales", "VIN", "v6")
    )
    result = quarantine(*delivery_dfs, folder)
    assert (result.accepted_count, result.rejected_count) == (3, 4)
    assert [
        reason for _, reason in to_sorted_tuples(result.rejected, "line_id", "reason")
    ] == [
        "broken_quoting",
        "too_many_fields",
        "bad_amount",
        "missing_column",
    ]
    sales_df, costs_df = (
        spark.read.parquet(f"{folder}/{name}") for name in ("sales", "options")
    )
    assert to_sorted_tuples(sales_df, "vin", "sales_price") == [
        ("v1", 1.0),
        ("v3", None),
    ]
    assert to_sorted_tuples(costs_df, "material_cost") == [(30.0,)]


def test_schema_evolution_adds_columns_without_rewriting_files(spark, folder):
    table_name = unique_name("drifting")
    load_with_schema_evolution(
        *make_delivery_dfs(spark, (1, "sales", "VIN,Old", "v1,x")), table_name, folder
    )
    original_mtimes = get_file_mtimes(folder)
    load_with_schema_evolution(
        *make_delivery_dfs(spark, (2, "sales", "New,vin,VIN", "y,v2,z")),
        table_name,
        folder,
    )
    assert original_mtimes.items() < get_file_mtimes(folder).items()
    assert to_sorted_tuples(spark.table(table_name), "vin", "old", "new") == [
        ("v1", "x", None),
        ("v2", None, "y"),
    ]
