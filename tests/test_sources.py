"""Tests for reading and writing files and stored tables. All file contents are synthetic."""

import csv
import gzip
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sales_margin import first_costs
from sales_margin.schemas import MissingColumnError
from sales_margin.session import using_settings
from sales_margin.sources import scratch
from sales_margin.sources.files import exists
from sales_margin.sources.inputs import read_cost_sheet, read_sales
from sales_margin.sources.tables import write_table
from tests.helpers import make_timestamp, to_sorted_tuples, write_text

SMALL_SPLIT_SETTINGS = {"spark.sql.files.maxPartitionBytes": "4096"}
HEADER = "VIN,Options_Code,Model_Text,Sales_Price"


def test_csv_columns_resolve_by_name_and_codes_remain_strings(spark, tmp_path):
    path = write_text(
        tmp_path / "sales.csv",
        "\ufeffSales_Price,Trim.Level,Options_Code,VIN,Model_Text,Sold_At",
        ' 1e2 ,"19"" wheels, black",047D, V1 ,None,2024-01-01 00:00:00',
        "NA,007,0085",
    )
    sales_df = read_sales(spark, path)
    assert sales_df.columns[:2] == ["sales_price", "Trim.Level"]
    assert to_sorted_tuples(sales_df) == [
        (None, "007", "0085", None, None, None),
        (100.0, '19" wheels, black', "047D", " V1 ", None, make_timestamp()),
    ]


def test_multi_line_option_reads_quoted_line_breaks(spark, tmp_path):
    path = write_text(tmp_path / "sales.csv", HEADER, 'v1,A,"two', 'lines",5')
    assert to_sorted_tuples(read_sales(spark, path, multi_line=True)) == [
        ("v1", "A", "two\nlines", 5.0)
    ]


@pytest.mark.parametrize(
    ("line", "options", "complaint"),
    [
        ("v1,A,K412,tbc", {}, "not a number"),
        ("v1,A,K412,5,6", {"strict": True}, "MALFORMED"),
    ],
)
def test_malformed_lines_raise_on_read(spark, tmp_path, line, options, complaint):
    with pytest.raises(Exception, match=complaint):
        read_sales(
            spark, write_text(tmp_path / "sales.csv", HEADER, line), **options
        ).collect()


def test_error_lists_missing_required_columns(spark, tmp_path):
    with pytest.raises(MissingColumnError, match="model, material_cost"):
        read_cost_sheet(spark, write_text(tmp_path / "costs.csv", "Options_Code,Cost"))


def test_first_costs_follows_file_order_across_input_splits(spark, tmp_path):
    for name, start in (("a.csv", 0), ("b.csv", 3000)):
        lines = (f"O{i // 700},K412,{i}" for i in range(start, start + 3000))
        write_text(tmp_path / name, "Options_Code,Model,Material_Cost", *lines)
    with using_settings(spark, SMALL_SPLIT_SETTINGS):
        lookup_df = first_costs(read_cost_sheet(spark, str(tmp_path)))
        assert to_sorted_tuples(lookup_df, "material_cost") == [
            (cost,) for cost in range(0, 6000, 700)
        ]


@pytest.mark.parametrize("multi_line", [False, True])
def test_empty_file_raises_missing_column_error(spark, tmp_path, multi_line):
    with pytest.raises(MissingColumnError):
        read_sales(spark, write_text(tmp_path / "sales.csv"), multi_line=multi_line)


def test_iteration_checkpointer_keeps_only_latest_checkpoint(spark):
    checkpointer = scratch.IterationCheckpointer()
    first_df = checkpointer.store(spark.range(1))
    second_df = checkpointer.store(first_df.select(first_df.id + 1))
    assert to_sorted_tuples(second_df) == [(1,)] and not any(
        exists(spark, path) for path in first_df.inputFiles()
    )


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    file_names_df = scratch.store(spark.range(1)).select(F.input_file_name())
    assert spark.conf.get("spark.checkpoint.dir") in file_names_df.first()[0]


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(SimpleNamespace(sparkContext=spark_context, conf={}))
