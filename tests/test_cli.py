"""End-to-end tests of the CLI commands on synthetic input files."""

import shlex

import pytest

from sales_margin.catalog import discover_queries
from sales_margin.cli import DONE, FAILED, INCOMPLETE, main
from sales_margin.jobs.cost_updates import CostLookup
from sales_margin.jobs.incremental import received_sales_table
from sales_margin.jobs.mart import SalesMart
from sales_margin.sources.scratch import unique_name
from tests.helpers import (
    make_timestamp,
    change,
    make_input_df,
    published,
    to_sorted_tuples,
    write_text,
)


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands ``~`` to a temporary directory containing input files."""
    contents = {
        "sales.csv": [
            "VIN,Options_Code,Model_Text,Sales_Price",
            "V1,A,K412,100",
            "v2,B,K412,10",
        ],
        "costs.csv": ["Options_Code,Model,Material_Cost", "A,K412,30"],
        "changes.csv": [
            "change_id,options_code,model,material_cost,withdrawn,effective_at",
            "1,A,K412,35,false,2024-01-01 00:00:00",
        ],
        "manifest.csv": [
            "file_id,delivery_id,dataset,source_name,destination_name",
            f"1,1,sales,{tmp_path}/sales.csv,sales.csv",
            f"2,1,options,{tmp_path}/costs.csv,options.csv",
            f"3,1,mapping,{tmp_path}/absent.csv,mapping.csv",
        ],
    }
    for name, lines in contents.items():
        write_text(tmp_path / name, *lines)
    return lambda command: main(
        [arg.replace("~", str(tmp_path)) for arg in shlex.split(command)]
    )


def test_transform_then_load(spark, run):
    table = unique_name("sales")
    input_args = "--sales ~/sales.csv --costs ~/costs.csv"
    assert run(f"transform {input_args} --output ~/out --fallback-ratio 0.5") == DONE
    assert run(f"load --csv ~/out --table {table}") == DONE
    assert to_sorted_tuples(spark.table(table), "vin", "profit") == [
        ("v1", 70),
        ("v2", 5),
    ]


def test_errors_return_failed_exit_code(run):
    assert (
        run("transform --sales ~/costs.csv --costs ~/costs.csv --output ~/out")
        == FAILED
    )
    assert run("transform --sales ~/sales.csv --costs ~/costs.csv --output ~") == FAILED
    assert run("load --csv ~/absent --table never_made") == FAILED


def test_missing_mapping_marks_landing_incomplete_without_blocking_etl(spark, run):
    table = unique_name("sales")
    assert run("land --manifest ~/manifest.csv --landing ~/landing") == INCOMPLETE
    assert run("salvage --manifest ~/manifest.csv --output ~/salvage") == DONE
    assert (
        run(f"etl --manifest ~/manifest.csv --root ~/etl --table {table} --run-id one")
        == DONE
    )
    assert to_sorted_tuples(spark.table(table), "vin", "profit") == [
        ("v1", 70),
        ("v2", 5.5),
    ]


def test_incremental_commands_update_tables(spark, run, tmp_path):
    sales, costs, changes = (
        f"--{name} ~/{name}.csv" for name in ("sales", "costs", "changes")
    )
    sales = f"{sales} --multi-line"
    changes = f"{changes} --multi-line --strict"
    assert run(f"merge-sales {sales} {costs} --table ~/merged --batch-id 1") == DONE
    assert received_sales_table(spark, f"{tmp_path}/merged").read().count() == 2
    assert run(f"merge-costs {changes} {costs} --table ~/lookup --batch-id 1") == DONE
    assert to_sorted_tuples(CostLookup(spark, f"{tmp_path}/lookup").read()) == [
        ("A", "K412", 35, 1)
    ]
    assert run(f"refresh-months {sales} {costs} --table ~/monthly") == DONE
    assert run(f"reprice {changes} --table ~/monthly --output ~/moved.parquet") == DONE
    assert to_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/moved.parquet"), "new_profit"
    ) == [(65,)]


def test_sales_are_restated_and_loaded_into_a_mart(spark, run, tmp_path):
    input_args = "--sales ~/sales.csv --costs ~/costs.csv"
    assert run(f"restate {input_args} --output ~/restated") == DONE
    restated_df = spark.read.parquet(f"{tmp_path}/restated/kept")
    assert to_sorted_tuples(restated_df, "vin", "cost_source") == [
        ("v1", "sheet"),
        ("v2", "fallback"),
    ]
    write_text(
        tmp_path / "lines.csv",
        "nameplate_code,brand,platform,nameplate_display",
        "K412,B",
    )
    assert (
        run(f"load-mart {input_args} --lines ~/lines.csv --root ~/mart --batch-id 1")
        == DONE
    )
    assert to_sorted_tuples(SalesMart(spark, f"{tmp_path}/mart").read(), "brand") == [
        ("B",),
        ("B",),
    ]


def test_stream_processes_available_data_and_terminates(spark, run, tmp_path):
    make_input_df(
        spark, "cost_changes", [change(1, make_timestamp(), 5.0)]
    ).write.parquet(f"{tmp_path}/inbox")
    assert run("stream costs --inbox ~/inbox --root ~/stream --output ~/out") == DONE
    assert [record[:3] for record in published(tmp_path / "out")[1]] == [
        ("A", "K412", "1")
    ]
    assert run("stream sales --inbox ~/inbox --root ~/other") == FAILED


def test_named_queries_are_listed_and_run(run, awkward_dir, capsys):
    assert run("list") == DONE
    query_names = [line.split()[0] for line in capsys.readouterr().out.splitlines()]
    assert query_names == sorted(discover_queries())
    assert run(f"query duplicate_audit --data {awkward_dir}") == DONE
    assert "duplicates_removed" in capsys.readouterr().out
