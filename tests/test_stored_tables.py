"""Tests that incremental jobs update stored tables and leave unaffected data unchanged."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from sales_margin.jobs.cost_updates import CostLookup, reprice
from sales_margin.jobs.incremental import (
    merge_batches,
    received_sales_table,
    refresh_months,
)
from sales_margin.jobs.mart import DIMENSIONS, SalesMart, sales_mart_load
from sales_margin.sources.monthly_table import MonthlyTable
from tests.helpers import (
    assert_same_table,
    make_timestamp,
    change,
    get_file_mtimes,
    make_input_df,
    make_sale,
    make_sales_df,
    make_cost_sheet_df,
    corrupt_files,
    run_reference_sql,
    to_sorted_tuples,
)

JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))


@pytest.fixture
def sheet(spark):
    return make_cost_sheet_df(spark, ("A", "K412", 100), ("B", "K412", 200))


def with_failing_column(df, column):
    """Replace the column with an expression that fails any job that reads it."""
    return df.withColumn(
        column, F.when(F.col(column) == "", "").otherwise(F.raise_error(column))
    )


def test_merge_resumes_after_failure_and_inserts_each_sale_once(spark, folder, sheet):
    def make_batch(received_on, *sales):
        return make_sales_df(
            spark, *({**sale, "received_on": received_on} for sale in sales)
        )

    undated_sale = make_sale(sold_at=None, dealer_id=None)
    first_df = make_batch(JANUARY, make_sale(), undated_sale, undated_sale)
    second_df = make_batch(
        MARCH,
        make_sale(vin=" V1"),
        undated_sale,
        make_sale(vin="v2", sold_at=make_timestamp(50)),
    )
    table = received_sales_table(spark, folder)
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        merge_batches(
            table, [first_df, with_failing_column(second_df, "option_desc")], sheet
        )
    assert table.read().count() == 2

    assert merge_batches(table, [first_df, second_df, second_df], sheet) == [0, 1, 0]
    assert to_sorted_tuples(table.read(), "vin", "first_received_on") == [
        ("v1", JANUARY),
        ("v1", JANUARY),
        ("v2", MARCH),
    ]


@pytest.fixture
def monthly(spark, tmp_path, sheet):
    table = MonthlyTable(spark, str(tmp_path / "sales"))
    sales = [
        make_sale(),
        make_sale(sold_at=make_timestamp(31), options_code="B"),
        make_sale(sold_at=None),
    ]
    refresh_months(table, make_sales_df(spark, *sales), sheet)
    return table


def test_refresh_rewrites_only_partitions_with_new_rows(spark, monthly, sheet):
    january_mtimes = get_file_mtimes(f"{monthly.path}/sale_month={JANUARY}")
    incoming_df = make_sales_df(
        spark,
        *(make_sale(vin="V1"), make_sale(vin="unknown"), make_sale(sales_price=0.0)),
        *(
            make_sale(vin="v2", sold_at=timestamp)
            for timestamp in (make_timestamp(40), make_timestamp(70), None)
        ),
    )
    assert refresh_months(monthly, incoming_df, sheet) == [None, FEBRUARY, MARCH]
    assert (
        january_mtimes
        and get_file_mtimes(f"{monthly.path}/sale_month={JANUARY}") == january_mtimes
    )
    counts_df = monthly.read().groupBy("sale_month").count()
    assert to_sorted_tuples(counts_df) == [
        (None, 2),
        (JANUARY, 1),
        (FEBRUARY, 2),
        (MARCH, 1),
    ]

    table_mtimes = get_file_mtimes(monthly.path)
    assert refresh_months(monthly, incoming_df, sheet) == []
    assert get_file_mtimes(monthly.path) == table_mtimes


def test_interrupted_partition_swap_is_completed_by_next_job(
    spark, monthly, sheet, monkeypatch
):
    def fail_during_swap(table, staged):
        corrupt_files(get_file_mtimes(f"{table.path}/sale_month={JANUARY}"))
        raise OSError("the machine went away")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(MonthlyTable, "_swap_in", fail_during_swap)
        refresh_months(monthly, make_sales_df(spark, make_sale(vin="v2")), sheet)
    assert (
        refresh_months(monthly, make_sales_df(spark, make_sale(vin="v2")), sheet) == []
    )
    assert to_sorted_tuples(monthly.read_months([JANUARY]), "vin") == [("v1",), ("v2",)]
    assert spark.read.parquet(monthly.path).count() == 4


def test_merge_reads_only_month_partitions_of_incoming_rows(spark, folder, sheet):
    table = received_sales_table(spark, folder)
    existing_sales = [make_sale(sold_at=make_timestamp(day)) for day in (0, 40, 70)]
    merge_batches(table, [make_sales_df(spark, *existing_sales)], sheet)
    corrupt_files(get_file_mtimes(f"{folder}/batch_id=0/sale_month={FEBRUARY}"))
    incoming_df = make_sales_df(
        spark,
        existing_sales[0],
        existing_sales[2],
        make_sale(sold_at=make_timestamp(71)),
    )
    assert merge_batches(table, [incoming_df], sheet, first_id=1) == [1]


def test_mart_preserves_surrogate_keys_and_stores_each_sale_once(spark, folder, sheet):
    mart = SalesMart(spark, folder)
    vehicle_lines_df = make_input_df(spark, "vehicle_lines", [])
    initial_sales = [
        make_sale(vin="v5"),
        make_sale(vin=" ", options_code=None, model_text=None),
    ]
    assert (
        mart.load(0, make_sales_df(spark, *initial_sales), sheet, vehicle_lines_df) == 2
    )
    initial_mart_rows = to_sorted_tuples(mart.read())
    second_batch_df = make_sales_df(
        spark, *initial_sales, make_sale(vin="v0", options_code=None)
    )
    assert [
        mart.load(1, second_batch_df, sheet, vehicle_lines_df) for _ in range(2)
    ] == [1, 0]
    assert set(initial_mart_rows) < set(to_sorted_tuples(mart.read()))
    assert [mart.dimension(name).read().count() for name in DIMENSIONS] == [3, 2, 2]

    mart.dimension("option").append(9, mart.dimension("option").read())
    with pytest.raises(RuntimeError, match="one row in each dimension"):
        mart.load(2, make_sales_df(spark, make_sale(vin="v9")), sheet, vehicle_lines_df)
    assert mart.facts.read().count() == 3


def test_mart_matches_enriched_sales_with_one_key_per_dimension_member(
    spark, awkward_dir
):
    actual = sales_mart_load(spark, awkward_dir).toArrow()
    key_columns = [f"{name}_key" for name in DIMENSIONS]
    expected = run_reference_sql("enrich_vehicle_line", awkward_dir).drop_columns(
        "mapped"
    )
    assert_same_table(actual.drop_columns(key_columns), expected)
    for key_column, natural_key_column in zip(key_columns, DIMENSIONS.values()):
        surrogate_keys, natural_keys = zip(
            *set(to_sorted_tuples(actual, key_column, natural_key_column))
        )
        assert None not in surrogate_keys and len(set(surrogate_keys)) == len(
            set(natural_keys)
        ) == len(surrogate_keys)


def test_reprice_updates_only_changed_rows_and_is_idempotent(spark, monthly):
    february_mtimes = get_file_mtimes(f"{monthly.path}/sale_month={FEBRUARY}")
    changes = [
        change(1, make_timestamp(5), 150.0),
        change(2, make_timestamp(5), 200.000001, options_code="B"),
    ]
    changes_df = make_input_df(spark, "cost_changes", changes)
    assert (
        to_sorted_tuples(reprice(monthly, changes_df), "old_cost", "new_cost")
        == [(100, 150)] * 2
    )
    assert to_sorted_tuples(monthly.read(), "production_cost", "profit") == [
        (150, 850)
    ] * 2 + [(200, 800)]
    assert (
        february_mtimes
        and get_file_mtimes(f"{monthly.path}/sale_month={FEBRUARY}") == february_mtimes
    )

    table_mtimes = get_file_mtimes(monthly.path)
    assert reprice(monthly, changes_df).isEmpty()
    assert get_file_mtimes(monthly.path) == table_mtimes


def test_cost_lookup_is_correct_after_late_replayed_and_failed_merges(
    spark, folder, sheet
):
    lookup = CostLookup(spark, folder)
    lookup.start_from(sheet)
    newer_changes = [
        change(1, make_timestamp(20), 120.0),
        change(2, make_timestamp(20), None, options_code="B", withdrawn=True),
        change(3, make_timestamp(20), None, options_code=None),
    ]
    older_changes = [
        change(4, make_timestamp(10), 1.0),
        change(5, make_timestamp(10), 1.0, options_code="B"),
    ]
    expected = [(None, "K412", None, 3), ("A", "K412", 120, 1)]
    for batch_id, changes in (
        (1, newer_changes),
        (1, newer_changes),
        (2, older_changes),
        (3, newer_changes),
    ):
        lookup.merge(batch_id, make_input_df(spark, "cost_changes", changes))
        assert to_sorted_tuples(lookup.read()) == expected

    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        lookup.merge(
            4,
            with_failing_column(
                make_input_df(
                    spark, "cost_changes", [change(6, make_timestamp(30), 9.0)]
                ),
                "model",
            ),
        )
    assert to_sorted_tuples(lookup.read()) == expected
