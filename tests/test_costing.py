"""Tests for sales cleaning and costing, using inputs small enough to verify by hand."""

from datetime import date

import pytest

from sales_margin import (
    CostingRule,
    average_costs,
    clean,
    clean_and_enrich,
    enrich,
    first_costs,
)
from sales_margin.operators.revisions import (
    apply_costs_as_of_sale,
    build_validity_periods,
)
from tests.helpers import (
    make_timestamp,
    change,
    make_input_df,
    make_sale,
    make_sales_df,
    make_cost_sheet_df,
    to_sorted_tuples,
)

NAN = float("nan")


def test_cleaning_drops_null_and_unknown_vins_but_keeps_blank_ones(spark):
    vins = ["\tAB1\xa0", None, " Unknown ", "   ", "TBD"]
    cleaned_df = clean(make_sales_df(spark, *(make_sale(vin=vin) for vin in vins)))
    assert to_sorted_tuples(cleaned_df, "vin") == [("",), ("ab1",), ("tbd",)]


def test_deduplication_ignores_vin_formatting_received_date_and_null_vs_nan_price(
    spark,
):
    sales_df = make_sales_df(
        spark,
        make_sale(sales_price=None),
        make_sale(sales_price=NAN, vin=" V1", received_on=date(2024, 6, 1)),
        make_sale(sales_price=None, options_code="a"),
    )
    cleaned_df = clean(sales_df)
    assert to_sorted_tuples(cleaned_df, "options_code", "sales_price") == [
        ("A", None),
        ("a", None),
    ]
    assert to_sorted_tuples(clean(cleaned_df)) == to_sorted_tuples(cleaned_df)


def test_first_costs_keeps_first_row_per_key_regardless_of_cost(spark):
    cost_sheet_df = make_cost_sheet_df(
        spark,
        ("A", "m", 400),
        ("A", "m", 300),
        ("A", "m", 500),
        ("B", "m", NAN),
        ("B", "m", 1),
    )
    assert to_sorted_tuples(first_costs(cost_sheet_df)) == [
        ("A", "m", 400, 1),
        ("B", "m", None, 4),
    ]


def test_average_costs_skips_missing_costs_and_null_option_codes(spark):
    cost_sheet_df = make_cost_sheet_df(
        spark,
        ("A", "m", 100),
        ("A", "m", 200),
        ("A", "n", NAN),
        ("B", "m", None),
        (None, "m", 9),
    )
    assert to_sorted_tuples(average_costs(cost_sheet_df)) == [("A", 150), ("B", None)]


@pytest.mark.parametrize(
    ("rule", "expected"),
    [
        (CostingRule(), [("A", 300), ("B", 450), ("C", 450), ("D", 1200), ("E", 7)]),
        (
            CostingRule(fallback_ratio=0.5),
            [("A", 300), ("B", 500), ("C", 500), ("D", 1200), ("E", 7)],
        ),
        (
            CostingRule(average_fallback=True),
            [("A", 300), ("B", 150), ("C", 450), ("D", 1200), ("E", 7)],
        ),
        (
            CostingRule(keep_nonpositive=True),
            [
                ("A", 0),
                ("A", 0),
                ("A", 300),
                ("B", 450),
                ("C", 450),
                ("D", 1200),
                ("E", 7),
            ],
        ),
        (
            CostingRule(all_matches=True),
            [
                ("A", 300),
                ("A", 400),
                ("B", 450),
                ("C", 80),
                ("C", 450),
                ("D", 1200),
                ("E", 7),
            ],
        ),
    ],
)
def test_costing_rules(spark, rule, expected):
    cost_sheet_df = make_cost_sheet_df(
        spark,
        *[
            ("A", "K412", 300),
            ("A", "K412", 400),
            ("B", "N268", 100),
            ("B", "T100", 200),
        ],
        *[("C", "K412", None), ("C", "K412", 80), ("D", "K412", 1200), ("E", None, 7)],
    )
    sales_df = make_sales_df(
        spark,
        *(make_sale(options_code=code) for code in "ABCD"),
        make_sale(options_code="E", model_text=None),
        *(make_sale(sales_price=price) for price in (0.0, -5.0, None, NAN)),
    )
    enriched = clean_and_enrich(sales_df, cost_sheet_df, rule).toArrow()
    assert to_sorted_tuples(enriched, "options_code", "production_cost") == expected
    for price, cost, profit in to_sorted_tuples(
        enriched, "sales_price", "production_cost", "profit"
    ):
        assert profit == price - cost


def test_enrich_does_not_require_vin_and_preserves_extra_columns(spark):
    columns = [
        "Model",
        "Options_Code",
        "Material_Cost",
        "Model_Text",
        "Sales_Price",
        "a.b",
    ]
    sales_df = spark.createDataFrame(
        [("own", "A", "own", "K412", 1000, "x")] * 2, columns
    )
    enriched_df = enrich(sales_df, make_cost_sheet_df(spark, ("A", "K412", 300)))
    assert enriched_df.columns == [*columns, "model_code", "production_cost", "profit"]
    assert (
        to_sorted_tuples(enriched_df)
        == [("own", "A", "own", "K412", 1000, "x", "K412", 300, 700)] * 2
    )


@pytest.fixture
def revisions(spark):
    changes = [
        change(1, make_timestamp(10), 200.0),
        change(2, make_timestamp(10), 210.0),
        change(3, make_timestamp(30), 999.0, withdrawn=True),
        change(4, make_timestamp(20), 210.0),
        change(4, make_timestamp(20), 210.0),
        change(5, None, 1.0),
        change(6, make_timestamp(40), 210.0, withdrawn=None),
    ]
    return make_cost_sheet_df(spark, ("A", "K412", 100)), make_input_df(
        spark, "cost_changes", changes
    )


def test_validity_periods_merge_unchanged_costs_and_end_on_withdrawal(revisions):
    periods_df = build_validity_periods(*revisions)
    assert to_sorted_tuples(periods_df, "valid_from", "valid_to", "material_cost") == [
        (None, make_timestamp(10), 100),
        (make_timestamp(10), make_timestamp(30), 210),
        (make_timestamp(40), None, 210),
    ]


def test_cost_change_effective_timestamp_is_inclusive(spark, revisions):
    sale_times = [
        None,
        make_timestamp(10, microseconds=-1),
        make_timestamp(10),
        make_timestamp(25),
        make_timestamp(30),
        make_timestamp(400),
    ]
    costed_df = apply_costs_as_of_sale(
        make_sales_df(spark, *(make_sale(sold_at=ts) for ts in sale_times)), *revisions
    )
    assert to_sorted_tuples(
        costed_df, "sold_at", "production_cost", "change_id"
    ) == list(zip(sale_times, [100, 100, 210, 210, 450, 210], [None, None, 2, 4, 3, 6]))
