"""Tests for report queries on small synthetic datasets with hand-calculated expected values."""

import hashlib
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pyarrow as pa
import pytest

from sales_margin.catalog import discover_queries
from tests.helpers import (
    assert_same_table,
    make_timestamp,
    make_cost_lines,
    make_delivery_rows,
    make_sale,
    write_tables,
)

NAN = float("nan")
JANUARY, FEBRUARY, APRIL = (date(2024, month, 1) for month in (1, 2, 4))
SALES = "VIN,Options_Code,Model_Text,Sales_Price"
COSTS = "Options_Code,Model,Material_Cost"
EXAMPLES = {}


def make_example_sale(vin, option, model, price, **overrides):
    return make_sale(
        vin=vin, options_code=option, model_text=model, sales_price=price, **overrides
    )


def facts(vin, option, model, price, sold_at=make_timestamp()):
    """Return the seven column values of a ``make_example_sale`` row, plus its model code."""
    return (vin, option, "Tow bar", model, price, 1, sold_at, model)


def example(query_name, expected, sales=(), costs=(), lines=(), files=()):
    source_files, source_lines = make_delivery_rows(*files)
    vehicle_line_columns = ("nameplate_code", "brand", "platform", "nameplate_display")
    tables = {
        "option_sales": sales,
        "option_costs": make_cost_lines(*costs)[::-1],
        "vehicle_lines": [dict(zip(vehicle_line_columns, line)) for line in lines],
        "source_files": source_files,
        "source_lines": source_lines,
    }
    EXAMPLES[query_name] = tables, expected


example(
    "cleaning_funnel",
    sales=[
        *(make_example_sale(vin, "A", "K412", 0) for vin in (None, None, " Unknown")),
        *(
            make_example_sale("v1", "A", "K412", price)
            for price in (None, NAN, 0, -1, 5)
        ),
        *(
            make_example_sale(vin, "A", "K412", 5, received_on=date(2024, 2, 29))
            for vin in ("V1 ", " ")
        ),
    ],
    expected=[(JANUARY, 8, 2, 1, 1, 1, 1, 1, 1), (FEBRUARY, 2, 0, 0, 1, 0, 0, 0, 1)],
)
example(
    "column_profile",
    sales=[
        make_example_sale(vin, None, "", price)
        for vin, price in (("\U0001f697\xa0", NAN), ("a", 1), ("a", 2))
    ],
    costs=[("A", None, NAN)],
    expected=[
        ("option_sales", "vin", 3, 0, 2, 2, 1, 2),
        ("option_sales", "options_code", 3, 3, 0, 0, 0, None),
        ("option_sales", "option_desc", 3, 0, 1, 3, 0, 7),
        ("option_sales", "model_text", 3, 0, 1, 3, 0, 0),
        ("option_sales", "sales_price", 3, 1, 2, 1, None, None),
        ("option_sales", "dealer_id", 3, 0, 1, 3, None, None),
        ("option_sales", "sold_at", 3, 0, 1, 3, None, None),
        ("option_sales", "received_on", 3, 0, 1, 3, None, None),
        ("option_costs", "row_no", 1, 0, 1, 1, None, None),
        ("option_costs", "options_code", 1, 0, 1, 1, 0, 1),
        ("option_costs", "model", 1, 1, 0, 0, 0, None),
        ("option_costs", "option_desc", 1, 1, 0, 0, 0, None),
        ("option_costs", "material_cost", 1, 1, 0, 0, None, None),
        ("vehicle_lines", "nameplate_code", 0, 0, 0, 0, 0, None),
        ("vehicle_lines", "brand", 0, 0, 0, 0, 0, None),
        ("vehicle_lines", "platform", 0, 0, 0, 0, 0, None),
        ("vehicle_lines", "nameplate_display", 0, 0, 0, 0, 0, None),
    ],
)
example(
    "cost_key_conflicts",
    sales=[
        make_example_sale("v1", None, None, 100),
        make_example_sale("v2", None, None, 100),
        make_example_sale("v3", "A", "K412", 0),
    ],
    costs=[
        *((None, None, cost) for cost in (30, None)),
        *(("A", "K412", cost) for cost in (5, 9, 1, 7)),
        *(("B", "K412", cost) for cost in (4, 4)),
        *(("C", "K412", cost) for cost in (NAN, None)),
    ],
    expected=[
        (None, None, 2, 30, None, 30, 30, 2, 140, 110),
        ("A", "K412", 4, 5, 7, 1, 9, 0, 0, 0),
    ],
)
example(
    "cost_coverage",
    sales=[
        *(make_example_sale("v1", option, "K412", 100) for option in "ABCa"),
        make_example_sale("v1", None, None, 50),
    ],
    costs=[
        ("A", "K412", 0),
        ("B", "K412", NAN),
        ("B", "K412", 9),
        ("C", "N268", 9),
        (None, None, 1),
    ],
    expected=[("K412", 4, 1, 1, 1, 1, 400, 0.75), (None, 1, 1, 0, 0, 0, 50, 0)],
)
example(
    "missing_cost_worklist",
    sales=[
        make_example_sale(vin, option, "K412", 10)
        for vin in "xy"
        for option in ("A", "B", "C", None)
    ],
    costs=[
        *[("A", "K412", None), ("A", "K412", 7), ("a", "K412", 8)],
        *[(" b", "k412\t", NAN), ("b", "K412", 3), ("C", "K412", 0), ("", "K412", 1)],
    ],
    expected=[
        ("A", "K412", 2, 20, 2, 7),
        ("B", "K412", 2, 20, 5, 3),
        (None, "K412", 2, 20, None, None),
    ],
)
example(
    "unused_cost_keys",
    sales=[
        make_example_sale("v1", "A", "K412", -5),
        make_example_sale("v1", None, None, None),
        make_example_sale("unknown", "B", "K412", 5),
    ],
    costs=[
        *[("A", "K412", 1), ("A", "k412", NAN), ("A", "k412", 2)],
        *[(None, None, 1), (None, "K412", 3), ("B", "K412", 4)],
    ],
    expected=[
        ("A", "k412", 2, None, True),
        (None, "K412", 5, 3, True),
        ("B", "K412", 6, 4, False),
    ],
)
example(
    "loss_making_options",
    sales=[
        *(
            make_example_sale("v1", "A", "K412", price)
            for price in (-5, 0, 20, 20, 50, 80)
        ),
        *(
            make_example_sale("v1", option, "K412", 0)
            for option in ("free to make", "unlisted", None)
        ),
    ],
    costs=[("A", "K412", 50), ("free to make", "K412", 0), (None, "K412", 2)],
    expected=[("A", "K412", 50, 4, 1, 50, 1, 30), (None, "K412", 2, 1, 1, 2, 0, 0)],
)
example(
    "fit_fallback_ratio",
    sales=[
        *(make_example_sale("v1", option, "K412", 100) for option in "ABC"),
        *(make_example_sale("v1", "A", model, 10) for model in (None, "N268")),
    ],
    costs=[("A", "K412", 60), ("B", "K412", 0), ("A", None, -1)],
    expected=[("K412", 2, 0.3, 30, 30), (None, 1, -0.1, 5.5, 0)],
)
example(
    "enrich_vehicle_line",
    sales=[
        make_example_sale("v1", "A", model, 100)
        for model in ("K412", "N268", "T100", None)
    ],
    lines=[
        *[("K412", None, "A", "1"), ("K412", "Z", None, "2"), ("K412", "Z", "P", None)],
        *[("K412", "a", "A", "4"), ("N268", None, None, None), (None, "B", "P", "5")],
    ],
    expected=[
        (*facts("v1", "A", "K412", 100), 45, 55, "Z", "P", None, True),
        (*facts("v1", "A", "N268", 100), 45, 55, None, None, None, True),
        (*facts("v1", "A", "T100", 100), 45, 55, None, None, None, False),
        (*facts("v1", "A", None, 100), 45, 55, None, None, None, False),
    ],
)
example(
    "costing_rule_comparison",
    sales=[
        make_example_sale("v1", "A", "K412", 100),
        make_example_sale("v1", "A", "N268", 100),
        make_example_sale("v1", "A", None, -10),
    ],
    costs=[("A", "K412", 20), ("A", "K412", 120)],
    expected=[
        ("default", "K412", 1, 0, 100, 20, 80),
        ("default", "N268", 1, 0, 100, 45, 55),
        ("average_fallback", "K412", 1, 0, 100, 20, 80),
        ("average_fallback", "N268", 1, 0, 100, 20, 80),
        ("keep_nonpositive", "K412", 1, 0, 100, 20, 80),
        ("keep_nonpositive", "N268", 1, 0, 100, 45, 55),
        ("keep_nonpositive", None, 1, 1, -10, 0, -10),
        ("all_matches", "K412", 2, 1, 200, 140, 60),
        ("all_matches", "N268", 1, 0, 100, 45, 55),
    ],
)
example(
    "option_take_rate",
    sales=[
        *(make_example_sale("v1", "A", "K412", price) for price in (10, 20, -10)),
        *(make_example_sale("v2", "A", model, 0) for model in ("K412", "N268", None)),
        *(
            make_example_sale("v3", "B", "K412", 5),
            make_example_sale("v4", None, "K412", 5),
            make_example_sale("", "B", "K412", 5),
        ),
    ],
    expected=[
        ("K412", "A", 2, 1, 3, 2 / 3),
        ("K412", "B", 1, 1, 3, 1 / 3),
        ("N268", "A", 1, 0, 1, 1),
    ],
)
example(
    "price_outliers",
    sales=[
        *(
            make_example_sale("v1", None, "K412", price)
            for price in (0, 19, 20, 90, 110, 500, 501, 501)
        ),
        *(
            make_example_sale("v1", "few", "K412", price)
            for price in (1, 1, 100, 101, 9000)
        ),
    ],
    expected=[
        (*facts("v1", None, "K412", 19), 6, 100, "low"),
        (*facts("v1", None, "K412", 501), 6, 100, "high"),
    ],
)
example(
    "repeated_option_sales",
    sales=[
        *(
            make_example_sale("v1", "A", "K412", price, sold_at=make_timestamp(price))
            for price in (10, 30, -30)
        ),
        *(
            make_example_sale(vin, "A", "K412", 20, sold_at=None)
            for vin in ("v1", "v2", "v3", "V3")
        ),
        make_example_sale("v2", "A", "N268", 20, sold_at=None),
        *(
            make_example_sale(*key, "K412", price)
            for key in (("", "A"), ("v4", None))
            for price in (1, 2)
        ),
    ],
    expected=[
        ("v1", "A", 3, 10, 30, 30, make_timestamp(10), make_timestamp(30)),
        ("v2", "A", 2, 20, 20, 20, None, None),
    ],
)
example(
    "vin_model_conflicts",
    sales=[
        *(
            make_example_sale("v1", "A", model, None)
            for model in ("N268", "N268", "K412", "k412", None)
        ),
        *(
            make_example_sale("v2", "A", model, 5)
            for model in ("N268 Plus", "New N268", "K412")
        ),
        *(
            make_example_sale("v3", "A", model, 5)
            for model in ("K412", "K412 Estate", None)
        ),
        *(make_example_sale(" ", "A", model, 5) for model in ("K412", "N268")),
    ],
    expected=[("v1", 3, "K412", 1, 2), ("v2", 2, "N268", 2, 1)],
)
VINS_IN_HASH_ORDER = sorted(
    map(str, range(30)), key=lambda vin: hashlib.sha256(vin.encode()).digest()
)
example(
    "audit_sample",
    sales=[
        *(
            make_example_sale(vin, "A", "K412", 100)
            for vin in ("", *VINS_IN_HASH_ORDER)
        ),
        *(
            make_example_sale(VINS_IN_HASH_ORDER[-1], option, None, 100)
            for option in "AB"
        ),
    ],
    expected=[
        *(("K412", vin, 1, 100, 55, 1.2) for vin in VINS_IN_HASH_ORDER[:25]),
        (None, VINS_IN_HASH_ORDER[-1], 2, 200, 110, 1),
    ],
)
example(
    "csv_schema_detect",
    files=[
        (
            1,
            "mapping",
            "\ufeffa,b,c,d,e",
            " +1 ,9223372036854775808,2024-02-29 00:00:00,1,NA",
            '"2",1,,047D',
            "",
            "x,x,x,x,x,surplus",
            '"broken',
        ),
        (1, "sales", None),
    ],
    expected=[
        (1, 1, "a", "bigint", 0, 2),
        (1, 2, "b", "double", 0, 2),
        (1, 3, "c", "timestamp", 1, 1),
        (1, 4, "d", "string", 0, 2),
        (1, 5, "e", "string", 2, 0),
    ],
)
example(
    "delivery_overlap",
    files=[
        (1, "sales", SALES, "v1,A,K412,100", "v2,A,K412,tbc"),
        (2, "sales", SALES, "v1,A,K412,100"),
        (3, "sales", SALES, "V1,A,K412,1e2", "v1,A,K412,100", "v3,A,K412,7"),
        *((delivery_no, "options", COSTS) for delivery_no in (1, 2, 3)),
    ],
    expected=[(2, 1, 0, 0), (3, 2, 1, 100)],
)
example(
    "cost_sheet_diff",
    files=[
        (1, "options", COSTS, "A,K412,30", "B,K412,10", "C,K412,", ",,5"),
        (2, "options", COSTS, "A,K412,tbc"),
        (
            5,
            "options",
            COSTS,
            "A,K412,20",
            "A,K412,30",
            "C,K412,NA",
            ",,5.0",
            "D,K412,",
        ),
        *(
            (delivery_no, "sales", SALES, "v1,A,K412,100", "v1,B,K412,100")
            for delivery_no in (1, 2, 5)
        ),
    ],
    expected=[
        (5, "A", "K412", 1, "changed", 30, 20, 1, 10),
        (5, "B", "K412", 1, "dropped", 10, None, 1, -35),
        (5, "D", "K412", 1, "added", None, None, 0, 0),
    ],
)
example(
    "restate_sales",
    sales=[
        *(
            make_example_sale("v1", "A", "K412", 100, sold_at=make_timestamp(day))
            for day in (1, 2)
        ),
        *(
            make_example_sale("v1", "A", "K412", -100, sold_at=make_timestamp(day))
            for day in (0, 3)
        ),
        *(
            make_example_sale("v2", "B", "K412", price)
            for price in (10, 11, 12, 13, 1000)
        ),
    ],
    costs=[("A", "K412", 400), ("A", "N268", 40), ("A", "T100", 30), ("b ", "K412", 4)],
    expected=[
        (
            *facts("v1", "A", "K412", 100, make_timestamp(1)),
            "refunded",
            "median",
            40,
            -300,
            0,
        ),
        (
            *facts("v1", "A", "K412", 100, make_timestamp(2)),
            "kept",
            "median",
            40,
            -300,
            60,
        ),
        *(
            (
                *facts("v2", "B", "K412", price),
                "kept",
                "near",
                4,
                0.55 * price,
                price - 4,
            )
            for price in range(10, 14)
        ),
        (*facts("v2", "B", "K412", 1000), "held", "near", 4, 550, 0),
    ],
)
example(
    "empty_guard",
    sales=[
        make_example_sale("Unknown", "A", "K412", 100),
        make_example_sale(" ", "A", "K412", NAN),
    ],
    expected=[(2, 1, 0, "header_only")],
)


@pytest.fixture(scope="module")
def answers(spark, tmp_path_factory):
    """Run the example queries concurrently, since each small query uses only one core."""

    def run_query(query_name, data_dir):
        return discover_queries()[query_name](spark, data_dir).toArrow()

    with ThreadPoolExecutor(5) as pool:
        yield {
            query_name: pool.submit(
                run_query,
                query_name,
                write_tables(tmp_path_factory.mktemp(query_name), **tables),
            )
            for query_name, (tables, _) in EXAMPLES.items()
        }


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(answers, name):
    actual = answers[name].result()
    expected_rows = [
        dict(zip(actual.column_names, row, strict=True)) for row in EXAMPLES[name][1]
    ]
    assert_same_table(actual, pa.Table.from_pylist(expected_rows, actual.schema))
