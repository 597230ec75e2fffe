"""Tests that compare approximate query results with exact results."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sales_margin.plans import estimates
from sales_margin.plans.profiling import approx_frequent_keys, find_frequent_values
from tests.helpers import make_timestamp, run_reference_sql, to_sorted_tuples


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, data_root, awkward_dir):
    return awkward_dir if request.param == "awkward" else f"{data_root}/sf0.01"


def test_vehicle_counts_are_within_five_percent(spark, data_dir):
    exact_counts = run_reference_sql(
        "clean_sales",
        data_dir,
        """SELECT options_code, period, count(DISTINCT vin)
        FROM result, unnest(['all', year(sold_at) || '-Q' || quarter(sold_at)]) periods(period)
        WHERE vin <> '' AND options_code IS NOT NULL AND sold_at IS NOT NULL AND sales_price >= 0
        GROUP BY ALL""",
    )
    approx_counts = to_sorted_tuples(estimates.approx_vehicle_counts(spark, data_dir))
    for (*key, estimate), (*expected_key, count) in zip(
        approx_counts, to_sorted_tuples(exact_counts), strict=True
    ):
        assert key == expected_key and abs(estimate - count) <= max(1, 0.05 * count)


def test_sketches_from_separate_loads_are_mergeable_and_compact(spark, folder):
    def write_sketches(name, start_id):
        sales_df = spark.range(start_id, start_id + 100_000).select(
            F.col("id").cast("string").alias("vin"),
            F.lit("A").alias("options_code"),
            F.lit(1.0).alias("sales_price"),
            F.lit(make_timestamp()).alias("sold_at"),
        )
        return estimates.write_vehicle_sketches(sales_df, f"{folder}/{name}")

    sketches_df = write_sketches("first", 0).unionByName(
        write_sketches("second", 50_000)
    )
    assert all(
        len(sketch) < 20_000 for (sketch,) in to_sorted_tuples(sketches_df, "sketch")
    )
    counts = dict(
        to_sorted_tuples(
            estimates.estimate_vehicles(sketches_df), "sale_period", "vehicle_estimate"
        )
    )
    assert counts == pytest.approx({"2024-Q1": 150_000, "all": 150_000}, rel=0.03)


def test_frequent_keys_are_exactly_those_meeting_threshold(spark, data_dir):
    keys_sql = """SELECT vin, options_code,
        coalesce(nullif(regexp_extract(model_text, '[A-Z]+[0-9]{3}'), ''), model_text) AS model_code
        FROM result"""
    keys = run_reference_sql("normalized_sales", data_dir, keys_sql)
    assert to_sorted_tuples(approx_frequent_keys(spark, data_dir)) == sorted(
        (name, value, count)
        for name in keys.column_names
        for value, count in Counter(keys[name].to_pylist()).items()
        if value is not None and count * 500 >= keys.num_rows
    )


@pytest.mark.parametrize("arrangement", ["first", "last", "scattered"])
def test_value_at_frequency_threshold_is_found_in_any_row_order(spark, arrangement):
    values = ["filler"] * 200 + [None] * 500 + [str(i) for i in range(9_300)]
    if arrangement == "last":
        values.reverse()
    elif arrangement == "scattered":
        random.Random(1).shuffle(values)
    keys_df = spark.createDataFrame([(value,) for value in values], "vin string")
    assert to_sorted_tuples(find_frequent_values(keys_df, one_in=50)) == [
        ("vin", "filler", 200)
    ]
