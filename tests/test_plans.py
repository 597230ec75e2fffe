"""Tests for the query plan properties that determine whether a job scales to a large cluster."""

import re

import pytest
from pyspark.sql import functions as F

from sales_margin import CostingRule, clean_and_enrich
from sales_margin.operators.ordered import Slices
from sales_margin.operators.revisions import apply_costs_as_of_sale
from sales_margin.plans.cleaning import clean_sales
from sales_margin.plans.costing import enrich_all_matches, enriched_sales
from sales_margin.session import using_settings
from tests.helpers import (
    make_timestamp,
    change,
    executed_plan,
    make_input_df,
    make_cost_sheet_df,
)

NUM_ROWS = 60_000
# AQE skewed-partition thresholds, scaled down for the tests. Skew join splitting is not forced.
LOW_SKEW_THRESHOLD_SETTINGS = {
    "spark.sql.shuffle.partitions": "24",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.fixture
def skewed_sales(spark):
    """Return distinct sales with the same timestamp, a third of which share one option code."""
    row_id = F.col("id")
    return spark.range(NUM_ROWS).select(
        F.sha1(row_id.cast("string")).alias("vin"),
        F.when(row_id % 3 == 0, "A")
        .otherwise((row_id % 997).cast("string"))
        .alias("options_code"),
        F.concat(F.lit("K412 "), row_id).alias("model_text"),
        (row_id + 1.0).alias("sales_price"),
        F.lit(make_timestamp(5)).alias("sold_at"),
    )


def largest_partition_share(df):
    """Return the fraction of rows in the largest partition of the final stage."""
    partition_ids = (
        df.withColumn("task", F.spark_partition_id()).toArrow()["task"].to_pandas()
    )
    return partition_ids.value_counts(normalize=True).max()


def test_enriched_sales_plan_prunes_scans_and_avoids_python_udfs(spark, data_root):
    with using_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = executed_plan(enriched_sales(spark, f"{data_root}/sf0.001"))
    assert "GreaterThan(sales_price,0.0)" in plan
    assert "received_on" not in plan
    assert (
        "struct<row_no:bigint,options_code:string,model:string,material_cost:double>"
        in plan
    )
    assert plan.count("Exchange hashpartitioning") == 2
    assert not re.search("Python|Arrow|NestedLoop|Cartesian", plan)


@pytest.mark.parametrize(
    "rule",
    [CostingRule(), CostingRule(average_fallback=True), CostingRule(all_matches=True)],
)
def test_hot_key_is_split_when_cost_sheet_is_too_large_to_broadcast(
    spark, as_if_large, skewed_sales, rule
):
    cost_sheet_df = make_cost_sheet_df(spark, ("A", "K412", 1), ("1", "K412", 2))
    with using_settings(spark, LOW_SKEW_THRESHOLD_SETTINGS):
        assert (
            largest_partition_share(clean_and_enrich(skewed_sales, cost_sheet_df, rule))
            < 0.1
        )


def test_enrich_all_matches_shuffles_full_sales_rows_once(spark, data_root):
    plan = executed_plan(enrich_all_matches(spark, f"{data_root}/sf0.001"))
    assert len(re.findall(r"Exchange hashpartitioning\(.*vin", plan)) == 1


def test_as_of_join_splits_hot_key_with_identical_timestamps(
    spark, as_if_large, skewed_sales
):
    changes_df = make_input_df(
        spark,
        "cost_changes",
        [change(day, make_timestamp(day), 1.0) for day in range(10)],
    )
    with using_settings(spark, LOW_SKEW_THRESHOLD_SETTINGS):
        assert (
            largest_partition_share(
                apply_costs_as_of_sale(
                    skewed_sales, make_cost_sheet_df(spark), changes_df
                )
            )
            < 0.1
        )


def test_duplicates_are_partially_aggregated_before_shuffle(spark, data_root):
    plan = executed_plan(clean_sales(spark, f"{data_root}/sf0.001"))
    assert re.search(r"Exchange hashpartitioning.*\n.*HashAggregate", plan)


def test_slice_boundary_count_does_not_grow_with_row_count(spark):
    for num_rows in (10_000, 1_000_000):
        df = spark.range(num_rows).withColumn("key", F.col("id") % 3)
        slices = Slices.fitted_to(df, ["key"], ["id"])
        num_boundaries = sum(len(row[1]) for row in slices.cuts.collect())
        assert num_boundaries == pytest.approx(slices.count, rel=0.2)
