"""Tests for shuffle volume, output size and per-task load, using synthetic sales data."""

import gzip
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from sales_margin.jobs.incremental import (
    late_month_refresh,
    merge_batches,
    received_sales_table,
    refresh_months,
)
from sales_margin.jobs.loading import csv_sink, multi_sink, table_load
from sales_margin.jobs.mart import SalesMart
from sales_margin.jobs.restatement import correct_sales
from sales_margin.jobs.transform import transform_job
from sales_margin.models import offers
from sales_margin.operators import grouping, joins
from sales_margin.operators.arrivals import find_new_sales
from sales_margin.operators.cleaning import clean
from sales_margin.plans import cleaning, costing
from sales_margin.session import using_settings
from sales_margin.sources import files, parquet
from sales_margin.sources.monthly_table import MonthlyTable
from sales_margin.sources.scratch import get_scratch_root, store
from sales_margin.sources.tables import read_table, table_path
from sales_margin.streaming import job
from tests.helpers import (
    assert_same_table,
    make_timestamp,
    make_input_df,
    make_sale,
    make_sales_df,
    make_cost_sheet_df,
    run_reference_sql,
    to_sorted_tuples,
)

SALES = 1200


def plan_nodes(df):
    """Execute the DataFrame and yield its physical plan nodes, visiting reused nodes only once."""
    df.collect()
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        yield node
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        else:
            stack += map(node.children().apply, range(node.children().size()))


def count_shuffled_rows(df):
    exchanges = (node for node in plan_nodes(df) if node.nodeName() == "Exchange")
    return sum(
        node.metrics().apply("shuffleRecordsWritten").value() for node in exchanges
    )


def test_candidate_offers_are_ranked_locally(spark, monkeypatch):
    rows = [
        (f"v{n}", f"{n % 3} {(n + offset) % 40}")
        for n in range(300)
        for offset in range(8)
    ]
    orders_df = spark.createDataFrame(rows, ["vin", "options_code"])
    offers_df = offers.make_offers(orders_df)
    assert count_shuffled_rows(offers_df) < 2 * len(rows)
    monkeypatch.setattr(offers, "BROADCAST_LINKS", 100)
    assert to_sorted_tuples(offers.make_offers(orders_df)) == to_sorted_tuples(
        offers_df
    )


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    """Write distinct sales of 20 vehicles and 7 options over four months to 12 Parquet files."""
    base_dir = tmp_path_factory.mktemp("movement")
    rows = (
        make_sale(
            vin=f"v{n % 20}",
            options_code="ABCDEFG"[n % 7],
            sold_at=make_timestamp(hours=2 * n),
        )
        for n in range(SALES)
    )
    make_sales_df(spark, *rows).repartition(12).write.parquet(
        table_path(base_dir, "option_sales")
    )
    cost_rows = ("A", "K412", 100), ("B", "N268", 200)
    make_cost_sheet_df(spark, *cost_rows).write.parquet(
        table_path(base_dir, "option_costs")
    )
    return str(base_dir)


@pytest.fixture
def sales(spark, data_dir):
    return read_table(spark, data_dir, "option_sales")


@pytest.fixture
def sheet(spark, data_dir):
    return read_table(spark, data_dir, "option_costs")


@pytest.fixture
def rows_and_lookup(spark):
    keys = (
        ["hot"] * 50
        + [None] * 20
        + ["unlisted"] * 10
        + ["long" * 99] * 30
        + ["", *"abcdef"]
    )
    df = spark.createDataFrame([(key, 1) for key in keys], "key string, size int")
    lookup_rows = [
        ("hot", 1),
        (None, 2),
        ("long" * 99, 3),
        ("", 4),
        ("a", None),
        ("unsold", 5),
    ]
    return df, spark.createDataFrame(lookup_rows, "key string, value int")


def test_skewed_join_matches_both_hot_and_rare_keys(
    as_if_large, rows_and_lookup, monkeypatch
):
    df, lookup_df = rows_and_lookup
    monkeypatch.setattr(joins, "FREQUENT_KEYS", 3)
    joined_df = joins.join_skewed(df, lookup_df, ["key"], like=df)
    assert count_shuffled_rows(joined_df) == 37 + 6
    assert to_sorted_tuples(joined_df) == to_sorted_tuples(
        joins.join_lookup(df, lookup_df, ["key"])
    )


def test_mart_facts_are_shuffled_for_only_one_dimension(
    spark, as_if_large, folder, sales, sheet
):
    mart = SalesMart(spark, folder)
    assert (
        mart.load(0, sales, sheet, make_input_df(spark, "vehicle_lines", [])) == SALES
    )
    assert count_shuffled_rows(mart.read()) < 1.1 * SALES


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_sparse_join_is_exact_with_single_word_filter(
    as_if_large, rows_and_lookup, monkeypatch, how
):
    monkeypatch.setattr(joins, "FILTER_WORDS", 1)
    expected = to_sorted_tuples(joins.join_lookup(*rows_and_lookup, ["key"], how))
    assert (
        to_sorted_tuples(joins.join_sparse(*rows_and_lookup, ["key"], how)) == expected
    )


def test_corrections_avoid_shuffling_most_sales(
    spark, as_if_large, data_dir, sales, sheet
):
    raw_df = sales.unionByName(
        make_sales_df(
            spark, make_sale(sales_price=-1000.0, sold_at=make_timestamp(200))
        )
    )
    corrected_df = correct_sales(
        raw_df, store(costing.paid_sales(spark, data_dir)), sheet
    )
    assert count_shuffled_rows(corrected_df) < 0.1 * SALES
    assert to_sorted_tuples(corrected_df, "status") == [("kept",)] * (SALES - 1) + [
        ("refunded",)
    ]


def test_fully_new_and_fully_duplicated_months_are_not_reshuffled(
    spark, as_if_large, folder, sales, sheet
):
    table = received_sales_table(spark, folder)
    is_january = sales.sold_at < make_timestamp(31)
    merge_batches(table, [sales.filter(is_january)], sheet)
    new_sales_df = find_new_sales(sales, table.read())
    assert count_shuffled_rows(new_sales_df) == 0
    assert to_sorted_tuples(new_sales_df, "vin", "sold_at") == to_sorted_tuples(
        sales.filter(~is_january), "vin", "sold_at"
    )


def test_state_partition_count_is_multiple_of_core_count(spark, monkeypatch):
    cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(job, "ROWS_PER_STATE_PARTITION", 10)
    with using_settings(spark, {"spark.sql.shuffle.partitions": str(9 * cores)}):
        assert job.estimate_state_partitions(spark.range(15 * cores)) == 2 * cores


def run_and_list_csv(query, spark, data_dir):
    """Run the query and return its result and the extensions of the CSV files it wrote."""
    scratch_root = Path(get_scratch_root(spark))
    existing_files = set(scratch_root.rglob("part-*.csv*"))
    result_df = query(spark, data_dir)
    return result_df, {
        path.suffix for path in set(scratch_root.rglob("part-*.csv*")) - existing_files
    }


def test_transform_job_writes_compressed_files(spark, data_dir):
    df, extensions = run_and_list_csv(transform_job, spark, data_dir)
    assert (df.count(), extensions) == (SALES, {".gz"})


def test_multi_sink_outputs_are_compressed_and_complete(spark, data_dir):
    totals_df, extensions = run_and_list_csv(multi_sink, spark, data_dir)
    assert (to_sorted_tuples(totals_df, "sale_count"), extensions) == (
        [(SALES,)] * 2,
        {".gz"},
    )


def test_refresh_omits_fingerprint_from_staged_files(spark, folder, sheet, monkeypatch):
    table = MonthlyTable(spark, folder)
    original_swap_in = MonthlyTable._swap_in
    staged_columns = set()

    def spy_swap_in(table, staged):
        for path in Path(staged).rglob("part-*"):
            staged_columns.update(pq.read_schema(path).names)
        original_swap_in(table, staged)

    monkeypatch.setattr(MonthlyTable, "_swap_in", spy_swap_in)
    batches = (make_sales_df(spark, make_sale(vin=vin)) for vin in ("v1", "v2", "v2"))
    january = [date(2024, 1, 1)]
    assert [refresh_months(table, batch_df, sheet) for batch_df in batches] == [
        january,
        january,
        [],
    ]
    assert "vin" in staged_columns and "fingerprint" not in staged_columns


def test_cost_candidate_join_shuffles_sales_once(spark, as_if_large, data_dir):
    assert (
        count_shuffled_rows(costing.join_cost_candidates(spark, data_dir)) < 1.1 * SALES
    )


def test_hot_and_rare_options_share_deduplication_shuffle(
    spark, as_if_large, data_dir, monkeypatch
):
    monkeypatch.setattr(joins, "FREQUENT_KEYS", 6)
    assert (
        count_shuffled_rows(costing.join_cost_candidates(spark, data_dir)) < 1.4 * SALES
    )


def test_table_load_reads_compressed_files(spark, data_dir):
    df, extensions = run_and_list_csv(table_load, spark, data_dir)
    assert (to_sorted_tuples(df), extensions) == (
        to_sorted_tuples(costing.enriched_sales(spark, data_dir)),
        {".gz"},
    )


def test_cost_candidate_selection_shuffles_sales_once(spark, as_if_large, data_dir):
    assert count_shuffled_rows(costing.drop_columns(spark, data_dir)) < 1.1 * SALES


def test_average_fallback_shuffles_sales_once(spark, as_if_large, data_dir):
    assert (
        count_shuffled_rows(costing.enrich_average_fallback(spark, data_dir))
        < 1.1 * SALES
    )


@pytest.fixture
def scan_tasks(spark, data_dir, monkeypatch):
    """Return a function giving a query's minimum tasks per scan when the session defaults to one."""

    def count_min_scan_tasks(query):
        settings = {
            "spark.sql.files.minPartitionNum": "1",
            "spark.sql.files.openCostInBytes": "0",
        }
        with using_settings(spark, settings):
            expected = to_sorted_tuples(query(spark, data_dir))
            original_conf = spark.conf.getAll
            monkeypatch.setattr(parquet, "SPLIT_BYTES", 4096)
            df = query(spark, data_dir)
            scans = [
                node for node in plan_nodes(df) if node.nodeName().startswith("Scan")
            ]
            assert (
                to_sorted_tuples(df) == expected and spark.conf.getAll == original_conf
            )
            return min(scan.inputRDD().getNumPartitions() for scan in scans)

    return count_min_scan_tasks


def test_deduplication_uses_small_input_splits(scan_tasks):
    assert scan_tasks(cleaning.distinct_rows) >= 6


def test_duplicate_audit_uses_small_input_splits(scan_tasks):
    assert scan_tasks(cleaning.duplicate_audit) >= 6


def test_cleaning_funnel_uses_small_input_splits(scan_tasks):
    assert scan_tasks(cleaning.cleaning_funnel) >= 6


def test_csv_sink_round_trips_through_compressed_files(spark, data_dir):
    df, extensions = run_and_list_csv(csv_sink, spark, data_dir)
    assert (to_sorted_tuples(df), extensions) == (
        to_sorted_tuples(costing.enriched_sales(spark, data_dir)),
        {".gz"},
    )


def test_clean_sales_uses_small_input_splits(scan_tasks):
    assert scan_tasks(cleaning.clean_sales) >= 6


@pytest.fixture
def outgrown_session(spark, monkeypatch):
    """Use two shuffle partitions and lower the per-task limits so that tables need many more."""
    for name, value in {
        "TASK_ROWS": 100,
        "TASK_BYTES": 1024,
        "SAMPLED_SHARE": 1.0,
    }.items():
        monkeypatch.setattr(grouping, name, value)
    with using_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def max_shuffle_partitions(df):
    exchanges = (node for node in plan_nodes(df) if node.nodeName() == "Exchange")
    return max(node.numPartitions() for node in exchanges)


def test_clean_sales_limits_partition_size_on_large_table(
    spark, outgrown_session, data_dir
):
    cleaned_df = cleaning.clean_sales(spark, data_dir)
    partition_sizes = [
        size for _, size in cleaned_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == SALES and max(partition_sizes) < 0.15 * SALES
    assert count_shuffled_rows(cleaned_df) == SALES


def test_heavily_duplicated_row_in_large_table_is_deduplicated_before_shuffle(
    spark, outgrown_session, sales
):
    duplicates_df = make_sales_df(
        spark, *[make_sale(vin="tbd", sold_at=None)] * (4 * SALES)
    )
    cleaned_df = clean(store(sales.unionByName(duplicates_df)))
    assert count_shuffled_rows(cleaned_df) < 1.1 * SALES
    assert to_sorted_tuples(cleaned_df) == to_sorted_tuples(
        sales.unionByName(duplicates_df.limit(1)).drop("received_on")
    )


def test_clean_sales_with_small_partitions_matches_reference_sql(
    spark, outgrown_session, awkward_dir
):
    cleaned_df = cleaning.clean_sales(spark, awkward_dir)
    assert max_shuffle_partitions(cleaned_df) > 2
    assert_same_table(cleaned_df, run_reference_sql("clean_sales", awkward_dir))


def test_late_month_refresh_with_small_partitions_matches_reference_sql(
    spark, as_if_large, outgrown_session, awkward_dir
):
    refreshed_df = late_month_refresh(spark, awkward_dir)
    assert_same_table(
        refreshed_df, run_reference_sql("late_month_refresh", awkward_dir)
    )


def test_cost_candidate_join_shuffles_rare_option_sales_once(
    spark, as_if_large, outgrown_session, data_dir, awkward_dir, monkeypatch
):
    monkeypatch.setattr(joins, "FREQUENT_KEYS", 1)
    for query in (costing.join_cost_candidates, costing.drop_columns):
        assert count_shuffled_rows(query(spark, data_dir)) < 2 * SALES
        assert_same_table(
            query(spark, awkward_dir), run_reference_sql(query.__name__, awkward_dir)
        )


def test_average_fallback_shuffles_rare_option_sales_once(
    spark, as_if_large, outgrown_session, data_dir, awkward_dir, monkeypatch
):
    monkeypatch.setattr(joins, "FREQUENT_KEYS", 1)
    assert (
        count_shuffled_rows(costing.enrich_average_fallback(spark, data_dir))
        < 2 * SALES
    )
    enriched_df = costing.enrich_average_fallback(spark, awkward_dir)
    assert_same_table(
        enriched_df, run_reference_sql("enrich_average_fallback", awkward_dir)
    )


def test_duplicate_audit_scales_shuffle_partitions_with_table_size(
    spark, outgrown_session, data_dir, awkward_dir
):
    assert max_shuffle_partitions(cleaning.duplicate_audit(spark, data_dir)) >= 12
    audit_df = cleaning.duplicate_audit(spark, awkward_dir)
    assert_same_table(audit_df, run_reference_sql("duplicate_audit", awkward_dir))


def test_cleaning_funnel_scales_shuffle_partitions_with_table_size(
    spark, outgrown_session, data_dir, awkward_dir
):
    assert max_shuffle_partitions(cleaning.cleaning_funnel(spark, data_dir)) >= 12
    funnel_df = cleaning.cleaning_funnel(spark, awkward_dir)
    assert_same_table(funnel_df, run_reference_sql("cleaning_funnel", awkward_dir))
