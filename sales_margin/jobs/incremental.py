"""Incrementally update the stored enriched sales without a full recompute."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sales_margin.functions.fingerprints import FILING, with_filing
from sales_margin.operators.arrivals import find_new_sales
from sales_margin.operators.costing import apply_costs, clean_and_enrich, first_costs
from sales_margin.operators.joins import join_lookup
from sales_margin.operators.portions import cut_ascending
from sales_margin.schemas import ENRICHED_SALE_SCHEMA, SALE_SCHEMA, conform_to_schema
from sales_margin.sources.batch_tables import BatchTable
from sales_margin.sources.monthly_table import (
    MonthlyTable,
    in_months,
    collect_sale_months,
)
from sales_margin.sources.scratch import new_scratch_path, store, store_bulk
from sales_margin.sources.tables import read_table

log = logging.getLogger(__name__)

# ``late_month_refresh`` treats rows received on or after this date as new.
REFRESH_FROM = date(2024, 12, 1)


def received_sales_table(spark: SparkSession, path: str) -> BatchTable:
    """Return the ``merge_batches`` target table: enriched sales with their first received date."""
    schema = {**ENRICHED_SALE_SCHEMA, "first_received_on": "date", **FILING}
    return BatchTable(
        spark, path, schema, partitioned_by=["sale_month"], gathered=False
    )


def merge_batches(
    table: BatchTable,
    batches: Sequence[DataFrame],
    cost_sheet_df: DataFrame,
    first_id: int = 0,
) -> list[int]:
    """Merge batches of raw sales in arrival order and return the inserted row count for each.

    Batch IDs start at ``first_id``. Committed batches are skipped, so repeating the call resumes
    an interrupted run. Sales already in the table are never reinserted, regardless of which batch
    contains them.
    """
    lookup_df = store(first_costs(cost_sheet_df))
    inserted_counts = []
    for batch_id, batch_df in enumerate(batches, first_id):
        if table.holds(batch_id):
            inserted_counts.append(0)
        else:
            new_sales_df = find_new_sales(batch_df, table.read()).drop(*FILING)
            enriched_df = apply_costs(
                new_sales_df, lookup_df, like=conform_to_schema(batch_df, SALE_SCHEMA)
            )
            # Add fingerprints after the join because they do not compress.
            table.append(batch_id, with_filing(enriched_df))
            inserted_counts.append(table.read_batches([batch_id]).count())
        log.info(
            "Batch %d inserted %d rows into %s",
            batch_id,
            inserted_counts[-1],
            table.path,
        )
    return inserted_counts


def refresh_months(
    table: MonthlyTable, incoming_df: DataFrame, cost_sheet_df: DataFrame
) -> list[date | None]:
    """Insert new sales from the raw incoming rows and return the rewritten months.

    Only month partitions with incoming rows are read, and only those with new sales are rewritten.
    """
    new_sales_df = find_new_sales(incoming_df, table.read())
    enriched_df = apply_costs(
        new_sales_df,
        first_costs(cost_sheet_df),
        like=conform_to_schema(incoming_df, SALE_SCHEMA),
    )
    inserts_df = store_bulk(enriched_df.select(*ENRICHED_SALE_SCHEMA))
    months = collect_sale_months(inserts_df)
    if months:
        table.replace_months(
            table.read_months(months)
            .select(*ENRICHED_SALE_SCHEMA)
            .unionByName(inserts_df)
        )
    log.info("Rewrote %d months of %s", len(months), table.path)
    return months


def incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the enriched table in three batches by received date, replaying the last batch."""
    table = received_sales_table(spark, new_scratch_path(spark, "received_sales"))
    batches = cut_ascending(
        read_table(spark, data_dir, "option_sales"), "received_on", 3
    )
    merge_batches(
        table, [*batches, batches[-1]], read_table(spark, data_dir, "option_costs")
    )
    return table.read().drop(*FILING)


def late_month_refresh(
    spark: SparkSession, data_dir: str, since: date = REFRESH_FROM
) -> DataFrame:
    """Load sales received before a cutoff date, merge the rest, and summarize changes by month."""
    sales_df = read_table(spark, data_dir, "option_sales")
    cost_sheet_df = read_table(spark, data_dir, "option_costs")
    table = MonthlyTable(spark, new_scratch_path(spark, "monthly_sales"))
    table.replace_months(
        clean_and_enrich(sales_df.filter(F.col("received_on") < since), cost_sheet_df)
    )
    before_df = store(
        table.read().groupBy("sale_month").agg(F.count("*").alias("rows_before"))
    )

    rewritten_months = refresh_months(
        table, sales_df.filter(F.col("received_on") >= since), cost_sheet_df
    )
    after_df = (
        table.read()
        .groupBy("sale_month")
        .agg(F.count("*").alias("rows_after"), F.sum("profit").alias("profit"))
    )
    return (
        join_lookup(after_df, before_df, ["sale_month"])
        .fillna(0, ["rows_before"])
        .select("sale_month", "rows_before", "rows_after", "profit")
        .withColumn("rewritten", in_months(rewritten_months))
    )
