"""The main job: clean and deduplicate option sales, apply costs and publish the result as CSV."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sales_margin.operators.cleaning import (
    summarize_deduplication,
    count_duplicates,
    valid_sales,
)
from sales_margin.operators.costing import (
    DEFAULT_RULE,
    CostingRule,
    apply_costs,
    prepare_cost_rows,
)
from sales_margin.sources.csv_files import write_csv
from sales_margin.sources.inputs import is_parquet, read_cost_sheet, read_sales
from sales_margin.sources.scratch import new_scratch_path, store_bulk
from sales_margin.sources.tables import table_path

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TransformResult:
    """Run metrics and the enriched ``rows``. ``written`` is true if the rows were published."""

    rows: DataFrame
    rows_valid: int
    duplicates_removed: int
    written: bool


def run_transform(
    spark: SparkSession,
    sales_path: str,
    costs_path: str,
    destinations: Sequence[str],
    rule: CostingRule = DEFAULT_RULE,
    gzip: bool = False,
    **csv_options: bool,
) -> TransformResult:
    """Enrich the sales with costs from the cost sheet and write them to each destination.

    If no sale has a valid VIN, the input is treated as corrupt and nothing is written. Existing
    output is preserved in that case, and also if the job fails. If no valid sale has a positive
    price, the output contains only a header. ``gzip`` compresses the output. ``csv_options`` are
    passed to ``read_csv``.

    Raises:
        MissingColumnError: if an input is missing a required column.
    """
    if isinstance(destinations, str):
        destinations = [destinations]
    sales = read_sales(spark, sales_path, **csv_options)
    cost_rows = prepare_cost_rows(
        read_cost_sheet(spark, costs_path, **csv_options), sales, rule
    )
    valid_df = valid_sales(sales)
    if not is_parquet(sales_path):
        # The keys are scanned in a separate pass first, so materialize to avoid slow CSV reparsing.
        valid_df = store_bulk(valid_df)

    # Filter on price last, so the audit and all destinations share one shuffle of the input.
    deduplicated = count_duplicates(valid_df)
    costed = store_bulk(apply_costs(deduplicated, cost_rows, rule, like=valid_df))
    audit = summarize_deduplication(
        deduplicated if rule.all_matches else costed
    ).first()
    enriched = costed.filter(rule.keeps(F.col("sales_price"))).drop("_copies")

    if audit.rows_after == 0:
        log.error("No sale in %s has a valid VIN; nothing was written", sales_path)
        return TransformResult(enriched, 0, 0, written=False)
    log.info(
        "Removed %d duplicates from %d rows",
        audit.duplicates_removed,
        audit.rows_before,
    )
    write_csv(enriched, *destinations, gzip=gzip)
    log.info("Published the enriched sales to %s", ", ".join(destinations))
    return TransformResult(
        enriched, audit.rows_before, audit.duplicates_removed, written=True
    )


def transform_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, deduplicate and cost the sales, publish them to two CSV destinations and return them."""
    output_dir = new_scratch_path(spark, "transform")
    return run_transform(
        spark,
        table_path(data_dir, "option_sales"),
        table_path(data_dir, "option_costs"),
        [f"{output_dir}/published", f"{output_dir}/archive"],
        gzip=True,
    ).rows
