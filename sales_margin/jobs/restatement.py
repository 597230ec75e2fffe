"""Restate sales from the audit results: correct costs and quarantine refunded or suspect sales."""

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sales_margin.functions.amounts import outlier_direction
from sales_margin.operators.cleaning import clean, paid, with_model_code
from sales_margin.operators.costing import DEFAULT_RULE, first_costs
from sales_margin.operators.joins import join_skewed, join_sparse
from sales_margin.operators.ordered import scan_in_order, sum_before
from sales_margin.plans.cost_audits import find_cost_outliers, list_missing_costs
from sales_margin.plans.price_audits import (
    OUTLIER_FACTOR,
    match_refunds,
    compute_median_prices,
)
from sales_margin.schemas import COST_TO_SALE, SALE_SCHEMA, SALE_COST_KEY
from sales_margin.sources.scratch import new_scratch_path, store, store_bulk
from sales_margin.sources.tables import read_table, write_table

# Cost sources in priority order, each mapped to the audit column that holds its cost.
_COST_SOURCES = {"median": "median_cost", "sheet": "material_cost", "near": "near_cost"}
_BOOKING_KEY = ["vin", "options_code", "sales_price"]
_REFUND_ORDER = ["sold_at", "option_desc", "model_text", "dealer_id"]


@dataclass(frozen=True)
class Restatement:
    """The two output tables, which together contain every published sale exactly once."""

    kept: DataFrame
    quarantined: DataFrame


def correct_sales(
    raw_sales: DataFrame, sales: DataFrame, cost_sheet: DataFrame
) -> DataFrame:
    """Add a ``status``, the best available cost and its ``cost_source`` to clean, paid ``sales``.

    A sale is ``refunded`` if a refund reverses it, else ``held`` if its price is an outlier, else
    ``kept``. ``profit`` is zero unless the sale is kept; ``old_profit`` is what the main job
    publishes. An outlier cost is replaced by the option's median cost. A missing cost is filled
    from a cost sheet row that matches when case and padding are ignored.
    """
    audited = join_sparse(
        sales, store(_find_refunded_sales(raw_sales, sales)), list(SALE_SCHEMA)
    )
    audited = join_skewed(
        audited,
        store(_build_price_cost_lookup(sales, cost_sheet)),
        SALE_COST_KEY,
        like=sales,
    )

    price = F.col("sales_price")
    is_outlier = outlier_direction(
        price, F.col("median_price"), OUTLIER_FACTOR
    ).isNotNull()
    status = F.when(F.col("refunded"), "refunded").when(is_outlier, "held")
    sources = (
        F.when(F.col(cost_col).isNotNull(), name)
        for name, cost_col in _COST_SOURCES.items()
    )
    cost = DEFAULT_RULE.cost(price, F.coalesce(*_COST_SOURCES.values()))
    return audited.select(
        *sales.columns,
        status.otherwise("kept").alias("status"),
        F.coalesce(*sources, F.lit("fallback")).alias("cost_source"),
        cost.alias("production_cost"),
        (price - DEFAULT_RULE.cost(price, F.col("material_cost"))).alias("old_profit"),
        F.when(status.isNull(), price - cost).otherwise(0.0).alias("profit"),
    )


def restate(raw_sales: DataFrame, cost_sheet: DataFrame, output: str) -> Restatement:
    """Run ``correct_sales``, writing kept rows to ``output/kept`` and others to ``output/quarantine``.

    Raises:
        RuntimeError: if the combined row count differs from the number of published sales.
    """
    sales = store_bulk(with_model_code(clean(paid(raw_sales.select(*SALE_SCHEMA)))))
    corrected = store_bulk(
        correct_sales(raw_sales.select(*SALE_SCHEMA), sales, cost_sheet)
    )
    is_kept = F.col("status") == "kept"
    kept = write_table(corrected.filter(is_kept), f"{output}/kept")
    quarantined = write_table(corrected.filter(~is_kept), f"{output}/quarantine")
    written_count = kept.count() + quarantined.count()
    expected_count = sales.count()
    if written_count != expected_count:
        raise RuntimeError(
            f"{written_count} rows were written for {expected_count} sales"
        )
    return Restatement(kept, quarantined)


def restate_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish sales with corrected costs, quarantine refunded and suspect ones, and return both."""
    sales, cost_sheet = (
        read_table(spark, data_dir, name) for name in ("option_sales", "option_costs")
    )
    result = restate(sales, cost_sheet, new_scratch_path(spark, "restated"))
    return result.kept.unionByName(result.quarantined)


def _find_refunded_sales(raw_sales: DataFrame, sales: DataFrame) -> DataFrame:
    """For each booking with N matched refunds, flag its N earliest sales as ``refunded``."""
    price = F.col("amount").cast(sales.schema["sales_price"].dataType)
    matches = match_refunds(raw_sales).withColumn("sales_price", price)
    refund_counts = store(matches.select(*_BOOKING_KEY, "matched_count"))
    candidates = join_sparse(sales, refund_counts, _BOOKING_KEY, "inner")
    nulls_last = {f"no_{name}": F.col(name).isNull() for name in _REFUND_ORDER}
    sort_columns = [name for pair in zip(nulls_last, _REFUND_ORDER) for name in pair]
    scan_input = candidates.withColumns({**nulls_last, "one": F.lit(1)})
    return scan_in_order(
        scan_input, _BOOKING_KEY, sort_columns, earlier=sum_before("one")
    ).select(
        *SALE_SCHEMA, (F.col("earlier") < F.col("matched_count")).alias("refunded")
    )


def _build_price_cost_lookup(sales: DataFrame, cost_sheet: DataFrame) -> DataFrame:
    """Return the median price and the cost from each available source, per option and model."""
    audits = [
        first_costs(cost_sheet).withColumnsRenamed(COST_TO_SALE),
        find_cost_outliers(sales, cost_sheet).withColumnsRenamed(COST_TO_SALE),
        list_missing_costs(sales, cost_sheet),
        compute_median_prices(sales),
    ]
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), audits)
        .groupBy(*SALE_COST_KEY)
        .agg(
            *(
                F.max(name).alias(name)
                for name in [*_COST_SOURCES.values(), "median_price"]
            )
        )
    )
