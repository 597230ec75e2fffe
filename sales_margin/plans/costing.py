"""Sales costing under the default rule and its variants, including the intermediate stages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sales_margin.operators import costing
from sales_margin.operators.cleaning import clean, paid, with_model_code
from sales_margin.operators.costing import DEFAULT_RULE, CostingRule
from sales_margin.operators.ordered import first_per_group
from sales_margin.operators.revisions import apply_costs_as_of_sale
from sales_margin.operators.vehicle_lines import with_vehicle_line
from sales_margin.plans.cleaning import clean_sales
from sales_margin.schemas import COST_KEY, SALE_COST_KEY
from sales_margin.sources.tables import read_table


def enriched_sales(
    spark: SparkSession, data_dir: str, rule: CostingRule = DEFAULT_RULE
) -> DataFrame:
    """Return the main job's output rows without publishing them."""
    sales = read_table(spark, data_dir, "option_sales")
    return costing.clean_and_enrich(
        sales, read_table(spark, data_dir, "option_costs"), rule
    )


def paid_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales that the main job publishes, with their model code, before costing."""
    return with_model_code(clean(paid(read_table(spark, data_dir, "option_sales"))))


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the key and cost columns from every row of the cost sheet."""
    return costing.select_cost_columns(
        read_table(spark, data_dir, "option_costs"), "material_cost"
    )


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the cost sheet by key, keeping the first row with all its columns."""
    return first_per_group(
        read_table(spark, data_dir, "option_costs"), COST_KEY, ["row_no"]
    )


def first_cost_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cost from the first cost sheet row for each option and model."""
    return costing.first_costs(read_table(spark, data_dir, "option_costs"))


def average_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each option's mean material cost across all cost sheet rows."""
    return costing.average_costs(read_table(spark, data_dir, "option_costs"))


def join_exact_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join cleaned sales to their cost by option and model, leaving unmatched costs null."""
    sales = with_model_code(clean_sales(spark, data_dir))
    raw_sales = read_table(spark, data_dir, "option_sales")
    return costing.with_exact_cost(
        sales, first_cost_lookup(spark, data_dir), like=raw_sales
    )


def join_average_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join cleaned sales to their option's mean first cost across all models."""
    lookup = first_cost_lookup(spark, data_dir)
    raw_sales = read_table(spark, data_dir, "option_sales")
    return costing.with_average_cost(
        clean_sales(spark, data_dir), lookup, like=raw_sales
    )


def join_cost_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join cleaned sales to both their exact and average costs, without choosing between them."""
    lookup = first_cost_lookup(spark, data_dir)
    sales = with_model_code(clean_sales(spark, data_dir))
    raw_sales = read_table(spark, data_dir, "option_sales")
    return costing.with_cost_candidates(sales, lookup, like=raw_sales)


def cost_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return paid sales with their listed cost, if any, and the production cost after fallback."""
    sales_with_cost = paid(join_exact_cost(spark, data_dir))
    cost = DEFAULT_RULE.cost(F.col("sales_price"), F.col("material_cost"))
    return sales_with_cost.withColumn("production_cost", cost)


def zero_cost_override(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned sales with listed cost and production cost (0 for giveaways and refunds)."""
    cost = CostingRule(keep_nonpositive=True).cost(
        F.col("sales_price"), F.col("material_cost")
    )
    return join_exact_cost(spark, data_dir).withColumn("production_cost", cost)


def profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price, cost and profit of each published sale, without descriptive columns."""
    return enriched_sales(spark, data_dir).select(
        "vin", *SALE_COST_KEY, "sales_price", "production_cost", "profit"
    )


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the published rows by choosing a cost and dropping the candidate cost columns."""
    candidates = paid(join_cost_candidates(spark, data_dir))
    cost = DEFAULT_RULE.cost(F.col("sales_price"), F.col("material_cost"))
    return costing.with_profit(candidates, cost).drop(
        "material_cost", "material_cost_avg"
    )


def enrich_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add cost and profit to every paid raw row, without cleaning or deduplication."""
    sales = read_table(spark, data_dir, "option_sales")
    return costing.enrich(sales, read_table(spark, data_dir, "option_costs"))


def enrich_average_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich sales, falling back to the option's average cost and then to 45% of the price."""
    return enriched_sales(spark, data_dir, CostingRule(average_fallback=True))


def enrich_keep_nonpositive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich sales, keeping free options and refunds at zero cost."""
    return enriched_sales(spark, data_dir, CostingRule(keep_nonpositive=True))


def enrich_all_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich sales, returning one row per sale and matching cost sheet row."""
    return enriched_sales(spark, data_dir, CostingRule(all_matches=True))


def enrich_cost_at_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich sales with the costs in effect as of the time of sale."""
    return apply_costs_as_of_sale(
        read_table(spark, data_dir, "option_sales"),
        read_table(spark, data_dir, "option_costs"),
        read_table(spark, data_dir, "cost_changes"),
    )


def enrich_vehicle_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the model's brand, platform and trade name to the enriched sales."""
    vehicle_lines = read_table(spark, data_dir, "vehicle_lines")
    return with_vehicle_line(enriched_sales(spark, data_dir), vehicle_lines)
