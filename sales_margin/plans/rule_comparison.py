"""Compare per-model metrics under the published costing rule and its variants."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sales_margin.functions.amounts import AMOUNT_TOLERANCE
from sales_margin.functions.totals import sale_count, sum_columns
from sales_margin.operators import costing
from sales_margin.operators.cleaning import paid, with_model_code
from sales_margin.operators.costing import FALLBACK_RATIO, CostingRule
from sales_margin.operators.joins import join_lookup
from sales_margin.operators.ordered import scan_in_order, sum_before
from sales_margin.plans.cleaning import clean_sales
from sales_margin.schemas import SALE_COST_KEY
from sales_margin.sources.scratch import checkpoint
from sales_margin.sources.tables import read_table

_SINGLE_COST_RULES = {
    "default": CostingRule(),
    "average_fallback": CostingRule(average_fallback=True),
    "keep_nonpositive": CostingRule(keep_nonpositive=True),
}
_METRIC_COLUMNS = ("row_count", "loss_count", "revenue", "production_cost", "profit")


def compare_rules(cleaned_df: DataFrame, cost_sheet_df: DataFrame) -> DataFrame:
    """Aggregate metrics by costing rule and model in one pass over the cleaned sales.

    Sales are pre-aggregated by option, model and price, since no rule distinguishes within a group.
    """
    prices_df = checkpoint(
        with_model_code(cleaned_df.filter(F.col("sales_price").isNotNull()))
        .groupBy(*SALE_COST_KEY, "sales_price")
        .agg(sale_count())
    )
    metrics_df = _evaluate_single_cost_rules(prices_df, cost_sheet_df).unionByName(
        _evaluate_all_matches_rule(paid(prices_df), cost_sheet_df)
    )
    return metrics_df.groupBy("costing_rule", "model_code").agg(
        *sum_columns(*_METRIC_COLUMNS)
    )


def costing_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, cost and profit per model under the published rule and its three variants."""
    return compare_rules(
        clean_sales(spark, data_dir), read_table(spark, data_dir, "option_costs")
    )


def _evaluate_single_cost_rules(
    prices_df: DataFrame, cost_sheet_df: DataFrame
) -> DataFrame:
    price = F.col("sales_price")
    count = F.col("sale_count")

    def build_metrics(name: str, rule: CostingRule) -> Column:
        cost = rule.cost(price, F.col("material_cost"), F.col("material_cost_avg"))
        return F.struct(
            F.when(rule.keeps(price), name).alias("costing_rule"),
            count.alias("row_count"),
            F.when(price - cost < -AMOUNT_TOLERANCE, count)
            .otherwise(0)
            .alias("loss_count"),
            (count * price).alias("revenue"),
            (count * cost).alias("production_cost"),
            (count * (price - cost)).alias("profit"),
        )

    lookup_df = costing.first_costs(cost_sheet_df)
    candidates_df = costing.with_average_cost(
        costing.with_exact_cost(prices_df, lookup_df), lookup_df
    )
    rule_metrics = F.array(
        *(build_metrics(name, rule) for name, rule in _SINGLE_COST_RULES.items())
    )
    return candidates_df.select("model_code", F.inline(rule_metrics)).dropna(
        subset="costing_rule"
    )


def _evaluate_all_matches_rule(
    prices_df: DataFrame, cost_sheet_df: DataFrame
) -> DataFrame:
    """Compute totals over all matching (sale, cost row) pairs without a many-to-many join."""
    costs_df = costing.select_cost_columns(cost_sheet_df, "amount").withColumnRenamed(
        "model", "model_code"
    )
    cost_stats_df = costs_df.groupBy(*SALE_COST_KEY).agg(
        F.count("*").alias("matches"),
        F.count_if(F.col("amount").isNull()).alias("uncosted"),
        F.sum("amount").alias("listed_cost"),
        F.max("amount").alias("highest_cost"),
    )
    joined_df = join_lookup(prices_df, cost_stats_df, SALE_COST_KEY).fillna(
        {"matches": 1, "uncosted": 1, "listed_cost": 0.0}
    )
    price = F.col("sales_price")
    count = F.col("sale_count")
    match_count = F.col("matches")
    cost = F.col("listed_cost") + F.col("uncosted") * price * FALLBACK_RATIO
    totals_df = joined_df.select(
        "model_code",
        (count * match_count).alias("row_count"),
        F.lit(0).alias("loss_count"),
        (count * match_count * price).alias("revenue"),
        (count * cost).alias("production_cost"),
        (count * (match_count * price - cost)).alias("profit"),
    )
    losses_df = _count_loss_pairs(
        joined_df.filter(price < F.col("highest_cost")), costs_df
    )
    return totals_df.unionByName(losses_df, allowMissingColumns=True).withColumn(
        "costing_rule", F.lit("all_matches")
    )


def _count_loss_pairs(prices_df: DataFrame, costs_df: DataFrame) -> DataFrame:
    """Count losses by sorting each key's prices and costs descending and counting preceding costs."""
    cost_counts_df = (
        costs_df.dropna(subset="amount").groupBy(*SALE_COST_KEY, "amount").count()
    )
    break_even = (F.col("sales_price") + AMOUNT_TOLERANCE).alias("amount")
    combined_df = (
        prices_df.select(*SALE_COST_KEY, break_even, "sale_count")
        .unionByName(cost_counts_df, allowMissingColumns=True)
        .withColumn("cheapness", -F.col("amount"))
    )
    return (
        scan_in_order(
            combined_df,
            SALE_COST_KEY,
            ["cheapness", "count"],
            dearer=sum_before("count"),
        )
        .dropna(subset="sale_count")
        .select(
            "model_code", (F.col("sale_count") * F.col("dearer")).alias("loss_count")
        )
    )
