"""Data quality audits for the cost sheet.

Sales are aggregated by option and model before joining to the sheet, so a high-volume option does
not skew the joins. All functions that take sales expect them cleaned and with a ``model_code``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sales_margin.functions.amounts import (
    is_not_negative,
    nan_to_null,
    outlier_direction,
    sum_if,
    zero_if_negligible,
)
from sales_margin.functions.text import fold
from sales_margin.functions.totals import revenue, sale_count, sum_columns
from sales_margin.operators.cleaning import clean, valid_sales, with_model_code
from sales_margin.operators.costing import (
    DEFAULT_RULE,
    FALLBACK_RATIO,
    first_costs,
    total_profit,
    with_exact_cost,
)
from sales_margin.operators.joins import join_lookup
from sales_margin.operators.ordered import exact_medians
from sales_margin.plans.costing import paid_sales
from sales_margin.schemas import COST_KEY, COST_TO_SALE, SALE_COST_KEY, SALE_TO_COST
from sales_margin.sources.scratch import store
from sales_margin.sources.tables import read_table


def find_conflicting_costs(sales: DataFrame, cost_sheet: DataFrame) -> DataFrame:
    """Return keys with conflicting costs, and the profit on paid sales at the first and last cost."""
    cost = nan_to_null("material_cost")
    has_conflict = (F.min(cost) != F.max(cost)) | F.count(cost).between(
        1, F.count("*") - 1
    )
    conflicts = (
        cost_sheet.groupBy(*COST_KEY)
        .agg(
            F.count("*").alias("cost_rows"),
            F.min_by(cost, "row_no").alias("first_cost"),
            F.max_by(cost, "row_no").alias("last_cost"),
            F.min(cost).alias("min_cost"),
            F.max(cost).alias("max_cost"),
            has_conflict.alias("disagree"),
        )
        .filter(F.col("disagree"))
        .drop("disagree")
    )
    return join_lookup(conflicts, _aggregate_by_cost_key(sales), COST_TO_SALE).select(
        *conflicts.columns,
        F.coalesce("sale_count", F.lit(0)).alias("sale_count"),
        F.coalesce(total_profit("first_cost"), F.lit(0.0)).alias("profit_first"),
        F.coalesce(total_profit("last_cost"), F.lit(0.0)).alias("profit_last"),
    )


def measure_coverage(sales: DataFrame, cost_sheet: DataFrame) -> DataFrame:
    """Count each model's paid sales with an exact cost, and the rest by fallback reason."""
    lookup = first_costs(cost_sheet)
    options = cost_sheet.select(
        "options_code", F.lit(True).alias("option_listed")
    ).distinct()
    key_totals = join_lookup(
        join_lookup(_aggregate_by_cost_key(sales), lookup, SALE_TO_COST),
        options,
        ["options_code"],
    )
    has_cost = F.col("material_cost").isNotNull()
    is_key_listed = F.col("row_no").isNotNull()
    is_option_listed = F.col("option_listed").isNotNull()
    match_conditions = {
        "exact_count": has_cost,
        "null_cost_count": is_key_listed & ~has_cost,
        "other_model_count": is_option_listed & ~is_key_listed,
        "unknown_option_count": ~is_option_listed,
    }
    return key_totals.groupBy("model_code").agg(
        *sum_columns("sale_count"),
        *(
            _count_sales_where(condition).alias(name)
            for name, condition in match_conditions.items()
        ),
        *sum_columns("revenue"),
        (sum_if(~has_cost, F.col("revenue")) / F.sum("revenue")).alias(
            "fallback_share"
        ),
    )


def find_uncosted_keys(sales: DataFrame, cost_sheet: DataFrame) -> DataFrame:
    """Return paid sales totals for the option and model pairs that use the fallback cost ratio."""
    key_totals = with_exact_cost(_aggregate_by_cost_key(sales), first_costs(cost_sheet))
    return key_totals.filter(F.col("material_cost").isNull()).drop("material_cost")


def list_missing_costs(sales: DataFrame, cost_sheet: DataFrame) -> DataFrame:
    """Join ``find_uncosted_keys`` to the first matching costed row, ignoring case and padding."""
    normalized_keys = ["loose_option", "loose_model"]
    near_matches = (
        cost_sheet.filter(nan_to_null("material_cost").isNotNull())
        .groupBy(
            *(fold(key).alias(name) for name, key in zip(normalized_keys, COST_KEY))
        )
        .agg(
            F.min("row_no").alias("near_row_no"),
            F.min_by("material_cost", "row_no").alias("near_cost"),
        )
    )
    uncosted_keys = find_uncosted_keys(sales, cost_sheet).withColumns(
        {name: fold(key) for name, key in zip(normalized_keys, SALE_COST_KEY)}
    )
    return join_lookup(uncosted_keys, near_matches, normalized_keys).drop(
        *normalized_keys
    )


def find_unused_keys(sales: DataFrame, cost_sheet: DataFrame) -> DataFrame:
    """Return cost keys with no matching sale, flagging those whose option sold on another model."""
    sold_keys = sales.select(
        "options_code", F.col("model_code").alias("model")
    ).distinct()
    # Counting models makes Spark reuse the distinct pairs, so the sales are scanned only once.
    sold_options = sold_keys.groupBy("options_code").agg(
        F.count("model").alias("models_sold")
    )
    unused_keys = join_lookup(first_costs(cost_sheet), sold_keys, COST_KEY, "left_anti")
    return join_lookup(unused_keys, sold_options, ["options_code"]).select(
        *COST_KEY,
        "row_no",
        "material_cost",
        F.col("models_sold").isNotNull().alias("option_sold"),
    )


def find_losses(sales: DataFrame, cost_sheet: DataFrame) -> DataFrame:
    """Return option and model pairs given away or sold below listed cost, with their losses."""
    price = F.col("sales_price")
    cost = F.col("material_cost")
    is_free = price == 0
    is_underpriced = (price > 0) & (price < cost)
    return (
        _count_costed_sales_by_price(sales.filter(is_not_negative(price)), cost_sheet)
        .groupBy(*SALE_COST_KEY, "material_cost")
        .agg(
            *sum_columns("sale_count"),
            _count_sales_where(is_free).alias("free_count"),
            (_count_sales_where(is_free) * cost).alias("free_cost"),
            _count_sales_where(is_underpriced).alias("underpriced_count"),
            sum_if(is_underpriced, F.col("sale_count") * (cost - price)).alias(
                "underpriced_loss"
            ),
            F.min(price).alias("lowest_price"),
        )
        .filter(F.col("lowest_price") < cost)
        .drop("lowest_price")
    )


def fit_cost_ratios(sales: DataFrame, cost_sheet: DataFrame) -> DataFrame:
    """Fit each model's cost-to-price ratio on paid sales and compare its MAE with the default's."""
    price = F.col("sales_price")
    cost = F.col("material_cost")
    count = F.col("sale_count")
    price_counts = store(_count_costed_sales_by_price(sales, cost_sheet))
    fitted_ratio = (F.sum(count * cost) / F.sum(count * price)).alias("fitted_ratio")
    ratios = store(price_counts.groupBy("model_code").agg(fitted_ratio))

    def mean_absolute_error(ratio: Column | float) -> Column:
        return zero_if_negligible(
            F.sum(count * F.abs(cost - price * ratio)) / F.sum(count)
        )

    return (
        join_lookup(price_counts, ratios, ["model_code"])
        .groupBy("model_code")
        .agg(
            *sum_columns("sale_count"),
            F.max("fitted_ratio").alias("fitted_ratio"),
            mean_absolute_error(FALLBACK_RATIO).alias("default_error"),
            mean_absolute_error(F.col("fitted_ratio")).alias("fitted_error"),
        )
    )


def find_cost_outliers(
    sales: DataFrame, cost_sheet: DataFrame, factor: float = 5, min_group_size: int = 3
) -> DataFrame:
    """Return first costs over ``factor`` times above or below their option's median positive cost.

    Options with fewer than ``min_group_size`` positive costs are skipped. ``profit_correction`` is
    the change in published profit if the key's paid sales were costed at the median.
    """
    cost = F.col("material_cost")
    median = F.col("median")
    lookup = first_costs(cost_sheet).dropna(subset=["options_code", "material_cost"])
    medians = exact_medians(lookup.filter(cost > 0), ["options_code"], "material_cost")
    eligible_medians = medians.filter(F.col("group_size") >= min_group_size)
    outliers = (
        join_lookup(lookup, eligible_medians, ["options_code"], "inner")
        .withColumn("direction", outlier_direction(cost, median, factor))
        .dropna(subset="direction")
    )
    units_sold = F.coalesce("sale_count", F.lit(0))
    return join_lookup(outliers, _aggregate_by_cost_key(sales), COST_TO_SALE).select(
        *lookup.columns,
        median.alias("median_cost"),
        "direction",
        units_sold.alias("sale_count"),
        (units_sold * (cost - median)).alias("profit_correction"),
    )


def reconcile_profit(sales: DataFrame, cost_sheet: DataFrame) -> DataFrame:
    """Return each model's published profit net of the giveaways and refunds the price filter drops.

    The fallback ratio cannot apply to a zero price, so giveaways with no listed cost are only counted.
    """
    price = F.col("sales_price")
    cost = F.col("material_cost")
    count = F.col("sale_count")
    published_profit = sum_if(
        price > 0, count * (price - DEFAULT_RULE.cost(price, cost))
    )
    giveaway_cost = sum_if(price == 0, count * cost)
    refunds = sum_if(price < 0, count * -price)
    return (
        with_exact_cost(
            _count_by_price(sales.filter(price.isNotNull())), first_costs(cost_sheet)
        )
        .groupBy("model_code")
        .agg(
            published_profit.alias("published_profit"),
            giveaway_cost.alias("giveaway_cost"),
            _count_sales_where((price == 0) & cost.isNull()).alias(
                "uncosted_giveaways"
            ),
            refunds.alias("refunded"),
            (published_profit - giveaway_cost - refunds).alias("net_profit"),
        )
    )


def cost_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cost keys with conflicting rows and the profit impact of keeping the first row."""
    cost_sheet = read_table(spark, data_dir, "option_costs")
    return find_conflicting_costs(paid_sales(spark, data_dir), cost_sheet)


def cost_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exact-cost coverage of each model's revenue and why the rest uses the 45% fallback."""
    cost_sheet = read_table(spark, data_dir, "option_costs")
    return measure_coverage(paid_sales(spark, data_dir), cost_sheet)


def missing_cost_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """List sold option and model pairs without a cost, with their revenue and any near match."""
    cost_sheet = read_table(spark, data_dir, "option_costs")
    return list_missing_costs(paid_sales(spark, data_dir), cost_sheet)


def unused_cost_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List cost sheet entries with no matching sale, as candidates for removal or correction."""
    sales = with_model_code(valid_sales(read_table(spark, data_dir, "option_sales")))
    return find_unused_keys(sales, read_table(spark, data_dir, "option_costs"))


def loss_making_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """List options sold below their listed cost, including giveaways the main job filters out."""
    raw_sales = read_table(spark, data_dir, "option_sales").filter(
        is_not_negative(F.col("sales_price"))
    )
    return find_losses(
        with_model_code(clean(raw_sales)), read_table(spark, data_dir, "option_costs")
    )


def fit_fallback_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the 45% fallback ratio with each model's fitted ratio on sales with a known cost."""
    return fit_cost_ratios(
        paid_sales(spark, data_dir), read_table(spark, data_dir, "option_costs")
    )


def cost_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report costs far from their option's median across models, and their profit impact."""
    cost_sheet = read_table(spark, data_dir, "option_costs")
    return find_cost_outliers(paid_sales(spark, data_dir), cost_sheet)


def net_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's published profit net of giveaway costs and refunds."""
    sales = with_model_code(clean(read_table(spark, data_dir, "option_sales")))
    return reconcile_profit(sales, read_table(spark, data_dir, "option_costs"))


def _aggregate_by_cost_key(sales: DataFrame) -> DataFrame:
    return sales.groupBy(*SALE_COST_KEY).agg(sale_count(), revenue())


def _count_by_price(sales: DataFrame) -> DataFrame:
    return sales.groupBy(*SALE_COST_KEY, "sales_price").agg(sale_count())


def _count_costed_sales_by_price(sales: DataFrame, cost_sheet: DataFrame) -> DataFrame:
    """Count sales at each price for the option and model pairs that have a listed cost."""
    return with_exact_cost(_count_by_price(sales), first_costs(cost_sheet)).dropna(
        subset="material_cost"
    )


def _count_sales_where(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("sale_count")).otherwise(0))
