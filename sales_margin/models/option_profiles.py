"""Derive each option code's normalized description and list price from sales data alone."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sales_margin.functions.text import words
from sales_margin.operators.joins import join_lookup
from sales_margin.operators.ordered import first_per_group
from sales_margin.schemas import SALE_COST_KEY
from sales_margin.sources.scratch import store

# Removed from descriptions so that, for example, "tow bar in moss" matches "tow bar, moss".
STOP_WORDS = ("and", "for", "in", "with")
# Log prices at least this far from the option's median are outliers, excluded from model markups.
_MAX_MODEL_MARKUP = 1.0


def count_price_points(sales: DataFrame) -> DataFrame:
    """Count sales by option, model, description and price, and materialize the result for reuse."""
    return store(sales.groupBy(*SALE_COST_KEY, "option_desc", "sales_price").count())


def get_most_common_wordings(
    price_points: DataFrame, code_col: str = "options_code"
) -> DataFrame:
    """Return each code's most common ``wording``: a description's sorted, distinct keywords."""
    keywords = F.array_except(words("option_desc"), F.lit(list(STOP_WORDS)))
    wording_counts = (
        price_points.groupBy(code_col, "option_desc")
        .agg(F.sum("count").alias("uses"))
        .groupBy(code_col, F.array_join(F.sort_array(keywords), " ").alias("wording"))
        .agg(F.sum("uses").alias("uses"))
    )
    order_by = [
        F.coalesce(F.col("wording") == "", F.lit(True)),
        F.desc("uses"),
        "wording",
    ]
    return first_per_group(wording_counts, [code_col], order_by).select(
        code_col, F.nullif("wording", F.lit("")).alias("wording")
    )


def estimate_list_prices(
    prices: DataFrame, code_col: str = "options_code"
) -> DataFrame:
    """Estimate each code's ``list_price`` as its median markup-adjusted price across models.

    The same option sells for more on a more expensive model. Removing that markup from each
    ``median_price`` makes codes sold on different models comparable.
    """
    log_prices = prices.select(
        code_col, "model_code", F.ln("median_price").alias("log_price")
    )
    medians = log_prices.groupBy(code_col).agg(
        F.percentile_approx("log_price", 0.5).alias("centre")
    )
    markup = F.col("log_price") - F.col("centre")
    markups = (
        join_lookup(log_prices, medians, [code_col])
        .filter(F.abs(markup) < _MAX_MODEL_MARKUP)
        .groupBy("model_code")
        .agg((F.sum(markup) / (F.count("*") + 1)).alias("markup"))
    )
    adjusted_log_price = F.col("log_price") - F.coalesce("markup", F.lit(0.0))
    return (
        join_lookup(log_prices, markups, ["model_code"])
        .groupBy(code_col)
        .agg(F.exp(F.percentile_approx(adjusted_log_price, 0.5)).alias("list_price"))
    )
