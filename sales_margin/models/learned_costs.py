"""Predict a cost for each sold option and model, as a better fallback than a flat cost ratio.

The prediction is multiplicative: the option's list price, times a global ratio, times one factor
each for the vehicle model, the option description and the option itself. The factors are fitted
stagewise in that order, each on the residuals of the previous stages. An option with known costs
on other models is therefore estimated from those, and an unseen option from its price and from
options with the same description.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sales_margin.functions.text import fold
from sales_margin.models.folds import NO_FOLD, assign_fold, expand_training_folds
from sales_margin.models.option_profiles import (
    estimate_list_prices,
    count_price_points,
    get_most_common_wordings,
)
from sales_margin.models.two_way_costs import get_known_log_costs
from sales_margin.operators.costing import FALLBACK_RATIO, first_costs, with_exact_cost
from sales_margin.operators.joins import join_lookup
from sales_margin.operators.ordered import exact_medians
from sales_margin.plans.costing import paid_sales
from sales_margin.schemas import SALE_COST_KEY
from sales_margin.sources.scratch import store
from sales_margin.sources.tables import read_table

# (grouping keys, prior weight) per factor. The weight is a pseudo-count that shrinks it toward 1.
FACTORS = (((), 1.0), (("model",), 5.0), (("wording",), 5.0), (("option",), 0.25))
# Costs more than 4x off the current estimate are treated as data errors and excluded from the fit.
MAX_LOG_ERROR = math.log(4)


def predict_costs(sales: DataFrame, cost_sheet: DataFrame) -> DataFrame:
    """Return the median price, any known cost and out-of-fold prediction per option-model pair."""
    price_points = count_price_points(sales.dropna(subset=SALE_COST_KEY))
    # Normalize codes so that case and padding variants share the same factors and holdout fold.
    option = fold("options_code").alias("option")
    model = fold("model_code").alias("model")
    medians = exact_medians(price_points, SALE_COST_KEY, "sales_price", weight="count")
    pairs = store(
        with_exact_cost(medians, first_costs(cost_sheet)).select(
            *SALE_COST_KEY,
            F.col("median").alias("median_price"),
            F.when(F.col("material_cost") > 0, F.col("material_cost")).alias(
                "known_cost"
            ),
            option,
            model,
        )
    )
    wordings = get_most_common_wordings(
        price_points.select(option, "option_desc", "count"), "option"
    )
    profiles = store(
        join_lookup(estimate_list_prices(pairs, "option"), wordings, ["option"]).select(
            "option",
            "wording",
            F.ln(F.col("list_price") * FALLBACK_RATIO).alias("estimate"),
        )
    )

    labels = get_known_log_costs(cost_sheet).withColumnRenamed("model", "model_code")
    examples = join_lookup(
        labels.select(option, model, "log_cost"), profiles, ["option"], "inner"
    )
    holdout_fold = assign_fold("option", "model")
    training = expand_training_folds(store(examples.withColumn("fold", holdout_fold)))
    predictions = join_lookup(pairs, profiles, ["option"]).withColumn(
        "fold", F.when(F.col("known_cost").isNull(), NO_FOLD).otherwise(holdout_fold)
    )
    for keys, prior_weight in FACTORS:
        factors = _fit_factor(training, keys, prior_weight)
        training, predictions = (
            _apply_factor(df, factors, keys) for df in (training, predictions)
        )
    return predictions.select(
        *SALE_COST_KEY,
        "median_price",
        "known_cost",
        F.exp("estimate").alias("predicted_cost"),
    )


def learn_missing_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted material cost and any known cost for each sold option-model pair."""
    return predict_costs(
        paid_sales(spark, data_dir), read_table(spark, data_dir, "option_costs")
    )


def _fit_factor(
    training: DataFrame, keys: tuple[str, ...], prior_weight: float
) -> DataFrame:
    residual = F.col("log_cost") - F.col("estimate")
    # The global ratio is fitted first, on all rows, as there is no fit yet to detect outliers with.
    if keys:
        training = training.dropna(subset=keys).filter(F.abs(residual) <= MAX_LOG_ERROR)
    log_factor = F.sum(residual) / (F.count("*") + prior_weight)
    return store(training.groupBy("fold", *keys).agg(log_factor.alias("log_factor")))


def _apply_factor(
    df: DataFrame, factors: DataFrame, keys: tuple[str, ...]
) -> DataFrame:
    estimate = F.col("estimate") + F.coalesce("log_factor", F.lit(0.0))
    joined = join_lookup(df, factors, ["fold", *keys])
    return joined.withColumn("estimate", estimate).drop("log_factor")
