"""Impute missing costs using two-way fixed effects (levels) for option and vehicle model.

Fits ``ln(cost) = option level + model level`` by least squares, with an L2 penalty on the model
levels to make the solution unique. Given the model levels, each option level is a simple mean.
Substituting it leaves one linear equation per model, regardless of the number of options:

    (1 + n) * level - sum over its options of (their mean model level) = excess

where ``n`` is the model's number of known costs and ``excess`` is the total deviation of its log
costs from their option means. Options are aggregated once into a sparse matrix with an entry for
each pair of models that share an option. The system is then solved by the conjugate gradient
method, which scales to any number of models.
"""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sales_margin.operators.costing import first_costs
from sales_margin.operators.joins import join_lookup
from sales_margin.plans.cost_audits import find_uncosted_keys
from sales_margin.plans.costing import paid_sales
from sales_margin.schemas import COST_KEY, SALE_COST_KEY
from sales_margin.sources.scratch import IterationCheckpointer, store
from sales_margin.sources.tables import read_table

# Convergence threshold for the residual's L2 norm, which bounds the error in every level.
TOLERANCE = 1e-10


def get_known_log_costs(cost_sheet: DataFrame) -> DataFrame:
    """Return ``log_cost`` for each cost key with no null fields and a positive first cost."""
    known_costs = (
        first_costs(cost_sheet)
        .dropna(subset=COST_KEY)
        .filter(F.col("material_cost") > 0)
    )
    return known_costs.select(*COST_KEY, F.ln("material_cost").alias("log_cost"))


def fit_levels(cost_sheet: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fit and return the ``option_level`` of each option and the ``model_level`` of each model."""
    costs = get_known_log_costs(cost_sheet)
    option_means = costs.groupBy("options_code").agg(
        F.avg("log_cost").alias("option_mean"), (1 / F.count("*")).alias("share")
    )
    known_costs = store(join_lookup(costs, option_means, ["options_code"]))
    equations = known_costs.groupBy("model").agg(
        (F.count("*") + 1.0).alias("weight"),
        F.sum(F.col("log_cost") - F.col("option_mean")).alias("residual"),
    )
    other_models = known_costs.select("options_code", F.col("model").alias("other"))
    coupling_matrix = (
        join_lookup(known_costs, other_models, ["options_code"], "inner")
        .groupBy("model", "other")
        .agg(F.sum("share").alias("share"))
    )
    model_levels = _solve_conjugate_gradient(equations, store(coupling_matrix))
    option_levels = (
        join_lookup(known_costs, model_levels, ["model"])
        .groupBy("options_code")
        .agg(F.avg(F.col("log_cost") - F.col("model_level")).alias("option_level"))
    )
    return option_levels, model_levels


def impute_costs(sales: DataFrame, cost_sheet: DataFrame) -> DataFrame:
    """Impute missing costs for sold pairs whose option and model both have a fitted level."""
    option_levels, model_levels = fit_levels(cost_sheet)
    with_option_level = join_lookup(
        find_uncosted_keys(sales, cost_sheet), option_levels, ["options_code"], "inner"
    )
    return join_lookup(
        with_option_level, model_levels, {"model_code": "model"}, "inner"
    ).select(
        *SALE_COST_KEY,
        "sale_count",
        F.exp(F.col("option_level") + F.col("model_level")).alias("imputed_cost"),
    )


def impute_costs_two_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute costs for sold option-model pairs that have no cost in the cost sheet."""
    return impute_costs(
        paid_sales(spark, data_dir), read_table(spark, data_dir, "option_costs")
    )


def _solve_conjugate_gradient(
    equations: DataFrame, coupling_matrix: DataFrame
) -> DataFrame:
    """Solve for model levels by Chronopoulos-Gear conjugate gradient (one pass per iteration)."""
    level, residual, direction, direction_matvec, residual_matvec = map(
        F.col, ("model_level", "residual", "direction", "push", "product")
    )
    # Diagonal preconditioning makes models with many and few known costs converge at the same rate.
    scaled_residual = residual / F.col("weight")
    checkpointer = IterationCheckpointer()
    state = checkpointer.store(
        equations.withColumns(
            dict.fromkeys(["model_level", "direction", "push"], F.lit(0.0))
        )
    )
    prev_gamma, alpha = float("inf"), 1.0
    while True:
        residual_vector = state.select(
            F.col("model").alias("other"), scaled_residual.alias("guess")
        )
        coupling_terms = (
            join_lookup(coupling_matrix, residual_vector, ["other"], "inner")
            .groupBy("model")
            .agg(F.sum(F.col("share") * F.col("guess")).alias("pull"))
        )
        observation = Observation()
        state = checkpointer.store(
            join_lookup(state, coupling_terms, ["model"])
            .withColumn("product", residual - F.col("pull"))
            .drop("pull")
            .observe(
                observation,
                F.sum(residual**2).alias("squared"),
                F.sum(scaled_residual * residual).alias("current"),
                F.sum(scaled_residual * residual_matvec).alias("curvature"),
            )
        )
        squared_norm, gamma, delta = map(
            observation.get.get, ("squared", "current", "curvature")
        )
        if not (squared_norm or 0) > TOLERANCE**2:
            return state.select("model", "model_level")
        beta = gamma / prev_gamma
        prev_gamma = gamma
        alpha = gamma / (delta - beta * gamma / alpha)
        state = state.withColumns(
            {
                "direction": scaled_residual + beta * direction,
                "push": residual_matvec + beta * direction_matvec,
            }
        ).withColumns(
            {
                "model_level": level + alpha * direction,
                "residual": residual - alpha * direction_matvec,
            }
        )
