"""Model code extraction from free-text descriptions. Each distinct description is parsed once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sales_margin.functions.codes import (
    model_code,
    extract_model_code_candidates,
    stated_model_code,
)
from sales_margin.operators.joins import join_lookup
from sales_margin.operators.ordered import first_per_group
from sales_margin.sources.tables import read_table


def count_model_texts(sales: DataFrame) -> DataFrame:
    """Return each distinct ``model_text`` with the model code used for costing and its row count."""
    text_counts = sales.groupBy("model_text").agg(F.count("*").alias("row_count"))
    return text_counts.select(
        "model_text",
        model_code("model_text").alias("model_code"),
        stated_model_code("model_text").isNotNull().alias("has_code"),
        "row_count",
    )


def suggest_repairs(sales: DataFrame, cost_sheet: DataFrame) -> DataFrame:
    """Return descriptions that mention a cost sheet model but are costed under a different code.

    The code may be malformed, or follow a false match such as the model year in ``MY2024 K412``.
    ``repaired_code`` is the first result of ``extract_model_code_candidates`` found in the sheet.
    """
    candidates = count_model_texts(sales).select(
        "*",
        F.posexplode(extract_model_code_candidates("model_text")).alias(
            "place", "repaired_code"
        ),
    )
    models = cost_sheet.select("model").distinct()
    matched_candidates = join_lookup(
        candidates, models, {"repaired_code": "model"}, "inner"
    )
    return (
        first_per_group(matched_candidates, ["model_text"], ["place"])
        .filter(F.col("repaired_code") != F.col("model_code"))
        .select("model_text", "model_code", "repaired_code", "row_count")
    )


def extract_model_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the model code from each distinct description and flag whether one was found."""
    return count_model_texts(read_table(spark, data_dir, "option_sales"))


def repair_model_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest corrections for descriptions whose code is malformed or masked by a false match."""
    sales = read_table(spark, data_dir, "option_sales")
    return suggest_repairs(sales, read_table(spark, data_dir, "option_costs"))
