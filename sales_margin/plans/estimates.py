"""Approximate aggregations using bounded-size sketches and sampling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sales_margin.functions.calendar import utc_quarter
from sales_margin.functions.totals import sale_count, sale_totals
from sales_margin.operators.baskets import get_installed_options
from sales_margin.operators.cleaning import filter_known_vehicles
from sales_margin.operators.joins import join_lookup
from sales_margin.operators.ordered import top_per_group
from sales_margin.plans.costing import enriched_sales
from sales_margin.sources.scratch import checkpoint, new_scratch_path
from sales_margin.sources.tables import read_table, write_table

# 2^14 registers: at most 16 KB per sketch, for a standard error of 0.8%.
SKETCH_PRECISION = 14
QUANTILES = {
    "profit_p05": 0.05,
    "profit_p50": 0.5,
    "profit_p95": 0.95,
    "profit_p99": 0.99,
}
# The relative rank error within each group is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000


def write_vehicle_sketches(sales: DataFrame, path: str) -> DataFrame:
    """Write and return a HyperLogLog sketch of the VINs for each option and quarter.

    Sketches ignore duplicates, so the raw sales need no deduplication.
    """
    sketches = (
        get_installed_options(sales)
        .filter(F.col("sold_at").isNotNull())
        .groupBy("options_code", utc_quarter("sold_at").alias("sale_period"))
        .agg(F.hll_sketch_agg("vin", SKETCH_PRECISION).alias("sketch"))
    )
    return write_table(sketches, path)


def estimate_vehicles(sketches: DataFrame) -> DataFrame:
    """Merge sketches across loads to estimate distinct VINs per option, by quarter and ``all``."""
    return (
        sketches.withColumn(
            "sale_period", F.explode(F.array("sale_period", F.lit("all")))
        )
        .groupBy("options_code", "sale_period")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("vehicle_estimate"))
    )


def estimate_profit_quantiles(enriched: DataFrame) -> DataFrame:
    """Return the sale count and approximate profit ``QUANTILES`` for each model."""
    percentiles = F.percentile_approx(
        "profit", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return enriched.groupBy("model_code").agg(
        sale_count(),
        *(percentiles[index].alias(name) for index, name in enumerate(QUANTILES)),
    )


def sample_vehicles(enriched: DataFrame, samples_per_model: int = 25) -> DataFrame:
    """Return a weighted vehicle sample stratified by model, using the lowest SHA-256 VIN hashes.

    Sampling is deterministic: new data only replaces a vehicle with one that has a lower hash.
    """
    vehicles = checkpoint(
        filter_known_vehicles(enriched).groupBy("model_code", "vin").agg(*sale_totals())
    )
    weights = vehicles.groupBy("model_code").agg(
        (F.count("*") / F.least(F.count("*"), F.lit(samples_per_model))).alias("weight")
    )
    sample = top_per_group(
        vehicles, ["model_code"], [F.sha2("vin", 256)], samples_per_model, "draw_no"
    )
    return join_lookup(sample.drop("draw_no"), weights, ["model_code"])


def approx_vehicle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct vehicles per option, by quarter and overall, from stored sketches."""
    sales = read_table(spark, data_dir, "option_sales")
    return estimate_vehicles(
        write_vehicle_sketches(sales, new_scratch_path(spark, "sketches"))
    )


def approx_profit_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distribution of profit per option sale for each model."""
    return estimate_profit_quantiles(enriched_sales(spark, data_dir))


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic, weighted sample of 25 vehicles per model for manual cost review."""
    return sample_vehicles(enriched_sales(spark, data_dir))
