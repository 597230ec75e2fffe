"""Segment buyers using k-means clustering on the common options installed in each vehicle."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sales_margin.operators.baskets import Baskets
from sales_margin.operators.joins import join_lookup
from sales_margin.sources.scratch import checkpoint
from sales_margin.sources.tables import read_table

# K-means can produce an empty cluster, in which case the fit is retried with a new seed.
MAX_STARTS = 20


def find_segments(
    baskets: Baskets, num_segments: int = 5, support_divisor: int = 100
) -> DataFrame:
    """Return each vehicle's ``segment`` and its number of common options.

    An option is common if it meets a minimum support of 1 / ``support_divisor``. Vehicles with the
    same common options are fitted as one weighted point, so they share a segment and a popular
    configuration is no more expensive to fit than a rare one.
    """
    common_options = baskets.common_options(baskets.one_in(support_divisor))
    common_code = F.when(F.col("carriers").isNotNull(), F.col("options_code"))
    vehicles = checkpoint(
        join_lookup(baskets.items, common_options, ["options_code"])
        .groupBy("vin")
        .agg(F.sort_array(F.collect_list(common_code)).alias("options"))
    )
    configurations = checkpoint(vehicles.groupBy("options").count())
    sample_configs = sorted(
        row.options for row in configurations.take(num_segments + 1)
    )
    if len(sample_configs) <= num_segments:
        config_array = F.lit(sample_configs).cast("array<array<string>>")
        assigned = vehicles.withColumn(
            "segment", F.array_position(config_array, F.col("options")) - 1
        )
    else:
        vocabulary = sorted(row.options_code for row in common_options.collect())
        encoder = CountVectorizerModel.from_vocabulary(
            vocabulary, "options", "features"
        )
        model = _fit(encoder.transform(configurations), num_segments)
        assigned = model.transform(encoder.transform(vehicles))
    return assigned.select(
        "vin",
        F.array_size("options").alias("common_options"),
        F.col("segment").cast("int"),
    )


def segment_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each vehicle to one of five buyer segments based on its common options."""
    return find_segments(
        Baskets.from_sales(read_table(spark, data_dir, "option_sales"))
    )


def _fit(points: DataFrame, k: int):
    for seed in range(MAX_STARTS):
        model = KMeans(
            k=k,
            weightCol="count",
            predictionCol="segment",
            maxIter=200,
            tol=1e-3,
            seed=seed,
        ).fit(points)
        cluster_sizes = model.summary.clusterSizes
        if len(cluster_sizes) == k and all(cluster_sizes):
            return model
    raise RuntimeError(f"k-means left a segment empty in each of {MAX_STARTS} starts")
