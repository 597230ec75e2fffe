"""Data quality audits for VIN errors that cleaning does not catch."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sales_margin.functions.codes import VIN_LENGTH, vin_class
from sales_margin.operators.cleaning import (
    normalize,
    filter_known_vehicles,
    with_model_code,
)
from sales_margin.operators.components import connected_components
from sales_margin.operators.joins import join_lookup
from sales_margin.plans.cleaning import clean_sales
from sales_margin.sources.scratch import checkpoint, store
from sales_margin.sources.tables import read_table

_SALE_EVENT_KEY = ["dealer_id", "sold_at"]


def classify_vins(sales_df: DataFrame) -> DataFrame:
    """Count raw rows by dealer and ``vin_class``, with each class's share of the dealer's total."""
    counts_df = (
        normalize(sales_df)
        .groupBy("dealer_id", vin_class(F.col("vin")).alias("vin_class"))
        .agg(F.count("*").alias("row_count"))
    )
    dealer_row_count = F.sum("row_count").over(Window.partitionBy("dealer_id"))
    return counts_df.withColumn("share", F.col("row_count") / dealer_row_count)


def find_model_conflicts(cleaned_df: DataFrame) -> DataFrame:
    """Return VINs sold under multiple model codes, along with the most frequent code."""
    valid_df = filter_known_vehicles(cleaned_df).filter(F.col("model_text").isNotNull())
    return (
        with_model_code(valid_df)
        .groupBy("vin", "model_code")
        .agg(F.count("*").alias("row_count"))
        .groupBy("vin")
        .agg(
            F.count("*").alias("model_count"),
            _most_frequent_value("model_code").alias("main_model_code"),
            F.max("row_count").alias("main_rows"),
            (F.sum("row_count") - F.max("row_count")).alias("other_rows"),
        )
        .filter(F.col("model_count") > 1)
    )


def cluster_typos(cleaned_df: DataFrame) -> DataFrame:
    """Cluster variants of the same VIN and suggest the most frequent one as canonical.

    Two VINs share an edge if they differ in one position and have sales with the same dealer and
    timestamp. Clusters are the connected components of the resulting graph.
    """
    vin_events_df = checkpoint(
        cleaned_df.filter(F.length("vin") == VIN_LENGTH)
        .groupBy("vin", *_SALE_EVENT_KEY)
        .count()
    )
    clusters_df = connected_components(
        _build_typo_edges(vin_events_df.dropna(subset=_SALE_EVENT_KEY))
    )
    members_df = store(
        join_lookup(vin_events_df, clusters_df, {"vin": "node"}, "inner")
        .groupBy("vin", "root")
        .agg(F.sum("count").alias("row_count"))
    )
    summary_df = members_df.groupBy("root").agg(
        _most_frequent_value("vin").alias("suggested_vin"),
        F.count("*").alias("cluster_size"),
    )
    return join_lookup(members_df, summary_df, ["root"]).select(
        "vin", "suggested_vin", "cluster_size", "row_count"
    )


def vin_format_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each dealer's share of rows with missing, malformed or placeholder VINs."""
    return classify_vins(read_table(spark, data_dir, "option_sales"))


def vin_model_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report vehicles with conflicting models, which cause some options to be costed incorrectly."""
    return find_model_conflicts(clean_sales(spark, data_dir))


def vin_typo_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mistyped VINs clustered by vehicle, each with a suggested canonical VIN."""
    return cluster_typos(clean_sales(spark, data_dir))


def _build_typo_edges(vin_events_df: DataFrame) -> DataFrame:
    """Build edges that connect VINs in the same sale event that differ in one position.

    Removing that position gives a common blocking key, which avoids pairwise comparisons. Each VIN
    is linked to the minimum VIN in its block. Block size is bounded by the size of the alphabet.
    """
    vin = F.col("vin")
    multi_vin_events_df = (
        vin_events_df.groupBy(*_SALE_EVENT_KEY)
        .count()
        .filter(F.col("count") > 1)
        .select(*_SALE_EVENT_KEY)
    )
    block_window = Window.partitionBy(*_SALE_EVENT_KEY, "position", "remainder")
    return (
        join_lookup(vin_events_df, multi_vin_events_df, _SALE_EVENT_KEY, "left_semi")
        .withColumn("position", F.explode(F.sequence(F.lit(1), F.lit(VIN_LENGTH))))
        .withColumn("remainder", F.overlay(vin, F.lit(""), F.col("position"), 1))
        .select(vin, F.min(vin).over(block_window).alias("smallest_vin"))
    )


def _most_frequent_value(column_name: str) -> Column:
    """Aggregate to the value with the highest ``row_count``, breaking ties by smallest value."""
    return F.min(F.struct(-F.col("row_count"), column_name))[column_name]
