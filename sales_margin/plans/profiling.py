"""Data profiling for the raw inputs: nulls, padding, value lengths and key skew."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sales_margin.functions.amounts import nan_to_null
from sales_margin.functions.codes import model_code
from sales_margin.functions.columns import column, quoted
from sales_margin.functions.text import fold, is_padded
from sales_margin.operators.joins import join_lookup
from sales_margin.sources.tables import read_table

PROFILED_TABLES = ("option_sales", "option_costs", "vehicle_lines")
# Number of shards into which the scan tasks' partial sketches are merged.
NUM_SHARDS = 64


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact column statistics, scanning each table once. NaN is treated as null."""
    return reduce(
        DataFrame.unionByName, (_profile_table(name, df) for name, df in tables.items())
    )


def find_frequent_values(keys_df: DataFrame, one_in: int = 500) -> DataFrame:
    """Return each string column's non-null values with a frequency of at least ``1 / one_in``.

    The first pass builds a fixed-size heavy-hitters sketch (Misra and Gries, 1982) per shard. A
    globally frequent value is also frequent in at least one shard, so it cannot be missed. The
    second pass counts only those candidates. Neither pass shuffles all distinct values, which can
    number in the billions for a VIN column.
    """
    names, top_k = keys_df.columns, 2 * one_in
    top_k_exprs = (
        F.expr(f"approx_top_k({quoted(name)}, {top_k}, {5 * top_k}).item")
        for name in names
    )
    candidates_df = (
        keys_df.withColumn("_share", F.spark_partition_id() % NUM_SHARDS)
        .groupBy("_share")
        .agg(*(expr.alias(name) for name, expr in zip(names, top_k_exprs)))
        .unpivot([], names, "key_name", "values")
        .select("key_name", F.explode("values").alias("value"))
        .distinct()
        .withColumn("key_value", F.col("value"))
    )
    unpivoted_df = keys_df.unpivot([], names, "key_name", "value")
    # Each column has at most NUM_SHARDS * top_k candidates; all other values are grouped under null.
    counts_df = (
        join_lookup(unpivoted_df, F.broadcast(candidates_df), ["key_name", "value"])
        .groupBy("key_name", "key_value")
        .agg(F.count("*").alias("row_estimate"))
        .withColumn(
            "all_rows", F.sum("row_estimate").over(Window.partitionBy("key_name"))
        )
    )
    is_frequent = F.col("row_estimate") * one_in >= F.col("all_rows")
    return counts_df.filter(F.col("key_value").isNotNull() & is_frequent).drop(
        "all_rows"
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, cardinality, skew, padding and length for every raw input column."""
    return profile_tables(
        {name: read_table(spark, data_dir, name) for name in PROFILED_TABLES}
    )


def approx_frequent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find placeholder VINs and frequent option and model codes in raw sales, in bounded memory."""
    keys_df = read_table(spark, data_dir, "option_sales").select(
        fold("vin").alias("vin"),
        "options_code",
        model_code("model_text").alias("model_code"),
    )
    return find_frequent_values(keys_df)


def _profile_table(table_name: str, df: DataFrame) -> DataFrame:
    cells = F.posexplode(F.array(*(_as_text(name, dtype) for name, dtype in df.dtypes)))
    counts_df = (
        df.select(cells.alias("place", "value")).groupBy("place", "value").count()
    )
    # Add a zero count per column so that empty tables still appear in the profile.
    zero_counts_df = df.sparkSession.range(len(df.columns), numPartitions=1).select(
        F.col("id").cast("int").alias("place"), F.lit(0).alias("count")
    )
    value = F.col("value")
    count = F.col("count")
    column_index = F.col("place")
    is_string = F.lit([dtype == "string" for _, dtype in df.dtypes])[column_index]
    return (
        counts_df.unionByName(zero_counts_df, allowMissingColumns=True)
        .groupBy(column_index)
        .agg(
            F.lit(table_name).alias("table_name"),
            F.lit(df.columns)[column_index].alias("column_name"),
            F.sum(count).alias("row_count"),
            F.sum(F.when(value.isNull(), count).otherwise(0)).alias("null_count"),
            F.count(value).alias("distinct_count"),
            F.max(F.when(value.isNotNull(), count).otherwise(0)).alias("top_count"),
            F.when(
                is_string, F.sum(F.when(is_padded(value), count).otherwise(0))
            ).alias("padded_count"),
            F.when(is_string, F.max(F.length(value)))
            .cast("bigint")
            .alias("max_length"),
        )
        .drop("place")
    )


def _as_text(name: str, dtype: str) -> Column:
    """Cast a column to strings that are equal if and only if the original values are equal."""
    value = column(name)
    if dtype in ("double", "float"):
        # Adding zero normalizes -0.0 to 0.0.
        value = nan_to_null(value) + 0.0
    elif dtype == "timestamp":
        value = F.unix_micros(value)
    elif dtype == "date":
        value = F.unix_date(value)
    return value.cast("string")
