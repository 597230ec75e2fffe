"""Take rates and market basket analysis for vehicle options."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sales_margin.operators.baskets import (
    WIDE_BASKET_THRESHOLD,
    Baskets,
    count_pairs,
    get_installed_options,
    collect_option_lists,
)
from sales_margin.operators.cleaning import with_model_code
from sales_margin.operators.joins import join_lookup
from sales_margin.operators.ordered import number_rows
from sales_margin.sources.scratch import checkpoint, store
from sales_margin.sources.tables import read_table

_PAIR_COLUMNS = ["option_a", "option_b"]


def compute_take_rates(sales: DataFrame) -> DataFrame:
    """Compute take rates and total and paying vehicle counts per model and option in raw sales."""
    installed_options = with_model_code(
        get_installed_options(sales.filter(F.col("model_text").isNotNull()))
    )
    option_counts = (
        installed_options.groupBy("model_code", "options_code", "vin")
        .agg(F.bool_or(F.col("sales_price") > 0).alias("paid"))
        .groupBy("model_code", "options_code")
        .agg(
            F.count("*").alias("vehicle_count"),
            F.count_if("paid").alias("paying_count"),
        )
    )
    model_counts = installed_options.groupBy("model_code").agg(
        F.count_distinct("vin").alias("model_vehicles")
    )
    return join_lookup(option_counts, model_counts, ["model_code"]).withColumn(
        "take_rate", F.col("vehicle_count") / F.col("model_vehicles")
    )


def find_frequent_pairs(
    baskets: Baskets,
    at_least: int = 5,
    support_divisor: int = 10_000,
    wide: int = WIDE_BASKET_THRESHOLD,
) -> DataFrame:
    """Return frequent option pairs with their exact counts and lift.

    Minimum support is ``at_least`` vehicles or 1 / ``support_divisor`` of all vehicles, whichever
    is larger. Infrequent options are pruned first, since they cannot be part of a frequent pair.
    The widest baskets are then excluded from pair generation, but fewer than the minimum support,
    so every frequent pair still occurs in a remaining basket. Excluded baskets are checked only for
    candidate pairs that could still reach the threshold. Other wide baskets are paired in tiles.
    """
    min_support = max(at_least, baskets.one_in(support_divisor))
    frequent_options = baskets.common_options(min_support)
    items = join_lookup(baskets.items, frequent_options, ["options_code"], "left_semi")
    basket_sizes = items.groupBy("vin").agg(F.count("*").alias("owned"))
    wide_baskets = store(basket_sizes.filter(F.col("owned") > wide))
    excluded_vins, excluded_count = _find_widest_baskets(wide_baskets, min_support - 1)
    remaining_items = join_lookup(items, excluded_vins, ["vin"], "left_anti")
    pairs = count_pairs(remaining_items, "options_code", wide_baskets, wide).toDF(
        *_PAIR_COLUMNS, "both_count"
    )
    if excluded_count:
        candidates = checkpoint(
            pairs.filter(F.col("both_count") + excluded_count >= min_support)
        )
        pairs = _add_pair_counts(
            candidates, join_lookup(items, excluded_vins, ["vin"], "left_semi")
        )

    frequent_pairs = pairs.filter(F.col("both_count") >= min_support)
    for option_col, count_col in (("option_a", "count_a"), ("option_b", "count_b")):
        option_counts = frequent_options.withColumnRenamed("carriers", count_col)
        frequent_pairs = join_lookup(
            frequent_pairs, option_counts, {option_col: "options_code"}
        )
    expected_count = (
        F.col("count_a").cast("double") * F.col("count_b") / baskets.vehicle_count
    )
    return frequent_pairs.withColumn("lift", F.col("both_count") / expected_count)


def find_frequent_bundles(
    baskets: Baskets, at_least: int = 10, support_divisor: int = 100
) -> DataFrame:
    """Return all frequent itemsets of two or more options.

    Minimum support is ``at_least`` vehicles or 1 / ``support_divisor`` of all vehicles, whichever
    is larger. As in Apriori (Agrawal and Srikant, 1994), each pass extends only the frequent
    itemsets by one option. Each row holds an itemset and the options that follow it in a basket,
    with identical baskets counted together, so no single task collects all of an option's vehicles.
    """
    min_support = max(at_least, baskets.one_in(support_divisor))
    frequent_options = baskets.common_options(min_support)
    items = join_lookup(baskets.items, frequent_options, ["options_code"], "left_semi")
    distinct_baskets = checkpoint(
        collect_option_lists(items)
        .filter(F.array_size("options") > 1)
        .groupBy(F.col("options").alias("later"))
        .agg(F.count("*").alias("vehicle_count"))
    )
    itemsets = _extend_itemsets(
        distinct_baskets.withColumn("members", F.array().cast("array<string>"))
    )
    frequent_by_size = []
    while True:
        candidates = _extend_itemsets(itemsets)
        counts = candidates.groupBy("members").agg(
            F.sum("vehicle_count").alias("vehicle_count")
        )
        frequent_by_size.append(
            store(counts.filter(F.col("vehicle_count") >= min_support))
        )
        # A frequent itemset of size k + 1 needs k + 1 frequent subsets of size k.
        if frequent_by_size[-1].count() < len(frequent_by_size) + 2:
            break
        extendable = candidates.filter(F.array_size("later") > 0)
        itemsets = checkpoint(
            join_lookup(extendable, frequent_by_size[-1], ["members"], "left_semi")
        )
    return reduce(DataFrame.unionByName, frequent_by_size).select(
        F.array_join("members", "|").alias("bundle"),
        F.array_size("members").alias("bundle_size"),
        "vehicle_count",
        (F.col("vehicle_count") / baskets.vehicle_count).alias("support"),
    )


def option_take_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of each model's vehicles with each option, and how many paid for it."""
    return compute_take_rates(read_table(spark, data_dir, "option_sales"))


def option_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report option pairs that are frequently bought together, with their lift."""
    return find_frequent_pairs(
        Baskets.from_sales(read_table(spark, data_dir, "option_sales"))
    )


def frequent_option_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report option sets with at least 1% support, as candidates for option packages."""
    return find_frequent_bundles(
        Baskets.from_sales(read_table(spark, data_dir, "option_sales"))
    )


def _find_widest_baskets(basket_sizes: DataFrame, limit: int) -> tuple[DataFrame, int]:
    basket_count = basket_sizes.count()
    if basket_count > limit:
        ranked = number_rows(basket_sizes, ["owned", "vin"], "narrower")
        basket_sizes = store(ranked.filter(F.col("narrower") >= basket_count - limit))
    return basket_sizes.select("vin"), min(basket_count, limit)


def _add_pair_counts(pairs: DataFrame, items: DataFrame) -> DataFrame:
    """Increment each pair's count by the number of vehicles in ``items`` with both options."""
    first_matches = join_lookup(
        pairs.select(*_PAIR_COLUMNS), items, {"option_a": "options_code"}, "inner"
    )
    pair_matches = join_lookup(
        first_matches, items, {"vin": "vin", "option_b": "options_code"}, "left_semi"
    )
    return (
        pairs.unionByName(
            pair_matches.select(*_PAIR_COLUMNS, F.lit(1).alias("both_count"))
        )
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.sum("both_count").alias("both_count"))
    )


def _extend_itemsets(itemsets: DataFrame) -> DataFrame:
    return itemsets.select("*", F.posexplode("later").alias("place", "option")).select(
        F.array_append("members", F.col("option")).alias("members"),
        _slice_after("later", "place").alias("later"),
        "vehicle_count",
    )


def _slice_after(array_col: str, index_col: str) -> Column:
    return F.slice(array_col, F.col(index_col) + 2, F.array_size(array_col))
