"""Recommend add-on options to each owner based on option co-occurrence in first orders.

An option's score for a vehicle is its share of all first orders, plus a gain from each option the
vehicle already has. Gains are considered for every co-occurring pair, however rare. Most are
negligible and are pruned, leaving a sparse item-to-item link table to join the orders to.
"""

from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sales_margin.operators.baskets import (
    WIDE_BASKET_THRESHOLD,
    count_pairs,
    get_installed_options,
)
from sales_margin.operators.joins import join_lookup
from sales_margin.operators.ordered import number_rows, top_per_group
from sales_margin.sources.scratch import store, store_bulk
from sales_margin.sources.tables import read_table

# Pseudo-count of orders that shrinks gains with low support toward zero.
SHRINKAGE = 100
# Prune smaller gains. This caps an option's links at 50 per other option in its average order.
MIN_GAIN = 0.02

# Each order item fans out into many pairs and candidates, so limit the items per task.
ITEMS_PER_TASK = 125_000
# Broadcast limits: the number of popular options whose links are broadcast, and the total links.
MAX_BROADCAST_OPTIONS = 10_000
BROADCAST_LINKS = 200_000


def get_first_orders(sales: DataFrame) -> DataFrame:
    """Return the distinct options sold at each vehicle's earliest sale time in the raw sales."""
    purchases = (
        get_installed_options(sales.filter(F.col("sold_at").isNotNull()))
        .groupBy("vin", "options_code")
        .agg(F.min("sold_at").alias("sold_at"))
    )
    first_sale_times = purchases.groupBy("vin").agg(F.min("sold_at").alias("sold_at"))
    return join_lookup(
        purchases, first_sale_times, ["vin", "sold_at"], "left_semi"
    ).drop("sold_at")


def make_offers(orders: DataFrame, count: int = 5) -> DataFrame:
    """Return the top ``count`` options in ``orders`` that each vehicle does not already have.

    An option without a gain can only qualify on popularity, so it must be among the n + ``count``
    most popular, where n is the vehicle's number of options. To generate these candidates, each
    vehicle gets a sentinel row with join key ``place`` = -n, which links to those popularity ranks.
    """
    orders = store_bulk(orders)
    parallelism = orders.sparkSession.sparkContext.defaultParallelism
    tasks = max(orders.count() // ITEMS_PER_TASK, parallelism)
    vehicles = store_bulk(orders.groupBy("vin").agg(F.count("*").alias("owned")))
    wide = store(vehicles.filter(F.col("owned") > WIDE_BASKET_THRESHOLD))
    popularity = orders.groupBy("options_code").agg((-F.count("*")).alias("rarity"))
    options = store(
        number_rows(popularity, ["rarity", "options_code"], "place")
        .withColumn("orders", -F.col("rarity"))
        .withColumn("share", F.col("orders") / max(vehicles.count(), 1))
    )
    ranked_items = store_bulk(
        join_lookup(orders, options, ["options_code"]).select("vin", "place")
    )

    rank = F.col("place")
    sentinels = vehicles.select("vin", (-F.col("owned")).alias("place"))
    top_ranks = F.explode(F.sequence(F.lit(0), count - rank - 1))
    popularity_links = sentinels.select(rank).distinct().withColumn("offer", top_ranks)
    baseline_links = popularity_links.unionByName(
        options.select(rank, rank.alias("offer"))
    )
    gains = _compute_pair_gains(ranked_items, wide, options, tasks)
    all_links = gains.unionByName(baseline_links, allowMissingColumns=True)
    shares = options.select(rank, "share")
    links = store(join_lookup(all_links, shares, {"offer": "place"}, "inner"))

    seed_items = ranked_items.unionByName(sentinels)
    narrow_links = _partition_links_by_vehicle(
        join_lookup(seed_items, wide, ["vin"], "left_anti"), links, tasks
    )
    # A wide basket can match every link, so partitioning its links by VIN would cause skew.
    wide_seed_items = join_lookup(seed_items, wide, ["vin"], "left_semi")
    wide_links = join_lookup(wide_seed_items, links, ["place"], "inner")
    top_offers = _select_top_offers(narrow_links, count).unionByName(
        _select_top_offers(wide_links, count)
    )
    offers_with_codes = join_lookup(top_offers, options, {"offer": "place"})
    return offers_with_codes.select("vin", "offer_rank", "options_code")


def recommend_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five add-on options per vehicle, using only first orders as training data."""
    return make_offers(get_first_orders(read_table(spark, data_dir, "option_sales")))


def _partition_links_by_vehicle(
    seed_items: DataFrame, links: DataFrame, tasks: int
) -> DataFrame:
    """Join the seed items of non-wide baskets to their links, in ``tasks`` partitions by VIN.

    Most output rows come from a few popular options, so their links are broadcast-joined after the
    shuffle. The remaining links are joined before it.
    """
    rank = F.col("place")
    link = F.struct("offer", "share", "gain")
    eligible_links = links.filter(
        rank.between(-WIDE_BASKET_THRESHOLD, MAX_BROADCAST_OPTIONS - 1)
    )
    link_counts = dict(sorted(eligible_links.groupBy(rank).count().collect()))
    running_totals = zip(link_counts, accumulate(link_counts.values()))
    cutoff = next(
        (key for key, total in running_totals if total > BROADCAST_LINKS),
        MAX_BROADCAST_OPTIONS,
    )
    common_links = eligible_links.filter(rank < cutoff).select(
        rank, link.alias("common")
    )
    rare_links = links.filter(rank >= cutoff).select(rank, link.alias("rare"))
    partitioned = (
        join_lookup(seed_items.filter(rank >= cutoff), rare_links, ["place"], "inner")
        .unionByName(seed_items.filter(rank < cutoff), allowMissingColumns=True)
        .repartition(tasks, "vin")
    )
    joined = join_lookup(partitioned, F.broadcast(common_links), ["place"])
    return joined.withColumn("link", F.coalesce("common", "rare")).select(
        "vin", rank, "link.*"
    )


def _select_top_offers(vehicle_links: DataFrame, count: int) -> DataFrame:
    """Score each vehicle's candidates and return the top ``count`` it does not already have."""
    offer = F.col("offer")
    candidates = (
        vehicle_links.groupBy("vin", offer)
        .agg(
            F.round(F.max("share") + F.coalesce(F.sum("gain"), F.lit(0)), 9).alias(
                "score"
            ),
            F.bool_or(F.col("place") == offer).alias("owned"),
        )
        .filter(~F.col("owned"))
        # Sort on a hash first, since the common prefixes of VINs make them slow to compare.
        .withColumn("vin_hash", F.xxhash64("vin"))
    )
    order_by = [F.desc("score"), offer]
    return top_per_group(candidates, ["vin_hash", "vin"], order_by, count, "offer_rank")


def _compute_pair_gains(
    ranked_items: DataFrame, wide: DataFrame, options: DataFrame, tasks: int
) -> DataFrame:
    """Return the probability gain of ``offer`` given ``place``, where it reaches ``MIN_GAIN``."""
    directed_pairs = F.stack(F.lit(2), "one", "other", "other", "one").alias(
        "place", "offer"
    )
    cooccurrences = (
        count_pairs(ranked_items, "place", wide, tasks=tasks)
        .filter(F.col("both_count") >= MIN_GAIN * SHRINKAGE)
        .select(directed_pairs, "both_count")
    )
    pair_stats = join_lookup(
        cooccurrences, options.select("place", "orders"), ["place"]
    )
    excess_count = F.col("both_count") - F.col("orders") * F.col("share")
    return (
        join_lookup(pair_stats, options.select("place", "share"), {"offer": "place"})
        .select(
            "place",
            "offer",
            (excess_count / (F.col("orders") + SHRINKAGE)).alias("gain"),
        )
        .filter(F.col("gain") >= MIN_GAIN)
    )
