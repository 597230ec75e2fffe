"""Build option baskets: the set of options installed on each vehicle.

A placeholder VIN such as ``tbd`` counts as one vehicle and may have every option. Options are
therefore filtered to a bounded set before they are collected into a per-vehicle array.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sales_margin.operators.cleaning import (
    filter_installed_options,
    valid_sales,
    filter_known_vehicles,
)
from sales_margin.operators.joins import join_lookup
from sales_margin.sources.scratch import checkpoint, store

# Baskets with more options than this are split into tiles for pair generation.
WIDE_BASKET_THRESHOLD = 256


def get_installed_options(sales: DataFrame) -> DataFrame:
    """Normalize raw sales and keep options installed on known vehicles, including duplicates."""
    return filter_known_vehicles(valid_sales(filter_installed_options(sales)))


def collect_option_lists(frequent_items: DataFrame) -> DataFrame:
    """Collect a sorted ``options`` array per vehicle from items filtered to frequent options."""
    # Distinct items are spread across partitions, so map-side aggregation would not reduce them.
    by_vehicle = frequent_items.repartition("vin").groupBy("vin")
    return by_vehicle.agg(F.sort_array(F.collect_list("options_code")).alias("options"))


def count_pairs(
    items: DataFrame,
    item_col: str,
    basket_sizes: DataFrame,
    tile_size: int = WIDE_BASKET_THRESHOLD,
    tasks: int | None = None,
) -> DataFrame:
    """Return the exact vehicle count, ``both_count``, per co-occurring pair ``one`` < ``other``.

    ``items`` has distinct rows of ``vin`` and ``item_col``. ``basket_sizes`` gives the item count
    as ``owned`` and must cover at least the wide baskets. These are hashed into tiles of about
    ``tile_size`` items, and each pair of tiles forms its own group, which distributes the work
    without changing the result. Pairs are aggregated map-side, so only their counts are shuffled.
    ``tasks`` sets the number of pair-generation tasks, which Spark would otherwise base on the
    number of items rather than the number of pairs.
    """
    tile_counts = basket_sizes.select(
        "vin", F.ceil(F.col("owned") / tile_size).alias("tiles")
    )
    num_tiles = F.coalesce("tiles", F.lit(1))
    tile_pair_keys = ["vin", "low", "high"]

    def collect_tile_items(tile_col: str) -> Column:
        return F.collect_list(F.when(F.col("own") == F.col(tile_col), F.col(item_col)))

    return (
        join_lookup(items, tile_counts.filter(F.col("tiles") > 1), ["vin"])
        .withColumn("own", F.pmod(F.xxhash64(item_col), num_tiles))
        .withColumn("met", F.explode(F.sequence(F.lit(0), num_tiles - 1)))
        .withColumns({"low": F.least("own", "met"), "high": F.greatest("own", "met")})
        .repartition(*([tasks] if tasks else []), *tile_pair_keys)
        .groupBy(*tile_pair_keys)
        .agg(
            collect_tile_items("low").alias("ones"),
            collect_tile_items("high").alias("others"),
        )
        .withColumn("one", F.explode("ones"))
        .withColumn("other", F.explode("others"))
        .filter((F.col("low") < F.col("high")) | (F.col("one") < F.col("other")))
        .groupBy(
            F.least("one", "other").alias("one"),
            F.greatest("one", "other").alias("other"),
        )
        .agg(F.count("*").alias("both_count"))
    )


@dataclass(frozen=True)
class Baskets:
    """Distinct ``vin`` and ``options_code`` pairs as ``items``, with the total vehicle count."""

    items: DataFrame
    vehicle_count: int

    @classmethod
    def from_sales(cls, sales: DataFrame) -> "Baskets":
        """Build baskets from raw sales. Repeat bookings and refunds do not affect the result."""
        items = checkpoint(
            get_installed_options(sales).select("vin", "options_code").distinct()
        )
        return cls(items, items.select("vin").distinct().count())

    def one_in(self, n: int) -> int:
        """Return the minimum vehicle count for a support of 1/``n``."""
        return -(-self.vehicle_count // n)

    def common_options(self, min_vehicles: int) -> DataFrame:
        """Return options on at least ``min_vehicles`` vehicles, with the count as ``carriers``.

        A threshold of ``one_in(n)`` bounds the result to n times the mean basket size.
        """
        counts = self.items.groupBy("options_code").agg(F.count("*").alias("carriers"))
        return store(counts.filter(F.col("carriers") >= min_vehicles))
