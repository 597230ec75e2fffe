"""Price audits for duplicate charges, outliers, discounts and refunds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sales_margin.functions.amounts import outlier_direction
from sales_margin.functions.totals import sale_count, sum_columns
from sales_margin.operators.cleaning import (
    deduplicate_sales,
    paid,
    valid_sales,
    filter_known_vehicles,
    with_model_code,
)
from sales_margin.operators.joins import join_lookup, join_sparse
from sales_margin.operators.ordered import exact_medians, scan_in_order, sum_before
from sales_margin.plans.costing import paid_sales
from sales_margin.schemas import SALE_COST_KEY
from sales_margin.sources.scratch import store
from sales_margin.sources.tables import read_table

# Prices more than this many times above or below the median are treated as data entry errors.
OUTLIER_FACTOR = 5

_BOOKING_KEY = ["vin", "options_code", "amount"]


def find_double_bookings(sales: DataFrame) -> DataFrame:
    """Find options charged more than once per vehicle in raw sales, ignoring duplicate rows."""
    vehicle_sales = filter_known_vehicles(valid_sales(paid(sales))).filter(
        F.col("options_code").isNotNull()
    )
    price = F.col("sales_price")
    return (
        deduplicate_sales(vehicle_sales)
        .groupBy("vin", "options_code")
        .agg(
            sale_count(),
            F.min(price).alias("min_price"),
            F.max(price).alias("max_price"),
            (F.sum(price) - F.max(price)).alias("excess_revenue"),
            F.min("sold_at").alias("first_sold_at"),
            F.max("sold_at").alias("last_sold_at"),
        )
        .filter(F.col("sale_count") > 1)
    )


def compute_median_prices(sales: DataFrame, min_group_size: int = 5) -> DataFrame:
    """Return ``median_price`` per option and model with ``min_group_size`` or more clean, paid sales."""
    medians = exact_medians(sales, SALE_COST_KEY, "sales_price")
    eligible_medians = medians.filter(F.col("group_size") >= min_group_size)
    return eligible_medians.withColumnRenamed("median", "median_price")


def find_price_outliers(
    sales: DataFrame, factor: float = OUTLIER_FACTOR, min_group_size: int = 5
) -> DataFrame:
    """Clean raw sales and return those priced over ``factor`` times above or below the median.

    Medians are per option and model. Groups with fewer than ``min_group_size`` paid sales are skipped.
    """
    valid_paid_sales = valid_sales(paid(sales))
    medians = store(
        compute_median_prices(
            with_model_code(deduplicate_sales(valid_paid_sales)), min_group_size
        )
    )
    direction = outlier_direction(F.col("sales_price"), F.col("median_price"), factor)
    sales_with_median = join_lookup(
        with_model_code(valid_paid_sales), medians, SALE_COST_KEY, "inner"
    )
    # Duplicates are classified identically, so deduplicate last to shuffle only the few outliers.
    return deduplicate_sales(
        sales_with_median.withColumn("direction", direction).dropna(subset="direction")
    )


def measure_discounts(
    sales: DataFrame, factor: float = OUTLIER_FACTOR, min_group_size: int = 5
) -> DataFrame:
    """Compute dealer discounts on cleaned, paid sales against the option and model's median price.

    Sales that ``find_price_outliers`` flags or skips are excluded, since one misplaced decimal
    point would outweigh a dealer's real discounts.
    """
    price_counts = store(
        sales.groupBy(*SALE_COST_KEY, "sales_price", "dealer_id").agg(sale_count())
    )
    medians = exact_medians(
        price_counts, SALE_COST_KEY, "sales_price", weight="sale_count"
    )
    price = F.col("sales_price")
    median = F.col("median")
    count = F.col("sale_count")
    discount = F.sum(count * (median - price))
    return (
        join_lookup(
            price_counts,
            medians.filter(F.col("group_size") >= min_group_size),
            SALE_COST_KEY,
            "inner",
        )
        .filter(outlier_direction(price, median, factor).isNull())
        .groupBy("dealer_id")
        .agg(
            *sum_columns("sale_count"),
            F.sum(F.when(price < median, count).otherwise(0)).alias("discounted_count"),
            F.sum(count * price).alias("revenue"),
            discount.alias("discount"),
            (discount / F.sum(count * median)).alias("discount_rate"),
        )
    )


def match_refunds(sales: DataFrame) -> DataFrame:
    """Count refunds that reverse an earlier sale, for each refunded vehicle, option and amount.

    A refund with no open sale is never matched to a later one. The unmatched count is the largest
    deficit in the running balance of sales minus refunds, so no row-level matching is needed.
    """
    price = F.col("sales_price")
    bookings = (
        filter_known_vehicles(valid_sales(sales.filter(price != 0)))
        .dropna(subset=["options_code", "sold_at", "sales_price"])
        .withColumn("amount", F.abs(price))
    )
    refund_keys = store(bookings.filter(price < 0).select(*_BOOKING_KEY).distinct())
    counts_by_timestamp = (
        deduplicate_sales(join_sparse(bookings, refund_keys, _BOOKING_KEY, "left_semi"))
        .groupBy(*_BOOKING_KEY, "sold_at")
        .agg(
            F.count_if(price > 0).alias("sales"), F.count_if(price < 0).alias("refunds")
        )
        .withColumn("net", F.col("sales") - F.col("refunds"))
    )
    unmatched_count = F.greatest(-F.min(F.col("balance") + F.col("net")), F.lit(0))
    return (
        scan_in_order(
            counts_by_timestamp, _BOOKING_KEY, ["sold_at"], balance=sum_before("net")
        )
        .groupBy(*_BOOKING_KEY)
        .agg(
            F.sum("sales").alias("sale_count"),
            F.sum("refunds").alias("refund_count"),
            (F.sum("refunds") - unmatched_count).alias("matched_count"),
        )
        .withColumn("refunded_revenue", F.col("amount") * F.col("matched_count"))
    )


def repeated_option_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report options charged more than once on a vehicle, and the excess revenue."""
    return find_double_bookings(read_table(spark, data_dir, "option_sales"))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales above five times or below a fifth of their option and model's median price."""
    return find_price_outliers(read_table(spark, data_dir, "option_sales"))


def dealer_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each dealer's discounts relative to the median price of the same option and model."""
    return measure_discounts(paid_sales(spark, data_dir))


def refund_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the refunds that the main job filters out to the sales they reverse."""
    return match_refunds(read_table(spark, data_dir, "option_sales"))
