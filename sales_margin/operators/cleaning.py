"""Clean raw sales: normalize VINs, filter out invalid VINs and deduplicate.

Other columns pass through unchanged and are included in the deduplication key.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sales_margin.functions.amounts import is_not_negative, is_positive, nan_to_null
from sales_margin.functions.codes import is_valid_vin, model_code
from sales_margin.functions.columns import quoted
from sales_margin.functions.text import fold
from sales_margin.operators.grouping import group_with_repartition

# Excluded from the deduplication key, because a duplicate may arrive on a different day.
ARRIVAL_COLUMN = "received_on"
# Columns shared by all options in an order. Co-locating those rows greatly improves compression.
_ORDER_COLUMNS = ("vin", "model_text", "dealer_id", "sold_at")


def normalize(sales: DataFrame) -> DataFrame:
    """Trim and lowercase the VIN, and convert NaN prices to null."""
    return sales.withColumns(
        {"vin": fold("vin"), "sales_price": nan_to_null("sales_price")}
    )


def valid_sales(sales: DataFrame) -> DataFrame:
    """Return normalized rows whose VIN is neither null nor ``unknown``, including duplicates."""
    return normalize(sales).filter(is_valid_vin(F.col("vin")))


def deduplicate_sales(sales: DataFrame) -> DataFrame:
    """Drop the arrival date and deduplicate on all remaining columns."""
    return _group_by_order(sales.drop(ARRIVAL_COLUMN), lambda df: df.distinct())


def clean(sales: DataFrame) -> DataFrame:
    """Return deduplicated sales with a valid VIN. This operation is idempotent."""
    return deduplicate_sales(valid_sales(sales))


def get_first_arrivals(sales: DataFrame) -> DataFrame:
    """Return the same rows as ``clean``, each with its earliest arrival date."""
    first_arrival = F.min(ARRIVAL_COLUMN).alias(ARRIVAL_COLUMN)
    return _group_by_order(
        valid_sales(sales), lambda df: _aggregate_duplicates(df, first_arrival)
    )


def count_duplicates(sales: DataFrame) -> DataFrame:
    """Return the same rows as ``deduplicate_sales``, with occurrence counts in ``_copies``."""
    return _group_by_order(
        sales, lambda df: _aggregate_duplicates(df, F.count("*").alias("_copies"))
    )


def summarize_deduplication(duplicate_counts: DataFrame) -> DataFrame:
    """Summarize ``count_duplicates`` output as one row of counts before and after deduplication."""
    rows_before = F.coalesce(F.sum("_copies"), F.lit(0))
    rows_after = F.count("*")
    return duplicate_counts.agg(
        rows_before.alias("rows_before"),
        rows_after.alias("rows_after"),
        (rows_before - rows_after).alias("duplicates_removed"),
        (rows_before > rows_after).alias("has_duplicates"),
    )


def paid(sales: DataFrame) -> DataFrame:
    """Keep rows with a positive price, excluding free options, refunds and missing prices."""
    return sales.filter(is_positive(F.col("sales_price")))


def filter_installed_options(sales: DataFrame) -> DataFrame:
    """Keep rows with a non-null option code and a non-negative price (paid or free)."""
    return sales.filter(
        F.col("options_code").isNotNull() & is_not_negative(F.col("sales_price"))
    )


def filter_known_vehicles(sales: DataFrame) -> DataFrame:
    """Filter normalized rows to non-blank VINs, since a blank VIN cannot identify a vehicle."""
    return sales.filter(F.col("vin") != "")


def with_model_code(sales: DataFrame) -> DataFrame:
    """Add ``model_code``: the first code in ``model_text``, falling back to the text itself."""
    return sales.withColumn("model_code", model_code("model_text"))


def _aggregate_duplicates(sales: DataFrame, agg_expr: Column) -> DataFrame:
    dedup_keys = sales.drop(ARRIVAL_COLUMN).columns
    return sales.groupBy(*map(quoted, dedup_keys)).agg(agg_expr)


def _group_by_order(
    sales: DataFrame, group_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    keys = [name for name in sales.columns if name.lower() in _ORDER_COLUMNS]
    return group_with_repartition(sales, keys, group_fn)
