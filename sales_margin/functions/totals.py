"""Common report aggregations over enriched sales, with standard column aliases."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def sale_count() -> Column:
    """Count all sales."""
    return F.count("*").alias("sale_count")


def loss_count() -> Column:
    """Count sales with a negative profit."""
    return F.count_if(F.col("profit") < 0).alias("loss_count")


def revenue() -> Column:
    """Sum ``sales_price`` as ``revenue``."""
    return F.sum("sales_price").alias("revenue")


def sum_columns(*names: str) -> list[Column]:
    """Sum each column, aliasing the result to its original name."""
    return [F.sum(name).alias(name) for name in names]


def sale_totals() -> list[Column]:
    """Return the ``sale_count``, ``revenue`` and ``profit`` aggregates."""
    return [sale_count(), revenue(), *sum_columns("profit")]


def profit_totals() -> list[Column]:
    """Return the ``sale_count``, ``revenue``, ``production_cost`` and ``profit`` aggregates."""
    return [sale_count(), revenue(), *sum_columns("production_cost", "profit")]


def margin() -> Column:
    """Compute the profit margin from the aggregated ``profit`` and ``revenue`` columns."""
    return (F.col("profit") / F.col("revenue")).alias("margin")
