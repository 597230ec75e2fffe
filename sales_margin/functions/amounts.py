"""Expressions for monetary amounts, which are represented as unrounded doubles throughout."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Differences below this tolerance are treated as floating-point noise.
AMOUNT_TOLERANCE = 1e-5


def nan_to_null(amount: Column | str) -> Column:
    """Replace NaN with null, since Spark orders NaN above every other number."""
    return F.nanvl(amount, F.lit(None).cast("double"))


def is_positive(amount: Column) -> Column:
    """Check that the amount is positive and not NaN. Supports Parquet predicate pushdown."""
    return (amount > 0) & ~F.isnan(amount)


def is_not_negative(amount: Column) -> Column:
    """Check that the amount is non-negative and not NaN. Supports Parquet predicate pushdown."""
    return (amount >= 0) & ~F.isnan(amount)


def round_for_comparison(amount: Column | str) -> Column:
    """Round to four decimal places so that summation order does not affect rankings."""
    return F.round(amount, 4)


def zero_if_negligible(amount: Column) -> Column:
    """Replace near-zero residuals from floating-point cancellation with zero."""
    return F.when(F.abs(amount) < 1e-6, 0.0).otherwise(amount)


def outlier_direction(amount: Column, baseline: Column, factor: float) -> Column:
    """Return ``high`` or ``low`` for amounts beyond a ``factor`` of the baseline, else null."""
    return F.when(amount > factor * baseline, "high").when(
        factor * amount < baseline, "low"
    )


def sum_if(condition: Column, amount: Column) -> Column:
    """Sum the amount over rows that match the condition, returning 0 if none match."""
    return F.coalesce(F.sum(F.when(condition, amount)), F.lit(0.0))
