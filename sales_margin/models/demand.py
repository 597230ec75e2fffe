"""Forecast monthly unit sales per option for material purchase planning.

Most options sell too little to estimate their own seasonality, so the forecast is top-down. Total
demand is a seasonal naive forecast scaled by recent growth, allocated to options by recent share.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sales_margin.functions.calendar import month_number, utc_day
from sales_margin.operators.cleaning import clean, filter_installed_options
from sales_margin.sources.scratch import store
from sales_margin.sources.tables import read_table

FORECAST_START_DATE = date(2024, 10, 1)
# Half-life, in months, of the exponential decay used to weight an option's share of sales.
SHARE_HALF_LIFE = 6
# Length, in months, of the trailing window used to measure year-over-year growth.
GROWTH_MONTHS = 12


def forecast_demand(units: DataFrame, start: date, months: int = 3) -> DataFrame:
    """Forecast monthly demand from the month of ``start`` for every option sold before that month.

    ``units`` has one row per option sold. Rows in the forecast period only feed ``actual_count``.
    """
    first_month = F.lit(start.replace(day=1))
    offset, count = F.col("offset"), F.col("count")
    demand = store(
        units.dropna(subset=["options_code", "sold_at"])
        .withColumn(
            "offset", month_number(utc_day("sold_at")) - month_number(first_month)
        )
        .groupBy("options_code", "offset")
        .count()
    )
    history = dict(
        demand.filter(offset < 0).groupBy("offset").agg(F.sum(count)).collect()
    )
    latest_month = max(history, default=0)
    decay = 0.5 ** (1 / SHARE_HALF_LIFE)
    market_weight = sum(
        total * decay ** (latest_month - month) for month, total in history.items()
    )
    option_weight = F.sum(
        F.when(offset < 0, count * F.pow(decay, latest_month - offset))
    )
    forecasts = [
        F.struct(
            F.add_months(first_month, months_ahead).alias("sale_month"),
            F.sum(F.when(offset == months_ahead, count).otherwise(0)).alias(
                "actual_count"
            ),
            (option_weight * (total / market_weight if history else 0.0)).alias(
                "forecast_count"
            ),
        )
        for months_ahead, total in enumerate(forecast_market(history, months))
    ]
    return (
        demand.groupBy("options_code")
        .agg(F.array(*forecasts).alias("outlook"), F.min(offset).alias("first_sold"))
        .filter(F.col("first_sold") < 0)
        .select("options_code", F.inline("outlook"))
    )


def forecast_market(history: Mapping[int, float], months: int) -> list[float]:
    """Forecast total units for month offsets 0, 1, ... from the totals at offsets -1, -2, ...

    ``history`` omits months without sales. Falls back to the recent mean when the history does not
    reach back to the same month of the previous year.
    """
    first_month = min(history, default=-1)
    recent_months = range(max(first_month, -GROWTH_MONTHS), 0)
    yoy_months = [month for month in recent_months if month - 12 >= first_month]
    prior_year_total = sum(history.get(month - 12, 0) for month in yoy_months)
    growth = (
        sum(history.get(month, 0) for month in yoy_months) / prior_year_total
        if prior_year_total
        else 1.0
    )
    mean = sum(history.get(month, 0) for month in recent_months) / len(recent_months)
    totals = dict(history)
    for month in range(months):
        totals[month] = (
            totals.get(month - 12, 0) * growth if month - 12 >= first_month else mean
        )
    return [totals[month] for month in range(months)]


def forecast_option_demand(
    spark: SparkSession, data_dir: str, start: date = FORECAST_START_DATE
) -> DataFrame:
    """Return forecast and actual monthly unit sales per option for one quarter."""
    return forecast_demand(
        clean(filter_installed_options(read_table(spark, data_dir, "option_sales"))),
        start,
    )
