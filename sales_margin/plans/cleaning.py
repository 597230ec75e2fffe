"""Sales data at each cleaning stage, and audits of the rows that cleaning removes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sales_margin.functions.calendar import month_number, utc_month
from sales_margin.functions.codes import UNKNOWN_VIN, is_valid_vin
from sales_margin.functions.text import fold
from sales_margin.functions.totals import revenue, sale_count
from sales_margin.operators import cleaning
from sales_margin.operators.joins import join_lookup
from sales_margin.sources.tables import read_table


def reconcile_row_counts(sales: DataFrame) -> DataFrame:
    """Count the raw rows removed by each cleaning rule, and the rows kept, per arrival month.

    Among identical rows, the earliest arrival is the original and the rest count as ``duplicates``.
    """
    month = F.trunc("received_on", "month").alias("received_month")
    vin, price = F.col("vin"), F.col("sales_price")
    received_counts = (
        cleaning.normalize(sales)
        .groupBy(month)
        .agg(
            F.count("*").alias("rows_in"),
            F.count_if(vin.isNull()).alias("null_vin"),
            F.count_if(vin == UNKNOWN_VIN).alias("unknown_vin"),
        )
    )
    price_conditions = {
        "null_price": price.isNull(),
        "zero_price": price == 0,
        "negative_price": price < 0,
        "kept": price > 0,
    }
    deduplicated_counts = (
        cleaning.get_first_arrivals(sales)
        .groupBy(month)
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in price_conditions.items()
            )
        )
    )
    classified_count = sum(
        F.col(name) for name in ("null_vin", "unknown_vin", *price_conditions)
    )
    return (
        join_lookup(received_counts, deduplicated_counts, ["received_month"])
        .fillna(0, list(price_conditions))
        .select(
            *received_counts.columns,
            (F.col("rows_in") - classified_count).alias("duplicates"),
            *price_conditions
        )
    )


def measure_delays(sales: DataFrame) -> DataFrame:
    """Aggregate published sales by sale month and first-arrival delay in calendar months.

    ``known_share`` is the cumulative share of the month's revenue received within that delay.
    """
    month = utc_month("sold_at")
    delay = month_number("received_on") - month_number(month)
    totals_by_delay = (
        cleaning.get_first_arrivals(
            cleaning.paid(sales).filter(F.col("sold_at").isNotNull())
        )
        .groupBy(month.alias("sale_month"), delay.alias("months_late"))
        .agg(sale_count(), revenue())
    )
    month_window = Window.partitionBy("sale_month")
    running_revenue = F.sum("revenue").over(month_window.orderBy("months_late"))
    return totals_by_delay.withColumn(
        "known_share", running_revenue / F.sum("revenue").over(month_window)
    )


def normalize_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw VIN with its normalized value and row count."""
    vin_counts = read_table(spark, data_dir, "option_sales").groupBy("vin").count()
    return vin_counts.select(
        F.col("vin").alias("raw_vin"),
        fold("vin").alias("vin"),
        F.col("count").alias("row_count"),
    )


def filter_valid_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw sales rows with a valid VIN, leaving their values unchanged."""
    return read_table(spark, data_dir, "option_sales").filter(is_valid_vin(fold("vin")))


def clean_vin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales rows with a valid, normalized VIN, before deduplication."""
    return cleaning.valid_sales(read_table(spark, data_dir, "option_sales"))


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop exact duplicates from the raw sales. Rows that differ in VIN formatting are kept."""
    return cleaning.deduplicate_sales(read_table(spark, data_dir, "option_sales"))


def filter_positive_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw sales with a positive price, excluding free options, refunds and null prices."""
    return cleaning.paid(read_table(spark, data_dir, "option_sales"))


def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return normalized, deduplicated sales with a valid VIN, regardless of price."""
    return cleaning.clean(read_table(spark, data_dir, "option_sales"))


def duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether valid sales contain exact duplicates and how many rows deduplication drops."""
    return cleaning.summarize_deduplication(
        cleaning.count_duplicates(clean_vin(spark, data_dir))
    )


def empty_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the main job's outcome (stop, header only or publish) without shuffling the sales."""
    sales = cleaning.normalize(read_table(spark, data_dir, "option_sales"))
    has_valid_vin = is_valid_vin(F.col("vin"))
    counts = sales.agg(
        F.count("*").alias("rows_read"),
        F.count_if(has_valid_vin).alias("rows_valid"),
        F.count_if(has_valid_vin & (F.col("sales_price") > 0)).alias("rows_paid"),
    )
    outcome = F.when(F.col("rows_valid") == 0, "stop").when(
        F.col("rows_paid") == 0, "header_only"
    )
    return counts.withColumn("outcome", outcome.otherwise("publish"))


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly input row counts with the rows kept and those removed by each rule."""
    return reconcile_row_counts(read_table(spark, data_dir, "option_sales"))


def arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late-arriving revenue per month, to show how long a month should stay open."""
    return measure_delays(read_table(spark, data_dir, "option_sales"))
