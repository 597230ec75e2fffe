"""Validation and profiling of raw CSV deliveries before ingestion."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sales_margin.functions.amounts import sum_if, zero_if_negligible
from sales_margin.functions.totals import revenue, sale_count
from sales_margin.operators import deliveries
from sales_margin.operators.cleaning import clean, paid, with_model_code
from sales_margin.operators.costing import total_profit
from sales_margin.operators.joins import join_lookup
from sales_margin.operators.ordered import scan_in_order, previous_non_null
from sales_margin.operators.parsed_deliveries import DELIVERY, ParsedDeliveries
from sales_margin.schemas import COST_KEY, SALE_SCHEMA
from sales_margin.sources.scratch import store
from sales_margin.sources.tables import read_deliveries


def find_resent_sales(sales: DataFrame) -> DataFrame:
    """Count the sales per ``delivery_id`` that also appear in a delivery with a lower ID.

    Sales must be cleaned and deduplicated within each delivery, as in the warehouse table, so each
    window partition holds at most one row per delivery.
    """
    first_delivery_id = F.min("delivery_id").over(Window.partitionBy(*SALE_SCHEMA))
    return (
        sales.withColumn("resent", F.col("delivery_id") > first_delivery_id)
        .groupBy("delivery_id")
        .agg(
            sale_count(),
            F.count_if("resent").alias("resent_count"),
            sum_if(F.col("resent"), F.col("sales_price")).alias("resent_revenue"),
        )
    )


def compare_sheets(parsed: ParsedDeliveries) -> DataFrame:
    """Return the cost keys added, dropped or changed between consecutive valid deliveries.

    ``profit_effect`` is the profit change from the old cost on the delivery's own sales of the key.
    """
    previous_id = previous_non_null("delivery_id")
    ordered_deliveries = scan_in_order(
        parsed.sound, [], DELIVERY, previous_delivery_id=previous_id
    )
    delivery_pairs = store(ordered_deliveries.dropna())
    cost_sheets = store(parsed.first_costs())

    def get_cost_snapshot(delivery_col: str, cost_col: str, sign: int) -> DataFrame:
        cost_rows = join_lookup(
            delivery_pairs, cost_sheets, {delivery_col: "delivery_id"}, "inner"
        )
        return cost_rows.withColumns(
            {cost_col: F.col("material_cost"), "sign": F.lit(sign)}
        )

    net_sign = F.sum("sign")
    old = F.max("old_cost")
    new = F.max("new_cost")
    change_kind = (
        F.when(net_sign > 0, "added")
        .when(net_sign < 0, "dropped")
        .when(~old.eqNullSafe(new), "changed")
    )
    changes = (
        get_cost_snapshot("previous_delivery_id", "old_cost", -1)
        .unionByName(
            get_cost_snapshot("delivery_id", "new_cost", 1), allowMissingColumns=True
        )
        .groupBy(*DELIVERY, *COST_KEY, "previous_delivery_id")
        .agg(
            change_kind.alias("change_kind"),
            old.alias("old_cost"),
            new.alias("new_cost"),
        )
        .dropna(subset="change_kind")
    )
    key_totals = (
        with_model_code(clean(paid(parsed.sales())))
        .groupBy(*DELIVERY, "options_code", F.col("model_code").alias("model"))
        .agg(sale_count(), revenue())
    )
    profit_effect = zero_if_negligible(
        total_profit("new_cost") - total_profit("old_cost")
    )
    return join_lookup(changes, key_totals, [*DELIVERY, *COST_KEY]).select(
        *changes.columns,
        F.coalesce("sale_count", F.lit(0)).alias("sale_count"),
        F.coalesce(profit_effect, F.lit(0.0)).alias("profit_effect"),
    )


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the well-formed lines of usable sales files into typed rows, using each file's header."""
    return deliveries.read_records(*read_deliveries(spark, data_dir), deliveries.SALES)


def csv_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each delivered file exists, has the required columns and has no malformed rows."""
    files, lines = read_deliveries(spark, data_dir)
    return deliveries.check_files(files, deliveries.judge_lines(files, lines)).select(
        "file_id",
        "dataset",
        "verdict",
        "missing_columns",
        "record_count",
        "bad_count",
        "first_bad_line_id",
    )


def csv_schema_detect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each delivered file from all of its values."""
    return deliveries.detect_column_types(*read_deliveries(spark, data_dir))


def delivery_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report paid sales duplicated in the warehouse because an earlier valid delivery had them."""
    parsed = ParsedDeliveries.of(*read_deliveries(spark, data_dir))
    return find_resent_sales(clean(paid(parsed.sales())))


def cost_sheet_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the cost keys each valid delivery added, dropped or changed, and the profit impact."""
    return compare_sheets(ParsedDeliveries.of(*read_deliveries(spark, data_dir)))
