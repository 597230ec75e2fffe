"""Read inputs from any path: Parquet if it ends in ``.parquet``, otherwise CSV with a header."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sales_margin.schemas import (
    REQUIRED_COST_COLUMNS,
    REQUIRED_SALE_COLUMNS,
    TABLE_SCHEMAS,
    Columns,
    require_columns,
)
from sales_margin.sources.csv_files import read_csv
from sales_margin.sources.parquet import read_parquet

_FILE_ORDER_COLUMN = "_file_order"


def is_parquet(path: str) -> bool:
    """Check whether the path should be read as Parquet rather than CSV."""
    return path.rstrip("/").endswith(".parquet")


def read_sales(spark: SparkSession, path: str, **csv_options: bool) -> DataFrame:
    """Read raw sales, casting known columns and passing unknown columns through."""
    sales_df = _read_input(spark, path, TABLE_SCHEMAS["option_sales"], **csv_options)
    return require_columns(sales_df, REQUIRED_SALE_COLUMNS, path)


def read_cost_sheet(spark: SparkSession, path: str, **csv_options: bool) -> DataFrame:
    """Read a cost sheet, deriving the ``row_no`` sort key from file order if it is missing."""
    cost_sheet_df = _read_input(
        spark, path, TABLE_SCHEMAS["option_costs"], _FILE_ORDER_COLUMN, **csv_options
    )
    require_columns(cost_sheet_df, REQUIRED_COST_COLUMNS, path)
    if "row_no" in cost_sheet_df.columns:
        return cost_sheet_df.drop(_FILE_ORDER_COLUMN)
    return cost_sheet_df.withColumnRenamed(_FILE_ORDER_COLUMN, "row_no")


def read_changes(spark: SparkSession, path: str, **csv_options: bool) -> DataFrame:
    """Read cost sheet revisions."""
    schema = TABLE_SCHEMAS["cost_changes"]
    return require_columns(
        _read_input(spark, path, schema, **csv_options), schema, path
    )


def read_vehicle_lines(
    spark: SparkSession, path: str, **csv_options: bool
) -> DataFrame:
    """Read vehicle models with their brand, platform and display name."""
    schema = TABLE_SCHEMAS["vehicle_lines"]
    return require_columns(
        _read_input(spark, path, schema, **csv_options), schema, path
    )


def _read_input(
    spark: SparkSession,
    path: str,
    schema: Columns,
    order_column: str | None = None,
    **csv_options: bool,
) -> DataFrame:
    if not is_parquet(path):
        return read_csv(spark, path, schema, order_column=order_column, **csv_options)
    if order_column:
        position = F.struct("_metadata.file_path", "_metadata.row_index")
        df = spark.read.parquet(path).withColumn(order_column, position)
    else:
        df = read_parquet(spark, path)
    existing_columns = {name.lower() for name in df.columns}
    return df.withColumns(
        {
            name: F.col(name).cast(dtype)
            for name, dtype in schema.items()
            if name in existing_columns
        }
    )
