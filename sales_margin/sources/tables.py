"""Read input tables from ``<data_dir>/<name>.parquet`` and write results as plain Parquet."""

from pyspark.sql import DataFrame, SparkSession

from sales_margin.schemas import TABLE_SCHEMAS, conform_to_schema, require_columns
from sales_margin.sources import files
from sales_margin.sources.parquet import compact_writer, read_parquet


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table, resolving columns by name and casting them to their declared types."""
    path = table_path(data_dir, table_name)
    schema = TABLE_SCHEMAS[table_name]
    return conform_to_schema(
        require_columns(read_parquet(spark, path), schema, path), schema
    )


def read_deliveries(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the raw CSV deliveries as a (file metadata, lines) pair of DataFrames."""
    return read_table(spark, data_dir, "source_files"), read_table(
        spark, data_dir, "source_lines"
    )


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite any previous output at ``path`` and return a DataFrame over the written files."""
    files.require_replaceable(df.sparkSession, path)
    compact_writer(df).mode("overwrite").parquet(path)
    return read_parquet(df.sparkSession, path, schema=df.schema)
