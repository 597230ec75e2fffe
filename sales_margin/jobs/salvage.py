"""Ingest deliveries that have malformed records or schema drift."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sales_margin.functions.columns import column
from sales_margin.functions.csv_fields import field_value
from sales_margin.functions.text import lower
from sales_margin.operators import deliveries
from sales_margin.operators.joins import join_lookup
from sales_margin.operators.portions import cut_ascending
from sales_margin.sources.scratch import new_scratch_path, unique_name
from sales_margin.sources.tables import read_deliveries, write_table
from sales_margin.sources.warehouse import add_columns, ensure_table, insert_rows

# The source file and line of each row in an evolving table. Header names that are empty or start
# with an underscore are prefixed with another underscore, so they cannot collide with these.
_LINEAGE_COLUMNS = {"_file_id": "bigint", "_line_id": "bigint"}


@dataclass(frozen=True)
class QuarantineResult:
    """The accepted and rejected line counts, and the stored ``rejected`` lines."""

    accepted_count: int
    rejected_count: int
    rejected: DataFrame


def quarantine(files: DataFrame, lines: DataFrame, output: str) -> QuarantineResult:
    """Write valid lines of all sales and options files to typed tables and quarantine the rest.

    The tables are ``output/sales``, ``output/options`` and ``output/quarantine``.

    Raises:
        RuntimeError: if the number of rows written differs from the number of lines validated.
    """
    supported_files = deliveries.files_of(files, *deliveries.LAYOUTS)
    validated = deliveries.judge_lines(supported_files, lines)
    accepted_count = 0
    for layout in deliveries.LAYOUTS:
        records = deliveries.accepted_records(validated, layout)
        accepted_count += write_table(records, f"{output}/{layout.dataset}").count()
    rejected = write_table(deliveries.rejected_lines(validated), f"{output}/quarantine")
    rejected_count = rejected.count()

    files_with_header = supported_files.filter(F.col("header_line").isNotNull())
    non_empty_lines = lines.filter(F.col("line_text") != "")
    expected_count = join_lookup(
        non_empty_lines, files_with_header, ["file_id"], "left_semi"
    ).count()
    if accepted_count + rejected_count != expected_count:
        raise RuntimeError(
            f"of {expected_count} lines, {accepted_count} were accepted and {rejected_count} rejected"
        )
    return QuarantineResult(accepted_count, rejected_count, rejected)


def load_with_schema_evolution(
    files: DataFrame, lines: DataFrame, table: str, location: str | None = None
) -> None:
    """Append the files' records to a table of string columns, adding any missing columns.

    Header names are lowercased, and all are optional. Adding a column only updates the catalog:
    existing rows are not rewritten.
    """
    spark = files.sparkSession
    lower_header = F.transform("header", lambda name: lower(name))
    header_names_df = (
        deliveries.with_header(files).select(F.explode(lower_header)).distinct()
    )
    names = sorted(name for (name,) in header_names_df.collect())
    ensure_table(spark, table, _LINEAGE_COLUMNS, location)
    add_columns(spark, table, {_escape_column_name(name): "string" for name in names})

    records = deliveries.well_formed(deliveries.split_lines(files, lines))
    raw = records.withColumn("header", lower_header).select(
        F.col("file_id").alias("_file_id"),
        F.col("line_id").alias("_line_id"),
        *(deliveries.field(name).alias(_escape_column_name(name)) for name in names),
    )
    values = (field_value(name).alias(name) for name in map(_escape_column_name, names))
    insert_rows(raw.select(*_LINEAGE_COLUMNS, *values), table)


def count_populated_values(df: DataFrame) -> DataFrame:
    """Count non-null values per file and data column of a ``load_with_schema_evolution`` table."""
    data_columns = [name for name in df.columns if name not in _LINEAGE_COLUMNS]
    names = F.lit([name.removeprefix("_") for name in data_columns]).cast(
        "array<string>"
    )
    non_null_counts = F.array(*(F.count(column(name)) for name in data_columns)).cast(
        "array<bigint>"
    )
    return (
        df.groupBy("_file_id")
        .agg(
            F.count("*").alias("row_count"),
            F.map_from_arrays(names, non_null_counts).alias("filled"),
        )
        .select("*", F.explode("filled").alias("column_name", "filled_count"))
        .select(
            F.col("_file_id").alias("file_id"),
            "column_name",
            "row_count",
            "filled_count",
        )
    )


def csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the valid records of all deliveries, and return the rejected lines with reasons."""
    return quarantine(
        *read_deliveries(spark, data_dir), new_scratch_path(spark, "salvage")
    ).rejected


def schema_drift_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load older, then newer sales files into one table, and count non-nulls per file and column."""
    files, lines = read_deliveries(spark, data_dir)
    table = unique_name("raw_sales")
    location = new_scratch_path(spark, "raw_sales")
    for batch in cut_ascending(
        deliveries.files_of(files, deliveries.SALES), "file_id", 2
    ):
        load_with_schema_evolution(batch, lines, table, location)
    return count_populated_values(spark.table(table))


def _escape_column_name(header_name: str) -> str:
    return f"_{header_name}" if header_name[:1] in ("", "_") else header_name
