"""Load published CSV into a warehouse table without altering any values."""

import logging
from collections import Counter

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sales_margin.functions.columns import column
from sales_margin.functions.csv_fields import iso_to_instant, to_instant
from sales_margin.plans.costing import enriched_sales
from sales_margin.schemas import ENRICHED_SALE_SCHEMA, Columns, to_ddl
from sales_margin.sources.csv_files import (
    published_folder,
    read_csv,
    read_written_csv,
    write_csv,
    write_csv_copies,
)
from sales_margin.sources.scratch import new_scratch_path, unique_name
from sales_margin.sources.warehouse import ensure_table, insert_rows

log = logging.getLogger(__name__)

# Match canonical numeric formats only. Codes such as 0085, 047D and 203E1 remain strings, as do
# digit sequences too long to cast without losing precision.
_NUMERIC_PATTERNS = {
    "bigint": r"\A(?:0|-?[1-9][0-9]*+)\z",
    "double": r"\A(?:-?(?:0|[1-9][0-9]{0,14})(?:\.[0-9]++(?:[eE][+-]?[0-9]++)?)?|-?Infinity|NaN)\z",
}
_TYPE_INFERENCE_ORDER = ("bigint", "double", "timestamp")


class LoadError(RuntimeError):
    """Raised when a load fails to complete."""


def infer_schema(
    raw_df: DataFrame, preferred_schema: Columns
) -> tuple[dict[str, str], int]:
    """Infer each string column's type from all its values, and return the schema and row count.

    Values alone can be ambiguous: a column may be empty or contain all-digit codes. The type in
    ``preferred_schema`` is used if every value parses as it; otherwise the narrowest compatible
    type is used. Requires a single pass unless a preferred type is incompatible.
    """
    preferred_types = {
        name: preferred_schema.get(name.lower()) for name in raw_df.columns
    }
    candidate_types = {
        name: [dtype] if dtype else _TYPE_INFERENCE_ORDER
        for name, dtype in preferred_types.items()
    }
    type_checks = [
        (name, dtype)
        for name, dtypes in candidate_types.items()
        if preferred_types[name] != "string"
        for dtype in (*dtypes, "string")
    ]
    count_exprs = (F.count(_parse_column(name, dtype)) for name, dtype in type_checks)
    row_count, *counts = raw_df.agg(F.count("*"), *count_exprs).first()
    parsed_counts = Counter(dict(zip(type_checks, counts)))

    def infer_column_type(name: str) -> str:
        non_null_count = parsed_counts[name, "string"]
        compatible_types = [
            dtype
            for dtype in candidate_types[name]
            if parsed_counts[name, dtype] == non_null_count
        ]
        return (
            compatible_types[0]
            if compatible_types and (non_null_count or preferred_types[name])
            else "string"
        )

    schema = {name: infer_column_type(name) for name in raw_df.columns}
    mismatched_columns = [
        name
        for name, dtype in preferred_types.items()
        if dtype not in (None, schema[name])
    ]
    if mismatched_columns:
        schema |= infer_schema(raw_df.select(*map(column, mismatched_columns)), {})[0]
    return schema, row_count


def load_csv(
    spark: SparkSession,
    csv_path: str,
    table: str,
    location: str | None = None,
    preferred_schema: Columns = ENRICHED_SALE_SCHEMA,
    replace: bool = False,
) -> int:
    """Append CSV files with headers to a table, creating it with the inferred schema if needed.

    Records may end in LF or CRLF, and only empty fields are read as null. Reloading the same files
    duplicates their rows unless ``replace`` is set. Returns the row count once the load completes.

    Raises:
        LoadError: if the files cannot be read or do not match the table schema.
    """
    try:
        raw_df = _read_as_text(spark, csv_path)
        table_exists = spark.catalog.tableExists(table)
        table_schema = (
            {name.lower(): dtype for name, dtype in spark.table(table).dtypes}
            if table_exists
            else {}
        )
        schema, row_count = infer_schema(raw_df, {**preferred_schema, **table_schema})
        mismatched_columns = [
            name
            for name, dtype in schema.items()
            if table_schema.get(name.lower(), dtype) != dtype
        ]
        if mismatched_columns:
            raise ValueError(
                f"values do not fit the table's type in {', '.join(mismatched_columns)}"
            )
        ensure_table(spark, table, schema, location)
        cast_exprs = (
            _try_cast(column(name), dtype).alias(name) for name, dtype in schema.items()
        )
        insert_rows(raw_df.select(*cast_exprs), table, replace)
    except (PySparkException, Py4JJavaError, ValueError) as error:
        raise LoadError(f"could not load {csv_path} into {table}: {error}") from error
    log.info("Loaded %d rows from %s into %s", row_count, csv_path, table)
    return row_count


def table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the enriched sales as CSV, load them into a new table, and return the table."""
    output_dir = new_scratch_path(spark, "load")
    table = unique_name("enriched_sales")
    write_csv(enriched_sales(spark, data_dir), f"{output_dir}/published", gzip=True)
    load_csv(spark, f"{output_dir}/published", table, location=f"{output_dir}/table")
    return spark.table(table)


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the enriched sales to CSV and read them back. Empty strings become null."""
    output_dir = new_scratch_path(spark, "published")
    write_csv(enriched_sales(spark, data_dir), output_dir, gzip=True)
    return read_written_csv(spark, output_dir, to_ddl(ENRICHED_SALE_SCHEMA))


def multi_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the enriched sales to two sinks and return per-sink totals for reconciliation."""
    output_dir = new_scratch_path(spark, "copies")
    sink_paths = {name: f"{output_dir}/{name}" for name in ("published", "archive")}
    write_csv_copies(
        enriched_sales(spark, data_dir), list(sink_paths.values()), gzip=True
    )
    published_df, archive_df = (
        read_written_csv(spark, path, to_ddl(ENRICHED_SALE_SCHEMA)).withColumn(
            "destination", F.lit(name)
        )
        for name, path in sink_paths.items()
    )
    return (
        published_df.unionByName(archive_df)
        .groupBy("destination")
        .agg(
            F.count("*").alias("sale_count"),
            F.sum("sales_price").alias("revenue"),
            F.sum("profit").alias("profit"),
        )
    )


def _read_as_text(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV as strings. Only external files are validated; library output has a known dialect."""
    if published_folder(spark, path):
        return read_written_csv(spark, path)
    return read_csv(spark, path, {}, multi_line=True, strict=True, null_tokens=[""])


def _parse_column(name: str, dtype: str) -> Column:
    """Parse a string column as ``dtype``, returning null for invalid values."""
    text = column(name)
    parsed = _try_cast(text, dtype)
    return (
        F.when(text.rlike(_NUMERIC_PATTERNS[dtype]), parsed)
        if dtype in _NUMERIC_PATTERNS
        else parsed
    )


def _try_cast(text: Column, dtype: str) -> Column:
    if dtype == "timestamp":
        return F.coalesce(iso_to_instant(text), to_instant(text))
    return text.try_cast(dtype)
