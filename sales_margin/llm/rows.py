"""Helpers for reading text columns and adding result columns to a caller's DataFrame."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sales_margin.functions.columns import column


def text_or_empty(col_name: str) -> Column:
    """Return the column as valid UTF-8, replacing null with an empty string."""
    return F.make_valid_utf8(F.coalesce(column(col_name).cast("string"), F.lit("")))


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing existing columns with the same name."""
    return unpack_row(df.select(F.struct("*").alias("row"), struct.alias("added")))


def unpack_row(nested_df: DataFrame) -> DataFrame:
    """Flatten the ``row`` and ``added`` structs into columns, with ``added`` taking precedence.

    Operators nest the input columns in ``row`` to avoid name collisions with intermediate columns.
    """
    columns = {
        name.lower(): F.col(struct_col)[name].alias(name)
        for struct_col in ("row", "added")
        for name in nested_df.schema[struct_col].dataType.names
    }
    return nested_df.select(*columns.values())
