"""Helpers for quoting column names from file headers and adding expensive columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a name as an SQL identifier so that dots and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the column with this exact name."""
    return F.col(quoted(name))


def with_columns_evaluated_once(df: DataFrame, /, **columns: Column) -> DataFrame:
    """Add expensive columns via a generator so that downstream filters do not re-evaluate them."""
    struct_col = F.struct(*(expr.alias(name) for name, expr in columns.items()))
    return df.select("*", F.inline_outer(F.array(struct_col)))
