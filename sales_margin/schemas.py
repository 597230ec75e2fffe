"""Input and output table schemas, as ordered mappings from column name to data type."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from sales_margin.functions.columns import quoted

Columns = Mapping[str, str]

# One row per option sold on a vehicle. Rows that match on all of these columns are duplicates.
SALE_SCHEMA = {
    "vin": "string",
    "options_code": "string",
    "option_desc": "string",
    "model_text": "string",
    "sales_price": "double",
    "dealer_id": "bigint",
    "sold_at": "timestamp",
}
ENRICHED_SALE_SCHEMA = {
    **SALE_SCHEMA,
    "model_code": "string",
    "production_cost": "double",
    "profit": "double",
}
# A cost sheet row: the cost of producing an option for a model.
COST_SCHEMA = {
    "options_code": "string",
    "model": "string",
    "option_desc": "string",
    "material_cost": "double",
}

REQUIRED_SALE_COLUMNS = ("vin", "options_code", "model_text", "sales_price")
REQUIRED_COST_COLUMNS = ("options_code", "model", "material_cost")

# The cost sheet key and the corresponding join key on the sales side.
COST_KEY = ("options_code", "model")
SALE_COST_KEY = ("options_code", "model_code")
SALE_TO_COST = dict(zip(SALE_COST_KEY, COST_KEY))
COST_TO_SALE = dict(zip(COST_KEY, SALE_COST_KEY))

TABLE_SCHEMAS = {
    "option_sales": {**SALE_SCHEMA, "received_on": "date"},
    "option_costs": {"row_no": "bigint", **COST_SCHEMA},
    "cost_changes": {
        "change_id": "bigint",
        "options_code": "string",
        "model": "string",
        "material_cost": "double",
        "withdrawn": "boolean",
        "effective_at": "timestamp",
    },
    "vehicle_lines": {
        "nameplate_code": "string",
        "brand": "string",
        "platform": "string",
        "nameplate_display": "string",
    },
    "source_files": {
        "file_id": "bigint",
        "delivery_id": "bigint",
        "dataset": "string",
        "source_name": "string",
        "destination_name": "string",
        "header_line": "string",
    },
    "source_lines": {"line_id": "bigint", "file_id": "bigint", "line_text": "string"},
}


class MissingColumnError(ValueError):
    """Raised when an input is missing a required column."""


def to_ddl(schema: Columns) -> str:
    """Convert a schema mapping to a DDL string."""
    return ", ".join(f"{quoted(name)} {dtype}" for name, dtype in schema.items())


def conform_to_schema(df: DataFrame, schema: Columns) -> DataFrame:
    """Select, order and cast columns to match the schema, filling missing columns with nulls."""
    existing_columns = {name.lower() for name in df.columns}
    return df.selectExpr(
        *(
            f"CAST({name if name in existing_columns else 'NULL'} AS {dtype}) AS {name}"
            for name, dtype in schema.items()
        )
    )


def require_columns(
    df: DataFrame, required_columns: Iterable[str], source: str
) -> DataFrame:
    """Return ``df`` unchanged, or raise if a required column is missing (case-insensitive)."""
    existing_columns = {name.lower() for name in df.columns}
    missing = [
        name for name in required_columns if name.lower() not in existing_columns
    ]
    if missing:
        raise MissingColumnError(
            f"{source} lacks required columns: {', '.join(missing)}"
        )
    return df
