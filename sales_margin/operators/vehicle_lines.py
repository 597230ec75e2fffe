"""Look up a model's brand, platform and trade name in the manually maintained vehicle lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sales_margin.operators.joins import join_lookup
from sales_margin.operators.ordered import first_per_group

VEHICLE_LINE_COLUMNS = ("brand", "platform", "nameplate_display")


def with_vehicle_line(df: DataFrame, vehicle_lines: DataFrame) -> DataFrame:
    """Add vehicle line attributes by ``model_code``, and a ``mapped`` flag indicating a match.

    The reference table has duplicate codes. To avoid join fan-out, only the first row per code is
    used, ordered by the attribute columns with nulls last.
    """
    valid_lines = vehicle_lines.filter(F.col("nameplate_code").isNotNull())
    order = [F.asc_nulls_last(name) for name in VEHICLE_LINE_COLUMNS]
    lookup = first_per_group(valid_lines, ["nameplate_code"], order).select(
        "nameplate_code", *VEHICLE_LINE_COLUMNS, F.lit(True).alias("mapped")
    )
    joined = join_lookup(df, lookup, {"model_code": "nameplate_code"})
    return joined.withColumn("mapped", F.col("mapped").isNotNull())
