"""Build cost history from the cost sheet and its subsequent revisions.

Revisions may be late, duplicated or out of order. They are always ordered by ``effective_at``,
then by ``change_id``. Revisions without an effective time are ignored.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sales_margin.functions.amounts import nan_to_null
from sales_margin.operators.cleaning import clean, paid, with_model_code
from sales_margin.operators.costing import DEFAULT_RULE, first_costs, with_profit
from sales_margin.operators.ordered import (
    Slices,
    first_per_group,
    next_non_null,
    previous_non_null,
)
from sales_margin.schemas import COST_KEY, SALE_COST_KEY
from sales_margin.sources.scratch import store


def get_effective_changes(changes: DataFrame) -> DataFrame:
    """Keep changes with an effective time, default ``withdrawn`` to false and null withdrawn costs."""
    is_withdrawn = F.coalesce("withdrawn", F.lit(False))
    return changes.filter(F.col("effective_at").isNotNull()).select(
        *COST_KEY,
        "effective_at",
        "change_id",
        is_withdrawn.alias("withdrawn"),
        F.when(~is_withdrawn, nan_to_null("material_cost")).alias("material_cost"),
    )


def newest_first() -> list[Column]:
    """Return the sort order that puts a key's latest change, which sets its current cost, first."""
    return [F.desc("effective_at"), F.desc("change_id")]


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest row per key from ``get_effective_changes``."""
    return first_per_group(get_effective_changes(changes), COST_KEY, newest_first())


def build_cost_timeline(cost_sheet: DataFrame, changes: DataFrame) -> DataFrame:
    """Return one cost row per key and ``effective_at``, which is null for cost sheet rows."""
    deduplicated_changes = (
        get_effective_changes(changes)
        .groupBy(*COST_KEY, "effective_at")
        .agg(
            F.max("change_id").alias("change_id"),
            F.max_by("material_cost", "change_id").alias("material_cost"),
        )
    )
    return deduplicated_changes.unionByName(
        first_costs(cost_sheet).drop("row_no"), allowMissingColumns=True
    )


def build_validity_periods(cost_sheet: DataFrame, changes: DataFrame) -> DataFrame:
    """Build SCD Type 2 history per key, merging consecutive periods with the same cost.

    ``valid_from`` is inclusive and null for the sheet's initial cost; ``valid_to`` is exclusive and
    null for open-ended periods. Periods without a cost are omitted.
    """
    timeline = store(
        build_cost_timeline(cost_sheet, changes).withColumnRenamed(
            "effective_at", "valid_from"
        )
    )
    slices = Slices.fitted_to(timeline, COST_KEY, ["valid_from"])
    # Wrap the cost in a struct so that ``previous_non_null`` does not skip null costs.
    states = timeline.withColumn("state", F.struct("material_cost"))
    period_starts = (
        slices.scan(states, previous=previous_non_null("state"))
        .filter(~F.col("material_cost").eqNullSafe(F.col("previous.material_cost")))
        .select(*COST_KEY, "valid_from", "material_cost")
    )
    return (
        slices.scan(store(period_starts), valid_to=next_non_null("valid_from"))
        .filter(F.col("material_cost").isNotNull())
        .select(*COST_KEY, "valid_from", "valid_to", "material_cost")
    )


def apply_costs_as_of_sale(
    sales: DataFrame, cost_sheet: DataFrame, changes: DataFrame
) -> DataFrame:
    """Clean raw sales and cost the paid ones as of ``sold_at``, adding the source ``change_id``.

    This is an as-of join. Sales and cost events are sorted into one sequence per key and costs are
    forward-filled, which avoids joining each sale to every change for its key. A sale with a null
    timestamp sorts directly after the cost sheet row and uses that cost.
    """
    cost_events = store(build_cost_timeline(cost_sheet, changes)).select(
        "options_code",
        F.col("model").alias("model_code"),
        F.col("effective_at").alias("sold_at"),
        F.struct("change_id", "material_cost").alias("_setting"),
    )

    def union_cost_events(df: DataFrame) -> DataFrame:
        # The tie-breaker is null for cost events, so they sort before sales at the same timestamp.
        # It also lets sales with the same key and timestamp be split across slices.
        with_tie_breaker = with_model_code(df.withColumn("_tie", F.hash("*")))
        return with_tie_breaker.unionByName(cost_events, allowMissingColumns=True)

    # Raw sales are distributed much like clean sales and can be sampled without a shuffle.
    slices = Slices.fitted_to(
        union_cost_events(paid(sales)), SALE_COST_KEY, ["sold_at", "_tie"]
    )
    forward_filled = slices.scan(
        union_cost_events(clean(paid(sales))), _in_force=previous_non_null("_setting")
    )
    cost = DEFAULT_RULE.cost(F.col("sales_price"), F.col("_in_force.material_cost"))
    return (
        with_profit(forward_filled.filter(F.col("_setting").isNull()), cost)
        .withColumn("change_id", F.col("_in_force.change_id"))
        .drop("_tie", "_setting", "_in_force")
    )
