"""Apply cost revisions to the stored cost lookup, cost history and enriched sales."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sales_margin.functions.amounts import AMOUNT_TOLERANCE
from sales_margin.operators.costing import DEFAULT_RULE, first_costs, with_profit
from sales_margin.operators.joins import join_lookup, join_skewed
from sales_margin.operators.portions import cut_ascending
from sales_margin.operators.revisions import get_latest_changes, build_validity_periods
from sales_margin.plans.costing import enriched_sales
from sales_margin.schemas import COST_KEY, SALE_SCHEMA, SALE_TO_COST, TABLE_SCHEMAS
from sales_margin.sources.batch_tables import KeyedTable
from sales_margin.sources.monthly_table import (
    MonthlyTable,
    in_months,
    collect_sale_months,
)
from sales_margin.sources.scratch import new_scratch_path, store, store_bulk
from sales_margin.sources.tables import read_table, write_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CostLookup:
    """Persistent lookup table of the current cost for each option and model.

    Each key stores the timestamp and ID of its latest change, and withdrawn keys are kept as
    tombstones. This allows stale, late-arriving changes to be detected.
    """

    spark: SparkSession
    path: str

    def start_from(self, cost_sheet_df: DataFrame) -> None:
        """Seed batch 0 with the cost sheet's first cost per key, unless already seeded."""
        default_columns = {
            "change_id": F.lit(None).cast("bigint"),
            "effective_at": F.lit(None).cast("timestamp"),
            "withdrawn": F.lit(False),
        }
        self._table.upsert(0, first_costs(cost_sheet_df).withColumns(default_columns))

    def merge(self, batch_id: int, changes_df: DataFrame) -> None:
        """Atomically apply a batch of inserts, updates and soft deletes. Batch IDs start at 1."""
        if batch_id < 1:
            raise ValueError("batches of changes are numbered from 1")
        incoming_df = get_latest_changes(changes_df)
        version = F.struct("effective_at", "change_id")
        existing_df = self._table.read_keys(incoming_df.select(*COST_KEY)).select(
            *COST_KEY, version.alias("held")
        )
        is_newer = F.col("held").isNull() | (version > F.col("held"))
        self._table.upsert(
            batch_id, join_lookup(incoming_df, existing_df, COST_KEY).filter(is_newer)
        )

    def read(self) -> DataFrame:
        """Return the active keys with their cost and the ID of the change that set it, if any."""
        active_df = self._table.read().filter(~F.col("withdrawn"))
        return active_df.select(*COST_KEY, "material_cost", "change_id")

    @property
    def _table(self) -> KeyedTable:
        return KeyedTable(
            self.spark, self.path, TABLE_SCHEMAS["cost_changes"], COST_KEY
        )


def reprice(table: MonthlyTable, changes_df: DataFrame) -> DataFrame:
    """Apply each key's latest cost revision to the stored sales and return the changed rows.

    Only month partitions with changed rows are rewritten, so a rerun rewrites nothing.
    """
    revisions_df = store(
        get_latest_changes(changes_df).select(
            *COST_KEY, F.struct("material_cost").alias("revision")
        )
    )
    sales_df = table.read().drop("fingerprint")
    new_cost = DEFAULT_RULE.cost(F.col("sales_price"), F.col("revision.material_cost"))
    cost_changed = F.abs(new_cost - F.col("production_cost")) > AMOUNT_TOLERANCE
    repriced_df = store_bulk(
        join_skewed(sales_df, revisions_df, SALE_TO_COST, like=sales_df)
        .withColumn(
            "new_cost", F.when(F.col("revision").isNotNull() & cost_changed, new_cost)
        )
        .drop("revision", "profit")
    )
    changed_sales_df = repriced_df.filter(F.col("new_cost").isNotNull()).select(
        *SALE_SCHEMA,
        "model_code",
        F.col("production_cost").alias("old_cost"),
        "new_cost",
        (F.col("sales_price") - F.col("new_cost")).alias("new_profit"),
    )
    months = collect_sale_months(changed_sales_df)
    if months:
        affected_df = repriced_df.filter(in_months(months))
        table.replace_months(
            with_profit(affected_df, F.coalesce("new_cost", "production_cost"))
        )
    log.info("Repricing rewrote %d months of %s", len(months), table.path)
    return changed_sales_df


def write_cost_history(
    cost_sheet_df: DataFrame, changes_df: DataFrame, path: str
) -> DataFrame:
    """Overwrite the cost history table with each key's validity periods and return it."""
    return write_table(build_validity_periods(cost_sheet_df, changes_df), path)


def cost_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the cost lookup, upsert the revisions in two batches, and return the result."""
    lookup = CostLookup(spark, new_scratch_path(spark, "cost_lookup"))
    lookup.start_from(read_table(spark, data_dir, "option_costs"))
    batches = cut_ascending(read_table(spark, data_dir, "cost_changes"), "change_id", 2)
    for batch_id, changes_df in enumerate(batches, 1):
        lookup.merge(batch_id, changes_df)
    return lookup.read()


def reprice_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the enriched sales, apply the latest cost revisions, and return the changed rows."""
    table = MonthlyTable(spark, new_scratch_path(spark, "monthly_sales"))
    table.replace_months(enriched_sales(spark, data_dir))
    return reprice(table, read_table(spark, data_dir, "cost_changes"))


def cost_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the cost history (SCD Type 2) for each option and model."""
    return write_cost_history(
        read_table(spark, data_dir, "option_costs"),
        read_table(spark, data_dir, "cost_changes"),
        new_scratch_path(spark, "cost_history"),
    )
