"""Streaming job that tracks the latest costs from cost revisions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sales_margin.operators.ordered import top_per_group
from sales_margin.operators.revisions import get_effective_changes, newest_first
from sales_margin.schemas import COST_KEY, to_ddl
from sales_margin.sources.batch_tables import KeyedTable
from sales_margin.sources.scratch import new_scratch_path
from sales_margin.sources.tables import read_table
from sales_margin.streaming.job import StreamJob

# Flag a sharp move when the ratio of two consecutive costs (larger / smaller) exceeds this factor.
SHARP_MOVE_FACTOR = 1.125

_CHANGE_SCHEMA = {
    "effective_at": "timestamp",
    "change_id": "bigint",
    "withdrawn": "boolean",
    "material_cost": "double",
}
_STORED_SCHEMA = {
    "options_code": "string",
    "model": "string",
    "last": f"struct<{to_ddl(_CHANGE_SCHEMA)}>",
    "previous": f"struct<{to_ddl(_CHANGE_SCHEMA)}>",
}


class LatestCostsJob(StreamJob):
    """Maintains the latest two changes for each option and model.

    The latest two changes overall are always in either the stored state or the new batch, so the
    result is independent of arrival order and the state per key is bounded.
    """

    source_table = "cost_changes"
    arrival_column = "change_id"

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return get_effective_changes(stream_df)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        existing_df = self.table.read_keys(batch_df.select(*COST_KEY)).select(
            *COST_KEY, F.inline(F.array_compact(F.array("last", "previous")))
        )
        changes_df = batch_df.unionByName(existing_df).distinct()
        change = F.struct(*_CHANGE_SCHEMA)
        recency_rank = F.col("age")
        latest_two_df = (
            top_per_group(changes_df, COST_KEY, newest_first(), 2, "age")
            .groupBy(*COST_KEY)
            .agg(
                F.max(F.when(recency_rank == 1, change)).alias("last"),
                F.max(F.when(recency_rank == 2, change)).alias("previous"),
            )
        )
        self.table.upsert(batch_id, latest_two_df)

    def result(self) -> DataFrame:
        """Return the latest change, previous cost and ``sharp_move`` flag for each key."""
        current_cost = F.col("last.material_cost")
        previous_cost = F.col("previous.material_cost")
        exceeds_threshold = (
            F.greatest(current_cost, previous_cost)
            > F.least(current_cost, previous_cost) * SHARP_MOVE_FACTOR
        )
        return self.table.read().select(
            *COST_KEY,
            "last.change_id",
            "last.effective_at",
            "last.withdrawn",
            current_cost.alias("current_cost"),
            previous_cost.alias("previous_cost"),
            F.coalesce(
                (current_cost > 0) & (previous_cost > 0) & exceeds_threshold,
                F.lit(False),
            ).alias("sharp_move"),
        )

    @property
    def table(self) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.root}/costs", _STORED_SCHEMA, COST_KEY)


def stream_latest_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all revisions and return the current cost and latest change for each key."""
    root = new_scratch_path(spark, "stream")
    job = LatestCostsJob(spark, f"{root}/inbox", root)
    return job.backfill(read_table(spark, data_dir, "cost_changes"))
