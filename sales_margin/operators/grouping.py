"""High-cardinality grouping, where rows are mostly distinct and task memory grows with input."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sales_margin.session import shuffle_partitions, source_bytes

# Target rows per task, and the approximate Parquet size of that many sales.
TASK_ROWS = 600_000
TASK_BYTES = 8 << 20
SAMPLED_SHARE = 1e-4


def group_with_repartition(
    df: DataFrame, keys: Sequence[str], group_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``group_fn``, repartitioning first if the source is too large for the default shuffle.

    ``group_fn`` must group by at least ``keys``. Rows are repartitioned on these before grouping,
    except for hot keys that would fill half a task or more, which keep their map-side aggregation.
    An eager sample determines the partition count and hot keys; neither affects the result.
    """
    default_partitions = shuffle_partitions(df.sparkSession)
    if not keys or source_bytes(df) <= default_partitions * TASK_BYTES:
        return group_fn(df)
    key_hash = F.xxhash64(*keys)
    key_loads = _estimate_heavy_key_loads(df.select(key_hash.alias("key")))
    num_partitions = math.ceil(key_loads.pop(None, 0))
    if num_partitions <= default_partitions:
        return group_fn(df)
    if not key_loads:
        return group_fn(df.repartition(num_partitions, *keys))
    is_hot_key = key_hash.isin(list(key_loads))
    return group_fn(df.filter(~is_hot_key).repartition(num_partitions, *keys)).union(
        group_fn(df.filter(is_hot_key))
    )


def _estimate_heavy_key_loads(keys_df: DataFrame) -> dict[int | None, float]:
    """Estimate the load in tasks per ``key``, omitting loads below 0.5. None maps to the total."""
    load = F.count("*") / (SAMPLED_SHARE * TASK_ROWS)
    key_loads = (
        keys_df.sample(SAMPLED_SHARE, seed=0).rollup("key").agg(load.alias("load"))
    )
    return dict(key_loads.filter(F.col("load") >= 0.5).collect())
