"""Skew-tolerant running totals, previous/next values and medians for groups of any size.

A window partitioned by a key sends the whole group to one task, and a single option or placeholder
VIN can account for a third of the sales. This module samples the data to find large groups and
range-partitions each into evenly sized slices. The window runs within each slice, and one summary
row per slice supplies the contribution of the group's other slices. Sampling affects only how the
work is distributed: any slice boundaries give the same result.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sales_margin.operators.joins import join_lookup
from sales_margin.session import shuffle_partitions
from sales_margin.sources.scratch import store

# Slices are hash-partitioned, so several are needed per task to balance the load.
SLICES_PER_TASK = 8
SAMPLES_PER_SLICE = 16

_SLICE, _CUTS = "_slice", "_cuts"


@dataclass(frozen=True)
class ScanSpec:
    """A window calculation on one column: a sum or the nearest non-null value within a group."""

    column: str
    summed: bool
    reach: Literal["before", "after", "all"]

    def over(
        self, value_col: str, partition_cols: Sequence[str], order: Sequence[str]
    ) -> Column:
        """Build the window expression for this spec."""
        window = Window.partitionBy(*partition_cols)
        if self.reach != "all":
            # Reverse the sort to scan following rows: only expanding frames run in linear time.
            direction = F.desc if self.reach == "after" else F.asc
            window = window.orderBy(*map(direction, order)).rowsBetween(
                Window.unboundedPreceding, -1
            )
        return (
            F.sum(value_col) if self.summed else F.last(value_col, ignorenulls=True)
        ).over(window)

    def summary(self, order: Sequence[str]) -> Column:
        """Build the partial aggregate that a slice contributes to the other slices in its group."""
        if self.summed:
            return F.sum(self.column)
        sort_key = F.when(F.col(self.column).isNotNull(), F.struct(*order))
        return (F.min_by if self.reach == "after" else F.max_by)(self.column, sort_key)

    def combine(self, local_col: str, carry_col: str) -> Column:
        """Merge the within-slice and cross-slice results into the group-level result."""
        if not self.summed:
            return F.coalesce(local_col, carry_col)
        if self.reach == "all":
            return F.coalesce(carry_col, local_col, F.lit(0))
        return F.coalesce(local_col, F.lit(0)) + F.coalesce(carry_col, F.lit(0))


def sum_before(column: str) -> ScanSpec:
    """Return a spec for the column's sum over the group's preceding rows (0 if there are none)."""
    return ScanSpec(column, summed=True, reach="before")


def group_total(column: str) -> ScanSpec:
    """Return a spec for the column's sum over the whole group (0 if all values are null)."""
    return ScanSpec(column, summed=True, reach="all")


def previous_non_null(column: str) -> ScanSpec:
    """Return a spec for the column's nearest preceding non-null value in the group."""
    return ScanSpec(column, summed=False, reach="before")


def next_non_null(column: str) -> ScanSpec:
    """Return a spec for the column's nearest following non-null value in the group."""
    return ScanSpec(column, summed=False, reach="after")


@dataclass(frozen=True)
class Slices:
    """Range boundaries that split large groups along ``order`` (ascending, nulls first).

    There are about ``count`` boundaries across all groups. This scales with the number of shuffle
    partitions, not the data size, so the boundaries and slice summaries can always be broadcast.
    """

    keys: Sequence[str]
    order: Sequence[str]
    cuts: DataFrame
    count: int

    @classmethod
    def fitted_to(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "Slices":
        """Compute slice boundaries for ``df`` or similarly distributed data. Reads ``df`` twice."""
        num_slices = SLICES_PER_TASK * shuffle_partitions(df.sparkSession)
        sample_size = num_slices * SAMPLES_PER_SLICE
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        boundaries = (
            df.select(*keys, *order)
            .sample(sample_size / max(df.count(), sample_size), seed=0)
            .withColumn("_turn", row_number)
            .filter(F.col("_turn") % SAMPLES_PER_SLICE == 0)
            .groupBy(*keys)
            .agg(F.sort_array(F.collect_list(F.struct(*order))).alias(_CUTS))
        )
        return cls(keys, order, store(boundaries), num_slices)

    def scan(self, df: DataFrame, **specs: ScanSpec) -> DataFrame:
        """Add one column per spec, with a single shuffle of the rows.

        Rows with a non-null value in a scanned column are read twice and must be deterministic.
        Rows that tie on the group and sort keys stay in one slice in undefined order, so callers
        should aggregate them first or add a tie-breaker.
        """
        slice_keys = [*self.keys, _SLICE]
        sliced = self._with_slice(df)
        local_results = sliced.drop(_CUTS).withColumns(
            {
                name: spec.over(spec.column, slice_keys, self.order)
                for name, spec in specs.items()
            }
        )
        return (
            join_lookup(
                local_results, F.broadcast(self._carries(sliced, specs)), slice_keys
            )
            .withColumns(
                {
                    name: spec.combine(name, _carry_column_name(name))
                    for name, spec in specs.items()
                }
            )
            .drop(_SLICE, *map(_carry_column_name, specs))
        )

    def _with_slice(self, df: DataFrame) -> DataFrame:
        """Add each row's slice index by binary search of its group's boundaries (0 if unsplit)."""
        slice_index = F.col(_SLICE)
        sort_key = F.struct(*self.order)
        sliced = join_lookup(df, F.broadcast(self.cuts), self.keys).withColumn(
            _SLICE, F.lit(0)
        )
        for step in (1 << bit for bit in reversed(range(self.count.bit_length()))):
            is_past_boundary = F.get(_CUTS, slice_index + (step - 1)) < sort_key
            sliced = sliced.withColumn(
                _SLICE,
                F.when(is_past_boundary, slice_index + step).otherwise(slice_index),
            )
        return sliced

    def _carries(self, sliced: DataFrame, specs: dict[str, ScanSpec]) -> DataFrame:
        slice_indices = F.explode(F.sequence(F.lit(0), F.array_size(_CUTS)))
        all_slices = self.cuts.select(*self.keys, slice_indices.alias(_SLICE))
        has_value = reduce(
            or_, (F.col(spec.column).isNotNull() for spec in specs.values())
        )
        carry_exprs = (
            spec.over(name, self.keys, [_SLICE]).alias(_carry_column_name(name))
            for name, spec in specs.items()
        )
        return (
            sliced.filter(F.col(_CUTS).isNotNull() & has_value)
            .unionByName(all_slices, allowMissingColumns=True)
            .groupBy(*self.keys, _SLICE)
            .agg(
                *(spec.summary(self.order).alias(name) for name, spec in specs.items())
            )
            .select(*self.keys, _SLICE, *carry_exprs)
        )


def scan_in_order(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **specs: ScanSpec
) -> DataFrame:
    """Materialize an expensive input and run ``Slices.scan``. Empty ``keys`` means one group."""
    materialized = store(df.withColumn("_group", F.lit(0)))
    return (
        Slices.fitted_to(materialized, keys or ["_group"], order)
        .scan(materialized, **specs)
        .drop("_group")
    )


def number_rows(df: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """Add a zero-based row number, ascending by ``order``, without a single-partition window."""
    with_ones = df.withColumn("_one", F.lit(1))
    return scan_in_order(with_ones, [], order, **{name: sum_before("_one")}).drop(
        "_one"
    )


def exact_medians(
    df: DataFrame, keys: Sequence[str], value_col: str, weight: str | None = None
) -> DataFrame:
    """Return the ``group_size`` and exact ``median`` of each group, ignoring null values.

    Spark's built-in ``median`` holds all distinct values of a group in one task's memory. This
    finds the median from cumulative value counts instead. ``weight`` names an optional frequency
    column giving the number of observations each row represents.
    """
    frequency = F.sum(weight) if weight else F.count("*")
    value_counts = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(frequency.alias("_equal"))
    )
    cumulative_counts = scan_in_order(
        value_counts,
        keys,
        [value_col],
        _below=sum_before("_equal"),
        group_size=group_total("_equal"),
    )
    count_below = F.col("_below")
    midpoint = F.col("group_size") / 2
    # A middle value has at most half the group on either side. Each group has one or two.
    return (
        cumulative_counts.filter(
            midpoint.between(count_below, count_below + F.col("_equal"))
        )
        .groupBy(*keys, "group_size")
        .agg(F.avg(value_col).alias("median"))
    )


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_col``.

    Spark also applies limits of up to 1,000 on the map side, so large groups are truncated before
    the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= limit)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group."""
    return top_per_group(df, keys, order, 1, "_rank").drop("_rank")


def _carry_column_name(name: str) -> str:
    return f"_carried_{name}"
