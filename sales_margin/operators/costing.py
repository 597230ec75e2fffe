"""Compute the cost and profit of each sale from the cost sheet."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sales_margin.functions.amounts import is_positive, nan_to_null, zero_if_negligible
from sales_margin.functions.totals import revenue, sale_count
from sales_margin.operators.cleaning import clean, with_model_code
from sales_margin.operators.joins import join_lookup, join_skewed
from sales_margin.schemas import COST_KEY, SALE_COST_KEY, SALE_TO_COST
from sales_margin.session import fits_broadcast
from sales_margin.sources.scratch import store

# Fraction of the price used as the cost when the cost sheet has none.
FALLBACK_RATIO = 0.45


@dataclass(frozen=True)
class CostingRule:
    """Configuration for costing sales. The published figures use the defaults.

    Attributes:
        fallback_ratio: fraction of the price used when the cost is unknown.
        average_fallback: try the option's mean cost across all models before ``fallback_ratio``.
        keep_nonpositive: keep free options and refunds, at a cost of 0.
        all_matches: return one row per matching cost sheet row instead of only the first match.
    """

    fallback_ratio: float = FALLBACK_RATIO
    average_fallback: bool = False
    keep_nonpositive: bool = False
    all_matches: bool = False

    def keeps(self, price: Column) -> Column:
        """Return a predicate for whether a sale at this price should be costed."""
        return (
            nan_to_null(price).isNotNull()
            if self.keep_nonpositive
            else is_positive(price)
        )

    def cost(
        self, price: Column, exact_cost: Column, avg_cost: Column | None = None
    ) -> Column:
        """Return the production cost, given the sheet's nullable exact and average costs."""
        candidates = (
            [exact_cost, avg_cost]
            if self.average_fallback and avg_cost is not None
            else [exact_cost]
        )
        cost = F.coalesce(*candidates, price * self.fallback_ratio)
        return (
            F.when(price <= 0, 0.0).otherwise(cost) if self.keep_nonpositive else cost
        )


DEFAULT_RULE = CostingRule()


def first_costs(cost_sheet: DataFrame, sheet_keys: Sequence[str] = ()) -> DataFrame:
    """Return the row with the lowest ``row_no`` per option and model, even if its cost is null.

    ``sheet_keys`` lists the columns that identify a sheet when one table holds several.
    """
    return cost_sheet.groupBy(*sheet_keys, *COST_KEY).agg(
        F.min_by(nan_to_null("material_cost"), "row_no").alias("material_cost"),
        F.min("row_no").alias("row_no"),
    )


def average_costs(cost_rows: DataFrame) -> DataFrame:
    """Return the mean ``material_cost`` per non-null option code, or null if it has no costs."""
    return (
        cost_rows.filter(F.col("options_code").isNotNull())
        .groupBy("options_code")
        .agg(F.avg(nan_to_null("material_cost")).alias("material_cost"))
    )


def select_cost_columns(
    cost_rows: DataFrame, output_col: str, sheet_keys: Sequence[str] = ()
) -> DataFrame:
    """Select the join keys and cost (as ``output_col``) so no other columns leak into the sales."""
    return cost_rows.select(
        *sheet_keys, *COST_KEY, nan_to_null("material_cost").alias(output_col)
    )


def with_exact_cost(
    sales: DataFrame,
    lookup: DataFrame,
    output_col: str = "material_cost",
    sheet_keys: Sequence[str] = (),
    like: DataFrame | None = None,
) -> DataFrame:
    """Add the cost from a ``first_costs`` lookup by option and model code, or null if unmatched.

    See ``apply_costs`` for ``like``.
    """
    reference_df = None if like is None else with_model_code(like)
    return join_skewed(
        sales,
        select_cost_columns(lookup, output_col, sheet_keys),
        _get_cost_join_keys(sheet_keys),
        reference_df,
    )


def with_average_cost(
    sales: DataFrame,
    cost_rows: DataFrame,
    output_col: str = "material_cost_avg",
    sheet_keys: Sequence[str] = (),
    like: DataFrame | None = None,
) -> DataFrame:
    """Add the mean cost of each sale's option across ``cost_rows``, or null if unavailable.

    See ``apply_costs`` for ``like``.
    """
    # A filter would be pushed down below ``first_costs`` and prevent reuse of its shuffle.
    cost = F.when(F.col("options_code").isNotNull(), nan_to_null("material_cost"))
    avg_costs = cost_rows.groupBy(*sheet_keys, "options_code").agg(
        F.avg(cost).alias(output_col)
    )
    return join_skewed(sales, avg_costs, [*sheet_keys, "options_code"], like)


def with_cost_candidates(
    sales: DataFrame,
    lookup: DataFrame,
    exact_col: str = "material_cost",
    avg_col: str = "material_cost_avg",
    sheet_keys: Sequence[str] = (),
    like: DataFrame | None = None,
) -> DataFrame:
    """Apply ``with_exact_cost`` and ``with_average_cost``, shuffling each sale at most once.

    See ``apply_costs`` for ``like``. If the sheet is too large to broadcast, both costs are looked
    up once per key in ``like`` and added in a single join. Without ``like``, two joins are needed.
    """

    def with_both_costs(df: DataFrame) -> DataFrame:
        joined = with_exact_cost(df, lookup, exact_col, sheet_keys)
        return with_average_cost(joined, lookup, avg_col, sheet_keys)

    if like is None or sales.isStreaming or fits_broadcast(lookup):
        return with_both_costs(sales)
    join_keys = [*sheet_keys, *SALE_COST_KEY]
    reference_df = with_model_code(like)
    return join_skewed(
        sales,
        store(with_both_costs(reference_df.select(*join_keys).distinct())),
        join_keys,
        reference_df,
    )


def with_profit(sales: DataFrame, cost: Column) -> DataFrame:
    """Set ``production_cost`` to the given cost and ``profit`` to the price minus that cost."""
    return sales.withColumns(
        {"production_cost": cost, "profit": F.col("sales_price") - cost}
    )


def apply_costs(
    sales: DataFrame,
    cost_rows: DataFrame,
    rule: CostingRule = DEFAULT_RULE,
    sheet_keys: Sequence[str] = (),
    like: DataFrame | None = None,
) -> DataFrame:
    """Add ``model_code``, ``production_cost`` and ``profit`` without filtering on price.

    ``cost_rows`` comes from ``prepare_cost_rows`` and can be computed once for many batches.
    ``like`` is a materialized source of all the sales, raw or clean, used to find the options sold
    and the hot keys. Sales with hot keys are costed without a shuffle, regardless of sheet size.
    """
    sales_with_model = with_model_code(sales)
    if rule.all_matches:
        # A key may be skewed in both the cost sheet and the sales. Spark splits skewed partitions
        # on both sides of an inner join, but only on the left side of a left outer join.
        costs = select_cost_columns(cost_rows, "_exact", sheet_keys)
        joined = join_lookup(
            sales_with_model, costs, _get_cost_join_keys(sheet_keys), "inner"
        )
        if rule.average_fallback:
            joined = with_average_cost(joined, cost_rows, "_average", sheet_keys, like)
    elif rule.average_fallback:
        joined = with_cost_candidates(
            sales_with_model, cost_rows, "_exact", "_average", sheet_keys, like
        )
    else:
        joined = with_exact_cost(
            sales_with_model, cost_rows, "_exact", sheet_keys, like
        )
    cost = rule.cost(F.col("sales_price"), F.col("_exact"), F.col("_average"))
    return with_profit(joined, cost).drop("_exact", "_average")


def prepare_cost_rows(
    cost_sheet: DataFrame, sales: DataFrame, rule: CostingRule
) -> DataFrame:
    """Return the cost rows that these sales can match under ``rule``, before or after cleaning.

    With ``all_matches``, each sales key missing from the sheet gets one row with a null cost.
    Finding the missing keys reads only the key columns of the sales.
    """
    if not rule.all_matches:
        return first_costs(cost_sheet)
    costs = select_cost_columns(cost_sheet, "material_cost")
    sales_keys = (
        with_model_code(sales).select(*SALE_COST_KEY).toDF(*COST_KEY).distinct()
    )
    missing_keys = join_lookup(
        sales_keys, costs.select(*COST_KEY).distinct(), COST_KEY, "left_anti"
    )
    return costs.unionByName(missing_keys, allowMissingColumns=True)


def enrich(
    sales: DataFrame, cost_sheet: DataFrame, rule: CostingRule = DEFAULT_RULE
) -> DataFrame:
    """Cost the sales that pass the rule's price filter, without cleaning or deduplicating them.

    Sales need ``options_code``, ``model_text`` and ``sales_price``; other columns pass through.
    The cost sheet needs ``row_no`` to define its row order; ``read_cost_sheet`` adds it.
    """
    eligible_sales = sales.filter(rule.keeps(F.col("sales_price")))
    return apply_costs(
        eligible_sales, prepare_cost_rows(cost_sheet, eligible_sales, rule), rule
    )


def clean_and_enrich(
    sales: DataFrame, cost_sheet: DataFrame, rule: CostingRule = DEFAULT_RULE
) -> DataFrame:
    """Clean, deduplicate and cost raw sales to produce the enriched table."""
    # Filter on price first so the predicate can be pushed down to the scan.
    eligible_sales = sales.filter(rule.keeps(F.col("sales_price")))
    return apply_costs(
        clean(eligible_sales),
        prepare_cost_rows(cost_sheet, eligible_sales, rule),
        rule,
        like=eligible_sales,
    )


def compute_cost_totals(
    paid_sales: DataFrame, cost_sheet: DataFrame, *group_cols: Column | str
) -> DataFrame:
    """Compute ``sale_count``, ``revenue`` and ``profit`` per option, model and ``group_cols``.

    The result equals the totals of sales enriched with the default rule, but sales are aggregated
    before the cost sheet join. ``paid_sales`` must be clean and include ``model_code``.
    """
    totals = paid_sales.groupBy(*SALE_COST_KEY, *group_cols).agg(
        sale_count(), revenue()
    )
    totals_with_cost = with_exact_cost(totals, first_costs(cost_sheet))
    return totals_with_cost.withColumn("profit", total_profit("material_cost")).drop(
        "material_cost"
    )


def total_profit(unit_cost_col: str) -> Column:
    """Compute profit from ``sale_count`` and ``revenue``, using the unit cost or the fallback."""
    total_revenue = F.col("revenue")
    total_cost = F.col("sale_count") * F.col(unit_cost_col)
    return zero_if_negligible(
        total_revenue - DEFAULT_RULE.cost(total_revenue, total_cost)
    )


def _get_cost_join_keys(sheet_keys: Sequence[str]) -> dict[str, str]:
    return {**{name: name for name in sheet_keys}, **SALE_TO_COST}
