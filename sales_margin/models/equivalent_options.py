"""Match option codes for the same physical item to impute missing costs from a donor code."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sales_margin.functions.text import fold
from sales_margin.models.option_profiles import (
    estimate_list_prices,
    count_price_points,
    get_most_common_wordings,
)
from sales_margin.operators.costing import FALLBACK_RATIO, first_costs
from sales_margin.operators.joins import join_lookup
from sales_margin.operators.ordered import (
    exact_medians,
    scan_in_order,
    next_non_null,
    previous_non_null,
)
from sales_margin.plans.costing import paid_sales
from sales_margin.schemas import SALE_COST_KEY
from sales_margin.sources.scratch import store
from sales_margin.sources.tables import read_table

# Maximum ratio of higher to lower list price for two codes with the same description to match.
MAX_PRICE_RATIO = 1.15


def find_equivalents(
    sales: DataFrame, cost_sheet: DataFrame, max_price_ratio: float = MAX_PRICE_RATIO
) -> DataFrame:
    """Return one row per sold code that has an equivalent code with a known cost.

    Both codes must have the same normalized description, taken from the sales or, for an unsold
    code, from the cost sheet. ``evidence`` is the first rule that matches:

    * ``spelling``: the codes differ only in case or padding.
    * ``price``: the equivalent is the sold code nearest in list price, within ``max_price_ratio``.
    * ``sheet``: the equivalent is an unsold code whose cost-implied price is within that ratio.

    Candidates are found by sorting on price, which avoids pairwise comparison within a description.
    A match is ``ambiguous`` if the second-best candidate is also within the ratio on price, but the
    two candidates' costs are not. ``own_cost`` and ``equivalent_cost`` are each code's median cost
    across models. ``borrowed_cost`` is ``equivalent_cost`` when ``own_cost`` is null and the match
    is unambiguous.
    """
    codes = store(
        _describe_codes(sales, cost_sheet).withColumn("spelling", fold("options_code"))
    )
    donor = F.when(
        F.col("own_cost").isNotNull(),
        F.struct("costed_models", "options_code", "list_price", "own_cost", "unsold"),
    )
    candidates = codes.withColumn("lender", donor)
    spelling_matches = candidates.groupBy("wording", "spelling").agg(
        F.max("lender").alias("twin")
    )
    with_neighbors = _with_nearest_price_candidates(
        join_lookup(candidates, spelling_matches, ["wording", "spelling"])
    )

    def abs_log_ratio(left: Column, right: Column) -> Column:
        return F.abs(F.ln(left / right))

    def build_sort_key(candidate: Column) -> Column:
        distance = abs_log_ratio(candidate.list_price, F.col("list_price")).alias("gap")
        return F.struct(candidate.unsold, distance, candidate.alias("lender"))

    max_log_ratio = math.log(max_price_ratio)
    price_matches = F.filter(
        F.transform("nearby", build_sort_key),
        lambda candidate: candidate.gap <= max_log_ratio,
    )
    best, second_best = (F.get("close", index)["lender"] for index in (0, 1))
    has_spelling_match = F.col("twin.options_code") != F.col("options_code")
    matched = (
        with_neighbors.withColumn("close", F.sort_array(price_matches))
        .withColumn("other", F.when(has_spelling_match, F.col("twin")).otherwise(best))
        .filter(F.col("other").isNotNull() & ~F.col("unsold"))
    )
    same_spelling = fold("other.options_code") == F.col("spelling")
    evidence = F.when(same_spelling, "spelling").when(F.col("other.unsold"), "sheet")
    is_ambiguous = ~same_spelling & (
        abs_log_ratio(best.own_cost, second_best.own_cost) > max_log_ratio
    ).eqNullSafe(True)
    should_impute = F.col("own_cost").isNull() & ~is_ambiguous
    return matched.select(
        "options_code",
        F.col("other.options_code").alias("equivalent_code"),
        evidence.otherwise("price").alias("evidence"),
        is_ambiguous.alias("ambiguous"),
        "wording",
        "list_price",
        F.col("other.list_price").alias("equivalent_price"),
        "own_cost",
        F.col("other.own_cost").alias("equivalent_cost"),
        F.when(should_impute, F.col("other.own_cost")).alias("borrowed_cost"),
    )


def match_equivalent_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match option codes to equivalent codes with known costs and return the costs to impute."""
    cost_sheet = read_table(spark, data_dir, "option_costs")
    return find_equivalents(paid_sales(spark, data_dir), cost_sheet)


def _with_nearest_price_candidates(codes: DataFrame) -> DataFrame:
    """Add ``nearby``: the previous two and next two donors by price within each ``wording``."""
    by_price = (["wording"], ["list_price", "options_code"])
    nearest = {"below": previous_non_null("lender"), "above": next_non_null("lender")}
    first_pass = scan_in_order(codes, *by_price, **nearest)
    is_donor = F.col("lender").isNotNull()
    pairs = first_pass.withColumns(
        {side: F.when(is_donor, F.array("lender", side)) for side in ("below", "above")}
    )
    nearest_pairs = {
        "cheaper": previous_non_null("below"),
        "dearer": next_non_null("above"),
    }
    second_pass = scan_in_order(pairs, *by_price, **nearest_pairs)
    return second_pass.withColumn(
        "nearby", F.flatten(F.array_compact(F.array("cheaper", "dearer")))
    )


def _describe_codes(sales: DataFrame, cost_sheet: DataFrame) -> DataFrame:
    price_points = count_price_points(sales.filter(F.col("options_code").isNotNull()))
    medians = exact_medians(price_points, SALE_COST_KEY, "sales_price", weight="count")
    prices = store(medians.withColumnRenamed("median", "median_price"))
    costs = (
        first_costs(cost_sheet)
        .filter(F.col("material_cost") > 0)
        .groupBy("options_code")
        .agg(
            F.percentile_approx("material_cost", 0.5).alias("own_cost"),
            F.count("*").alias("costed_models"),
        )
    )
    sold = join_lookup(
        estimate_list_prices(prices),
        get_most_common_wordings(price_points),
        ["options_code"],
        "inner",
    )
    sold = store(
        join_lookup(sold, costs, ["options_code"]).withColumn("unsold", F.lit(False))
    )
    markup = sold.agg(
        F.percentile_approx(F.col("list_price") / F.col("own_cost"), 0.5)
    ).first()[0]
    sheet_wordings = get_most_common_wordings(cost_sheet.withColumn("count", F.lit(1)))
    unsold = join_lookup(
        join_lookup(costs, sold, ["options_code"], "left_anti"),
        sheet_wordings,
        ["options_code"],
    ).withColumns(
        {
            "list_price": F.col("own_cost") * (markup or 1 / FALLBACK_RATIO),
            "unsold": F.lit(True),
        }
    )
    # Exclude blank codes, which are a catch-all and do not identify an item.
    return (
        sold.unionByName(unsold)
        .dropna(subset="wording")
        .filter(fold("options_code") != "")
    )
