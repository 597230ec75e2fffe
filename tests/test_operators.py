"""Tests that compare the large-group operators with brute-force Python implementations."""

import itertools
import random
import statistics
from collections import Counter, defaultdict

import pytest
from sales_margin.operators import ordered
from sales_margin.operators.baskets import Baskets, count_pairs
from sales_margin.operators.components import connected_components
from sales_margin.plans.option_mix import find_frequent_bundles, find_frequent_pairs
from sales_margin.plans.price_audits import match_refunds
from tests.helpers import make_timestamp, make_sale, make_sales_df, to_sorted_tuples

pytestmark = pytest.mark.usefixtures("as_if_large")

KEYS = ["hot"] * 6 + [None] * 3 + ["", "a", "b"]


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def test_ordered_scan_is_correct_across_slice_boundaries(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice(KEYS), seq, rng.randrange(-9, 10) if rng.random() < 0.02 else None)
        for seq in range(3000)
    ]
    rows = [("hot", None, 4), ("lone", 1, None), *rows]
    result_df = ordered.scan_in_order(
        spark.createDataFrame(
            rng.sample(rows, len(rows)), "key string, turn int, value int"
        ),
        ["key"],
        ["turn"],
        before=ordered.sum_before("value"),
        total=ordered.group_total("value"),
        last=ordered.previous_non_null("value"),
        next=ordered.next_non_null("value"),
    )
    expected = []
    for group in group_by_key((row[0], row) for row in rows).values():
        for i, row in enumerate(group):
            preceding = [value for _, _, value in group[:i] if value is not None]
            following = [value for _, _, value in group[i + 1 :] if value is not None]
            total = sum(preceding) + (row[2] or 0) + sum(following)
            expected.append(
                (
                    *row,
                    sum(preceding),
                    total,
                    [None, *preceding][-1],
                    [*following, None][0],
                )
            )
    assert Counter(to_sorted_tuples(result_df)) == Counter(expected)


def test_rows_are_numbered_in_order(spark):
    values = random.Random(2).sample(range(10**6), 2000)
    df = spark.createDataFrame([(value,) for value in values], "value int")
    numbered_df = ordered.number_rows(df, ["value"], "place")
    assert to_sorted_tuples(numbered_df, "place", "value") == list(
        enumerate(sorted(values))
    )


def test_medians_are_exact(spark):
    rng = random.Random(3)
    rows = [(rng.choice(KEYS), rng.randrange(400) / 4) for _ in range(2001)]
    rows += [("one", 5.0), ("two", 1.0), ("two", 2.0), ("two", None), ("none", None)]
    medians_df = ordered.exact_medians(
        spark.createDataFrame(rows, ["key", "value"]), ["key"], "value"
    )
    groups = group_by_key(row for row in rows if row[1] is not None)
    assert set(to_sorted_tuples(medians_df)) == {
        (key, len(values), statistics.median(values)) for key, values in groups.items()
    }


def test_connected_components_handles_long_chains_and_hubs(spark):
    rng = random.Random(4)
    chain = rng.sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((150, neighbor) for neighbor in range(100, 200)),
        (300, 300),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges * 2, ["one", "other"])
    )
    assert to_sorted_tuples(components_df) == [
        (node, node // 100 * 100) for node in range(200)
    ]


@pytest.fixture(scope="module")
def vehicles():
    rng = random.Random(5)
    codes = [f"{i:02}" for i in range(24)]
    typical_vehicles = {
        f"v{n}": set(rng.choices(codes[:7] * 9 + codes, k=5)) for n in range(150)
    }
    return {
        **typical_vehicles,
        **{f"filler{n}": set(rng.sample(codes, 20)) for n in range(6)},
    }


@pytest.fixture
def baskets(spark, vehicles):
    rows = [
        make_sale(vin=vin, options_code=code)
        for vin, codes in vehicles.items()
        for code in codes
    ]
    refund = make_sale(vin="refund only", sales_price=-1.0)
    return Baskets.from_sales(make_sales_df(spark, *rows, *rows[:50], refund))


def count_itemsets(vehicles, size):
    return Counter(
        itemset
        for codes in vehicles.values()
        for itemset in itertools.combinations(sorted(codes), size)
    )


@pytest.mark.parametrize("at_least", [5, 9])
def test_pair_counts_are_exact_with_large_baskets(baskets, vehicles, at_least):
    pairs_df = find_frequent_pairs(baskets, at_least=at_least, wide=8)
    assert to_sorted_tuples(pairs_df, "option_a", "option_b", "both_count") == sorted(
        (*pair, count)
        for pair, count in count_itemsets(vehicles, 2).items()
        if count >= at_least
    )


@pytest.mark.parametrize("tile_items", [3, 256])
def test_pairs_are_counted_once_regardless_of_tile_size(baskets, vehicles, tile_items):
    basket_sizes_df = baskets.items.groupBy("vin").count().toDF("vin", "owned")
    pairs_df = count_pairs(baskets.items, "options_code", basket_sizes_df, tile_items)
    assert to_sorted_tuples(pairs_df) == sorted(
        (*pair, n) for pair, n in count_itemsets(vehicles, 2).items()
    )


def test_finds_frequent_bundles_of_every_size(baskets, vehicles):
    expected = sorted(
        ("|".join(itemset), size, count)
        for size in range(2, 6)
        for itemset, count in count_itemsets(vehicles, size).items()
        if count >= 8
    )
    assert max(size for _, size, _ in expected) > 3
    bundles_df = find_frequent_bundles(baskets, at_least=8)
    assert (
        to_sorted_tuples(bundles_df, "bundle", "bundle_size", "vehicle_count")
        == expected
    )


def test_refund_matching_agrees_with_sequential_processing(spark):
    rng = random.Random(6)
    transactions = [
        (
            rng.choice(["tbd"] * 5 + ["v1", "v2"]),
            rng.randrange(200),
            rng.choice([-50.0, 50.0]),
        )
        for _ in range(700)
    ]
    open_sales = Counter()
    expected_matches = Counter()
    for vin, _, price in sorted(transactions, key=lambda txn: (txn[1], -txn[2])):
        if price > 0:
            open_sales[vin] += 1
        elif open_sales[vin]:
            open_sales[vin] -= 1
            expected_matches[vin] += 1
    rows = [
        make_sale(vin=vin, sold_at=make_timestamp(day), sales_price=price, dealer_id=i)
        for i, (vin, day, price) in enumerate(transactions)
    ]
    result_df = match_refunds(make_sales_df(spark, *rows))
    assert dict(to_sorted_tuples(result_df, "vin", "matched_count")) == expected_matches
