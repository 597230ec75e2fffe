"""Tests for SimHash fingerprints and near-duplicate groups against a brute-force reference."""

import random
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from sales_margin.llm.hamming_links import find_hamming_edges
from sales_margin.llm.queries import simhash_groups
from sales_margin.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.helpers import to_sorted_tuples
from tests.llm import corpora


@cache
def plain_simhash(text):
    words = (text or "").encode().lower().split()
    shingle_starts = range(max(len(words) - 3, bool(words)))
    hashes = np.array(
        [xxh64_intdigest(b" ".join(words[n : n + 4]), 42) for n in shingle_starts],
        np.uint64,
    )
    bit_counts = (hashes[:, None] >> np.arange(64, dtype=np.uint64) & np.uint64(1)).sum(
        axis=0
    )
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def reference_groups(fingerprints, max_distance):
    edges = (
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if (a ^ b).bit_count() <= max_distance
    )
    return reference_components(fingerprints, edges)


def expected_rows(rows):
    fingerprints = [(doc_id, plain_simhash(text)) for doc_id, text in rows]
    groups = reference_groups({fingerprint for _, fingerprint in fingerprints}, 4)
    for doc_id, fingerprint in fingerprints:
        member_ids = [
            other_id
            for other_id, other_fingerprint in fingerprints
            if other_fingerprint in groups[fingerprint]
        ]
        yield doc_id, f"{fingerprint:016x}", min(
            set(member_ids) - {None}, default=None
        ), len(member_ids)


@pytest.mark.parametrize(
    ("distance", "agreeing", "tile_rows"),
    [(4, None, 512), (4, 2, 16), (0, None, 16), (7, 1, 40)],
)
def test_hamming_edge_components_match_brute_force(
    spark, distance, agreeing, tile_rows
):
    rng = random.Random(0)

    def flip_random_bits(value, num_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    chain = [0]
    while len(chain) < 150:
        chain.append(
            flip_random_bits(chain[-1], rng.choice([distance] * 6 + [distance + 1]))
        )
    dense_cluster = (flip_random_bits(2**64 - 1, rng.randrange(7)) for _ in range(400))
    fingerprints = {*chain, *dense_cluster, *(rng.getrandbits(64) for _ in range(200))}
    table = pa.table(
        {"fingerprint": np.array(list(fingerprints), np.uint64).view(np.int64)}
    )
    signed_edges = to_sorted_tuples(
        find_hamming_edges(spark.createDataFrame(table), distance, agreeing, tile_rows)
    )
    edges = {(src % 2**64, dst % 2**64) for src, dst in signed_edges}
    assert reference_components(fingerprints, edges) == reference_groups(
        fingerprints, distance
    )


@pytest.fixture(scope="module")
def rows():
    original = corpora.generate_text(3000, "original")
    near_duplicates = [
        (20 - n, f"{original} {corpora.generate_text(n, n)}") for n in range(8)
    ]
    exact_duplicates = [
        (100 + n, "One  TEXT\tof which there are\nvery many copies") for n in range(400)
    ]
    unique_docs = [(n, corpora.generate_text(100, n)) for n in range(30, 50)]
    return [
        *near_duplicates,
        (None, original.upper()),
        *exact_duplicates,
        *unique_docs,
        *corpora.EDGE_CASE_ROWS,
    ]


def test_groups_match_brute_force_for_duplicates_and_edge_cases(
    spark, as_if_large, rows
):
    groups_df = find_near_duplicate_groups(
        corpora.with_clashing_columns(corpora.documents(spark, rows))
    )
    expected = Counter(expected_rows(rows))
    assert Counter(to_sorted_tuples(groups_df)) == expected
    assert {row[2:] for row in expected} >= {(13, 9), (100, 400), (-3, 4), (30, 1)}


def test_deduplication_keeps_one_row_per_group(spark, rows):
    deduplicated_df = drop_near_duplicates(
        corpora.with_clashing_columns(corpora.documents(spark, rows))
    )
    result = deduplicated_df.toArrow()
    corpora.assert_clashing_columns_survive(result)
    ids = [doc_id for doc_id, in to_sorted_tuples(result, "doc_id")]
    assert ids == [None, -8, -7, -7, -6, -5, -4, -3, 13, *range(30, 50), 100]


def test_repeated_rows_are_partially_deduplicated_before_single_shuffle(
    spark, as_if_large
):
    duplicates_df = spark.range(3000, numPartitions=4).selectExpr(
        "nullif(id % 3, 0) AS doc_id", "repeat(concat('word', id % 3, ' '), 9) AS text"
    )
    deduplicated_df = drop_near_duplicates(duplicates_df)
    plan = deduplicated_df._jdf.queryExecution().executedPlan().toString()
    downstream, upstream = plan[: plan.index("Range (")].split(
        "row_number(), 1, Partial"
    )
    assert (upstream.count("Exchange"), downstream.count("Exchange")) == (0, 1)
    assert to_sorted_tuples(deduplicated_df, "doc_id") == [(None,), (1,), (2,)]


def test_empty_input_produces_no_groups(spark):
    assert find_near_duplicate_groups(corpora.documents(spark, [])).collect() == []


def test_sample_document_groups_match_brute_force(spark, sample_dir):
    rows = corpora.read_sample_rows(sample_dir, "documents", "doc_id", "text")
    assert to_sorted_tuples(simhash_groups(spark, sample_dir)) == sorted(
        expected_rows(rows)
    )
