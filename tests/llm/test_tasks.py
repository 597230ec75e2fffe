"""Tests for the array and task helpers shared by all corpus operators."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sales_margin.llm.arrays import byte_ngrams, byte_view, iter_chunk_ranges
from sales_margin.llm.calibration import ScoreHistogram, sigmoid
from sales_margin.llm.characters import Characters
from sales_margin.llm.rows import text_or_empty
from sales_margin.llm.salting import join_salted
from sales_margin.llm.tasks import count_keys, sum_vectors
from tests.helpers import to_sorted_tuples


@settings(deadline=None)
@given(st.lists(st.text(max_size=12), min_size=2), st.integers(0, 6))
def test_byte_ngrams_do_not_cross_text_boundaries(texts, order):
    ngrams, offsets = byte_ngrams(pa.array(texts)[1:], order)
    for text, start, stop in zip(texts[1:], offsets, offsets[1:]):
        padded = b"\xff" * order + text.encode() + b"\xff"
        windows = [padded[i : i + order + 1] for i in range(len(padded) - order)]
        assert ngrams[start:stop].tolist() == [
            int.from_bytes(window, "big") for window in windows
        ]


def test_chunk_ranges_cover_each_row_once_and_isolate_oversized_rows():
    offsets = byte_view(pa.array(["", "ab", "c", "too long", "", "de"]))[1]
    assert list(iter_chunk_ranges(offsets, 3)) == [(0, 3), (3, 4), (4, 6)]


def test_words_are_tokenized_in_any_script_and_hashes_ignore_case_and_position():
    characters = Characters.of(pa.array(["Éa-b2, ÉA", "", "取付x éa"]))
    words = characters.words()
    tokens = [
        "".join(map(chr, characters.points[a:b]))
        for a, b in zip(words.starts, words.stops)
    ]
    assert (tokens, words.counts.tolist()) == (
        ["éa", "b2", "éa", "取", "付", "x", "éa"],
        [3, 0, 4],
    )
    hashes = characters.hashes(words).tolist()
    assert list(map(hashes.index, hashes)) == list(map(tokens.index, tokens))


def test_invalid_utf8_bytes_are_replaced(spark):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    df = spark.range(1).select(F.lit(b"a\xffb").cast("string").alias("text"))
    assert df.select(text_or_empty("text")).first()[0] == "a\ufffdb"


def test_key_counts_are_exact_when_keys_exceed_task_capacity(spark):
    df = spark.range(0, 6, 1, 2).select(
        (F.col("id") % 2).alias("label"), F.repeat(F.lit("x"), 600_000).alias("text")
    )
    counts_df = count_keys(df, lambda texts: [np.arange(800_000)])
    assert to_sorted_tuples(
        counts_df.groupBy("label", "count").agg(F.count("*").alias("keys"))
    ) == [
        (0, 3, 800_000),
        (1, 3, 800_000),
    ]


def test_vectors_are_summed_across_partitions(spark):
    def compute_histogram(batches):
        ids = [row_id for batch in batches for row_id in batch["id"].to_pylist()]
        return np.bincount(np.array(ids, int) ** 2 % 9001, minlength=9001)

    expected = np.bincount(np.arange(500) ** 2 % 9001, minlength=9001)
    assert np.array_equal(
        sum_vectors(spark.range(0, 500, 1, 4), compute_histogram, 9001), expected
    )


def test_salted_join_spreads_skewed_key_across_partitions(spark, as_if_large):
    join_key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 500)
    skewed_df = spark.range(30_000).withColumn("key", join_key)
    lookup_df = (
        skewed_df.filter("key != 7").groupBy("key").agg(F.count("*").alias("copies"))
    )
    joined_df = join_salted(skewed_df, lookup_df, "key", "id").withColumn(
        "task", F.spark_partition_id()
    )
    rows = to_sorted_tuples(joined_df, "key", "copies", "task")
    key_counts = Counter(key for key, *_ in rows)
    assert len(rows) == 30_000
    assert all(
        count == (None if key == 7 else key_counts[key]) for key, count, _ in rows
    )
    assert len({partition_id for key, _, partition_id in rows if key == -1}) >= 3


def test_isotonic_regression_pools_adjacent_violators():
    histogram = ScoreHistogram(
        np.arange(4.0), np.array([2.0, 1, 3, 2]), np.array([0.0, 1, 1, 2])
    )
    assert [values.tolist() for values in histogram.isotonic()] == [
        [0, 1.75, 3],
        [0, 0.5, 1],
    ]


def test_logistic_fit_recovers_coefficients_and_stays_finite_on_separable_scores():
    scores = np.linspace(-3, 3, 50)
    counts = np.full(50, 1e6)
    coefficients = ScoreHistogram(
        scores, counts, counts * sigmoid(2 * scores - 1)
    ).logistic()
    assert np.allclose(coefficients, (2, -1), atol=1e-3)
    assert np.isfinite(
        ScoreHistogram(scores, counts, counts * (scores > 0)).logistic()
    ).all()
