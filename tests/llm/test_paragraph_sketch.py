"""Tests comparing paragraph fingerprint diffs with exact set differences."""

import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64

from sales_margin.llm.paragraph_sketch import (
    SKETCH_DEPTH,
    SKETCH_WIDTH,
    compare_versions,
    fingerprint,
    fingerprint_difference,
)
from tests.helpers import to_sorted_tuples
from tests.llm import corpora


def lines(numbers):
    return "\n".join(f"paragraph {number}" for number in numbers)


def hash_paragraphs(text):
    paragraphs = filter(None, re.split("[\r\n]", text or ""))
    return {
        int.from_bytes(xxh64(paragraph.encode(), 42).digest(), signed=True)
        for paragraph in paragraphs
    }


def make_pairs_df(spark, pairs):
    old, new = (
        pa.array([pair[side] for pair in pairs], pa.string()) for side in (0, 1)
    )
    return spark.createDataFrame(pa.table({"old": old, "new": new})).repartition(2)


@pytest.fixture(scope="module")
def compared(spark):
    rng = random.Random(0)
    pairs = [
        *((text, "x") for _, text in corpora.EDGE_CASE_ROWS),
        *[
            (None, None),
            ("", None),
            (None, "\n\n"),
            ("a\nb\na", "b\r\n\r\na\n"),
            ("a", "a "),
        ],
        (lines(range(3000)), lines(range(2, 3003))),
        (lines(range(400)), lines(range(400, 800))),
        *(
            [lines(rng.sample(range(50), rng.randrange(40))) for _ in "ab"]
            for _ in range(150)
        ),
    ]
    pairs_df = corpora.with_clashing_columns(make_pairs_df(spark, pairs))
    table = compare_versions(pairs_df, "old", {"change": "new"}).toArrow()
    corpora.assert_clashing_columns_survive(table)
    assert table.num_rows == len(pairs)
    return table.to_pylist()


def test_recovers_exact_added_and_removed_paragraphs(compared):
    for row in compared:
        old = hash_paragraphs(row["old"])
        new = hash_paragraphs(row["new"])
        change = row["change"]
        assert (change["removed"], change["added"]) == (
            sorted(old - new),
            sorted(new - old),
        )
        assert change["likeness"] == (
            len(old & new) / len(old | new) if old | new else 1
        )
        assert (row["fingerprint"] == change["fingerprint"]) == (old == new)


def test_sketch_width_scales_with_diff_size_not_text_size(compared):
    widths = {row["old"]: row["change"]["width"] for row in compared}
    assert widths[lines(range(3000))] == SKETCH_WIDTH
    assert 800 / SKETCH_DEPTH < widths[lines(range(400))] < 4 * 800
    assert (
        max(row["fingerprint"].count(",") + 1 for row in compared)
        == SKETCH_DEPTH * SKETCH_WIDTH
    )


def test_recovers_diff_from_stored_fingerprints_when_it_fits_sketch_width(spark):
    pairs = [
        (lines(range(500)), lines(range(num_removed, 500)))
        for num_removed in (0, 3, 100)
    ] + [("", None)]

    def get_removed_hashes(old_width, new_width):
        old = fingerprint(F.col("old"), old_width)
        new = fingerprint(F.col("new"), new_width)
        fingerprints_df = make_pairs_df(spark, pairs).select(
            old.alias("old"), new.alias("new")
        )
        return to_sorted_tuples(
            fingerprints_df.select(
                fingerprint_difference(fingerprints_df.old, fingerprints_df.new).removed
            )
        )

    small_diff, large_diff = (
        sorted(hash_paragraphs(lines(range(num_removed)))) for num_removed in (3, 100)
    )
    assert get_removed_hashes(8, 8) == [(None,), ([],), ([],), (small_diff,)]
    assert get_removed_hashes(128, 128) == sorted(
        [([],), ([],), (small_diff,), (large_diff,)]
    )
    assert get_removed_hashes(8, 128) == [(None,)] * 4


def test_comparison_handles_empty_input_and_uses_no_python_udf_or_shuffle(spark):
    empty_df = (
        spark.range(9).where("id < 0").select(F.col("id").cast("string").alias("text"))
    )
    result_df = compare_versions(empty_df, "text", {"change": "text"})
    assert result_df.collect() == []
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Pandas|Exchange", plan)
