"""Tests for retrieval against brute-force scoring and for detecting injected synthetic leaks."""

import re

import numpy as np
import pytest

from sales_margin.llm.arrays import lengths_to_offsets
from sales_margin.llm.block_max_wand import BlockMaxIndex
from sales_margin.llm.decontamination import (
    PASSAGE_STRIDE,
    find_leaks,
    with_contamination,
)
from sales_margin.llm.queries import benchmark_contamination
from tests.helpers import to_sorted_tuples
from tests.llm import corpora


def words(text):
    return re.findall(r"[^\W_]+", text.lower())


QUESTIONS = [corpora.generate_text(size, f"question {size}") for size in (15, 40, 300)]
ANSWER = corpora.generate_text(20, "answer")
UNSPACED_QUESTION = "这是一个完全虚构的测试问题请勿当真"
BENCHMARK_ITEMS = [
    (0, QUESTIONS[0], "Yes"),
    (1, QUESTIONS[1], ANSWER),
    (1, QUESTIONS[1], ANSWER),
    (2, QUESTIONS[2], None),
    (3, "Capital of Quorland?", "Zintheim"),
    (None, UNSPACED_QUESTION, ""),
    (5, None, None),
    (6, "?!", ""),
    *((100 + n, corpora.generate_text(30, f"other {n}"), "No") for n in range(40)),
]
EDITED_WORDS = [
    word if n % 13 else "changed" for n, word in enumerate(words(QUESTIONS[1]), 1)
]
CONTAMINATED_TEXTS = {
    1: f"{QUESTIONS[1]}\nAnswer: {ANSWER}",
    2: " -- ".join(words(QUESTIONS[1])).upper(),
    3: ANSWER,
    4: " ".join(EDITED_WORDS),
    5: QUESTIONS[2],
    6: "capital of Quorland: Zintheim",
    7: f"前文{UNSPACED_QUESTION}后文",
}
CLEAN_TEXTS = {
    11: " ".join(reversed(words(QUESTIONS[1]))),
    12: " ".join(words(QUESTIONS[1])[:7]),
    13: "Yes. No. What is the capital of Quorland?",
}


def surround_with_filler(text, words_before=150):
    return f"{corpora.generate_text(words_before, 'before')} {text} {corpora.generate_text(150, 'after')}"


def make_items_df(spark, rows):
    return spark.createDataFrame(rows, "item_id bigint, question string, answer string")


@pytest.mark.parametrize("threshold", [0.01, 1.5, 4.0])
def test_block_max_wand_matches_exhaustive_scoring(threshold):
    rng = np.random.default_rng(0)
    term_probs = 1 / np.arange(2, 402)
    weights = rng.random((203, 400)) * (rng.random((203, 400)) < 2 * term_probs)
    query_mask = (rng.random((4000, 400)) < 8 * term_probs) & weights.any(axis=0)
    query_mask[::9] = False
    entry, term = np.nonzero(weights)
    index = BlockMaxIndex(term, entry, weights[entry, term])
    query_terms = index.terms.get_indexer(np.nonzero(query_mask)[1])
    actual = np.zeros((len(query_mask), len(weights)))
    for query, entry, score in index.search(
        query_terms, lengths_to_offsets(query_mask.sum(axis=1)), threshold
    ):
        actual[query, entry] += score
    scores = query_mask @ weights.T
    assert actual.any() and np.allclose(
        actual, np.where(scores >= threshold, scores, 0)
    )


@pytest.fixture(scope="module")
def rows():
    base_rows = [
        (doc_id, surround_with_filler(text))
        for doc_id, text in (CONTAMINATED_TEXTS | CLEAN_TEXTS).items()
    ]
    shifted_rows = [
        (1000 + n, surround_with_filler(QUESTIONS[0], n))
        for n in range(2 * PASSAGE_STRIDE)
    ]
    trailing_leak_row = (None, f"{corpora.LONG_TEXT} {QUESTIONS[0]}")
    return [
        *base_rows,
        base_rows[0],
        *shifted_rows,
        trailing_leak_row,
        *corpora.EDGE_CASE_ROWS,
    ]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return corpora.with_clashing_columns(corpora.documents(spark, rows))


@pytest.fixture(scope="module")
def leaks(spark, documents):
    return find_leaks(documents, make_items_df(spark, BENCHMARK_ITEMS), answer="answer")


def test_leak_detection_ignores_formatting_and_scores_question_and_answer_separately(
    leaks,
):
    columns = ("doc_id", "item_id", "question_overlap", "answer_overlap")
    assert to_sorted_tuples(leaks.filter("doc_id < 1000"), *columns) == [
        (1, 1, 1.0, 1.0),
        (1, 1, 1.0, 1.0),
        (2, 1, 1.0, 0.0),
        (3, 1, 0.0, 1.0),
        (4, 1, 0.9, 0.0),
        (5, 2, 1.0, None),
        (6, 3, 1.0, 1.0),
        (7, None, 1.0, None),
    ]


def test_locates_leak_regardless_of_passage_boundaries(leaks, rows):
    matches = to_sorted_tuples(
        leaks.filter("doc_id >= 1000"), "doc_id", "bm25_share", "start", "stop"
    )
    assert len(matches) == 2 * PASSAGE_STRIDE
    for doc_id, bm25_share, start, stop in matches:
        assert (bm25_share, dict(rows)[doc_id][start:stop]) == (
            1,
            QUESTIONS[0].rstrip(",."),
        )


def test_flags_each_row_based_on_its_own_text(documents, leaks, rows):
    result = with_contamination(documents, leaks).toArrow()
    corpora.assert_clashing_columns_survive(result)
    assert result.num_rows == len(rows)
    for doc_id, text, contaminated, overlap in to_sorted_tuples(
        result, "doc_id", "text", "contaminated", "overlap"
    ):
        assert (
            contaminated
            == (overlap > 0)
            == (doc_id in CONTAMINATED_TEXTS or QUESTIONS[0] in (text or ""))
        )


def test_sharded_index_matches_single_index(spark, documents, leaks):
    sharded_df = find_leaks(
        documents,
        make_items_df(spark, BENCHMARK_ITEMS),
        answer="answer",
        shard_words=700,
    )
    assert to_sorted_tuples(sharded_df) == to_sorted_tuples(leaks)


def test_matches_highly_repetitive_item_and_document(spark):
    text = "over and over\n" * 100_000
    leaks_df = find_leaks(
        corpora.documents(spark, [(1, text)]), make_items_df(spark, [(2, text, None)])
    )
    assert to_sorted_tuples(leaks_df, "doc_id", "item_id", "question_overlap") == [
        (1, 2, 1)
    ]


def test_empty_items_or_documents_produce_no_leaks(spark, documents):
    assert find_leaks(documents, make_items_df(spark, [])).collect() == []
    assert (
        find_leaks(
            corpora.documents(spark, []), make_items_df(spark, BENCHMARK_ITEMS)
        ).collect()
        == []
    )


def test_flags_exactly_the_sample_documents_containing_benchmark_items(
    spark, sample_dir
):
    def read_normalized_texts(table_name, id_column):
        rows = corpora.read_sample_rows(sample_dir, table_name, id_column, "text")
        return sorted((row_id, f" {' '.join(words(text))} ") for row_id, text in rows)

    items = read_normalized_texts("benchmark", "item_id")
    expected = [
        (doc_id, [item_id for item_id, item in items if item in text])
        for doc_id, text in read_normalized_texts("documents", "doc_id")
    ]
    assert any(item_ids for _, item_ids in expected)
    assert (
        to_sorted_tuples(
            benchmark_contamination(spark, sample_dir), "doc_id", "item_ids"
        )
        == expected
    )
