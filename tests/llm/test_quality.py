"""Tests for the quality classifier's text statistics, model fitting and held-out accuracy."""

import math

import numpy as np
import pyarrow as pa
import pytest

from sales_margin.llm.quality import FourierFeatures, fit_quality_model, with_quality
from sales_margin.llm.queries import quality_scores
from sales_margin.llm.text_statistics import (
    SIZE_STATISTICS,
    STATISTICS,
    compute_text_statistics,
    with_statistics,
)
from tests.helpers import to_sorted_tuples
from tests.llm import corpora


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, quality int")


def to_arrow_list_array(vectors):
    return pa.array(vectors.tolist(), pa.list_(pa.float32()))


def test_text_statistics_match_hand_computed_values():
    stats = compute_text_statistics(
        pa.array(["", "go go", "Go go go go\n#1 ends. yes$", ""])
    )
    assert not stats[[0, 3]].any()
    raw_stats = {
        name: math.expm1(value) if name in SIZE_STATISTICS else value**2
        for name, value in zip(STATISTICS, stats[2].tolist())
    }
    assert raw_stats == pytest.approx(
        {
            "words": 7,
            "word_length": 19 / 7,
            "word_length_spread": np.std([2, 2, 2, 2, 2, 5, 4]),
            "line_length": 25 / 2,
            "capitals": 1 / 25,
            "digits": 1 / 25,
            "punctuation": 1 / 25,
            "symbols": 2 / 25,
            "spaces": 5 / 25,
            "short_words": 5 / 7,
            "words_opening_without_letter": 1 / 7,
            "words_closing_in_symbol": 1 / 7,
            "words_closing_in_punctuation": 1 / 7,
            "words_repeating_the_last": 3 / 7,
            "commonest_word": 4 / 7,
            "repeated_words": 3 / 7,
            "repeated_triples": 1 / 7,
        }
    )


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).standard_normal((20, 3))
    bandwidths = np.array([1.0, 2.0, 4.0])
    features = FourierFeatures.drawn(bandwidths, 20_000, 0).of(
        to_arrow_list_array(points)
    )[:, :-1]
    kernel = np.exp(-(((points[:, None] - points) / bandwidths) ** 2).sum(axis=2) / 2)
    assert np.abs(features @ features.T - kernel).max() < 0.03


def test_fit_solves_ridge_normal_equations_and_learns_nonlinear_rule(spark):
    sizes = [4, 60, 900] * 40
    rows = [(n, corpora.generate_text(size, n)) for n, size in enumerate(sizes)]
    labels = [(n, int(size == 60)) for n, size in enumerate(sizes)]
    ignored_labels = [labels[0], (1, None), (None, 1), (5000, 0)]
    docs_df = corpora.with_clashing_columns(
        corpora.documents(spark, rows + corpora.EDGE_CASE_ROWS)
    )
    stats_df = with_statistics(docs_df)
    model = fit_quality_model(
        stats_df, make_labels_df(spark, labels[:90] + ignored_labels), waves=64
    )

    design_matrix = model.features.of(
        to_arrow_list_array(
            compute_text_statistics(pa.array([text for _, text in rows[:90]]))
        )
    )
    targets = np.array([label for _, label in labels[:90]])
    assert np.allclose(
        design_matrix.T @ (targets - design_matrix @ model.weights), 0.1 * model.weights
    )

    result = with_quality(stats_df, model).toArrow()
    corpora.assert_clashing_columns_survive(result)
    assert result.num_rows == len(rows) + len(corpora.EDGE_CASE_ROWS)
    assert set(labels[90:]) < set(to_sorted_tuples(result, "doc_id", "predicted"))
    for score, predicted in to_sorted_tuples(result, "score", "predicted"):
        assert 0 <= score <= 1 and predicted == (score >= 0.5)


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([(-4, 0)], 0), ([(-4, 1), (-5, 1)], 1)]
)
def test_score_is_constant_with_fewer_than_two_classes(spark, labels, score):
    stats_df = with_statistics(corpora.documents(spark, corpora.EDGE_CASE_ROWS[:6]))
    model = fit_quality_model(stats_df, make_labels_df(spark, labels), waves=16)
    assert set(to_sorted_tuples(with_quality(stats_df, model), "score")) == {(score,)}


def test_held_out_predictions_are_accurate_and_calibrated(spark, data_root):
    ground_truth = dict(
        corpora.read_sample_rows(f"{data_root}/sf0.1", "labels", "doc_id", "quality")
    )
    scored_rows = to_sorted_tuples(quality_scores(spark, f"{data_root}/sf0.1"))
    assert [row[:2] for row in scored_rows] == [
        (n, corpora.in_fold(n, 3, 1)) for n in range(10_000)
    ]
    eval_rows = [
        (ground_truth[n], *result)
        for n, held_out, *result in scored_rows
        if held_out and n in ground_truth
    ]
    label, score, predicted = np.array(eval_rows).T
    assert (
        min(np.mean(predicted[label == class_id] == class_id) for class_id in (0, 1))
        >= 0.9
    )
    assert (
        np.mean((score - label) ** 2) < 0.02 and abs(score.mean() - label.mean()) < 0.02
    )
