"""Tests for context-mixing correctness and quality, and for unigram scores against brute force."""

import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from sales_margin.llm.calibration import sigmoid
from sales_margin.llm.context_mixing import (
    ADAPTATION_BYTES,
    ADAPTATION_RATE,
    ContextTables,
    Mixer,
    fit_context_model,
    with_code_length,
)
from sales_margin.llm.queries import language_model_scores
from sales_margin.llm.word_unigrams import fit_unigrams, compute_unigram_scores
from tests.helpers import to_sorted_tuples
from tests.llm import corpora

TRAINING_ROWS = [
    *((n, corpora.generate_text(200, n)) for n in range(20)),
    *corpora.EDGE_CASE_ROWS,
]


def reference_unigram_scores(train_texts, texts):
    def tokenize(text):
        return [*(text or "").encode().lower().split(), None]

    counts = Counter(token for text in train_texts for token in tokenize(text))
    total = counts.total()
    for tokens in map(tokenize, texts):
        score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        yield len(tokens), sum(
            token in counts for token in tokens
        ), total, pytest.approx(score)


def bits_per_byte(model, text, rate=ADAPTATION_RATE):
    return model.score(pa.array([text]), rate)[0]["bits_per_byte"].as_py()


@pytest.fixture(scope="module")
def model(spark):
    return fit_context_model(
        corpora.documents(spark, TRAINING_ROWS), ContextTables(table_bits=17)
    )


def test_each_predictor_counts_all_training_bits(model):
    data = b"".join(
        (text or "").encode().lower() + b"\xff" for _, text in TRAINING_ROWS
    )
    ones = int.from_bytes(data).bit_count()
    for counts in np.split(model.counts, np.cumsum(model.contexts.sizes)[:-1]):
        assert counts.sum(axis=0, dtype=float).tolist() == [8 * len(data) - ones, ones]


def test_byte_probabilities_sum_to_one_for_each_context(model):
    for ngram in model.contexts.grams(pa.array(["Bake limo, 取付 qq"]))[0]:
        for logits in model.odds_of_bits(ngram >> 8 << 8 | np.arange(256)):
            assert sigmoid(logits.astype(float)).prod(axis=1).sum() == pytest.approx(1)


def reference_score(model, text):
    """Compute the log10 probability of a single text, one bit at a time."""
    logits = model.odds_of_bits(model.contexts.grams(pa.array([text]))[0]).astype(float)
    weights = np.array([1.0, 0, 0])
    gradient = 0
    score = 0
    for bits_seen, inputs in enumerate(logits.reshape(3, -1).T, 1):
        prob = sigmoid(weights @ inputs)
        score = score + math.log10(prob)
        gradient = gradient + (1 - prob) * inputs
        if bits_seen % (8 * ADAPTATION_BYTES) == 0:
            weights = weights + ADAPTATION_RATE * gradient
            gradient = 0
    return score


def test_score_is_independent_of_other_texts_in_batch(model):
    texts = [
        *(corpora.generate_text(size, "new") for size in (1, 9, 300, 40)),
        "",
        "x" * 63,
        "取付" * 99,
    ]
    scores = model.score(pa.array(texts)).field("score").to_pylist()
    assert scores == pytest.approx(
        [reference_score(model, text) for text in texts], rel=1e-4
    )
    large_batch = pa.array([corpora.LONG_TEXT, *["a"] * 3000, *texts])
    assert model.score(large_batch).field("score").to_pylist()[-len(texts) :] == scores


def test_adaptation_improves_out_of_domain_score_without_degrading_in_domain_score(
    model,
):
    dialect = ["bal", "kel", "ser", "tin"]
    texts = pa.array(
        [
            corpora.generate_text(2000, "new", dialect),
            corpora.generate_text(2000, "new"),
        ]
    )
    adapted, fixed = (
        model.score(texts, rate).field("score") for rate in (ADAPTATION_RATE, 0)
    )
    out_of_domain_ratio, in_domain_ratio = adapted.to_numpy() / fixed.to_numpy()
    assert out_of_domain_ratio < 0.8 and in_domain_ratio < 1.005


def test_learned_weights_halve_the_gap_to_source_entropy(model):
    text = corpora.generate_text(2000, "unseen")
    # Each word is 1-4 syllables drawn from 14, plus one of 17 separators, 14 of which are a space.
    entropy_per_word = (
        math.log2(4) + 2.5 * math.log2(14) + math.log2(17) - 14 / 17 * math.log2(14)
    )
    entropy = 2000 * entropy_per_word / len(text)
    untrained = replace(model, mixer=Mixer.untrained(len(model.contexts.sizes)))
    untrained_bpb = bits_per_byte(untrained, text, rate=0)
    assert 0 < bits_per_byte(model, text) - entropy < (untrained_bpb - entropy) / 2
    shuffled = "".join(random.Random(0).sample(text, len(text)))
    assert 2 * bits_per_byte(model, text) < bits_per_byte(model, shuffled)


def test_edge_case_rows_have_finite_scores(spark, model):
    df = corpora.with_clashing_columns(corpora.documents(spark, corpora.EDGE_CASE_ROWS))
    result = with_code_length(df, model).toArrow()
    corpora.assert_clashing_columns_survive(result)
    assert result.num_rows == len(corpora.EDGE_CASE_ROWS)
    for text, score, bpb in to_sorted_tuples(result, "text", "score", "bits_per_byte"):
        bits = bpb * (len((text or "").encode()) + 1)
        assert -math.inf < score < 0 and score == pytest.approx(-bits * math.log10(2))


@pytest.mark.parametrize("common_words", [0, 50, 1 << 18])
def test_unigram_scores_are_exact_for_any_broadcast_vocabulary_size(
    spark, common_words
):
    train_rows = TRAINING_ROWS[10:-1]
    eval_rows = TRAINING_ROWS[:5] + corpora.EDGE_CASE_ROWS
    df = corpora.with_clashing_columns(corpora.documents(spark, eval_rows))
    model = fit_unigrams(corpora.documents(spark, train_rows))
    df = df.withColumn("copy", df.text)
    result = compute_unigram_scores(df, model, common_words=common_words).toArrow()
    corpora.assert_clashing_columns_survive(result)
    actual = to_sorted_tuples(
        result, "copy", "n_tokens", "n_known", "train_tokens", "base_score"
    )
    expected = reference_unigram_scores(
        [text for _, text in train_rows], [row[0] for row in actual]
    )
    assert len(actual) == len(eval_rows) and [row[1:] for row in actual] == list(
        expected
    )


def test_empty_training_set_gives_eight_bits_per_byte_and_no_known_tokens(spark):
    empty_df = corpora.documents(spark, [])
    single_doc_df = corpora.documents(spark, [(1, "two words")])
    context_model = fit_context_model(empty_df, ContextTables(2, 10))
    unigram_model = fit_unigrams(empty_df)
    assert bits_per_byte(context_model, "two words") == pytest.approx(8)
    assert to_sorted_tuples(
        compute_unigram_scores(single_doc_df.drop("doc_id"), unigram_model)
    ) == [(3, 0, 0, 0)]
    assert (
        compute_unigram_scores(
            with_code_length(empty_df, context_model), unigram_model
        ).collect()
        == []
    )


def test_scores_sample_documents_with_models_trained_without_held_out_fold(
    spark, sample_dir
):
    rows = sorted(corpora.read_sample_rows(sample_dir, "documents", "doc_id", "text"))
    train_texts = [text for doc_id, text in rows if not corpora.in_fold(doc_id, 7, 2)]
    expected_scores = reference_unigram_scores(train_texts, [text for _, text in rows])
    actual = to_sorted_tuples(language_model_scores(spark, sample_dir))
    assert [row[:6] for row in actual] == [
        (doc_id, corpora.in_fold(doc_id, 7, 2), *scores)
        for (doc_id, _), scores in zip(rows, expected_scores)
    ]
    assert np.median([row[-1] for row in actual if row[1]]) < 2.5
