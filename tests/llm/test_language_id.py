"""Language ID tests: held-out accuracy, many languages, saturated Bloom filters and edge cases."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sales_margin.llm.language_id import (
    LanguageFilters,
    fit_language_filters,
    with_language,
)
from sales_margin.llm.queries import document_languages
from tests.helpers import to_sorted_tuples
from tests.llm import corpora

LETTERS = ["abcdefghijklmnop"] * 8 + [
    "абвгдежзиклмноп",
    "的一是不了人我在有他这中大来上",
]
# Ten synthetic languages, so the language bitmask needs more than one byte.
LANGUAGES = {
    f"l{n}": [
        "".join(random.Random(f"{n} {k}").choices(letters, k=3)) for k in range(12)
    ]
    for n, letters in enumerate(LETTERS)
}


@pytest.fixture(scope="module")
def filters(spark):
    shared_quote = corpora.generate_text(20, 0, LANGUAGES["l0"])
    rows = [
        (f"{corpora.generate_text(900, 1, syllables)} {shared_quote}", lang)
        for lang, syllables in LANGUAGES.items()
    ]
    rows += [
        (None, "l1"),
        ("", "l2"),
        ("123", "digits only"),
        ("unlabelled words", None),
    ]
    return fit_language_filters(spark.createDataFrame(rows, "text string, lang string"))


def test_identifies_short_unseen_texts_despite_shared_quote_in_training_data(filters):
    texts = [
        corpora.generate_text(6, "new", syllables).upper()
        for syllables in LANGUAGES.values()
    ]
    predictions = filters.identify(pa.array(texts)).to_pylist()
    assert [pred["lang_pred"] for pred in predictions] == list(LANGUAGES)
    assert all(pred["score"] > 0.9 and pred["coverage"] > 0.5 for pred in predictions)
    assert sorted(filters.languages) == list(LANGUAGES)


def test_corrects_for_false_positives_of_saturated_filter(filters):
    language_bits = filters.slots[0] & 1
    saturated_bits = (
        np.random.default_rng(0).random(len(language_bits)) < 0.93
    ).astype(np.uint8)
    slots = (language_bits | saturated_bits << 1)[None]
    noise = "".join(random.Random(0).choices("qrstuvwxyz  ", k=2000))
    text = pa.array(
        [f"{corpora.generate_text(250, 2, LANGUAGES[filters.languages[0]])} {noise}"]
    )

    def predict_language(fp_rates):
        return LanguageFilters(("own", "crowded"), slots, fp_rates).identify(text)[0][
            "lang_pred"
        ]

    assert predict_language(np.zeros(2)).as_py() == "crowded"
    assert (
        predict_language(
            np.array([language_bits.mean(), saturated_bits.mean()]) ** 3
        ).as_py()
        == "own"
    )


def test_only_texts_without_letters_are_undetermined(spark, filters):
    df = corpora.with_clashing_columns(corpora.documents(spark, corpora.EDGE_CASE_ROWS))
    result = with_language(df.withColumn("SCORE", F.lit("replaced")), filters).toArrow()
    corpora.assert_clashing_columns_survive(result)
    assert result.num_rows == len(corpora.EDGE_CASE_ROWS)
    for text, language, score in to_sorted_tuples(result, "text", "lang_pred", "score"):
        if any(map(str.isalpha, text or "")):
            assert language in LANGUAGES and 0 < score <= 1
        else:
            assert (language, score) == ("und", 0)


def test_filters_fitted_on_empty_table_predict_undetermined(spark):
    empty_df = corpora.documents(spark, []).withColumn("lang", F.lit("en"))
    filters = fit_language_filters(empty_df)
    assert filters.identify(pa.array(["words"]))[0]["lang_pred"].as_py() == "und"
    assert with_language(empty_df, filters).collect() == []


def test_accuracy_on_held_out_sample_documents(spark, sample_dir):
    labels = dict(corpora.read_sample_rows(sample_dir, "documents", "doc_id", "lang"))
    predictions = to_sorted_tuples(
        document_languages(spark, sample_dir), "doc_id", "held_out", "lang_pred"
    )
    assert [row[:2] for row in predictions] == [
        (doc_id, corpora.in_fold(doc_id, 5, 0)) for doc_id in sorted(labels)
    ]
    assert (
        np.mean(
            [
                language == labels[doc_id]
                for doc_id, held_out, language in predictions
                if held_out
            ]
        )
        >= 0.98
    )
