"""Predict the vehicle model code from a description whose code is missing or malformed.

The classifier is a decision list (Yarowsky, 1994). Each unigram and bigram maps to the code it most
often occurs with, and a text is classified by its highest-confidence rule. Each feature maps to a
single code, so the work is linear in the number of words regardless of the number of codes.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sales_margin.functions.codes import stated_model_code, without_model_codes
from sales_margin.functions.text import words
from sales_margin.models.folds import NO_FOLD, assign_fold, expand_training_folds
from sales_margin.operators.joins import join_lookup
from sales_margin.sources.scratch import checkpoint
from sales_margin.sources.tables import read_table

# Pseudo-count of counterexamples per feature, which prevents overconfidence in rare features.
CONFIDENCE_SMOOTHING = 2


def predict_model_codes(sales: DataFrame) -> DataFrame:
    """Return each distinct model text with its row count, stated code and predicted code.

    Codes are stripped from the texts before training. Texts with a stated code are predicted out of
    fold, and texts with identical tokens share a fold, so the agreement between stated and
    predicted codes measures held-out accuracy.
    """
    label = F.col("stated_code")
    texts = checkpoint(
        sales.filter(F.col("model_text").isNotNull())
        .groupBy("model_text")
        .agg(F.count("*").alias("row_count"))
        .withColumn("stated_code", stated_model_code("model_text"))
        .withColumn("words", words(without_model_codes("model_text")))
        .withColumn(
            "fold", F.when(label.isNull(), NO_FOLD).otherwise(assign_fold("words"))
        )
        .withColumn("text_id", F.monotonically_increasing_id())
    )
    features = texts.select(
        "text_id",
        "stated_code",
        "fold",
        F.explode(_extract_ngram_features("words")).alias("cue"),
    )
    predictions = (
        join_lookup(
            features,
            _learn_rules(features.filter(label.isNotNull())),
            ["fold", "cue"],
            "inner",
        )
        .groupBy("text_id")
        .agg(
            F.max(F.struct(F.col("cue") != "", "certainty", "code"))["code"].alias(
                "code"
            )
        )
    )
    # If all labeled texts fall in one fold, that fold has no rules, so use an arbitrary code.
    fallback_code = F.lit(texts.agg(F.min(label)).first()[0])
    return join_lookup(texts, predictions, ["text_id"]).select(
        "model_text",
        "row_count",
        label,
        F.coalesce("code", fallback_code).alias("predicted_code"),
    )


def classify_model_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and stated model codes for each model description."""
    return predict_model_codes(read_table(spark, data_dir, "option_sales"))


def _extract_ngram_features(tokens_col: str) -> Column:
    """Return distinct unigrams and bigrams, plus an empty feature as a fallback if none match."""
    next_tokens = F.slice(tokens_col, 2, F.array_size(tokens_col))
    bigrams = F.zip_with(
        tokens_col, next_tokens, lambda left, right: F.concat_ws(" ", left, right)
    )
    return F.array_distinct(F.concat(F.array(F.lit("")), tokens_col, bigrams))


def _learn_rules(labeled_features: DataFrame) -> DataFrame:
    counts = labeled_features.groupBy(
        "fold", "cue", F.col("stated_code").alias("code")
    ).count()
    return (
        expand_training_folds(counts)
        .groupBy("fold", "cue", "code")
        .agg(F.sum("count").alias("texts"))
        .groupBy("fold", "cue")
        .agg(
            F.max(F.struct("texts", "code"))["code"].alias("code"),
            (F.max("texts") / (F.sum("texts") + CONFIDENCE_SMOOTHING)).alias(
                "certainty"
            ),
        )
    )
