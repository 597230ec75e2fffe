"""Exact word unigram model with add-one smoothing, used as a language model baseline.

Text is tokenized by lowercasing A-Z, splitting on ASCII whitespace and appending one end-of-text
token.
"""

from dataclasses import dataclass
from math import log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sales_margin.functions.columns import column
from sales_margin.llm.arrays import list_array, struct_array
from sales_margin.llm.rows import text_or_empty, unpack_row
from sales_margin.llm.tasks import Batches, map_batches, split_batches, text_udf
from sales_margin.operators.joins import join_lookup
from sales_margin.sources.scratch import store

MAX_COMMON_WORDS = 1 << 18
MAX_COMMON_WORD_BYTES = 64

_COUNT_BATCH_BYTES = 1 << 23
_SCORE_BATCH_BYTES = 1 << 21


@dataclass(frozen=True)
class UnigramModel:
    """A (``word``, ``count``) table, plus corpus totals that include the end-of-text token."""

    counts: DataFrame
    texts: int
    tokens: int
    distinct: int


def fit_unigrams(documents: DataFrame, text_col: str = "text") -> UnigramModel:
    """Count tokens across all documents. A null text contributes only the end-of-text token."""

    def count_words(batches: Batches) -> Batches:
        for batch in split_batches(batches, _COUNT_BATCH_BYTES):
            words, _ = _words(batch["text"])
            yield pa.record_batch(words.value_counts().flatten(), ["word", "count"])

    texts = documents.select(text_or_empty(text_col).alias("text"))
    partial_counts = map_batches(texts, count_words, "word string, count bigint")
    counts = store(partial_counts.groupBy("word").agg(F.sum("count").alias("count")))
    num_words, vocab_size = counts.agg(F.sum("count"), F.count("*")).first()
    num_docs = texts.count()
    return UnigramModel(
        counts, num_docs, (num_words or 0) + num_docs, vocab_size + (num_docs > 0)
    )


def compute_unigram_scores(
    documents: DataFrame,
    model: UnigramModel,
    text_col: str = "text",
    common_words: int = MAX_COMMON_WORDS,
) -> DataFrame:
    """Replace the text column with ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score``.

    The score is the sum of log10((c + 1) / (N + V + 1)) over the tokens, where c is the token's
    training count, N is the number of training tokens and V is the vocabulary size. Up to
    ``common_words`` short, frequent words are broadcast for a map-side lookup. The rest are joined
    to the full count table, which keeps the result exact while avoiding join skew from hot keys.
    """
    broadcast_counts = documents.sparkSession.sparkContext.broadcast(
        _get_most_frequent_words(model.counts, common_words)
    )
    lookup_udf = text_udf(
        lambda texts: _look_up_word_counts(texts, broadcast_counts.value),
        "words bigint, known bigint, log_counts double, others array<string>",
        _SCORE_BATCH_BYTES,
    )
    passthrough_cols = [
        column(name) for name in documents.columns if name.lower() != text_col.lower()
    ]
    lookup_results = store(
        documents.select(
            F.struct(*passthrough_cols or [F.lit(0).alias("n_tokens")]).alias("row"),
            lookup_udf(text_or_empty(text_col)).alias("found"),
        ).select("row", "found.*", F.monotonically_increasing_id().alias("row_id"))
    )
    unmatched_words = lookup_results.select("row_id", F.explode("others").alias("word"))
    rare_word_stats = (
        join_lookup(unmatched_words, model.counts, ["word"], "inner")
        .groupBy("row_id")
        .agg(
            F.count("*").alias("rare"),
            F.sum(F.log10(F.col("count") + 1)).alias("rare_logs"),
        )
    )
    num_tokens = F.col("words") + 1
    log_sum = (
        F.col("log_counts")
        + F.coalesce("rare_logs", F.lit(0.0))
        + log10(model.texts + 1)
    )
    scores = F.struct(
        num_tokens.alias("n_tokens"),
        (F.col("known") + F.coalesce("rare", F.lit(0)) + int(model.texts > 0)).alias(
            "n_known"
        ),
        F.lit(model.tokens).cast("bigint").alias("train_tokens"),
        (log_sum - num_tokens * log10(model.tokens + model.distinct + 1)).alias(
            "base_score"
        ),
    )
    return unpack_row(
        lookup_results.join(rare_word_stats, "row_id", "left").select(
            "row", scores.alias("added")
        )
    )


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize the texts and return the flattened words with each word's source row index."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.cast(pa.string())))
    words = word_lists.flatten()
    non_empty = pc.greater(pc.binary_length(words), 0)
    return (
        words.filter(non_empty),
        word_lists.value_parent_indices().filter(non_empty).to_numpy(),
    )


def _get_most_frequent_words(counts: DataFrame, limit: int) -> pa.Table:
    """Return up to ``limit`` of the most frequent short words, taking whole frequency buckets."""
    short_words = counts.filter(F.octet_length("word") <= MAX_COMMON_WORD_BYTES)
    bucket = F.floor(4 * F.log2("count"))
    top_buckets = []
    for bucket_id, size in sorted(
        short_words.groupBy(bucket).count().collect(), reverse=True
    ):
        if (limit := limit - size) >= 0:
            top_buckets.append(bucket_id)
    return short_words.filter(bucket.isin(top_buckets)).toArrow().combine_chunks()


def _look_up_word_counts(texts: pa.Array, vocab: pa.Table) -> pa.Array:
    words, row_indices = _words(texts)
    vocab_indices = pc.index_in(words, vocab["word"]).fill_null(len(vocab)).to_numpy()
    log_counts = np.append(np.log10(vocab["count"].to_numpy() + 1.0), 0.0)[
        vocab_indices
    ]
    is_unmatched = vocab_indices == len(vocab)
    num_words, num_unmatched = (
        np.bincount(indices, minlength=len(texts))
        for indices in (row_indices, row_indices[is_unmatched])
    )
    return struct_array(
        words=num_words,
        known=num_words - num_unmatched,
        log_counts=np.bincount(row_indices, log_counts, len(texts)).astype(float),
        others=list_array(words.filter(is_unmatched), num_unmatched),
    )
