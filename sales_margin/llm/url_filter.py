"""Classify URLs with allow/block rules, falling back to two character-level language models.

One model is trained on accepted URLs and one on rejected URLs. Their per-character log-likelihood
ratio, calibrated to a probability, generalizes the rules to other hosts.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sales_margin.llm.arrays import byte_ngrams, ngram_mask, struct_array
from sales_margin.llm.calibration import ScoreHistogram, sigmoid
from sales_margin.llm.rows import text_or_empty, with_struct_fields
from sales_margin.llm.tasks import count_keys, as_nondeterministic, text_udf
from sales_margin.sources.scratch import store

ALLOW, BLOCK = "allow", "block"

# Models are fitted on each of two folds, for out-of-fold calibration, and on the full dataset.
_HALVES, _WHOLE = (0, 1), 2
_MAX_LOG_RATIO = 8.0


class UrlRule(NamedTuple):
    """Matches a host and all its subdomains, for paths that start with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


@dataclass(frozen=True)
class MarkovModel:
    """Byte n-gram model with interpolated Witten-Bell smoothing.

    For each order, ``own`` holds the discounted probability of a byte given its context, and
    ``left`` holds the context's backoff weight. Unknown contexts have a backoff weight of 1.
    """

    own: Sequence[pd.Series]
    left: Sequence[pd.Series]

    def log_chances(self, ngrams: np.ndarray) -> np.ndarray:
        probs = np.full(len(ngrams), 1 / 256)
        for order, (discounted_probs, backoff_weights) in enumerate(
            zip(self.own, self.left)
        ):
            suffixes = ngrams & ngram_mask(order)
            probs *= backoff_weights.reindex(suffixes >> 8, fill_value=1.0).to_numpy()
            probs += discounted_probs.reindex(suffixes, fill_value=0.0).to_numpy()
        return np.log(probs)


@dataclass(frozen=True)
class UrlModel:
    """Two language models and a linear calibration from their log ratio to rejection log-odds."""

    accepted: MarkovModel
    rejected: MarkovModel
    slope: float = 0.0
    intercept: float = -np.inf

    def log_ratios(self, urls: pa.Array) -> np.ndarray:
        """Return each URL's log-likelihood ratio of rejected to accepted, in nats per byte."""
        ngrams, offsets = byte_ngrams(urls, len(self.accepted.own) - 1)
        distinct, inverse = np.unique(ngrams, return_inverse=True)
        ngram_scores = self.rejected.log_chances(distinct) - self.accepted.log_chances(
            distinct
        )
        return np.add.reduceat(ngram_scores[inverse], offsets[:-1]) / np.diff(offsets)

    def judge(self, urls: pa.Array) -> pa.Array:
        log_ratios = self.log_ratios(urls)
        block_probs = sigmoid(self.slope * log_ratios + self.intercept)
        return struct_array(log_ratio=log_ratios, block_chance=block_probs)


def with_rules(
    pages: DataFrame, rules: Sequence[UrlRule], url_col: str = "url"
) -> DataFrame:
    """Add ``host``, ``path``, and the longest matching ``rule`` and its ``verdict`` (null if none).

    The host follows the first ``://`` and is ASCII-lowercased. Host and path are empty if the URL
    is null or lacks that separator. Ties in rule length go to block rules, then to the longer host.
    """
    url_pattern = r"://([^/?#]*)([^?#]*)"
    host, path = (
        F.regexp_extract(text_or_empty(url_col), url_pattern, group) for group in (1, 2)
    )
    ranked_rules = sorted(
        rules,
        key=lambda rule: (
            -len(rule.host + rule.path),
            rule.verdict != BLOCK,
            len(rule.path),
        ),
    )
    rule_array = F.array(*(F.struct(*map(F.lit, rule)) for rule in ranked_rules))

    def matches_url(rule: Column) -> Column:
        host_matches = F.concat(F.lit("."), "host").endswith(
            F.concat(F.lit("."), rule.host)
        )
        return host_matches & F.col("path").startswith(rule.path)

    typed_rules = rule_array.cast(
        "array<struct<verdict: string, host: string, path: string>>"
    )
    best_rule = F.get(F.filter(typed_rules, matches_url), 0)
    return pages.withColumns(
        {
            "host": F.translate(host, string.ascii_uppercase, string.ascii_lowercase),
            "path": path,
        }
    ).withColumns(
        {"rule": F.concat(best_rule.host, best_rule.path), "verdict": best_rule.verdict}
    )


def fit_url_model(
    pages: DataFrame, order: int = 5, capacity: int = 1 << 16
) -> UrlModel:
    """Fit a model on the ``host`` and ``path`` of all rows with a non-null ``verdict``.

    Contexts are up to ``order`` bytes long. N-grams that account for less than ``1 / capacity`` of
    a model's training bytes are pruned and back off to the shorter context, which also bounds the
    model size. Unless the training data contains both verdicts, the model rejects nothing.
    """
    examples = store(
        pages.where(F.col("verdict").isNotNull()).select(
            _host_and_path().alias("text"),
            (F.col("verdict") == BLOCK).cast("int").alias("rejected"),
            F.pmod(F.hash(_host_and_path()), F.lit(len(_HALVES))).alias("half"),
        )
    )
    ngrams = _select_frequent_ngrams(examples, order, capacity).toArrow().to_pandas()

    def build_models(split: int) -> list[MarkovModel]:
        return [
            _build_markov_model(ngrams[ngrams.model == 2 * split + label], order)
            for label in (0, 1)
        ]

    fold_models = pages.sparkSession.sparkContext.broadcast(
        [UrlModel(*build_models(n)) for n in _HALVES]
    )

    def score_out_of_fold(fold: int) -> DataFrame:
        score_udf = text_udf(
            lambda urls: pa.array(fold_models.value[fold].log_ratios(urls)), "double"
        )
        holdout = examples.where(F.col("half") != fold)
        return holdout.select(
            score_udf("text").alias("score"), F.col("rejected").alias("label")
        )

    scored = score_out_of_fold(0).unionByName(score_out_of_fold(1))
    histogram = ScoreHistogram.of(scored, -_MAX_LOG_RATIO, _MAX_LOG_RATIO)
    fold_models.unpersist()
    has_both_classes = 0 < histogram.positives.sum() < histogram.rows.sum()
    return UrlModel(
        *build_models(_WHOLE), *(histogram.logistic() if has_both_classes else ())
    )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    model: UrlModel | None = None,
    threshold: float = 0.5,
    url_col: str = "url",
) -> DataFrame:
    """Apply ``with_rules`` and add the model's ``log_ratio`` and ``block_chance`` for every URL.

    If no rule matches, the verdict is ``block`` when ``block_chance`` exceeds ``threshold`` and
    ``allow`` otherwise. If no model is given, one is fitted on the pages that match a rule.
    """
    labeled = with_rules(pages, rules, url_col)
    broadcast_model = pages.sparkSession.sparkContext.broadcast(
        model or fit_url_model(labeled)
    )
    schema = "log_ratio double, block_chance double"
    score_udf = text_udf(lambda urls: broadcast_model.value.judge(urls), schema)
    prediction = F.when(F.col("block_chance") > threshold, BLOCK).otherwise(ALLOW)
    scored = with_struct_fields(
        labeled, as_nondeterministic(score_udf)(_host_and_path())
    )
    return scored.withColumn("verdict", F.coalesce("verdict", prediction))


def _host_and_path() -> Column:
    return F.concat("host", "path")


def _select_frequent_ngrams(
    examples: DataFrame, order: int, capacity: int
) -> DataFrame:
    """Return each model's frequent n-grams with their discounted conditional probabilities."""
    labeled = examples.select(
        (2 * F.col("half") + F.col("rejected")).alias("label"), "text"
    )
    suffixes = F.array(
        *(F.col("key").bitwiseAND(ngram_mask(n)) for n in range(order + 1))
    )
    counts = store(
        count_keys(labeled, lambda texts: [byte_ngrams(texts, order)[0]])
        .withColumn(
            "model", F.explode(F.array("label", 2 * _WHOLE + F.col("label") % 2))
        )
        .select("model", "count", F.posexplode(suffixes).alias("order", "gram"))
        .groupBy("model", "order", "gram")
        .agg(F.sum("count").alias("count"))
    )
    totals = (
        counts.where(F.col("order") == 0)
        .groupBy("model")
        .agg(F.sum("count").alias("size"))
    )
    # Each window partition has at most 256 rows, and the broadcast covers only six models.
    context_window = Window.partitionBy("model", "order", F.shiftright("gram", 8))
    return (
        counts.withColumn(
            "own", F.col("count") / F.sum(F.col("count") + 1).over(context_window)
        )
        .join(F.broadcast(totals), "model")
        .where(F.col("count") >= F.col("size") / capacity)
        .select("model", "order", "gram", "own")
    )


def _build_markov_model(ngrams: pd.DataFrame, order: int) -> MarkovModel:
    probs = [
        ngrams[ngrams.order == n].set_index("gram").own.sort_index()
        for n in range(order + 1)
    ]
    return MarkovModel(
        probs, [1 - p.groupby(p.index.to_numpy() >> 8).sum() for p in probs]
    )
