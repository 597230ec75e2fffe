"""A quality classifier: kernel ridge regression on text statistics, calibrated to probabilities.

Random Fourier features approximate a Gaussian kernel (Rahimi and Recht, 2007), so training needs
only fixed-size normal equations, summed over all labelled rows. They are accumulated per fold,
which gives every row an out-of-fold score. Isotonic regression on those scores then maps the full
model's score to a probability.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sales_margin.functions.columns import column
from sales_margin.llm.calibration import ScoreHistogram
from sales_margin.llm.tasks import Batches, batch_udf, as_nondeterministic, sum_vectors
from sales_margin.llm.text_statistics import STATISTICS
from sales_margin.sources.scratch import store

NUM_FOLDS = 3

# Prevents a near-constant training statistic from turning any text that differs into an outlier.
_MIN_STDDEV = 0.05
_ROWS_PER_STEP = 1024


@dataclass(frozen=True)
class FourierFeatures:
    """Random Fourier features whose dot product approximates a Gaussian kernel, plus a bias term."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def drawn(
        cls, bandwidths: np.ndarray, num_features: int, seed: int
    ) -> "FourierFeatures":
        """Sample features for the kernel exp(-sum(((x - y) / bandwidths) ** 2) / 2)."""
        rng = np.random.default_rng(seed)
        frequencies = (
            rng.standard_normal((len(bandwidths), num_features)) / bandwidths[:, None]
        )
        return cls(frequencies, rng.uniform(0, 2 * np.pi, num_features))

    def of(self, statistics: pa.Array) -> np.ndarray:
        """Transform each statistics vector into a row of features."""
        inputs = statistics.flatten().to_numpy().reshape(-1, len(self.frequencies))
        features = np.cos(inputs @ self.frequencies + self.phases) * np.sqrt(
            2 / len(self.phases)
        )
        return np.column_stack([features, np.ones(len(inputs))])

    def weighted(self, statistics: pa.Array, weights: np.ndarray) -> np.ndarray:
        """Multiply the features by a weight vector or matrix."""
        starts = range(0, len(statistics), _ROWS_PER_STEP)
        return np.concatenate(
            [
                self.of(statistics.slice(start, _ROWS_PER_STEP)) @ weights
                for start in starts
            ]
        )


@dataclass(frozen=True)
class QualityModel:
    """Ridge weights and the monotonic calibration curve that maps scores to probabilities."""

    features: FourierFeatures
    weights: np.ndarray
    curve: tuple[np.ndarray, np.ndarray]

    def chances(self, statistics: pa.Array) -> pa.Array:
        probabilities = np.interp(
            self.features.weighted(statistics, self.weights), *self.curve
        )
        # Round off floating-point noise in the matrix product, which depends on the rest of the batch.
        return pa.array(probabilities.round(9))


def fit_quality_model(
    statistics_df: DataFrame,
    labels_df: DataFrame,
    label_col: str = "quality",
    waves: int = 512,
    bandwidth: float = 3.0,
    l2_penalty: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Train on all documents with ``statistics`` whose ``doc_id`` has a label from 0 to 1.

    ``waves`` is the number of Fourier features, and ``bandwidth`` is the kernel bandwidth in
    standard deviations of each statistic. Null ids and labels are ignored, and multiple labels for
    a document are averaged. With a single class the model always predicts that label, and with no
    labelled documents it predicts 0.5.
    """
    targets_df = (
        labels_df.select("doc_id", column(label_col).cast("double").alias("label"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
    )
    # Duplicates have identical statistics and so share a fold, which prevents leakage across folds.
    fold = F.pmod(F.hash("statistics"), F.lit(NUM_FOLDS)).alias("fold")
    train_df = store(
        statistics_df.select("doc_id", "statistics")
        .join(targets_df, "doc_id")
        .select("statistics", "label", fold)
    )
    stddev_exprs = (
        F.stddev_pop(F.col("statistics")[i]) for i in range(len(STATISTICS))
    )
    row_count, *stddevs = train_df.agg(F.count("*"), *stddev_exprs).first()
    bandwidths = bandwidth * np.fmax(np.array(stddevs, float), _MIN_STDDEV)
    features = FourierFeatures.drawn(bandwidths, waves, seed)
    if not row_count:
        return QualityModel(
            features, np.zeros(waves + 1), (np.zeros(1), np.full(1, 0.5))
        )

    fold_equations = _build_normal_equations(train_df, features)
    full_equations = fold_equations.sum(axis=0)
    out_of_fold_weights = np.column_stack(
        [
            _solve_ridge(full_equations - held_out, l2_penalty)
            for held_out in fold_equations
        ]
    )

    def score_out_of_fold(statistics: pa.Array, folds: pa.Array) -> pa.Array:
        scores = features.weighted(statistics, out_of_fold_weights)
        return pa.array(scores[np.arange(len(scores)), folds.to_numpy()])

    score = batch_udf(score_out_of_fold, "double")("statistics", "fold")
    histogram = ScoreHistogram.of(
        train_df.select(score.alias("score"), "label"), -0.5, 1.5
    )
    return QualityModel(
        features, _solve_ridge(full_equations, l2_penalty), histogram.isotonic()
    )


def with_quality(statistics_df: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability of label 1, and ``predicted``: 1 if ``score >= 0.5``, else 0.

    Only the ``statistics`` column is used, so null and empty texts are scored like any other.
    """
    probability_udf = as_nondeterministic(batch_udf(model.chances, "double"))
    scored_df = statistics_df.withColumn("score", probability_udf("statistics"))
    return scored_df.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def _build_normal_equations(
    train_df: DataFrame, features: FourierFeatures
) -> np.ndarray:
    """Return the augmented matrix ``[X.T @ X | X.T @ y]`` of features X and labels y for each fold."""
    num_features = len(features.phases) + 1
    shape = (NUM_FOLDS, num_features, num_features + 1)

    def accumulate_equations(batches: Batches) -> np.ndarray:
        sums = np.zeros(shape)
        for batch in batches:
            for start in range(0, batch.num_rows, _ROWS_PER_STEP):
                statistics, labels, folds = batch.slice(start, _ROWS_PER_STEP).columns
                rows = np.column_stack([features.of(statistics), labels.to_numpy()])
                for fold in range(NUM_FOLDS):
                    fold_rows = rows[folds.to_numpy() == fold]
                    sums[fold] += (fold_rows.T @ fold_rows)[:-1]
        # The Gram matrices are symmetric, so only the upper triangle needs to be transferred.
        return np.triu(sums)

    sums = sum_vectors(train_df, accumulate_equations, int(np.prod(shape))).reshape(
        shape
    )
    sums[:, :, :-1] += np.triu(sums[:, :, :-1], 1).transpose(0, 2, 1)
    return sums


def _solve_ridge(equations: np.ndarray, l2_penalty: float) -> np.ndarray:
    # Avoid np.linalg.solve: its multithreaded LU factorization can deadlock in a process that has forked.
    eigenvalues, eigenvectors = np.linalg.eigh(equations[:, :-1])
    return eigenvectors @ (
        eigenvectors.T @ equations[:, -1] / (eigenvalues + l2_penalty)
    )
