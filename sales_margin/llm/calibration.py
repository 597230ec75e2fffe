"""Calibrate raw scores to probabilities using a histogram of all labelled rows."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NUM_BINS = 2048


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


@dataclass(frozen=True)
class ScoreHistogram:
    """Mean score, row count and positive count per bin, in ascending score order."""

    scores: np.ndarray
    rows: np.ndarray
    positives: np.ndarray

    @classmethod
    def of(
        cls, scored_df: DataFrame, min_score: float, max_score: float
    ) -> "ScoreHistogram":
        """Build a histogram from the ``score`` and ``label`` (0 to 1) columns.

        Out-of-range scores go into the underflow and overflow bins.
        """
        bins = (
            scored_df.groupBy(
                F.width_bucket(
                    "score", F.lit(min_score), F.lit(max_score), F.lit(NUM_BINS)
                )
            )
            .agg(F.avg("score"), F.count("*"), F.sum("label"))
            .collect()
        )
        return cls(*np.array(sorted(bins), float).reshape(-1, 4).T[1:])

    def isotonic(self) -> tuple[np.ndarray, np.ndarray]:
        """Fit isotonic regression (pool adjacent violators) and return scores and probabilities."""
        pools = []
        for pool in np.column_stack(
            [self.rows, self.positives, self.scores * self.rows]
        ):
            while pools and pools[-1][1] * pool[0] > pool[1] * pools[-1][0]:
                pool = pool + pools.pop()
            pools.append(pool)
        row_counts, positives, score_sums = np.array(pools).T
        return score_sums / row_counts, positives / row_counts

    def logistic(self) -> tuple[float, float]:
        """Fit Platt scaling with smoothed targets and return the log-odds slope and intercept."""
        negatives = self.rows - self.positives
        positive_target = 1 - 1 / (self.positives.sum() + 2)
        negative_target = 1 / (negatives.sum() + 2)
        targets = self.positives * positive_target + negatives * negative_target
        design = np.column_stack([self.scores, np.ones(len(self.scores))])

        def log_loss(coefs: np.ndarray) -> float:
            logits = design @ coefs
            return self.rows @ np.logaddexp(0, logits) - targets @ logits

        coefs = np.zeros(2)
        for _ in range(100):
            probs = sigmoid(design @ coefs)
            hessian = (design.T * (self.rows * probs * (1 - probs))) @ design
            gradient = design.T @ (self.rows * probs - targets)
            step = np.linalg.pinv(hessian, hermitian=True) @ gradient
            while log_loss(coefs - step) > log_loss(coefs):
                step /= 2
            coefs -= step
        return float(coefs[0]), float(coefs[1])
