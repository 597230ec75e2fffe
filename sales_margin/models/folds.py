"""Cross-fitting helpers for producing out-of-fold predictions for labeled rows.

The models for all folds are fitted together in a single aggregation grouped by ``fold``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUM_FOLDS = 5
# Fold ID of the model trained on all labeled data. Used for unlabeled rows, which cannot leak.
NO_FOLD = NUM_FOLDS


def assign_fold(*key_cols: Column | str) -> Column:
    """Assign a fold by hashing ``key_cols``, so the assignment is deterministic across runs."""
    return F.pmod(F.xxhash64(*key_cols), F.lit(NUM_FOLDS)).cast("int")


def expand_training_folds(labeled_rows: DataFrame) -> DataFrame:
    """Replicate each row into the training set of every other fold, including ``NO_FOLD``."""
    training_folds = F.array_remove(F.lit([*range(NUM_FOLDS), NO_FOLD]), F.col("fold"))
    return labeled_rows.withColumn("fold", F.explode(training_folds))
