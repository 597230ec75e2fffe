"""Document-level statistics that distinguish prose from lists, all caps, symbols and repetition."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sales_margin.llm.arrays import (
    lengths_to_offsets,
    list_array,
    parent_indices,
    run_starts,
    mix64,
)
from sales_margin.llm.characters import (
    DIGIT,
    KINDS,
    LINE_END,
    PUNCTUATION,
    SPACE,
    SYMBOL,
    UPPER,
    Characters,
)
from sales_margin.llm.rows import text_or_empty
from sales_margin.llm.tasks import text_udf

# Sizes are transformed with log(1 + x) and ratios with a square root to stabilize their variance.
SIZE_STATISTICS = ("words", "word_length", "word_length_spread", "line_length")
RATIO_STATISTICS = (
    "capitals",
    "digits",
    "punctuation",
    "symbols",
    "spaces",
    "short_words",
    "words_opening_without_letter",
    "words_closing_in_symbol",
    "words_closing_in_punctuation",
    "words_repeating_the_last",
    "commonest_word",
    "repeated_words",
    "repeated_triples",
)
STATISTICS = SIZE_STATISTICS + RATIO_STATISTICS

_SHORT_WORD_LENGTH = 3
_HASH_BITS = 40


def with_statistics(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """Add a ``statistics`` array in ``STATISTICS`` order, all zeros for null or empty text.

    A word is a run of visible characters. Words are compared case-insensitively.
    """

    def compute_batch(texts: pa.Array) -> pa.Array:
        return list_array(
            compute_text_statistics(texts).ravel(), np.full(len(texts), len(STATISTICS))
        )

    return documents.withColumn(
        "statistics", text_udf(compute_batch, "array<float>")(text_or_empty(text_col))
    )


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return a matrix with one row of ``STATISTICS`` per text."""
    characters = Characters.of(texts)
    kinds = characters.kinds
    lengths = np.diff(characters.bounds)
    bins = np.repeat(np.arange(len(texts)) * len(KINDS), lengths) + kinds
    kind_counts = (
        np.bincount(bins, minlength=len(texts) * len(KINDS)).reshape(-1, len(KINDS)).T
    )
    kind_counts[SPACE] -= 2
    char_counts = lengths - 2

    words = characters.runs(kinds < SPACE)
    row_ids = parent_indices(words.counts)
    word_lengths = words.stops - words.starts
    word_offsets = lengths_to_offsets(words.counts)
    inv_word_counts = 1 / np.maximum(words.counts, 1)

    def mean_per_text(values: np.ndarray) -> np.ndarray:
        return np.diff(lengths_to_offsets(values)[word_offsets]) * inv_word_counts

    hashes = characters.hashes(words)
    repeats_previous = np.zeros(len(row_ids), bool)
    repeats_previous[1:] = (hashes[1:] == hashes[:-1]) & (row_ids[1:] == row_ids[:-1])
    trigrams = mix64(mix64(hashes[:-2] * np.uint64(3) + hashes[1:-1]) + hashes[2:])
    in_same_text = row_ids[:-2] == row_ids[2:]
    word_repeats, top_word_counts = _count_repeats(hashes, row_ids, len(texts))
    trigram_repeats, _ = _count_repeats(
        trigrams[in_same_text], row_ids[2:][in_same_text], len(texts)
    )

    mean_length = mean_per_text(word_lengths)
    last_char_kinds = kinds[words.stops - 1]
    std_length = np.sqrt(np.maximum(mean_per_text(word_lengths**2) - mean_length**2, 0))
    sizes = [
        words.counts,
        mean_length,
        std_length,
        char_counts / (kind_counts[LINE_END] + 1),
    ]
    ratios = [
        *(
            kind_counts[[UPPER, DIGIT, PUNCTUATION, SYMBOL, SPACE]]
            / np.maximum(char_counts, 1)
        ),
        mean_per_text(word_lengths <= _SHORT_WORD_LENGTH),
        mean_per_text(kinds[words.starts] >= DIGIT),
        mean_per_text(last_char_kinds == SYMBOL),
        mean_per_text(last_char_kinds == PUNCTUATION),
        mean_per_text(repeats_previous),
        *(
            counts * inv_word_counts
            for counts in (top_word_counts, word_repeats, trigram_repeats)
        ),
    ]
    return np.vstack([np.log1p(sizes), np.sqrt(ratios)]).T.astype(np.float32, order="C")


def _count_repeats(
    hashes: np.ndarray, row_ids: np.ndarray, num_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per text, the number of duplicate hashes and the count of the most frequent hash."""
    keys = row_ids << _HASH_BITS | (hashes >> np.uint64(64 - _HASH_BITS)).view(np.int64)
    keys.sort()
    starts = run_starts(keys)
    row_ids = keys[starts] >> _HASH_BITS
    counts = np.diff(starts, append=len(keys))
    max_counts = np.zeros(num_texts, np.int64)
    np.maximum.at(max_counts, row_ids, counts)
    return np.bincount(row_ids, counts - 1, num_texts), max_counts
