"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters share hash functions and
store one bit per language in every slot, so ANDing an n-gram's probed slots gives a bitmask of the
languages that contain it. The predicted language is the one with the most hits after correcting
for expected false positives.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sales_margin.functions.columns import column
from sales_margin.llm.arrays import parent_indices, mix64, struct_array
from sales_margin.llm.characters import MARK, Characters
from sales_margin.llm.rows import text_or_empty, with_struct_fields
from sales_margin.llm.tasks import count_keys, as_nondeterministic, text_udf
from sales_margin.sources.scratch import store

UNDETERMINED = "und"
GRAM_LENGTHS = range(2, 5)
NUM_PROBES = 3
MAX_FILTER_BYTES = 1 << 28

_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], 1, bitorder="little"
)


@dataclass(frozen=True)
class LanguageFilters:
    """Per-language Bloom filters, ordered by descending training data size.

    Language n is stored in bit ``n % 8`` of row ``n // 8`` of ``slots``.
    """

    languages: tuple[str, ...]
    slots: np.ndarray
    false_positive_rates: np.ndarray

    def identify(self, texts: pa.Array) -> pa.Array:
        """Return ``lang_pred``, ``score`` and ``coverage`` for each text."""
        characters = Characters.of(texts)
        has_letter = np.logical_or.reduceat(
            characters.kinds < MARK, characters.bounds[:-1]
        )
        best_idx = np.full(len(texts), len(self.languages))
        score, coverage = np.zeros((2, len(texts)))
        if self.languages:
            hits, ngram_counts = (
                arr[has_letter] for arr in self._popcounts(characters)
            )
            fp_rates = self.false_positive_rates
            true_hits = (hits - ngram_counts[:, None] * fp_rates) / np.maximum(
                1 - fp_rates, 1e-9
            )
            true_hits = np.round(true_hits, 6)
            max_hits = true_hits.max(axis=1)
            # Each letter is counted once per n-gram length, so scale down to avoid overconfidence.
            logits = (true_hits - max_hits[:, None]) / len(GRAM_LENGTHS)
            best_idx[has_letter] = true_hits.argmax(axis=1)
            score[has_letter] = 1 / np.exp(logits).sum(axis=1)
            coverage[has_letter] = np.clip(max_hits / ngram_counts, 0, 1)
        labels = pa.array([*self.languages, UNDETERMINED])
        return struct_array(
            lang_pred=labels.take(best_idx), score=score, coverage=coverage
        )

    def _popcounts(self, characters: Characters) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's hit count per filter and its total n-gram count."""
        num_texts = len(characters.bounds) - 1
        bin_offsets = parent_indices(np.diff(characters.bounds)) * 256
        mask_histograms = np.zeros((len(self.slots), num_texts * 256))
        for positions, hashes in _hash_ngrams(characters):
            start, step = hashes & 0xFFFFFFFF, hashes >> 32 | 1
            probes = [
                (start + n * step) & (self.slots.shape[1] - 1)
                for n in range(NUM_PROBES)
            ]
            for histogram, slots in zip(mask_histograms, self.slots):
                masks = np.bitwise_and.reduce([slots.take(probe) for probe in probes])
                histogram += np.bincount(
                    bin_offsets[positions] + masks, minlength=len(histogram)
                )
        by_text = mask_histograms.reshape(-1, num_texts, 256)
        hits = np.hstack(by_text @ _BITS_OF_BYTE)[:, : len(self.languages)]
        return hits, by_text[0].sum(axis=1)


def fit_language_filters(
    documents: DataFrame,
    text: str = "text",
    language: str = "lang",
    capacity: int = 1 << 17,
    slot_bits: int = 19,
    min_freq_ratio: float = 0.3,
) -> LanguageFilters:
    """Fit the filters on the n-gram counts of all documents with a non-null language.

    An n-gram is added to a language's filter if its relative frequency there is at least
    ``1 / capacity``, which caps each filter at ``capacity`` entries, and at least ``min_freq_ratio``
    times its relative frequency in any other language, which excludes quoted foreign passages.
    """
    labelled_df = documents.select(
        column(language).cast("string").alias("label"),
        text_or_empty(text).alias("text"),
    ).filter(F.col("label").isNotNull())
    counts_df = store(
        count_keys(
            labelled_df,
            lambda texts: (hashes for _, hashes in _hash_ngrams(Characters.of(texts))),
        )
    )
    max_languages = 8 * MAX_FILTER_BYTES >> slot_bits
    totals = dict(
        counts_df.groupBy("label").agg(F.sum("count")).take(max_languages + 1)
    )
    if len(totals) > max_languages:
        raise ValueError(
            f"filters for over {max_languages} languages need fewer slot_bits than {slot_bits}"
        )
    languages = sorted(totals, key=lambda lang: (-totals[lang], lang))
    slots = np.zeros((-(-len(languages) // 8), 1 << slot_bits), np.uint8)
    if languages:
        lang_idx = F.array_position(F.lit(languages), F.col("label")).cast("int") - 1
        total = F.get(F.lit([float(totals[lang]) for lang in languages]), lang_idx)
        ngrams_df = (
            counts_df.select(
                "key", lang_idx.alias("number"), (F.col("count") / total).alias("share")
            )
            .filter(F.col("share") >= 1 / capacity)
            .withColumn("highest", F.max("share").over(Window.partitionBy("key")))
            .filter(F.col("share") >= min_freq_ratio * F.col("highest"))
        )
        row, slot, mask = (
            col.to_numpy()
            for col in _build_filter_masks(ngrams_df, slot_bits).toArrow().columns
        )
        slots[row, slot] = mask
    fill_ratios = np.array(
        [np.mean(slots[n // 8] >> n % 8 & 1) for n in range(len(languages))]
    )
    return LanguageFilters(tuple(languages), slots, fill_ratios**NUM_PROBES)


def with_language(
    documents: DataFrame, filters: LanguageFilters, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, its confidence ``score``, and the n-gram ``coverage`` of its filter.

    Both metrics range from 0 to 1. They are 0 and the language is ``und`` if the text is null or has
    no letters, or if no languages were fitted. Ties go to the language with the most training text.
    """
    filters_bc = documents.sparkSession.sparkContext.broadcast(filters)
    schema = "lang_pred string, score double, coverage double"
    identify_udf = text_udf(lambda texts: filters_bc.value.identify(texts), schema)
    return with_struct_fields(
        documents, as_nondeterministic(identify_udf)(text_or_empty(text))
    )


def _hash_ngrams(characters: Characters) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield positions and hashes of within-word n-grams per length, including word boundaries."""
    in_word = characters.kinds <= MARK
    hashes = symbols = (characters.points * in_word).astype(np.uint64) + np.uint64(1)
    interior_in_word = np.ones(len(in_word), bool)
    for length in GRAM_LENGTHS:
        hashes = hashes[:-1] * np.uint64(0x100000001B3) + symbols[length - 1 :]
        if length == 2:
            is_valid = in_word[:-1] | in_word[1:]
            interior_in_word = interior_in_word[:-1]
        else:
            is_valid = interior_in_word = (
                interior_in_word[:-1] & in_word[length - 2 : -1]
            )
        positions = np.flatnonzero(is_valid)
        yield positions, mix64(hashes[positions]).view(np.int64)


def _build_filter_masks(ngrams_df: DataFrame, slot_bits: int) -> DataFrame:
    """Compute the filters' non-zero bytes from each n-gram's ``key`` and language ``number``."""
    start = F.col("key").bitwiseAND(0xFFFFFFFF)
    step = F.shiftright("key", 32).bitwiseOR(1)
    probes = [
        (start + n * step).bitwiseAND((1 << slot_bits) - 1) for n in range(NUM_PROBES)
    ]
    return (
        ngrams_df.withColumn("slot", F.explode(F.array(*probes)))
        .groupBy(F.shiftright("number", 3), "slot")
        .agg(F.bit_or(F.expr("shiftleft(1, number % 8)")))
    )
