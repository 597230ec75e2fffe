"""Score texts in bits per byte using logistic context mixing, as in the PAQ family of compressors.

Texts are predicted bit by bit. Each predictor hashes the preceding bytes and the current byte's bit
prefix to look up how often a 0 and a 1 followed. A mixer computes a weighted sum of their logits,
with the weight set gated by the confidence of the longest contexts. An adaptive probability map
(APM) then refines the sum. Counts are exact totals over the training texts. The weights and the APM
are trained online by mini-batch gradient descent, in parallel across tasks.

A small final mixer keeps adapting during scoring. It starts with all weight on the trained model
and, after each block of bytes, shifts weight to or from the short contexts to fit the current text.
It is reset for every text, so scores do not depend on row order.
"""

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sales_margin.llm.arrays import (
    byte_ngrams,
    ngram_mask,
    parent_indices,
    concat_ranges,
    run_starts,
    mix64,
    struct_array,
)
from sales_margin.llm.calibration import sigmoid
from sales_margin.llm.memo import ArrayMemo
from sales_margin.llm.rows import text_or_empty, with_struct_fields
from sales_margin.llm.tasks import Batches, count_keys, sum_vectors, text_udf
from sales_margin.sources.scratch import store

PRIOR_COUNT = 0.25
LEARNING_RATE = 0.1
# Final mixer settings: update interval, learning rate, and the context lengths used as inputs.
ADAPTATION_BYTES = 64
ADAPTATION_RATE = 0.001
SHORT_CONTEXTS = (0, 2)

# A context reaches confidence level n after 4 ** (n - 1) occurrences.
_LEVELS = 7
# The APM has a knot at every integer logit up to this magnitude.
_MAX_INPUT_LOGIT = 12
_KNOTS = 2 * _MAX_INPUT_LOGIT + 2
_MAX_OUTPUT_LOGIT = 15
_NGRAMS_PER_UPDATE = 256
_BLOCKS_PER_LOOKUP = 384
_TEXT_BATCH_BYTES = 1 << 20
# Quantization step for cached logits.
_LOGIT_SCALE = np.float32(1 / 256)
_MEMO_BITS = 20
_SHIFTS = np.arange(7, -1, -1)


@dataclass(frozen=True)
class ContextTables:
    """One hash table of up to ``2 ** table_bits`` slots for each context length up to ``order``."""

    order: int = 5
    table_bits: int = 20

    @property
    def sizes(self) -> list[int]:
        return [
            1 << min(self.table_bits, 8 + 10 * length)
            for length in range(self.order + 1)
        ]

    def grams(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return ASCII-lowercased n-grams, one per byte and end of text, and per-text offsets."""
        return byte_ngrams(pc.ascii_lower(texts), self.order)

    def slots(self, ngrams: np.ndarray) -> np.ndarray:
        """Return each predictor's slot index for every bit of each n-gram's last byte."""
        prefixes = _bit_prefixes(ngrams).reshape(-1, 8)
        slots, table_offset = [], 0
        for length, size in enumerate(self.sizes):
            context = (ngrams & ngram_mask(length)) >> 8
            base_slot = mix64(context.view(np.uint64)).view(np.int64) & (size - 1)
            slots.append((table_offset + (base_slot[:, None] ^ prefixes)).ravel())
            table_offset += size
        return np.array(slots)


@dataclass(frozen=True)
class Mixer:
    """Gated logistic mixer with a weight per input and gate, plus the APM's logit corrections."""

    weights: np.ndarray
    corrections: np.ndarray

    @classmethod
    def untrained(cls, num_inputs: int) -> "Mixer":
        return cls(
            np.full((num_inputs, 8 * _LEVELS**2), 1 / num_inputs),
            np.zeros(256 * _KNOTS),
        )

    def predict(self, counts: np.ndarray, ngrams: np.ndarray) -> "Prediction":
        """Predict the logit of a 1 for every bit from each predictor's counts of zeros and ones."""
        zeros, ones = counts[..., 0], counts[..., 1]
        inputs = np.log((ones + PRIOR_COUNT) / (zeros + PRIOR_COUNT))
        totals = zeros[-2:] + ones[-2:]
        levels = np.minimum((np.frexp(totals)[1] + 1) >> 1, _LEVELS - 1)
        gate = ((levels[0] * _LEVELS + levels[-1]).reshape(-1, 8) * 8 + _SHIFTS).ravel()
        logits = (self.weights.take(gate, axis=1) * inputs).sum(axis=0)
        fraction, lower = np.modf(
            np.clip(logits, -_MAX_INPUT_LOGIT, _MAX_INPUT_LOGIT) + _MAX_INPUT_LOGIT
        )
        knot = _bit_prefixes(ngrams) * _KNOTS + lower.astype(np.int64)
        correction = (
            self.corrections[knot] * (1 - fraction)
            + self.corrections[knot + 1] * fraction
        )
        return Prediction(logits + correction, inputs, gate, knot, fraction)

    def gradient(self, pred: "Prediction", errors: np.ndarray) -> np.ndarray:
        """Return the log-loss gradient for each parameter, in ``as_vector`` order."""
        num_gates = self.weights.shape[1]
        num_knots = len(self.corrections)
        weight_grads = [
            np.bincount(pred.gate, errors * x, num_gates) for x in pred.inputs
        ]
        lower_grad = np.bincount(pred.knot, errors * (1 - pred.between), num_knots)
        upper_grad = np.bincount(pred.knot + 1, errors * pred.between, num_knots)
        return np.concatenate([*weight_grads, lower_grad + upper_grad])

    def as_vector(self) -> np.ndarray:
        return np.concatenate([self.weights.ravel(), self.corrections])

    def viewing(self, vector: np.ndarray) -> "Mixer":
        """Return a mixer of the same shape whose parameters are views into ``vector``."""
        weights, corrections = np.split(vector, [self.weights.size])
        return Mixer(weights.reshape(self.weights.shape), corrections)


@dataclass(frozen=True)
class Prediction:
    """Per-bit logits and the intermediate values needed to compute the gradient."""

    odds: np.ndarray
    inputs: np.ndarray
    gate: np.ndarray
    knot: np.ndarray
    between: np.ndarray


@dataclass(frozen=True)
class ContextModel:
    """Per-slot counts of zeros and ones, and the mixer trained on them."""

    contexts: ContextTables
    counts: np.ndarray
    mixer: Mixer

    def score(
        self, texts: pa.Array, learning_rate: float = ADAPTATION_RATE
    ) -> pa.Array:
        """Compute ``score`` and ``bits_per_byte`` per text, batching blocks by their position."""
        ngrams, offsets = self.contexts.grams(texts)
        block_counts = -(-np.diff(offsets) // ADAPTATION_BYTES)
        steps = concat_ranges(np.zeros_like(block_counts), block_counts)
        order = np.argsort(steps, kind="stable")
        steps, rows = steps[order], parent_indices(block_counts)[order]
        weights = np.zeros((1 + len(SHORT_CONTEXTS), len(texts)), np.float32)
        weights[0] = 1
        # Loss is relative to a zero-logit baseline, so zero-padding the last block has no effect.
        bits = 8.0 * np.diff(offsets)
        windows = sliding_window_view(
            np.pad(ngrams, (0, ADAPTATION_BYTES)), ADAPTATION_BYTES
        )
        for i in range(0, len(rows), _BLOCKS_PER_LOOKUP):
            step, row = (arr[i : i + _BLOCKS_PER_LOOKUP] for arr in (steps, rows))
            starts = offsets[row] + step * ADAPTATION_BYTES
            inputs = self.odds_of_bits(windows[starts].ravel())
            padding = np.maximum(starts + ADAPTATION_BYTES - offsets[row + 1], 0)
            inputs[
                :,
                concat_ranges(
                    np.arange(1, len(row) + 1) * ADAPTATION_BYTES - padding, padding
                ),
            ] = 0
            inputs = inputs.reshape(len(weights), len(row), -1)
            for start, stop in pairwise([*run_starts(step).tolist(), len(step)]):
                step_rows = row[start:stop]
                loss, update = _block_loss_and_update(
                    weights[:, step_rows], inputs[:, start:stop]
                )
                bits[step_rows] += loss
                weights[:, step_rows] += learning_rate * update
        return struct_array(
            score=-bits * np.log10(2), bits_per_byte=bits / np.diff(offsets)
        )

    def odds_of_bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the trained model's and each short context's logits for each n-gram's last 8 bits.

        Results for recently seen n-grams are cached.
        """
        # Copy a byte's eight logits as one 16-byte item, which is much faster than element-wise.
        by_input = np.ascontiguousarray(self._memo(ngrams).view("V16").swapaxes(0, 1))
        logits = by_input.view(np.int16).astype(np.float32)
        logits *= _LOGIT_SCALE
        return logits

    def _odds_in_units(self, ngrams: np.ndarray) -> np.ndarray:
        pred = self.mixer.predict(
            self.counts.take(self.contexts.slots(ngrams), 0), ngrams
        )
        logits = np.vstack(
            [pred.odds, pred.inputs.take(SHORT_CONTEXTS, 0, mode="clip")]
        )
        target_logits = logits.clip(-_MAX_OUTPUT_LOGIT, _MAX_OUTPUT_LOGIT) * (
            2 * _bits(ngrams) - 1
        )
        quantized = np.rint(target_logits / _LOGIT_SCALE).reshape(-1, len(ngrams), 8)
        return quantized.swapaxes(0, 1).astype(np.int16, order="C")

    @cached_property
    def _memo(self) -> ArrayMemo:
        return ArrayMemo(self._odds_in_units, _MEMO_BITS)


def fit_context_model(
    documents: DataFrame,
    contexts: ContextTables = ContextTables(),
    epochs: int = 2,
    text: str = "text",
) -> ContextModel:
    """Fit a model on every byte of the documents. With no documents, each byte costs eight bits.

    Identical contexts give identical predictions, so the texts are first aggregated into n-gram
    counts. The model's size is fixed by ``contexts``: 36 MB by default.
    """
    if contexts.table_bits < 8:
        raise ValueError("a table needs at least 8 bits, for the bits of one byte")
    texts_df = documents.select(
        F.lit(0).alias("label"), text_or_empty(text).alias("text")
    )
    ngrams_df = store(
        count_keys(texts_df, lambda texts: [contexts.grams(texts)[0]])
        .select("key", "count")
        .sortWithinPartitions(F.xxhash64("key"))
    )
    counts = _count_slot_bits(ngrams_df, contexts)
    counts_bc = documents.sparkSession.sparkContext.broadcast(counts)
    mixer = Mixer.untrained(len(contexts.sizes))
    for epoch in range(epochs):
        mixer = _train_epoch(
            ngrams_df, contexts, counts_bc, mixer, LEARNING_RATE / 3**epoch
        )
    counts_bc.destroy()
    return ContextModel(contexts, counts, mixer)


def with_code_length(
    documents: DataFrame, model: ContextModel, text: str = "text"
) -> DataFrame:
    """Add ``score``, the log10 probability of the whole text, and its ``bits_per_byte``.

    The end-of-text marker is also predicted and counts as a byte, so null or empty texts get a score.
    """
    model_bc = documents.sparkSession.sparkContext.broadcast(model)
    schema = "score double, bits_per_byte double"
    score_udf = text_udf(
        lambda texts: model_bc.value.score(texts), schema, _TEXT_BATCH_BYTES
    )
    return with_struct_fields(documents, score_udf(text_or_empty(text)))


def _block_loss_and_update(
    weights: np.ndarray, inputs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each block's loss in bits relative to a uniform model, and its negative gradient."""
    errors = np.einsum("it,itb->tb", -weights, inputs)
    np.exp(errors.clip(-_MAX_OUTPUT_LOGIT, _MAX_OUTPUT_LOGIT, out=errors), out=errors)
    inverse_probs = errors + 1
    errors /= inverse_probs
    # Take one logarithm per four bits. A product of more terms could overflow.
    products = inverse_probs.reshape(len(inverse_probs), 4, -1).prod(axis=1)
    loss = np.log(products / 2**4).sum(axis=1, dtype=float) / log(2)
    return loss, np.einsum("tb,itb->it", errors, inputs)


def _count_slot_bits(ngrams_df: DataFrame, contexts: ContextTables) -> np.ndarray:
    num_counters = 2 * sum(contexts.sizes)

    def count_partition(batches: Batches) -> np.ndarray:
        totals = np.zeros(num_counters)
        for batch in batches:
            keys = batch["key"].to_numpy()
            bits = _bits(keys)
            freqs = np.repeat(batch["count"].to_numpy().astype(float), 8)
            for slots in contexts.slots(keys):
                np.add.at(totals, 2 * slots + bits, freqs)
        return totals

    # Partition by suffix so n-grams that share short-context slots are aggregated within one task.
    partitioned_df = ngrams_df.repartition(
        F.col("key").bitwiseAND(ngram_mask(min(contexts.order, 3)))
    )
    return (
        sum_vectors(partitioned_df, count_partition, num_counters)
        .astype(np.float32)
        .reshape(-1, 2)
    )


def _train_epoch(
    ngrams_df: DataFrame,
    contexts: ContextTables,
    counts_bc: Broadcast,
    initial: Mixer,
    learning_rate: float,
) -> Mixer:
    """Run one AdaGrad epoch from ``initial`` in each task and average the resulting parameters."""

    def train_partition(batches: Batches) -> np.ndarray:
        parameters, num_rows = initial.as_vector(), 0
        mixer = initial.viewing(parameters)
        grad_sq_sum = np.ones(len(parameters))
        for batch in batches:
            for offset in range(0, batch.num_rows, _NGRAMS_PER_UPDATE):
                keys, freqs = (
                    col.to_numpy()
                    for col in batch.slice(offset, _NGRAMS_PER_UPDATE).columns
                )
                bits = _bits(keys)
                # Use leave-one-out counts so each bit is predicted as if it were unseen text.
                loo_counts = (
                    counts_bc.value.take(contexts.slots(keys), 0)
                    - np.eye(2, dtype="f4")[bits]
                )
                pred = mixer.predict(loo_counts, keys)
                gradient = mixer.gradient(
                    pred, (sigmoid(pred.odds) - bits) * np.repeat(freqs, 8)
                )
                grad_sq_sum += gradient**2
                parameters -= learning_rate * gradient / np.sqrt(grad_sq_sum)
            num_rows += batch.num_rows
        return np.append(parameters, 1.0) * num_rows

    weighted_sum = sum_vectors(ngrams_df, train_partition, len(initial.as_vector()) + 1)
    return (
        initial.viewing(weighted_sum[:-1] / weighted_sum[-1])
        if weighted_sum[-1]
        else initial
    )


def _bits(ngrams: np.ndarray) -> np.ndarray:
    """Return the eight bits of each n-gram's last byte, most significant first."""
    return (ngrams[:, None] >> _SHIFTS & 1).ravel()


def _bit_prefixes(ngrams: np.ndarray) -> np.ndarray:
    """Return the preceding bits for each bit of each n-gram's last byte, with a leading 1 added."""
    return ((ngrams[:, None] & 0xFF | 0x100) >> _SHIFTS + 1).ravel()
