"""Vectorized memoization of expensive functions over arrays of 64-bit keys."""

from collections.abc import Callable

import numpy as np

# Fibonacci hashing constant (2 ** 64 / golden ratio). It is odd, so distinct keys hash differently.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class ArrayMemo:
    """Memoize ``func``, which returns one row per key, caching up to ``2 ** capacity_bits`` rows.

    Rows are stored in insertion order, which keeps hot keys adjacent for CPU cache locality. The
    cache is cleared when full. The upper bits of a key's hash select a slot, which stores the
    remaining bits and the row index, so a slot collision never returns another key's result.
    """

    def __init__(self, func: Callable[[np.ndarray], np.ndarray], capacity_bits: int):
        sample_result = func(np.zeros(1, np.int64))
        self._function = func
        self._results = np.empty(
            (1 << capacity_bits, *sample_result.shape[1:]), sample_result.dtype
        )
        self._slot_bits = capacity_bits + 1
        self._slots = np.empty(1 << self._slot_bits, np.uint64)
        self._forget()

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        capacity = len(self._results)
        if len(keys) > capacity:
            return self._function(keys)
        if self._used + len(keys) > capacity:
            self._forget()
        hashes = keys.view(np.uint64) * _HASH_MULTIPLIER
        slots = (hashes >> 64 - self._slot_bits).view(np.int64)
        tags = hashes << self._slot_bits
        row_indices = self._slots.take(slots) ^ tags
        if len(misses := np.flatnonzero(row_indices >= capacity)):
            unique_keys, inverse = np.unique(keys[misses], return_inverse=True)
            self._results[self._used : self._used + len(unique_keys)] = self._function(
                unique_keys
            )
            row_indices[misses] = self._used + inverse
            self._slots[slots[misses]] = tags[misses] | row_indices[misses]
            self._used += len(unique_keys)
        return self._results.take(row_indices.view(np.int64), axis=0)

    def _forget(self) -> None:
        self._slots.fill(len(self._results))
        self._used = 0
