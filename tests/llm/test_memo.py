"""Tests comparing ArrayMemo with the function it memoizes."""

import numpy as np
import pytest

from sales_margin.llm.memo import ArrayMemo


def halves(keys):
    return np.column_stack([keys >> 32, keys & 0xFFFFFFFF])


@pytest.mark.parametrize("bits", [0, 3, 6, 12])
def test_results_are_correct_across_collisions_and_cache_resets(bits):
    rng = np.random.default_rng(bits)
    key_pool = np.array(
        [0, -1, 2**63 - 1, -(2**63), *rng.integers(-(2**63), 2**63 - 1, 300)]
    )
    memo = ArrayMemo(halves, bits)
    for size in [0, 1, *rng.integers(100, size=300)]:
        keys = rng.choice(key_pool, size)
        assert np.array_equal(memo(keys), halves(keys))


def test_computes_each_key_once_while_cache_has_capacity():
    calls = []

    def spy(keys):
        calls.append(keys.tolist())
        return halves(keys)

    memo = ArrayMemo(spy, 10)
    calls.clear()
    for keys in ([7, 5, 7], [5, 9, 7], [9, 9]):
        memo(np.array(keys))
    assert calls == [[5, 7], [9]]
