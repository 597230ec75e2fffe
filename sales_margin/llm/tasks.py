"""Run vectorized code in Spark tasks on batches of bounded byte size.

Task memory scales with the batch size or the longest text, whichever is larger. Tasks hold no
state that Spark cannot recompute after an executor failure.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sales_margin.llm.arrays import byte_view, iter_chunk_ranges, run_starts

Batches = Iterator[pa.RecordBatch]

# Small enough for a batch's intermediate arrays to fit in the CPU cache.
BATCH_BYTES = 1 << 18
_MAX_PENDING_KEYS = 1 << 21
_BLOCK_BITS = 12
_ENTRIES_PER_BATCH = 64 << _BLOCK_BITS


def batch_udf(func: Callable[..., pa.Array], return_type: str) -> Callable[..., Column]:
    """Create a UDF from a function that maps Arrow arrays to an array of the same length."""
    _add_package_to_worker_path()

    def apply(*arrays: pa.Array) -> pa.Array:
        pa.default_memory_pool().release_unused()
        return func(*arrays)

    return F.arrow_udf(apply, return_type)


def as_nondeterministic(udf: Callable[..., Column]) -> Callable[..., Column]:
    """Mark a UDF nondeterministic so that filtering on its result does not evaluate it twice.

    The trade-off is that it no longer shares a Python worker with adjacent UDFs.
    """
    return udf.asNondeterministic()


def text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    batch_bytes: int = BATCH_BYTES,
) -> Callable[[Column], Column]:
    """Create a ``batch_udf`` that passes texts to ``func`` in chunks of ``batch_bytes``."""

    def apply(texts: pa.Array) -> pa.Array:
        chunk_ranges = iter_chunk_ranges(byte_view(texts)[1], batch_bytes)
        return pa.concat_arrays(
            [func(texts[start:stop]) for start, stop in chunk_ranges]
        )

    return batch_udf(apply, return_type)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that depends on this package."""
    _add_package_to_worker_path()
    return df.mapInArrow(func, schema)


def split_batches(batches: Batches, batch_bytes: int = BATCH_BYTES) -> Batches:
    """Split batches so that each holds at most ``batch_bytes`` of ``text``, or a single row."""
    for batch in batches:
        for start, stop in iter_chunk_ranges(byte_view(batch["text"])[1], batch_bytes):
            yield batch[start:stop]
        pa.default_memory_pool().release_unused()


def count_keys(
    df: DataFrame, extract_keys: Callable[[pa.Array], Iterable[np.ndarray]]
) -> DataFrame:
    """Return the exact ``count`` per ``label`` and ``key`` from ``label`` and ``text`` columns.

    ``extract_keys`` maps texts to arrays of 64-bit keys. Counts are pre-aggregated map-side, so a
    hot key is shuffled once per task.
    """

    def count_partition(batches: Batches) -> Batches:
        pending, num_keys = defaultdict(list), 0
        for batch in split_batches(batches, 4 * BATCH_BYTES):
            for label in pc.unique(batch["label"]):
                for keys in extract_keys(
                    batch["text"].filter(pc.equal(batch["label"], label))
                ):
                    pending[label].append(
                        np.unique(keys.view(np.int64), return_counts=True)
                    )
                    num_keys += len(pending[label][-1][0])
            if num_keys > _MAX_PENDING_KEYS:
                pending.update(
                    {
                        label: [_merge_counts(partials)]
                        for label, partials in pending.items()
                    }
                )
                num_keys = sum(len(keys) for [(keys, _)] in pending.values())
                if num_keys > _MAX_PENDING_KEYS // 2:
                    yield from _flush_counts(pending)
                    num_keys = 0
        yield from _flush_counts(pending)

    schema = f"label {dict(df.dtypes)['label']}, key bigint, count bigint"
    partial_counts = map_batches(df.select("label", "text"), count_partition, schema)
    return partial_counts.groupBy("label", "key").agg(F.sum("count").alias("count"))


def sum_vectors(
    df: DataFrame, compute_vector: Callable[[Batches], np.ndarray], size: int
) -> np.ndarray:
    """Compute one vector of length ``size`` per partition and return their element-wise sum.

    Non-zero entries are shuffled in blocks and summed on the executors, so the driver receives
    a single vector regardless of the number of partitions.
    """

    def sum_blocks(batches: Batches) -> np.ndarray:
        total = np.zeros(size)
        for batch in batches:
            for block, indices, values in zip(*batch.to_pydict().values()):
                block_view = total[block << _BLOCK_BITS :]
                block_view[np.frombuffer(indices, np.uint16)] += np.frombuffer(values)
        return total

    schema = "block bigint, places binary, values binary"
    partials = map_batches(
        df, lambda batches: _blocks(compute_vector(batches).ravel()), schema
    )
    sums = map_batches(
        partials.repartition("block"),
        lambda batches: _blocks(sum_blocks(batches)),
        schema,
    )
    return sum_blocks(iter(sums.toArrow().to_batches()))


def _merge_counts(
    partials: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = map(np.concatenate, zip(*partials))
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = run_starts(keys)
    return keys[starts], np.add.reduceat(counts[order], starts)


def _flush_counts(pending: dict) -> Batches:
    while pending:
        label, partials = pending.popitem()
        keys, counts = _merge_counts(partials)
        yield pa.record_batch(
            {"label": pa.repeat(label, len(keys)), "key": keys, "count": counts}
        )


def _blocks(vector: np.ndarray) -> Batches:
    """Yield non-zero entries a few sparse blocks at a time to avoid copying the full vector."""
    for start in range(0, len(vector), _ENTRIES_PER_BATCH):
        nonzero = start + np.flatnonzero(
            vector[start : start + _ENTRIES_PER_BATCH] != 0
        )
        rows = [
            {
                "block": int(indices[0]) >> _BLOCK_BITS,
                "places": (indices % (1 << _BLOCK_BITS)).astype(np.uint16).tobytes(),
                "values": vector[indices].astype(np.float64).tobytes(),
            }
            for indices in np.split(nonzero, run_starts(nonzero >> _BLOCK_BITS))[1:]
        ]
        if rows:
            yield pa.RecordBatch.from_pylist(rows)


def _add_package_to_worker_path() -> None:
    """Let local-mode Python workers import this package from the same path as the driver."""
    sc = SparkSession.active().sparkContext
    if sc.master.partition("[")[0] == "local":
        sc.environment.setdefault("PYTHONPATH", str(Path(__file__).parents[2]))
