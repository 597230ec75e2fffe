"""Link 64-bit fingerprints within a small Hamming distance, using pivot-based filtering.

By the triangle inequality, if two fingerprints are within distance d, their distances to any pivot
differ by at most d. Pairs that violate this bound for any pivot are pruned, and the exact distance
is computed only for the remaining candidates.

Pivot distances make poor partition keys, as nearly all fingerprints are about 32 bits from any
pivot. Partitioning uses the pigeonhole principle instead: split into d + k blocks, linked
fingerprints match in k of them, so they share a bucket for at least one combination of k blocks.
No step introduces false negatives.
"""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sales_margin.llm.tasks import Batches, map_batches
from sales_margin.session import shuffle_partitions
from sales_margin.sources.scratch import store

PIVOTS = np.random.default_rng(0).integers(0, 1 << 64, 16, np.uint64)
TILE_ROWS = 512

_TARGET_BUCKET_ROWS = 64
_MAX_MATCHING_BLOCKS = 4
_LOW_BITS = np.uint64(0x0101010101010101)
_HIGH_BITS = _LOW_BITS * np.uint64(0x80)


def find_hamming_edges(
    fingerprints: DataFrame,
    max_distance: int,
    matching_blocks: int | None = None,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return edges (``one``, ``other``) spanning the connected components at ``max_distance``.

    ``fingerprints`` is a materialized table of distinct ``fingerprint`` values. Tasks emit spanning
    trees, so a cluster of n fingerprints does not produce n * n pairs. Skewed buckets are split
    into tiles of about ``tile_rows`` rows, and each pair of tiles is compared in its own cell.
    ``matching_blocks`` defaults to the smallest value that keeps typical buckets small; like
    ``tile_rows``, it affects performance but not the resulting components.
    """
    if not 0 <= max_distance < 32:
        raise ValueError(f"max_distance must be from 0 to 31, not {max_distance}")
    num_matching = matching_blocks or _choose_matching_blocks(
        fingerprints.count(), max_distance
    )
    fingerprint = F.col("fingerprint")
    masks = _build_block_masks(max_distance, num_matching)
    buckets = (F.xxhash64(F.lit(mask), fingerprint.bitwiseAND(mask)) for mask in masks)
    bucketed_df = fingerprints.select(
        fingerprint, F.explode(F.array(*buckets)).alias("bucket")
    )
    skewed_buckets_df = store(
        bucketed_df.groupBy("bucket")
        .agg(F.ceil(F.count("*") / tile_rows).alias("tiles"))
        .filter(F.col("tiles") > 2)
    )
    # Non-skewed buckets default to two tiles, which yields a single cell.
    num_tiles = F.coalesce("tiles", F.lit(2))
    tile = F.pmod(F.xxhash64(fingerprint), num_tiles)
    other_tile = F.pmod(tile + F.col("ahead"), num_tiles)
    cell_id = F.xxhash64(
        "bucket", F.least(tile, other_tile), F.greatest(tile, other_tile)
    )
    cells_df = (
        bucketed_df.join(skewed_buckets_df, "bucket", "left")
        .withColumn("ahead", F.explode(F.sequence(F.lit(1), num_tiles - 1)))
        .select(cell_id.alias("cell"), fingerprint)
        .repartition(shuffle_partitions(fingerprints.sparkSession), "cell")
        .sortWithinPartitions("cell")
    )

    def find_partition_edges(batches: Batches) -> Batches:
        for cell_ids, values in _iter_complete_cells(batches):
            src, dst = find_spanning_edges(
                cell_ids, values.view(np.uint64), max_distance
            )
            yield pa.record_batch(
                {"one": src.view(np.int64), "other": dst.view(np.int64)}
            )

    return map_batches(cells_df, find_partition_edges, "one bigint, other bigint")


def find_spanning_edges(
    cell_ids: np.ndarray, values: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pair each non-root value with the root of its connected component within its cell."""
    pivot_distances = np.bitwise_count(values[:, None] ^ PIVOTS)
    order = np.lexsort((values, pivot_distances[:, 0], cell_ids))
    cell_ids = cell_ids[order]
    values = values[order]
    pivot_distances = pivot_distances[order]
    # Each cell is sorted by distance to the first pivot, so a row's candidates directly follow it.
    sort_key = (
        np.cumsum(np.diff(cell_ids, prepend=cell_ids[:1]) != 0) * 128
        + pivot_distances[:, 0]
    )
    rows = np.arange(len(values))
    candidate_counts = (
        np.searchsorted(sort_key, sort_key + max_distance, "right") - rows - 1
    )
    packed_distances = np.ascontiguousarray(pivot_distances.view(np.uint64).T)
    roots, active_rows = rows.copy(), rows
    for offset in range(1, candidate_counts.max(initial=0) + 1):
        src = active_rows = active_rows[candidate_counts[active_rows] >= offset]
        for distances in packed_distances:
            src = src[
                _all_bytes_within(distances[src], distances[src + offset], max_distance)
            ]
        src = src[np.bitwise_count(values[src] ^ values[src + offset]) <= max_distance]
        roots = _union_components(roots, src, src + offset)
    return values[roots != rows], values[roots[roots != rows]]


def _all_bytes_within(left: np.ndarray, right: np.ndarray, max_diff: int) -> np.ndarray:
    """Check that all eight pairs of packed bytes differ by at most ``max_diff``, using SWAR."""
    bias = _HIGH_BITS + _LOW_BITS * np.uint64(max_diff)
    return (left + bias - right) & (right + bias - left) & _HIGH_BITS == _HIGH_BITS


def _union_components(
    roots: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Merge components along the edges (union-find); return each row's lowest connected row."""
    while (disjoint := roots[src] != roots[dst]).any():
        src = roots[src[disjoint]]
        dst = roots[dst[disjoint]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
    return roots


def _iter_complete_cells(batches: Batches) -> Iterator[np.ndarray]:
    """Yield cell ids and fingerprints from sorted batches, buffering so that no cell is split."""
    pending = np.empty((2, 0), np.int64)
    for batch in batches:
        rows = np.hstack([pending, [col.to_numpy() for col in batch.columns]])
        complete, pending = np.hsplit(rows, [np.searchsorted(rows[0], rows[0, -1])])
        yield complete
    yield pending


def _choose_matching_blocks(num_rows: int, max_distance: int) -> int:
    for num_matching in range(1, _MAX_MATCHING_BLOCKS):
        if num_rows <= _TARGET_BUCKET_ROWS * 2 ** (
            64 * num_matching / (max_distance + num_matching)
        ):
            return num_matching
    return _MAX_MATCHING_BLOCKS


def _build_block_masks(max_distance: int, num_matching: int) -> list[int]:
    """Build a signed 64-bit mask for every combination of ``num_matching`` blocks."""
    num_blocks = max_distance + num_matching
    blocks = [
        sum(1 << bit for bit in range(start, 64, num_blocks))
        for start in range(num_blocks)
    ]
    return [
        mask - (mask >> 63 << 64)
        for mask in map(sum, combinations(blocks, num_matching))
    ]
