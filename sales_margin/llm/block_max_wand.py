"""Batched threshold retrieval from an inverted index using block-max WAND.

A block is a fixed range of integer document IDs, as in Dimopoulos et al., "A Candidate Filtering
Mechanism for Fast Top-k Query Processing on Modern CPUs" (2013). A query skips every block where
the sum of its terms' maximum weights is below the threshold. In the remaining blocks it keeps one
cursor per term and advances from pivot to pivot. Each step is vectorized across queries.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd

from sales_margin.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    iter_chunk_ranges,
    concat_ranges,
)

BLOCK_SIZE = 4

# Number of most frequent terms whose maxima go in a dense matrix, as they are in nearly every block.
_DENSE_TERMS = 128
_CELLS_PER_STEP = 1 << 19
_SCORE_TOLERANCE = 1e-4


class BlockMaxIndex:
    """Inverted index of (term, document ID, weight) postings.

    Each (term, document ID) pair must be unique, and weights must be positive.
    """

    def __init__(self, terms: np.ndarray, doc_ids: np.ndarray, weights: np.ndarray):
        unique_terms, frequency = np.unique(terms, return_counts=True)
        self.terms = pd.Index(unique_terms[np.argsort(-frequency, kind="stable")])
        self._blocks = int(doc_ids.max()) // BLOCK_SIZE + 1
        # A run is the part of one term's posting list that falls within one block.
        keys = self.terms.get_indexer(terms) * self._blocks + doc_ids // BLOCK_SIZE
        keys, run_ids = np.unique(keys, return_inverse=True)
        term_ids, self._run_block = np.divmod(keys, self._blocks)
        self._runs = pd.Index(keys)
        self._first_run = lengths_to_offsets(np.bincount(term_ids))
        self._weights = np.zeros((len(keys), BLOCK_SIZE))
        self._weights[run_ids, doc_ids % BLOCK_SIZE] = weights
        self._maxima = self._weights.max(axis=1)
        # Seek table: the first posting at or after each position. BLOCK_SIZE marks the end of a run.
        self._seek = np.full((len(keys), BLOCK_SIZE + 1), BLOCK_SIZE, np.int8)
        for pos in reversed(range(BLOCK_SIZE)):
            has_posting = self._weights[:, pos] > 0
            self._seek[:, pos] = np.where(has_posting, pos, self._seek[:, pos + 1])
        is_dense = term_ids < _DENSE_TERMS
        self._dense_maxima = np.zeros((_DENSE_TERMS, self._blocks), np.float32)
        self._dense_maxima[term_ids[is_dense], self._run_block[is_dense]] = (
            self._maxima[is_dense]
        )

    def search(
        self, term_ids: np.ndarray, offsets: np.ndarray, threshold: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of (query, document ID, score) for all scores of at least ``threshold``.

        A score is the sum of the matching terms' weights. Query n consists of
        ``term_ids[offsets[n] : offsets[n + 1]]``, which are distinct indices into ``self.terms``.
        """
        batch_size = max(1, _CELLS_PER_STEP // (self._blocks + _DENSE_TERMS))
        for batch_start in range(0, len(offsets) - 1, batch_size):
            batch_offsets = offsets[batch_start : batch_start + batch_size + 1]
            sizes = np.diff(batch_offsets)
            upper_bounds = self._ceilings(
                term_ids[batch_offsets[0] : batch_offsets[-1]], sizes
            )
            queries, blocks = np.nonzero(upper_bounds >= threshold - _SCORE_TOLERANCE)
            for start, stop in iter_chunk_ranges(
                lengths_to_offsets(sizes[queries]), _CELLS_PER_STEP
            ):
                query = queries[start:stop]
                block = blocks[start:stop]
                pair_ids = parent_indices(sizes[query])
                keys = (
                    term_ids[concat_ranges(batch_offsets[query], sizes[query])]
                    * self._blocks
                    + block[pair_ids]
                )
                run_ids = self._runs.get_indexer(keys)
                matches = self._walk(
                    pair_ids[run_ids >= 0], run_ids[run_ids >= 0], len(query), threshold
                )
                for hits, positions, scores in matches:
                    yield batch_start + query[hits], block[
                        hits
                    ] * BLOCK_SIZE + positions, scores

    def _ceilings(self, term_ids: np.ndarray, query_sizes: np.ndarray) -> np.ndarray:
        """Return the score upper bound per query and block: the sum of its terms' block maxima."""
        query_ids = parent_indices(query_sizes)
        is_dense = term_ids < _DENSE_TERMS
        has_term = np.zeros((len(query_sizes), _DENSE_TERMS), np.float32)
        has_term[query_ids[is_dense], term_ids[is_dense]] = 1
        query_ids = query_ids[~is_dense]
        term_ids = term_ids[~is_dense]
        run_counts = self._first_run[term_ids + 1] - self._first_run[term_ids]
        run_ids = concat_ranges(self._first_run[term_ids], run_counts)
        flat_indices = (
            np.repeat(query_ids * self._blocks, run_counts) + self._run_block[run_ids]
        )
        sparse_sums = np.bincount(
            flat_indices, self._maxima[run_ids], len(query_sizes) * self._blocks
        )
        return has_term @ self._dense_maxima + sparse_sums.reshape(
            len(query_sizes), self._blocks
        )

    def _walk(
        self,
        pair_ids: np.ndarray,
        run_ids: np.ndarray,
        num_pairs: int,
        threshold: float,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Apply WAND within blocks. Each cursor scans one run for one (query, block) pair."""
        cursors = self._seek[run_ids, 0]
        while len(run_ids):
            # The pivot is the first position where the cumulative upper bound reaches the threshold.
            max_sums = np.bincount(
                pair_ids * BLOCK_SIZE + cursors,
                self._maxima[run_ids],
                num_pairs * BLOCK_SIZE,
            )
            upper_bounds = max_sums.reshape(num_pairs, BLOCK_SIZE).cumsum(axis=1)
            pivots = (upper_bounds < threshold - _SCORE_TOLERANCE).sum(axis=1)
            is_active = pivots[pair_ids] < BLOCK_SIZE
            pair_ids = pair_ids[is_active]
            run_ids = run_ids[is_active]
            scores = np.bincount(
                pair_ids, self._weights[run_ids, pivots[pair_ids]], num_pairs
            )
            hits = np.flatnonzero(scores >= threshold)
            yield hits, pivots[hits], scores[hits]
            cursors = self._seek[run_ids, pivots[pair_ids] + 1]
            is_active = cursors < BLOCK_SIZE
            pair_ids = pair_ids[is_active]
            run_ids = run_ids[is_active]
            cursors = cursors[is_active]
