"""Pack tokenized documents into training sequences using the minimum bin slack heuristic.

Each document is split into as many full windows as possible, and the remainder is buffered in a
pool. Each window built from the pool starts with the longest buffered piece. A subset-sum search
over the remaining lengths then finds the multiset that best fills the free space (Gupta and Ho,
"A new heuristic algorithm for the one-dimensional bin-packing problem", 1999).

Each task packs its own partition using a bounded pool, so tokens are never shuffled.
"""

from bisect import bisect_right, insort
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import count, islice
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sales_margin.llm.rows import text_or_empty
from sales_margin.llm.tasks import Batches, map_batches, split_batches
from sales_margin.llm.token_ids import TextEncoder

ID_BYTES = 4

_INT_COLUMNS = ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")
_PIECE_SCHEMA = pa.schema(
    [*((name, pa.int64()) for name in _INT_COLUMNS), ("ids", pa.binary())]
)
_TEXT_BATCH_BYTES = 1 << 21
_WINDOWS_PER_BATCH = 512


class Piece(NamedTuple):
    """A contiguous slice of token ids at offset ``start`` in a document of ``doc_tokens`` tokens."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // ID_BYTES

    def part(self, start: int, stop: int) -> "Piece":
        ids = self.ids[start * ID_BYTES : stop * ID_BYTES]
        return Piece(self.doc_id, self.doc_tokens, self.start + start, ids)


def solve_subset_sum(length_counts: Iterable[tuple[int, int]], target: int) -> Counter:
    """Return how many of each length to select for the largest sum not exceeding ``target``.

    ``length_counts`` holds (length, available count) pairs. Reachable sums are tracked in an integer
    bitset. Equal lengths are added in groups of 1, 2, 4, ... (binary splitting), which can represent
    any count. Among exact solutions, earlier lengths are preferred.
    """
    mask, reachable, steps = (2 << target) - 1, 1, []
    for length, remaining in length_counts:
        remaining = min(remaining, target // length)
        group_size = 1
        while remaining:
            group_size = min(group_size, remaining)
            steps.append((length, group_size, reachable))
            reachable |= (reachable << length * group_size) & mask
            remaining = remaining - group_size
            group_size = 2 * group_size
        if reachable >> target:
            break
    selected = Counter()
    total = reachable.bit_length() - 1
    for length, group_size, prev_reachable in reversed(steps):
        if not prev_reachable >> total & 1:
            selected[length] += group_size
            total -= length * group_size
    return selected


class PiecePool:
    """Buffer of pieces not yet assigned to a window, indexed by length."""

    def __init__(self, capacity: int, max_slack: int):
        self.tokens = 0
        self._capacity = capacity
        self._max_slack = max_slack
        self._lengths: list[int] = []
        self._pieces: dict[int, list[Piece]] = {}

    def add(self, piece: Piece) -> None:
        if piece.length not in self._pieces:
            insort(self._lengths, piece.length)
        self._pieces.setdefault(piece.length, []).append(piece)
        self.tokens += piece.length

    def next_window(self) -> list[Piece]:
        """Pop the pieces that best fill a window, splitting one if slack exceeds ``max_slack``."""
        window = [self._take(self._lengths[-1])]
        remaining = self._capacity - window[0].length
        candidates = (
            self._lengths[i]
            for i in reversed(range(bisect_right(self._lengths, remaining)))
        )
        selected = solve_subset_sum(
            ((length, len(self._pieces[length])) for length in candidates), remaining
        )
        window += map(self._take, selected.elements())
        slack = remaining - sum(selected.elements())
        if slack > self._max_slack and self.tokens:
            longest = self._take(self._lengths[-1])
            window.append(longest.part(0, slack))
            self.add(longest.part(slack, longest.length))
        return window

    def _take(self, length: int) -> Piece:
        piece = self._pieces[length].pop()
        if not self._pieces[length]:
            del (
                self._pieces[length],
                self._lengths[bisect_right(self._lengths, length) - 1],
            )
        self.tokens -= length
        return piece


def fill_windows(
    documents: Iterable[Piece], capacity: int, max_slack: int, pool_windows: int
) -> Iterator[list[Piece]]:
    """Pack documents into windows, buffering about ``pool_windows`` windows of candidate pieces."""
    pool = PiecePool(capacity, max_slack)
    for document in documents:
        for start in range(0, document.length, capacity):
            piece = document.part(start, start + capacity)
            if piece.length == capacity:
                yield [piece]
            else:
                pool.add(piece)
        while pool.tokens > pool_windows * capacity:
            yield pool.next_window()
    while pool.tokens:
        yield pool.next_window()


def pack_documents(
    documents_df: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = 2048,
    max_slack: int = 8,
    pool_windows: int = 512,
    text_col: str = "text",
) -> DataFrame:
    """Tokenize the documents, append ``end_id`` to each, and pack them into sequences.

    Returns one row per piece: ``doc_id``, ``start`` within the document's ``doc_tokens``, ``length``,
    ``sequence_id``, ``offset`` within that sequence, and ``ids`` as little-endian uint32 values.
    Every token belongs to exactly one piece, and a sequence's pieces are contiguous. Only the last
    sequence of a partition can be more than ``max_slack`` tokens short of ``capacity``.

    Null or empty text yields only ``end_id``. Rows with null or duplicate ids are still packed.
    Which pieces share a sequence depends on how the documents are partitioned.
    """
    if capacity < 1 or max_slack < 0 or pool_windows < 1:
        raise ValueError(
            "capacity and pool_windows must be positive, and max_slack not negative"
        )
    sc = documents_df.sparkSession.sparkContext
    tokenizer_broadcast = sc.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))

    def pack_partition(batches: Batches) -> Batches:
        tokenized_docs = _tokenize_batches(
            batches, TextEncoder(tokenizer_broadcast.value), end_id
        )
        windows = fill_windows(tokenized_docs, capacity, max_slack, pool_windows)
        indexed_windows = zip(count(TaskContext.get().partitionId() << 33), windows)
        while chunk := list(islice(indexed_windows, _WINDOWS_PER_BATCH)):
            yield _windows_to_batch(chunk)

    texts_df = documents_df.select(
        F.col("doc_id").cast("bigint"), text_or_empty(text_col).alias("text")
    )
    schema = ", ".join([*(f"{name} bigint" for name in _INT_COLUMNS), "ids binary"])
    return map_batches(texts_df, pack_partition, schema)


def _tokenize_batches(
    batches: Batches, encoder: TextEncoder, end_id: int
) -> Iterator[Piece]:
    end_bytes = np.array(end_id, "<u4").tobytes()
    for batch in split_batches(batches, _TEXT_BATCH_BYTES):
        ids, offsets = encoder.encode(batch["text"])
        ids = ids.astype("<u4", copy=False)
        offsets = offsets.tolist()
        for doc_id, start, stop in zip(
            batch["doc_id"].to_pylist(), offsets, offsets[1:]
        ):
            yield Piece(
                doc_id, stop - start + 1, 0, ids[start:stop].tobytes() + end_bytes
            )


def _windows_to_batch(windows: list[tuple[int, list[Piece]]]) -> pa.RecordBatch:
    rows = []
    for sequence_id, window in windows:
        offset = 0
        for piece in window:
            doc_id, doc_tokens, start, ids = piece
            rows.append(
                (doc_id, start, piece.length, doc_tokens, sequence_id, offset, ids)
            )
            offset += piece.length
    return pa.record_batch(list(map(list, zip(*rows))), _PIECE_SCHEMA)
