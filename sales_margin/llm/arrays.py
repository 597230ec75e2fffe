"""NumPy helpers for ragged arrays: many short sequences stored in one flat array."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# This byte never occurs in valid UTF-8, so it is a safe sentinel for the start and end of a text.
TEXT_BOUNDARY = b"\xff"


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets, from 0 to the total length."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array that splits ``data`` at ``offsets``, without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """Split ``values`` into consecutive Arrow lists of the given lengths."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def padded(texts: pa.Array, prefix: bytes, suffix: bytes) -> pa.Array:
    """Return the bytes of each text with ``prefix`` and ``suffix`` added."""
    prefix, suffix, separator = (
        pa.scalar(value, pa.large_binary()) for value in (prefix, suffix, b"")
    )
    return pc.binary_join_element_wise(
        prefix, texts.cast(pa.large_binary()), suffix, separator
    )


def byte_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return byte n-grams packed into integers, and the offsets of each text's n-grams.

    An n-gram holds the current byte in its lowest bits and the ``order`` (up to 6) preceding bytes
    above it. Each text also gets an end-of-text n-gram, so even an empty text has one.
    """
    data, offsets = byte_view(padded(texts, TEXT_BOUNDARY * 7, TEXT_BOUNDARY))
    windows = np.ndarray(len(data) - 7, ">i8", data, strides=1)
    within_text = np.ones(len(windows), bool)
    within_text[(offsets[1:-1, None] - np.arange(1, 8)).ravel()] = False
    return (windows & ngram_mask(order))[within_text], offsets - 7 * np.arange(
        len(offsets)
    )


def ngram_mask(order: int) -> int:
    """Return the bit mask for an n-gram's current byte and the ``order`` preceding bytes."""
    if not 0 <= order <= 6:
        raise ValueError(f"a context has 0 to 6 bytes, not {order}")
    return (1 << 8 * (order + 1)) - 1


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive segments to offsets, from 0 to the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the indices of the given ranges into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def iter_chunk_ranges(offsets: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Yield (start, stop) ranges of segments whose total length is at most ``max_size``.

    A segment longer than ``max_size`` gets its own chunk.
    """
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield start, stop
        start = stop


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash to uint64 values, using the SplitMix64 multipliers."""
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(29)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(32)
    return values
