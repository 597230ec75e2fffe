"""Vectorized character classification and word tokenization for batches of text in any script."""

import unicodedata
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sales_margin.llm.arrays import lengths_to_offsets, byte_view, padded, mix64

# Character classes, ordered so one comparison selects letters, word characters or non-whitespace.
KINDS = range(9)
LOWER, UPPER, UNSPACED, MARK, DIGIT, PUNCTUATION, SYMBOL, SPACE, LINE_END = KINDS

# Unicode blocks of scripts written without spaces between words: Thai, Lao, kana and Han.
_UNSPACED_BLOCKS = (
    (0x0E00, 0x0F00),
    (0x3040, 0x3100),
    (0x3400, 0xA000),
    (0x20000, 0x32400),
)
_KIND_OF_CLASS = {"L": LOWER, "M": MARK, "N": DIGIT, "P": PUNCTUATION, "Z": SPACE}
_HASH_BASE = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class Spans:
    """Character spans, such as words: start and stop offsets, and the span count per text."""

    starts: np.ndarray
    stops: np.ndarray
    counts: np.ndarray


@dataclass(frozen=True)
class Characters:
    """The lowercased code points of a batch of texts, each padded with a space on both sides."""

    points: np.ndarray
    kinds: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Characters":
        data, _ = byte_view(padded(texts, b" ", b" "))
        code_points = np.frombuffer(str(data.data, "utf-8").encode("utf-32-le"), "<u4")
        packed = _build_code_point_table().take(code_points)
        offsets = lengths_to_offsets(pc.utf8_length(texts).to_numpy() + 2)
        return cls(packed >> 8, packed.astype(np.uint8), offsets)

    def words(self) -> Spans:
        """Return spans of letters and digits. In scripts without spaces, each letter is a word."""
        is_word_char = self.kinds <= DIGIT
        is_unspaced = self.kinds == UNSPACED
        is_break = ~is_word_char | is_unspaced
        is_boundary = is_break[:-1] | is_break[1:]
        return self._spans(
            is_boundary & is_word_char[1:], is_boundary & is_word_char[:-1]
        )

    def runs(self, mask: np.ndarray) -> Spans:
        """Return the spans where ``mask`` is true. The mask must exclude the padding spaces."""
        return self._spans(mask[1:] > mask[:-1], mask[1:] < mask[:-1])

    def hashes(self, spans: Spans) -> np.ndarray:
        """Return a 64-bit polynomial rolling hash of each span, computed from prefix sums."""
        powers, inverse_powers = _get_hash_powers(len(self.points))
        prefix_sums = self.points * powers
        np.cumsum(prefix_sums, out=prefix_sums)
        span_sums = prefix_sums[spans.stops - 1] - prefix_sums[spans.starts - 1]
        return mix64(span_sums * inverse_powers[spans.starts])

    def _spans(self, start_mask: np.ndarray, stop_mask: np.ndarray) -> Spans:
        starts = np.flatnonzero(start_mask) + 1
        stops = np.flatnonzero(stop_mask) + 1
        return Spans(starts, stops, np.diff(np.searchsorted(starts, self.bounds)))


@cache
def _build_code_point_table() -> np.ndarray:
    """Build a lookup table that maps each code point to ``lowercase << 8 | kind``."""
    lowercase = np.arange(0x110000, dtype=np.uint32)
    kinds = np.full(len(lowercase), SYMBOL, np.uint32)
    assigned_chars = [chr(code_point) for code_point in range(_UNSPACED_BLOCKS[-1][1])]
    kinds[: len(assigned_chars)] = [
        _KIND_OF_CLASS.get(unicodedata.category(char)[0], SYMBOL)
        for char in assigned_chars
    ]
    for char in filter(str.istitle, assigned_chars):
        if char.isalpha():
            lowercase[ord(char)], kinds[ord(char)] = ord(char.lower()[0]), UPPER
    for start, stop in _UNSPACED_BLOCKS:
        kinds[start:stop][kinds[start:stop] == LOWER] = UNSPACED
    for characters, kind in (
        ("#%&*/@\\_", SYMBOL),
        ("\t\v\f\r\x85", SPACE),
        ("\n", LINE_END),
    ):
        kinds[list(map(ord, characters))] = kind
    return lowercase << 8 | kinds


def _get_hash_powers(count: int) -> tuple[np.ndarray, ...]:
    """Return the first ``count`` powers of the hash base and of its inverse, modulo 2 ** 64."""
    cached = _default_hash_powers()
    tables = cached if count <= len(cached[0]) else _compute_hash_powers(count)
    return tuple(table[:count] for table in tables)


@cache
def _default_hash_powers() -> tuple[np.ndarray, ...]:
    return _compute_hash_powers(1 << 19)


def _compute_hash_powers(count: int) -> tuple[np.ndarray, ...]:
    bases = (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
    return tuple(np.cumprod(np.full(count, base, np.uint64)) for base in bases)
