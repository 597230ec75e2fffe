"""Batch-encode texts with a ``tokenizers`` file, tokenizing each distinct word only once."""

import json
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from sales_margin.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    byte_view,
    list_array,
    iter_chunk_ranges,
)

MAX_CACHED_WORDS = 1 << 19
MAX_CACHED_WORD_BYTES = 32

# Bytes that may start whitespace under any regex: ASCII space and controls, and UTF-8 lead bytes.
_MAY_BE_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_ID_LIST_TYPE = pa.list_(pa.uint32())
_WORDS_PER_STRING = 128
_BYTES_PER_CALL = 1 << 16


class TextEncoder:
    """Caching encoder that matches the tokenizer's output, without adding special tokens.

    Byte-level BPE never merges across a space that precedes a visible character. Texts are split
    there, and the token IDs of short words are kept in a bounded cache. Other tokenizers receive
    unsplit texts. Special token strings in the input are encoded as ordinary text.
    """

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = _token_bytes(json.loads(tokenizer_json))
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], _ID_LIST_TYPE)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token IDs and the offsets that delimit each text."""
        if self._token_bytes is None:
            ids = self._tokenize(texts)
            text_starts = slice(None)
        else:
            data, offsets = byte_view(texts)
            is_boundary = _word_start_mask(data, offsets)
            is_boundary[offsets] = True
            word_offsets = np.flatnonzero(is_boundary)
            words = binary_array(data, word_offsets).dictionary_encode()
            ids = self._ids_of(words.dictionary).take(words.indices)
            text_starts = np.searchsorted(word_offsets, offsets)
        return (
            ids.flatten().to_numpy(),
            lengths_to_offsets(ids.value_lengths().to_numpy())[text_starts],
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        # Arrow builds a hash table on the value set, so use the batch, which has fewer words.
        batch_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        new_words = words.take(cache_misses)
        new_ids = self._tokenize_words(new_words)
        ids = pa.concat_arrays([self._ids, new_ids]).take(cache_indices)
        cacheable = np.flatnonzero(
            pc.binary_length(new_words).to_numpy() <= MAX_CACHED_WORD_BYTES
        )
        if len(to_cache := cacheable[: MAX_CACHED_WORDS - len(self._words)]):
            self._words = pa.concat_arrays([self._words, new_words.take(to_cache)])
            self._ids = pa.concat_arrays([self._ids, new_ids.take(to_cache)])
        return ids

    def _tokenize_words(self, words: pa.Array) -> pa.Array:
        """Tokenize concatenated words, then split the token IDs back into words by byte offset."""
        data, offsets = byte_view(words)
        is_string_start = ~_word_start_mask(data, offsets)[offsets]
        is_string_start[::_WORDS_PER_STRING] = True
        ids = self._tokenize(binary_array(data, offsets[is_string_start])).flatten()
        token_offsets = lengths_to_offsets(self._token_bytes[ids.to_numpy()])
        return list_array(ids, np.diff(np.searchsorted(token_offsets, offsets)))

    def _tokenize(self, texts: pa.Array) -> pa.Array:
        id_chunks = [pa.array([], _ID_LIST_TYPE)]
        for start, stop in iter_chunk_ranges(byte_view(texts)[1], _BYTES_PER_CALL):
            batch = texts[start:stop].cast(pa.large_string()).to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            id_chunks.append(
                pa.array([encoding.ids for encoding in encodings], _ID_LIST_TYPE)
            )
        return pa.concat_arrays(id_chunks)


def _word_start_mask(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Mark spaces followed by a visible byte of the same text. The mask includes the end offset."""
    mask = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    mask[spaces[~_MAY_BE_SPACE[data[spaces + 1]]]] = True
    mask[offsets[1:] - 1] = False
    return mask


def _token_bytes(config: dict) -> np.ndarray | None:
    """Return the byte length per token ID for plain byte-level BPE, or None for other tokenizers."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    is_plain_bpe = (
        (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer.get("add_prefix_space") or config.get("normalizer"))
        and not (
            model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
        )
        and all(token["special"] for token in config.get("added_tokens", []))
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
    )
    if not is_plain_bpe:
        return None
    byte_lengths = np.zeros(max(model["vocab"].values()) + 1, np.int64)
    byte_lengths[list(model["vocab"].values())] = list(map(len, model["vocab"]))
    return byte_lengths
