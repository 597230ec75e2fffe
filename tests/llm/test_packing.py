"""Tests for sequence packing: tokenizer parity, optimal fills and lossless token round trips."""

import os
import random
import zlib
from collections import defaultdict
from functools import cache
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sales_margin.llm.packing import (
    Piece,
    solve_subset_sum,
    fill_windows,
    pack_documents,
)
from sales_margin.llm.queries import TOKENIZER_FILE, packed_sequences
from sales_margin.llm.token_ids import TextEncoder
from tests.helpers import to_sorted_tuples
from tests.llm import corpora

FRAGMENTS = [
    *"  \n\t\r\x0b\x1c\x85\xa0\u2003\u3000aé1.取\U0001f697",
    "'s",
    "the",
    "<|endoftext|>",
]


def tokenizer_path(name=TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def tokenizers(name=TOKENIZER_FILE):
    reference_tokenizer = Tokenizer.from_file(tokenizer_path(name))
    reference_tokenizer.encode_special_tokens = True
    return reference_tokenizer, TextEncoder(
        Path(tokenizer_path(name)).read_text(encoding="utf-8")
    )


def reference_token_ids(text, name=TOKENIZER_FILE):
    return tokenizers(name)[0].encode(text or "", add_special_tokens=False).ids


def validate_sequence_lengths(pieces):
    """Assert that no sequence has gaps or overlaps, and return the sequence lengths."""
    end_offsets = defaultdict(int)
    for sequence_id, offset, length in to_sorted_tuples(
        pieces, "sequence_id", "offset", "length"
    ):
        assert offset == end_offsets[sequence_id] and length > 0
        end_offsets[sequence_id] += length
    return list(end_offsets.values())


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), min_size=1)
)
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    ids, offsets = tokenizers(name)[1].encode(pa.array(texts))
    actual = [ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])]
    assert actual == [reference_token_ids(text, name) for text in texts]


@settings(deadline=None, max_examples=300)
@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 6), max_size=4),
    st.integers(0, 100),
)
def test_subset_sum_solution_is_optimal(available, capacity):
    choices = product(
        *(range(0, length * n + 1, length) for length, n in available.items())
    )
    selected = solve_subset_sum(available.items(), capacity)
    assert all(0 < count <= available[length] for length, count in selected.items())
    assert sum(selected.elements()) == max(
        total for total in map(sum, choices) if total <= capacity
    )


def window_lengths(lengths, capacity, max_slack, pool_windows=100):
    pieces = (
        Piece(n, length, 0, bytes(4 * length)) for n, length in enumerate(lengths)
    )
    windows = fill_windows(pieces, capacity, max_slack, pool_windows)
    return [sorted(piece.length for piece in window) for window in windows]


def test_finds_exact_fills_where_greedy_longest_first_leaves_gaps():
    assert window_lengths([5, 4, 4, 3, 2, 2], 10, max_slack=10) == [
        [2, 3, 5],
        [2, 4, 4],
    ]


def test_splits_piece_only_when_gap_exceeds_max_slack():
    assert window_lengths([6, 6, 6], 10, max_slack=4) == [[6], [6], [6]]
    assert window_lengths([6, 6, 6], 10, max_slack=3) == [[4, 6], [2, 6]]


def test_small_pool_packs_tightly_without_splitting():
    lengths = random.Random(0).choices(range(1, 300), k=3000)
    windows = window_lengths(lengths, 512, max_slack=512, pool_windows=16)
    assert sorted(sum(windows, [])) == sorted(lengths)
    assert len(windows) <= 1.002 * sum(lengths) / 512 + 1


def test_packing_preserves_all_token_ids_of_edge_case_rows(spark):
    df = corpora.with_clashing_columns(corpora.documents(spark, corpora.EDGE_CASE_ROWS))
    pieces = pack_documents(df, tokenizer_path(), end_id=1, capacity=64).toArrow()
    assert max(validate_sequence_lengths(pieces)) == 64
    actual = [
        (doc_id or 0, doc_tokens, start + n, token)
        for doc_id, doc_tokens, start, ids in to_sorted_tuples(
            pieces, "doc_id", "doc_tokens", "start", "ids"
        )
        for n, token in enumerate(np.frombuffer(ids, "<u4").tolist())
    ]
    tokenized_docs = [
        (doc_id or 0, [*reference_token_ids(text), 1])
        for doc_id, text in corpora.EDGE_CASE_ROWS
    ]
    expected = [
        (doc_id, len(ids), *indexed_token)
        for doc_id, ids in tokenized_docs
        for indexed_token in enumerate(ids)
    ]
    assert sorted(actual) == sorted(expected)


def test_empty_table_produces_no_pieces(spark):
    assert (
        pack_documents(corpora.documents(spark, []), tokenizer_path(), 1).collect()
        == []
    )


def test_packs_sample_documents_with_minimal_padding(spark, sample_dir):
    pieces = packed_sequences(spark, sample_dir).toArrow()
    lengths = validate_sequence_lengths(pieces)
    assert max(lengths) == 2048 and np.mean(lengths) > 0.995 * 2048
    rows = corpora.read_sample_rows(sample_dir, "documents", "doc_id", "text")
    ids_by_doc = {
        doc_id: np.array([*reference_token_ids(text), 1], "<u4")
        for doc_id, text in rows
    }
    doc_offsets = defaultdict(int)
    for doc_id, start, length, checksum, doc_tokens, *_ in to_sorted_tuples(pieces):
        assert (start, doc_tokens) == (doc_offsets[doc_id], len(ids_by_doc[doc_id]))
        assert checksum == zlib.crc32(ids_by_doc[doc_id][start : start + length])
        doc_offsets[doc_id] += length
    assert doc_offsets == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}
