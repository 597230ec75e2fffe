"""Group near-duplicate documents by the SimHash of their word shingles."""

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from sales_margin.llm.hamming_links import find_hamming_edges
from sales_margin.llm.rows import text_or_empty
from sales_margin.llm.salting import join_salted
from sales_margin.llm.tasks import text_udf
from sales_margin.operators.components import connected_components
from sales_margin.operators.ordered import first_per_group
from sales_margin.sources.scratch import store

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

_SHINGLES_PER_STEP = 1 << 15


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit SimHash: each bit is set if it is set in over half of the XXH64 shingle hashes.

    Words are split on ASCII whitespace, with A-Z lowercased, and joined by single spaces to form
    shingles. Duplicate shingles count each time. A text with too few words forms one shingle, and
    a text with no words hashes to 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        encoded_texts = texts.cast(pa.large_binary()).to_pylist()
        packed = b"".join(
            _compute_fingerprint(text_bytes, shingle_words)
            for text_bytes in encoded_texts
        )
        return pa.array(np.frombuffer(packed, "<i8"))

    return text_udf(compute_fingerprints, "bigint")(F.coalesce(text, F.lit("")))


def find_near_duplicate_groups(
    documents_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, hex ``fingerprint``, ``component_id`` and ``group_size`` for each row.

    Fingerprints share an edge if their Hamming distance is at most ``max_distance``. Each group is
    a connected component, identified by its smallest non-null document id. Null and empty texts
    have fingerprint 0 and are grouped like any other.
    """
    hashed_df = _fingerprint_documents(documents_df, shingle_words, text_col)
    fingerprints_df, groups_df = _group_fingerprints(hashed_df, max_distance)
    membership_df = join_salted(
        fingerprints_df.drop("first"), groups_df.drop("first"), "root", "fingerprint"
    )
    lookup_df = store(
        membership_df.select(
            "fingerprint", "component_id", "group_size", F.col("rows").alias("copies")
        )
    )
    return join_salted(hashed_df, lookup_df, "fingerprint", "doc_id").select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
        "group_size",
    )


def drop_near_duplicates(
    documents_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    text_col: str = "text",
) -> DataFrame:
    """Deduplicate each group to the single row with the smallest ``doc_id``, keeping all columns.

    Null ids sort last. Ties are broken by a hash of the text.
    """
    _, groups_df = _group_fingerprints(
        _fingerprint_documents(documents_df, shingle_words, text_col), max_distance
    )
    keyed_df = documents_df.select(
        F.struct("*").alias("row"), _to_join_key(_rank(text_col))
    )
    # Duplicate rows share a key, so each task drops them before the shuffle. Use an inner join
    # because Spark would push a semi join, and its shuffle, ahead of the deduplication.
    deduplicated_df = first_per_group(keyed_df, ["key"], ["key"])
    return deduplicated_df.join(
        groups_df.select(_to_join_key(F.col("first"))), "key"
    ).select("row.*")


def _to_join_key(rank: Column) -> Column:
    """Build a plain string key so that a window and a subsequent join can share one shuffle."""
    return F.concat_ws(
        " ", rank.text_hash.cast("string"), rank.doc_id.cast("string")
    ).alias("key")


def _rank(text_col: str) -> Column:
    """Build a sort key that orders a group's rows and distinguishes them by id and text."""
    return F.struct(
        F.col("doc_id").isNull().alias("unnumbered"),
        F.col("doc_id").alias("doc_id"),
        F.xxhash64(text_or_empty(text_col)).alias("text_hash"),
    )


def _fingerprint_documents(
    documents_df: DataFrame, shingle_words: int, text_col: str
) -> DataFrame:
    texts_df = documents_df.select(
        "doc_id", _rank(text_col).alias("rank"), text_or_empty(text_col).alias("text")
    )
    fingerprint = simhash(F.col("text"), shingle_words).alias("fingerprint")
    return store(texts_df.select("doc_id", "rank", fingerprint))


def _group_fingerprints(
    hashed_df: DataFrame, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct fingerprints with their component ``root``, and one summary row per group."""
    distinct_df = store(
        hashed_df.groupBy("fingerprint").agg(
            F.min("rank").alias("first"), F.count("*").alias("rows")
        )
    )
    components_df = connected_components(
        find_hamming_edges(distinct_df.select("fingerprint"), max_distance)
    )
    fingerprints_df = store(
        distinct_df.join(
            components_df, F.col("fingerprint") == F.col("node"), "left"
        ).select(
            "fingerprint",
            "first",
            "rows",
            F.coalesce("root", "fingerprint").alias("root"),
        )
    )
    groups_df = fingerprints_df.groupBy("root").agg(
        F.min("first").alias("first"),
        F.min("first.doc_id").alias("component_id"),
        F.sum("rows").alias("group_size"),
        F.count("*").alias("copies"),
    )
    return fingerprints_df, store(groups_df)


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    normalized = b" ".join([b"", *text.lower().split(), b""])
    space_offsets = np.flatnonzero(np.frombuffer(normalized, np.uint8) == ord(" "))
    shingle_size = min(shingle_words, len(space_offsets) - 1)
    starts = space_offsets[:-shingle_size] + 1
    stops = space_offsets[shingle_size:]
    bit_counts = np.zeros(64, np.int64)
    for chunk_start in range(0, len(starts), _SHINGLES_PER_STEP):
        chunk = slice(chunk_start, chunk_start + _SHINGLES_PER_STEP)
        shingles = [
            normalized[start:stop]
            for start, stop in zip(starts[chunk].tolist(), stops[chunk].tolist())
        ]
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little")
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(starts), bitorder="little").tobytes()
