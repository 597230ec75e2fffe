"""Detect training documents that leak benchmark items.

Questions and answers are indexed for BM25 in segments of at most ``SEGMENT_WORDS``. Documents are
split into passages that overlap by that length, so a copied segment is fully contained in one
passage. Each passage is run as a query and retrieves every segment for which it reaches a minimum
fraction of the segment's self-score. Word n-gram overlap is computed only for those candidates.

Words are runs of letters and digits, and matching ignores case, punctuation and layout.
"""

from collections import defaultdict
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sales_margin.llm.arrays import (
    lengths_to_offsets,
    list_array,
    parent_indices,
    concat_ranges,
    run_starts,
)
from sales_margin.llm.block_max_wand import BlockMaxIndex
from sales_margin.llm.characters import Characters
from sales_margin.llm.rows import text_or_empty, unpack_row
from sales_margin.llm.tasks import Batches, map_batches, split_batches, text_udf
from sales_margin.operators.joins import join_lookup
from sales_margin.sources.scratch import store

SEGMENT_WORDS = 32
PASSAGE_STRIDE = 96
# Standard BM25 parameters: term frequency saturation and length normalization.
K1, B = 1.2, 0.75

_NUM_BUCKETS = 1 << 14
_LEAK_TYPES = {
    "doc_id": "bigint",
    "text_hash": "bigint",
    "item_id": "bigint",
    "bm25_share": "double",
    "question_overlap": "double",
    "answer_overlap": "double",
    "start": "bigint",
    "stop": "bigint",
}
_LEAK_SCHEMA = ", ".join(map(" ".join, _LEAK_TYPES.items()))
_LEAK_ARROW_SCHEMA = pa.schema(
    (name, pa.int64() if dtype == "bigint" else pa.float64())
    for name, dtype in _LEAK_TYPES.items()
)


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for deciding whether a document leaks a benchmark item.

    A passage must reach ``min_bm25_share`` for one of the item's segments. An item word then
    matches if it is part of an n-gram of length ``run_words`` that occurs near such a passage; a
    shorter question or answer must match in full. The item leaks if at least ``min_overlap`` of its
    question or answer matches, and the matches total at least ``min_words`` or cover the whole item.
    """

    min_bm25_share: float = 0.5
    run_words: int = 5
    min_overlap: float = 0.5
    min_words: int = 10


@dataclass(frozen=True)
class _Shard:
    """An index over a subset of items, with each item's id and question and answer word hashes."""

    index: BlockMaxIndex
    item_of_segment: np.ndarray
    items: list[tuple[int | None, np.ndarray, np.ndarray]]


def find_leaks(
    documents: DataFrame,
    items: DataFrame,
    question: str = "question",
    answer: str | None = None,
    rule: LeakRule = LeakRule(),
    text: str = "text",
    shard_words: int = 1 << 20,
) -> DataFrame:
    """Return one row per document row and leaked benchmark item (``item_id``).

    The columns are ``doc_id``, ``text_hash``, ``item_id``, the highest ``bm25_share``, the matched
    fractions ``question_overlap`` and ``answer_overlap`` (null if that field has no words), and the
    matched span in code points, from ``start`` to ``stop`` (exclusive). Null texts, questions and
    answers are treated as empty, and values without words never match. Items are deduplicated.

    The index is broadcast in shards of about ``shard_words`` words, with one scan of the documents
    per shard. Term statistics cover all items, so the result does not depend on the sharding.
    """
    if not 0 < rule.min_bm25_share <= 1:
        raise ValueError("min_bm25_share must be above 0 and at most 1")
    spark = documents.sparkSession
    texts_df = documents.select(
        F.col("doc_id").cast("bigint"), text_or_empty(text).alias("text")
    ).withColumn("text_hash", F.xxhash64("text"))
    tokenized_df = store(_hash_item_words(items, question, answer))
    postings_df = store(_build_postings(tokenized_df))
    leak_dfs = [spark.createDataFrame(_LEAK_ARROW_SCHEMA.empty_table())]
    for min_bucket, max_bucket in _plan_shard_ranges(tokenized_df, shard_words):
        in_shard = F.col("bucket").between(min_bucket, max_bucket)
        shard = _load_shard(tokenized_df.filter(in_shard), postings_df.filter(in_shard))
        leak_dfs.append(_search_shard(texts_df, shard, rule))
    return reduce(DataFrame.unionByName, leak_dfs)


def with_contamination(
    documents: DataFrame, leaks: DataFrame, text: str = "text"
) -> DataFrame:
    """Add ``contaminated``, the sorted leaked ``item_ids`` and their max ``overlap`` (0 if none)."""
    doc_leaks_df = store(
        leaks.groupBy("doc_id", "text_hash").agg(
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
            F.max(F.greatest("question_overlap", "answer_overlap")).alias("overlap"),
        )
    )
    keyed_df = documents.select(
        F.struct("*").alias("row"),
        "doc_id",
        F.xxhash64(text_or_empty(text)).alias("text_hash"),
    )
    contamination = F.struct(
        F.col("overlap").isNotNull().alias("contaminated"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.coalesce("overlap", F.lit(0.0)).alias("overlap"),
    )
    joined_df = join_lookup(keyed_df, doc_leaks_df, ["doc_id", "text_hash"])
    return unpack_row(joined_df.select("row", contamination.alias("added")))


def _hash_item_words(items: DataFrame, question: str, answer: str | None) -> DataFrame:
    def hash_words(texts: pa.Array) -> pa.Array:
        characters = Characters.of(texts)
        words = characters.words()
        return list_array(characters.hashes(words).view(np.int64), words.counts)

    hash_words_udf = text_udf(hash_words, "array<bigint>")
    return (
        items.select(
            F.col("item_id").cast("bigint"),
            hash_words_udf(text_or_empty(question)).alias("question"),
            hash_words_udf(text_or_empty(answer) if answer else F.lit("")).alias(
                "answer"
            ),
        )
        .distinct()
        .withColumn(
            "item", F.xxhash64("item_id", F.size("question"), "question", "answer")
        )
        .withColumn("bucket", F.pmod("item", F.lit(_NUM_BUCKETS)))
    )


def _build_postings(tokenized_df: DataFrame) -> DataFrame:
    """Build postings for each item's distinct segments; BM25 weights sum to 1 per segment."""
    num_words = F.size("words").cast("bigint")
    num_parts = F.ceil(num_words / SEGMENT_WORDS)
    start, stop = (
        F.floor((F.col("part") + n) * num_words / num_parts).cast("int") for n in (0, 1)
    )
    segments_df = (
        tokenized_df.select(
            "bucket", "item", F.explode(F.array("question", "answer")).alias("words")
        )
        .filter(num_words > 0)
        .withColumn("part", F.explode(F.sequence(F.lit(0), num_parts - 1)))
        .select(
            "bucket", "item", F.slice("words", start + 1, stop - start).alias("words")
        )
        .distinct()
        .withColumns(
            {"segment": F.xxhash64("item", "words"), "length": F.size("words")}
        )
    )
    num_segments, mean_length = segments_df.agg(F.count("*"), F.avg("length")).first()
    terms_df = (
        segments_df.withColumn("term", F.explode("words"))
        .groupBy("bucket", "item", "segment", "length", "term")
        .agg(F.count("*").alias("repeats"))
    )
    idf = F.log1p((num_segments - F.count("*") + 0.5) / (F.count("*") + 0.5)).alias(
        "rarity"
    )
    length_norm = K1 * (1 - B + B * F.col("length") / (mean_length or 1.0))
    weight = (
        F.col("rarity") * F.col("repeats") * (K1 + 1) / (F.col("repeats") + length_norm)
    )
    return join_lookup(
        terms_df, terms_df.groupBy("term").agg(idf), ["term"]
    ).withColumn("weight", weight / F.sum(weight).over(Window.partitionBy("segment")))


def _plan_shard_ranges(
    tokenized_df: DataFrame, shard_words: int
) -> list[tuple[int, int]]:
    """Pack buckets into ranges of at most ``shard_words`` words; oversized buckets get their own."""
    word_count = F.sum(F.size("question") + F.size("answer")).alias("words")
    shards, remaining = [], 0
    for bucket, size in sorted(
        tokenized_df.groupBy("bucket").agg(word_count).filter("words > 0").collect()
    ):
        if size > remaining:
            shards.append((bucket, bucket))
            remaining = shard_words
        shards[-1], remaining = (shards[-1][0], bucket), remaining - size
    return shards


def _load_shard(tokenized_df: DataFrame, postings_df: DataFrame) -> _Shard:
    items = tokenized_df.toArrow().sort_by("item")
    # Segments of similar length have similar weights, so sorting keeps block-max bounds tight.
    postings = postings_df.select(
        "item", "segment", "length", "term", "weight"
    ).toArrow()
    postings = postings.sort_by([("length", "ascending"), ("segment", "ascending")])
    item, segment, _, term, weight = (col.to_numpy() for col in postings.columns)
    starts = run_starts(segment)
    questions = items["question"].to_numpy()
    answers = items["answer"].to_numpy()
    return _Shard(
        BlockMaxIndex(
            term, parent_indices(np.diff(starts, append=len(segment))), weight
        ),
        np.searchsorted(items["item"].to_numpy(), item[starts]),
        list(zip(items["item_id"].to_pylist(), questions, answers)),
    )


def _search_shard(texts_df: DataFrame, shard: _Shard, rule: LeakRule) -> DataFrame:
    shard_bc = texts_df.sparkSession.sparkContext.broadcast(shard)

    def search_partition(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            if leaks := _find_batch_leaks(batch, shard_bc.value, rule):
                yield pa.RecordBatch.from_pylist(leaks, _LEAK_ARROW_SCHEMA)

    leaks_df = store(map_batches(texts_df, search_partition, _LEAK_SCHEMA))
    shard_bc.destroy()
    return leaks_df


def _find_batch_leaks(
    batch: pa.RecordBatch, shard: _Shard, rule: LeakRule
) -> list[dict]:
    characters = Characters.of(batch["text"])
    words = characters.words()
    hashes = characters.hashes(words).view(np.int64)
    offsets = lengths_to_offsets(words.counts)
    leaks = []
    for (row, item), hits in _retrieve(
        hashes, words.counts, shard, rule.min_bm25_share
    ).items():
        item_id, *fields = shard.items[item]
        item_length = sum(map(len, fields))
        positions = offsets[row] + _context_positions(
            sorted(hits), item_length, words.counts[row]
        )
        match_counts, matches = zip(
            *(
                _match_word_runs(field, hashes[positions], rule.run_words)
                for field in fields
            )
        )
        overlaps = [
            count / len(field) if len(field) else None
            for count, field in zip(match_counts, fields)
        ]
        has_min_words = sum(match_counts) >= min(rule.min_words, item_length)
        if (
            has_min_words
            and max(overlap or 0 for overlap in overlaps) >= rule.min_overlap
        ):
            match_positions = positions[sorted(set().union(*matches))]
            text_start = characters.bounds[row] + 1
            values = (
                batch["doc_id"][row].as_py(),
                batch["text_hash"][row].as_py(),
                item_id,
                round(max(hits.values()), 9),
                *overlaps,
                int(words.starts[match_positions[0]] - text_start),
                int(words.stops[match_positions[-1]] - text_start),
            )
            leaks.append(dict(zip(_LEAK_TYPES, values)))
    return leaks


def _retrieve(
    hashes: np.ndarray, word_counts: np.ndarray, shard: _Shard, threshold: float
) -> dict[tuple[int, int], dict[int, float]]:
    """Map each candidate (text, item) pair to its passage scores, keyed by starting word index."""
    passage_counts = -(-word_counts // PASSAGE_STRIDE)
    row = parent_indices(passage_counts)
    start_word = (
        concat_ranges(np.zeros_like(passage_counts), passage_counts) * PASSAGE_STRIDE
    )
    text_start = lengths_to_offsets(word_counts)[row]
    end_word = np.minimum(start_word + PASSAGE_STRIDE + SEGMENT_WORDS, word_counts[row])

    term_ids = shard.index.terms.get_indexer(hashes)
    indexed = np.flatnonzero(term_ids >= 0)
    start, stop = (
        np.searchsorted(indexed, text_start + pos) for pos in (start_word, end_word)
    )
    pairs = (
        parent_indices(stop - start) << 32
        | term_ids[indexed][concat_ranges(start, stop - start)]
    )
    pairs.sort()
    pairs = pairs[run_starts(pairs)]
    query_offsets = np.searchsorted(pairs, np.arange(len(row) + 1) << 32)

    hits = defaultdict(dict)
    # Allow for rounding error in the normalized weights so a full segment match always passes.
    results = shard.index.search(
        pairs & 0xFFFFFFFF, query_offsets, threshold * (1 - 1e-9)
    )
    for passage, segment, scores in results:
        columns = (
            row[passage],
            shard.item_of_segment[segment],
            start_word[passage],
            scores,
        )
        for text_idx, item, word_idx, score in zip(*(col.tolist() for col in columns)):
            hits[text_idx, item][word_idx] = max(
                score, hits[text_idx, item].get(word_idx, 0.0)
            )
    return hits


def _context_positions(
    passage_starts: list[int], radius: int, num_words: int
) -> np.ndarray:
    """Return the positions of a text's words within ``radius`` words of the given passages."""
    stops = np.minimum(
        np.array(passage_starts) + PASSAGE_STRIDE + SEGMENT_WORDS + radius, num_words
    )
    starts = np.maximum(np.array(passage_starts) - radius, [0, *stops[:-1]])
    return concat_ranges(starts, stops - starts)


def _match_word_runs(
    item_words: np.ndarray, doc_words: np.ndarray, ngram_size: int
) -> tuple[int, set[int]]:
    """Return the number of item words in shared n-grams and the matching ``doc_words`` positions."""
    length = min(ngram_size, len(item_words))
    item_ngrams, doc_ngrams = (
        list(zip(*(arr[n:].tolist() for n in range(length))))
        for arr in (item_words, doc_words)
    )
    common = set(item_ngrams).intersection(doc_ngrams)

    def find_positions(ngrams: list[tuple]) -> set[int]:
        return {
            i + n
            for i, ngram in enumerate(ngrams)
            if ngram in common
            for n in range(length)
        }

    return (
        (len(find_positions(item_ngrams)), find_positions(doc_ngrams))
        if common
        else (0, set())
    )
