"""Pseudonymize a corpus by replacing PII with realistic surrogates.

Surrogates are derived from the entity and a secret key, so they are consistent across documents and
formatting variants without a lookup. Collision detection needs the full corpus: no two entities may
share a surrogate, and no surrogate may equal another entity's real value. The few that collide are
regenerated, as are names whose gender is inferred from other documents. Only these overrides are
joined back to the documents.
"""

from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sales_margin.functions.columns import column
from sales_margin.llm.arrays import struct_array
from sales_margin.llm.entities import PREFILTER_PATTERN, find_mentions
from sales_margin.llm.person_names import FEMALE, MALE, SURNAME
from sales_margin.llm.rows import text_or_empty, unpack_row
from sales_margin.llm.surrogate_forms import generate_surrogate, match_mention_format
from sales_margin.llm.tasks import Batches, batch_udf, map_batches
from sales_margin.operators.joins import join_lookup
from sales_margin.sources.scratch import store

_ENTITY_KEY = ["kind", "value"]
_MENTION_SCHEMA = pa.schema(
    [("row_key", pa.int64()), ("kind", pa.string()), ("value", pa.string())]
)
_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("stop", pa.int64())])
)
_REWRITE_SCHEMA = (
    "text string, entities array<struct<kind: string, start: bigint, stop: bigint>>"
)


def replace_entities(
    documents: DataFrame, key: bytes, text_col: str = "text"
) -> DataFrame:
    """Replace PII with surrogates and add ``entities``: their kind, start and stop in the new text.

    Covers person names, street, email and IP addresses, credentials, and phone, card, bank account
    and social security numbers. Text without PII, including null or empty text, is unchanged and
    has no entities. All rows are preserved, even those with a null or duplicate ``doc_id``.

    Anyone with the key can run a dictionary attack on the original values. Those values also remain
    in the shared scratch directory until the application ends.
    """
    if not key:
        raise ValueError("surrogates need a key")
    # Hash collisions on the join key are harmless: rows just receive extra, unused overrides.
    keyed_docs = documents.select(
        F.struct("*").alias("row"),
        F.xxhash64("doc_id", column(text_col)).alias("row_key"),
    )
    original_text = F.col("row")[text_col]
    keyed_texts = keyed_docs.select("row_key", original_text.alias("text"))
    mentions = store(
        map_batches(
            keyed_texts.withColumn("text", text_or_empty("text")),
            _extract_mentions,
            "row_key bigint, kind string, value string",
        )
    )
    overrides_df = store(_find_surrogate_overrides(mentions, key))
    rewrite_udf = batch_udf(
        lambda texts, overrides: _rewrite_texts(texts, overrides, key), _REWRITE_SCHEMA
    )
    rewritten = join_lookup(keyed_docs, overrides_df, ["row_key"]).select(
        "row", rewrite_udf(F.make_valid_utf8(original_text), "redraws").alias("new")
    )
    new_fields = F.struct(
        F.coalesce("new.text", original_text).alias(text_col), F.col("new.entities")
    )
    return unpack_row(rewritten.select("row", new_fields.alias("added")))


def assign_surrogates(mentions: DataFrame, key: bytes) -> DataFrame:
    """Return each distinct ``kind`` and ``value`` with its ``surrogate`` and ``attempt`` number.

    Within a kind, surrogates are unique and never equal a real value. Only given names may replace
    each other, since they come from a short list and are not identifying on their own.
    Collisions are resolved in favor of the earliest attempt, then the smallest value.
    """
    pending = entities = store(mentions.select(*_ENTITY_KEY).distinct())
    reserved = entities.filter(~F.col("kind").isin(FEMALE, MALE)).toDF(
        "kind", "surrogate"
    )
    assignments = []
    for attempt in count():
        generated = pending.withColumn("surrogate", _surrogate_column(key, attempt))
        # Reserved surrogates have a null value, so they sort ahead of any colliding candidate.
        rank = F.row_number().over(
            Window.partitionBy("kind", "surrogate").orderBy("value")
        )
        candidates = store(
            generated.unionByName(reserved, allowMissingColumns=True)
            .withColumn("granted", (rank == 1) & (F.col("surrogate") != F.col("value")))
            .filter(F.col("value").isNotNull())
        )
        accepted = candidates.filter("granted")
        assignments.append(
            accepted.select(*_ENTITY_KEY, "surrogate", F.lit(attempt).alias("attempt"))
        )
        reserved = reserved.unionByName(accepted.select("kind", "surrogate"))
        pending = candidates.filter(~F.col("granted")).select(*_ENTITY_KEY)
        if pending.isEmpty():
            break
    return reduce(DataFrame.unionByName, assignments)


def _find_surrogate_overrides(mentions: DataFrame, key: bytes) -> DataFrame:
    """Return, per ``row_key``, the entities whose surrogate depends on the rest of the corpus.

    "Ms" implies a gender but "Dr" does not. To map both mentions to the same person, a name with
    no gender is assigned its most frequent gender in other documents.
    """
    genders = store(
        mentions.filter(F.col("kind").isin(FEMALE, MALE))
        .groupBy("value")
        .agg(F.mode("kind", deterministic=True).alias("gender"))
        .withColumn("kind", F.lit(SURNAME))
    )
    resolved = join_lookup(mentions, genders, _ENTITY_KEY).withColumns(
        {"found_as": F.col("kind"), "kind": F.coalesce("gender", "kind")}
    )
    retried = (
        assign_surrogates(resolved, key).filter(F.col("attempt") > 0).drop("surrogate")
    )
    return (
        join_lookup(resolved, retried, _ENTITY_KEY)
        .filter(F.col("attempt").isNotNull() | F.col("gender").isNotNull())
        .fillna({"attempt": 0})
        .groupBy("row_key")
        .agg(
            F.collect_set(F.struct("found_as", *_ENTITY_KEY, "attempt")).alias(
                "redraws"
            )
        )
    )


def _surrogate_column(key: bytes, attempt: int) -> Column:
    def generate_batch(kinds: pa.Array, values: pa.Array) -> pa.Array:
        entities = zip(kinds.to_pylist(), values.to_pylist())
        return pa.array(
            [generate_surrogate(key, *entity, attempt) for entity in entities],
            pa.string(),
        )

    return batch_udf(generate_batch, "string")(*_ENTITY_KEY)


def _find_candidate_rows(texts: pa.Array) -> list[int]:
    """Return the indices of rows that match the entity prefilter."""
    mask = pc.match_substring_regex(texts, PREFILTER_PATTERN).fill_null(False)
    return np.flatnonzero(mask.to_numpy(zero_copy_only=False)).tolist()


def _extract_mentions(batches: Batches) -> Batches:
    for batch in batches:
        row_keys, texts = batch["row_key"].to_pylist(), batch["text"]
        mentions = {
            (row_keys[row], mention.kind, mention.value)
            for row in _find_candidate_rows(texts)
            for mention in find_mentions(texts[row].as_py())
        }
        if mentions:
            yield pa.record_batch(list(map(list, zip(*mentions))), _MENTION_SCHEMA)


def _rewrite_texts(texts: pa.Array, overrides: pa.Array, key: bytes) -> pa.Array:
    """Return each rewritten text (null if unchanged) and the spans of its surrogates."""
    new_texts = [None] * len(texts)
    spans = [[] for _ in range(len(texts))]
    for row in _find_candidate_rows(texts):
        original_text = texts[row].as_py()
        row_overrides = {
            (override["found_as"], override["value"]): (
                override["kind"],
                override["attempt"],
            )
            for override in overrides[row].as_py() or []
        }
        parts, cursor, shift = [], 0, 0
        for start, stop, detected_kind, value in find_mentions(original_text):
            kind, attempt = row_overrides.get(
                (detected_kind, value), (detected_kind, 0)
            )
            surrogate = generate_surrogate(key, kind, value, attempt)
            replacement = match_mention_format(
                original_text[start:stop], kind, surrogate
            )
            spans[row].append((kind, start + shift, start + shift + len(replacement)))
            parts += [original_text[cursor:start], replacement]
            cursor = stop
            shift = shift + len(replacement) - (stop - start)
        if parts:
            new_texts[row] = "".join([*parts, original_text[cursor:]])
    return struct_array(
        text=pa.array(new_texts, pa.string()), entities=pa.array(spans, _SPANS_TYPE)
    )
