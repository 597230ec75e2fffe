"""Lookup joins for large DataFrames with potentially skewed join keys."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sales_margin.session import fits_broadcast
from sales_margin.sources.scratch import store

# Limits on the number and size of the hot keys broadcast from a large lookup.
FREQUENT_KEYS = 100_000
MAX_HOT_KEY_BYTES = 128
SKEW_SAMPLE_ROWS = 1_000_000
# Bloom filter size in 64-bit words. The size is fixed, so more keys mean more false positives.
FILTER_WORDS = 1 << 19


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: Mapping[str, str] | Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join ``df`` to a lookup using null-safe equality, and drop the lookup's key columns.

    ``on`` lists the join keys, or maps each key in ``df`` to its name in ``lookup``.

    Lookups grow with the data, so there is no broadcast hint: Spark broadcasts one only when its
    size is below the session's threshold. Above that, adaptive query execution (AQE) splits skewed
    partitions across tasks. This requires that each side has its own shuffle and that no later
    step relies on the join's partitioning. Null-safe keys ensure both, because they are hashed
    differently from the keys of any grouping before or after the join.
    """
    key_map = _normalize_join_keys(on)
    aliases = {name: f"_lookup_{name}" for name in key_map.values()}
    condition = [
        F.col(key).eqNullSafe(F.col(aliases[name])) for key, name in key_map.items()
    ]
    return df.join(lookup.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def join_skewed(
    df: DataFrame,
    lookup: DataFrame,
    on: Mapping[str, str] | Sequence[str],
    like: DataFrame | None,
) -> DataFrame:
    """Run a left ``join_lookup`` on a lookup with unique keys, without shuffling hot-key rows.

    If the lookup is too large to broadcast, its hot-key entries are broadcast and only the other
    rows are shuffled. Hot keys are detected eagerly by sampling ``like``, which should be cheap to
    read and have a similar key distribution. The keys chosen do not affect the result, and without
    ``like`` detection is skipped. ``df`` is read twice and must be deterministic.
    """
    if like is None or df.isStreaming or fits_broadcast(lookup):
        return join_lookup(df, lookup, on)
    key_map = _normalize_join_keys(on)
    keys = list(key_map)
    hot_keys = store(_find_hot_keys(like, keys))
    reverse_key_map = dict(zip(key_map.values(), keys))
    hot_matches = join_lookup(
        lookup, F.broadcast(hot_keys), reverse_key_map, "left_semi"
    )
    hot_lookup = store(join_lookup(hot_keys, hot_matches, key_map))
    # An anti join would be pushed down below an upstream shuffle that both branches should reuse.
    flagged = join_lookup(
        df, F.broadcast(hot_keys.withColumn("_frequent", F.lit(True))), keys
    )
    cold_rows = flagged.filter(F.col("_frequent").isNull()).drop("_frequent")
    hot_joined = join_lookup(df, F.broadcast(hot_lookup), keys, "inner")
    # Spark keeps the aliases in a union's first branch. Re-aliasing lets both be planned alike.
    return hot_joined.toDF(*hot_joined.columns).union(
        join_lookup(cold_rows, lookup, key_map)
    )


def join_sparse(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run a left, inner or semi ``join_lookup``, minimizing the shuffle when few rows match.

    If the lookup is too large to broadcast, a Bloom filter is broadcast instead. It has no false
    negatives, and rows that pass it go through an exact join. Both sides must have the same key
    types and be deterministic, because they are read twice.
    """
    if fits_broadcast(lookup):
        return join_lookup(df, lookup, keys, how)
    word_index, bitmask = _get_bloom_filter_position(keys)
    bloom_filter = store(
        lookup.groupBy(word_index.alias("_word")).agg(F.bit_or(bitmask).alias("_bits"))
    )
    probed = df.join(F.broadcast(bloom_filter), word_index == F.col("_word"), "left")
    might_match = F.coalesce("_bits", F.lit(0)).bitwiseAND(bitmask) == bitmask
    candidates, unmatched = (
        probed.filter(condition).drop(*bloom_filter.columns)
        for condition in (might_match, ~might_match)
    )
    joined = join_lookup(candidates, lookup, keys, how)
    return (
        joined.unionByName(unmatched, allowMissingColumns=True)
        if how == "left"
        else joined
    )


def _normalize_join_keys(on: Mapping[str, str] | Sequence[str]) -> dict[str, str]:
    return dict(on) if isinstance(on, Mapping) else {key: key for key in on}


def _find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return (
        df.select(*keys)
        .sample(SKEW_SAMPLE_ROWS / max(df.count(), SKEW_SAMPLE_ROWS), seed=0)
        .filter(F.octet_length(F.concat_ws("", *keys)) <= MAX_HOT_KEY_BYTES)
        .groupBy(*keys)
        .agg(F.count("*").alias("_seen"))
        .orderBy(F.desc("_seen"))
        .limit(FREQUENT_KEYS)
        .drop("_seen")
    )


def _get_bloom_filter_position(keys: Sequence[str]) -> tuple[Column, Column]:
    """Return a key's Bloom filter word index and the mask of the two bits it sets in that word."""
    key_hash = F.xxhash64(*keys)
    one = F.lit(1).cast("bigint")
    first_bit, second_bit = (
        F.call_function(
            "shiftleft", one, F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        )
        for shift in (52, 58)
    )
    return F.pmod(key_hash, F.lit(FILTER_WORDS)), first_bit.bitwiseOR(second_bit)
