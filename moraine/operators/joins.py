"""Skew-tolerant joins for data in which one key accounts for a large share of the rows.

Spark broadcasts a side only if it fits within the session's threshold. The only broadcast hint is for a fixed-size
Bloom filter, which avoids shuffling all of a large table when the other side exceeds that threshold.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from moraine.operators.sizing import is_broadcastable, get_shuffle_partitions
from moraine.operators.sketches import MIN_SHARE, estimate_frequent_values

# Target number of salt buckets per task. Using several smooths out uneven hash partitioning.
SALTS_PER_TASK = 4

# Maximum Bloom filter size in 64-bit words, about 50 MB when broadcast. The false positive rate is about 1% at five
# million keys. More keys raise that rate, which affects performance but never correctness.
BLOOM_WORDS = 2**20
_BLOOM_BITS_PER_KEY = 4


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Map the hash of each key too frequent for one task (a few thousand at most) to its number of salt buckets."""
    total_buckets = SALTS_PER_TASK * get_shuffle_partitions(rows.sparkSession)
    key_hashes = rows.selectExpr("true AS everything", f"{_key_hash(keys)} AS key_hash")
    frequent_keys = estimate_frequent_values(
        key_hashes, ["everything"], "key_hash", max(1 / total_buckets, MIN_SHARE)
    )
    return {
        key.value: ceil(total_buckets * key.estimate / key.total)
        for key in frequent_keys.collect()
    }


def salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str,
    *,
    hot: Mapping[int, int],
    salt_by: str,
) -> DataFrame:
    """Join with each hot key's fact rows split across salt buckets and its dimension rows replicated to each bucket.

    The salt is a hash of the ``salt_by`` column, so bucket assignment is deterministic across task retries.
    """
    salted_facts, replicated_dimension, salt_cols = _add_salt(
        facts, dimension, keys, hot, salt_by, "_salt"
    )
    return salted_facts.join(replicated_dimension, [*keys, *salt_cols], how).drop(
        *salt_cols
    )


def grid_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    *,
    hot: tuple[Mapping[int, int], Mapping[int, int]],
    salt_by: tuple[str, str],
) -> DataFrame:
    """Inner-join like :func:`salted_join`, allowing skew on either side. Keys hot on both sides are salted on both."""
    left, right, left_salt_cols = _add_salt(
        left, right, keys, hot[0], salt_by[0], "_row"
    )
    right, left, right_salt_cols = _add_salt(
        right, left, keys, hot[1], salt_by[1], "_column"
    )
    return left.join(right, [*keys, *left_salt_cols, *right_salt_cols]).drop(
        *left_salt_cols, *right_salt_cols
    )


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str,
    *,
    salt_by: str,
    keyed_like: DataFrame | None = None,
) -> DataFrame:
    """Join facts to a dimension with few rows per key (left, inner, semi or anti), handling key skew.

    If either side is small, Spark broadcasts it or the shuffle is cheap. Otherwise hot keys, including null,
    are salted on ``salt_by``, which should vary within a key. If ``facts`` is expensive to compute, pass a table
    with a similar key distribution as ``keyed_like`` to detect hot keys from it instead.
    """
    key_source = facts if keyed_like is None else keyed_like
    hot_keys = (
        {}
        if is_broadcastable(dimension) or is_broadcastable(key_source)
        else find_hot_keys(key_source, keys)
    )
    return salted_join(facts, dimension, keys, how, hot=hot_keys, salt_by=salt_by)


def bloom_prefilter(
    rows: DataFrame, wanted: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep rows whose key may be in ``wanted``, without shuffling them. An exact join must remove false positives."""
    return _bloom_join(rows, wanted.select(*keys), "left_semi")


def prefilter(rows: DataFrame, wanted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Apply :func:`bloom_prefilter`, or return all rows if either side is small enough to make the exact join cheap."""
    return (
        rows
        if is_broadcastable(wanted.select(*keys)) or is_broadcastable(rows)
        else bloom_prefilter(rows, wanted, keys)
    )


def narrow(rows: DataFrame, wanted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key is in ``wanted``.

    Use before an outer or anti join to avoid shuffling all of a large table. Spark broadcasts a small batch's keys;
    for a larger batch, only rows that pass a Bloom filter of its keys reach the join.
    """
    return prefilter(rows, wanted, keys).join(
        wanted.select(*keys), list(keys), "left_semi"
    )


def sparse_anti_join(
    rows: DataFrame, exclusions: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Anti-join a large DataFrame against a smaller set of ``exclusions``, using null-safe equality.

    If the excluded keys are too large to broadcast, ``rows`` is scanned twice and only candidate matches are shuffled.
    """
    return _sparse_join(rows, exclusions.select(*keys), keys, "left_anti")


def sparse_left_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join a ``lookup`` that few rows match. Key matching and shuffling follow :func:`sparse_anti_join`."""
    return _sparse_join(rows, lookup, keys, "left")


def exclude_existing_keys(
    rows: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop rows whose key is in ``existing``. Expects one row per key and shuffles each side at most once."""
    filter_fn = narrow if is_broadcastable(rows.select(*keys)) else prefilter
    return rows.join(
        filter_fn(existing.select(*keys), rows, keys), list(keys), "left_anti"
    )


def _sparse_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe left or anti join, letting rows that cannot match bypass it."""
    key_aliases = {key: f"_other_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]

    def join_exact(df: DataFrame) -> DataFrame:
        return df.join(
            lookup.withColumnsRenamed(key_aliases), join_conditions, how
        ).drop(*key_aliases.values())

    if is_broadcastable(lookup) or is_broadcastable(rows):
        return join_exact(rows)
    unmatched, candidates = (
        _bloom_join(rows, lookup.select(*keys), join_type)
        for join_type in ("left_anti", "left_semi")
    )
    return union_all([unmatched, join_exact(candidates)])


def _bloom_join(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Semi- or anti-join rows against a blocked Bloom filter (a few bits of one word per key) without shuffling them."""
    # Equal numbers of different types hash differently, so cast both sides to their common type first.
    common_schema = rows.select(*keys.columns).union(keys).schema
    key_hash = xxhash64(
        *(col(field.name).cast(field.dataType) for field in common_schema)
    )
    word_index = pmod(shiftright(key_hash, 6 * _BLOOM_BITS_PER_KEY), lit(BLOOM_WORDS))
    bit_positions = (
        shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BLOOM_BITS_PER_KEY)
    )
    bit_masks = (
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in bit_positions
    )
    key_mask = reduce(lambda mask, bit: mask.bitwiseOR(bit), bit_masks)
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        bit_or(key_mask).alias("_bits")
    )
    return rows.join(
        broadcast(bloom_filter),
        (word_index == col("_word")) & (key_mask.bitwiseAND(col("_bits")) == key_mask),
        how,
    )


def _add_salt(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    hot: Mapping[int, int],
    salt_by: str,
    salt_col: str,
) -> tuple[DataFrame, DataFrame, list[str]]:
    if not hot:
        return facts, dimension, []
    key_hash = _key_hash(keys)
    hot_hashes = ", ".join(f"{key}L" for key in hot)
    bucket_counts = f"map_from_arrays(array({hot_hashes}), array({', '.join(map(str, hot.values()))}))"
    num_buckets = f"IF({key_hash} IN ({hot_hashes}), {bucket_counts}[{key_hash}], 1)"
    salted_facts = facts.selectExpr(
        "*", f"pmod(hash({salt_by}), {num_buckets}) AS {salt_col}"
    )
    return (
        salted_facts,
        dimension.selectExpr(
            "*", f"explode(sequence(0, {num_buckets} - 1)) AS {salt_col}"
        ),
        [salt_col],
    )


def _key_hash(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(keys)})"
