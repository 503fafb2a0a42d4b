"""Join helpers that handle data skew and minimize shuffling."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr

from pileon.operators.id_ranges import compute_id_ranges
from pileon.session import materialize

_LANES_PER_PARTITION = 4
_MAX_HOT_KEYS = 1000
_SAMPLE_BYTES_PER_PARTITION = 2**19
_SIEVE_WORDS = 2**21
_SIEVE_USEFUL_KEYS = 64 * _SIEVE_WORDS
_MAX_ID_RANGES = 32
_MAX_BROADCAST_IDS = 2**21


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the total size of the distinct inputs in the plan of `rows`. Unknown sizes count as very large."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    inputs = {
        leaf.semanticHash(): leaf for leaf in map(leaves.apply, range(leaves.size()))
    }
    return sum(int(str(leaf.stats().sizeInBytes())) for leaf in inputs.values())


def _get_broadcast_threshold(rows: DataFrame) -> int:
    return (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _key_hash_expr(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(keys)})"


def can_broadcast(lookup: DataFrame) -> bool:
    """Whether even the inputs of `lookup`, taken whole, are within `spark.sql.autoBroadcastJoinThreshold`."""
    return estimate_input_bytes(lookup) <= _get_broadcast_threshold(lookup)


def materialize_if_large(lookup: DataFrame) -> DataFrame:
    """Materialize a lookup derived from large inputs, so that it is computed once and its actual size is known."""
    is_table = lookup._jdf.queryExecution().analyzed().children().isEmpty()
    return lookup if is_table or can_broadcast(lookup) else materialize(lookup)


def sample_for_skew(rows: DataFrame) -> DataFrame:
    """Sample enough of `rows` to detect hot keys. The sample affects only partitioning, never the join result."""
    fraction = (
        _SAMPLE_BYTES_PER_PARTITION
        * _get_shuffle_partitions(rows)
        / max(estimate_input_bytes(rows), 1)
    )
    return rows if fraction >= 1 else rows.sample(max(fraction, 0.001), seed=0)


def find_hot_keys(sample: DataFrame, key_hash: str) -> dict[int, int]:
    """Map the hash of each key that would overload a task to the number of salt buckets it needs.

    Only the `_MAX_HOT_KEYS` most frequent keys are considered. Any other key accounts for under 0.1% of the rows and
    is left to Spark's adaptive skew join.
    """
    num_partitions = _get_shuffle_partitions(sample)
    counts_with_total = (
        sample.selectExpr(f"explode(array({key_hash}, NULL)) AS hash")
        .groupBy("hash")
        .count()
    )
    counts = dict(
        counts_with_total.orderBy(desc("count"), "hash").take(
            1 + min(2 * num_partitions, _MAX_HOT_KEYS)
        )
    )
    rows_per_task = counts.pop(None, 0) / num_partitions
    return {
        key: math.ceil(_LANES_PER_PARTITION * n / rows_per_task)
        for key, n in counts.items()
        if n > rows_per_task / 2
    }


def _require_same_types(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> None:
    if any(left.schema[name].dataType != right.schema[name].dataType for name in keys):
        raise TypeError(
            f"{', '.join(keys)} must have the same type on both sides, or equal keys would hash apart"
        )


def bloom_filter_rows(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str], *, rejects: bool = False
) -> DataFrame:
    """Filter `rows`, without shuffling them, to those whose keys may be in `keys_df`. With `rejects`, return the rest.

    The keys are hashed into a Bloom filter of at most `_SIEVE_WORDS` 64-bit words, which bounds the broadcast size.
    There are no false negatives. The false positive rate is about 1 in 130 for a million keys and grows with more.
    """
    _require_same_types(rows, keys_df, keys)
    word = f"pmod({_key_hash_expr(keys)}, {_SIEVE_WORDS})"
    bit = f"int(shiftrightunsigned({_key_hash_expr(keys)}, 58))"
    bitmap = keys_df.groupBy(expr(f"{word} AS _word")).agg(
        expr(f"bit_or(shiftleft(1L, {bit})) AS _bits")
    )
    is_set = expr(f"_word = {word} AND bit_get(_bits, {bit}) = 1")
    return rows.join(broadcast(bitmap), is_set, "left_anti" if rejects else "left_semi")


def exclude_keys(
    rows: DataFrame, excluded: DataFrame, key: list[str], num_excluded: float
) -> DataFrame:
    """Anti-join `rows` against `excluded` when few matches are expected, shuffling only the rows that may match.

    Up to `_MAX_BROADCAST_IDS` bigint ids are broadcast directly: they take no more space than a Bloom filter and avoid
    the second scan of `rows` that it requires.
    """
    keys_df = excluded.selectExpr(*key)
    is_small_id_set = [dtype for _, dtype in keys_df.dtypes] == [
        "bigint"
    ] and num_excluded <= _MAX_BROADCAST_IDS
    if is_small_id_set or can_broadcast(keys_df):
        return rows.join(broadcast(keys_df), key, "left_anti")
    false_positives = bloom_filter_rows(rows, keys_df, key).join(
        keys_df, key, "left_anti"
    )
    return false_positives.unionByName(
        bloom_filter_rows(rows, keys_df, key, rejects=True)
    )


def prefilter_by_ids(
    rows: DataFrame, ids_df: DataFrame, column: str, num_ids: int
) -> DataFrame:
    """Filter `rows`, without shuffling them, to those whose id may be in `ids_df`. There are no false negatives.

    Small id sets are broadcast directly and larger ones use `bloom_filter_rows`. If `num_ids` is too large for the
    Bloom filter to be selective, `rows` is returned unfiltered.
    """
    if num_ids <= _MAX_BROADCAST_IDS:
        broadcast_ids = broadcast(ids_df.selectExpr(f"{column} AS _wanted"))
        return rows.join(broadcast_ids, expr(f"{column} = _wanted"), "left_semi")
    return (
        bloom_filter_rows(rows, ids_df, [column])
        if num_ids < _SIEVE_USEFUL_KEYS
        else rows
    )


def build_id_filter(
    ids_df: DataFrame, column: str = "status_id"
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that filters a table to the rows whose id may be in `ids_df`, with no false negatives.

    The ids are covered by a few range predicates that are pushed down to the Parquet reader, so files and row groups
    outside those ranges are skipped. `prefilter_by_ids` then filters the remaining rows.
    """
    ranges, num_ids = compute_id_ranges(ids_df, column)
    range_predicate = ranges.widened(_MAX_ID_RANGES).holds(column)
    return lambda rows: prefilter_by_ids(
        rows.where(range_predicate), ids_df, column, num_ids
    )


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    key: str | Sequence[str],
    how: str = "inner",
    *,
    spread_by: str,
    nulls_match: bool = False,
    few_match: bool = False,
    sample: DataFrame | None = None,
) -> DataFrame:
    """Join `rows`, whose join key may be skewed, to a `lookup` with one or a few rows per key.

    The lookup is broadcast if it is small enough; one derived from large inputs is materialized first to get its size.
    Otherwise the rows of each hot key are salted with a hash of `spread_by`, and only that key's lookup rows are
    replicated across its salt buckets. The bucket counts are fixed before the join starts, so a partition recomputed
    after an executor failure has the same contents.

    Args:
        how: inner, left, left_semi or left_anti.
        nulls_match: whether to compare keys with null-safe equality.
        few_match: whether most rows are expected to have no match. A Bloom filter then lets them bypass the shuffle.
        sample: data to use for hot key detection if `rows` is expensive to compute: the result of `sample_for_skew` on
            a cheaper table with a similar key distribution.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be joined as {how!r}")
    keys = [key] if isinstance(key, str) else list(key)
    _require_same_types(rows, lookup, keys)
    if few_match or _get_broadcast_threshold(lookup) > 0:
        lookup = materialize_if_large(lookup)
    if can_broadcast(lookup):
        return _join(rows, broadcast(lookup), keys, how, nulls_match)

    hot_keys = find_hot_keys(
        sample_for_skew(rows) if sample is None else sample, _key_hash_expr(keys)
    )
    use_bloom_filter = few_match and lookup.count() < _SIEVE_USEFUL_KEYS
    rows_to_join = bloom_filter_rows(rows, lookup, keys) if use_bloom_filter else rows
    if hot_keys:
        salted_rows, salted_lookup = _salt_join_inputs(
            rows_to_join, lookup, _key_hash_expr(keys), hot_keys, spread_by
        )
        joined = _join(
            salted_rows, salted_lookup, [*keys, "_lane"], how, nulls_match
        ).drop("_lane")
    else:
        joined = _join(rows_to_join, lookup, keys, how, nulls_match)
    if use_bloom_filter and how in ("left", "left_anti"):
        return joined.unionByName(
            bloom_filter_rows(rows, lookup, keys, rejects=True),
            allowMissingColumns=True,
        )
    return joined


def _salt_join_inputs(
    rows: DataFrame,
    lookup: DataFrame,
    key_hash: str,
    hot_keys: dict[int, int],
    spread_by: str,
) -> tuple[DataFrame, DataFrame]:
    """Assign each row a salt (`_lane`) and replicate each lookup row for every salt of its key."""
    hashes = ", ".join(f"{value}L" for value in hot_keys)
    salt_counts = f"map_from_arrays(array({hashes}), array({', '.join(map(str, hot_keys.values()))}))"
    num_salts = f"if({key_hash} IN ({hashes}), {salt_counts}[{key_hash}], 1)"
    salted_rows = rows.selectExpr(
        "*", f"int(pmod(xxhash64({spread_by}), {num_salts})) AS _lane"
    )
    return salted_rows, lookup.selectExpr(
        "*", f"explode(sequence(0, {num_salts} - 1)) AS _lane"
    )


def _join(
    left: DataFrame, right: DataFrame, keys: list[str], how: str, nulls_match: bool
) -> DataFrame:
    if not nulls_match:
        return left.join(right, keys, how)
    right_aliases = {name: f"_right_{name}" for name in keys}
    condition = " AND ".join(
        f"{name} <=> {alias}" for name, alias in right_aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(right_aliases), expr(condition), how
    ).drop(*right_aliases.values())
