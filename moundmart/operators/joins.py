"""Joins for skewed keys and for inputs of very different sizes.

Adaptive query execution (AQE) splits skewed join partitions, but only if both inputs come directly
from a shuffle and no downstream step relies on the join's partitioning. An input that was just
grouped by the join key silently disables this, so `skew_join` hides the key's partitioning from
the planner before and after the join.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moundmart.functions.times import to_timestamp_literal
from moundmart.operators.sieve import (
    are_hash_compatible,
    build_bloom_filter,
    split,
    split_by_keys,
)
from moundmart.operators.sizes import broadcast_if_small
from moundmart.sources.folders import materialize


def _mask_key_from_planner(key: str) -> str:
    """Wrap the key in a no-op expression that the planner does not recognise as the key."""
    return f"greatest({key}, {key})"


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    null_safe: Collection[str] = (),
    where: Column | None = None,
) -> DataFrame:
    """Join a possibly skewed `left` to `right` using an inner, left, semi or anti join.

    The join keys in `on` have the same names on both sides and appear once in the output. Keys in
    `null_safe` use null-safe equality. `where` is an additional join condition. No hint is set:
    Spark broadcasts `right` if it is below the session's threshold, and shuffles it otherwise.
    """
    masked_keys = (f"{_mask_key_from_planner(key)} AS other_{key}" for key in on)
    right = right.selectExpr(*masked_keys, f"* EXCEPT ({', '.join(on)})")
    keys_match = F.expr(
        " AND ".join(f"{k} {'<=>' if k in null_safe else '='} other_{k}" for k in on)
    )
    joined = left.join(right, keys_match if where is None else keys_match & where, how)
    return joined.drop(*(f"other_{key}" for key in on)).withColumn(
        on[0], F.expr(_mask_key_from_planner(on[0]))
    )


def sparse_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    null_safe: Collection[str] = (),
) -> DataFrame:
    """Run `skew_join` on file-backed inputs with few matches, pruning `left` before the shuffle."""
    candidates, unmatched = split_by_keys(left, right.select(*on))
    joined = skew_join(candidates, right, on, how, null_safe)
    if how in ("left", "left_anti"):
        return joined.unionByName(unmatched, allowMissingColumns=True)
    return joined


def matching(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi join `df` to `keys` on all columns of `keys`, using null-safe equality."""
    return skew_join(
        df, keys.distinct(), keys.columns, "left_semi", null_safe=keys.columns
    )


def filter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter a large table like `matching`, broadcasting small key sets to avoid a shuffle.

    For timestamp keys, the scan also skips files that end before the earliest key.
    """
    keys = materialize(keys.distinct())
    df = _filter_from_min_timestamp(df, keys)
    on = keys.columns
    return skew_join(df, broadcast_if_small(keys), on, "left_semi", null_safe=on)


def prefilter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return a superset of `filter_by_keys` without shuffling `df`, for any number of keys."""
    df = _filter_from_min_timestamp(df, keys)
    if are_hash_compatible(df, keys):
        df, _ = split(df, keys.columns, materialize(build_bloom_filter(keys)))
    return df


def _filter_from_min_timestamp(df: DataFrame, keys: DataFrame) -> DataFrame:
    for name, dtype in keys.dtypes:
        if dtype == "timestamp_ntz":
            min_timestamp = keys.select(F.min(name)).first()[0]
            df = df.filter(
                F.isnull(name) | (F.col(name) >= to_timestamp_literal(min_timestamp))
            )
    return df
