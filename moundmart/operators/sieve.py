"""Bloom filter pruning to avoid shuffling unaffected rows.

An upsert, delete or deduplication touches a fraction of a table's keys, but still too many to
broadcast. Spark's Bloom filter over those keys identifies rows that cannot match, which skip the
shuffle. The remaining rows go on to the exact join or window. The filter has a fixed size, so more
keys raise the false positive rate but never change the result.

The input is scanned once for each side of the split, so it should be file-backed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moundmart.operators.sizes import estimated_bytes

# Spark's default maximum Bloom filter size, 8 MB.
FILTER_KEYS, FILTER_BITS = 4_000_000, 64 << 20
# Up to this size, a full shuffle is faster than the extra scans.
SIEVE_ABOVE_BYTES = 8 << 20


def should_use_bloom_filter(df: DataFrame) -> bool:
    return estimated_bytes(df) > SIEVE_ABOVE_BYTES


def build_bloom_filter(keys: DataFrame) -> DataFrame:
    """Return a single-row DataFrame containing a Bloom filter of `keys`."""
    return _build_filter_from_hashes(
        keys.select(F.xxhash64(*keys.columns).alias("key_hash"))
    )


def split(
    df: DataFrame, key: Sequence[str], bloom: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible Bloom filter matches and definite misses. Null keys can match."""
    might_contain = _get_builtin_function(bloom.sparkSession, "BloomFilterMightContain")
    may_match = F.coalesce(
        might_contain(bloom.scalar(), F.xxhash64(*key)), F.lit(False)
    )
    return df.filter(may_match), df.filter(~may_match)


def are_hash_compatible(df: DataFrame, keys: DataFrame) -> bool:
    """Check that key column types match on both sides, so that equal keys have equal hashes."""
    return set(keys.dtypes) <= set(df.dtypes)


def split_by_keys(df: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows that may match `keys` and rows that definitely do not."""
    if should_use_bloom_filter(df) and are_hash_compatible(df, keys):
        return split(df, keys.columns, build_bloom_filter(keys))
    return df, df.limit(0)


def split_by_duplicate_keys(
    df: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose key may be duplicated and rows whose key is definitely unique."""
    counts = df.groupBy(F.xxhash64(*key).alias("key_hash")).count()
    return split(df, key, _build_filter_from_hashes(counts.filter("count > 1")))


def apply_to_duplicate_keys(
    df: DataFrame, key: Sequence[str], transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a per-key `transform`, which must leave rows with a unique key unchanged.

    Those rows can bypass it: only their key hash is shuffled, and added columns are null for them.
    """
    if not should_use_bloom_filter(df):
        return transform(df)
    possible_duplicates, unique_rows = split_by_duplicate_keys(df, key)
    return transform(possible_duplicates).unionByName(
        unique_rows, allowMissingColumns=True
    )


def _build_filter_from_hashes(hashes: DataFrame) -> DataFrame:
    bloom_filter_agg = _get_builtin_function(
        hashes.sparkSession, "aggregate.BloomFilterAggregate"
    )
    sizes = (F.lit(size).cast("long") for size in (FILTER_KEYS, FILTER_BITS))
    return hashes.select(bloom_filter_agg(F.col("key_hash"), *sizes).alias("bloom"))


def _get_builtin_function(spark: SparkSession, name: str) -> Callable[..., Column]:
    """Return a wrapper for a Catalyst expression that PySpark does not expose."""
    expr_utils = spark._jvm.org.apache.spark.sql.classic.ExpressionUtils
    expr_class = getattr(
        spark._jvm, f"org.apache.spark.sql.catalyst.expressions.{name}"
    )

    def wrapper(*args: Column) -> Column:
        expr = expr_class(*(expr_utils.expression(arg._jc) for arg in args))
        return Column(expr_utils.column(expr))

    return wrapper
