"""DataFrame helpers for cleaning, filtering, sampling and tokenizing documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moundmart.operators.sizes import materialize_for_join, spread

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", order_col: str = "text"
) -> DataFrame:
    """Keep the row with the maximum `order_col` for each non-null key, preserving all columns.

    The duplicate check reads only the keys, so full rows are shuffled only if duplicates exist.
    """
    df = df.filter(F.isnotnull(key))
    if df.groupBy(key).count().filter("count > 1").isEmpty():
        return df
    struct_df = df.select(key, order_col, F.struct("*").alias("row"))
    max_row = F.max_by("row", F.struct(order_col, F.col("row").cast("string")))
    return struct_df.groupBy(key).agg(max_row.alias("row")).select("row.*")


def prepare_corpus(docs: DataFrame) -> DataFrame:
    """Normalize operator input to a unique `doc_id` and a valid, non-null `text`."""
    docs = deduplicate_by_key(spread(docs).select(F.col("doc_id").cast("long"), "text"))
    return docs.withColumn("text", to_valid_text("text"))


def to_valid_text(column: str) -> Column:
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def semi_join_docs(docs: DataFrame, selected: DataFrame) -> DataFrame:
    """Return the documents whose `doc_id` is in `selected`."""
    return docs.join(
        materialize_for_join(selected.select("doc_id").distinct()),
        "doc_id",
        "left_semi",
    )


def anti_join_docs(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the documents whose `doc_id` is not in `rejected`, preserving column order."""
    rejected_ids = materialize_for_join(rejected.select("doc_id"))
    return docs.join(
        rejected_ids, docs["doc_id"] == rejected_ids["doc_id"], "left_anti"
    )


def sample_by_hash(df: DataFrame, max_rows: int) -> DataFrame:
    """Deterministically sample up to `max_rows` rows by hashing `doc_id`."""
    normalized_hash = F.xxhash64("doc_id") / 2.0**64 + 0.5
    # Pre-filter to keep the sort small regardless of the number of partitions.
    fraction = (2 * max_rows + 100) / max(df.count(), 1)
    return (
        df.filter(normalized_hash <= fraction)
        .orderBy(normalized_hash, "doc_id")
        .limit(max_rows)
    )


def words(text: Column | str) -> Column:
    """Tokenize text into lowercase alphanumeric words."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD_PATTERN), 0)


def explode_word_ngrams(df: DataFrame, size: int, *keys: str) -> DataFrame:
    """Explode `words` into n-grams of length `size`, with `keys`, `position` and hash (`gram`)."""
    num_ngrams = F.greatest(F.size("words") - (size - 1), F.lit(0))
    shifted = (F.slice("words", offset + 1, num_ngrams) for offset in range(size))
    ngrams = df.select(
        *keys, F.posexplode(F.arrays_zip(*shifted)).alias("position", "gram")
    )
    return ngrams.withColumn("gram", F.xxhash64("gram"))
