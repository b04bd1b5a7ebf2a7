"""Pipeline stages from a raw corpus to packed sequences, each taking (spark, docs, data_dir).

Every stage but the last preserves the input columns, regardless of their names, and returns one
row per non-null id. Empty and null texts pass every filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moundmart.llm.batches import small_batches
from moundmart.llm.corpus import deduplicate_by_key, anti_join_docs
from moundmart.llm.decontamination import ContaminationDetector
from moundmart.llm.near_duplicates import NearDeduplicator
from moundmart.llm.packing import pack_documents
from moundmart.llm.repeated_lines import remove_repeated_runs
from moundmart.llm.tables import read_table, read_training_labels
from moundmart.llm.tokens import BroadcastTokenizer
from moundmart.llm.toxicity import score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.5 or higher."""
    with small_batches(spark):
        scores = score_toxicity(docs, read_training_labels(spark, data_dir))
        return anti_join_docs(deduplicate_by_key(docs), scores.filter("score >= 0.5"))


def drop_repeated_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate runs of lines, keeping the first, and drop documents left blank as a result."""
    deduplicated = remove_repeated_runs(docs)
    is_unchanged = F.col("removed_lines") == 0
    row = F.col("original").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
        )
    filtered = deduplicated.filter(is_unchanged | F.col("text").rlike(r"\S"))
    row = F.when(is_unchanged, F.col("original")).otherwise(row)
    return filtered.select(row.alias("row")).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate group."""
    with small_batches(spark):
        return anti_join_docs(
            deduplicate_by_key(docs),
            NearDeduplicator().components(docs).filter("NOT kept"),
        )


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    matches = ContaminationDetector().matches(
        docs, read_table(spark, data_dir, "benchmark")
    )
    return anti_join_docs(deduplicate_by_key(docs), matches.filter("size(matches) > 0"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack documents into sequences: one row per piece, with its token ids and their checksum."""
    return pack_documents(docs, BroadcastTokenizer(spark)).withColumn(
        "ids_crc32", F.crc32("ids")
    )
