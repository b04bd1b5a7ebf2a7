"""Readers for the corpus tables: `documents`, `embeddings`, `labels` and `benchmark`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

NUM_FOLDS = 5


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether `doc_id` is in the fold whose labels are held out for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS == 0


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~is_held_out())
