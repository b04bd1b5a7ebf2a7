"""Clean a corpus of raw documents and pack it into training sequences.

Removes toxic documents, repeated line spans, near duplicates and documents contaminated with
benchmark items, in that order. The remaining documents are tokenized and packed.

    spark-submit corpus_pipeline.py FOLDER_OF_TABLES NEW_OUTPUT_FOLDER
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from moundmart.llm import stages
from moundmart.llm.packing import to_sequences
from moundmart.llm.tables import read_table
from moundmart.session import get_session
from moundmart.sources.folders import create_scratch_folder, temporary_scratch

STAGES = [
    ("toxicity", stages.drop_toxic),
    ("line_dedup", stages.drop_repeated_lines),
    ("near_dedup", stages.drop_near_duplicates),
    ("decontamination", stages.drop_contaminated),
    ("packing", stages.pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet for the next."""
    docs = read_table(spark, sf_dir)
    scratch_dir = create_scratch_folder(spark)
    for name, stage in STAGES:
        with temporary_scratch():
            stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs


def main() -> None:
    parser = ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument(
        "tables", help="folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="a new folder for the padded sequences")
    args = parser.parse_args()
    to_sequences(run(get_session(), args.tables)).write.parquet(args.output)


if __name__ == "__main__":
    main()
