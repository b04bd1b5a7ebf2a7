"""Queries that run each corpus operator on a data directory and report counts and checksums."""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moundmart.llm import personal_data, secret_scan
from moundmart.llm.decontamination import ContaminationDetector
from moundmart.llm.embedding_duplicates import EmbeddingDeduplicator
from moundmart.llm.licenses import scan_licenses
from moundmart.llm.near_duplicates import NearDeduplicator
from moundmart.llm.packing import pack_documents
from moundmart.llm.repeated_lines import remove_repeated_runs
from moundmart.llm.tables import is_held_out, read_table, read_training_labels
from moundmart.llm.token_files import read_token_files, write_token_files
from moundmart.llm.tokens import BroadcastTokenizer
from moundmart.llm.toxicity import score_toxicity
from moundmart.sources.folders import create_scratch_folder


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all token ids to ORC and read back each document's offset, length and checksum."""
    path = f"{create_scratch_folder(spark)}/tokens"
    write_token_files(read_table(spark, data_dir), path, BroadcastTokenizer(spark))
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    return read_token_files(spark, path).mapInArrow(_compute_checksums, schema)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether the document is kept."""
    return NearDeduplicator().components(read_table(spark, data_dir))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document and the highest containment score."""
    return scan_licenses(read_table(spark, data_dir)).selectExpr(
        "doc_id",
        "bigint(size(matches)) AS n_licenses",
        "array_join(matches.license, ',') AS licenses",
        "coalesce(array_max(matches.containment), 0) AS containment",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's credential spans, found by regex patterns and the trained tagger."""
    docs = read_table(spark, data_dir)
    kinds = list(secret_scan.PATTERNS)
    scanned = secret_scan.scan_secrets(docs, secret_scan.train_tagger(docs))
    kind_order = F.array(*map(F.lit, [*kinds, secret_scan.TAGGED_KIND]))

    def add_sort_key(span: Column) -> Column:
        return F.struct(
            span.start, F.array_position(kind_order, span.kind), span.alias("span")
        )

    return _build_span_report(
        scanned, F.array_sort(F.transform("spans", add_sort_key))["span"], kinds
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, best alignment score and benchmark item ids."""
    docs = read_table(spark, data_dir)
    benchmark = read_table(spark, data_dir, "benchmark")
    matches = ContaminationDetector().matches(docs, benchmark)
    return matches.selectExpr(
        "doc_id",
        "size(matches) > 0 AS contaminated",
        "coalesce(array_max(matches.score), 0) AS score",
        "array_join(CAST(matches.item_id AS array<string>), ',') AS items",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's spans of PII and of terms that could disclose it."""

    def filter_by_kind(kind: str) -> Column:
        return F.filter("spans", lambda span: span.kind == kind)

    kinds = list(personal_data.PATTERNS)
    spans_by_kind = F.concat(*map(filter_by_kind, [*kinds, *personal_data.TERM_KINDS]))
    sanitised = personal_data.PiiSanitiser().sanitise(read_table(spark, data_dir))
    return _build_span_report(sanitised, spans_by_kind, kinds)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without repeated runs of lines, and the removed line count."""
    return remove_repeated_runs(read_table(spark, data_dir)).drop("original")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into cost-balanced sequences of 4,096 tokens, returning one row per piece."""
    pieces = pack_documents(read_table(spark, data_dir), BroadcastTokenizer(spark))
    source_columns = (
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
    )
    return pieces.selectExpr(*source_columns, "sequence_id", "offset")


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count, its group and whether it is kept."""
    return EmbeddingDeduplicator().components(read_table(spark, data_dir, "embeddings"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    scores = score_toxicity(
        read_table(spark, data_dir), read_training_labels(spark, data_dir)
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scores.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def _compute_checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        checksums = [
            zlib.crc32(ids.values.to_numpy().astype("<u4")) for ids in batch["ids"]
        ]
        yield batch.drop_columns("ids").append_column(
            "ids_crc32", pa.array(checksums, pa.int64())
        )


def _build_span_report(
    docs: DataFrame, sorted_spans: Column, pattern_kinds: Iterable[str]
) -> DataFrame:
    """Return span counts per pattern, a SHA-256 of the pattern spans, and all spans as a string."""

    def filter_by_kinds(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    return docs.withColumn("spans", sorted_spans).select(
        "doc_id",
        *(
            F.size(filter_by_kinds(kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        F.sha2(format_spans(filter_by_kinds(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )
