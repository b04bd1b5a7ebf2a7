"""Read and write token ids as ORC files sorted by ascending `doc_id`.

Files are range-partitioned by `doc_id`. Integer streams are run-length encoded, and stripes can be
read by separate tasks. Predicate pushdown on `doc_id` skips files and stripes using their
statistics, and row groups using the row index and a Bloom filter.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moundmart.llm.batches import slice_text_batches
from moundmart.llm.corpus import prepare_corpus
from moundmart.llm.tokens import ENCODING_SLICE_BYTES, BroadcastTokenizer
from moundmart.operators.sizes import materialize_for_join

STRIPE_BYTES = 32 << 20
ROWS_PER_INDEX_ENTRY = 1000

_ENCODED_SCHEMA = "doc_id long, shard_start long, n_tokens long, ids array<int>"


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer: BroadcastTokenizer,
    stripe_bytes: int = STRIPE_BYTES,
) -> None:
    """Tokenize all documents and write them to the new directory `path`.

    An empty or null text encodes to just the end-of-text token. Duplicate texts are all written,
    duplicate ids are written once and null ids are dropped. Empty input produces a directory that
    reads as an empty table. Sorting precedes tokenization because texts are smaller than their
    token ids.
    """

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_offset = 0
        for batch in slice_text_batches(batches, ENCODING_SLICE_BYTES):
            ids = tokenizer.encode(batch["text"])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "shard_start": ids.offsets.to_numpy()[:-1].astype("int64")
                    + token_offset,
                    "n_tokens": ids.value_lengths().cast(pa.int64()),
                    "ids": ids,
                }
            )
            token_offset += len(ids.values)

    sorted_docs = (
        prepare_corpus(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    )
    shards = sorted_docs.mapInArrow(encode_partition, _ENCODED_SCHEMA).withColumn(
        "shard", F.spark_partition_id()
    )
    options = {
        "compression": "zstd",
        # ORC format 0.12 uses RLEv2 run-length encoding for integers.
        "orc.write.format": "0.12",
        "orc.stripe.size": stripe_bytes,
        "orc.rows.between.memory.checks": ROWS_PER_INDEX_ENTRY,
        "orc.row.index.stride": ROWS_PER_INDEX_ENTRY,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
    }
    shards.write.options(**options).orc(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's `doc_id`, `start` (global token offset), `n_tokens` and `ids`."""
    shards = spark.read.schema(f"{_ENCODED_SCHEMA}, shard int").orc(path)
    shard_sizes = shards.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    # This unpartitioned window only processes one row per write task.
    shard_offset = F.sum("size").over(Window.orderBy("shard")) - F.col("size")
    with_offsets = shards.join(
        materialize_for_join(shard_sizes.select("shard", shard_offset.alias("before"))),
        "shard",
    )
    return with_offsets.selectExpr(
        "doc_id", "before + shard_start AS start", "n_tokens", "ids"
    )
