"""Helpers for processing Arrow batches in Spark tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

SLICE_BYTES = 2 << 20

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit the Arrow batches that Spark sends to Python to `SLICE_BYTES`.

    The default batches of 10,000 texts allocate off-heap memory that executors do not release.
    """
    previous_limit = spark.conf.get(_ARROW_BATCH_BYTES_CONF)
    spark.conf.set(_ARROW_BATCH_BYTES_CONF, str(SLICE_BYTES))
    try:
        yield
    finally:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, previous_limit)


def iter_run_bounds(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Iterate over the [start, end) bounds of each run of equal values."""
    boundaries = np.flatnonzero(values[1:] != values[:-1]) + 1
    return pairwise([0, *boundaries.tolist(), len(values)] if len(values) else [])


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about `size` bytes of `text` to bound task memory."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).to_numpy()
        for start, end in iter_run_bounds(
            (np.cumsum(lengths, dtype=np.int64) - lengths) // size
        ):
            yield batch[start:end]
        release_memory()


def release_memory() -> None:
    """Release unused Arrow memory so that reused workers do not retain their peak allocation."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Split on ASCII whitespace and return each word's row index and id, plus the vocabulary."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    row_indices = tokens.value_parent_indices().to_numpy()
    word_ids = encoded.indices.to_numpy()
    is_word = word_ids != pc.index(encoded.dictionary, "").as_py()
    return row_indices[is_word], word_ids[is_word], encoded.dictionary


def compute_row_offsets(row_indices: np.ndarray, num_rows: int) -> np.ndarray:
    """Return each row's start offset in the sorted `row_indices`, plus the final end offset."""
    return np.searchsorted(row_indices, np.arange(num_rows + 1)).astype(np.int32)


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit values with the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
