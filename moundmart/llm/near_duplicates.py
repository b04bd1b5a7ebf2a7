"""Cluster near-duplicate documents by the Jaccard similarity of their word shingles.

Documents with identical shingle sets are deduplicated first, then bucketed by LSH bands of their
SetSketch registers. Within a bucket, the likelihood-based Jaccard estimate links probable matches
into candidate groups. Only those groups' texts are shuffled, to verify each link on the full sets.

Widely shared boilerplate fills buckets with dissimilar documents. Those with too many unique
shingles to reach the threshold are filtered out before the all-pairs comparison.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moundmart.llm import linking, set_sketch
from moundmart.llm.batches import (
    compute_row_offsets,
    mix_hash64,
    split_words,
    slice_text_batches,
)
from moundmart.llm.corpus import semi_join_docs, prepare_corpus
from moundmart.operators.joins import skew_join
from moundmart.sources.folders import materialize

BLOCK_TEXT_BYTES = 2 << 20

_WORD_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class NearDeduplicator:
    """Links documents whose shingle sets have a Jaccard similarity of at least `percent` percent.

    Shingles are `shingle_words` words long. With the default bands, the LSH false negative rate is
    1 in 50,000 at exactly 75% similarity and 1 in 8 million at 80%.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 40
    band_registers: int = 5
    block_rows: int = linking.BLOCK_ROWS

    def components(self, docs: DataFrame) -> DataFrame:
        """Return `n_shingles`, `component_id` (smallest connected id) and `kept` per `doc_id`.

        Text is ASCII-lowercased and split on ASCII whitespace. A text shorter than a shingle
        yields a single shingle of all its words. Null texts and texts without words are never
        linked and always kept. Ids are deduplicated and null ids dropped.
        """
        docs = prepare_corpus(docs)
        schema = "doc_id long, n_shingles long, digest binary, registers binary"
        num_registers = self.bands * self.band_registers
        sketch_fn = partial(
            _compute_sketches, shingle_words=self.shingle_words, size=num_registers
        )
        sketches = materialize(docs.mapInArrow(sketch_fn, schema))
        unique_sketches = sketches.filter("n_shingles > 0").groupBy(
            "digest", "n_shingles", "registers"
        )
        unique_sketches = materialize(
            unique_sketches.agg(F.min("doc_id").alias("node"))
        )
        roots = self._confirmed(self._candidates(unique_sketches, docs), docs)
        component_ids = linking.with_root(
            unique_sketches.select("digest", "node"), roots, "component_id"
        )
        result = skew_join(
            sketches.drop("registers"), component_ids, ["digest"], "left"
        )
        result = result.withColumn("component_id", F.coalesce("component_id", "doc_id"))
        is_canonical = F.col("doc_id") == F.col("component_id")
        return result.select(
            "doc_id", "n_shingles", "component_id", is_canonical.alias("kept")
        )

    def _candidates(self, sketches: DataFrame, docs: DataFrame) -> DataFrame:
        band_bytes = self.band_registers * set_sketch.REGISTER_DTYPE.itemsize
        bands = sketches.withColumn(
            "band", F.explode(F.sequence(F.lit(0), F.lit(self.bands - 1)))
        )
        band_values = F.substring(
            "registers", F.col("band") * band_bytes + 1, band_bytes
        )
        keys = bands.select(F.xxhash64("band", band_values).alias("bucket"), "node")
        buckets = linking.find_candidate_buckets(keys, self.block_rows)
        linker = partial(_make_sketch_predicate, percent=self.percent)
        prefilter = partial(self._loners, docs)
        roots = linking.link_groups(buckets, sketches.drop("digest"), linker, prefilter)
        return linking.get_component_members(roots)

    def _confirmed(self, candidates: DataFrame, docs: DataFrame) -> DataFrame:
        candidates = materialize(candidates.withColumnRenamed("node", "doc_id"))
        candidate_docs = semi_join_docs(docs, candidates).join(candidates, "doc_id")
        candidate_docs = materialize(candidate_docs.withColumnRenamed("doc_id", "node"))
        block_fraction = F.greatest(
            F.octet_length("text") / BLOCK_TEXT_BYTES, F.lit(1 / self.block_rows)
        )
        block_counts = candidate_docs.groupBy("group").agg(
            F.ceil(F.sum(F.least(block_fraction, F.lit(0.5))))
        )
        members = skew_join(
            candidate_docs.drop("text"), block_counts.toDF("group", "blocks"), ["group"]
        )
        linker = partial(
            _make_jaccard_predicate,
            shingle_words=self.shingle_words,
            percent=self.percent,
        )
        prefilter = partial(self._loners, docs)
        return linking.link_groups(
            members, candidate_docs.drop("group"), linker, prefilter
        )

    def _loners(self, docs: DataFrame, nodes: DataFrame) -> DataFrame:
        """Return the nodes that share too few shingles with the others to reach the threshold."""
        explode_fn = partial(_explode_shingles, shingle_words=self.shingle_words)
        shingles = semi_join_docs(docs, nodes.toDF("doc_id")).mapInArrow(
            explode_fn, "node long, size long, hash long"
        )
        doc_frequencies = shingles.groupBy("hash").agg(
            F.count("*"), F.min("node"), F.min("size")
        )
        unshared_shingles = doc_frequencies.toDF(
            "hash", "holders", "node", "size"
        ).filter("holders = 1")
        below_threshold = 100 * (F.col("size") - F.col("count")) < self.percent * F.col(
            "size"
        )
        return (
            unshared_shingles.groupBy("node", "size")
            .count()
            .filter(below_threshold)
            .select("node")
        )


def _explode_shingles(
    batches: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        shingle_sets = compute_shingle_sets(batch["text"], shingle_words)
        sizes = [len(shingles) for shingles in shingle_sets]
        nodes = np.repeat(batch["doc_id"], sizes)
        hashes = np.concatenate(shingle_sets).view(np.int64)
        yield pa.record_batch(
            {"node": nodes, "size": np.repeat(sizes, sizes), "hash": hashes}
        )


def _compute_sketches(
    batches: Iterator[pa.RecordBatch], shingle_words: int, size: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        shingle_sets = compute_shingle_sets(batch["text"], shingle_words)
        registers = set_sketch.build_sketches(shingle_sets, size)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": [len(shingles) for shingles in shingle_sets],
                "digest": [
                    xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                ],
                "registers": [row.tobytes() for row in registers],
            }
        )


def _make_sketch_predicate(tile: pa.RecordBatch, percent: int) -> linking.Test:
    """Build a predicate accepting Jaccard estimates down to 5 standard errors below threshold."""
    register_bytes = b"".join(tile["registers"].to_pylist())
    registers = np.frombuffer(register_bytes, set_sketch.REGISTER_DTYPE).reshape(
        len(tile), -1
    )
    sizes = tile["n_shingles"].to_numpy()
    threshold = percent / 100
    lower_bound = threshold - 5 * math.sqrt(
        max(threshold * (1 - threshold), 0.01) / len(registers.T)
    )

    def is_candidate(row: int, others: np.ndarray) -> np.ndarray:
        sketch = (registers[row], sizes[row])
        other_sketches = (registers[others], sizes[others])
        return set_sketch.estimate_jaccard(*sketch, *other_sketches) >= lower_bound

    return is_candidate


def _make_jaccard_predicate(
    tile: pa.RecordBatch, shingle_words: int, percent: int
) -> linking.Test:
    shingle_sets = compute_shingle_sets(tile["text"], shingle_words)
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    vocabulary, shingle_ids = np.unique(
        np.concatenate(shingle_sets), return_inverse=True
    )
    shingle_ids = np.split(shingle_ids, np.cumsum(sizes)[:-1])

    def is_similar(row: int, others: np.ndarray) -> np.ndarray:
        in_row = np.zeros(len(vocabulary), bool)
        in_row[shingle_ids[row]] = True
        overlap = np.array(
            [np.count_nonzero(in_row[shingle_ids[other]]) for other in others]
        )
        return 100 * overlap >= percent * (sizes[row] + sizes[others] - overlap)

    return is_similar


def compute_shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Return each text's distinct `size`-word shingles as 64-bit hashes in ascending order."""
    rows, word_ids, vocabulary = split_words(pc.ascii_lower(texts))
    vocab_bytes = vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
    )[word_ids]
    # Zero-pad each text so that one shorter than `size` words still yields a full shingle.
    padded = np.zeros(len(word_hashes) + (len(texts) + 1) * size, np.uint64)
    padded[np.arange(len(word_hashes)) + rows * size] = word_hashes
    shingles = np.zeros(len(padded) - size, np.uint64)
    for shift in range(size):
        shingles = (
            shingles * _WORD_HASH_MULTIPLIER + padded[shift : shift + len(shingles)]
        )
    shingles, shingle_sets = mix_hash64(shingles), []
    for row, (start, end) in enumerate(
        pairwise(compute_row_offsets(rows, len(texts)).tolist())
    ):
        count = max(end - start - size + 1, min(end - start, 1))
        ordered = np.sort(shingles[start + row * size :][:count])
        shingle_sets.append(
            np.append(ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]])
        )
    return shingle_sets
