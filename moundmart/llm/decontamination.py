"""Detect benchmark items in training documents, including edited or reworded copies.

Every word n-gram of an item is a seed. Seed hits that imply a similar item position in a document
define a candidate passage; one hit is enough. Each distinct item-passage pair is scored once with
Smith-Waterman alignment in Python, unless its word overlap is too low to reach the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moundmart.llm.corpus import (
    prepare_corpus,
    to_valid_text,
    explode_word_ngrams,
    words,
)
from moundmart.operators.joins import skew_join
from moundmart.operators.sizes import broadcast_if_small, materialize_for_join
from moundmart.sources.folders import materialize

MATCH, MISMATCH, GAP = 2, -1, -1


@dataclass(frozen=True)
class ContaminationDetector:
    """Flags passages whose alignment score, relative to an exact copy, is at least `min_score`.

    An excerpt of a longer item also matches if it scores at least as high as `excerpt_words`
    consecutive matching words. A passage shared by many items is scored against each of them.
    """

    seed_words: int = 3
    min_score: float = 0.5
    excerpt_words: int = 13

    def matches(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return each `doc_id` with its `matches`: `item_id`, `score`, `first_word` and `end_word`.

        `benchmark` has `item_id` and `text` and is deduplicated. Items shorter than a seed never
        match. Case and punctuation are ignored. Each item is reported once per document, using its
        best alignment, with ties broken by earliest position. Empty or null text has no matches.
        Documents are deduplicated by `doc_id`, and null ids are dropped.
        """
        docs = prepare_corpus(docs)
        items = benchmark.select(
            "item_id", words(to_valid_text("text")).alias("words")
        ).distinct()
        items = materialize(items.withColumn("item", F.xxhash64("item_id", "words")))
        passages = _extract_passages(
            docs, self._passages(docs, materialize(self._seeds(items)))
        )
        hashed_items = items.select(
            "item", "item_id", _hash_words(F.col("words")).alias("wanted")
        )
        pairs = skew_join(passages, broadcast_if_small(hashed_items), ["item"]).filter(
            self._can_match()
        )
        alignments = self._aligned(pairs).groupBy("doc_id", "item_id")
        match = F.struct("item_id", "score", "first_word", "end_word")
        sort_key = F.struct(-F.col("score"), "first_word", "end_word")
        best_matches = alignments.agg(F.min_by(match, sort_key).alias("match"))
        doc_matches = best_matches.groupBy("doc_id").agg(
            F.array_sort(F.collect_list("match")).alias("matches")
        )
        result = docs.select("doc_id").join(doc_matches, "doc_id", "left")
        return result.withColumn("matches", F.coalesce("matches", F.array()))

    def _seeds(self, items: DataFrame) -> DataFrame:
        """Return each item's n-grams with their first `offset` and the item's `length` in words."""
        items_with_length = items.withColumn("length", F.size("words"))
        ngrams = explode_word_ngrams(
            items_with_length, self.seed_words, "item", "length"
        )
        return ngrams.groupBy("item", "length", "gram").agg(
            F.min("position").alias("offset")
        )

    def _passages(self, docs: DataFrame, seeds: DataFrame) -> DataFrame:
        """Find candidate document spans (`first_word`, `size`) around clusters of seed hits."""
        ngrams = explode_word_ngrams(
            docs.withColumn("words", words("text")), self.seed_words, "doc_id"
        )
        seed_ngrams = materialize_for_join(seeds.select("gram").distinct())
        matched_ngrams = skew_join(ngrams, seed_ngrams, ["gram"], "left_semi")
        hits = skew_join(matched_ngrams, broadcast_if_small(seeds), ["gram"])
        hits = hits.withColumn("origin", F.expr("position - offset"))
        # Diagonal bands overlap so that hits from the same copy share a band despite edits.
        band = F.floor(F.col("origin") / F.col("length"))
        hits = hits.repartition("doc_id").withColumn(
            "band", F.explode(F.array(band, band + 1))
        )
        low = F.min("origin")
        high = F.max("origin")
        margin = F.ceil(F.col("length") / 2)
        bands = hits.groupBy("doc_id", "item", "length", "band").agg(
            F.greatest(low - margin, F.lit(0)).cast("int").alias("first_word"),
            (high - low + F.col("length") + 2 * margin).cast("int").alias("size"),
        )
        return bands.select("doc_id", "item", "first_word", "size")

    def _can_match(self) -> Column:
        """Build a word overlap pre-filter. Missing words cannot score, so no match is lost."""
        overlap = F.size(
            F.filter("wanted", lambda word: F.array_contains("passage", word))
        )
        return (overlap / F.size("wanted") >= self.min_score) | (
            overlap >= self.excerpt_words
        )

    def _aligned(self, pairs: DataFrame) -> DataFrame:
        """Return matching pairs with their `score` and span, aligning each distinct pair once."""
        # Hash the size too, so pairs that differ only in the item/passage boundary do not collide.
        pair_hash = F.xxhash64(F.size("wanted"), "wanted", "passage")
        pairs = materialize(pairs.withColumn("pair", pair_hash))
        score_pairs = partial(
            _score_alignments,
            min_score=self.min_score,
            excerpt_words=self.excerpt_words,
        )
        distinct_pairs = pairs.select("pair", "wanted", "passage").distinct()
        alignments = distinct_pairs.mapInArrow(
            score_pairs, "pair long, score double, start long, end long"
        )
        offset = F.col("first_word")
        span_cols = {
            "first_word": offset + F.col("start"),
            "end_word": offset + F.col("end"),
        }
        return skew_join(pairs, materialize_for_join(alignments), ["pair"]).withColumns(
            span_cols
        )


def _score_alignments(
    batches: Iterator[pa.RecordBatch], min_score: float, excerpt_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = zip(batch["wanted"], batch["passage"])
        alignments = [
            align_smith_waterman(item.values.to_numpy(), passage.values.to_numpy())
            for item, passage in pairs
        ]
        raw_scores, starts, ends = np.array(alignments, np.int64).reshape(-1, 3).T
        scores = raw_scores / (MATCH * batch["wanted"].value_lengths().to_numpy())
        columns = {"pair": batch["pair"], "score": scores, "start": starts, "end": ends}
        is_match = (scores >= min_score) | (raw_scores >= MATCH * excerpt_words)
        yield pa.record_batch(columns).filter(is_match)


def align_smith_waterman(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the best local alignment's score and its start and end offsets in the passage."""
    score, item_end, end = _find_max_score_cell(item, passage)
    _, _, length = _find_max_score_cell(item[:item_end][::-1], passage[:end][::-1])
    return score, end - length, end


def _find_max_score_cell(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the score, row and column of the first maximum in the Smith-Waterman matrix."""
    row = np.zeros(len(passage) + 1, np.int64)
    best = (0, 0, 0)
    gap_penalties = GAP * np.arange(len(row))
    for row_index, word in enumerate(item, 1):
        diagonal_scores = row[:-1] + np.where(passage == word, MATCH, MISMATCH)
        row[1:] = np.maximum(np.maximum(diagonal_scores, row[1:] + GAP), 0)
        # With a linear gap penalty, horizontal gaps reduce to a cumulative maximum.
        row = np.maximum.accumulate(row - gap_penalties) + gap_penalties
        if row[column_index := int(row.argmax())] > best[0]:
            best = int(row[column_index]), row_index, column_index
    return best


def _hash_words(tokens: Column) -> Column:
    return F.transform(tokens, lambda word: F.xxhash64(word))


def _extract_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Extract the hashed words of each passage, tokenizing each document only once."""
    spans = F.collect_set(F.struct("item", "first_word", "size")).alias("places")
    docs_with_spans = docs.join(
        materialize_for_join(passages.groupBy("doc_id").agg(spans)), "doc_id"
    )
    tokenized = docs_with_spans.select(
        "doc_id", "places", _hash_words(words("text")).alias("words")
    )
    exploded = tokenized.select("doc_id", "words", F.inline("places"))
    passage = F.slice("words", F.col("first_word") + 1, F.col("size"))
    return exploded.select("doc_id", "item", "first_word", passage.alias("passage"))
