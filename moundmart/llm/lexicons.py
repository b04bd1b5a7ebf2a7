"""Match lexicon terms in text, and learn a lexicon from labelled documents.

A term is either a lowercase word or a stem (a word prefix followed by `*`).
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moundmart.llm.batches import split_words, slice_text_batches

STEM_LENGTHS = (3, 4, 5, 6, 7)
# Maximum number of distinct words per document that count towards a stem.
WORDS_PER_STEM = 3
TOP_TERMS_PER_TEXT = 3
MAX_CANDIDATE_TERMS = 20_000
MIN_PRECISION = 0.6

_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_OTHER_PUNCTUATION = "‘’‚“”„«»‹›¡¿…–—、。，！？ "


def find_term_matches(
    texts: pa.Array, terms: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and term ids of each distinct matching word in each text.

    The first id is for the word itself and the rest are for its stems; -1 means no match.
    """
    row_indices, word_ids, vocabulary = _words(texts)
    term_ids = [
        pc.index_in(form, terms).fill_null(-1).to_numpy()
        for form in _iter_word_forms(vocabulary)
    ]
    term_ids = np.column_stack(term_ids)
    is_match = (term_ids >= 0).any(axis=1)[word_ids]
    row_indices, word_ids, _ = _count_distinct_pairs(
        row_indices[is_match], word_ids[is_match]
    )
    return row_indices, term_ids[word_ids]


def learn_terms(
    labelled_docs: DataFrame, max_terms: int, max_candidates: int = MAX_CANDIDATE_TERMS
) -> list[str]:
    """Learn up to `max_terms` terms that predict `label` 1, ranked best first.

    Duplicating a toxic text makes all its rare words look toxic. To limit this, each toxic text
    selects only its top-scoring words and stems, and terms are ranked by how many texts select
    them. Only the `max_candidates` highest-scoring terms are eligible.
    """
    prior = labelled_docs.select(F.avg("label")).first()[0]
    if not prior or prior == 1:
        return []
    counts = labelled_docs.mapInArrow(
        _count_terms, "term string, toxic long, uses long"
    )
    counts = counts.groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("uses").alias("uses")
    )
    toxic_count = F.col("toxic")
    clean_count = F.col("uses") - F.col("toxic")
    precision = (toxic_count + prior) / (F.col("uses") + 1)
    log_likelihood_ratio = toxic_count * F.log(precision / prior) + clean_count * F.log(
        (1 - precision) / (1 - prior)
    )
    eligible_terms = counts.filter(
        (toxic_count >= 2) & (precision >= max(MIN_PRECISION, (1 + prior) / 2))
    )
    ranked_terms = eligible_terms.orderBy(log_likelihood_ratio.desc(), "term").limit(
        max_candidates
    )
    candidates = [row.term for row in ranked_terms.collect()]
    matches = _match_candidates(labelled_docs.filter("label = 1"), candidates)
    rank_window = Window.partitionBy("doc_id", F.col("term").endswith("*")).orderBy(
        "rank"
    )
    ranked_matches = matches.withColumn("place", F.row_number().over(rank_window))
    top_terms = (
        ranked_matches.filter(F.col("place") <= TOP_TERMS_PER_TEXT)
        .select("doc_id", "term")
        .distinct()
    )
    doc_counts = (
        top_terms.groupBy("term")
        .count()
        .filter("count >= 2")
        .orderBy(F.desc("count"), "term")
    )
    return [row.term for row in doc_counts.limit(max_terms).collect()]


def _match_candidates(docs: DataFrame, candidates: Sequence[str]) -> DataFrame:
    """Match each document's words to candidates, keeping exact matches and the top-ranked stem."""
    terms = pa.array(candidates, pa.string())

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            row_indices, term_ids = find_term_matches(batch["text"], terms)
            best_ranks = np.minimum.reduceat(
                np.where(term_ids < 0, len(terms), term_ids), [0, 1], axis=1
            )
            word_indices, form_indices = np.nonzero(best_ranks < len(terms))
            doc_ids = batch["doc_id"].take(row_indices[word_indices])
            ranks = best_ranks[word_indices, form_indices]
            yield pa.record_batch(
                {"doc_id": doc_ids, "rank": ranks, "term": terms.take(ranks)}
            )

    return docs.mapInArrow(match_batches, "doc_id long, rank int, term string")


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        row_indices, word_ids, vocabulary = _words(batch["text"])
        row_indices, word_ids, _ = _count_distinct_pairs(row_indices, word_ids)
        for form in _iter_word_forms(vocabulary):
            encoded = form.dictionary_encode(null_encoding="encode")
            doc_indices, term_ids, word_counts = _count_distinct_pairs(
                row_indices, encoded.indices.to_numpy()[word_ids]
            )
            word_counts = np.minimum(word_counts, WORDS_PER_STEM)
            toxic_counts, total_counts = (
                np.bincount(term_ids, weights, len(encoded.dictionary)).astype(np.int64)
                for weights in (
                    word_counts * batch["label"].to_numpy()[doc_indices],
                    word_counts,
                )
            )
            counts = pa.record_batch(
                {
                    "term": encoded.dictionary,
                    "toxic": toxic_counts,
                    "uses": total_counts,
                }
            )
            yield counts.drop_null()


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    lowered = pc.utf8_lower(texts.cast(pa.string()))
    validity, offsets, data = lowered.buffers()
    normalized = pa.py_buffer(data.to_pybytes().translate(_PUNCTUATION_TO_SPACE))
    normalized = pa.Array.from_buffers(
        lowered.type, len(lowered), [validity, offsets, normalized]
    )
    row_indices, word_ids, vocabulary = split_words(normalized)
    return row_indices, word_ids, pc.utf8_trim(vocabulary, _OTHER_PUNCTUATION)


def _iter_word_forms(words: pa.Array) -> Iterator[pa.Array]:
    """Yield the words, then their stems of each length (null where a word is too short)."""
    yield words
    lengths = pc.utf8_length(words)
    for stem_length in STEM_LENGTHS:
        wildcard = pc.if_else(pc.greater_equal(lengths, stem_length), "*", None)
        yield pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words, 0, stem_length), wildcard, ""
        )


def _count_distinct_pairs(
    row_indices: np.ndarray, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (row index, vocabulary id) pairs and their counts."""
    pairs, counts = np.unique(
        row_indices.astype(np.int64) << 32 | ids, return_counts=True
    )
    return pairs >> 32, pairs & 0xFFFFFFFF, counts
