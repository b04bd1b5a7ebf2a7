"""Toxicity scoring with weak supervision.

Labelling functions (built-in lexicons, lexicons learned from a small labelled set, and regexes)
vote on every document. A label model converts the corpus-wide votes into probabilistic labels,
which train a logistic regression on term and vote features. The regression learns per-term weights
from both labelled and unlabelled documents. See Ratner et al., "Data Programming" (2016).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moundmart.llm.batches import compute_row_offsets, slice_text_batches
from moundmart.llm.corpus import sample_by_hash, prepare_corpus
from moundmart.llm.label_model import VOTES, LabelModel
from moundmart.llm.lexicons import MAX_CANDIDATE_TERMS, WORDS_PER_STEM, learn_terms
from moundmart.llm.toxicity_voters import VoterEnsemble
from moundmart.operators.sizes import broadcast_if_small
from moundmart.sources.folders import materialize

MAX_LABELLED_ROWS = 30_000
MAX_CLASSIFIER_ROWS = 100_000
MAX_LEARNED_TERMS = 2000
# Prior log-odds of toxicity, used as the classifier's fixed intercept.
PRIOR_LOG_ODDS = -2.0

_SCORES_SCHEMA = "doc_id long, score double"


@dataclass(frozen=True)
class ToxicityModel:
    """A voter ensemble, its fitted label model, and classifier weights for terms and votes."""

    panel: VoterEnsemble
    label_model: LabelModel
    weights: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each `doc_id` with the probability (`score`) that its text is toxic.

        Scores depend only on the text, so identical texts get the same score. Empty and null texts
        score the same as texts with no matches. Ids are deduplicated and null ids are dropped.
        """

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_text_batches(batches):
                _, features = _extract_votes_and_features(self.panel, batch["text"])
                scores = _predict_probabilities(self.weights, features)
                yield pa.record_batch({"doc_id": batch["doc_id"], "score": scores})

        return prepare_corpus(docs).mapInArrow(score_batches, _SCORES_SCHEMA)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    labelled_rows: int = MAX_LABELLED_ROWS,
    classifier_rows: int = MAX_CLASSIFIER_ROWS,
    learned_terms: int = MAX_LEARNED_TERMS,
    candidate_terms: int = MAX_CANDIDATE_TERMS,
) -> ToxicityModel:
    """Train a toxicity model on a corpus and `labels` (`doc_id`, `toxic`), which may be empty.

    At most `labelled_rows` labels are used. The label model is fitted on votes from all documents,
    and the classifier on at most `classifier_rows` of them. Null labels are ignored, and
    conflicting labels resolve to toxic.

    At most `learned_terms` terms are selected from the top `candidate_terms` candidates. Only
    learned and built-in terms get a weight.
    """
    ensemble, featurized = _featurize_corpus(
        docs, labels, labelled_rows, learned_terms, candidate_terms
    )
    return _fit_toxicity_model(ensemble, featurized, classifier_rows)


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    labelled_rows: int = MAX_LABELLED_ROWS,
    classifier_rows: int = MAX_CLASSIFIER_ROWS,
    learned_terms: int = MAX_LEARNED_TERMS,
    candidate_terms: int = MAX_CANDIDATE_TERMS,
) -> DataFrame:
    """Train a toxicity model and score the same corpus.

    Equivalent to `train_toxicity(docs, labels).score(docs)` at about half the cost, because it
    reuses the features materialized during training instead of rescanning the texts.
    """
    ensemble, featurized = _featurize_corpus(
        docs, labels, labelled_rows, learned_terms, candidate_terms
    )
    weights = _fit_toxicity_model(ensemble, featurized, classifier_rows).weights

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = _predict_probabilities(weights, batch["features"])
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": scores})

    return featurized.select("doc_id", "features").mapInArrow(
        score_batches, _SCORES_SCHEMA
    )


def _featurize_corpus(
    docs: DataFrame,
    labels: DataFrame,
    labelled_rows: int,
    learned_terms: int,
    candidate_terms: int,
) -> tuple[VoterEnsemble, DataFrame]:
    """Build the ensemble and materialize per-document `votes`, `features` and nullable `label`."""
    docs = prepare_corpus(docs)
    doc_labels = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy(
        "doc_id"
    )
    doc_labels = doc_labels.agg(
        F.max(F.col("toxic").cast("boolean").cast("int")).alias("label")
    )
    doc_labels = broadcast_if_small(
        materialize(sample_by_hash(doc_labels, labelled_rows))
    )
    labelled = docs.join(doc_labels, "doc_id").groupBy("text")
    labelled = labelled.agg(
        F.min("doc_id").alias("doc_id"), F.max("label").alias("label")
    )
    ensemble = VoterEnsemble(
        learn_terms(materialize(labelled), learned_terms, candidate_terms)
    )
    return ensemble, materialize(
        _apply_voters(docs, ensemble).join(doc_labels, "doc_id", "left")
    )


def _fit_toxicity_model(
    ensemble: VoterEnsemble, featurized: DataFrame, classifier_rows: int
) -> ToxicityModel:
    # Safe to collect: the voter count bounds the distinct vote patterns, regardless of corpus size.
    vote_patterns = (
        featurized.groupBy("votes", "label").count().orderBy("votes", "label").toArrow()
    )
    label_model = LabelModel.fit(*_to_label_model_arrays(vote_patterns, ensemble))

    sample = (
        sample_by_hash(featurized, classifier_rows)
        .groupBy("features", "votes", "label")
        .count()
    )
    sample = sample.orderBy("features", "label").toArrow()
    votes, counts, labels = _to_label_model_arrays(sample, ensemble)
    targets = np.where(np.isnan(labels), label_model.posterior(votes), labels)
    num_features = len(ensemble.terms) + len(VOTES) * len(ensemble.names)
    weights = _fit_logistic(
        sample["features"].combine_chunks(), targets, counts, num_features
    )
    return ToxicityModel(ensemble, label_model, weights)


def _extract_votes_and_features(
    ensemble: VoterEnsemble, texts: pa.Array
) -> tuple[np.ndarray, pa.ListArray]:
    """Return each text's votes and feature ids, capping matches per stem at `WORDS_PER_STEM`."""
    votes, rows, term_ids = ensemble.poll(texts)
    vote_ids = len(ensemble.terms) + len(VOTES) * np.arange(len(ensemble.names)) + votes
    keys = np.append(
        rows << 32 | term_ids, np.arange(len(texts))[:, None] << 32 | vote_ids
    )
    keys, counts = np.unique(keys, return_counts=True)
    keys = np.repeat(keys, np.minimum(counts, WORDS_PER_STEM))
    offsets = compute_row_offsets(keys >> 32, len(texts))
    return votes, pa.ListArray.from_arrays(offsets, keys.astype(np.int32))


def _apply_voters(docs: DataFrame, ensemble: VoterEnsemble) -> DataFrame:
    def featurize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            votes, features = _extract_votes_and_features(ensemble, batch["text"])
            packed = [row.tobytes() for row in votes.astype(np.uint8)]
            yield pa.record_batch(
                dict(doc_id=batch["doc_id"], votes=packed, features=features)
            )

    return docs.mapInArrow(
        featurize_batches, "doc_id long, votes binary, features array<int>"
    )


def _to_label_model_arrays(
    table: pa.Table, ensemble: VoterEnsemble
) -> tuple[np.ndarray, ...]:
    votes = np.frombuffer(b"".join(table["votes"].to_pylist()), np.uint8)
    labels = table["label"].cast(pa.float64()).to_numpy()
    return (
        votes.reshape(len(table), len(ensemble.names)),
        table["count"].to_numpy(),
        labels,
    )


def _predict_probabilities(weights: np.ndarray, features: pa.ListArray) -> np.ndarray:
    rows = features.value_parent_indices().to_numpy()
    feature_ids = features.flatten().to_numpy()
    log_odds = PRIOR_LOG_ODDS + np.bincount(rows, weights[feature_ids], len(features))
    return np.exp(-np.logaddexp(0, -log_odds))


def _fit_logistic(
    features: pa.ListArray,
    targets: np.ndarray,
    counts: np.ndarray,
    size: int,
    epochs: int = 500,
) -> np.ndarray:
    """Fit a logistic regression to soft targets with AdaGrad, using L2-penalized cross-entropy."""
    rows = features.value_parent_indices().to_numpy()
    feature_ids = features.flatten().to_numpy()
    weights = np.zeros(size)
    squared_gradient_sum = np.full(size, 1e-6)
    for _ in range(epochs):
        errors = counts * (targets - _predict_probabilities(weights, features))
        gradient = np.bincount(feature_ids, errors[rows], size) - weights
        squared_gradient_sum += gradient**2
        weights += 0.5 * gradient / np.sqrt(squared_gradient_sum)
    return weights
