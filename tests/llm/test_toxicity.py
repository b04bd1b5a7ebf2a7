"""Tests for the label model on simulated votes and the toxicity classifier on synthetic insults."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest

from moundmart.llm.label_model import ABSTAIN, CLEAN, TOXIC, LabelModel
from moundmart.llm.toxicity import score_toxicity, train_toxicity
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    index_by_id,
    make_corpus,
    prose,
)
from tests.samples import make_df

LABELS_SCHEMA = "doc_id long, toxic int"


def test_label_model_learns_accuracies_and_dependencies_without_labels():
    rng = np.random.default_rng(1)
    accuracies = np.array([0.9, 0.85, 0.8, 0.8, 0.75, 0.65])
    y_true = rng.random(40_000) < 0.3
    is_correct = rng.random((len(y_true), 6)) < accuracies
    votes = np.where(is_correct == y_true[:, None], TOXIC, CLEAN)
    votes[rng.random(votes.shape) < 0.2] = ABSTAIN
    votes = votes[:, [0, 1, 2, 3, 4, 5, 5, 5]]
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = LabelModel.fit(patterns, counts, np.full(len(counts), np.nan))

    assert model.accuracies[:6] == pytest.approx(accuracies, abs=0.03)
    assert model.dependence[5, 6] > 20 * model.dependence[0, 1]
    majority_vote = (votes == TOXIC).sum(axis=1) > (votes == CLEAN).sum(axis=1)
    assert ((model.posterior(votes) > 0.5) == y_true).mean() > (
        majority_vote == y_true
    ).mean() + 0.05


def test_classifier_learns_unseen_language_from_few_labels(spark):
    rng = Random(2)
    insults = [f"grok{suffix}" for suffix in SYLLABLES]
    y_true = [id % 6 == 0 for id in range(600)]
    texts = [
        " ".join([prose(id), *rng.sample(insults, 3 * y_true[id])]) for id in range(600)
    ]
    texts += [*EDGE_CASE_TEXTS, f"{EDGE_CASE_TEXTS[-1]} «GROKBA», grokke!"]
    y_true += [False] * len(EDGE_CASE_TEXTS) + [True]
    labels = [(id, int(y_true[id])) for id in range(150)] + [
        (0, 0),
        (200, None),
        (None, 1),
        (-1, 1),
    ]
    docs_df = make_corpus(spark, texts)
    scores = index_by_id(
        train_toxicity(docs_df, make_df(spark, LABELS_SCHEMA, labels)).score(docs_df)
    )
    assert [row["score"] >= 0.5 for row in scores.values()] == y_true
    assert 0 < scores[600]["score"] == scores[601]["score"] < 0.1
    assert (
        index_by_id(score_toxicity(docs_df, make_df(spark, LABELS_SCHEMA, labels)))
        == scores
    )


def test_classifier_trains_on_weak_supervision_without_labels(spark):
    insults = [
        "you stupid idiot, shut up",
        "worthless pathetic scum",
        "a disgusting moron and loser",
    ]
    texts = [
        f"{prose(id)} {insults[id % 3] if id % 7 == 0 else ''}" for id in range(200)
    ]
    docs_df = make_corpus(spark, texts)
    scores = index_by_id(
        train_toxicity(docs_df, make_df(spark, LABELS_SCHEMA, [])).score(docs_df)
    )
    assert [id for id, row in scores.items() if row["score"] >= 0.5] == list(
        range(0, 200, 7)
    )


def test_vocabulary_size_limits_are_configurable(spark):
    # The insults are synthetic.
    docs_df = make_corpus(
        spark, [f"{prose(id)} {'grokba zulfem' * (id % 4 == 0)}" for id in range(40)]
    )
    labels_df = make_df(
        spark, LABELS_SCHEMA, [(id, int(id % 4 == 0)) for id in range(40)]
    )

    def count_terms(**limits: int) -> int:
        return len(train_toxicity(docs_df, labels_df, **limits).panel.terms)

    assert count_terms(learned_terms=3) == count_terms(candidate_terms=1) + 2
