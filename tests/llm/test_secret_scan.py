"""Tests for secret scanning and its CRF tagger. All credentials are fake and grant no access."""

from __future__ import annotations

from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from moundmart.llm import crf
from moundmart.llm.secret_examples import generate_examples
from moundmart.llm.secret_scan import (
    redact,
    scan_secrets,
    find_tagged_spans,
    train_tagger,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, index_by_id, make_corpus, prose


@pytest.fixture(scope="module")
def tagger(spark):
    return train_tagger(make_corpus(spark, [*map(prose, range(300)), *EDGE_CASE_TEXTS]))


def score_all_paths(
    emissions: np.ndarray, transitions: np.ndarray
) -> dict[tuple, float]:
    """Score every tag sequence, using the outside tag as the start and end state."""
    return {
        tags: sum(transitions[step] for step in pairwise((0, *tags, 0)))
        + sum(emissions[tag - 1, i] for i, tag in enumerate(tags) if tag)
        for tags in product(crf.TAGS, repeat=emissions.shape[1])
    }


def test_decode_returns_highest_scoring_path():
    rng = np.random.default_rng(1)
    for _ in range(100):
        emissions = rng.normal(-2, 4, (2, 6))
        transitions = rng.normal(0, 1.5, (3, 3))
        scores = score_all_paths(emissions, transitions)
        assert tuple(crf.Crf(None, transitions).decode(emissions)) == max(
            scores, key=scores.get
        )


def test_training_converges_to_observed_frequencies():
    tag_sequences = [(1, 2)] * 6 + [(1, 0)] * 3 + [(0, 0)]
    model = crf.fit(
        np.array([[0, 1] * 10]), np.ravel(tag_sequences), np.full(10, 2), 400, l2=1e-4
    )
    scores = score_all_paths(model.emissions([np.array([0, 1])]), model.transitions)
    probabilities = (
        np.exp([scores[1, 2], scores[1, 0], scores[0, 0]])
        / np.exp([*scores.values()]).sum()
    )
    assert probabilities == pytest.approx([0.6, 0.3, 0.1], abs=0.01)


def test_tagger_finds_exact_spans_of_unseen_credentials(tagger):
    examples = list(
        generate_examples([(prose(-i, 12), []) for i in range(1, 200)], 1500, seed=99)
    )
    spans = find_tagged_spans(pa.array([text for text, _ in examples]), tagger)
    actual = {(row, start, end) for row, _, start, end in spans}
    expected = {
        (row, *span) for row, (_, spans) in enumerate(examples) for span in spans
    }
    assert len(actual & expected) >= 0.95 * max(len(actual), len(expected))


def test_scan_combines_regex_and_tagger_spans(spark, tagger):
    digest = "0123456789abcdef" * 2
    access_key = "AKIA" + "MADEUP42" * 2
    cases = [
        (f'😀 Token = "{digest}" é', '😀 [SECRET]" é', ["assign", "hex"]),
        (f"{access_key} and AKIA", "[SECRET] and AKIA", ["access"]),
        (f"né ghp_{'aZ3kQ9' * 6} ra", "né [SECRET] ra", ["tagged"]),
        (
            "Authorization: Bearer x7Kq2LmP9zRt4Vw",
            "Authorization: Bearer [SECRET]",
            ["tagged"],
        ),
        (
            "so the password is Walrus2931 now",
            "so the password is [SECRET] now",
            ["tagged"],
        ),
        ("so the version is Walrus2931 now", None, []),
        ("password = null, port = 5432, name = getDefaultConfiguration", None, []),
        *((text, None, []) for text in EDGE_CASE_TEXTS),
        (f"{EDGE_CASE_TEXTS[-1]} {digest}", f"{EDGE_CASE_TEXTS[-1]} [SECRET]", ["hex"]),
    ]
    actual = index_by_id(
        scan_secrets(make_corpus(spark, [text for text, *_ in cases]), tagger)
    )
    for (text, redacted, kinds), row in zip(cases, actual.values(), strict=True):
        assert [span["kind"] for span in row["spans"]] == kinds, text[:80]
        assert row["text"] == (redacted or text or "")
    assert [(span["start"], span["end"]) for span in actual[0]["spans"]] == [
        (2, 43),
        (11, 43),
    ]


def test_overlapping_spans_are_fully_redacted():
    spans = [(2, 6, "assign"), (4, 6, "hex"), (2, 6, "tagged"), (5, 8, "tagged")]
    expected_spans = [(2, 6, "assign"), (4, 6, "hex"), (5, 8, "tagged")]
    assert redact("0123456789", spans) == ("01[SECRET][SECRET]89", expected_spans)


def test_texts_are_redacted_without_a_shuffle(spark, tagger):
    docs_df = spark.range(100).selectExpr("id AS doc_id", "md5(string(id)) AS text")
    scanned_df = scan_secrets(docs_df, tagger)
    assert {row.text for row in scanned_df.collect()} == {"[SECRET]"}
    assert "Exchange" not in scanned_df._jdf.queryExecution().executedPlan().toString()
