"""Tests for benchmark contamination detection on exact, edited, partial and absent matches."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from moundmart.llm.decontamination import (
    GAP,
    MATCH,
    MISMATCH,
    ContaminationDetector,
    align_smith_waterman,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_id,
    make_corpus,
    replace_words,
    prose,
)
from tests.samples import make_df


def reference_alignment_score(item: list[int], passage: list[int]) -> int:
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, item_token in enumerate(item):
        for j, passage_token in enumerate(passage):
            diagonal = scores[i, j] + (
                MATCH if item_token == passage_token else MISMATCH
            )
            scores[i + 1, j + 1] = max(
                0, diagonal, scores[i, j + 1] + GAP, scores[i + 1, j] + GAP
            )
    return scores.max()


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 3)), st.lists(st.integers(0, 3)))
def test_alignment_matches_reference_smith_waterman(item, passage):
    score, start, end = align_smith_waterman(np.array(item), np.array(passage))
    assert (
        score
        == reference_alignment_score(item, passage)
        == reference_alignment_score(item, passage[start:end])
    )


@pytest.mark.parametrize("broadcast_rows", [1_000_000, -1])
def test_flags_only_contaminated_documents(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr("moundmart.operators.sizes.BROADCAST_ROWS", broadcast_rows)
    boilerplate = "which of the following is true"
    items = [prose("question", 40), prose("essay", 200), prose("popular", 16)]
    items += [f"{boilerplate} {prose(('quiz', i), 12)}" for i in range(25)]
    question = items[0].split()
    reworded = [*question[:10], "well", "then", *question[10:20], *question[23:]]
    cases = [
        (f"{prose(0, 7)} {items[0]} {prose(1)}", [0]),
        (", ".join(question).upper(), [0]),
        (f"{prose(2)} {replace_words(items[0], 0, 10)}", [0]),
        (" ".join(reworded), [0]),
        (f"{prose(3)} {' '.join(items[1].split()[50:65])} {items[3]}", [1, 3]),
        (f"{prose(4)} {' '.join(question[:6])} {prose(5)}", []),
        (" ".join(reversed(question)), []),
        (f"{boilerplate} {prose(6)}", []),
        *((f"{prose(i)} {items[2]} {items[2]}", [2]) for i in range(10, 40)),
        *((text, []) for text in EDGE_CASE_TEXTS),
        (f"{EDGE_CASE_TEXTS[-1]} {items[0]}", [0]),
    ]
    rows = [*enumerate(items), (0, items[0]), (98, None), (None, "one")]
    benchmark_df = make_df(spark, "item_id long, text string", rows)
    actual = index_by_id(
        ContaminationDetector().matches(
            make_corpus(spark, [text for text, _ in cases]), benchmark_df
        )
    )
    assert [
        [match["item_id"] for match in row["matches"]] for row in actual.values()
    ] == [expected for _, expected in cases]
    assert actual[0]["matches"] == [
        {"item_id": 0, "score": 1.0, "first_word": 7, "end_word": 47}
    ]
    assert actual[3]["matches"][0]["score"] == (37 * MATCH + 5 * GAP) / (40 * MATCH)


def test_shared_passage_matches_every_item_containing_it(spark):
    passage = prose("reading", 60)
    items = [f"{passage} {prose(('asked', i), 4 + i % 3)}" for i in range(25)]
    texts = [
        f"{prose(0, 7)} {passage} {prose(1)}",
        f"{passage} {prose(2, 5)}",
        items[4],
        prose(3),
    ]
    benchmark_df = make_df(spark, "item_id long, text string", list(enumerate(items)))
    actual = index_by_id(
        ContaminationDetector().matches(make_corpus(spark, texts), benchmark_df)
    )
    assert [len(row["matches"]) for row in actual.values()] == [25, 25, 25, 0]
    for text, row in zip(texts, actual.values()):
        for match in row["matches"]:
            item = items[match["item_id"]].split()
            assert match["score"] == reference_alignment_score(item, text.split()) / (
                MATCH * len(item)
            )


@pytest.mark.parametrize(
    ("replaced", "score"),
    [((2, 6, 10, 14, 18), 0.625), ((3, 6, 9, 12, 15, 18), 0.55)],
    ids=["four seeds left", "one seed left"],
)
def test_detects_edited_item_regardless_of_copy_count(spark, replaced, score):
    # The edits are synthetic.
    item = prose("short", 20)
    edited_item = " ".join(
        "other" if i in replaced else word for i, word in enumerate(item.split())
    )
    starts = [i % 30 for i in range(300)]
    docs_df = make_corpus(
        spark, [f"{'filler ' * start}{edited_item}" for start in starts]
    )
    benchmark_df = make_df(spark, "item_id long, text string", [(0, item)])
    actual = index_by_id(ContaminationDetector().matches(docs_df, benchmark_df))
    assert sum(len(row["matches"]) for row in actual.values()) == len(starts)
    assert [row["matches"] for row in actual.values()] == [
        [{"item_id": 0, "score": score, "first_word": start, "end_word": start + 20}]
        for start in starts
    ]
