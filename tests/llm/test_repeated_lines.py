"""Tests for deduplicating runs of lines, using hand-crafted cases and a brute-force reference."""

from __future__ import annotations

from random import Random

import pytest

from moundmart.llm.repeated_lines import remove_repeated_runs
from tests.llm.corpora import EDGE_CASE_TEXTS, index_by_id, make_corpus, prose


def make_lines(seed: object, *word_counts: int) -> str:
    return "\n".join(prose((seed, i), count) for i, count in enumerate(word_counts))


def reference_deduplicate_lines(texts: list[str], run_words: int) -> list[str]:
    """Remove every previously seen run of lines that has at least ``run_words`` words."""
    seen, deduplicated = set(), []
    for text in texts:
        lines, duplicate_indices = text.split("\n"), set()
        for start in range(len(lines)):
            for end in range(start + 1, len(lines) + 1):
                if len(" ".join(run := tuple(lines[start:end])).split()) >= run_words:
                    duplicate_indices.update(range(start, end) if run in seen else ())
                    seen.add(run)
        deduplicated.append(
            "\n".join(
                line for i, line in enumerate(lines) if i not in duplicate_indices
            )
        )
    return deduplicated


def test_removes_only_later_occurrences_of_repeated_runs(spark):
    menu = make_lines("menu", *[2] * 30)
    paragraph = prose("paragraph", 55)
    short_run = make_lines("short", 9, 10)
    padded_menu = "\n\n".join(f"  {line}\r" for line in menu.split("\n"))
    repeated_run = make_lines("refrain", 10, 10)
    cases = [
        (f"first\n{menu}\n{paragraph}\n{short_run}", None),
        (f"before\n\n{menu}\nafter\n", "before\n\nafter\n"),
        (f"{padded_menu}\nend", "end"),
        (f"{paragraph}\nbetween\n{paragraph}", "between"),
        (f"nineteen words stay\n{short_run}", None),
        (f"{repeated_run}\nverse\n{repeated_run}", f"{repeated_run}\nverse"),
        (f"{paragraph} goes on", None),
        (menu, ""),
        ("la\n" * 500, "la\n"),
        *((text, None) for text in EDGE_CASE_TEXTS),
    ]
    actual = index_by_id(
        remove_repeated_runs(make_corpus(spark, [text for text, _ in cases]))
    )
    assert [row["text"] for row in actual.values()] == [
        text if expected is None else expected for text, expected in cases
    ]
    assert [actual[id]["removed_lines"] for id in range(4)] == [0, 30, 59, 2]


@pytest.mark.parametrize(("run_words", "gram_words"), [(20, 12), (40, 8)])
def test_winnowing_matches_brute_force(spark, run_words, gram_words):
    rng = Random(run_words)
    word_counts = [
        rng.choices((3, 4, 7, 30, 90), (8, 8, 4, 2, 1), k=n % 14 + 1) for n in range(40)
    ]
    passages = [make_lines(i, *counts) for i, counts in enumerate(word_counts)]
    texts = [
        "\n".join(
            f"{rng.choice(passages)}\n{prose((id, part, 'own'), 6)}"
            for part in range(3)
        )
        for id in range(60)
    ]
    # Reuse a few lines in random order, so a fingerprint's first occurrence is rarely the best match.
    common_lines = make_lines("common", 1, 2, 5, 9, 13, 14, 25, 45).split("\n")
    texts += ["\n".join(rng.choices(common_lines, k=12)) for _ in range(150)]
    actual = index_by_id(
        remove_repeated_runs(make_corpus(spark, texts), run_words, gram_words)
    )
    assert (
        [row["text"] for row in actual.values()]
        == reference_deduplicate_lines(texts, run_words)
        != texts
    )
