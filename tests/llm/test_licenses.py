"""Tests for license detection on complete, edited and adjacent notices and incidental mentions."""

from __future__ import annotations

from moundmart.llm.license_templates import LICENSE_PHRASES, list_license_phrases
from moundmart.llm.licenses import scan_licenses
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_id,
    make_corpus,
    replace_words,
    prose,
)
from tests.samples import make_df


def test_detects_every_license_phrase_without_false_positives(spark):
    mit_grant = LICENSE_PHRASES["MIT"][-1]
    indexed_phrases = enumerate(list_license_phrases())
    cases = [
        *(
            (f"{prose(n, n)} {text} {prose(-n)}", [name])
            for n, (name, text) in indexed_phrases
        ),
        (replace_words(mit_grant, 1, 2).upper().replace(" ", "\n * "), ["MIT"]),
        (f"All rights reserved. {LICENSE_PHRASES['BSD'][0]}", ["BSD", "Proprietary"]),
        ("Licensed under CC BY-NC 4.0. " * 3, ["CC-BY-NC-4.0"]),
        (f"{mit_grant[:150]} {prose(1, 300)} {mit_grant[150:]}", []),
        ("She studied at MIT and has a license; all rights are hers.", []),
        *((text, []) for text in EDGE_CASE_TEXTS),
        (f"{EDGE_CASE_TEXTS[-1]} Released under the MIT License", ["MIT"]),
    ]
    actual = index_by_id(
        scan_licenses(make_corpus(spark, [text for text, _ in cases]))
    ).values()
    assert [[match["license"] for match in row["matches"]] for row in actual] == [
        expected for _, expected in cases
    ]
    assert list(actual)[-1]["matches"] == [
        {"license": "MIT", "containment": 1.0, "first_word": 60_001, "end_word": 60_005}
    ]


def test_banding_matches_brute_force_containment(spark):
    def get_shingles(text: str) -> set:
        return set(zip(*(text.split()[shift:] for shift in range(3))))

    templates = {f"L{size}": prose(size, size) for size in (6, 13, 25, 46, 90, 200)}
    texts = [
        f"{prose(edits, 7 * edits)} {replace_words(text, edits, edits)} {prose((name, edits))}"
        for name, text in templates.items()
        for edits in range(6)
    ]
    template_rows = [
        *templates.items(),
        *templates.items(),
        ("short", "two words"),
        (None, None),
    ]
    actual_df = scan_licenses(
        make_corpus(spark, texts),
        make_df(spark, "license string, text string", template_rows),
    )
    template_shingles = {name: get_shingles(text) for name, text in templates.items()}
    for text, row in zip(texts, index_by_id(actual_df).values(), strict=True):
        containment = {
            name: len(shingles & get_shingles(text)) / len(shingles)
            for name, shingles in template_shingles.items()
        }
        expected = {name: score for name, score in containment.items() if score >= 0.8}
        assert {
            match["license"]: match["containment"] for match in row["matches"]
        } == expected
