"""Tests for redacting PII and quasi-identifiers. All addresses and numbers are synthetic."""

from __future__ import annotations

import re
from random import Random

from moundmart.llm.personal_data import PiiSanitiser
from tests.llm.corpora import EDGE_CASE_TEXTS, index_by_id, make_corpus

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+){3}",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def find_reference_entities(text: str) -> list[tuple[str, int, int]]:
    def is_valid(kind: str, value: str) -> bool:
        digits = [int(char) for char in reversed(value) if char.isdigit()]
        if kind == "card":
            luhn_sum = sum(
                sum(divmod(digit * (1 + i % 2), 10)) for i, digit in enumerate(digits)
            )
            return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0
        if kind == "ip":
            return max(map(int, value.split("."))) <= 255
        return kind == "email" or 9 <= len(digits) <= 15

    return [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    ]


def test_entities_match_reference_patterns(spark):
    rng = Random(1)
    fragments = "a@b.c _d@e.f 1.2.3.4 0255. 256. 4111-1111-1111-1111 +1 (555) 0100 😀 é . - @ 7".split()
    texts = [
        "".join(rng.choices([*fragments, " ", " "], k=12)) for _ in range(300)
    ] + EDGE_CASE_TEXTS
    actual = index_by_id(
        PiiSanitiser(min_documents=1000).sanitise(make_corpus(spark, texts))
    )
    for text, row in zip(texts, actual.values(), strict=True):
        spans = [(span["kind"], span["start"], span["end"]) for span in row["spans"]]
        assert sorted(spans) == sorted(find_reference_entities(text or ""))
        redacted_offsets = {i for _, start, end in spans for i in range(start, end)}
        remaining_text = "".join(
            char for i, char in enumerate(text or "") if i not in redacted_offsets
        )
        assert re.sub(r"\[[A-Z]+]", "", row["text"]) == remaining_text
    assert {span["kind"] for row in actual.values() for span in row["spans"]} == set(
        REFERENCE_PATTERNS
    )


def test_redacts_only_terms_that_identify_an_entity(spark):
    template = "😀 Harpist of Zumbrota, write to {} on {}"
    cases = [
        *(
            (
                template.format(address, day),
                f"😀 har* of [REMOVED], write to [EMAIL] on {day}",
            )
            for address, day in zip(("jo@x.invalid", "JO@x.invalid") * 3, "abcdef")
        ),
        *((f"write to us on a harbour of {day}", None) for day in "abcdef" * 2),
        ("a harpist without an address", None),
        *[("only copies say quokka 10.0.0.1", "only copies say quokka [IP]")] * 4,
        ("﻿once: narwhal +1 (555) 555-0100.", "﻿once: narwhal [PHONE]."),
        ("Ada Quill met Ada Quillon", "[PROTECTED] met Ada Quillon"),
        ("7" * 200_000 + " " + "a" * 200_000, None),
        ("k@x.invalid " * 5_000, "[EMAIL] " * 5_000),
    ]
    docs_df = make_corpus(spark, [text for text, _ in cases])
    actual = index_by_id(PiiSanitiser(protected=["ada quill"]).sanitise(docs_df))
    assert [row["text"] for row in actual.values()] == [
        expected or text for text, expected in cases
    ]
    assert [tuple(span.values()) for span in actual[0]["spans"]] == [
        (2, 9, "generalised"),
        (13, 21, "removed"),
        (32, 44, "email"),
    ]


def test_detects_shortest_entity_of_each_kind_in_isolation(spark, monkeypatch):
    monkeypatch.setattr("moundmart.operators.sizes.BROADCAST_ROWS", -1)
    shortest = {
        "a@b.c": "EMAIL",
        "1.2.3.4": "IP",
        "4222222222222": "CARD",
        "+123456789": "PHONE",
    }
    near_misses = [
        "a@b",
        "1.2.3",
        "422222222222",
        "+12345678",
        "256.1.1.1",
        "in 2024, for 3.50",
    ]
    actual = index_by_id(
        PiiSanitiser().sanitise(make_corpus(spark, [*shortest, *near_misses]))
    )
    placeholders = [f"[{kind}]" for kind in shortest.values()]
    assert [row["text"] for row in actual.values()] == placeholders + near_misses
