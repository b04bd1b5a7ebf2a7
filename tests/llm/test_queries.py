"""Tests for the corpus queries and pipeline on realistic, empty and hand-crafted tables."""

from __future__ import annotations

import re
import zlib
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from moundmart.llm import queries
from moundmart.sources.folders import materialize
from tests.comparing import sha256
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_id,
    make_corpus,
    replace_words,
    prose,
)
from tests.llm.test_near_duplicates import brute_force_groups
from tests.llm.test_personal_data import find_reference_entities
from tests.samples import make_arrow_table

QUERIES = [
    corpus_pipeline.run,
    queries.token_file_index,
    queries.near_duplicate_groups,
    queries.license_notices,
    queries.secret_spans,
    queries.benchmark_leaks,
    queries.personal_data_spans,
    queries.deduplicated_lines,
    queries.packed_pieces,
    queries.embedding_groups,
    queries.toxicity_scores,
]


def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def checksum(token_ids: list[int]) -> int:
    return zlib.crc32(np.array(token_ids, "<u4"))


def format_spans(spans) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


@pytest.fixture(scope="module")
def texts(season) -> dict[int, str]:
    return {row["doc_id"]: row["text"] or "" for row in table(season, "documents")}


@pytest.fixture(scope="module")
def bare(season, tmp_path_factory) -> str:
    """Return a directory of empty corpus tables with the original schemas."""
    data_dir = tmp_path_factory.mktemp("bare")
    for name in ("documents", "embeddings", "labels", "benchmark"):
        filename = f"{name}.parquet"
        pq.write_table(
            pq.read_schema(Path(season, filename)).empty_table(), data_dir / filename
        )
    return str(data_dir)


@pytest.fixture(scope="module")
def result(spark, pool, season, bare):
    """Submit all queries up front and return a result lookup by query and data directory."""
    submit = cache(
        lambda query, data_dir: pool.submit(lambda: query(spark, data_dir).toArrow())
    )
    for query in QUERIES:
        for data_dir in (season, bare):
            submit(query, data_dir)
    return lambda query, data_dir=season: submit(query, data_dir).result()


@pytest.fixture
def per_document(result, texts):
    def get_rows_by_doc_id(query) -> dict[int, dict]:
        rows = result(query).to_pylist()
        assert sorted(row["doc_id"] for row in rows) == sorted(texts)
        return {row.pop("doc_id"): row for row in rows}

    return get_rows_by_doc_id


@pytest.mark.parametrize("query", QUERIES)
def test_empty_input_preserves_output_schema(result, bare, query):
    empty = result(query, bare)
    populated = result(query)
    assert empty.num_rows == 0 < populated.num_rows
    assert (empty.schema.names, empty.schema.types) == (
        populated.schema.names,
        populated.schema.types,
    )


def test_token_file_index(per_document, texts, plain_ids):
    rows = per_document(queries.token_file_index)
    start = 0
    for id in sorted(texts):
        token_ids = plain_ids(texts[id])
        assert rows[id] == {
            "start": start,
            "n_tokens": len(token_ids),
            "ids_crc32": checksum(token_ids),
        }
        start += len(token_ids)


def test_packed_pieces(result, texts, plain_ids):
    token_ids = {id: plain_ids(text) for id, text in texts.items()}
    pieces = result(queries.packed_pieces).to_pandas()
    for piece in pieces.itertuples():
        assert piece.ids_crc32 == checksum(
            token_ids[piece.doc_id][piece.start :][: piece.length]
        )
        assert piece.doc_tokens == len(token_ids[piece.doc_id])
    for group_col, offset_col in (("doc_id", "start"), ("sequence_id", "offset")):
        ordered = pieces.sort_values(offset_col)
        assert (
            ordered.groupby(group_col).length.cumsum() - ordered.length
            == ordered[offset_col]
        ).all()
    sequence_lengths = pieces.groupby("sequence_id").length.sum()
    assert sequence_lengths.sum() == sum(map(len, token_ids.values()))
    assert 0.99 * 4096 < sequence_lengths.mean() and sequence_lengths.max() <= 4096


def test_near_duplicate_groups(per_document, texts):
    assert per_document(queries.near_duplicate_groups) == brute_force_groups(texts)


def test_license_notices(per_document, texts):
    flagged_ids = {
        id
        for id, row in per_document(queries.license_notices).items()
        if row["licenses"]
    }
    assert flagged_ids == {
        id for id, text in texts.items() if re.search("(?i)license|reserved", text)
    }


def test_secret_spans(per_document, texts):
    keyword_pattern = r"(?ai)(?:password|passwd|secret|token|api_?key)"
    patterns = {
        "assign": keyword_pattern + r"""["']? *[:=] *["']?[A-Za-z0-9+/_.=-]{6,}""",
        "access": "AKIA[A-Z0-9]{16,}",
        "hex": "[0-9a-f]{24,}",
    }
    for id, row in per_document(queries.secret_spans).items():
        matches = {
            kind: list(re.finditer(pattern, texts[id]))
            for kind, pattern in patterns.items()
        }
        spans = [(kind, *match.span()) for kind in matches for match in matches[kind]]
        assert row["base_sha256"] == sha256(
            format_spans(sorted(spans, key=lambda span: span[1]))
        )
        assert [row[f"n_{kind}"] for kind in matches] == list(
            map(len, matches.values())
        )
        assert all(format_spans([span]) in row["spans"].split(",") for span in spans)


def test_personal_data_spans(per_document, texts):
    for id, row in per_document(queries.personal_data_spans).items():
        spans = find_reference_entities(texts[id])
        assert row["base_sha256"] == sha256(format_spans(spans))
        assert row["spans"].startswith(format_spans(spans)) and bool(
            row["spans"]
        ) == bool(spans)
        assert row["n_email"] + row["n_ip"] + row["n_card"] + row["n_phone"] == len(
            spans
        )


def test_benchmark_leaks(per_document, texts, season):
    def get_ngrams(text: str, size: int) -> set:
        words = re.findall(r"\w+", text.lower())
        return set(zip(*(words[shift:] for shift in range(size))))

    def find_overlapping_docs(size: int) -> set[int]:
        benchmark_ngrams = set().union(
            *(get_ngrams(item["text"], size) for item in table(season, "benchmark"))
        )
        return {
            id
            for id, text in texts.items()
            if get_ngrams(text, size) & benchmark_ngrams
        }

    flagged_ids = {
        id
        for id, row in per_document(queries.benchmark_leaks).items()
        if row["contaminated"]
    }
    assert set() < find_overlapping_docs(13) <= flagged_ids <= find_overlapping_docs(6)


def test_deduplicated_lines(per_document, texts):
    rows = per_document(queries.deduplicated_lines)
    seen = set()
    for id in sorted(texts):
        input_lines, output_lines = texts[id].split("\n"), rows[id]["text"].split("\n")
        assert {line.strip() for line in input_lines} - seen <= {
            line.strip() for line in output_lines
        } | {""}
        assert not [
            line for line in output_lines if line in seen and len(line.split()) >= 20
        ]
        seen.update(line.strip() for line in input_lines)


def test_toxicity_scores(per_document, season):
    rows = per_document(queries.toxicity_scores)
    for id, row in rows.items():
        assert row["held_out"] == (zlib.crc32(str(id).encode()) % 5 == 0)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
    held_out_labels = [
        label for label in table(season, "labels") if rows[label["doc_id"]]["held_out"]
    ]
    errors = sum(
        rows[label["doc_id"]]["predicted"] != label["toxic"]
        for label in held_out_labels
    )
    assert errors <= sum(label["toxic"] for label in held_out_labels) / 2


def test_each_stage_drops_expected_documents_and_preserves_schema(spark, tmp_path):
    item = prose("item", 30)
    paragraph = prose("paragraph")
    original = prose("original", 300)
    texts = [
        original,
        f"{prose(1)}\n{paragraph}",
        f"{paragraph}\n{prose(2)}",
        original,
        replace_words(original, 0, 2),
        f"{prose(5)} {item}",
        *(f"{prose(id)} you stupid idiot, loser" for id in range(6, 16)),
        *map(prose, range(16, 60)),
        *EDGE_CASE_TEXTS,
    ]
    labels = ({"doc_id": id, "toxic": int(id < 16)} for id in range(6, 60, 2))
    pq.write_table(
        make_arrow_table("doc_id long, toxic int", labels), tmp_path / "labels.parquet"
    )
    benchmark = make_arrow_table(
        "item_id long, text string", [{"item_id": 1, "text": item}]
    )
    pq.write_table(benchmark, tmp_path / "benchmark.parquet")

    docs_df = make_corpus(spark, texts).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    expected_dtypes = docs_df.dtypes
    remaining_ids = set(range(len(texts)))
    dropped_by_stage = [set(range(6, 16)), {3}, {4, texts.index("tie tie") + 1}, {5}]
    for (_, stage), dropped_ids in zip(corpus_pipeline.STAGES, dropped_by_stage):
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        remaining_ids -= dropped_ids
        assert (
            docs_df.dtypes == expected_dtypes
            and set(index_by_id(docs_df)) == remaining_ids
        )
    assert docs_df.where("doc_id = 2").select("text", "n_chars").first() == (
        prose(2),
        len(prose(2)),
    )
    pieces_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, str(tmp_path))
    assert {piece.doc_id for piece in pieces_df.collect()} == remaining_ids
