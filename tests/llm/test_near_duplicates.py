"""Tests for text and embedding near-duplicate detection against a brute-force reference."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from moundmart.llm import linking, set_sketch
from moundmart.llm.embedding_duplicates import EmbeddingDeduplicator
from moundmart.llm.lattice import NEIGHBOUR_OFFSETS, LatticeHash, find_nearest_e8_point
from moundmart.llm.near_duplicates import NearDeduplicator
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    index_by_id,
    make_corpus,
    replace_words,
    find_connected_components,
    prose,
)
from tests.samples import make_df


def brute_force_groups(texts: dict[int, str | None]) -> dict[int, dict]:
    def get_shingles(text: str | None) -> set:
        words = (text or "").encode().lower().split()
        return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}

    def is_near_duplicate(left: set, right: set) -> bool:
        overlap = len(left & right)
        return overlap > 0 and 100 * overlap >= 75 * (len(left) + len(right) - overlap)

    shingles = {id: get_shingles(text) for id, text in texts.items()}
    edges = (
        (a, b)
        for a, b in combinations(shingles, 2)
        if is_near_duplicate(shingles[a], shingles[b])
    )
    return {
        id: {"n_shingles": len(shingles[id]), "component_id": root, "kept": id == root}
        for id, root in find_connected_components(shingles, edges).items()
    }


def make_random_hashes(seed: int, count: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(1 << 63, size=count).astype(np.uint64)


def test_merged_sketches_equal_sketch_of_union():
    left = make_random_hashes(1, 100_000)
    right = make_random_hashes(2, 30)
    left_sketch, right_sketch, union_sketch, empty_sketch = set_sketch.build_sketches(
        [left, right, np.append(left, right), left[:0]], 64
    )
    assert (
        set_sketch.merge(left_sketch, right_sketch) == union_sketch
    ).all() and not empty_sketch.any()


@pytest.mark.parametrize(
    ("shared", "own", "other"), [(750, 125, 125), (300, 0, 700), (0, 50, 90)]
)
def test_jaccard_estimate_maximises_joint_likelihood(shared, own, other):
    sets = [
        np.append(make_random_hashes(0, shared), make_random_hashes(*args))
        for args in ((1, own), (2, other))
    ]
    left_sketch, right_sketch = set_sketch.build_sketches(sets, 2000)
    (estimate,) = set_sketch.estimate_jaccard(
        left_sketch, len(sets[0]), right_sketch[None], np.array([len(sets[1])])
    )
    assert estimate == pytest.approx(shared / (shared + own + other), abs=0.03)

    u = len(sets[0]) / sum(map(len, sets))
    base = set_sketch.BASE
    grid = np.linspace(0, min(u / (1 - u), (1 - u) / u), 5000)[1:-1]
    p_greater, p_less = (
        -np.log1p(-fraction * (base - 1) / base) / np.log(base)
        for fraction in (u - (1 - u) * grid, 1 - u - u * grid)
    )
    counts = [
        (left_sketch > right_sketch).sum(),
        (left_sketch < right_sketch).sum(),
        (left_sketch == right_sketch).sum(),
    ]
    log_likelihood = counts @ np.log([p_greater, p_less, 1 - p_greater - p_less])
    assert estimate == pytest.approx(grid[log_likelihood.argmax()], abs=0.002)


def test_link_groups_finds_all_edges_across_blocks(spark):
    """Each node links only to its successor, so every pair of blocks must be compared."""

    def make_successor_matcher(tile):
        nodes = tile["node"].to_numpy()
        return lambda row, candidates: (nodes[candidates] - nodes[row] == 1) & (
            nodes[candidates] % 20 != 0
        )

    nodes_df = spark.range(60).toDF("node")
    members_df = nodes_df.withColumns({"group": F.lit(1), "blocks": F.lit(12)})
    actual = collect_sorted_rows(
        linking.link_groups(members_df, nodes_df, make_successor_matcher)
    )
    assert actual == [(node, node - node % 20) for node in range(60) if node % 20]


@pytest.mark.parametrize("crowded_blocks", [linking.CROWDED_BLOCKS, 0])
def test_text_components_match_brute_force(spark, monkeypatch, crowded_blocks):
    monkeypatch.setattr(linking, "CROWDED_BLOCKS", crowded_blocks)
    base = prose("base", 200)
    passage = prose("passage", 70)
    chain = [prose("chain", 150)]
    for step in range(6):
        chain.append(replace_words(chain[-1], step, 3))
    # The first 79 of 104 words share exactly 75% of the shingles; 78 fall just below the threshold.
    boundary_texts = [
        prose(seed, size)
        for seed, prefix_size in enumerate((79, 78))
        for size in (104, prefix_size)
    ]
    texts = [
        *chain,
        *boundary_texts,
        *(replace_words(base, i, i % 9) for i in range(70)),
        *(f"{passage} {prose(i, 20)}" for i in range(20)),
        *[
            "Few WORDS here",
            "few\twords\x0bhere",
            "few words",
            "É b",
            "é b",
            "a a a a a",
            "a " * 9,
        ],
        *EDGE_CASE_TEXTS,
        replace_words(EDGE_CASE_TEXTS[-1], 0, 100),
    ]
    actual = index_by_id(
        NearDeduplicator(block_rows=8).components(make_corpus(spark, texts))
    )
    assert actual == brute_force_groups(dict(enumerate(texts)))
    assert [actual[id]["kept"] for id in (6, 8, 10)] == [False, False, True]


def test_shared_passage_does_not_trigger_all_pairs_comparison(spark, monkeypatch):
    texts = [f"{prose('passage', 100)} {prose(i, 50)}" for i in range(3000)]
    texts.append(replace_words(texts[0], 0, 2))
    row_counts = []
    original_pair_tiles = linking.pair_tiles

    def spy_pair_tiles(members_df):
        row_counts.append(original_pair_tiles(members_df).count())
        return original_pair_tiles(members_df)

    monkeypatch.setattr(linking, "pair_tiles", spy_pair_tiles)
    monkeypatch.setattr(linking, "CROWDED_BLOCKS", 1)
    components_df = NearDeduplicator(block_rows=8).components(make_corpus(spark, texts))
    assert collect_sorted_rows(
        components_df.filter("NOT kept"), "doc_id", "component_id"
    ) == [(3000, 0)]
    assert row_counts and sum(row_counts) < len(texts)


def test_nearest_e8_point_has_no_closer_neighbour():
    points = np.random.default_rng(3).normal(0, 3, (2000, 8))
    nearest = find_nearest_e8_point(points)
    assert len(NEIGHBOUR_OFFSETS) == 240
    assert (nearest.sum(axis=1) % 2 == 0).all() and (
        (nearest - nearest[:, :1]) % 1 == 0
    ).all()
    assert ((points - nearest) @ NEIGHBOUR_OFFSETS.T).max() <= 1


@pytest.mark.parametrize(
    ("length", "vectors"), [(5, 0), (64, 1000), (768, 1000), (64, 10**9)]
)
def test_vectors_at_threshold_collide_with_high_probability(length, vectors):
    def normalise(rows: np.ndarray) -> np.ndarray:
        return rows / np.linalg.norm(rows, axis=1, keepdims=True)

    def compute_collision_rate(candidates: np.ndarray) -> float:
        buckets = (
            LatticeHash.sized_for(vectors).buckets(rows)
            for rows in (anchors, candidates)
        )
        return np.mean([np.isin(left, right).any() for left, right in zip(*buckets)])

    anchors, noise = map(
        normalise, np.random.default_rng(4).normal(size=(2, 1000, length))
    )
    orthogonal = normalise(
        noise - (noise * anchors).sum(axis=1, keepdims=True) * anchors
    )
    assert (
        compute_collision_rate(0.95 * anchors + np.sqrt(1 - 0.95**2) * orthogonal)
        >= 0.995
    )
    assert compute_collision_rate(orthogonal) <= 0.002


def test_embedding_components_match_brute_force(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(40, 32))
    cluster = (
        centres[0] + rng.normal(size=(80, 32)) * np.linspace(0.01, 0.45, 80)[:, None]
    )
    valid_vectors = np.concatenate(
        [centres, cluster, cluster[:3], centres[1:3], 3 * centres[2:4]]
    )
    singletons = [None, [], [0.0] * 32, [0.0] * 32, [1.0]]
    singletons += [[1.0, value] for value in (None, np.nan, np.inf) * 2]
    vectors = [*valid_vectors.tolist(), *singletons]
    vectors[len(valid_vectors) - 1] = (1e200 * valid_vectors[-1]).tolist()
    rows = [*enumerate(vectors), (0, vectors[0]), (None, vectors[1])]
    embeddings_df = make_df(spark, "vec_id long, embedding array<double>", rows)
    embeddings_df = embeddings_df.withColumns(
        {name: F.lit(0) for name in (*CONFLICTING_COLUMNS, "vector")}
    )

    unit_vectors = valid_vectors / np.linalg.norm(valid_vectors, axis=1, keepdims=True)
    adjacency = np.pad(
        (unit_vectors @ unit_vectors.T >= 0.95)
        & ~np.eye(len(unit_vectors), dtype=bool),
        (0, len(singletons)),
    )
    roots = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    assert index_by_id(
        EmbeddingDeduplicator(block_rows=8).components(embeddings_df), "vec_id"
    ) == {
        id: {"n_links": adjacency[id].sum(), "component_id": root, "kept": id == root}
        for id, root in roots.items()
    }
