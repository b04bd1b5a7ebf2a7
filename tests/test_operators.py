"""Tests for the generic operators, against hand-computed rows or Python reference results."""

from __future__ import annotations

import random
import statistics
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from moundmart.operators import upserts
from moundmart.operators.cleaning import (
    align_to_schema,
    clean_items,
    decimals_to_doubles,
)
from moundmart.operators.components import connected_components
from moundmart.operators.history import join_as_of, get_scd2_changes
from moundmart.operators.joins import matching, skew_join, filter_by_keys
from moundmart.operators.medians import with_median
from moundmart.operators.nearest import nearest_neighbours
from moundmart.operators.ordered import OrderedGroups
from moundmart.operators.versions import get_changed_since
from moundmart.sources.schemas import GAMES
from tests.comparing import collect_sorted_rows, sha256
from tests.samples import deliveries, make_df, game, hour, format_save_time


def test_cleaning_matches_column_names_case_insensitively(spark):
    # The email address is synthetic.
    df = make_df(
        spark, "id string, Email string, PK string", [("a", "a@example.invalid", "u#1")]
    )
    cleaned_rows = [row.asDict() for row in clean_items(df).collect()]
    assert cleaned_rows == [{"id": "a", "Email": sha256("a@example.invalid")}]


def test_schema_alignment_adds_drops_and_casts_columns(spark):
    df = make_df(
        spark, "extra int, SPEED string, id string", [(1, "3.5", "a"), (2, "NaN", "b")]
    )
    aligned_df = align_to_schema(
        df, StructType.fromDDL("id string, speed double, owner string")
    )
    assert aligned_df.dtypes == [
        ("id", "string"),
        ("speed", "double"),
        ("owner", "string"),
    ]
    assert collect_sorted_rows(aligned_df) == [("a", 3.5, None), ("b", None, None)]


def test_casts_decimals_to_doubles_recursively(spark):
    schema = "a decimal(4, 2), b array<struct<c: map<string, decimal(4, 2)>>>"
    df = make_df(spark, schema, [(Decimal("1.10"), [{"c": {"d": Decimal("2.50")}}])])
    assert collect_sorted_rows(decimals_to_doubles(df), "a", "b[0].c.d") == [(1.1, 2.5)]


def test_change_detection_uses_latest_version(spark):
    games_df = deliveries(
        spark,
        GAMES,
        game("on the cutoff", updatedAt=format_save_time(hour(5))),
        game("before", updatedAt=format_save_time(hour(4.999))),
        game("untimed"),
        game("reverted", 6, updatedAt=format_save_time(hour(6))),
        game("reverted", 7, updatedAt=format_save_time(hour(1))),
    )
    assert collect_sorted_rows(get_changed_since(games_df, hour(5)), "id") == [
        ("on the cutoff",)
    ]


def test_skew_join_is_null_safe_only_on_specified_keys(spark):
    df = make_df(spark, "a string, b string", [("x", None), (None, "y"), ("x", "y")])
    joined_df = skew_join(
        df, df.withColumn("found", F.lit(1)), ["a", "b"], "left", ["b"]
    )
    assert collect_sorted_rows(joined_df) == [
        (None, "y", None),
        ("x", None, 1),
        ("x", "y", 1),
    ]


@pytest.mark.parametrize("broadcast_rows", [1_000, 10])
def test_filter_by_keys_returns_exactly_the_matching_rows(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr("moundmart.operators.sizes.BROADCAST_ROWS", broadcast_rows)
    df = spark.range(5_000).selectExpr("nullif(id, 0) AS id")
    keys_df = df.filter("id IS NULL OR id < 100")
    expected = [(None,), *zip(range(1, 100))]
    assert (
        collect_sorted_rows(filter_by_keys(df, keys_df))
        == collect_sorted_rows(matching(df, keys_df))
        == expected
    )


def test_null_key_in_target_does_not_block_inserts(spark):
    target_df = make_df(spark, "key int", [(None,), (1,)])
    batch_df = make_df(spark, "key int", [(None,), (1,), (2,), (2,)])
    assert collect_sorted_rows(upserts.get_new_rows(target_df, batch_df, "key")) == [
        (2,),
        (2,),
    ]
    assert upserts.get_new_rows(None, batch_df, "key").count() == 4


def test_diff_returns_only_changed_rows(spark):
    old_df = make_df(
        spark, "key int, value int", [(None, 0), (1, None), (2, 2), (3, 3)]
    )
    new_df = make_df(
        spark, "key int, value int", [(None, 9), (1, None), (2, None), (4, 4)]
    )
    expected = [(None, 9, False), (2, None, False), (3, 3, True), (4, 4, False)]
    assert collect_sorted_rows(upserts.diff_rows(old_df, new_df, ["key"])) == expected


def test_scd2_adds_version_per_change_and_keeps_absent_keys_open(spark):
    schema = "key string, name string, valid_from int"
    initial_df = make_df(
        spark, schema, [("a", "x", 1), ("a", "x", 2), ("a", None, 3), ("b", "y", 1)]
    )
    updates_df = make_df(spark, schema, [("a", None, 4), ("a", "", 5), ("a", "x", 6)])
    history_df = get_scd2_changes(None, initial_df, "key", ["name"])
    assert collect_sorted_rows(history_df) == [
        ("a", None, 3, None),
        ("a", "x", 1, 3),
        ("b", "y", 1, None),
    ]
    changes_df = get_scd2_changes(
        history_df, initial_df.unionByName(updates_df), "key", ["name"]
    )
    assert collect_sorted_rows(changes_df) == [
        ("a", None, 3, 5),
        ("a", "", 5, 6),
        ("a", "x", 6, None),
    ]

    events_df = make_df(
        spark, "key string, at int", [("a", 0), ("a", 2), ("a", 3), ("a", None)]
    )
    joined_rows = collect_sorted_rows(
        join_as_of(events_df, history_df, "key", "at"), "at", "valid_from"
    )
    assert joined_rows == [(None, None), (0, None), (2, 1), (3, 3)]


def test_weighted_medians_are_exact(spark):
    rng = random.Random(2)
    weighted_rows = [
        (group, rng.choice([None, *range(-3, 6)]), rng.randint(1, 3))
        for group in range(60)
        for _ in range(rng.randint(1, 5))
    ]
    df = make_df(spark, "team int, value int, weight long", weighted_rows)
    medians_df = with_median(df, ["team"], "value", "weight", "median")
    for group, median in collect_sorted_rows(medians_df, "team", "median"):
        values = [
            v
            for g, v, n in weighted_rows
            if g == group and v is not None
            for _ in range(n)
        ]
        assert median == (statistics.median(values) if values else None)


@pytest.mark.parametrize("block_rows", [1_000, 9, 2])
def test_lag_and_lead_cross_block_boundaries(spark, block_rows):
    group_sizes = {"large": 40, "small": 2}
    rows = [(group, n) for group, size in group_sizes.items() for n in range(size)]
    df = make_df(spark, "turn string, n int", random.Random(3).sample(rows, len(rows)))
    groups = OrderedGroups.measure(df, "turn", ["n"], block_rows)
    assert (groups.large is None) == (block_rows > 40)
    expected = [
        (
            group,
            n,
            n - 2 if n >= 2 else None,
            n + 1 if n + 1 < group_sizes[group] else None,
        )
        for group, n in rows
    ]
    assert (
        collect_sorted_rows(
            groups.with_neighbours(df, before=("n", -2), after=("n", 1))
        )
        == expected
    )


@pytest.mark.parametrize("task_edges", [7, 1_000])
def test_connected_components_merges_long_chains_across_batches(
    spark, configure, task_edges
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    nodes = random.Random(4).sample(range(1_000), 120)
    chains = [nodes[:80], nodes[80:118], nodes[118:]]
    edges = [
        (max(pair), min(pair)) for chain in chains for pair in zip(chain, chain[1:])
    ]
    edges_df = make_df(spark, "node int, parent int", sorted(edges)).coalesce(2)
    expected = sorted(
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    )
    assert collect_sorted_rows(connected_components(edges_df, task_edges)) == expected


@pytest.mark.parametrize(("slack", "task_visitors"), [(0, 1_000), (0.05, 20)])
def test_nearest_neighbours_are_within_tolerance(spark, slack, task_visitors):
    base_vectors = np.random.default_rng(5).dirichlet([0.5] * 4, 200)
    vectors = np.concatenate(
        [base_vectors, np.repeat(base_vectors[:1], 100, axis=0), base_vectors[1:4]]
    )
    points = [(str(n), list(vector)) for n, vector in enumerate(vectors)]
    points = make_df(spark, "id string, vector array<double>", points)
    size_options = {
        "region_points": 50,
        "cell_points": 8,
        "task_visitors": task_visitors,
    }
    neighbours_df = nearest_neighbours(points, 5, slack, **size_options)
    distances = np.linalg.norm(vectors[:, None] - vectors[None], axis=2)

    rows = collect_sorted_rows(
        neighbours_df, "int(id)", "place", "int(neighbour)", "distance"
    )
    assert [row[:2] for row in rows] == [
        (n, k + 1) for n in range(len(vectors)) for k in range(5)
    ]
    assert len(
        {(point, neighbour) for point, _, neighbour, _ in rows if point != neighbour}
    ) == len(rows)
    for point, _, neighbour, distance in rows:
        assert distance == pytest.approx(distances[point, neighbour])
        assert distance <= np.sort(distances[point])[5] + slack + 1e-12


def test_nearest_neighbours_returns_all_other_points_when_fewer_than_k(spark):
    points_df = make_df(
        spark, "id string, vector array<double>", [("a", [0.0]), ("b", [3.0])]
    )
    assert collect_sorted_rows(nearest_neighbours(points_df, 5)) == [
        ("a", 1, "b", 3.0),
        ("b", 1, "a", 3.0),
    ]
