"""Tests for reports not expressible in SQL, against Python reference results for the same events."""

from __future__ import annotations

import unicodedata
from collections import Counter, defaultdict

import numpy as np
import pytest

from moundmart.analytics.sketches import PERCENTILES
from moundmart.functions.results import OUTCOMES
from moundmart.quality.scoring import find_duplicate_pitches
from tests.comparing import expected_rows, collect_sorted_rows
from tests.samples import deliveries, pitch


@pytest.fixture(scope="module", params=["odd", "season"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def plays(tables) -> list[dict]:
    return expected_rows("plays", tables)


@pytest.fixture
def report(start, tables):
    return lambda name: start(name, tables).result().to_pylist()


def test_name_variants(report, plays):
    groups = defaultdict(Counter)
    for play in plays:
        for role in ("pitcher", "batter"):
            normalized_name = "".join(
                unicodedata.normalize("NFKC", play[role] or "").lower().split()
            )
            groups[role, play["owner"], play[f"team_for_{role}"], normalized_name][
                play[role]
            ] += 1
    expected = {
        (
            *group_key,
            name,
            normalized_name,
            min(sorted(variants), key=lambda variant: -variants[variant]),
            pitch_count,
        )
        for (*group_key, normalized_name), variants in groups.items()
        if normalized_name and len(variants) > 1
        for name, pitch_count in variants.items()
    }
    assert (
        expected
        and {tuple(row.values()) for row in report("player_name_variants")} == expected
    )


def test_percentile_rank_error_is_within_one_percent(report, plays):
    groups = defaultdict(list)
    for play in plays:
        if play["speed"] is not None:
            groups[play["breaking_ball"], play["throw"]].append(play["speed"])
    rows = report("approx_speed_quantiles")
    assert len(rows) == len(groups)
    for row in rows:
        speeds = np.array(groups[row["breaking_ball"], row["throw"]])
        assert row["timed"] == len(speeds) and row["p10"] <= row["p50"] <= row["p90"]
        for name, quantile in PERCENTILES.items():
            assert row[name] in speeds
            assert (speeds < row[name]).sum() <= (quantile + 0.01) * len(speeds) + 1
            assert (speeds <= row[name]).sum() >= (quantile - 0.01) * len(speeds) - 1


def test_approx_distinct_counts_are_within_five_percent(report, plays):
    matchups_by_period = defaultdict(list)
    for play in plays:
        if play["game_day"]:
            for period in (play["date"][:7], play["date"][:4], "all"):
                matchups_by_period[period].append(
                    (play["pitcher_key"], play["batter_key"])
                )
    rows = report("approx_distinct_players")
    assert len(rows) == len(matchups_by_period)
    for row in rows:
        matchups = matchups_by_period[row["period"]]
        pitchers, batters = zip(*matchups)
        exact_counts = [len(set(values)) for values in (pitchers, batters, matchups)]
        estimates = [row["pitchers"], row["batters"], row["matchups"]]
        assert row["pitches"] == len(matchups)
        assert estimates == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_approx_distinct_returns_grand_total_for_empty_input(start, empty):
    (row,) = start("approx_distinct_players", empty).result().to_pylist()
    assert list(row.values()) == ["all", 0, 0, 0, 0]


def count_transitions_by_owner(plays: list[dict]) -> dict[str | None, Counter]:
    plate_appearances = defaultdict(list)
    transitions = defaultdict(Counter)
    outcome_by_code = {code: name for name, codes in OUTCOMES.items() for code in codes}
    for play in sorted(
        plays, key=lambda p: (p["sequence"] is not None, p["sequence"], p["id"])
    ):
        plate_appearances[play["situation_id"]].append(play)
    for pitches in plate_appearances.values():
        counts = [(play["strikes"], play["balls"]) for play in pitches]
        outcome = outcome_by_code.get(pitches[-1]["pitch_result"])
        if outcome and all(
            strikes in range(3) and balls in range(4) for strikes, balls in counts
        ):
            transitions[pitches[0]["owner"]].update(zip(counts, [*counts[1:], outcome]))
    return transitions


def test_outcome_odds_match_markov_absorption_probabilities(report, plays):
    states = [
        *((strikes, balls) for strikes in range(3) for balls in range(4)),
        *OUTCOMES,
    ]
    outcome_indices = [states.index(name) for name in ("strikeout", "free_base", "hit")]
    expected = {}
    for owner, transitions in count_transitions_by_owner(plays).items():
        counts = np.array(
            [[transitions[source, target] for target in states] for source in states]
        )
        row_totals = counts.sum(axis=1)
        transition_matrix = (counts + np.diag(row_totals == 0)) / np.maximum(
            row_totals, 1
        )[:, None]
        limiting_matrix = np.linalg.matrix_power(transition_matrix, 2**14)
        for source in np.flatnonzero(row_totals):
            expected[owner, *states[source]] = [
                row_totals[source],
                *limiting_matrix[source, outcome_indices],
            ]
    rows = [list(row.values()) for row in report("count_outcome_odds")]
    assert len(rows) == len(expected) > 0
    for row in rows:
        assert row[3:] == pytest.approx(expected[*row[:3]], abs=1e-9)


def test_duplicate_pitches_must_match_on_every_data_field(spark):
    pitches = [
        pitch("a", "s", speed="118.1", owner="ann", updatedAt="early"),
        pitch("b", "s", 1, speed="118.1", owner="ann", updatedAt="late"),
        pitch("faster", "s", speed="118.9", owner="ann"),
        pitch("of bob", "s", speed="118.1", owner="bob"),
        *(pitch(pitch_id, "s", sequence=None) for pitch_id in ("unnumbered", "too")),
    ]
    duplicates_df = find_duplicate_pitches(deliveries(spark, "pitches", *pitches))
    assert collect_sorted_rows(duplicates_df) == [("b", "s", 1, "a", 2)]
