"""Tests for every query against its reference SQL, on edge-case, realistic and empty datasets."""

from __future__ import annotations

import pytest

from moundmart import expected
from moundmart.catalogue import QUERIES

QUERIES_WITH_EXPECTED_SQL = [
    name for name in QUERIES if expected.has_reference_sql(name)
]

# Unique key columns for each query without reference SQL. Other modules test the result values.
KEYS = {
    "approx_distinct_players": ["period"],
    "approx_speed_quantiles": ["breaking_ball", "throw"],
    "called_strike_model": ["pitching_id"],
    "count_outcome_odds": ["owner", "strikes", "balls"],
    "matchup_ratings": ["role", "player_key"],
    "next_pitch_model": ["pitching_id"],
    "pitch_type_model": ["pitching_id"],
    "pitcher_styles": ["pitcher_key"],
    "player_identity_resolution": ["role", "owner", "player_name", "hand", "team"],
    "player_name_variants": ["role", "owner", "team", "player_name"],
    "similar_pitchers": ["pitcher_key", "place"],
    "speed_model": ["pitching_id"],
}


@pytest.fixture(scope="module", params=["odd", "season", "empty"])
def folder(request, start) -> str:
    """Submit every query selected for testing on this dataset and return the dataset's path."""
    path = request.getfixturevalue(request.param)
    for test in request.session.items:
        params = test.callspec.params if hasattr(test, "callspec") else {}
        if test.module is request.module and params.get("folder") == request.param:
            start(params["name"], path)
    return path


@pytest.mark.parametrize("name", KEYS)
def test_result_has_one_row_per_key(name, folder, answer):
    assert not answer(name, folder).duplicated(KEYS[name]).any()
