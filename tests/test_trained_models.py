"""Model tests: accuracy on held-out plate appearances, target leakage and exact results."""

from __future__ import annotations

from collections import Counter, defaultdict
from random import Random

import numpy as np
import pandas as pd
import pytest

from moundmart.functions.results import CALLED_BALLS, CALLED_STRIKES, FASTEST, SLOWEST
from moundmart.models.identities import resolve_players
from moundmart.models.ratings import rate_players
from moundmart.sources.exports import Exports
from moundmart.sources.schemas import PITCHES
from moundmart.star.events import Scorebook
from tests.comparing import expected_rows, expected_table, run_sql
from tests.samples import make_df, game, pitch, situation, write_tables

PREDICTIONS = {
    "pitch_type_model": "predicted_type",
    "next_pitch_model": "predicted_type",
    "speed_model": "predicted_speed",
    "called_strike_model": "strike_chance",
}


@pytest.fixture(scope="module")
def plays(season) -> pd.DataFrame:
    """Return the season's events, with `type` set only for valid pitch types in the lookup."""
    valid_types_sql = (
        "SELECT pitching_type_english_name FROM pitch_types WHERE is_missing = 'NO'"
    )
    events_df = expected_table("plays", season).to_pandas().set_index("id").sort_index()
    is_valid_type = events_df.breaking_ball.isin(
        run_sql(valid_types_sql, season)[0].to_pylist()
    )
    return events_df.assign(type=events_df.breaking_ball.where(is_valid_type, None))


@pytest.fixture(scope="module")
def mixes(plays) -> pd.DataFrame:
    counts = pd.crosstab(plays.pitcher_key, plays.type)
    counts = counts[counts.sum(axis=1) >= 30]
    return counts.div(counts.sum(axis=1), axis=0)


@pytest.fixture
def predictions(answer):
    return (
        lambda name, folder: answer(name, folder).set_index("pitching_id").sort_index()
    )


@pytest.mark.parametrize(
    ("name", "gain"), [("pitch_type_model", 0.2), ("next_pitch_model", 0.05)]
)
def test_pitch_type_models_beat_majority_class_baseline(
    predictions, season, plays, name, gain
):
    scored_df = predictions(name, season)
    events_df = plays if name == "pitch_type_model" else plays.dropna(subset="type")
    assert scored_df.actual_type.to_dict() == events_df.type.to_dict()
    assert list(scored_df.held_out) == [
        situation_id[-1] in "012" for situation_id in events_df.situation_id
    ]
    labeled_df = scored_df.dropna(subset="actual_type")
    train_df = labeled_df[~labeled_df.held_out]
    holdout_df = labeled_df[labeled_df.held_out]
    assert set(scored_df.predicted_type) <= set(train_df.actual_type)
    baseline_accuracy = (
        holdout_df.actual_type == train_df.actual_type.mode()[0]
    ).mean()
    assert (
        len(holdout_df) >= 1_000
        and (holdout_df.actual_type == holdout_df.predicted_type).mean()
        >= baseline_accuracy + gain
    )


def test_speed_model_halves_mae_of_mean_baseline(predictions, season, plays):
    scored_df = predictions("speed_model", season)
    assert scored_df.known_speed.equals(
        plays.speed.where(plays.speed.between(SLOWEST, FASTEST))
    )
    assert scored_df.predicted_speed.between(SLOWEST, FASTEST).all()
    holdout_df = scored_df[scored_df.held_out].dropna()
    baseline_mae = (
        (holdout_df.known_speed - scored_df[~scored_df.held_out].known_speed.mean())
        .abs()
        .mean()
    )
    assert (
        holdout_df.known_speed - holdout_df.predicted_speed
    ).abs().mean() <= baseline_mae / 2


def test_called_strike_model_beats_base_rate_brier_score(predictions, season, plays):
    scored_df = predictions("called_strike_model", season)
    location_columns = ["pitch_x_position", "pitch_y_position"]
    called_df = plays[plays.pitch_result.isin(CALLED_STRIKES + CALLED_BALLS)].dropna(
        subset=location_columns
    )
    assert scored_df.is_strike.equals(called_df.pitch_result.isin(CALLED_STRIKES))
    assert scored_df.strike_chance.between(0, 1).all()
    assert (
        scored_df.join(called_df)
        .groupby(location_columns)
        .strike_chance.nunique()
        .max()
        == 1
    )
    holdout_df = scored_df[scored_df.held_out]
    baseline_brier = (
        (holdout_df.is_strike - scored_df[~scored_df.held_out].is_strike.mean()) ** 2
    ).mean()
    assert (
        (holdout_df.is_strike - holdout_df.strike_chance) ** 2
    ).mean() <= 0.6 * baseline_brier


def test_models_have_no_target_leakage(predictions, start, odd, odd_rows, tmp_path):
    def is_held_out(row: dict) -> bool:
        return (row["situationId"] or "").endswith(("0", "1", "2"))

    def is_third_pitch_or_later(row: dict) -> bool:
        return (row["sequence"] or 0) >= 3 and row["sequence"] < 2**31

    flipped_calls = dict(
        zip(CALLED_BALLS + CALLED_STRIKES, CALLED_STRIKES + CALLED_BALLS)
    )
    pitch_overrides = {"breakingBall": "hook", "speed": "55", "pitchResult": "flyOut"}
    perturbations = {
        "pitch_type_model": lambda row: {"breakingBall": "hook"},
        "speed_model": lambda row: {"speed": "55"},
        "called_strike_model": lambda row: {
            "pitchResult": flipped_calls.get(row["pitchResult"])
        },
        "next_pitch_model": lambda row: (
            pitch_overrides if is_third_pitch_or_later(row) else {}
        ),
    }
    folders = {}
    for name, perturb in perturbations.items():
        pitches = [
            row | perturb(row) if is_held_out(row) else row for row in odd_rows[PITCHES]
        ]
        folders[name] = write_tables(tmp_path / name, **odd_rows | {PITCHES: pitches})
        start(name, folders[name])
    ids_through_third_pitch = [
        row["id"] for row in expected_rows("plays", odd) if (row["sequence"] or 0) < 4
    ]

    for name, column in PREDICTIONS.items():
        before, after = (
            predictions(name, folder)[column] for folder in (odd, folders[name])
        )
        if name == "next_pitch_model":
            before = before[before.index.isin(ids_through_third_pitch)]
        pd.testing.assert_series_equal(after[before.index], before)


def test_predictions_are_null_without_training_data(answer, start, tmp_path):
    holdout_tables = {
        "situations": [situation("s0", "g")],
        "pitches": [pitch("p", "s0")],
    }
    holdout_tables["pitches"][0] |= {"pitchXPosition": 1.0, "pitchYPosition": 1.0}
    folder = write_tables(tmp_path, games=[game("g")], **holdout_tables)
    for name in PREDICTIONS:
        start(name, folder)
    for name, column in PREDICTIONS.items():
        assert list(answer(name, folder)[column].isna()) == [True]


def test_six_style_clusters_explain_at_least_half_the_variance(answer, season, mixes):
    styles_df = answer("pitcher_styles", season).set_index("pitcher_key").sort_index()
    assert list(styles_df.index) == list(mixes.index) and set(
        styles_df["style"]
    ) <= set(range(6))
    centroids = mixes.groupby(styles_df["style"]).transform("mean")
    assert list(styles_df.distance) == pytest.approx(
        np.linalg.norm(mixes - centroids, axis=1)
    )
    assert (styles_df.distance**2).sum() <= (
        (mixes - mixes.mean()) ** 2
    ).to_numpy().sum() / 2


def test_similar_pitchers_are_approximate_nearest_neighbours(answer, season, mixes):
    neighbours_by_pitcher = (
        answer("similar_pitchers", season).sort_values("place").groupby("pitcher_key")
    )
    assert list(neighbours_by_pitcher.groups) == list(mixes.index)
    for pitcher, neighbours_df in neighbours_by_pitcher:
        distances = ((mixes.drop(pitcher) - mixes.loc[pitcher]) ** 2).sum(axis=1) ** 0.5
        assert (
            list(neighbours_df.place) == [1, 2, 3, 4, 5]
            and neighbours_df.neighbour_key.is_unique
        )
        assert list(neighbours_df.distance) == pytest.approx(
            list(distances[neighbours_df.neighbour_key])
        )
        assert neighbours_df.distance.is_monotonic_increasing
        assert neighbours_df.distance.max() <= distances.nsmallest(5).max() + 0.02


def assert_matches_sequential_ratings(
    actual_df: pd.DataFrame, folder: str, updates: int
) -> None:
    opponents, wins = defaultdict(list), Counter()
    for appearance in expected_rows("plate_appearances", folder):
        if appearance["outcome"] != "open":
            batter = ("batter", appearance["batter_key"])
            pitcher = ("pitcher", appearance["pitcher_key"])
            opponents[batter].append(pitcher)
            opponents[pitcher].append(batter)
            wins[
                batter if appearance["outcome"] in ("hit", "free_base") else pitcher
            ] += 1
    ratings = dict.fromkeys(opponents, 1.0)
    for _ in range(updates):
        exposure = {
            p: sum(1 / (r + ratings[o]) for o in opponents[p])
            for p, r in ratings.items()
        }
        ratings = {
            p: (wins[p] + 1) / (2 / (r + 1) + exposure[p]) for p, r in ratings.items()
        }

    assert len(actual_df) == len(ratings)
    for role, key, *metrics in actual_df.itertuples(index=False):
        player = (role, key)
        assert metrics == pytest.approx(
            [len(opponents[player]), wins[player], ratings[player]]
        )


@pytest.mark.parametrize("tables", ["odd", "season"])
def test_ratings_match_sequential_reference(request, answer, tables):
    folder = request.getfixturevalue(tables)
    assert_matches_sequential_ratings(
        answer("matchup_ratings", folder), folder, updates=10
    )


def test_key_shared_by_two_owners_is_rated_as_one_player(spark, odd_rows, tmp_path):
    # Two owners each have a pitcher with the key "x||y||Pat||right||Elks".
    colliding_rows = {
        "games": [game("x1", owner="x"), game("x2", owner="x||y")],
        "situations": [situation("x1", "x1", pitcher="y||Pat"), situation("x2", "x2")],
        "pitches": [
            pitch(row_id, row_id, pitchResult="flyOut") for row_id in ("x1", "x2")
        ],
    }
    folder = write_tables(
        tmp_path,
        **{table: odd_rows[table] + rows for table, rows in colliding_rows.items()},
    )
    ratings_df = rate_players(Scorebook.of(Exports(spark, folder)), updates=3)
    assert_matches_sequential_ratings(
        ratings_df.toArrow().to_pandas(), folder, updates=3
    )


def test_entity_resolution_merges_duplicates_but_not_distinct_players_with_same_name(
    spark,
):
    # The names are fictional. Each row's player_key is its ground-truth identity.
    teammates = ["Ada Birch", "Cy Dunmore", "Eli Fenn", "Gus Hale"]
    rosters = [("ann", "Owls"), ("ann", "Night Owls"), ("bob", "OWLS")]
    rows = [
        (name, owner, name, "left", team, 50)
        for name in teammates
        for owner, team in rosters
    ]
    rows += [
        ("Ada Birch", "ann", "ＡＤＡ  birch", None, "Owls", 5),
        ("Cy Dunmore", "ann", "Cy Dunmroe", "left", "Owls", 2),
        ("Eli Fenn", "ann", "Eli Fen", "left", "Owls", 99),
        ("Ivy Joss", "bob", "Ivy Joss", "Right", "OWLS", 9),
        ("Ivy Joss", "bob", "Ivy Joss", None, "", 1),
        ("namesake", "cy", "Ada Birch", "left", "Elks", 50),
        ("near name", "ann", "Gus Hall", "left", "Owls", 60),
        ("unknown 1", "ann", "?", "left", "Owls", 1),
        ("unknown 2", "ann", "?", "right", "Owls", 1),
        ("unknown 3", None, None, None, None, 1),
    ]
    schema = """role string, player_key string, owner string, player_name string, hand string,
                team string, pitches long"""
    resolved_df = resolve_players(
        make_df(spark, schema, [("batter", *row) for row in rows]).coalesce(1)
    )
    result_df = resolved_df.toArrow().to_pandas()
    assert len(result_df) == len(rows)
    assert result_df.groupby("player_key").person_id.nunique().max() == 1
    assert result_df.groupby("person_id").player_key.nunique().max() == 1
    canonical_df = result_df.groupby("player_key")[
        ["person_name", "person_hand"]
    ].first()
    assert tuple(canonical_df.loc["Cy Dunmore"]) == ("Cy Dunmore", "left")
    assert tuple(canonical_df.loc["Ivy Joss"]) == ("Ivy Joss", "right")


def test_entity_resolution_precision_and_recall_on_synthetic_players(spark):
    # The names are fictional. All clubs are called Tigers, and each has its own Ken Sato.
    rng, rows = Random(7), []
    for club in range(12):
        names = ["".join(rng.choices("abdefghiklmnoprstu", k=10)) for _ in range(11)]
        for scorer, team in enumerate(["Tigers", "TIGERS", f"Tigers {club}"]):
            for name in ["Ken Sato", *rng.sample(names, 10)]:
                rows.append(
                    (f"{club} {name}", f"{club}/{scorer}", name, "right", team, 40)
                )
                if rng.random() < 0.2:
                    rows.append(
                        (f"{club} {name}", f"{club}/{scorer}", name[1:], None, team, 2)
                    )
    teammates = [row for row in rows if row[1] == "0/0" and not row[0].endswith("Sato")]
    rows += [(person, "guest", *rest) for person, _, *rest in teammates]
    rows.append(("left-handed namesake", "guest", "Ken Sato", "left", "Tigers", 40))
    schema = """role string, player_key string, owner string, player_name string, hand string,
                team string, pitches long"""
    players_df = make_df(spark, schema, [("pitcher", *row) for row in rows]).coalesce(1)
    result_df = resolve_players(players_df).toArrow().to_pandas()

    def count_pairs(*group_columns: str) -> int:
        sizes = result_df.groupby(list(group_columns)).size()
        return (sizes * (sizes - 1)).sum()

    true_positives = count_pairs("player_key", "person_id")
    assert true_positives == count_pairs(
        "person_id"
    ) and true_positives >= 0.95 * count_pairs("player_key")


def test_rosters_are_linked_exactly_when_name_overlap_meets_threshold(spark):
    # The names are fictional. Each case is (size, other size, overlap, same team name, should link).
    cases = [
        (9, 30, 9, True, True),
        (20, 20, 6, True, True),
        (20, 20, 5, True, True),
        (20, 20, 4, True, False),
        (2, 40, 2, True, True),
        (1, 1, 1, True, False),
        (9, 30, 9, False, True),
        (12, 30, 4, False, True),
        (12, 30, 3, False, False),
        (2, 2, 2, False, False),
    ]
    rng, rows, num_clubs = Random(3), [], 10
    for case, (size, other_size, overlap, same_team, _) in enumerate(cases):
        for club in range(num_clubs):
            names = [
                "".join(rng.choices("abdefghiklmnoprstu", k=10)) for _ in range(60)
            ]
            team = f"Owls {case} {club}"
            other_team = team if same_team else f"Night {team}"
            other_names = names[size - overlap :][:other_size]
            rows += [(case, "ann", name, "left", team, 9) for name in names[:size]]
            rows += [(case, "bob", name, "left", other_team, 9) for name in other_names]
    schema = """role string, player_key long, owner string, player_name string, hand string,
                team string, pitches long"""
    players_df = make_df(spark, schema, [("batter", *row) for row in rows]).coalesce(1)
    person_ids_by_case = (
        resolve_players(players_df)
        .toArrow()
        .to_pandas()
        .groupby("player_key")
        .person_id
    )
    merged_counts = (person_ids_by_case.size() - person_ids_by_case.nunique()).tolist()
    assert merged_counts == [
        num_clubs * overlap * should_link for _, _, overlap, _, should_link in cases
    ]
