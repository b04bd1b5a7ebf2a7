"""Entry points that fit and apply each model on a directory of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moundmart.models import (
    identities,
    pitch_choice,
    ratings,
    speeds,
    strike_zone,
    styles,
)
from moundmart.models.training import PitchTypes, compute_pitch_mix_vectors
from moundmart.sources.exports import Exports
from moundmart.sources.lookups import PITCH_TYPES
from moundmart.star.events import Scorebook
from moundmart.star.owners import build_owner_history
from moundmart.star.players import get_players


def _load_scorebook(spark: SparkSession, data_dir: str) -> Scorebook:
    return Scorebook.of(Exports(spark, data_dir))


def _load_scorebook_and_types(
    spark: SparkSession, data_dir: str
) -> tuple[Scorebook, PitchTypes]:
    return _load_scorebook(spark, data_dir), PitchTypes.of(
        Exports(spark, data_dir).read(PITCH_TYPES.name)
    )


def pitch_type_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every pitch, including unlabelled ones, from its speed, location and pitcher."""
    return pitch_choice.recognise_pitch_types(
        *_load_scorebook_and_types(spark, data_dir)
    )


def next_pitch_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each pitch's type from the information available before it is thrown."""
    return pitch_choice.predict_next_pitch(*_load_scorebook_and_types(spark, data_dir))


def speed_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the speed of every pitch."""
    return speeds.estimate_speeds(_load_scorebook(spark, data_dir))


def called_strike_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the called-strike probability of each taken pitch from its location."""
    return strike_zone.estimate_strike_probabilities(_load_scorebook(spark, data_dir))


def pitcher_styles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster pitchers into six styles by pitch mix."""
    return styles.cluster_styles(
        compute_pitch_mix_vectors(*_load_scorebook_and_types(spark, data_dir))
    )


def similar_pitchers(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each pitcher, find five others with a similar pitch mix."""
    return styles.find_similar_pitchers(
        compute_pitch_mix_vectors(*_load_scorebook_and_types(spark, data_dir))
    )


def matchup_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate batters and pitchers, adjusting for opponent strength."""
    return ratings.rate_players(_load_scorebook(spark, data_dir))


def linked_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group owners linked directly or transitively by a shared email hash or username."""
    return identities.resolve_owner_groups(
        build_owner_history(Exports(spark, data_dir))
    )


def player_identity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each pitcher and batter row to a person across typos, team renames and scorers."""
    return identities.resolve_players(
        get_players(_load_scorebook(spark, data_dir).played_turns)
    )
