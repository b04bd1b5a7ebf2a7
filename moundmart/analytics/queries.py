"""Entry points that run each analytics report on a directory of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moundmart.analytics import mart_reports, pitchers, sequences, sketches, turns
from moundmart.sources.exports import Exports
from moundmart.star.events import Scorebook
from moundmart.star.queries import mart_star


def _load_scorebook(spark: SparkSession, data_dir: str) -> Scorebook:
    return Scorebook.of(Exports(spark, data_dir))


def pitch_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return usage and speed statistics per pitcher, season and pitch type."""
    return mart_reports.compute_pitch_mix(mart_star(spark, data_dir))


def location_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a pitch location grid per pitcher and batting hand, with hits and missed swings."""
    return mart_reports.compute_location_heatmap(mart_star(spark, data_dir))


def batter_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batter's splits by throwing hand and pitch type."""
    return mart_reports.compute_batter_splits(mart_star(spark, data_dir))


def miss_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten pitchers by missed-swing rate for each season and pitch type."""
    return mart_reports.rank_pitchers_by_miss_rate(mart_star(spark, data_dir))


def mart_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dashboard totals per owner, year and month, with subtotals."""
    return mart_reports.compute_rollup_totals(mart_star(spark, data_dir))


def plate_appearances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each plate appearance with its pitch type sequence and outcome."""
    return turns.turns_with_paths(_load_scorebook(spark, data_dir))


def batter_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return season batting lines."""
    return turns.compute_batting_lines(_load_scorebook(spark, data_dir))


def pitcher_game_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the box-score line for each pitcher and game."""
    return turns.compute_pitching_lines(_load_scorebook(spark, data_dir))


def run_expectancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean runs scored in the rest of the half-inning for each base-out state."""
    return turns.compute_run_expectancy(_load_scorebook(spark, data_dir))


def pitch_mix_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pitcher's pitch mix by ball-strike count."""
    return pitchers.compute_pitch_mix_by_count(
        _load_scorebook(spark, data_dir), Exports(spark, data_dir).lookups
    )


def pitcher_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily pitch counts with a rolling seven-day total and days of rest."""
    return pitchers.compute_workload(_load_scorebook(spark, data_dir))


def speed_fatigue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fastball speed and cumulative pitch count per game, pitcher and inning."""
    return pitchers.compute_fatigue(_load_scorebook(spark, data_dir))


def speed_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pitches whose speed is an outlier for their pitcher and pitch type."""
    return pitchers.find_speed_outliers(_load_scorebook(spark, data_dir))


def pitch_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pitcher's pitch type transition frequencies within plate appearances."""
    return sequences.transitions(_load_scorebook(spark, data_dir))


def approx_frequent_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return three-pitch sequences of type and result with at least 0.1% support."""
    return sequences.frequent_patterns(_load_scorebook(spark, data_dir))


def count_outcome_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return strikeout, free base and hit probabilities per owner and ball-strike count."""
    return sequences.compute_outcome_probabilities(_load_scorebook(spark, data_dir))


def approx_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate speed percentiles per pitch type and throwing hand."""
    return sketches.compute_speed_percentiles(_load_scorebook(spark, data_dir))


def approx_distinct_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active pitchers, batters and matchups per month, per year and overall."""
    return sketches.estimate_active_players(_load_scorebook(spark, data_dir))
