"""Plate appearances (turns) and the batting and pitching lines aggregated from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moundmart.functions.lists import all_not_null
from moundmart.functions.results import (
    AT_BAT_OUTCOMES,
    HOME_RUN,
    count_bases,
    classify_outcome,
)
from moundmart.functions.times import year_of
from moundmart.operators.joins import skew_join
from moundmart.star.events import PITCH_ORDER, Scorebook


def get_plate_appearances(book: Scorebook) -> DataFrame:
    """Return the pitch count, last result and outcome of each plate appearance that has pitches."""
    pitch_summary = book.pitches.groupBy("situation_id").agg(
        F.count("*").alias("pitches"),
        F.max_by("pitch_result", F.struct(*PITCH_ORDER)).alias("last_result"),
    )
    return book.with_turn(
        pitch_summary.withColumn("outcome", classify_outcome("last_result"))
    )


def get_completed_plate_appearances(book: Scorebook) -> DataFrame:
    return get_plate_appearances(book).filter("outcome <> 'open'")


def turns_with_paths(book: Scorebook) -> DataFrame:
    """Return the pitch type sequence and outcome of each plate appearance that has pitches."""

    def build_ordered_aggs(sort_key: Column) -> list[Column]:
        sorted_paths = F.sort_array(F.collect_list(F.struct(sort_key, "type_path")))
        return [
            F.sum("pitches").alias("pitches"),
            F.array_join(sorted_paths["type_path"], ">").alias("type_path"),
            F.max_by("last_result", sort_key).alias("last_result"),
        ]

    pitches = book.pitches.selectExpr(
        "situation_id",
        *PITCH_ORDER,
        "1L AS pitches",
        "coalesce(breaking_ball, '?') AS type_path",
        "pitch_result AS last_result",
    )
    plate_appearances = book.with_turn(
        book.pitch_order.reduce(pitches, build_ordered_aggs)
    )
    return plate_appearances.select(
        "situation_id",
        "game_id",
        "owner",
        "date",
        "pitcher_key",
        "batter_key",
        "pitches",
        "type_path",
        "last_result",
        classify_outcome("last_result").alias("outcome"),
    )


def compute_batting_lines(book: Scorebook) -> DataFrame:
    """Compute counting stats, batting average, slugging and on-base rate per batter and season."""
    return (
        get_completed_plate_appearances(book)
        .groupBy("batter_key", year_of("date").alias("year"))
        .agg(
            F.count("*").alias("turns"),
            F.count_if(F.col("outcome").isin(*AT_BAT_OUTCOMES)).alias("at_bats"),
            *_build_outcome_count_aggs(),
            F.sum(count_bases("last_result")).alias("total_bases"),
        )
        .selectExpr(
            "*",
            "try_divide(hits, at_bats) AS batting_average",
            "try_divide(total_bases, at_bats) AS slugging",
            "(hits + free_bases) / turns AS on_base_rate",
        )
    )


def compute_pitching_lines(book: Scorebook) -> DataFrame:
    """Compute the box-score line for each pitcher and game."""
    outings = get_plate_appearances(book).groupBy(
        "game_id", "pitcher_key", "owner", "date"
    )
    return outings.agg(
        F.count("*").alias("batters_faced"),
        F.sum("pitches").alias("pitches"),
        *_build_outcome_count_aggs(),
        F.count_if(F.col("last_result") == HOME_RUN).alias("home_runs"),
        F.min("inning").alias("first_inning"),
        F.max("inning").alias("last_inning"),
    )


def compute_run_expectancy(book: Scorebook) -> DataFrame:
    """Compute the batting team's expected runs in the rest of the half-inning by base-out state.

    A half-inning's final score is taken from the start of the next one, so each game's last
    half-inning has no known final score and is excluded.
    """
    plate_appearances = book.turns.filter(
        "top_or_bottom IN ('top', 'bottom')"
    ).selectExpr(
        "game_id",
        "top_or_bottom = 'top' AS is_top",
        "2L * inning + IF(is_top, 0, 1) AS half",
        "bigint(first_attack_team_score) AS top_score",
        "bigint(second_attack_team_score) AS bottom_score",
        "out_counts",
        "runner AS runner_code",
    )
    valid_df = plate_appearances.filter(
        all_not_null(["half", "top_score", "bottom_score"])
    )
    final_scores = valid_df.groupBy("game_id", (F.col("half") - 1).alias("half")).agg(
        F.min("top_score").alias("top_final"),
        F.min("bottom_score").alias("bottom_final"),
    )
    base_out_states = valid_df.filter(
        "out_counts BETWEEN 0 AND 2 AND runner_code BETWEEN 0 AND 7"
    )
    runs = F.expr("IF(is_top, top_final - top_score, bottom_final - bottom_score)")
    return (
        skew_join(base_out_states, final_scores, ["game_id", "half"], where=runs >= 0)
        .groupBy("out_counts", "runner_code")
        .agg(
            F.count("*").alias("turns"),
            F.avg(runs).alias("mean_runs"),
            (F.count_if(runs > 0) / F.count("*")).alias("scoring_share"),
        )
    )


def _build_outcome_count_aggs() -> list[Column]:
    outcomes = ("hit", "free_base", "strikeout")
    return [F.count_if(F.col("outcome") == name).alias(f"{name}s") for name in outcomes]
