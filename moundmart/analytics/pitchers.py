"""Pitcher reports: pitch selection, workload, fatigue and speed outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moundmart.functions.lists import all_not_null
from moundmart.functions.results import get_valid_speed
from moundmart.functions.times import parse_date
from moundmart.operators.frames import sum_over_group
from moundmart.operators.joins import skew_join
from moundmart.operators.medians import with_median
from moundmart.sources.folders import materialize
from moundmart.sources.lookups import BALL_COUNTS, PITCH_TYPES, Lookups
from moundmart.star.dimensions import PITCHERS
from moundmart.star.events import Scorebook


def compute_pitch_mix_by_count(book: Scorebook, lookups: Lookups) -> DataFrame:
    """Compute pitch type share per ball-strike count and lift over the pitcher's overall share."""
    pitches = lookups.with_keys(book.pitches, [BALL_COUNTS, PITCH_TYPES])
    pitch_counts = (
        skew_join(pitches, PITCHERS.with_key(book.turns), ["situation_id"])
        .filter(all_not_null([PITCHERS.key, BALL_COUNTS.key, PITCH_TYPES.key]))
        .groupBy(
            "pitcher_key",
            "strikes",
            "balls",
            F.col("breaking_ball").alias("pitch_type"),
        )
        .agg(F.count("*").alias("pitches"))
    )
    # Apply the window with the coarsest partitioning first so the other two reuse its shuffle.
    return (
        pitch_counts.withColumn("in_all", sum_over_group("pitches", "pitcher_key"))
        .withColumn("of_type", sum_over_group("pitches", "pitcher_key", "pitch_type"))
        .withColumn(
            "in_count", sum_over_group("pitches", "pitcher_key", "strikes", "balls")
        )
        .selectExpr(
            *pitch_counts.columns,
            "pitches / in_count AS share",
            "share / (of_type / in_all) AS lift",
        )
    )


def compute_workload(book: Scorebook) -> DataFrame:
    """Compute pitches, games, rolling seven-day pitch count and rest days per pitcher and day."""
    day_window = Window.partitionBy("pitcher_key").orderBy(F.unix_date("game_day"))
    return (
        book.played_turns.withColumn("game_day", parse_date("date"))
        .filter("game_day IS NOT NULL")
        .groupBy("pitcher_key", "game_day")
        .agg(
            F.sum("pitches").alias("pitches"),
            F.count_distinct("game_id").alias("games"),
        )
        .withColumn(
            "pitches_7_days", F.sum("pitches").over(day_window.rangeBetween(-6, 0))
        )
        .withColumn(
            "rest_days", F.datediff("game_day", F.lag("game_day").over(day_window)) - 1
        )
    )


def compute_fatigue(book: Scorebook) -> DataFrame:
    """Compute cumulative pitch count and fastball speed retention per game, pitcher and inning."""
    outing_keys = ["game_id", "pitcher_key"]
    fastball_speed = F.when(F.col("breaking_ball") == "fastball", get_valid_speed())
    running_window = Window.partitionBy(*outing_keys).orderBy("inning")
    baseline_speed = F.first("fastball_speed", ignorenulls=True).over(running_window)
    return (
        book.plays.filter("inning IS NOT NULL")
        .groupBy(*outing_keys, "inning")
        .agg(
            F.count("*").alias("pitches"), F.avg(fastball_speed).alias("fastball_speed")
        )
        .select(
            *outing_keys,
            "inning",
            "pitches",
            F.sum("pitches").over(running_window).alias("pitches_so_far"),
            "fastball_speed",
            (F.col("fastball_speed") / baseline_speed).alias("speed_kept"),
        )
    )


def find_speed_outliers(
    book: Scorebook, mad_threshold: float = 5, min_pitches: int = 10
) -> DataFrame:
    """Return pitches over `mad_threshold` MADs from the median speed for their pitcher and type.

    The median absolute deviation (MAD) is floored at 1 km/h for this comparison.
    """
    group_keys = ["pitcher_key", "breaking_ball"]
    plays = book.plays.selectExpr("id AS pitching_id", *group_keys, "speed")
    timed_pitches = materialize(
        plays.filter("breaking_ball IS NOT NULL AND speed IS NOT NULL")
    )
    speed_counts = timed_pitches.groupBy(*group_keys, "speed").agg(
        F.count("*").alias("pitches")
    )
    speed_counts = with_median(
        speed_counts, group_keys, "speed", "pitches", "median_speed"
    )
    speed_counts = speed_counts.withColumn(
        "distance", F.abs(F.col("speed") - F.col("median_speed"))
    )
    outliers = (
        with_median(speed_counts, group_keys, "distance", "pitches", "spread")
        .withColumn("in_group", sum_over_group("pitches", *group_keys))
        .filter(F.col("in_group") >= min_pitches)
        .filter(F.col("distance") > mad_threshold * F.greatest("spread", F.lit(1)))
    )
    return skew_join(timed_pitches, outliers, [*group_keys, "speed"]).select(
        *timed_pitches.columns, "median_speed", "spread"
    )
