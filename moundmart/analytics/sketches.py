"""Approximate league-wide statistics from mergeable sketches of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moundmart.functions.times import format_year_month
from moundmart.star.events import Scorebook

PERCENTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
# The relative rank error is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1_000
# 2^14 registers give a standard error of 0.8%, so an error of 5% is six standard errors away.
HLL_LG_CONFIG_K = 14


def compute_speed_percentiles(book: Scorebook) -> DataFrame:
    """Estimate the 10th, 50th and 90th speed percentiles per pitch type and throwing hand."""
    speeds = F.percentile_approx(
        "speed", list(PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    percentiles = (speeds[index].alias(name) for index, name in enumerate(PERCENTILES))
    return (
        book.plays.filter("speed IS NOT NULL")
        .groupBy("breaking_ball", "throw")
        .agg(F.count("*").alias("timed"), *percentiles)
    )


def estimate_active_players(book: Scorebook) -> DataFrame:
    """Estimate distinct pitchers, batters and matchups per month, per year and overall.

    Monthly HyperLogLog sketches are built once, then merged for the yearly and overall estimates.
    """
    metric_keys = {
        "pitchers": F.col("pitcher_key"),
        "batters": F.col("batter_key"),
        "matchups": F.concat("pitcher_key", "batter_key"),
    }
    total_pitches = F.sum("pitches").alias("pitches")
    sketches = (
        F.hll_sketch_agg(key, HLL_LG_CONFIG_K).alias(name)
        for name, key in metric_keys.items()
    )
    estimates = (
        F.hll_sketch_estimate(F.hll_union_agg(name, True)).alias(name)
        for name in metric_keys
    )
    placeholder_df = book.turns.sparkSession.sql(
        "SELECT 'all' AS period, 0L AS pitches"
    )
    return (
        book.played_turns.withColumn("month", format_year_month("date"))
        .filter("month IS NOT NULL")
        .groupBy("month")
        .agg(total_pitches, *sketches)
        .selectExpr("explode(array(month, left(month, 4), 'all')) AS period", "*")
        .unionByName(placeholder_df, allowMissingColumns=True)
        .groupBy("period")
        .agg(total_pitches, *estimates)
    )
