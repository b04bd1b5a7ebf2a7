"""Pitch speed imputation for games without radar and for out-of-range readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moundmart.functions.results import FASTEST, SLOWEST, get_valid_speed
from moundmart.models.training import held_out
from moundmart.operators.joins import skew_join
from moundmart.sources.folders import materialize
from moundmart.star.events import Scorebook

# Factors in fitting order, each with a pseudo-count (in pitches) that shrinks it toward no effect.
FACTOR_REGULARIZATION = {"breaking_ball": 1.0, "pitcher_key": 0.2, "inning": 50.0}


def estimate_speeds(scorebook: Scorebook) -> DataFrame:
    """Return every pitch with its valid measured speed, if any, and its predicted speed.

    The prediction is a baseline speed times one factor each for pitch type, pitcher and inning.
    Each factor is fitted to the residuals of the previous ones and defaults to 1 for unseen values.
    """
    plays = scorebook.plays.withColumnRenamed("id", "pitching_id")
    known_speed = get_valid_speed().alias("known_speed")
    examples = materialize(
        plays.select("pitching_id", held_out(), known_speed, *FACTOR_REGULARIZATION)
    )
    groups = materialize(
        examples.filter("NOT held_out AND known_speed IS NOT NULL")
        .groupBy(*FACTOR_REGULARIZATION)
        .agg(
            F.count("*").alias("pitches"),
            F.avg(F.ln("known_speed")).alias("unexplained"),
        )
    )
    residual = F.col("unexplained")
    effect = F.col("effect")
    residual_sum = F.sum(F.col("pitches") * residual)
    pitch_count = F.sum("pitches")
    intercept = F.lit(groups.select(residual_sum / pitch_count).first()[0]).cast(
        "double"
    )

    groups = groups.withColumn("unexplained", residual - intercept)
    effects = {}
    for factor, prior_weight in FACTOR_REGULARIZATION.items():
        effects[factor] = groups.groupBy(factor).agg(
            (residual_sum / (pitch_count + prior_weight)).alias("effect")
        )
        groups = skew_join(groups, effects[factor], [factor], null_safe=[factor])
        groups = groups.withColumn("unexplained", residual - effect).drop("effect")

    # Join the pitcher effects first: only that join needs a shuffle, and by the time it finishes
    # Spark's runtime statistics show that the other two tables are small.
    estimates = examples.withColumn("log_speed", intercept)
    for factor in ("pitcher_key", "breaking_ball", "inning"):
        estimates = skew_join(
            estimates, effects[factor], [factor], "left", null_safe=[factor]
        )
        log_speed = F.col("log_speed") + F.zeroifnull(effect)
        estimates = estimates.withColumn("log_speed", log_speed).drop("effect")

    speed = F.exp("log_speed")
    speed = (
        F.when(speed < SLOWEST, SLOWEST).when(speed > FASTEST, FASTEST).otherwise(speed)
    )
    return estimates.select(
        "pitching_id", "held_out", "known_speed", speed.alias("predicted_speed")
    )
