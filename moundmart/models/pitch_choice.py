"""Pitch type models: next-pitch prediction, and classification from speed and location.

Both models use the pitcher's own pitch mix as a prior and adjust it for context features. They are
fitted by aggregation, so only statistics per pitch type and context are collected to the driver.
Inference runs on Arrow batches and is vectorized across pitch types.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moundmart.functions.results import (
    NUM_COUNT_STATES,
    PAD_SIZE,
    encode_count_state,
    get_valid_speed,
)
from moundmart.models.training import PitchTypes, held_out, count_pitches_by_type
from moundmart.operators.joins import skew_join
from moundmart.sources.folders import materialize
from moundmart.star.events import PITCH_ORDER, Scorebook

# Pseudo-counts (in pitches) that shrink pitcher mixes toward the league mix and lifts toward 1.
LEAGUE_PRIOR_WEIGHT = 1
LIFT_PRIOR_WEIGHT = 20
# Speed is modelled with a Student's t-distribution for robustness to outliers.
SPEED_DEGREES_OF_FREEDOM = 7
# Ratio of median absolute deviation to standard deviation for a normal distribution.
MAD_PER_STDDEV = 0.6745
MIN_VARIANCE = 1e-6

# Maps a batch of pitches to the odds of each type, with one row per pitch.
OddsFunction = Callable[[pd.DataFrame], np.ndarray]


class Variances(NamedTuple):
    """Variance components of the likelihood.

    `throw` is the log-speed variance within a pitcher and type, `arm` is the log-speed variance
    between pitchers, and `location` is the variance of pitch location.
    """

    throw: float
    arm: float
    location: float


def predict_next_pitch(scorebook: Scorebook, types: PitchTypes) -> DataFrame:
    """Predict each labelled pitch's type from the pitcher, count, handedness and previous pitch."""
    pitches = scorebook.pitches.withColumn("type", types.number("breaking_ball"))
    pitches = scorebook.pitch_order.with_neighbours(
        pitches.select("situation_id", *PITCH_ORDER, "strikes", "balls", "type"),
        previous_sequence=("sequence", -1),
        previous_type=("type", -1),
    )
    previous_type = F.expr(
        "coalesce(IF(previous_sequence < sequence, previous_type + 1, 0), 0)"
    )
    context_features = _build_context_features() | {"after_type": previous_type}
    examples = _build_examples(
        scorebook.in_turns(pitches.where("type IS NOT NULL")), context_features
    )
    league_stats = _compute_league_stats(examples, types, measures=())
    examples, prior_odds = _fit_choice_model(
        examples, types, league_stats, context_features
    )
    return _predict_types(examples, types, prior_odds)


def recognise_pitch_types(scorebook: Scorebook, types: PitchTypes) -> DataFrame:
    """Classify every pitch by type from its speed and location, using Bayes' rule.

    A type's expected speed is its league average scaled by a per-pitcher effect with posterior
    mean `arm` and posterior variance `doubt`. Locations are mirrored for left-handers.
    """
    context_features = _build_context_features()
    measures = {
        "pace": F.ln(get_valid_speed()),
        "side": F.when(F.col("throw") == "left", -1).otherwise(1)
        * _centre_position("pitch_x_position"),
        "height": _centre_position("pitch_y_position"),
    }
    plays = scorebook.in_turns(
        scorebook.pitches.withColumn("type", types.number("breaking_ball"))
    )
    examples = _build_examples(plays, context_features | measures)
    league_stats = _compute_league_stats(examples, types, measures)
    residuals = {
        name: F.col(name) - F.lit(league_stats[name].to_numpy())[F.col("type")]
        for name in measures
    }
    variances = _estimate_variances(
        _filter_training_examples(examples).withColumns(residuals)
    )
    effective_count = F.count("pace") + variances.throw / variances.arm
    effect_mean = F.sum(residuals["pace"]) / effective_count
    effect_variance = variances.throw / effective_count
    examples, prior_odds = _fit_choice_model(
        examples,
        types,
        league_stats,
        context_features,
        effect_mean.alias("arm"),
        effect_variance.alias("doubt"),
    )
    return _predict_types(
        examples,
        types,
        lambda batch: prior_odds(batch)
        * _compute_likelihood(batch, league_stats, variances),
    )


def _estimate_variances(residuals: DataFrame) -> Variances:
    """Estimate variances from residuals around each type's mean, using outlier-robust medians."""
    pitcher_stats = residuals.groupBy("pitcher_key").agg(
        F.variance("pace").alias("throw"),
        ((F.avg("pace") / MAD_PER_STDDEV) ** 2).alias("arm"),
        F.expr("avg((side * side + height * height) / 2) AS location"),
    )
    medians = pitcher_stats.select(
        *(F.percentile_approx(name, 0.5) for name in Variances._fields)
    )
    return Variances(*(max(median or 1.0, MIN_VARIANCE) for median in medians.first()))


def _build_context_features() -> dict[str, Column]:
    """Return the context features, encoded as small integers with 0 for unknown."""
    same_side = F.col("throw") == F.col("bat")
    return {
        "count": F.zeroifnull(encode_count_state() + 1),
        "sides": F.when(same_side, 1).when(~same_side, 2).otherwise(0),
    }


def _centre_position(position_col: str) -> Column:
    """Return the offset from the centre of the pad, or null if it is far out of range."""
    offset = F.col(position_col) - PAD_SIZE / 2
    return F.when(F.abs(offset) <= PAD_SIZE, offset)


def _build_examples(plays: DataFrame, features: Mapping[str, Column]) -> DataFrame:
    columns = (value.alias(name) for name, value in features.items())
    return materialize(plays.select("id", held_out(), "pitcher_key", "type", *columns))


def _filter_training_examples(examples: DataFrame) -> DataFrame:
    return examples.where("NOT held_out AND type IS NOT NULL")


def _compute_league_stats(
    examples: DataFrame, types: PitchTypes, measures: Collection[str]
) -> pd.DataFrame:
    """Return each type's `share` and mean measures, imputing nulls with the mean across types."""
    aggregates = [F.count("*"), *map(F.avg, measures)]
    rows = (
        _filter_training_examples(examples).groupBy("type").agg(*aggregates).collect()
    )
    stats = pd.DataFrame(rows, columns=["type", "thrown", *measures], dtype=float)
    stats = stats.set_index("type").reindex(range(len(types)))
    counts = stats.pop("thrown").fillna(0)
    return (
        stats.fillna(stats.mean()).fillna(0).assign(share=counts / max(counts.sum(), 1))
    )


def _fit_choice_model(
    examples: DataFrame,
    types: PitchTypes,
    league_stats: pd.DataFrame,
    context_features: Collection[str],
    *pitcher_aggregates: Column,
) -> tuple[DataFrame, OddsFunction]:
    """Return the examples with their pitcher's `mix` and aggregates, and a prior odds function."""
    training = _filter_training_examples(examples)
    league_mix = F.lit(league_stats["share"].to_numpy())

    def smooth_share(count: Column, prior: Column) -> Column:
        return (count + LEAGUE_PRIOR_WEIGHT * prior) / (
            F.col("pitches") + LEAGUE_PRIOR_WEIGHT
        )

    pitchers = materialize(
        count_pitches_by_type(training, types, *pitcher_aggregates)
        .withColumn("mix", F.zip_with("counts", league_mix, smooth_share))
        .drop("counts", "pitches")
    )
    lifts = _compute_lifts(
        skew_join(training, pitchers, ["pitcher_key"]), types, context_features
    )

    def compute_odds(batch: pd.DataFrame) -> np.ndarray:
        factors = [table[batch[name]] for name, table in lifts.items()]
        return np.prod([np.stack(batch["mix"]), *factors], axis=0)

    examples = skew_join(examples, pitchers, ["pitcher_key"], "left")
    return examples.withColumn("mix", F.coalesce("mix", league_mix)), compute_odds


def _compute_lifts(
    training: DataFrame, types: PitchTypes, context_features: Collection[str]
) -> dict[str, np.ndarray]:
    """Return a lift table per context feature, with a row per value and a column per pitch type.

    Lift is the smoothed ratio of a type's observed count in that context to the count expected
    from the pitchers' mixes.
    """
    counts = (
        training.unpivot(["type", "mix"], list(context_features), "name", "value")
        .groupBy("name", "value")
        .agg(types.counts(), types.sums("mix"))
    )
    lifts = {
        name: np.ones((max(NUM_COUNT_STATES, len(types)) + 1, len(types)))
        for name in context_features
    }
    for name, value, observed, expected in counts.collect():
        lifts[name][value] = np.add(observed, LIFT_PRIOR_WEIGHT) / np.add(
            expected, LIFT_PRIOR_WEIGHT
        )
    return lifts


def _compute_likelihood(
    batch: pd.DataFrame, league_stats: pd.DataFrame, variances: Variances
) -> np.ndarray:
    """Return the likelihood of each pitch's measures under each type, ignoring missing measures."""

    def squared_error(values: pd.Series, measure: str) -> np.ndarray:
        return (
            np.nan_to_num(
                np.subtract.outer(values.to_numpy(), league_stats[measure].to_numpy())
            )
            ** 2
        )

    speed_error = squared_error(batch["pace"] - batch["arm"].fillna(0), "pace")
    speed_variance = variances.throw + batch[["doubt"]].fillna(variances.arm).to_numpy()
    location_error = squared_error(batch["side"], "side") + squared_error(
        batch["height"], "height"
    )
    speed_likelihood = (
        1 + speed_error / (SPEED_DEGREES_OF_FREEDOM * speed_variance)
    ) ** (-(SPEED_DEGREES_OF_FREEDOM + 1) / 2)
    min_error = location_error.min(axis=1, keepdims=True)
    return speed_likelihood * np.exp(
        (min_error - location_error) / (2 * variances.location)
    )


def _predict_types(
    examples: DataFrame, types: PitchTypes, odds_fn: OddsFunction
) -> DataFrame:
    """Return each pitch's actual and predicted type. Types unseen in training have zero odds."""

    @F.pandas_udf("long")
    def predict_type(batch: pd.DataFrame) -> pd.Series:
        odds = odds_fn(batch)
        return pd.Series(np.where(odds.any(axis=1), odds.argmax(axis=1), -1))

    features = F.struct(*examples.drop("id", "held_out", "pitcher_key", "type").columns)
    return examples.select(
        F.col("id").alias("pitching_id"),
        "held_out",
        types.code(F.col("type")).alias("actual_type"),
        types.code(predict_type(features)).alias("predicted_type"),
    )
