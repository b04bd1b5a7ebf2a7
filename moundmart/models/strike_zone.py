"""Called-strike probability by pitch location."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moundmart.functions.results import CALLED_BALLS, CALLED_STRIKES, PAD_SIZE
from moundmart.models.training import held_out
from moundmart.sources.folders import materialize
from moundmart.star.events import Scorebook

CELL_SIZE = 5
# Smoothing radius in grid cells. The kernel weight decays quickly with distance.
KERNEL_RADIUS = 6
KERNEL_SQL = "pow(1 + (dx * dx + dy * dy) / 4, -3)"
# Pseudo-count for the global strike rate. It only matters for cells with no calls nearby.
GLOBAL_PRIOR_WEIGHT = 0.002


def estimate_strike_probabilities(scorebook: Scorebook) -> DataFrame:
    """Return each taken pitch with the probability of a called strike at its location.

    Uses kernel regression on a grid. Calls are pre-aggregated per cell, so the cost of smoothing
    is independent of the input size.
    """
    result = F.col("pitch_result")
    calls = materialize(
        scorebook.plays.filter(result.isin(*CALLED_STRIKES, *CALLED_BALLS))
        .filter("pitch_x_position IS NOT NULL AND pitch_y_position IS NOT NULL")
        .select(
            F.col("id").alias("pitching_id"),
            held_out(),
            result.isin(*CALLED_STRIKES).alias("is_strike"),
            _to_grid_index("pitch_x_position").alias("x"),
            _to_grid_index("pitch_y_position").alias("y"),
        )
    )
    training = calls.filter("NOT held_out")
    global_strike_rate = training.select(F.avg(F.col("is_strike").cast("int"))).scalar()
    strikes = F.zeroifnull("strikes") + GLOBAL_PRIOR_WEIGHT * global_strike_rate
    probability = strikes / (F.zeroifnull("calls") + GLOBAL_PRIOR_WEIGHT)
    # Safe to broadcast: the grid has about 5,000 cells regardless of the input size.
    grid = F.broadcast(_compute_smoothed_counts(training))
    return calls.join(grid, ["x", "y"], "left").select(
        "pitching_id", "held_out", "is_strike", probability.alias("strike_chance")
    )


def _to_grid_index(position_col: str) -> Column:
    """Map a position to a cell index, clamping off-pad values to border cells to bound the grid."""
    clamped = F.least(F.greatest(position_col, F.lit(-1)), F.lit(PAD_SIZE))
    return F.floor(clamped / CELL_SIZE).cast("int")


def _compute_smoothed_counts(calls: DataFrame) -> DataFrame:
    """Return kernel-weighted counts of `calls` and `strikes` for each grid cell."""
    offsets = F.explode(F.sequence(F.lit(-KERNEL_RADIUS), F.lit(KERNEL_RADIUS)))
    weight = F.expr(KERNEL_SQL)
    return (
        calls.groupBy("x", "y")
        .agg(F.count("*").alias("calls"), F.count_if("is_strike").alias("strikes"))
        .withColumn("dx", offsets)
        .withColumn("dy", offsets)
        .groupBy(F.expr("x + dx AS x"), F.expr("y + dy AS y"))
        .agg(
            *(F.sum(weight * F.col(name)).alias(name) for name in ("calls", "strikes"))
        )
    )
