"""Reports on the mart. Each accepts the published view or any DataFrame with the same columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moundmart.functions.results import HITS, MISSED_SWINGS
from moundmart.operators.frames import sum_over_group
from moundmart.operators.medians import with_median

PITCHER_COLUMNS = ["owner_id", "pitcher_name", "throw", "pitcher_team"]
BATTER_COLUMNS = ["owner_id", "batter_name", "bat", "batter_team"]


def compute_pitch_mix(mart: DataFrame) -> DataFrame:
    """Compute usage share and speed statistics per pitcher, season and pitch type."""
    season_keys = [*PITCHER_COLUMNS, "year"]
    group_keys = [*season_keys, "pitching_type_name"]
    speed = F.col("speed")
    pitch_count = F.col("thrown")
    speed_counts = mart.groupBy(*group_keys, speed).agg(F.count("*").alias("thrown"))
    timed_count = F.sum(F.when(speed.isNull(), 0).otherwise(pitch_count))
    pitch_mix = (
        with_median(
            speed_counts.repartition(*season_keys),
            group_keys,
            "speed",
            "thrown",
            "middle",
        )
        .groupBy(*group_keys)
        .agg(
            F.sum(pitch_count).alias("pitches"),
            timed_count.alias("timed"),
            F.try_divide(F.sum(speed.cast("double") * pitch_count), timed_count).alias(
                "mean_speed"
            ),
            F.max("middle").alias("median_speed"),
            F.max(speed).alias("max_speed"),
        )
    )
    share = F.col("pitches") / sum_over_group("pitches", *season_keys)
    return pitch_mix.withColumn("share", share).select(
        *group_keys,
        "pitches",
        "share",
        "timed",
        "mean_speed",
        "median_speed",
        "max_speed",
    )


def compute_location_heatmap(mart: DataFrame, cell_size: int = 60) -> DataFrame:
    """Count pitches, hits and missed swings per pitcher, batting hand and square grid cell."""
    cell_columns = (
        F.floor(F.col(f"pitch_{axis}_position") / cell_size)
        .cast("int")
        .alias(f"cell_{axis}")
        for axis in "xy"
    )
    return (
        mart.filter("pitch_x_position IS NOT NULL AND pitch_y_position IS NOT NULL")
        .groupBy(*PITCHER_COLUMNS, "bat", *cell_columns)
        .agg(*_build_result_count_aggs())
        .withColumn(
            "share",
            F.col("pitches") / sum_over_group("pitches", *PITCHER_COLUMNS, "bat"),
        )
    )


def compute_batter_splits(mart: DataFrame) -> DataFrame:
    """Compute batter splits by throwing hand, pitch type and runners in scoring position."""
    # The runner code is a bitmask: 1, 2 and 4 for first, second and third base.
    scoring_position = F.col("runner_code").between(2, 7).alias("scoring_position")
    rates = {
        "miss_rate": F.col("misses") / F.col("pitches"),
        "batter_miss_rate": sum_over_group("misses", *BATTER_COLUMNS)
        / sum_over_group("pitches", *BATTER_COLUMNS),
    }
    grouped = mart.groupBy(
        *BATTER_COLUMNS, "throw", "pitching_type_name", scoring_position
    )
    return grouped.agg(*_build_result_count_aggs()).withColumns(rates)


def rank_pitchers_by_miss_rate(
    mart: DataFrame, top_n: int = 10, min_pitches: int = 20
) -> DataFrame:
    """Return the top pitchers by missed-swing rate for each season and pitch type.

    Spark applies the limit within each partition before the shuffle, so the task that ranks a
    group receives only those candidates.
    """
    group_keys = ["year", "pitching_type_name"]
    rank_window = Window.partitionBy(*group_keys).orderBy(
        F.desc("miss_rate"), F.desc("pitches"), *PITCHER_COLUMNS
    )
    return (
        mart.groupBy(*group_keys, *PITCHER_COLUMNS)
        .agg(*_build_result_count_aggs())
        .filter(F.col("pitches") >= min_pitches)
        .withColumn("miss_rate", F.col("misses") / F.col("pitches"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select(
            *group_keys, "place", *PITCHER_COLUMNS, "pitches", "misses", "miss_rate"
        )
    )


def compute_rollup_totals(mart: DataFrame) -> DataFrame:
    """Roll up pitches, players, game days and mean speed by owner and month, with exact subtotals.

    Pitches are pre-aggregated by pitcher, by batter and by day within each month. Subtotals are
    computed from these aggregates, which have far fewer rows than the mart.
    """
    rollup_keys = ["owner_id", "year", "month"]
    measures = ["pitches", "timed", "speed_sum"]
    members = {
        "pitcher": F.array(*PITCHER_COLUMNS),
        "batter": F.array(*BATTER_COLUMNS),
        "day": F.array("date"),
    }
    monthly_totals = (
        mart.withColumns(members)
        .unpivot([*rollup_keys, "speed"], list(members), "kind", "member")
        .groupBy(*rollup_keys, "kind", "member")
        .agg(F.count("*"), F.count("speed"), F.sum(F.col("speed").cast("double")))
        .toDF(*rollup_keys, "kind", "member", *measures)
    )
    grouping_sets = [
        [*rollup_keys[:depth], "kind", "member"]
        for depth in range(len(rollup_keys) + 1)
    ]
    level_totals = monthly_totals.groupingSets(
        grouping_sets, *rollup_keys, "kind", "member"
    ).agg(*(F.sum(name).alias(name) for name in measures))
    # An all-null row adds nothing to the totals but yields a grand total row even for an empty mart.
    placeholder_df = mart.sparkSession.sql("SELECT string(NULL) AS kind")
    kind = F.col("kind")
    return (
        level_totals.unionByName(placeholder_df, allowMissingColumns=True)
        .groupBy(*rollup_keys)
        .agg(
            F.sum(F.when(kind == "day", F.col("pitches")).otherwise(0)).alias(
                "pitches"
            ),
            F.count_if(kind == "pitcher").alias("pitchers"),
            F.count_if(kind == "batter").alias("batters"),
            F.count_if(kind == "day").alias("game_days"),
            F.try_divide(F.sum("speed_sum"), F.sum("timed")).alias("mean_speed"),
        )
        .selectExpr(
            """CASE WHEN owner_id IS NULL THEN 'all' WHEN year IS NULL THEN 'owner'
                    WHEN month IS NULL THEN 'year' ELSE 'month' END AS level""",
            "*",
        )
    )


def _build_result_count_aggs() -> list[Column]:
    result = F.col("result_english_name")
    return [
        F.count("*").alias("pitches"),
        F.count_if(result.isin(*HITS)).alias("hits"),
        F.count_if(result.isin(*MISSED_SWINGS)).alias("misses"),
    ]
