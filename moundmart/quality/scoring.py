"""Reports on scorekeeping errors: invalid pitch sequences, duplicate pitches and name variants."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moundmart.functions.names import normalize_name
from moundmart.operators.joins import skew_join
from moundmart.sources.folders import materialize
from moundmart.star.events import PITCH_ORDER, Scorebook
from moundmart.star.players import get_players


def disordered_turns(book: Scorebook) -> DataFrame:
    """Find turns with missing, duplicate or unnumbered pitches, or decreasing balls or strikes.

    Pitches are grouped by `situation_id`, whether or not the referenced situation exists.
    """
    # Unnumbered pitches sort first, so setting them to null excludes them from every comparison.
    pitch_state_expr = (
        "IF(sequence >= 1, struct(sequence, balls, strikes), NULL) AS this"
    )
    pitches = book.pitches.selectExpr("situation_id", *PITCH_ORDER, pitch_state_expr)
    count_decreased = F.expr(
        "this.balls < previous.balls OR this.strikes < previous.strikes"
    )
    return (
        book.pitch_order.with_neighbours(pitches, previous=("this", -1))
        .groupBy("situation_id")
        .agg(
            F.count("*").alias("pitches"),
            F.count("this").alias("numbered"),
            F.count_if(F.expr("this.sequence = previous.sequence")).alias("doubled"),
            F.max("this.sequence").alias("highest"),
            F.count_if(count_decreased).alias("backwards"),
        )
        .selectExpr(
            "situation_id",
            "pitches",
            "pitches - numbered AS unnumbered",
            "doubled",
            "coalesce(highest, 0) - (numbered - doubled) AS missing",
            "backwards",
        )
        .filter("greatest(unnumbered, doubled, missing, backwards) > 0")
    )


def find_duplicate_pitches(current_pitches: DataFrame) -> DataFrame:
    """Find numbered pitches duplicated within a turn, ignoring id, update time and export hour.

    Fields are compared as raw values from the app. Each duplicate inflates the counts in every
    report. `kept_id` is the lowest id in each group of duplicates.
    """
    numbered_pitches = current_pitches.filter(
        "situationId IS NOT NULL AND TRY_CAST(sequence AS INT) >= 1"
    )
    pitches = materialize(numbered_pitches.drop("updatedAt", "export_hour"))
    dedup_columns = pitches.drop("id").columns
    duplicate_groups = (
        pitches.groupBy(*dedup_columns)
        .agg(F.min("id").alias("kept_id"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    duplicates = skew_join(
        pitches, duplicate_groups, dedup_columns, null_safe=dedup_columns
    ).filter("id <> kept_id")
    position_exprs = "situationId AS situation_id", "int(sequence) AS sequence"
    return duplicates.selectExpr(
        "id AS pitching_id", *position_exprs, "kept_id", "copies"
    )


def find_name_variants(book: Scorebook) -> DataFrame:
    """Find player names within a team that differ only in case, character width or whitespace.

    `preferred_name` is the most frequent spelling, by pitch count.
    """
    team_keys = ["role", "owner", "team"]
    name_window = Window.partitionBy(*team_keys, "plain_name")
    most_frequent_name = F.min_by(
        "player_name", F.struct(-F.col("pitches"), "player_name")
    )
    return (
        get_players(book.played_turns)
        .groupBy(*team_keys, "player_name")
        .agg(F.sum("pitches").alias("pitches"))
        .withColumn("plain_name", normalize_name("player_name"))
        .filter("plain_name <> ''")
        .withColumn("spellings", F.count("*").over(name_window))
        .withColumn("preferred_name", most_frequent_name.over(name_window))
        .filter("spellings > 1")
        .select(*team_keys, "player_name", "plain_name", "preferred_name", "pitches")
    )
