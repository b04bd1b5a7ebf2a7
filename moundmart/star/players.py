"""Combined view of pitchers and batters, and detection of surrogate key collisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moundmart.functions.keys import surrogate_key
from moundmart.operators.frames import stack_rows
from moundmart.star.events import PLAYER_NATURAL_KEYS

PLAYER_NATURAL_KEY = ("owner", "player_name", "hand", "team")


def get_players(played_turns: DataFrame) -> DataFrame:
    """Return one row per role and dimension member, with its `player_key` and total `pitches`."""
    stacked_roles = stack_rows(
        {"role": F.lit(role), **dict(zip(PLAYER_NATURAL_KEY, map(F.col, natural_key)))}
        for role, natural_key in PLAYER_NATURAL_KEYS.items()
    )
    return (
        played_turns.select(stacked_roles, "pitches")
        .groupBy("role", *PLAYER_NATURAL_KEY)
        .agg(F.sum("pitches").alias("pitches"))
        .withColumn("player_key", surrogate_key(*PLAYER_NATURAL_KEY))
    )


def find_key_collisions(played_turns: DataFrame) -> DataFrame:
    """Find players in the same role who share a surrogate key, which fans out their mart rows."""
    key_window = Window.partitionBy("role", "player_key")
    return (
        get_players(played_turns)
        .withColumn("players", F.count("*").over(key_window))
        .filter("players > 1")
        .select("role", "player_key", *PLAYER_NATURAL_KEY, "players", "pitches")
    )
