"""Bradley-Terry ratings of batters and pitchers.

See Hunter, "MM algorithms for generalized Bradley-Terry models" (2004). As a prior, every player
gets one win and one loss against an opponent rated 1, which keeps all ratings positive and finite.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moundmart.analytics.turns import get_completed_plate_appearances
from moundmart.operators.joins import skew_join
from moundmart.sources.folders import materialize
from moundmart.star.events import Scorebook

ROLES = ("batter", "pitcher")

_UNPIVOT_ROLES_SQL = """stack(2, 'batter', batter_key, on_base, 'pitcher', pitcher_key, met - on_base)
                 AS (role, player_key, won)"""


def rate_players(scorebook: Scorebook, updates: int = 10) -> DataFrame:
    """Return each player's plate appearances (`turns`), wins and rating.

    The batter wins a plate appearance that ends in a hit or a free base.
    """
    on_base = F.col("outcome").isin("hit", "free_base")
    matchups = materialize(
        get_completed_plate_appearances(scorebook)
        .groupBy("batter_key", "pitcher_key")
        .agg(F.count("*").alias("met"), F.count_if(on_base).alias("on_base"))
    )
    rated = matchups.withColumns({f"{role}_rating": F.lit(1.0) for role in ROLES})
    current_rating = F.expr("max(IF(role = 'batter', batter_rating, pitcher_rating))")
    exposure = F.expr("sum(met / (batter_rating + pitcher_rating))")
    plate_appearances = F.sum("met")
    wins = F.sum("won")
    for _ in range(updates):
        ratings = materialize(
            rated.selectExpr("*", _UNPIVOT_ROLES_SQL)
            .groupBy("role", "player_key")
            .agg(
                plate_appearances,
                wins,
                (wins + 1) / (2 / (current_rating + 1) + exposure),
            )
            .toDF("role", "player_key", "turns", "wins", "rating")
        )
        rated = matchups
        for role in ROLES:
            role_ratings = ratings.filter(F.col("role") == role).select(
                "player_key", "rating"
            )
            rated = skew_join(
                rated,
                role_ratings.toDF(f"{role}_key", f"{role}_rating"),
                [f"{role}_key"],
            )
    return ratings
