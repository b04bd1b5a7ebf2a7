"""Pitching mart: the fact table denormalized with dimension attributes for analysts.

A pitch is dropped if any of its ten join keys is null. Owner versions that share a key are
deduplicated; players that share a key each produce a row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moundmart.functions.lists import all_not_null
from moundmart.functions.times import month_of, year_of
from moundmart.operators.joins import skew_join
from moundmart.session import run_concurrently
from moundmart.sources.folders import materialize
from moundmart.sources.lookups import LOOKUPS, PITCH_LOOKUPS
from moundmart.sources.warehouse import TableSpec, Warehouse
from moundmart.star.dimensions import PLAYER_DIMENSIONS
from moundmart.star.events import Scorebook
from moundmart.star.fact import FACT, GAME_MONTH, PITCH_INPUTS, TURN_INPUTS, Dimensions
from moundmart.star.owners import OWNERS
from moundmart.star.players import PLAYER_NATURAL_KEY, find_key_collisions

MART = TableSpec("mart_pitching", "mart")

# Mart columns. Downstream consumers depend on this order.
MART_COLUMNS = """
    owner_id email title date year month batter_name bat batter_team pitcher_name throw
    pitcher_team pitching_number pitch_x_position pitch_y_position speed pitching_type_name
    result_english_name pitching_result_name inning top_bottom out_counts runner_code
    runner_description
""".split()

# Each dimension's join key, followed by the attributes the mart selects. Dimensions that may need
# a shuffle are joined first, while the fact rows are still narrow.
STAR = {
    "dim_owner": ("owner_key", "owner_id", "email"),
    "dim_pitcher": ("pitcher_key", "pitcher_name", "throw", "pitcher_team"),
    "dim_batter": ("batter_key", "batter_name", "bat", "batter_team"),
    "dim_game_day": ("game_day_key", "date"),
    "half_innings": ("inning_key", "inning", "top_bottom"),
    "out_states": ("out_count_key", "out_counts"),
    "pitch_numbers": ("pitching_number_key", "pitching_number"),
    "runner_states": ("runner_key", "runner_code", "runner_description"),
    "pitch_types": ("pitching_type_key", "pitching_type_name"),
    "pitch_results": (
        "pitching_result_key",
        "result_english_name",
        "pitching_result_name",
    ),
}
MART_KEYS = [key for key, *_ in STAR.values()]

_PITCH_LOOKUPS = [lookup for lookup in PITCH_LOOKUPS if lookup.key in MART_KEYS]
_PITCH_KEYS = [lookup.key for lookup in _PITCH_LOOKUPS]
_TURN_KEYS = [key for key in MART_KEYS if key not in _PITCH_KEYS]

# Derived from the fact table's partition column, so year and month filters prune partitions.
_CALENDAR = {"year": "int(game_month DIV 100)", "month": "game_month % 100"}


def build_mart_query(
    warehouse: Warehouse,
    fact_table: str | None = None,
    extra_columns: Sequence[str] = (),
) -> str:
    """Build the star join SQL over the stored tables, including the fact's `extra_columns`."""
    joins = (
        f"JOIN (SELECT {'DISTINCT' if name == OWNERS.name else 'ALL'} {', '.join(columns)} "
        f"FROM {warehouse.qualified(name)}) USING ({columns[0]})"
        for name, columns in STAR.items()
    )
    select_exprs = (f"{_CALENDAR.get(name, name)} AS {name}" for name in MART_COLUMNS)
    columns = ", ".join([*select_exprs, *extra_columns])
    return f"SELECT {columns} FROM {fact_table or warehouse.qualified(FACT.name)} {' '.join(joins)}"


def get_mart_rows(
    warehouse: Warehouse, fact_rows: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return the mart rows for the given stored fact rows."""
    partition_column, partition_expr = GAME_MONTH
    fact = fact_rows.withColumn(partition_column, F.expr(partition_expr))
    return warehouse.spark.sql(
        build_mart_query(warehouse, "{fact}", extra_columns), fact=fact
    )


def materialize_mart_inputs(scorebook: Scorebook) -> Scorebook:
    """Materialize the scorebook, keeping only the columns needed to build the mart."""
    turns, pitches = run_concurrently(
        scorebook.turns.sparkSession,
        lambda: materialize(scorebook.turns.select("situation_id", *TURN_INPUTS)),
        lambda: materialize(scorebook.pitches.select("situation_id", *PITCH_INPUTS)),
    )
    return Scorebook(turns, pitches)


def build_initial_mart(
    scorebook: Scorebook, dimensions: Dimensions, *extra_columns: str
) -> DataFrame:
    """Compute the mart an initial build would produce, for reports that run without a warehouse.

    Turns already carry the game day and player attributes, which avoids shuffling them to join
    those dimensions. Only the few players with key collisions are joined. Finding them scans the
    scorebook a second time, so pass it through `materialize_mart_inputs` first.
    """
    turns = dimensions.with_turn_keys(scorebook.turns).filter(all_not_null(_TURN_KEYS))
    turns = turns.withColumns({"year": year_of("date"), "month": month_of("date")})
    collisions = materialize(find_key_collisions(scorebook.played_turns))
    for role in PLAYER_DIMENSIONS:
        turns = _join_player_dimension(turns, collisions, role)
    pitches = dimensions.lookups.with_keys(scorebook.pitches, _PITCH_LOOKUPS)
    joined = skew_join(
        pitches.filter(all_not_null(_PITCH_KEYS)), turns, ["situation_id"]
    )
    source_columns = {
        lookup_col: event_col
        for lookup in LOOKUPS
        for lookup_col, event_col in lookup.codes.items()
    }
    source_columns["owner_id"] = "owner"
    select_exprs = (
        f"{source_columns.get(name, name)} AS {name}" for name in MART_COLUMNS
    )
    return joined.selectExpr(*select_exprs, *extra_columns)


def _join_player_dimension(
    turns: DataFrame, collisions: DataFrame, role: str
) -> DataFrame:
    """Add a player dimension's attributes, fanning out a turn to each player sharing its key."""
    dimension = PLAYER_DIMENSIONS[role]
    players = collisions.filter(F.col("role") == role).select(
        "player_key", *PLAYER_NATURAL_KEY
    )
    players = players.toDF(dimension.key, *dimension.identity)
    players = players.select(
        dimension.key, F.struct(*dimension.identity).alias("holder")
    )
    player = F.col("holder")
    attributes = STAR[dimension.name][1:]
    columns = {
        name: F.when(player.isNull(), F.col(dimension.identity[name])).otherwise(
            player[name]
        )
        for name in attributes
    }
    return (
        skew_join(turns, players, [dimension.key], "left")
        .withColumns(columns)
        .drop("holder")
    )
