"""Cast and join games, situations and pitches into one event per pitch."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from moundmart.functions.keys import surrogate_key
from moundmart.functions.numbers import build_int_cast_sql
from moundmart.operators.joins import prefilter_by_keys, skew_join
from moundmart.operators.ordered import ROWS_PER_BLOCK, OrderedGroups
from moundmart.operators.sieve import apply_to_duplicate_keys, should_use_bloom_filter
from moundmart.operators.versions import current_rows
from moundmart.sources.exports import Exports
from moundmart.sources.schemas import GAMES, PITCHES, PLAY_TABLES, SITUATIONS
from moundmart.sources.warehouse import TableSpec

EVENTS = TableSpec("pitch_events", "raw")

# Source field to event column mappings. An event's owner comes from its game.
TEXT_FIELDS = {
    GAMES: {
        "id": "game_id",
        "owner": "owner",
        "firstAttackTeam": "first_attack_team",
        "secondAttackTeam": "second_attack_team",
        "date": "date",
    },
    SITUATIONS: {
        "id": "situation_id",
        "gameId": "game_id",
        "pitcher": "pitcher",
        "throw": "throw",
        "batter": "batter",
        "bat": "bat",
        "topOrBottom": "top_or_bottom",
        "title": "title",
    },
    PITCHES: {
        "id": "id",
        "situationId": "situation_id",
        "breakingBall": "breaking_ball",
        "pitchResult": "pitch_result",
        "updatedAt": "updated_at",
    },
}
INTEGER_FIELDS = {
    GAMES: {},
    SITUATIONS: {
        "inning": "inning",
        "outCounts": "out_counts",
        "runner": "runner",
        "firstAttackTeamScore": "first_attack_team_score",
        "secondAttackTeamScore": "second_attack_team_score",
    },
    PITCHES: {
        "strikes": "strikes",
        "balls": "balls",
        "sequence": "sequence",
        "speed": "speed",
        "pitchXPosition": "pitch_x_position",
        "pitchYPosition": "pitch_y_position",
    },
}

# The columns of the event view. Downstream consumers depend on this order.
EVENT_COLUMNS = """
    owner pitcher throw first_attack_team second_attack_team team_for_pitcher date breaking_ball
    title inning top_or_bottom strikes balls out_counts runner first_attack_team_score
    second_attack_team_score pitch_result sequence batter bat team_for_batter speed
    pitch_x_position pitch_y_position id updated_at
""".split()

# The event columns that identify a player in each role: scorer, name, hand and team.
PLAYER_NATURAL_KEYS = {
    "pitcher": ("owner", "pitcher", "throw", "team_for_pitcher"),
    "batter": ("owner", "batter", "bat", "team_for_batter"),
}

# Pitches within a turn are sorted by sequence (nulls first), then by id.
PITCH_ORDER = ("sequence", "id")


def _build_team_expr(top: str, bottom: str) -> str:
    return f"CASE top_or_bottom WHEN 'top' THEN {top} WHEN 'bottom' THEN {bottom} ELSE '' END"


TEAM_EXPRESSIONS = {
    "team_for_pitcher": _build_team_expr(
        top="second_attack_team", bottom="first_attack_team"
    ),
    "team_for_batter": _build_team_expr(
        top="first_attack_team", bottom="second_attack_team"
    ),
}


def _build_cast_exprs(table: str, schema: StructType) -> list[str]:
    source_types = {field.name.lower(): field.dataType for field in schema}
    string_exprs = [
        f"CAST({field if field.lower() in source_types else 'NULL'} AS STRING) AS {name}"
        for field, name in TEXT_FIELDS[table].items()
    ]
    integer_exprs = [
        (
            f"{build_int_cast_sql(field, source_types[field.lower()])} AS {name}"
            if field.lower() in source_types
            else f"CAST(NULL AS INT) AS {name}"
        )
        for field, name in INTEGER_FIELDS[table].items()
    ]
    return string_exprs + integer_exprs


def cast_event_fields(table: str, df: DataFrame, *extra_columns: str) -> DataFrame:
    """Select and cast a raw table's event fields. Numbers may be stored as doubles or strings.

    Fields missing from the source schema become null. The `extra_columns` are passed through.
    """
    return df.selectExpr(*_build_cast_exprs(table, df.schema), *extra_columns)


def with_players(turns: DataFrame) -> DataFrame:
    """Add pitcher and batter teams and surrogate keys to situations joined to their games."""
    teams = {name: F.expr(expr) for name, expr in TEAM_EXPRESSIONS.items()}
    keys = {
        f"{role}_key": surrogate_key(*natural_key)
        for role, natural_key in PLAYER_NATURAL_KEYS.items()
    }
    return turns.withColumns(teams).withColumns(keys)


def build_event_view_query(tables: Mapping[str, tuple[str, StructType]]) -> str:
    """Build the SQL equivalent of `Scorebook.events` over catalog tables given as (name, schema).

    A table missing from `tables` is treated as empty.
    """
    subqueries = {}
    for table in PLAY_TABLES:
        name, schema = tables.get(table, ("range(0)", StructType()))
        subqueries[table] = (
            f"(SELECT {', '.join(_build_cast_exprs(table, schema))} FROM {name})"
        )
    columns = ", ".join(
        f"{TEAM_EXPRESSIONS.get(name, name)} AS {name}" for name in EVENT_COLUMNS
    )
    turns_query = f"(SELECT * FROM {subqueries[SITUATIONS]} JOIN {subqueries[GAMES]} USING (game_id))"
    return f"SELECT {columns} FROM {subqueries[PITCHES]} JOIN {turns_query} USING (situation_id)"


@dataclass(frozen=True)
class Scorebook:
    """All scoring data at two grains: the batter's turn and the pitch.

    The two are kept separate so that a job can transform turns or aggregate pitches before joining
    them. `turns` holds the situations with a matching game. Every row in `pitches` has a non-null
    `situation_id`, which may have no matching situation. `delivered` is an optional superset of the
    pitches that is cheaper to compute, used only to find turns with more than `block_rows` pitches.
    """

    turns: DataFrame
    pitches: DataFrame
    delivered: DataFrame | None = None
    block_rows: int = ROWS_PER_BLOCK

    @classmethod
    def from_tables(cls, tables: Mapping[str, DataFrame]) -> Scorebook:
        """Build a scorebook from games, situations and pitches already deduplicated by id."""
        games, situations, pitches = (
            cast_event_fields(table, tables[table]) for table in PLAY_TABLES
        )
        turns = with_players(skew_join(situations, games, ["game_id"]))
        return cls(turns, pitches.filter("situation_id IS NOT NULL"))

    @classmethod
    def of(cls, exports: Exports, through: datetime | None = None) -> Scorebook:
        """Build a scorebook from all exports, or from those up to and including `through`."""
        raw_tables = {table: exports.read(table, through) for table in PLAY_TABLES}
        current_tables = {
            table: apply_to_duplicate_keys(df, ["id"], current_rows)
            for table, df in raw_tables.items()
        }
        scorebook = cls.from_tables(current_tables)
        raw_pitches = raw_tables[PITCHES].withColumnRenamed(
            "situationId", "situation_id"
        )
        return replace(scorebook, delivered=raw_pitches)

    def narrowed_to(self, pitches: DataFrame) -> Scorebook:
        """Return a scorebook of the given stored pitches and a superset of their turns."""
        if should_use_bloom_filter(self.turns):
            return Scorebook(
                prefilter_by_keys(self.turns, pitches.select("situation_id")), pitches
            )
        return Scorebook(self.turns, pitches)

    def in_turns(self, df: DataFrame) -> DataFrame:
        """Join rows to their turns on `situation_id`, dropping unmatched rows."""
        return skew_join(df, self.turns, ["situation_id"])

    def with_turn(self, summaries: DataFrame) -> DataFrame:
        """Join like `in_turns`, but skip skew handling: one row per turn means no hot keys."""
        return summaries.join(self.turns, "situation_id")

    @cached_property
    def plays(self) -> DataFrame:
        """The events together with their game, situation and player keys."""
        return self.in_turns(self.pitches)

    @cached_property
    def events(self) -> DataFrame:
        return self.plays.selectExpr(*EVENT_COLUMNS)

    @cached_property
    def played_turns(self) -> DataFrame:
        """The turns that have at least one pitch, with the pitch count in `pitches`."""
        pitch_counts = self.pitches.groupBy("situation_id").agg(
            F.count("*").alias("pitches")
        )
        return self.with_turn(pitch_counts)

    @cached_property
    def pitch_order(self) -> OrderedGroups:
        """The ordering of pitches within each turn, in the sequence they were thrown."""
        pitches = self.pitches if self.delivered is None else self.delivered
        return OrderedGroups.measure(
            pitches, "situation_id", PITCH_ORDER, self.block_rows
        )
