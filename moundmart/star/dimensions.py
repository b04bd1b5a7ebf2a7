"""Insert-only dimensions derived from the events: pitchers, batters and game days."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moundmart.functions.keys import surrogate_key
from moundmart.functions.lists import all_not_null
from moundmart.functions.times import day_key, to_timestamp_literal, month_of, year_of
from moundmart.operators.joins import skew_join
from moundmart.operators.sizes import materialize_for_join
from moundmart.sources.warehouse import TableSpec
from moundmart.star.events import PLAYER_NATURAL_KEYS

# Value of the created_by and updated_by audit columns.
AUTHOR = "moundmart"

# Null-safe join keys: a null throwing hand still matches, but a null batting hand does not.
OPTIONAL_HANDS = ("throw",)


def audit_columns(created_at: Column, updated_at: Column) -> list[Column]:
    """Return the audit columns appended to every dimension."""
    author = F.lit(AUTHOR)
    return [
        F.lit("NO").alias("is_missing"),
        created_at.alias("created_at"),
        author.alias("created_by"),
        updated_at.alias("updated_at"),
        author.alias("updated_by"),
    ]


@dataclass(frozen=True, eq=False)
class Dimension:
    """A dimension with one member per distinct natural key in the turns.

    `identity` maps the dimension's natural key columns to the corresponding turn columns.
    `key_rule` and the `derived` columns are functions of those turn columns.
    """

    name: str
    key: str
    key_rule: Callable[..., Column]
    identity: Mapping[str, str]
    derived: Mapping[str, Callable[..., Column]] = field(default_factory=dict)

    @property
    def table(self) -> TableSpec:
        return TableSpec(self.name, "staging")

    @property
    def turn_columns(self) -> list[str]:
        return list(self.identity.values())

    @property
    def key_of_turn(self) -> Column:
        return self.key_rule(*self.turn_columns).alias(self.key)

    def members(self, turns: DataFrame) -> DataFrame:
        """Return the distinct members in `turns`, with the earliest `built_at` as `created_at`."""
        built_at = F.col("built_at")
        distinct_members = turns.groupBy(*self.turn_columns).agg(
            F.min(built_at).alias("built_at")
        )
        return distinct_members.select(
            self.key_of_turn,
            *(
                F.col(turn_column).alias(name)
                for name, turn_column in self.identity.items()
            ),
            *(
                derive(*self.turn_columns).alias(name)
                for name, derive in self.derived.items()
            ),
            *audit_columns(built_at, built_at),
        )

    def first_arrivals(self, members: DataFrame, first_build: datetime) -> DataFrame:
        """Return the members that a sequence of incremental builds would insert.

        For each key, keep all members from the earliest build that contains it and drop those
        from later builds. Members with a null key are inserted only by the initial build.
        """
        created_at = F.col("created_at")
        # Members with a null key are unrelated, so each gets its own window partition.
        null_key_partition = F.when(F.isnull(self.key), F.struct(*self.identity))
        key_window = Window.partitionBy(self.key, null_key_partition)
        return (
            members.filter(
                F.isnotnull(self.key)
                | (created_at == to_timestamp_literal(first_build))
            )
            .withColumn("key_arrival", F.min(created_at).over(key_window))
            .filter("created_at = key_arrival")
            .drop("key_arrival")
        )

    def with_key(
        self,
        turns: DataFrame,
        members: DataFrame | None = None,
        null_safe_columns: Collection[str] = OPTIONAL_HANDS,
    ) -> DataFrame:
        """Set the dimension key on each turn. Nulls match only in `null_safe_columns`.

        If `members` is None, the dimension is assumed to be built from these same turns. It then
        contains every member, so the key is computed without a join.
        """
        if members is None:
            has_natural_key = all_not_null(
                name for name in self.turn_columns if name not in null_safe_columns
            )
            return turns.withColumn(self.key, F.when(has_natural_key, self.key_of_turn))
        members = members.select(self.key, *self.identity).toDF(
            self.key, *self.turn_columns
        )
        return skew_join(
            turns.drop(self.key), members, self.turn_columns, "left", null_safe_columns
        )

    def with_key_by_member(
        self,
        turns: DataFrame,
        members: DataFrame,
        null_safe_columns: Collection[str] = OPTIONAL_HANDS,
    ) -> DataFrame:
        """Apply `with_key` to a large table of stored turns, with one lookup per distinct member.

        The stored key almost always equals the computed key. Only the mismatches, such as a player
        whose key was already taken, are joined back to the turns.
        """
        computed_keys = self.with_key(
            turns.select(self.turn_columns).distinct(), None, null_safe_columns
        )
        resolved_keys = self.with_key(
            computed_keys.withColumnRenamed(self.key, "own_key"),
            members,
            null_safe_columns,
        )
        mismatches = resolved_keys.filter(~F.equal_null("own_key", self.key))
        mismatches = materialize_for_join(
            mismatches.select(*self.turn_columns, F.struct(self.key).alias("found"))
        )
        turns = self.with_key(turns, None, null_safe_columns)
        turns = skew_join(
            turns, mismatches, self.turn_columns, "left", null_safe_columns
        )
        key = F.when(F.isnull("found"), F.col(self.key)).otherwise(
            F.col("found")[self.key]
        )
        return turns.withColumn(self.key, key).drop("found")


def _make_player_dimension(role: str) -> Dimension:
    owner, name, hand, team = PLAYER_NATURAL_KEYS[role]
    natural_key = {owner: owner, f"{role}_name": name, hand: hand, f"{role}_team": team}
    return Dimension(f"dim_{role}", f"{role}_key", surrogate_key, natural_key)


PITCHERS = _make_player_dimension("pitcher")
BATTERS = _make_player_dimension("batter")
GAME_DAYS = Dimension(
    "dim_game_day",
    "game_day_key",
    day_key,
    identity={"date": "date"},
    derived={"year": year_of, "month": month_of},
)
PLAYER_DIMENSIONS = {"pitcher": PITCHERS, "batter": BATTERS}
EVENT_DIMENSIONS = (PITCHERS, BATTERS, GAME_DAYS)
