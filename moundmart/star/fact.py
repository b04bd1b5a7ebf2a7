"""Pitching fact table: one row per pitch, with eleven dimension keys and the pitch measures.

Seven keys are constant within a turn, including the keys of all growing dimensions. They are
resolved at turn grain, so the pitches are shuffled for one join instead of five.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moundmart.functions.lists import count_true
from moundmart.functions.times import to_timestamp_literal, parse_save_time
from moundmart.operators.history import join_as_of
from moundmart.operators.joins import skew_join
from moundmart.operators.sieve import should_use_bloom_filter
from moundmart.sources.exports import Exports
from moundmart.sources.lookups import (
    LOOKUPS,
    NO_DATA_KEY,
    PITCH_LOOKUPS,
    TURN_LOOKUPS,
    Lookups,
)
from moundmart.sources.warehouse import TableSpec
from moundmart.star.dimensions import (
    AUTHOR,
    EVENT_DIMENSIONS,
    OPTIONAL_HANDS,
    Dimension,
)
from moundmart.star.events import Scorebook
from moundmart.star.owners import get_current_owners

# The fact table is partitioned by game month (yyyyMM), which is 0 for a pitch without a game day.
GAME_MONTH = ("game_month", "int(coalesce(game_day_key DIV 100, 0))")
FACT = TableSpec("fact_pitching", "staging", key=("pitching_id",), partition=GAME_MONTH)

# Fact columns after pitching_id. Downstream consumers depend on this order.
KEYS = """
    pitcher_key batter_key owner_key pitching_type_key game_day_key inning_key count_key
    out_count_key runner_key pitching_result_key pitching_number_key
""".split()
MEASURES = ["speed", "pitch_x_position", "pitch_y_position", "title"]

# Event columns required to build the fact table and its dimensions.
TURN_INPUTS = """
    owner date pitcher throw team_for_pitcher batter bat team_for_batter inning top_or_bottom
    out_counts runner title
""".split()
PITCH_INPUTS = """
    id strikes balls sequence breaking_ball pitch_result speed pitch_x_position pitch_y_position
""".split()


@dataclass(frozen=True)
class Dimensions:
    """Dimension tables used to resolve the foreign keys of events.

    `owners` has one version per owner, or the full history if `owners_as_of` names the timestamp
    column for an as-of join. `members` holds the stored pitcher, batter and game day dimensions;
    see `Dimension.with_key` for how omitted ones are handled.
    """

    lookups: Lookups
    owners: DataFrame
    members: Mapping[Dimension, DataFrame] = field(default_factory=dict)
    owners_as_of: str | None = None

    @classmethod
    def of(cls, exports: Exports) -> Dimensions:
        """Create the dimensions for an initial build over all exports."""
        return cls(exports.lookups, get_current_owners(exports))

    def with_turn_keys(
        self, turns: DataFrame, optional_hands: Collection[str] = OPTIONAL_HANDS
    ) -> DataFrame:
        """Add the seven turn-level keys, the owner's email hash and the lookup labels."""
        per_member_dimensions = (
            self.members if self.members and should_use_bloom_filter(turns) else ()
        )
        for dimension in EVENT_DIMENSIONS:
            add_key = (
                dimension.with_key_by_member
                if dimension in per_member_dimensions
                else dimension.with_key
            )
            turns = add_key(turns, self.members.get(dimension), optional_hands)
        owner_columns = ["owner_id AS owner", "owner_key", "email"]
        if self.owners_as_of:
            history = self.owners.selectExpr(*owner_columns, "valid_from", "valid_to")
            turns = join_as_of(turns, history, "owner", self.owners_as_of)
        else:
            turns = skew_join(
                turns, self.owners.selectExpr(*owner_columns), ["owner"], "left"
            )
        return self.lookups.with_keys(turns, TURN_LOOKUPS)

    def with_pitch_keys(self, pitches: DataFrame) -> DataFrame:
        """Add the four pitch-level keys and their lookup labels."""
        return self.lookups.with_keys(pitches, PITCH_LOOKUPS)


def resolve_event_keys(
    scorebook: Scorebook,
    dimensions: Dimensions,
    optional_hands: Collection[str] = OPTIONAL_HANDS,
) -> DataFrame:
    """Add all eleven keys without dropping or duplicating events. Unmatched keys are null."""
    turns = dimensions.with_turn_keys(scorebook.turns, optional_hands)
    return dimensions.with_pitch_keys(
        skew_join(scorebook.pitches, turns, ["situation_id"])
    )


def resolve_fact_rows(scorebook: Scorebook, dimensions: Dimensions) -> DataFrame:
    """Return one fact row per event, without audit columns."""
    return resolve_event_keys(scorebook, dimensions).selectExpr(
        "id AS pitching_id", *KEYS, *MEASURES
    )


def to_stored_fact_rows(keyed_events: DataFrame) -> DataFrame:
    """Project keyed events to the stored fact schema, using `built_at` as `created_at`."""
    fact_rows = keyed_events.selectExpr(
        "id AS pitching_id", *KEYS, *MEASURES, "built_at AS created_at"
    )
    return fact_rows.withColumn("created_by", F.lit(AUTHOR))


def resolve_with_defaults(scorebook: Scorebook, dimensions: Dimensions) -> DataFrame:
    """Resolve fact keys with default members, so the mart drops fewer pitches.

    Batters with missing handedness still match, and unknown codes map to their lookup's no-data
    member. `defaulted` counts the lookup keys that fell back to that member.
    """
    fallbacks = {
        lookup.key: F.coalesce(lookup.key, F.lit(NO_DATA_KEY)) for lookup in LOOKUPS
    }
    return (
        resolve_event_keys(scorebook, dimensions, optional_hands=("throw", "bat"))
        .selectExpr("id AS pitching_id", *KEYS)
        .withColumns({**fallbacks, "defaulted": count_true(map(F.isnull, fallbacks))})
    )


def resolve_owners_as_of_save(events: DataFrame, history: DataFrame) -> DataFrame:
    """Join each pitch to the owner version valid at its save time, for backfills.

    History starts at the first snapshot, so older pitches fall back to the earliest version.
    """
    valid_from = F.col("valid_from")
    is_first = (
        F.lag(valid_from)
        .over(Window.partitionBy("owner_id").orderBy(valid_from))
        .isNull()
    )
    versions = history.select(
        "owner_id",
        "owner_key",
        valid_from.alias("opened"),
        F.when(is_first, to_timestamp_literal(datetime.min))
        .otherwise(valid_from)
        .alias("valid_from"),
        "valid_to",
    )
    pitches = events.select("id", "owner", parse_save_time("updated_at"))
    pitches = pitches.toDF("pitching_id", "owner_id", "saved_at")
    return join_as_of(pitches, versions, "owner_id", "saved_at").selectExpr(
        *pitches.columns,
        "owner_key",
        "opened AS valid_from",
        """CASE WHEN opened IS NULL THEN 'none' WHEN saved_at < opened THEN 'earliest'
                ELSE 'valid' END AS match_kind""",
    )
