"""Reports on rows that are dropped or duplicated between the raw tables and the mart."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moundmart.functions.lists import all_not_null, concat_matching_names
from moundmart.functions.times import format_year_month
from moundmart.operators.frames import stack_rows, union_with_source
from moundmart.operators.joins import skew_join
from moundmart.operators.versions import deduplicate_exports
from moundmart.quality.checks import completeness, row_counts
from moundmart.session import run_concurrently
from moundmart.sources.folders import materialize
from moundmart.sources.lookups import (
    LOOKUPS,
    PITCH_LOOKUPS,
    TURN_LOOKUPS,
    Lookup,
    Lookups,
)
from moundmart.sources.schemas import GAMES, PITCHES, SITUATIONS
from moundmart.star.events import Scorebook
from moundmart.star.fact import Dimensions
from moundmart.star.mart import MART_KEYS, build_initial_mart, materialize_mart_inputs
from moundmart.star.timeline import events_by_hour


def find_orphans(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the games, situations and pitches that belong to no event, each with a reason."""
    games = tables[GAMES].selectExpr(
        "id", "owner", "string(NULL) AS parent_id", "string(NULL) AS reason"
    )
    situations = tables[SITUATIONS].selectExpr("id", "owner", "gameId AS parent_id")
    pitches = tables[PITCHES].selectExpr("id", "owner", "situationId AS parent_id")
    situations, pitches = run_concurrently(
        games.sparkSession,
        lambda: materialize(_with_parent_reason(situations, games)),
        lambda: materialize(pitches),
    )
    flagged_situations = _flag_childless_parents(situations, pitches)
    flagged_tables = {
        GAMES: _flag_childless_parents(
            games, flagged_situations.filter("reason IS NULL")
        ),
        SITUATIONS: flagged_situations,
        PITCHES: _with_parent_reason(pitches, situations),
    }
    return union_with_source(flagged_tables).filter("reason IS NOT NULL")


def _with_parent_reason(children: DataFrame, parents: DataFrame) -> DataFrame:
    parents = parents.selectExpr("id AS parent_id", "reason IS NULL AS sound_parent")
    return skew_join(children, parents, ["parent_id"], "left").selectExpr(
        *children.columns,
        """CASE WHEN parent_id IS NULL THEN 'null_parent'
                WHEN sound_parent IS NULL THEN 'unknown_parent'
                WHEN NOT sound_parent THEN 'orphan_parent' END AS reason""",
    )


def _flag_childless_parents(parents: DataFrame, children: DataFrame) -> DataFrame:
    referenced_ids = children.selectExpr("parent_id AS id", "true AS played").distinct()
    reason = F.coalesce("reason", F.when(F.isnull("played"), "no_pitches"))
    return (
        parents.join(referenced_ids, "id", "left")
        .withColumn("reason", reason)
        .drop("played")
    )


def measure_parent_delays(exports: Mapping[str, DataFrame]) -> DataFrame:
    """Count each export's new pitches by whether they become events immediately, later or never.

    The longest delay determines the lookback window a build needs to pick up missing pitches.
    """
    versions = {table: deduplicate_exports(df) for table, df in exports.items()}
    event_versions = events_by_hour(versions).select("id", "built_at")
    delay = F.col("first_event") - F.col("export_hour")
    return (
        exports[PITCHES]
        .select("id", "export_hour")
        .unionByName(event_versions, allowMissingColumns=True)
        .groupBy("id")
        .agg(
            F.min("export_hour").alias("export_hour"),
            F.min("built_at").alias("first_event"),
        )
        .withColumn("hours", delay.cast("long") / 3600)
        .groupBy("export_hour")
        .agg(
            F.count("*").alias("pitches"),
            F.count_if(F.col("hours") == 0).alias("at_once"),
            F.count_if(F.col("hours") > 0).alias("later"),
            F.count_if(F.isnull("hours")).alias("never"),
            F.max("hours").alias("longest_wait_hours"),
        )
    )


def find_unmatched_codes(book: Scorebook, lookups: Lookups) -> DataFrame:
    """Return event codes with no lookup match, with counts of the affected pitches and owners."""

    def build_lookup_columns(lookup: Lookup) -> dict[str, Column]:
        first_code, second_code, *_ = *map(F.col, lookup.codes.values()), F.lit(None)
        return {
            "lookup_name": F.lit(lookup.name),
            "code_1": first_code.cast("string"),
            "code_2": second_code.cast("string"),
            "member_key": F.col(lookup.key),
        }

    events = skew_join(
        book.pitches, lookups.with_keys(book.turns, TURN_LOOKUPS), ["situation_id"]
    )
    return (
        lookups.with_keys(events, PITCH_LOOKUPS)
        .filter(~all_not_null(lookup.key for lookup in LOOKUPS))
        .select("owner", stack_rows(map(build_lookup_columns, LOOKUPS)))
        .filter("member_key IS NULL")
        .groupBy("lookup_name", "code_1", "code_2")
        .agg(F.count("*").alias("pitches"), F.count_distinct("owner").alias("owners"))
    )


def count_loss_reasons(fact: DataFrame) -> DataFrame:
    """Count fact rows by the set of null keys that excludes them from the mart ('' if none)."""
    missing_keys = concat_matching_names({key: F.isnull(key) for key in MART_KEYS})
    reason_counts = materialize(
        fact.groupBy(missing_keys.alias("missing_keys")).agg(
            F.count("*").alias("pitches"), F.min("pitching_id").alias("example_id")
        )
    )
    share = F.col("pitches") / reason_counts.select(F.sum("pitches")).scalar()
    return reason_counts.select(
        "missing_keys", "pitches", share.alias("share"), "example_id"
    )


def check_overall_completeness(book: Scorebook, dimensions: Dimensions) -> DataFrame:
    """Compare the event and mart row counts of an initial build, returning a single result row."""
    book = materialize_mart_inputs(book)
    return completeness(row_counts(book.plays, build_initial_mart(book, dimensions)))


def check_owner_completeness(book: Scorebook, dimensions: Dimensions) -> DataFrame:
    """Check completeness per owner and game month, and count the events missing from the mart."""
    book = materialize_mart_inputs(book)
    month = format_year_month("date").alias("game_month")
    event_counts = book.played_turns.groupBy("owner", month).agg(
        F.sum("pitches").alias("event_rows")
    )
    mart_counts = build_initial_mart(book, dimensions, "owner", "id").groupBy(
        "owner", month
    )
    mart_counts = mart_counts.agg(
        F.count("*").alias("mart_rows"), F.count_distinct("id").alias("kept")
    )
    join_keys = ["owner", "game_month"]
    counts = skew_join(event_counts, mart_counts, join_keys, "left", join_keys).fillna(
        0, ["mart_rows", "kept"]
    )
    return completeness(
        counts.selectExpr("* EXCEPT (kept)", "event_rows - kept AS lost_events")
    )
