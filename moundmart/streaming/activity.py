"""Scorer activity: hourly save counts and sessions of continuous scoring.

A *save* is a distinct (pitch, owner, save time) combination; duplicate deliveries count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moundmart.functions.times import (
    to_timestamp_literal,
    floor_to_interval,
    parse_save_time,
)
from moundmart.operators.joins import skew_join
from moundmart.operators.sizes import broadcast_if_small
from moundmart.operators.upserts import diff_rows
from moundmart.sources.folders import materialize
from moundmart.sources.warehouse import StoredTable, TableSpec, Warehouse
from moundmart.streaming.runner import keep_greatest, recompute_summary, run_stream

SAVE_KEY = ("id", "owner", "saved_at")

ACTIVITY_SAVES = TableSpec("hourly_activity_saves", "staging", key=SAVE_KEY)
ACTIVITY = TableSpec("hourly_activity", "mart", key=("owner", "hour_start"))

SESSION_SAVES = TableSpec("scoring_session_saves", "staging", key=SAVE_KEY)
SLOTS = TableSpec("scoring_slots", "staging", key=("owner", "slot"))
SESSIONS = TableSpec("scoring_sessions", "mart", key=("owner", "first_save"))

SESSION_GAP_MINUTES = 30
_GAP = f"INTERVAL {SESSION_GAP_MINUTES} MINUTES"


def count_activity(
    pitches: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> None:
    """Maintain `ACTIVITY`: counts of saves, distinct pitches and late saves per owner and save hour.

    A save counts as late until a delivery shows that it was exported within an hour.
    """

    def apply_batch(batch: DataFrame) -> None:
        saves = warehouse.table(ACTIVITY_SAVES)
        keep_greatest(saves, batch, ["in_time"])
        recompute_summary(
            warehouse.table(ACTIVITY),
            saves,
            batch.select(*ACTIVITY.key),
            _aggregate_activity,
        )

    is_on_time = F.expr("export_hour <= saved_at + INTERVAL 1 HOUR AS in_time")
    hour_start = floor_to_interval("saved_at", 60).alias("hour_start")
    stream = _with_valid_save_time(pitches).select(*SAVE_KEY, hour_start, is_on_time)
    run_stream(stream, warehouse, "count_activity", apply_batch, trigger_interval)


def track_sessions(
    pitches: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> None:
    """Maintain `SESSIONS`: each owner's consecutive saves that are at most 30 minutes apart.

    Saves in the same 30-minute tumbling window (slot) always share a session, so they are
    pre-aggregated per slot. Sessions are built from slots, so the row count per owner is bounded
    by elapsed time. Later batches rebuild only the sessions adjacent to their own slots.
    """

    def apply_batch(batch: DataFrame) -> None:
        saves = warehouse.table(SESSION_SAVES)
        slots = warehouse.table(SLOTS)
        keep_greatest(saves, batch, ["slot"])
        recompute_summary(slots, saves, batch.select(*SLOTS.key), _aggregate_slots)
        _rebuild_sessions(warehouse.table(SESSIONS), slots, batch.select(*SLOTS.key))

    slot = floor_to_interval("saved_at", SESSION_GAP_MINUTES).alias("slot")
    stream = (
        _with_valid_save_time(pitches)
        .filter("owner IS NOT NULL")
        .select(*SAVE_KEY, slot)
    )
    run_stream(stream, warehouse, "track_sessions", apply_batch, trigger_interval)


def _rebuild_sessions(
    sessions: StoredTable, slots: StoredTable, affected_slots: DataFrame
) -> None:
    """Rebuild the sessions that a save in one of the affected slots could extend or merge."""
    if not sessions.exists:
        sessions.overwrite(_sessionize(slots.read()))
        return
    affected_slots = materialize(affected_slots.distinct())
    earliest_slot = to_timestamp_literal(
        affected_slots.select(F.min("slot")).first()[0]
    )
    recent = sessions.read().filter(F.col("last_save") >= earliest_slot - F.expr(_GAP))
    is_adjacent = F.expr(
        f"last_save >= slot - {_GAP} AND first_save <= slot + 2 * {_GAP}"
    )
    adjacent = skew_join(
        recent,
        broadcast_if_small(affected_slots),
        ["owner"],
        "left_semi",
        where=is_adjacent,
    )
    stale_sessions = materialize(adjacent)
    spans = stale_sessions.withColumn(
        "slot", floor_to_interval("first_save", SESSION_GAP_MINUTES)
    )
    covered_slots = spans.selectExpr(
        "owner", f"explode(sequence(slot, last_save, {_GAP})) AS slot"
    )
    rebuilt_sessions = _sessionize(
        slots.matching(covered_slots.unionByName(affected_slots))
    )
    sessions.apply(diff_rows(stale_sessions, rebuilt_sessions, SESSIONS.key))


def _with_valid_save_time(pitches: DataFrame) -> DataFrame:
    return pitches.withColumn("saved_at", parse_save_time("updatedAt")).filter(
        "saved_at IS NOT NULL"
    )


def _aggregate_activity(saves: DataFrame) -> DataFrame:
    return saves.groupBy(*ACTIVITY.key).agg(
        F.count("*").alias("saves"),
        F.count_distinct("id").alias("pitches"),
        F.count_if(~F.col("in_time")).alias("late_saves"),
    )


def _aggregate_slots(saves: DataFrame) -> DataFrame:
    return saves.groupBy(*SLOTS.key).agg(
        F.min("saved_at").alias("first_save"),
        F.max("saved_at").alias("last_save"),
        F.count("*").alias("saves"),
    )


def _sessionize(slots: DataFrame) -> DataFrame:
    owner_window = Window.partitionBy("owner").orderBy("slot")
    gap = F.col("first_save") - F.lag("last_save").over(owner_window)
    return (
        slots.withColumn("after_pause", gap > F.expr(_GAP))
        .withColumn("session", F.count_if("after_pause").over(owner_window))
        .groupBy("owner", "session")
        .agg(
            F.min("first_save").alias("first_save"),
            F.max("last_save").alias("last_save"),
            F.sum("saves").alias("saves"),
        )
        .drop("session")
    )
