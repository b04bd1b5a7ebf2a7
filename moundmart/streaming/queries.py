"""Queries that run each stream to completion from a data directory into an empty scratch warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moundmart.operators.frames import union_with_source
from moundmart.plans.raw_tables import raw_table
from moundmart.sources.exports import Exports
from moundmart.sources.schemas import (
    ACCOUNTS,
    FILE_ARCHIVE,
    PITCHES,
    PLAY_TABLES,
    SITUATIONS,
)
from moundmart.sources.warehouse import Warehouse
from moundmart.star.owners import OWNERS, VERSION_COLUMNS
from moundmart.streaming import activity, owners, raw, totals


def stream_landing_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest landed files as they arrive and return the raw games, situations and pitches."""
    warehouse = Warehouse.scratch(spark)
    raw.ingest_files(Exports(spark, data_dir).stream(FILE_ARCHIVE), warehouse)
    columns = ("id", "owner", "updatedAt AS updated_at", "export_hour", "file_id")
    return union_with_source(
        {t: warehouse.read(raw_table(t)).selectExpr(*columns) for t in PLAY_TABLES}
    )


def stream_raw_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw pitches after upserting a stream of duplicates, corrections and late data."""
    warehouse = Warehouse.scratch(spark)
    raw.upsert_deliveries(PITCHES, Exports(spark, data_dir).stream(PITCHES), warehouse)
    return warehouse.read(raw_table(PITCHES))


def stream_pitch_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pitch events joined from three streams, regardless of arrival order."""
    exports = Exports(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    raw.join_events({table: exports.stream(table) for table in PLAY_TABLES}, warehouse)
    return warehouse.read(raw.LIVE_EVENTS)


def stream_owner_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 owner history built from a stream of account snapshots."""
    warehouse = Warehouse.scratch(spark)
    owners.track_owners(Exports(spark, data_dir).stream(ACCOUNTS), warehouse)
    return warehouse.read(OWNERS).select(*VERSION_COLUMNS)


def stream_pitcher_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return live totals per game and pitcher, counting only the latest version of each pitch."""
    exports = Exports(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    totals.total_pitches(
        exports.stream(PITCHES), exports.current(SITUATIONS), warehouse
    )
    return warehouse.read(totals.TOTALS)


def stream_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pitch save counts per owner and save hour, including how many were exported late."""
    warehouse = Warehouse.scratch(spark)
    activity.count_activity(Exports(spark, data_dir).stream(PITCHES), warehouse)
    return warehouse.read(activity.ACTIVITY)


def stream_scoring_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scorer's sessions of continuous activity."""
    warehouse = Warehouse.scratch(spark)
    activity.track_sessions(Exports(spark, data_dir).stream(PITCHES), warehouse)
    return warehouse.read(activity.SESSIONS)
