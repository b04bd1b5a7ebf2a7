"""Entry points that run each batch job from a data directory into an empty scratch warehouse.

Each function returns the data its job wrote. By default it replays one day, with a morning build
and a nightly build. The CLI runs the same jobs against a persistent warehouse.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moundmart.functions.times import format_hour_label, to_timestamp_literal
from moundmart.operators.cleaning import clean_items
from moundmart.operators.frames import create_empty_df, union_with_source
from moundmart.operators.history import get_current_versions
from moundmart.operators.joins import skew_join, sparse_join
from moundmart.operators.sizes import spread
from moundmart.operators.versions import filter_exported_between
from moundmart.plans import build, fact_repair
from moundmart.plans.raw_tables import raw_table, store_batch, upsert_latest
from moundmart.plans.replay import (
    Schedule,
    replay_dimension,
    replay_owners,
    replay_star,
)
from moundmart.session import map_concurrently, run_concurrently
from moundmart.sources.exports import Exports
from moundmart.sources.folders import set_aside, temporary_scratch
from moundmart.sources.schemas import (
    ACCOUNTS,
    FILE_ARCHIVE,
    GAMES,
    PITCHES,
    PLAY_TABLES,
    SITUATIONS,
    SOURCE_TABLES,
)
from moundmart.sources.warehouse import Warehouse
from moundmart.star.dimensions import BATTERS, GAME_DAYS, PITCHERS, Dimension
from moundmart.star.events import EVENTS, Scorebook
from moundmart.star.fact import (
    FACT,
    KEYS,
    Dimensions,
    resolve_event_keys,
    to_stored_fact_rows,
)
from moundmart.star.mart import MART, get_mart_rows
from moundmart.star.owners import OWNERS, VERSION_COLUMNS

MORNING_BUILD = datetime(2024, 8, 10, 6)
INTERRUPTED_RUN = datetime(2024, 8, 10, 7)
NOON = datetime(2024, 8, 10, 12)
LAST_RUN = datetime(2024, 8, 10, 23)

ONE_BUILD: Schedule = {LAST_RUN: None}
TWO_BUILDS: Schedule = {MORNING_BUILD: MORNING_BUILD, LAST_RUN: None}


def raw_upsert_newest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw situations from the first export, then upsert later exports, skipping stale rows."""
    situations = Exports(spark, data_dir).read(SITUATIONS)
    warehouse = Warehouse.scratch(spark)
    first_export_hour = situations.select(F.min("export_hour")).first()[0]
    upsert_latest(
        warehouse,
        SITUATIONS,
        filter_exported_between(situations, None, first_export_hour),
    )
    upsert_latest(
        warehouse,
        SITUATIONS,
        filter_exported_between(situations, first_export_hour, None),
    )
    return _read_game_state(warehouse).drop("judged_through")


def dim_pitcher(
    spark: SparkSession, data_dir: str, builds: Schedule = TWO_BUILDS
) -> DataFrame:
    """Return the insert-only pitcher dimension after replaying `builds`."""
    return _build_replayed_dimension(Exports(spark, data_dir), builds, PITCHERS)


def dim_batter(
    spark: SparkSession, data_dir: str, builds: Schedule = TWO_BUILDS
) -> DataFrame:
    """Return the insert-only batter dimension after replaying `builds`."""
    return _build_replayed_dimension(Exports(spark, data_dir), builds, BATTERS)


def dim_game_day(
    spark: SparkSession, data_dir: str, builds: Schedule = TWO_BUILDS
) -> DataFrame:
    """Return the insert-only date dimension after replaying `builds`."""
    return _build_replayed_dimension(Exports(spark, data_dir), builds, GAME_DAYS)


def dim_owner_history(
    spark: SparkSession, data_dir: str, builds: Schedule = TWO_BUILDS
) -> DataFrame:
    """Return the SCD Type 2 owner history, created by the first build and updated by later ones."""
    warehouse = Warehouse.scratch(spark)
    replay_owners(Exports(spark, data_dir), warehouse, builds)
    return warehouse.read(OWNERS).select(*VERSION_COLUMNS, "is_missing")


def fact_pitching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the initial fact table: one row per pitch event, with its keys and measures."""
    source = Exports(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    events = resolve_event_keys(Scorebook.of(source), Dimensions.of(source))
    warehouse.table(FACT).overwrite(
        to_stored_fact_rows(
            events.withColumn("built_at", to_timestamp_literal(LAST_RUN))
        )
    )
    return warehouse.read(FACT).drop("created_at", "created_by")


def fact_incremental(
    spark: SparkSession, data_dir: str, builds: Schedule = TWO_BUILDS
) -> DataFrame:
    """Return the fact table after replaying `builds`, each of which appends only new pitches."""
    warehouse = Warehouse.scratch(spark)
    replay_star(Exports(spark, data_dir), warehouse, builds)
    return warehouse.read(FACT).drop("created_by")


def fact_late_key_repair(
    spark: SparkSession, data_dir: str, builds: Schedule = TWO_BUILDS
) -> DataFrame:
    """Return the fact table's dimension keys after replaying `builds` and backfilling null keys."""
    source = Exports(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    book = replay_star(source, warehouse, builds)
    dimensions = build.read_dimensions(warehouse, book, source.lookups)
    repairs = fact_repair.fill_null_keys(warehouse, book, dimensions)
    fact = sparse_join(warehouse.read(FACT), repairs, ["pitching_id"], "left")
    null_key_count = fact_repair.count_null_keys().alias("still_null")
    return fact.select("pitching_id", *KEYS, "repaired", null_key_count).fillna(
        {"repaired": 0}
    )


def fact_corrections(
    spark: SparkSession, data_dir: str, builds: Schedule = TWO_BUILDS
) -> DataFrame:
    """Replay `builds`, correct the fact table, and return the resulting updates and deletes."""
    source = Exports(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    book = replay_star(source, warehouse, builds)
    dimensions = Dimensions(
        source.lookups, get_current_versions(warehouse.read(OWNERS))
    )
    return fact_repair.apply_corrections(warehouse, book, dimensions)


def mart_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw tables, build and validate the star schema once, and return the mart view."""
    return _run_initial_build(Exports(spark, data_dir)).view(MART)


def _build_replayed_dimension(
    source: Exports, builds: Schedule, dimension: Dimension
) -> DataFrame:
    warehouse = Warehouse.scratch(source.spark)
    replay_dimension(source, warehouse, builds, dimension)
    return warehouse.read(dimension.table).drop("created_by", "updated_by")


def _run_initial_build(source: Exports) -> Warehouse:
    warehouse = Warehouse.scratch(source.spark)
    map_concurrently(
        source.spark,
        lambda table: _store_current(warehouse, source, table),
        PLAY_TABLES,
    )
    build.build_warehouse(
        warehouse, LAST_RUN, source.lookups, clean_items(source.read(ACCOUNTS))
    )
    return warehouse


def _store_current(warehouse: Warehouse, source: Exports, table: str) -> None:
    store_batch(
        warehouse, table, clean_items(source.current(table).drop("export_hour"))
    )


def _read_raw_tables(
    warehouse: Warehouse, tables: Iterable[str]
) -> dict[str, DataFrame]:
    """Read the given raw tables, skipping any that do not exist."""
    raw_tables = {table: warehouse.table(raw_table(table)) for table in tables}
    return {table: raw.read() for table, raw in raw_tables.items() if raw.exists}


def _read_game_state(warehouse: Warehouse) -> DataFrame:
    situations = warehouse.read(raw_table(SITUATIONS))
    return situations.drop("title", "firstAttackTeamScore", "secondAttackTeamScore")
