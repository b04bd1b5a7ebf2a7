"""Build the dimensions, fact table and mart from the raw tables, and run data quality checks."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from moundmart.functions.times import to_timestamp_literal
from moundmart.operators.frames import create_empty_df
from moundmart.operators.history import get_current_versions
from moundmart.operators.joins import sparse_join
from moundmart.operators.upserts import get_new_rows
from moundmart.plans.raw_tables import raw_table
from moundmart.quality.checks import CheckReport, check_warehouse
from moundmart.session import map_concurrently, run_concurrently
from moundmart.sources.folders import set_aside, temporary_scratch
from moundmart.sources.lookups import LOOKUPS, Lookups
from moundmart.sources.schemas import ACCOUNTS, ITEM_SCHEMAS, PLAY_TABLES
from moundmart.sources.warehouse import StoredTable, Warehouse
from moundmart.star.dimensions import EVENT_DIMENSIONS, Dimension
from moundmart.star.events import EVENTS, Scorebook, build_event_view_query
from moundmart.star.fact import (
    FACT,
    TURN_INPUTS,
    Dimensions,
    resolve_event_keys,
    to_stored_fact_rows,
)
from moundmart.star.mart import MART, build_mart_query
from moundmart.star.owners import OWNERS, get_owner_changes

STAR_TABLES = (
    FACT,
    OWNERS,
    *(dimension.table for dimension in (*EVENT_DIMENSIONS, *LOOKUPS)),
)


def build_warehouse(
    warehouse: Warehouse,
    built_at: datetime,
    lookups: Lookups | None = None,
    accounts: DataFrame | None = None,
) -> CheckReport:
    """Create or incrementally load the star schema from the raw tables, then run quality checks.

    `lookups` overwrites the stored lookups. The owner history is updated from a snapshot of the raw
    user table, or by replaying `accounts`, a series of cleaned exports. Failed checks are reported
    but do not remove any data.
    """
    if accounts is None:
        accounts = read_raw_table(warehouse, ACCOUNTS).withColumn(
            "export_hour", to_timestamp_literal(built_at)
        )

    def load_star() -> None:
        extend_star(
            warehouse,
            prepare_build_scorebook(read_scorebook(warehouse), built_at),
            accounts,
            lookups,
        )

    with temporary_scratch():
        if lookups:
            run_concurrently(
                warehouse.spark, load_star, lambda: lookups.store(warehouse)
            )
        else:
            load_star()
    publish_views(warehouse)
    return check_warehouse(warehouse)


def prepare_build_scorebook(book: Scorebook, built_at: datetime) -> Scorebook:
    """Filter the scorebook to turns with at least one pitch and add `built_at` to each turn.

    The turns are materialized because three dimensions and the fact table read them. The few turns
    without pitches are identified by id to avoid shuffling the rest.
    """
    join_keys = ["situation_id"]
    turns = set_aside(book.turns.select(*join_keys, *TURN_INPUTS))
    unplayed_ids = turns.select(join_keys).join(
        book.pitches.select(join_keys).distinct(), join_keys, "left_anti"
    )
    turns = set_aside(
        sparse_join(
            turns, set_aside(unplayed_ids), join_keys, "left_anti", null_safe=join_keys
        )
    )
    return replace(
        book, turns=turns.withColumn("built_at", to_timestamp_literal(built_at))
    )


def extend_star(
    warehouse: Warehouse,
    book: Scorebook,
    accounts: DataFrame,
    lookups: Lookups | None = None,
    first_build_hour: datetime | None = None,
) -> None:
    """Load the four incremental dimensions, then append new pitches to the fact table.

    `book` is the scorebook of a single build, from `prepare_build_scorebook`. If `first_build_hour`
    is set, it covers all hourly builds from that hour onward, and each pitch is joined to the owner
    version valid at its own build hour.
    """

    def load_dimension(dimension: Dimension) -> None:
        members = dimension.members(book.turns)
        if first_build_hour:
            members = dimension.first_arrivals(members, first_build_hour)
        add_members(warehouse, dimension, members)

    fact = warehouse.table(FACT)
    with temporary_scratch():
        incremental_book, *_ = run_concurrently(
            warehouse.spark,
            partial(_exclude_stored_pitches, fact, book),
            partial(snapshot_owners, warehouse, accounts),
            *(partial(load_dimension, dimension) for dimension in EVENT_DIMENSIONS),
        )
        owners_as_of = "built_at" if first_build_hour else None
        dimensions = read_dimensions(warehouse, incremental_book, lookups, owners_as_of)
        fact.append(
            to_stored_fact_rows(resolve_event_keys(incremental_book, dimensions))
        )


def snapshot_owners(warehouse: Warehouse, accounts: DataFrame) -> None:
    """Merge one or more cleaned account exports into the stored owner history."""
    owners = warehouse.table(OWNERS)
    owners.merge(get_owner_changes(owners.read() if owners.exists else None, accounts))


def add_members(warehouse: Warehouse, dimension: Dimension, members: DataFrame) -> None:
    """Append members with new keys to a dimension, creating the table if needed."""
    table = warehouse.table(dimension.table)
    table.append(
        get_new_rows(
            table.candidates(members.select(dimension.key)), members, dimension.key
        )
    )


def read_scorebook(warehouse: Warehouse) -> Scorebook:
    """Build a scorebook from the raw tables."""
    return Scorebook.from_tables(
        {table: read_raw_table(warehouse, table) for table in PLAY_TABLES}
    )


def read_dimensions(
    warehouse: Warehouse,
    book: Scorebook,
    lookups: Lookups | None = None,
    owners_as_of: str | None = None,
) -> Dimensions:
    """Read all eleven dimensions, pruning large ones to the rows the scorebook may reference.

    Lookups are read from the warehouse only if `lookups` is not provided.
    """

    def read_candidates(dimension: Dimension) -> DataFrame:
        return warehouse.table(dimension.table).candidates(
            book.turns.select(dimension.key_of_turn)
        )

    if not warehouse.table(OWNERS).exists:
        raise LookupError(f"No star has been built in {warehouse.root}")
    owner_history = warehouse.table(OWNERS).candidates(
        book.turns.selectExpr("owner AS owner_id")
    )
    return Dimensions(
        lookups or Lookups.from_warehouse(warehouse),
        owner_history if owners_as_of else get_current_versions(owner_history),
        {dimension: read_candidates(dimension) for dimension in EVENT_DIMENSIONS},
        owners_as_of,
    )


def publish_views(warehouse: Warehouse) -> None:
    """Publish the event and mart views, re-registering any base tables missing from the catalog."""
    map_concurrently(
        warehouse.spark, warehouse.table, (*STAR_TABLES, *map(raw_table, PLAY_TABLES))
    )
    raw_tables = {
        table: (warehouse.qualified(raw.spec.name), raw.schema)
        for table in PLAY_TABLES
        if (raw := warehouse.table(raw_table(table))).exists
    }
    warehouse.publish_view(EVENTS, build_event_view_query(raw_tables))
    warehouse.publish_view(MART, build_mart_query(warehouse))


def _exclude_stored_pitches(fact: StoredTable, book: Scorebook) -> Scorebook:
    """Filter the scorebook to pitches not yet in the fact table, and their turns.

    Only these rows are joined to the dimensions.
    """
    existing_rows = fact.candidates(book.pitches.selectExpr("id AS pitching_id"))
    if existing_rows is None:
        return book
    new_pitches = set_aside(
        get_new_rows(existing_rows.selectExpr("pitching_id AS id"), book.pitches, "id")
    )
    return book.narrowed_to(new_pitches)


def read_raw_table(warehouse: Warehouse, table: str) -> DataFrame:
    """Read a raw table, or return an empty DataFrame if no export has been loaded yet."""
    raw = warehouse.table(raw_table(table))
    return (
        raw.read()
        if raw.exists
        else create_empty_df(warehouse.spark, ITEM_SCHEMAS[table])
    )
