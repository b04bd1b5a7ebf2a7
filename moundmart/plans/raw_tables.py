"""The raw layer: one table per source table, with one row per id."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame

from moundmart.operators.cleaning import align_to_schema, clean_items
from moundmart.operators.upserts import get_conditional_upserts
from moundmart.sources.folders import set_aside
from moundmart.sources.schemas import GAMES, PITCHES, PLAY_TABLES, SITUATIONS
from moundmart.sources.warehouse import TableSpec, Warehouse

# Possible actions when loading a batch into its raw table.
CREATE = "create"
OVERWRITE = "overwrite"
MERGE = "merge"
SKIP = "skip"
FAIL = "fail"


def catalog_name(table: str) -> str:
    """Sanitize a source table name to characters that every catalog accepts."""
    return re.sub(r"\W", "_", table, flags=re.ASCII).lower()


def raw_table(table: str) -> TableSpec:
    return TableSpec(f"raw_{catalog_name(table)}", "raw", key=("id",))


def is_snapshot(table: str) -> bool:
    """Return whether the table is loaded as a full snapshot.

    User tables are exported and overwritten in full so that deleted accounts are removed.
    """
    return "user" in table.lower()


def get_load_action(table: str, exists: bool) -> str:
    """Return the action for loading a non-empty batch into a raw table."""
    if not exists:
        return CREATE
    return OVERWRITE if is_snapshot(table) else MERGE


def store_batch(warehouse: Warehouse, table: str, batch: DataFrame) -> str:
    """Write a cleaned batch with unique ids to its raw table and return the action taken.

    Merges keep the target table's original schema.
    """
    target = warehouse.table(raw_table(table))
    action = get_load_action(table, target.exists)
    if action == MERGE:
        target.merge(align_to_schema(batch, target.schema))
    else:
        target.overwrite(batch)
    return action


def upsert_latest(warehouse: Warehouse, table: str, exports: DataFrame) -> None:
    """Upsert one or more exports, skipping rows last updated before the stored version."""
    target = warehouse.table(raw_table(table))
    target.merge(
        get_conditional_upserts(
            target.candidates(exports.select("id")), clean_items(exports)
        )
    )


def get_last_load_numbers(warehouse: Warehouse) -> dict[str, int]:
    """Return the last load number of the raw games, situations and pitches tables."""
    return {table: warehouse.table(raw_table(table)).last_load for table in PLAY_TABLES}


def get_affected_versions(
    warehouse: Warehouse,
    load_numbers: Mapping[str, int],
    incoming: Mapping[str, DataFrame],
) -> dict[str, DataFrame]:
    """Return the stored and incoming rows needed to recompute every event `incoming` can affect.

    This includes incoming pitches, stored pitches of an incoming situation or game, and all
    versions of their parents. The raw tables are read as of `load_numbers`, and only for the
    relevant ids. Stored rows without an `export_hour` get a null one.
    """
    if not any(load_numbers.values()):
        return {table: incoming[table] for table in PLAY_TABLES}

    def read_matching_rows(table: str, keys: DataFrame) -> DataFrame:
        rows = warehouse.table(raw_table(table)).matching(
            keys, through=load_numbers[table]
        )
        return (
            incoming[table].limit(0)
            if rows is None
            else align_to_schema(rows, incoming[table].schema)
        )

    games, situations, pitches = (incoming[table] for table in PLAY_TABLES)
    affected_situations = situations.unionByName(
        read_matching_rows(SITUATIONS, games.selectExpr("id AS gameId"))
    )
    stored_pitches = read_matching_rows(
        PITCHES, set_aside(affected_situations.selectExpr("id AS situationId"))
    )
    pitches = set_aside(pitches.unionByName(stored_pitches))
    situations = situations.unionByName(
        read_matching_rows(SITUATIONS, pitches.selectExpr("situationId AS id"))
    )
    situations = set_aside(situations)
    games = games.unionByName(
        read_matching_rows(GAMES, situations.selectExpr("gameId AS id"))
    )
    return {GAMES: games, SITUATIONS: situations, PITCHES: pitches}
