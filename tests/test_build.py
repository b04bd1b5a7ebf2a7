"""Tests for building, validating and repairing the star schema, on data small enough to check by hand."""

from __future__ import annotations

import pytest

from moundmart.operators.cleaning import clean_items
from moundmart.plans import build, fact_repair
from moundmart.plans.raw_tables import store_batch
from moundmart.session import map_concurrently
from moundmart.sources.exports import Exports
from moundmart.sources.warehouse import Warehouse
from moundmart.star.dimensions import GAME_DAYS, PITCHERS
from moundmart.star.events import EVENTS
from moundmart.star.fact import FACT
from moundmart.star.mart import MART
from moundmart.star.owners import OWNERS
from tests.comparing import (
    assert_same_table,
    get_layer_tag,
    md5,
    collect_sorted_rows,
    sha256,
)
from tests.samples import account, deliveries, make_df, game, hour, pitch, situation

MORNING_EXPORTS = {
    "games": [
        game("g"),
        game("undated", date="2024/08/01"),
        game("of bob", owner="bob"),
    ],
    "situations": [
        situation("s", "g", title="plain"),
        situation("no throw", "g", throw=None, topOrBottom="bottom", title="no throw"),
        situation("no bat", "g", bat=None),
        situation("no day", "undated"),
        situation("no account", "of bob"),
        situation("early", "late game", title="late game"),
    ],
    "pitches": [
        pitch("plain", "s", speed="118.9", pitchXPosition=-1.5),
        pitch("untyped", "s", breakingBall="fastbal"),
        *(
            pitch(name, name)
            for name in ("no throw", "no bat", "no day", "no account", "early")
        ),
    ],
    "app_users": [account("a")],
}
NIGHT_EXPORTS = {
    "games": [game("late game", date="2024-08-02")],
    "pitches": [pitch("untyped", "s", speed="99"), pitch("no bat", "nowhere")],
    "app_users": [account("a", username="annie"), account("b", owner="bob")],
}


def load(warehouse: Warehouse, tables: dict) -> None:
    def load_table(table: str) -> None:
        df = deliveries(warehouse.spark, table, *tables[table]).coalesce(1)
        store_batch(warehouse, table, clean_items(df).drop("export_hour"))

    map_concurrently(warehouse.spark, load_table, tables)


@pytest.fixture(scope="module")
def built(spark, empty):
    """Run morning, night and no-new-rows builds; return the warehouse and the last report."""
    warehouse = Warehouse.scratch(spark)
    load(warehouse, MORNING_EXPORTS)
    build.build_warehouse(warehouse, hour(6), Exports(spark, empty).lookups)
    load(warehouse, NIGHT_EXPORTS)
    build.build_warehouse(warehouse, hour(22))
    return warehouse, build.build_warehouse(warehouse, hour(23))


@pytest.fixture
def own_fact(built, warehouse):
    """Return a warehouse with a copy of the fact table, plus the scorebook and dimensions for key lookups."""
    source_warehouse, _ = built
    warehouse.table(FACT).overwrite(source_warehouse.read(FACT))
    scorebook = build.read_scorebook(source_warehouse)
    return warehouse, scorebook, build.read_dimensions(source_warehouse, scorebook)


def test_mart_includes_only_pitches_with_all_ten_dimension_keys(built):
    warehouse, _ = built
    rows = {row.title: row for row in warehouse.view(MART).collect()}
    assert sorted(rows) == ["late game", "no throw", "plain"]
    assert tuple(rows["plain"]) == (
        *("ann", sha256(account("a")["email"]), "plain", "2024-08-01", 2024, 8),
        *("Bo", "left", "Owls", "Pat", "right", "Elks", 1, -1, None, 118),
        *("Fastball", "calledBall", "CALLEDBALL", 1, "▲, away", 0, 0, "bases 000"),
    )
    assert (rows["no throw"].throw, rows["no throw"].pitcher_team) == (None, "Owls")


def test_incremental_builds_only_add_new_rows_and_versions(built):
    warehouse, _ = built
    fact_rows = {row.pitching_id: row for row in warehouse.read(FACT).collect()}
    assert {
        pitch_id for pitch_id, row in fact_rows.items() if row.created_at != hour(6)
    } == {"early"}
    assert (fact_rows["untyped"].speed, fact_rows["untyped"].pitching_type_key) == (
        120,
        None,
    )
    assert (
        fact_rows["no account"].owner_key is None
        and fact_rows["no bat"].batter_key is None
    )
    assert fact_rows["early"].owner_key != fact_rows["plain"].owner_key
    assert fact_rows["plain"].pitcher_key == md5("ann||Pat||right||Elks")

    days = collect_sorted_rows(
        warehouse.read(GAME_DAYS.table), "game_day_key", "created_at"
    )
    assert days == [(None, hour(6)), (20240801, hour(6)), (20240802, hour(22))]
    assert (
        collect_sorted_rows(warehouse.read(PITCHERS.table), "created_at")
        == [(hour(6),)] * 3
    )
    owners = collect_sorted_rows(
        warehouse.read(OWNERS), "owner_id", "valid_from", "valid_to"
    )
    assert owners == [
        ("ann", hour(6), hour(22)),
        ("ann", hour(22), None),
        ("bob", hour(22), None),
    ]


def test_reports_failed_data_quality_checks(built):
    _, report = built
    failures = [
        (check.model, check.test_name) for check in report.keys if not check.passed
    ]
    assert failures == [("dim_game_day", "not_null")] and len(report.keys) == 8
    assert tuple(report.completeness) == (6, 3, 0.5, False)
    assert not report.passed


def test_layers_are_tagged_and_event_view_matches_raw_tables(built):
    warehouse, _ = built
    layers = [
        get_layer_tag(warehouse, spec.name)
        for spec in (EVENTS, *build.STAR_TABLES, MART)
    ]
    assert layers == ["raw", *["staging"] * 12, "mart"]
    assert_same_table(warehouse.view(EVENTS), build.read_scorebook(warehouse).events)


def test_repair_is_idempotent_and_only_fills_null_keys(own_fact):
    warehouse, scorebook, dimensions = own_fact
    preserved_columns = (
        "pitching_id",
        "speed",
        "created_at",
        "IF(title = 'plain', owner_key, NULL)",
    )
    before = collect_sorted_rows(warehouse.read(FACT), *preserved_columns)
    repaired = collect_sorted_rows(
        fact_repair.fill_null_keys(warehouse, scorebook, dimensions)
    )
    assert repaired == [("no account", 1), ("untyped", 1)]
    assert fact_repair.fill_null_keys(warehouse, scorebook, dimensions).isEmpty()
    assert collect_sorted_rows(warehouse.read(FACT), *preserved_columns) == before


def test_corrections_are_idempotent_and_preserve_owner_version(own_fact):
    warehouse, scorebook, dimensions = own_fact
    preserved_columns = ("pitching_id", "owner_key", "created_at")
    before = collect_sorted_rows(
        warehouse.read(FACT).filter("pitching_id <> 'no bat'"), *preserved_columns
    )
    assert collect_sorted_rows(
        fact_repair.apply_corrections(warehouse, scorebook, dimensions)
    ) == [
        ("no bat", "delete", "", 120, None),
        ("untyped", "update", "pitching_type_key,speed", 120, 99),
    ]
    assert fact_repair.apply_corrections(warehouse, scorebook, dimensions).isEmpty()
    assert collect_sorted_rows(warehouse.read(FACT), *preserved_columns) == before
