"""Tests for loading lookup CSV files and joining events to lookup tables."""

from __future__ import annotations

import csv
from datetime import datetime

import pytest

from moundmart.sources import lookups as module
from moundmart.sources.lookups import (
    HALF_INNINGS,
    LOOKUPS,
    PITCH_TYPES,
    Lookups,
    read_lookup_csv,
)
from tests import samples
from tests.comparing import get_layer_tag, collect_sorted_rows

AUDIT_CSV_VALUES = "2024-01-02T03:04:05.678901,me,2024-01-02 03:04:05,me"


@pytest.fixture
def half_innings(spark, tmp_path):
    def read_csv_lines(*lines: str):
        path = tmp_path / "half_innings.csv"
        path.write_text(
            "\n".join([",".join(HALF_INNINGS.types), *lines]), encoding="utf-8"
        )
        return read_lookup_csv(spark, HALF_INNINGS, str(path))

    return read_csv_lines


def test_preserves_quoted_text_and_repairs_short_row(half_innings):
    df = half_innings(
        f'1,1," ▲, ""away""\n",top,NO,{AUDIT_CSV_VALUES}',
        f"0,0,none,YES,{AUDIT_CSV_VALUES}",
    )
    created_at = datetime(2024, 1, 2, 3, 4, 5, 678901)
    assert dict(df.dtypes) == HALF_INNINGS.types
    assert collect_sorted_rows(df.drop("created_by", "updated_at")) == [
        (0, 0, "none", "nodata", "YES", created_at, "me"),
        (1, 1, ' ▲, "away"\n', "top", "NO", created_at, "me"),
    ]


# These rows are intentionally malformed.
@pytest.mark.parametrize(
    "line",
    [
        "1,1,▲",
        f"1,first,▲,top,NO,{AUDIT_CSV_VALUES}",
        f"1,1,▲,top,NO,{AUDIT_CSV_VALUES},x",
    ],
)
def test_other_malformed_rows_fail_the_load(half_innings, line):
    with pytest.raises(Exception, match="Bad row in lookup half_innings"):
        half_innings(line).collect()


@pytest.mark.parametrize("broadcast_bytes", [module.BROADCAST_BYTES, 0])
def test_duplicate_lookup_codes_do_not_duplicate_events(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(module, "BROADCAST_BYTES", broadcast_bytes)
    lookup_rows = [
        (7, "Later", 1, "hook"),
        (3, "Earlier", 2, "hook"),
        (4, "No code", 3, None),
    ]
    lookups = Lookups(
        spark, lambda lookup: samples.make_df(spark, lookup.schema, lookup_rows)
    )
    events_df = samples.make_df(
        spark, "breaking_ball string", [("hook",), ("Hook",), (None,)]
    )
    joined_rows = collect_sorted_rows(lookups.with_keys(events_df, [PITCH_TYPES]))
    assert joined_rows == [
        (None, None, None),
        ("Hook", None, None),
        ("hook", 3, "Earlier"),
    ]


def test_loads_all_lookups_and_rewrites_only_changed_tables(spark, warehouse, tmp_path):
    lookup_rows = samples.lookups()
    for label in ("first", "second"):
        lookup_rows[PITCH_TYPES.name][1]["pitching_type_name"] = label
        for name, rows in lookup_rows.items():
            with open(
                tmp_path / f"{name}.csv", "w", encoding="utf-8", newline=""
            ) as file:
                csv.writer(file).writerows(
                    [rows[0].keys(), *(row.values() for row in rows[1:])]
                )
        Lookups.from_csv(spark, str(tmp_path)).store(warehouse)
    for lookup in LOOKUPS:
        table = warehouse.table(lookup.table)
        assert collect_sorted_rows(table.read()) == [
            tuple(row.values()) for row in lookup_rows[lookup.name][1:]
        ]
        assert table.last_load == 1 + (lookup is PITCH_TYPES)
        assert get_layer_tag(warehouse, lookup.name) == "staging"
