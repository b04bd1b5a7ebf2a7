"""Tests for loading landing files and hourly exports into the raw tables.

The email addresses here are synthetic, and the corrupt files are intentionally malformed.
"""

from __future__ import annotations

import json

import pytest
from pyspark.sql.types import StructType
from moundmart.operators.versions import filter_exported_between
from moundmart.plans.raw_tables import raw_table, upsert_latest
from moundmart.sources.exports import Exports
from moundmart.sources.schemas import SITUATIONS
from tests.comparing import assert_same_table, expected_table, sha256
from tests.samples import hour


@pytest.fixture
def land(tmp_path):
    """Return a helper that writes a file to an hourly landing folder and returns the folder path."""

    def write_file(export_hour: int, file_name: str, body: list | str) -> str:
        folder = tmp_path / f"20240810_{export_hour:02d}"
        folder.mkdir(exist_ok=True)
        (folder / file_name).write_text(
            body if isinstance(body, str) else json.dumps(body, indent=2)
        )
        return str(folder)

    return write_file


def test_upsert_latest_matches_reference_with_overlapping_batches(
    spark, warehouse, odd
):
    situations_df = Exports(spark, odd).read(SITUATIONS)
    for start_hour, end_hour in [(None, hour(3)), (hour(1), hour(9)), (None, None)]:
        upsert_latest(
            warehouse,
            SITUATIONS,
            filter_exported_between(situations_df, start_hour, end_hour),
        )
    expected = expected_table("raw_upsert_newest", odd)
    assert_same_table(
        warehouse.read(raw_table(SITUATIONS)).select(expected.column_names), expected
    )
