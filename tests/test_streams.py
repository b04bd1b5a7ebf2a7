"""Tests that stream results are independent of arrival order, batch boundaries and restarts."""

from __future__ import annotations

import random

import pytest
from pyspark.errors import StreamingQueryException

from moundmart.catalogue import STREAMS
from moundmart.operators.frames import union_with_source
from moundmart.plans.raw_tables import raw_table
from moundmart.sources import warehouse as tables
from moundmart.sources.exports import Exports
from moundmart.sources.schemas import PITCHES, PLAY_TABLES, SITUATIONS
from moundmart.sources.warehouse import Warehouse
from moundmart.star.owners import OWNERS
from moundmart.streaming.activity import ACTIVITY, SESSIONS
from moundmart.streaming.raw import LIVE_EVENTS, REJECTED_FILES
from moundmart.streaming.totals import PITCH_CONTRIBUTIONS, TOTALS
from tests.comparing import (
    assert_same_table,
    expected_rows,
    expected_table,
    collect_sorted_rows,
)
from tests.faults import fail_before_write
from tests.samples import append_table_files, hour, pitch, format_save_time

NUM_PARTS = 3

# Each stream's second batch fails just before writing to this table.
FAILURE_POINTS = {
    "files": raw_table(PITCHES),
    "pitches": raw_table(PITCHES),
    "events": LIVE_EVENTS,
    "owners": OWNERS,
    "totals": PITCH_CONTRIBUTIONS,
    "activity": ACTIVITY,
    "sessions": SESSIONS,
}


@pytest.fixture(scope="module")
def warehouses(spark, pool, odd_rows, tmp_path_factory):
    """Yield a future for each stream's warehouse, loaded from shuffled edge-case rows in batches."""
    shuffled_rows = {
        name: random.Random(6).sample(rows, len(rows))
        for name, rows in odd_rows.items()
    }

    def run_stream(name: str, folder) -> Warehouse:
        source = Exports(spark, str(folder))
        warehouse = Warehouse.scratch(spark)
        rows_to_stream = dict(shuffled_rows)
        if name == "totals":
            append_table_files(folder, {SITUATIONS: rows_to_stream.pop(SITUATIONS)})
        for batch_index in range(NUM_PARTS):
            append_table_files(
                folder,
                {
                    table: rows[batch_index::NUM_PARTS]
                    for table, rows in rows_to_stream.items()
                },
            )
            if batch_index == 1:
                with pytest.raises(
                    StreamingQueryException, match="stopped before writing"
                ):
                    STREAMS[name](
                        source, fail_before_write(warehouse, FAILURE_POINTS[name]), None
                    )
            STREAMS[name](source, warehouse.reopened(), None)
        return warehouse

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(tables, "LARGE_TABLE_BYTES", 0)
        yield {
            name: pool.submit(run_stream, name, tmp_path_factory.mktemp(name))
            for name in STREAMS
        }


def test_restart_without_new_data_writes_nothing(spark, warehouse, odd):
    for _ in range(2):
        STREAMS["pitches"](Exports(spark, odd), warehouse.reopened(), None)
    assert warehouse.table(raw_table(PITCHES)).last_load == 1


def test_late_arriving_save_merges_two_sessions(spark, warehouse, tmp_path):
    def ingest_and_read_sessions(*minutes: float) -> list[tuple]:
        saves = [
            pitch("p", "s", owner="ann", updatedAt=format_save_time(hour(minute / 60)))
            for minute in minutes
        ]
        STREAMS["sessions"](
            Exports(spark, append_table_files(tmp_path, {PITCHES: saves})),
            warehouse,
            None,
        )
        return collect_sorted_rows(warehouse.read(SESSIONS), "first_save", "saves")

    assert ingest_and_read_sessions(0, 60, 91) == [
        (hour(0), 1),
        (hour(1), 1),
        (hour(91 / 60), 1),
    ]
    assert ingest_and_read_sessions(30, 0) == [(hour(0), 3), (hour(91 / 60), 1)]


def test_late_files_do_not_overwrite_newer_rows_and_bad_files_are_reported_once(
    warehouses, odd
):
    warehouse = warehouses["files"].result()
    columns = ("id", "owner", "updatedAt AS updated_at", "export_hour", "file_id")
    ingested_df = union_with_source(
        {
            table: warehouse.read(raw_table(table)).selectExpr(*columns)
            for table in PLAY_TABLES
        }
    )
    assert_same_table(ingested_df, expected_table("stream_landing_ingest", odd))

    bad_files = [
        (
            f"{file['table_name']}/{file['file_id']}.json",
            file["status"],
            file["without_id"],
        )
        for file in expected_rows("landing_file_check", odd)
        if file["table_name"] in PLAY_TABLES
        and (file["status"] == "corrupt" or file["without_id"])
    ]
    assert collect_sorted_rows(
        warehouse.read(REJECTED_FILES).drop("export_hour")
    ) == sorted(bad_files)
