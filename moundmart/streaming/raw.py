"""Streaming ingestion into the raw tables and the event table derived from them."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from moundmart.operators.cleaning import clean_items, get_retained_fields
from moundmart.operators.sizes import spread
from moundmart.operators.upserts import diff_rows
from moundmart.operators.versions import current_rows
from moundmart.plans.build import read_scorebook
from moundmart.plans.raw_tables import (
    get_affected_versions,
    get_last_load_numbers,
    raw_table,
)
from moundmart.session import map_concurrently, run_concurrently
from moundmart.sources.folders import materialize
from moundmart.sources.landed_files import field_value, file_items, rejected_files
from moundmart.sources.schemas import ITEM_SCHEMAS, PITCHES, PLAY_TABLES
from moundmart.sources.warehouse import TableSpec, Warehouse
from moundmart.star.events import Scorebook
from moundmart.streaming.runner import keep_greatest, run_stream

REJECTED_FILES = TableSpec("stream_rejects", "raw", key=("file_path",))
LIVE_EVENTS = TableSpec("live_pitch_events", "raw", key=("id",))


def upsert_deliveries(
    table: str,
    deliveries: DataFrame,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
) -> None:
    """Upsert each id's most recently exported row into the raw table, regardless of arrival order."""
    upsert = partial(
        keep_greatest, warehouse.table(raw_table(table)), order=["export_hour"]
    )
    run_stream(
        clean_items(deliveries), warehouse, f"upsert_{table}", upsert, trigger_interval
    )


def ingest_files(
    files: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> None:
    """Load a stream of landed files (in the file archive schema) into three raw tables.

    Each row records its export hour, file and position, so a late-arriving file cannot overwrite
    newer data. Corrupt files and items without an id are recorded in `REJECTED_FILES`.
    """
    order_columns = ("export_hour", "file_id", "position")

    def load_table(table: str, items: DataFrame) -> None:
        schema = StructType.fromDDL(ITEM_SCHEMAS[table])
        field_names = get_retained_fields(schema.names)
        fields = (
            field_value(name, schema[name].dataType).alias(name) for name in field_names
        )
        table_items = items.filter((F.col("table_name") == table) & F.isnotnull("id"))
        keep_greatest(
            warehouse.table(raw_table(table)),
            table_items.select(*fields, *order_columns),
            order_columns,
        )

    def apply_batch(batch: DataFrame) -> None:
        items = materialize(file_items(spread(batch), lower_case=False))
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.table(REJECTED_FILES).merge(rejected_files(items)),
            *(partial(load_table, table, items) for table in PLAY_TABLES),
        )

    play_files = files.filter(F.col("table_name").isin(*PLAY_TABLES))
    run_stream(play_files, warehouse, "ingest_files", apply_batch, trigger_interval)


def join_events(
    streams: Mapping[str, DataFrame],
    warehouse: Warehouse,
    trigger_interval: str | None = None,
) -> None:
    """Maintain `LIVE_EVENTS` as the join of the game, situation and pitch streams.

    A stream-stream join can neither wait indefinitely nor retract rows, so the raw tables hold
    the state. Each batch rejoins only the affected pitches and writes the resulting inserts,
    updates and deletes.
    """

    def apply_batch(batch: DataFrame) -> None:
        incoming = {
            t: batch.filter(F.isnotnull(t)).select(f"{t}.*") for t in PLAY_TABLES
        }
        map_concurrently(
            warehouse.spark,
            lambda t: keep_greatest(
                warehouse.table(raw_table(t)), incoming[t], ["export_hour"]
            ),
            PLAY_TABLES,
        )
        events = warehouse.table(LIVE_EVENTS)
        if not events.exists:
            events.overwrite(read_scorebook(warehouse).events)
            return
        # A late-arriving pitch may already be superseded, so use the stored version instead.
        raw_pitches = warehouse.table(raw_table(PITCHES))
        incoming[PITCHES] = raw_pitches.matching(incoming[PITCHES].select("id"))
        versions = get_affected_versions(
            warehouse, get_last_load_numbers(warehouse), incoming
        )
        scorebook = Scorebook.from_tables(
            {t: current_rows(rows) for t, rows in versions.items()}
        )
        stale_events = events.matching(versions[PITCHES].select("id"))
        events.apply(diff_rows(stale_events, scorebook.events, LIVE_EVENTS.key))

    # Union the three streams into one, wrapping each row in a struct named after its table.
    tagged_streams = (
        clean_items(streams[t]).select(F.struct("*").alias(t)) for t in PLAY_TABLES
    )
    stream = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), tagged_streams
    )
    run_stream(stream, warehouse, "join_events", apply_batch, trigger_interval)
