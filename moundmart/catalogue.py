"""Registry of the library's queries and streams by name, for the CLI and notebooks."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from moundmart.analytics import queries as reports
from moundmart.models import queries as models
from moundmart.plans import queries as jobs
from moundmart.quality import queries as quality
from moundmart.sources.exports import Exports
from moundmart.sources.schemas import (
    ACCOUNTS,
    FILE_ARCHIVE,
    PITCHES,
    PLAY_TABLES,
    SITUATIONS,
)
from moundmart.sources.warehouse import Warehouse
from moundmart.star import queries as star
from moundmart.streaming import activity, owners, raw, totals
from moundmart.streaming import queries as streams

# A query is any public function in a `queries` module whose first parameters are (spark, data_dir).
QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (jobs, star, quality, reports, models, streams)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}

# Each stream takes a source, a target warehouse and an optional trigger interval.
STREAMS: dict[str, Callable[[Exports, Warehouse, str | None], None]] = {
    "files": lambda source, *args: raw.ingest_files(source.stream(FILE_ARCHIVE), *args),
    "pitches": lambda source, *args: raw.upsert_deliveries(
        PITCHES, source.stream(PITCHES), *args
    ),
    "events": lambda source, *args: raw.join_events(
        {table: source.stream(table) for table in PLAY_TABLES}, *args
    ),
    "owners": lambda source, *args: owners.track_owners(source.stream(ACCOUNTS), *args),
    "totals": lambda source, *args: totals.total_pitches(
        source.stream(PITCHES), source.current(SITUATIONS), *args
    ),
    "activity": lambda source, *args: activity.count_activity(
        source.stream(PITCHES), *args
    ),
    "sessions": lambda source, *args: activity.track_sessions(
        source.stream(PITCHES), *args
    ),
}
