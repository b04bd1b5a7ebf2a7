"""Builders for small test tables. All names and email addresses here are synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from moundmart.functions.results import OUTCOMES
from moundmart.sources.exports import TABLE_SCHEMAS
from moundmart.sources.lookups import LOOKUPS

PITCH_TYPE_CODES = ["fastball", "sweeper", "hook"]
OUTCOME_CODES = [code for codes in OUTCOMES.values() for code in codes]
RESULT_CODES = ["calledBall", "calledStrike", "missedSwing", "foulBall", *OUTCOME_CODES]

Rows = list[dict]


def hour(offset: float) -> datetime:
    """Return the timestamp `offset` hours after midnight on the first export day."""
    return datetime(2024, 8, 10) + timedelta(hours=offset)


def format_save_time(timestamp: datetime) -> str:
    return timestamp.isoformat(timespec="milliseconds") + "Z"


def game(item_id: str, hour_offset: float = 0, **fields) -> dict:
    teams = {"firstAttackTeam": "Owls", "secondAttackTeam": "Elks"}
    return _make_item(
        item_id, hour_offset, {"owner": "ann", "date": "2024-08-01"} | teams | fields
    )


def situation(
    item_id: str, game_id: str | None, hour_offset: float = 0, **fields
) -> dict:
    players = {"pitcher": "Pat", "throw": "right", "batter": "Bo", "bat": "left"}
    state = {"topOrBottom": "top", "inning": 1.0, "outCounts": 0.0, "runner": "0"}
    return _make_item(
        item_id, hour_offset, {"gameId": game_id} | players | state | fields
    )


def pitch(
    item_id: str, situation_id: str | None, hour_offset: float = 0, **fields
) -> dict:
    details = {"breakingBall": "fastball", "pitchResult": "calledBall", "speed": "120"}
    count = {"strikes": 0.0, "balls": 0.0, "sequence": 1.0}
    return _make_item(
        item_id, hour_offset, {"situationId": situation_id} | details | count | fields
    )


def account(item_id: str, hour_offset: float = 0, **fields) -> dict:
    defaults = {"owner": "ann", "username": "ann", "email": "ann@example.invalid"}
    return _make_item(item_id, hour_offset, defaults | fields)


def _make_item(item_id: str, hour_offset: float, fields: dict) -> dict:
    return {"id": item_id, **fields, "export_hour": hour(hour_offset)}


def lookups() -> dict[str, Rows]:
    """Return rows for the seven lookup tables. The first row of each is the no-data member."""
    half_labels = {"top": "▲, away", "bottom": '▼ "home"'}
    innings = [
        (inning, half_labels[half], half)
        for inning, half in product(range(1, 10), half_labels)
    ]
    members = {
        "half_innings": [(0, "none", None), *innings],
        "out_states": [(outs,) for outs in range(-1, 4)],
        "ball_counts": [(-1, -1), *product(range(3), range(4))],
        "pitch_numbers": [(number,) for number in range(19)],
        "runner_states": [(code, f"bases {code:03b}") for code in (8, *range(8))],
        "pitch_types": [
            (code.title(), n, code)
            for n, code in enumerate(["unrecorded", *PITCH_TYPE_CODES])
        ],
        "pitch_results": [
            (code.upper(), n, code)
            for n, code in enumerate(["appFault", *RESULT_CODES])
        ],
    }
    audit_values = (hour(-100), "tests", hour(-100), "tests")
    return {
        lookup.name: [
            dict(
                zip(lookup.types, (key, *member, "NO" if key else "YES", *audit_values))
            )
            for key, member in enumerate(members[lookup.name])
        ]
        for lookup in LOOKUPS
    }


def make_arrow_table(schema: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(StructType.fromDDL(schema)))


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples via Arrow, so reading it needs no Python worker."""
    columns = StructType.fromDDL(schema).names
    table = make_arrow_table(schema, (dict(zip(columns, row)) for row in rows))
    return spark.createDataFrame(table, schema)


def deliveries(spark: SparkSession, table: str, *rows: dict) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(TABLE_SCHEMAS[table], rows), TABLE_SCHEMAS[table]
    )


def append_table_files(folder: Path, tables: Mapping[str, Rows]) -> str:
    """Append one Parquet file to each of the given tables."""
    for name, rows in tables.items():
        table_dir = folder / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        file_index = len(list(table_dir.iterdir()))
        pq.write_table(
            make_arrow_table(TABLE_SCHEMAS[name], rows),
            table_dir / f"{file_index}.parquet",
        )
    return str(folder)


def write_tables(folder: Path, **tables: Rows) -> str:
    """Write the given tables and the lookups, plus an empty file for every other source table."""
    return append_table_files(
        folder, dict.fromkeys(TABLE_SCHEMAS, []) | lookups() | tables
    )
