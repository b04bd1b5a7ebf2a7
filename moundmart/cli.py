"""Command-line interface for the warehouse jobs. Commands exit with 1 if a data test fails."""

from __future__ import annotations

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import UTC, datetime

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from moundmart.catalogue import QUERIES, STREAMS
from moundmart.operators.cleaning import clean_items
from moundmart.plans import build, export, fact_repair, upkeep
from moundmart.plans.hourly_load import load_pending
from moundmart.plans.raw_load import load_path
from moundmart.plans.raw_tables import upsert_latest
from moundmart.plans.refresh import last_runs, refresh, refresh_from_landing
from moundmart.quality.checks import CheckReport, check_warehouse, relationship_checks
from moundmart.session import get_session
from moundmart.sources.exports import Exports
from moundmart.sources.landed_files import stream_files
from moundmart.sources.landing import LandingZone
from moundmart.sources.lookups import Lookups
from moundmart.sources.schemas import FILE_ARCHIVE, PLAY_TABLES, SOURCE_TABLES
from moundmart.sources.warehouse import Warehouse
from moundmart.streaming.raw import ingest_files


def utc_time(text: str) -> datetime:
    """Parse an ISO 8601 timestamp into a naive UTC datetime, assuming UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


# A command's options are its function's parameters; those without a default are required.
OPTIONS = {
    "source": {
        "help": "folder with the app's exports and the lookups, as Parquet tables"
    },
    "landing": {"help": "folder of the landing zone"},
    "warehouse": {"help": "folder of the warehouse"},
    "hour": {"type": utc_time, "help": "the run hour, such as 2024-08-10T23"},
    "since": {
        "type": utc_time,
        "help": "cutoff for changes, if not one hour before the run",
    },
    "through": {
        "type": utc_time,
        "help": "the last hour to run, if not all that are pending",
    },
    "table": {"help": "name of a source table"},
    "tables": {"nargs": "+", "help": "source tables, if not the usual ones"},
    "in_full": {"nargs": "+", "help": "tables to export whole"},
    "path": {"help": "a landed file, or a folder of them"},
    "columns": {
        "help": "for a new table, such as 'id string, inning double'; else as found"
    },
    "as_text": {"action": "store_true", "help": "give a new table text columns only"},
    "owners": {"help": "Parquet table with the column `owner`"},
    "keep_missing": {
        "action": "store_true",
        "help": "a field that an item lacks keeps its value",
    },
    "lookups": {"help": "folder with the seven lookups as CSV files"},
    "corrections": {
        "action": "store_true",
        "help": "also update and delete corrected pitches",
    },
    "stream": {"choices": list(STREAMS), "help": "what to keep current"},
    "every": {
        "help": "keep running, with a batch at this interval, such as '1 minute'"
    },
    "query": {
        "choices": list(QUERIES),
        "metavar": "NAME",
        "help": "see the command `queries`",
    },
    "output": {
        "help": "a new folder for the result as Parquet; without it some rows are shown"
    },
}


def export_changes(
    source, landing, hour, tables=SOURCE_TABLES, in_full=(), since=None
) -> None:
    """Export the last hour's changes and all accounts to the landing zone as JSON files."""
    _print_json_lines(export.export_hour(source, landing, hour, tables, in_full, since))


def backfill(source, landing, warehouse, hour, tables=SOURCE_TABLES) -> None:
    """Export full tables to the landing zone and load them into the raw layer."""
    _print_json_lines(export.backfill(source, landing, warehouse, hour, tables))


def restore(source, landing) -> None:
    """Restore archived files to a landing zone."""
    landing.restore(source.read(FILE_ARCHIVE))
    _print_json_lines(landing.table_folders())


def load(
    warehouse, table, path, columns=None, keep_missing=False, as_text=False
) -> None:
    """Load landed JSON files of any schema into a raw table."""
    schema = StructType.fromDDL(columns) if columns else None
    options = {"schema": schema, "keep_missing": keep_missing, "typed": not as_text}
    _print_json_lines(*map(asdict, load_path(warehouse, table, path, **options)))


def load_hours(source, warehouse, through=None, tables=None) -> None:
    """Load the pending hourly exports into the raw tables, and record each batch."""
    exports = {table: clean_items(df) for table, df in source.tables().items()}
    _print_json_lines(*map(asdict, load_pending(warehouse, exports, through, tables)))


def load_newest(source, warehouse, tables=PLAY_TABLES) -> None:
    """Upsert the exports into the raw tables without overwriting newer record versions."""
    for table in tables:
        upsert_latest(warehouse, table, source.read(table))


def load_lookups(warehouse, lookups) -> None:
    """Replace the seven lookup tables."""
    lookups.store(warehouse)


def build_star(warehouse, hour, lookups=None) -> bool:
    """Build or extend the dimensions, fact table and mart from the raw tables, and test them."""
    return _report_checks(build.build_warehouse(warehouse, hour, lookups))


def refresh_mart(source, landing, warehouse, through=None, lookups=None) -> bool:
    """Run the hourly pipeline for all pending hours: export, load, build and test."""
    return _report_checks(refresh(source, landing, warehouse, through, lookups))


def refresh_landed(landing, warehouse, through=None, lookups=None) -> bool:
    """Run the hourly pipeline on files landed by an external producer."""
    checks = refresh_from_landing(landing, warehouse, through, lookups)
    _print_json_lines(
        *({"unbuilt_hour": hour} for hour in last_runs(warehouse)[0].unbuilt)
    )
    return _report_checks(checks)


def compact(warehouse) -> None:
    """Compact the small files that builds have appended to the fact and dimension tables."""
    upkeep.compact_star(warehouse)


def erase(warehouse, owners) -> None:
    """Erase the given owners and all their data, and list the stale directories left to delete."""
    stale_folders = upkeep.erase_owners(warehouse, warehouse.spark.read.parquet(owners))
    _print_json_lines(*({"folder": folder} for folder in stale_folders))


def check(warehouse) -> bool:
    """Run the key, completeness and relationship tests on a built warehouse."""
    build.publish_views(warehouse)
    relationships = relationship_checks(warehouse).collect()
    _print_json_lines(*(test.asDict() for test in relationships))
    return _report_checks(check_warehouse(warehouse)) and all(
        test.passed for test in relationships
    )


def repair(warehouse, corrections=False) -> None:
    """Backfill null foreign keys in the fact table using data from the latest build."""
    book = build.read_scorebook(warehouse)
    dimensions = build.read_dimensions(warehouse, book)
    _print_json_lines(
        {"repaired": fact_repair.fill_null_keys(warehouse, book, dimensions).count()}
    )
    if corrections:
        _print_json_lines(
            {
                "corrected": fact_repair.apply_corrections(
                    warehouse, book, dimensions
                ).count()
            }
        )


def follow(stream, source, warehouse, every=None) -> None:
    """Update tables from a stream, resuming from its last checkpoint."""
    STREAMS[stream](source, warehouse, every)


def follow_landing(landing, warehouse, every=None) -> None:
    """Ingest landing zone files into the raw tables as they arrive."""
    ingest_files(stream_files(landing.spark, landing.root), warehouse, every)


def superseded(warehouse) -> None:
    """List superseded data directories for a retention job to delete."""
    _print_json_lines(
        *({"folder": folder} for folder in warehouse.superseded_folders())
    )


def report(query, source, output=None) -> None:
    """Run one query on a directory of source tables."""
    result = QUERIES[query](source.spark, source.folder)
    if output:
        result.write.parquet(output)
    else:
        result.show()


def queries() -> None:
    """List the queries that `report` can run."""
    for name, query in QUERIES.items():
        print(f"{name:<28}{inspect.getdoc(query)}")


COMMANDS: Sequence[Callable[..., bool | None]] = (
    export_changes,
    backfill,
    restore,
    load,
    load_hours,
    load_newest,
    load_lookups,
    build_star,
    refresh_mart,
    refresh_landed,
    compact,
    erase,
    check,
    repair,
    follow,
    follow_landing,
    superseded,
    report,
    queries,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("moundmart").setLevel(logging.INFO)
    args = _build_parser().parse_args(argv)
    return int(args.command(**_resolve_arguments(args, spark)) is False)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="moundmart", description=__doc__)
    parser.add_argument(
        "--database", default="moundmart", help="the warehouse's catalog database"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        help_text = inspect.getdoc(command)
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(command=command)
        for param in inspect.signature(command).parameters.values():
            flag = "--" + param.name.replace("_", "-")
            required = param.default is param.empty
            default = None if required else param.default
            subparser.add_argument(
                flag, required=required, default=default, **OPTIONS[param.name]
            )
    return parser


def _resolve_arguments(
    args: Namespace, spark: SparkSession | None
) -> dict[str, object]:
    """Build a command's keyword arguments, converting directory paths to data access objects."""
    factories = {
        "source": Exports,
        "landing": LandingZone,
        "lookups": Lookups.from_csv,
        "warehouse": lambda session, root: Warehouse(session, root, args.database),
    }
    kwargs = {
        name: getattr(args, name) for name in inspect.signature(args.command).parameters
    }
    for name in kwargs.keys() & factories:
        if kwargs[name]:
            spark = spark or get_session()
            kwargs[name] = factories[name](spark, kwargs[name])
    return kwargs


def _report_checks(checks: CheckReport) -> bool:
    _print_json_lines(*(test.asDict() for test in checks.tests))
    return checks.passed


def _print_json_lines(*records: dict) -> None:
    for record in records:
        print(json.dumps(record, default=str))
