"""Rebuild the star schema from the exports by replaying a build schedule.

The first write wins, so the result depends on when each build ran. A build's inputs do not depend
on earlier builds, so they are computed concurrently; only the writes run sequentially.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import replace
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame

from moundmart.functions.times import to_timestamp_literal
from moundmart.operators.cleaning import clean_items
from moundmart.operators.versions import filter_exported_between
from moundmart.plans import build
from moundmart.session import map_concurrently
from moundmart.sources.exports import Exports
from moundmart.sources.folders import set_aside, temporary_scratch
from moundmart.sources.schemas import ACCOUNTS
from moundmart.sources.warehouse import Warehouse
from moundmart.star.dimensions import Dimension
from moundmart.star.events import Scorebook
from moundmart.star.fact import PITCH_INPUTS

# Maps each build time, oldest first, to the last export hour it includes (None for all exports).
Schedule = Mapping[datetime, datetime | None]


def replay_star(source: Exports, warehouse: Warehouse, builds: Schedule) -> Scorebook:
    """Load the four incremental dimensions and the fact table, and return the final scorebook."""

    def prepare_scorebook(built_at: datetime) -> Scorebook:
        book = Scorebook.of(source, builds[built_at])
        pitches = set_aside(book.pitches.select("situation_id", *PITCH_INPUTS))
        return build.prepare_build_scorebook(replace(book, pitches=pitches), built_at)

    books = list(map_concurrently(source.spark, prepare_scorebook, builds).values())
    for book, accounts in zip(books, _iter_new_account_exports(source, builds)):
        build.extend_star(warehouse, book, accounts, source.lookups)
    return books[-1]


def replay_dimension(
    source: Exports, warehouse: Warehouse, builds: Schedule, dimension: Dimension
) -> None:
    """Replay `builds` for a single insert-only dimension."""

    def prepare_members(built_at: datetime) -> DataFrame:
        turns = Scorebook.of(source, builds[built_at]).played_turns
        return set_aside(
            dimension.members(
                turns.withColumn("built_at", to_timestamp_literal(built_at))
            )
        )

    with temporary_scratch():
        for members in map_concurrently(source.spark, prepare_members, builds).values():
            build.add_members(warehouse, dimension, members)


def replay_owners(source: Exports, warehouse: Warehouse, builds: Schedule) -> None:
    """Replay `builds` for the owner history only."""
    for accounts in _iter_new_account_exports(source, builds):
        build.snapshot_owners(warehouse, accounts)


def _iter_new_account_exports(source: Exports, builds: Schedule) -> Iterator[DataFrame]:
    """For each build, yield the cleaned account exports added since the previous build."""
    accounts = clean_items(source.read(ACCOUNTS))
    for after, through in pairwise([None, *builds.values()]):
        yield filter_exported_between(accounts, after, through)
