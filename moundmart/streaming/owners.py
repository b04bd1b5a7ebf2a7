"""Incremental maintenance of the owner history from a stream of account snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moundmart.functions.times import to_timestamp_literal
from moundmart.operators.cleaning import clean_items
from moundmart.operators.history import build_scd2_versions
from moundmart.operators.upserts import diff_rows
from moundmart.sources.warehouse import TableSpec, Warehouse
from moundmart.star.owners import (
    OWNERS,
    TRACKED_COLUMNS,
    to_owner_dimension_rows,
    get_owner_snapshots,
)
from moundmart.streaming.runner import keep_greatest, run_stream

# A late-arriving snapshot can split a version, so owner snapshots from every export are retained.
OWNER_SNAPSHOTS = TableSpec("owner_sightings", "raw", key=OWNERS.key)


def track_owners(
    accounts: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> None:
    """Maintain the SCD Type 2 history in export order, regardless of arrival order.

    Each batch replays its owners' snapshots from its earliest export onward. For in-order data
    that covers one hour, and earlier snapshots and closed versions are filtered out at the scan.
    """

    def apply_batch(batch: DataFrame) -> None:
        snapshots = warehouse.table(OWNER_SNAPSHOTS)
        history = warehouse.table(OWNERS)
        keep_greatest(snapshots, batch, ["id"])
        if not history.exists:
            history.overwrite(_build_history(snapshots.read()))
            return
        replay_start = to_timestamp_literal(
            batch.select(F.min("valid_from")).first()[0]
        )
        owner_ids = batch.select("owner_id")
        valid_from = F.col("valid_from")
        stale_versions = history.matching(owner_ids).filter(
            F.isnull("valid_to") | (F.col("valid_to") >= replay_start)
        )
        replayed = (
            snapshots.matching(owner_ids).filter(valid_from >= replay_start).drop("id")
        )
        active_at_start = stale_versions.filter(valid_from < replay_start).select(
            replayed.columns
        )
        history.apply(
            diff_rows(
                stale_versions,
                _build_history(replayed.unionByName(active_at_start)),
                OWNERS.key,
            )
        )

    run_stream(
        get_owner_snapshots(clean_items(accounts)),
        warehouse,
        "track_owners",
        apply_batch,
        trigger_interval,
    )


def _build_history(snapshots: DataFrame) -> DataFrame:
    return to_owner_dimension_rows(
        build_scd2_versions(snapshots, "owner_id", TRACKED_COLUMNS)
    )
