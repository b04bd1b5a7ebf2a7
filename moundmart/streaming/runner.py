"""Streaming query runner, with micro-batch helpers for upserts and summary refreshes."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from moundmart.operators.upserts import diff_rows, get_newer_rows
from moundmart.sources.folders import materialize, temporary_scratch
from moundmart.sources.warehouse import StoredTable, Warehouse


def run_stream(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    apply_batch: Callable[[DataFrame], None],
    trigger_interval: str | None = None,
) -> None:
    """Process each micro-batch with `apply_batch`, which must be idempotent.

    The stream resumes from its checkpoint in the warehouse. By default it processes all available
    data and returns. With a `trigger_interval` such as '1 minute', it runs until stopped.
    """

    def handle_batch(batch: DataFrame, _batch_id: int) -> None:
        with temporary_scratch():
            apply_batch(batch)

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    query = (
        stream.writeStream.foreachBatch(handle_batch)
        .option("checkpointLocation", f"{warehouse.root}/_streams/{name}")
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def keep_greatest(table: StoredTable, rows: DataFrame, order: Sequence[str]) -> None:
    """Upsert `rows`, keeping for each key the stored or incoming row that ranks highest by `order`."""
    key = table.spec.key
    table.merge(get_newer_rows(table.candidates(rows.select(*key)), rows, key, order))


def recompute_summary(
    summary: StoredTable,
    details: StoredTable,
    group_keys: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
) -> None:
    """Recompute `summary` from `details` for `group_keys`, whose columns must be in both tables."""
    if not summary.exists:
        summary.overwrite(aggregate(details.read()))
        return
    group_keys = materialize(group_keys.distinct())
    recomputed = aggregate(details.matching(group_keys))
    summary.apply(diff_rows(summary.matching(group_keys), recomputed, summary.spec.key))
