"""Compute the rows that a write must insert, update or delete.

Each function returns only the rows to write. `existing` is any subset of the target table that
includes all rows matching the batch's keys, or None if the table does not exist yet.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moundmart.functions.quoting import identifier
from moundmart.operators.joins import matching, skew_join
from moundmart.operators.versions import deduplicate_exports, latest

DELETED = "stored_deleted"


def get_new_rows(existing: DataFrame | None, batch: DataFrame, key: str) -> DataFrame:
    """Return the batch rows whose key is not in the table yet, for an insert-only write.

    The first batch is returned in full. After that, null keys are never inserted. Unlike with
    SQL's NOT IN, an existing null key does not block other inserts.
    """
    if existing is None:
        return batch
    return batch.filter(F.isnotnull(key)).join(existing.select(key), key, "left_anti")


def get_newer_rows(
    existing: DataFrame | None,
    batch: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Return each key's latest batch row by `order`, unless the existing row is at least as new.

    Merging these rows is idempotent and independent of the order in which batches arrive.
    """
    latest_rows = latest(batch, key, order)
    if existing is None:
        return latest_rows
    rank = F.struct(*order)
    existing_ranks = existing.select(*key, rank.alias("stored_rank"))
    is_stale = F.col("stored_rank") >= rank
    return skew_join(
        latest_rows, existing_ranks, key, "left_anti", null_safe=key, where=is_stale
    )


def get_conditional_upserts(
    existing: DataFrame | None, exports: DataFrame
) -> DataFrame:
    """Return the upserts for one or more exports, never reverting to an earlier `updatedAt`.

    Ties on `updatedAt` go to the later export. `refused` counts each ID's rejected stale updates.
    `judged_through` is a per-ID watermark of the last export containing that ID, which makes
    reprocessing an export idempotent. Each ID's window partition holds one row per export.
    """
    versions = deduplicate_exports(exports).withColumns(
        {
            "refused": F.lit(0).cast("long"),
            "judged_through": F.lit(None).cast("timestamp_ntz"),
        }
    )
    id_window = Window.partitionBy("id")
    if existing is not None:
        versions = (
            versions.unionByName(matching(existing, exports.select("id")))
            .withColumn("done", F.max("judged_through").over(id_window))
            .filter("judged_through IS NOT NULL OR done IS NULL OR export_hour > done")
            .drop("done")
        )
    running_max_updated_at = F.max("updatedAt").over(id_window.orderBy("export_hour"))
    is_stale = (~F.col("updatedAt").eqNullSafe(running_max_updated_at)).cast("int")
    annotated = versions.withColumn("refused", F.col("refused") + is_stale).withColumns(
        {
            "refused": F.sum("refused").over(id_window),
            "judged_through": F.max(F.greatest("judged_through", "export_hour")).over(
                id_window
            ),
        }
    )
    return latest(annotated, ["id"], ["updatedAt", "export_hour"])


def apply_patches(
    existing: DataFrame | None, patches: DataFrame, key: str
) -> DataFrame:
    """Build full rows from partial updates, at most one per key.

    Each non-key column of `patches` is a struct with the new `value`, or null to keep the old one.
    """
    changes = {name: F.col(identifier(name)) for name in patches.columns if name != key}
    if existing is None:
        return patches.withColumns(
            {name: change["value"] for name, change in changes.items()}
        )
    joined = patches.join(
        existing.select(key, F.struct("*").alias("stored_row")), key, "left"
    )
    values = {
        name: F.when(change.isNull(), F.col("stored_row")[name]).otherwise(
            change["value"]
        )
        for name, change in changes.items()
    }
    return joined.withColumns(values).drop("stored_row")


def diff_rows(
    old_df: DataFrame | None, new_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the upserts and deletes that turn `old_df` into `new_df`."""
    if old_df is None:
        return new_df.withColumn(DELETED, F.lit(False))
    row = F.struct(*map(identifier, new_df.columns))
    old, new = F.col("stale"), F.col("fresh")
    keys_match = [old[name].eqNullSafe(new[name]) for name in key]
    return (
        old_df.select(row.alias("stale"))
        .join(new_df.select(row.alias("fresh")), keys_match, "full")
        .filter(~old.eqNullSafe(new))
        .select(F.coalesce(new, old).alias("kept"), new.isNull().alias(DELETED))
        .select("kept.*", DELETED)
    )
