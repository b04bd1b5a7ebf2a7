"""SCD Type 2 history: one version per run of unchanged values, valid until the next version."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moundmart.operators.joins import skew_join


def build_scd2_versions(
    snapshots: DataFrame, key: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Return the snapshot rows where a tracked column changes, with `valid_to` added.

    `snapshots` must have at most one row per key and `valid_from`, which bounds each window
    partition by the number of snapshots. Comparisons are null-safe. A key missing from later
    snapshots keeps its last version open.
    """
    window = Window.partitionBy(key).orderBy("valid_from")
    values = F.struct(*tracked_cols)
    flagged = snapshots.withColumn(
        "repeated", values.eqNullSafe(F.lag(values).over(window))
    )
    changes = flagged.filter("NOT repeated").drop("repeated")
    return changes.withColumn("valid_to", F.lead("valid_from").over(window))


def get_current_versions(history: DataFrame) -> DataFrame:
    return history.filter("valid_to IS NULL")


def get_scd2_changes(
    history: DataFrame | None,
    snapshots: DataFrame,
    key: str,
    tracked_cols: Sequence[str],
) -> DataFrame:
    """Return the versions that newer snapshots close or open. Replaying a snapshot yields none."""
    columns = [key, *tracked_cols, "valid_from"]
    if history is None:
        return build_scd2_versions(snapshots.select(*columns), key, tracked_cols)
    current = get_current_versions(history).select(
        *columns, F.col("valid_from").alias("stored_from")
    )
    timeline = (
        current.unionByName(snapshots.select(*columns), allowMissingColumns=True)
        .withColumn("opened", F.max("stored_from").over(Window.partitionBy(key)))
        .filter("stored_from IS NOT NULL OR opened IS NULL OR valid_from > opened")
    )
    versions = build_scd2_versions(timeline, key, tracked_cols)
    changed = versions.filter("stored_from IS NULL OR valid_to IS NOT NULL")
    return changed.select(*columns, "valid_to")


def join_as_of(
    df: DataFrame, history: DataFrame, key: str, timestamp_col: str
) -> DataFrame:
    """Left join each row to the version of its key that was valid at `timestamp_col`.

    Validity intervals do not overlap, so the join never duplicates rows.
    """
    as_of = F.col(timestamp_col)
    is_valid = (F.col("valid_from") <= as_of) & (
        F.isnull("valid_to") | (as_of < F.col("valid_to"))
    )
    return skew_join(df, history, [key], "left", where=is_valid)
