"""Deduplication and version selection for exported records."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moundmart.functions.times import to_timestamp_literal


def get_first_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str | Column]
) -> DataFrame:
    """Return the first row per key, sorted by `order`. Nulls sort first in ascending order.

    Spark also applies the one-row-per-key limit before the shuffle, so a task receives at most
    one row per key from each input partition, regardless of the number of duplicates.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return (
        rows.withColumn("row_place", row_number)
        .filter("row_place = 1")
        .drop("row_place")
    )


def latest(rows: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the row with the highest `order` values for each key."""
    return get_first_per_key(rows, key, [F.desc(name) for name in order])


def current_rows(deliveries: DataFrame) -> DataFrame:
    """Return the most recently exported row for each id."""
    return latest(deliveries, ["id"], ["export_hour"])


def deduplicate_exports(deliveries: DataFrame) -> DataFrame:
    """Keep one row per id and export. Rows sharing an id within an export are duplicates."""
    return latest(deliveries, ["id", "export_hour"], ["export_hour"])


def get_latest_export(deliveries: DataFrame) -> DataFrame:
    """Return the rows of the table's most recent export."""
    latest_hour = deliveries.select(F.max("export_hour")).scalar()
    return deliveries.filter(F.col("export_hour") == latest_hour)


def filter_exported_between(
    rows: DataFrame, after: datetime | None, through: datetime | None
) -> DataFrame:
    """Filter to rows with `after < export_hour <= through`. A bound of None is ignored."""
    if after:
        rows = rows.filter(F.col("export_hour") > to_timestamp_literal(after))
    if through:
        rows = rows.filter(F.col("export_hour") <= to_timestamp_literal(through))
    return rows


def get_changed_since(deliveries: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the `current_rows` updated at or after the cutoff, comparing timestamps as strings.

    Full rows are read only for versions that pass the cutoff. These can still be superseded by an
    older version in a later export, so only ids and export hours are read for the older versions.
    """
    is_recent = F.col("updatedAt") >= cutoff.isoformat(timespec="milliseconds") + "Z"
    changed = deliveries.filter(is_recent)
    first_hour = changed.select(F.min("export_hour")).first()[0] or datetime.max
    replays = filter_exported_between(deliveries, first_hour, None).filter(
        ~is_recent.eqNullSafe(True)
    )
    replays = (
        replays.groupBy("id")
        .agg(F.max("export_hour"))
        .toDF("replayed_id", "replayed_in")
    )
    is_superseded = F.expr("replayed_id = id AND replayed_in > export_hour")
    return current_rows(changed).join(replays, is_superseded, "left_anti")
