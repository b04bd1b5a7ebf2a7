"""Backfill missing keys and apply source corrections to the fact table.

Builds never update existing fact rows, so they do not pick up late-arriving owners or corrected
pitches. These jobs propagate such changes and write only the affected rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moundmart.functions.lists import count_true, concat_matching_names
from moundmart.operators.joins import sparse_join
from moundmart.operators.sieve import split_by_keys
from moundmart.operators.upserts import DELETED
from moundmart.sources.folders import set_aside
from moundmart.sources.warehouse import Warehouse
from moundmart.star.events import Scorebook
from moundmart.star.fact import (
    FACT,
    KEYS,
    MEASURES,
    Dimensions,
    resolve_event_keys,
    resolve_fact_rows,
)

# owner_key is excluded because it records the owner as of the time the pitch was loaded.
CORRECTABLE_COLUMNS = [name for name in KEYS + MEASURES if name != "owner_key"]


def count_null_keys() -> Column:
    """Return an expression that counts the null dimension keys in a fact row."""
    return count_true(map(F.isnull, KEYS))


def fill_null_keys(
    warehouse: Warehouse, book: Scorebook, dimensions: Dimensions
) -> DataFrame:
    """Backfill null dimension keys by repeating the key lookup for the affected pitches.

    Returns one row per repaired pitch, with the number of keys filled in `repaired`.
    """
    fact = warehouse.table(FACT)
    null_key_count = count_null_keys()
    stored_rows = fact.read()
    incomplete_rows = stored_rows.filter(null_key_count > 0).select(
        F.col("pitching_id").alias("id"),
        F.struct("*").alias("stored"),
        null_key_count.alias("null_before"),
    )
    pitches = set_aside(sparse_join(book.pitches, incomplete_rows, ["id"]))
    resolved_rows = resolve_event_keys(book.narrowed_to(pitches), dimensions)
    select_exprs = (
        (
            f"coalesce(stored.{name}, {name}) AS {name}"
            if name in KEYS
            else f"stored.{name}"
        )
        for name in stored_rows.columns
    )
    repairs = set_aside(
        resolved_rows.selectExpr(*select_exprs, "null_before")
        .withColumn("repaired", F.col("null_before") - null_key_count)
        .filter("repaired > 0")
    )
    fact.merge(repairs.select(stored_rows.columns))
    return repairs.select("pitching_id", "repaired")


def apply_corrections(
    warehouse: Warehouse, book: Scorebook, dimensions: Dimensions
) -> DataFrame:
    """Update fact rows that differ from their recomputed values and delete those with no event.

    Returns one row per change, with the action, the changed columns, and the old and new speed.
    """
    fact = warehouse.table(FACT)
    is_deleted = F.isnull("fresh")
    stale, recomputed = _find_changed_rows(
        fact.read(), resolve_fact_rows(book, dimensions)
    )
    recomputed = recomputed.select(
        "pitching_id", F.struct(*CORRECTABLE_COLUMNS).alias("fresh")
    )
    corrected_columns = {name: F.col(f"fresh.{name}") for name in CORRECTABLE_COLUMNS}
    changed_columns = concat_matching_names(
        {
            name: ~F.equal_null(name, new_value)
            for name, new_value in corrected_columns.items()
        }
    )
    report_columns = {
        "changed_columns": F.when(is_deleted, "").otherwise(changed_columns),
        "old_speed": F.col("speed"),
    }
    changes = set_aside(
        stale.join(recomputed, "pitching_id", "left")
        .filter(~F.equal_null("fresh", F.struct(*CORRECTABLE_COLUMNS)))
        .withColumns({**corrected_columns, **report_columns, DELETED: is_deleted})
        .drop("fresh")
    )
    fact.apply(changes.drop(*report_columns))
    return changes.selectExpr(
        "pitching_id",
        f"IF({DELETED}, 'delete', 'update') AS action",
        *report_columns,
        "speed AS new_speed",
    )


def _find_changed_rows(
    stored: DataFrame, recomputed: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the stored rows with no identical recomputed row, and their recomputed versions.

    The second DataFrame may also contain rows for other pitches. Rows are compared by a SHA-256
    digest truncated to 128 bits to avoid shuffling full rows.
    """
    compare_columns = ["pitching_id", *CORRECTABLE_COLUMNS]
    recomputed = set_aside(
        recomputed.select(compare_columns).filter("pitching_id IS NOT NULL")
    )
    digest = F.unhex(
        F.sha2(F.to_json(F.struct(*compare_columns)), 256).substr(1, 32)
    ).alias("digest")
    id_hash = F.xxhash64("pitching_id")
    stored, recomputed = (
        df.withColumn("id_hash", id_hash) for df in (stored, recomputed)
    )
    changed_keys = stored.select("id_hash", digest).join(
        recomputed.select(digest), "digest", "left_anti"
    )
    changed_keys = set_aside(changed_keys.select("id_hash"))
    recomputed, _ = split_by_keys(recomputed, changed_keys)
    stale = sparse_join(stored, changed_keys, ["id_hash"], "left_semi")
    return stale.drop("id_hash"), recomputed.drop("id_hash")
