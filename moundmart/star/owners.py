"""Owner dimension: the SCD Type 2 history of each scorer's email hash and username."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moundmart.functions.keys import surrogate_key
from moundmart.operators.cleaning import clean_items
from moundmart.operators.history import get_scd2_changes
from moundmart.operators.versions import latest
from moundmart.sources.exports import Exports
from moundmart.sources.schemas import ACCOUNTS
from moundmart.sources.warehouse import TableSpec
from moundmart.star.dimensions import audit_columns

OWNERS = TableSpec("dim_owner", "staging", key=("owner_id", "valid_from"))
TRACKED_COLUMNS = ("email", "username")
VERSION_COLUMNS = ("owner_key", "owner_id", *TRACKED_COLUMNS, "valid_from", "valid_to")


def get_owner_snapshots(accounts: DataFrame) -> DataFrame:
    """Extract owner snapshots from cleaned account exports, one row per account and export.

    An account is included only if it has an owner and a non-empty email or username.
    """
    identifiable = accounts.filter(
        "owner IS NOT NULL AND (email <> '' OR username <> '')"
    )
    return identifiable.selectExpr(
        "owner AS owner_id", "export_hour AS valid_from", "id", *TRACKED_COLUMNS
    )


def to_owner_dimension_rows(versions: DataFrame) -> DataFrame:
    """Project versions to the dimension schema, adding the surrogate key and audit columns."""
    audit = audit_columns(F.col("valid_from"), F.coalesce("valid_to", "valid_from"))
    return _with_owner_key(versions).select(*VERSION_COLUMNS, *audit)


def get_owner_changes(history: DataFrame | None, accounts: DataFrame) -> DataFrame:
    """Return the versions opened or closed by one or more cleaned account exports.

    If an owner has several accounts in one export, the one with the highest id is used.
    """
    snapshots = latest(get_owner_snapshots(accounts), OWNERS.key, ["id"])
    return to_owner_dimension_rows(
        get_scd2_changes(history, snapshots, "owner_id", TRACKED_COLUMNS)
    )


def build_owner_history(exports: Exports) -> DataFrame:
    """Build the full owner dimension from all account exports."""
    return get_owner_changes(None, clean_items(exports.read(ACCOUNTS)))


def get_current_owners(exports: Exports) -> DataFrame:
    """Return the key and tracked attributes from each owner's latest snapshot.

    These match the open versions in `build_owner_history`.
    """
    current = latest(
        get_owner_snapshots(clean_items(exports.read(ACCOUNTS))),
        ["owner_id"],
        ["valid_from", "id"],
    )
    return _with_owner_key(current.select("owner_id", *TRACKED_COLUMNS))


def _with_owner_key(versions: DataFrame) -> DataFrame:
    """Add `owner_key`. It has no time component, so reverting to old values reuses the old key."""
    return versions.withColumn("owner_key", surrogate_key("owner_id", *TRACKED_COLUMNS))
