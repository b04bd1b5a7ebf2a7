"""The seven manually maintained lookup dimensions and their CSV reader."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moundmart.operators.frames import have_same_rows
from moundmart.operators.joins import skew_join
from moundmart.operators.sizes import estimated_bytes
from moundmart.session import map_concurrently
from moundmart.sources.warehouse import TableSpec, Warehouse

NO_DATA_KEY = 0
NO_DATA_CODE = "nodata"

# A lookup whose files exceed this size does not get a broadcast hint.
BROADCAST_BYTES = 4 << 20

_AUDIT_COLUMNS = {
    "is_missing": "string",
    "created_at": "timestamp_ntz",
    "created_by": "string",
    "updated_at": "timestamp_ntz",
    "updated_by": "string",
}


@dataclass(frozen=True, eq=False)
class Lookup:
    """Definition of a lookup table.

    `codes` maps the lookup's natural key columns to the event columns they join to.
    `omissible` names an optional column that a CSV row may omit entirely.
    """

    name: str
    key: str
    attributes: Mapping[str, str]
    codes: Mapping[str, str]
    label: str | None = None
    omissible: str | None = None

    @property
    def types(self) -> dict[str, str]:
        return {self.key: "bigint", **self.attributes, **_AUDIT_COLUMNS}

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.types.items()
        )

    @property
    def table(self) -> TableSpec:
        return TableSpec(self.name, "staging")


HALF_INNINGS = Lookup(
    "half_innings",
    "inning_key",
    {"inning": "int", "top_bottom": "string", "top_bottom_english": "string"},
    codes={"inning": "inning", "top_bottom_english": "top_or_bottom"},
    label="top_bottom",
    omissible="top_bottom_english",
)
OUT_STATES = Lookup(
    "out_states",
    "out_count_key",
    {"out_counts": "int"},
    codes={"out_counts": "out_counts"},
)
BALL_COUNTS = Lookup(
    "ball_counts",
    "count_key",
    {"strikes": "int", "balls": "int"},
    codes={"strikes": "strikes", "balls": "balls"},
)
PITCH_NUMBERS = Lookup(
    "pitch_numbers",
    "pitching_number_key",
    {"pitching_number": "int"},
    codes={"pitching_number": "sequence"},
)
RUNNER_STATES = Lookup(
    "runner_states",
    "runner_key",
    {"runner_code": "int", "runner_description": "string"},
    codes={"runner_code": "runner"},
    label="runner_description",
)
PITCH_TYPES = Lookup(
    "pitch_types",
    "pitching_type_key",
    {
        "pitching_type_name": "string",
        "pitching_type_id": "bigint",
        "pitching_type_english_name": "string",
    },
    codes={"pitching_type_english_name": "breaking_ball"},
    label="pitching_type_name",
)
PITCH_RESULTS = Lookup(
    "pitch_results",
    "pitching_result_key",
    {
        "pitching_result_name": "string",
        "pitching_result_id": "bigint",
        "result_english_name": "string",
    },
    codes={"result_english_name": "pitch_result"},
    label="pitching_result_name",
)
LOOKUPS = (
    HALF_INNINGS,
    OUT_STATES,
    BALL_COUNTS,
    PITCH_NUMBERS,
    RUNNER_STATES,
    PITCH_TYPES,
    PITCH_RESULTS,
)
# Lookups by grain: codes that are constant within a turn, and codes that vary per pitch.
TURN_LOOKUPS = (HALF_INNINGS, OUT_STATES, RUNNER_STATES)
PITCH_LOOKUPS = (BALL_COUNTS, PITCH_NUMBERS, PITCH_TYPES, PITCH_RESULTS)


def read_lookup_csv(spark: SparkSession, lookup: Lookup, path: str) -> DataFrame:
    """Read a lookup from its CSV file and cast it to the declared types.

    A row missing only the `omissible` column gets 'nodata' there, and the following values are
    shifted to their correct columns. Any other malformed row fails the load, because an incorrect
    lookup causes pitches to be dropped.
    """
    names = list(lookup.types)
    raw_df = spark.read.csv(
        path,
        schema=", ".join(f"{name} string" for name in [*names, "misfit"]),
        header=True,
        enforceSchema=False,
        multiLine=True,
        escape='"',
        nullValue="\0",
        columnNameOfCorruptRecord="misfit",
    )
    column_exprs = {name: F.col(name) for name in names}
    is_valid = F.isnull("misfit")
    if lookup.omissible:
        is_missing_one_field = ~is_valid & F.isnull(names[-1]) & F.isnotnull(names[-2])
        shifted_columns = names[names.index(lookup.omissible) :]
        for name, source in zip(
            shifted_columns, [F.lit(NO_DATA_CODE), *map(F.col, shifted_columns)]
        ):
            column_exprs[name] = F.when(is_missing_one_field, source).otherwise(
                column_exprs[name]
            )
        is_valid |= is_missing_one_field
    for name, data_type in lookup.types.items():
        if data_type != "string":
            raw_value, column_exprs[name] = column_exprs[name], column_exprs[
                name
            ].try_cast(data_type)
            is_valid &= raw_value.isNull() | column_exprs[name].isNotNull()
    error_message = F.concat(
        F.lit(f"Bad row in lookup {lookup.name}: "), F.concat_ws(",", *names)
    )
    column_exprs[lookup.key] = F.when(is_valid, column_exprs[lookup.key]).otherwise(
        F.raise_error(error_message)
    )
    return raw_df.withColumns(column_exprs).drop("misfit")


class Lookups:
    """Provides access to the data of all seven lookup tables."""

    def __init__(self, spark: SparkSession, read: Callable[[Lookup], DataFrame]):
        self._spark = spark
        self.read = cache(read)
        self._by_code = cache(lambda lookup: _by_code(lookup, self.read(lookup)))

    @classmethod
    def from_csv(cls, spark: SparkSession, folder: str) -> Lookups:
        """Read the lookups from the `<name>.csv` files in a folder."""
        return cls(
            spark,
            lambda lookup: read_lookup_csv(
                spark, lookup, f"{folder}/{lookup.name}.csv"
            ),
        )

    @classmethod
    def from_warehouse(cls, warehouse: Warehouse) -> Lookups:
        return cls(warehouse.spark, lambda lookup: warehouse.read(lookup.table))

    def store(self, warehouse: Warehouse) -> None:
        """Write each lookup whose warehouse table is missing or has different rows."""

        def overwrite_if_changed(lookup: Lookup) -> None:
            table = warehouse.table(lookup.table)
            lookup_df = self.read(lookup)
            if not table.exists or not have_same_rows(table.read(), lookup_df):
                table.overwrite(lookup_df)

        map_concurrently(self._spark, overwrite_if_changed, LOOKUPS)

    def with_keys(
        self, events: DataFrame, lookups: Iterable[Lookup] = LOOKUPS
    ) -> DataFrame:
        """Left join each lookup to add its key and label; unmatched events get nulls.

        If a lookup has duplicate codes, the row with the lowest key is used, so the join never
        duplicates an event.
        """
        for lookup in lookups:
            (lookup_df, can_broadcast), join_keys = self._by_code(lookup), list(
                lookup.codes.values()
            )
            if can_broadcast:
                events = events.join(F.broadcast(lookup_df), join_keys, "left")
            else:
                events = skew_join(events, lookup_df, join_keys, "left")
        return events


def _by_code(lookup: Lookup, df: DataFrame) -> tuple[DataFrame, bool]:
    """Return one row per code, using event column names, and whether it can be broadcast."""
    can_broadcast = estimated_bytes(df) <= BROADCAST_BYTES
    codes = (
        F.expr(f"{lookup_column} AS {event_column}")
        for lookup_column, event_column in lookup.codes.items()
    )
    agg_exprs = [f"min({lookup.key}) AS {lookup.key}"]
    if lookup.label:
        agg_exprs.append(f"min_by({lookup.label}, {lookup.key}) AS {lookup.label}")
    grouped = (df.coalesce(1) if can_broadcast else df).groupBy(*codes)
    return grouped.agg(*map(F.expr, agg_exprs)), can_broadcast
