"""Partitioned Parquet tables, registered in the Spark catalog with a layer tag.

Each write adds one partition (a *load*) to the table `<name>_loads`, and the view `<name>` exposes
the current snapshot. Files are immutable, so the cost of an upsert depends only on its batch, and
a job that fails mid-write leaves the table unchanged. Each table supports one writer at a time.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from moundmart.functions.quoting import (
    format_column_definition,
    identifier,
    quote_literal,
)
from moundmart.operators.joins import matching, prefilter_by_keys
from moundmart.operators.sieve import should_use_bloom_filter, split_by_keys
from moundmart.operators.sizes import SCAN_SPLIT_BYTES, estimated_bytes
from moundmart.operators.upserts import DELETED
from moundmart.sources.folders import (
    PARQUET_CODEC,
    OwnedFolders,
    qualify_path,
    glob_paths,
    create_scratch_folder,
)

LOAD = "stored_load"
RESERVED_COLUMNS = (LOAD, DELETED)
FULL = "full"
APPEND = "append"
MERGE = "merge"
COMPACT = "compact"

# Compact appends and upserts once they reach both this load count and this fraction of the table
# size, which keeps the rewrite cost proportional to the data loaded.
# At the upper limit, compact regardless of size, because every reader has to list the loads.
COMPACT_AFTER_LOADS = 24
COMPACTION_THRESHOLD_RATIO = 0.2
ALWAYS_COMPACT_AFTER_LOADS = 2_000

# Tables larger than this are prefiltered by a batch's keys before being joined to the batch.
LARGE_TABLE_BYTES = 64 << 20

# Data columns whose names match this pattern are stored with an extra trailing underscore.
_RESERVED_NAME_PATTERN = re.compile(f"({'|'.join(RESERVED_COLUMNS)})_*", re.IGNORECASE)


@dataclass(frozen=True)
class TableSpec:
    """A table's name, layer tag and, if it supports upserts, key columns.

    `partition` holds the name of an integer column and the SQL expression that derives it, which
    must never be null. Each load is partitioned by that column, so filtering the view on it
    enables partition pruning.
    """

    name: str
    layer: str
    key: tuple[str, ...] = ()
    partition: tuple[str, str] | None = None


@dataclass(frozen=True, order=True)
class Load:
    """A single write to a table, identified by its sequence number and write mode."""

    number: int
    mode: str

    @property
    def label(self) -> str:
        return f"{self.number:09d}-{self.mode}"

    @classmethod
    def at(cls, path: str) -> Load:
        number, mode = path.rpartition(f"/{LOAD}=")[2].partition("/")[0].split("-")
        return cls(int(number), mode)


class Warehouse:
    """A catalog database and the root directory of its tables.

    The files are the source of truth. Tables are re-registered in the catalog when opened, so a
    new application can resume from the previous one's state, with or without a metastore.
    """

    def __init__(self, spark: SparkSession, root: str, database: str = "moundmart"):
        self.spark = spark
        self.root = qualify_path(spark, root)
        self.database = database
        self._tables: dict[str, StoredTable] = {}
        self._opening: dict[str, Lock] = {}
        location = quote_literal(self.root)
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {identifier(database)} LOCATION {location}"
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty temporary warehouse scoped to the application's lifetime."""
        return cls(spark, create_scratch_folder(spark), f"moundmart_{uuid.uuid4().hex}")

    def reopened(self) -> Warehouse:
        """Return a new instance of this warehouse with no in-memory state, as after a restart."""
        return Warehouse(self.spark, self.root, self.database)

    def qualified(self, name: str) -> str:
        return f"{identifier(self.database)}.{identifier(name)}"

    def table(self, spec: TableSpec) -> StoredTable:
        with self._opening.setdefault(spec.name, Lock()):
            if spec.name not in self._tables:
                self._tables[spec.name] = StoredTable(self, spec)
        return self._tables[spec.name]

    def read(self, spec: TableSpec) -> DataFrame:
        return self.table(spec).read()

    def publish_view(self, spec: TableSpec, query: str) -> None:
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.qualified(spec.name)} "
            f"TBLPROPERTIES ('layer' = {quote_literal(spec.layer)}) AS {query}"
        )

    def view(self, spec: TableSpec) -> DataFrame:
        return self.spark.table(self.qualified(spec.name))

    def superseded_folders(self) -> Iterator[str]:
        """Yield the directories of superseded loads. Deleting them is left to their owner."""
        for table_path in glob_paths(self.spark, f"{self.root}/*"):
            active_loads = _get_active_loads(
                _list_committed_loads(self.spark, table_path)
            )
            for folder in glob_paths(self.spark, f"{table_path}/{LOAD}=*"):
                if (
                    active_loads
                    and Load.at(folder) < active_loads[-1]
                    and Load.at(folder) not in active_loads
                ):
                    yield folder


class StoredTable:
    """A table in a `Warehouse`.

    Reads return snapshots that later writes do not affect. Methods that accept `through` ignore
    loads with a higher number, which reproduces the snapshot a job saw before it was interrupted.
    """

    def __init__(self, warehouse: Warehouse, spec: TableSpec):
        self.spec = spec
        self.path = f"{warehouse.root}/{spec.name}"
        self.schema: StructType | None = None
        self._warehouse = warehouse
        self._spark = warehouse.spark
        self._catalog_name = warehouse.qualified(f"{spec.name}_loads")
        self._partitions = [spec.partition[0]] if spec.partition else []
        self._own_folders = OwnedFolders(self._spark)
        self._in_catalog: set[Load] = set()
        self._loads = _list_committed_loads(self._spark, self.path)
        if self._loads:
            stored_df = self._spark.read.parquet(
                self._folder(_get_active_loads(self._loads)[0])
            )
            self.schema = self._own_columns(stored_df).schema
            self._publish(is_declared=self._is_declared())

    @property
    def exists(self) -> bool:
        return bool(self._loads)

    @property
    def last_load(self) -> int:
        """The number of the latest committed load, or 0 if there is none."""
        return self._loads[-1].number if self._loads else 0

    def read(self) -> DataFrame:
        """Return the current snapshot of the table."""
        if not self.exists:
            raise LookupError(
                f"Table {self.spec.name} has not been created in {self.path}"
            )
        df = self._warehouse.view(self.spec).drop(*self._partitions)
        if _count_merges(_get_active_loads(self._loads)) and should_use_bloom_filter(
            df
        ):
            return self.candidates(None).select(*map(identifier, df.columns))
        return df

    def candidates(
        self, keys_df: DataFrame | None, through: int | None = None
    ) -> DataFrame | None:
        """Return a superset of the rows matching `keys_df`, or all rows if `keys_df` is None.

        Returns None if the table does not exist. Large tables are prefiltered during the scan to
        avoid shuffling the whole table when joining it to a batch.
        """
        active_loads = _get_active_loads(self._loads, through)
        if not active_loads:
            return None
        stored_df = self._spark.sql(self._rows_of(active_loads))
        if keys_df is not None and estimated_bytes(stored_df) > LARGE_TABLE_BYTES:
            stored_df = prefilter_by_keys(stored_df, keys_df)
        if _count_merges(active_loads):
            upserts_df = self._spark.sql(self._rows_of(active_loads, MERGE)).alias(
                "later"
            )
            affected_df, unaffected_df = split_by_keys(
                stored_df, upserts_df.select(*self.spec.key)
            )
            latest_df = affected_df.alias("written").join(
                upserts_df, F.expr(self._is_replaced()), "left_anti"
            )
            stored_df = latest_df.union(unaffected_df)
        return self._own_columns(stored_df.filter(f"{DELETED} IS NOT TRUE"))

    def matching(
        self, keys_df: DataFrame, through: int | None = None
    ) -> DataFrame | None:
        """Return exactly the rows matching `keys_df`, or None if the table does not exist."""
        candidates_df = self.candidates(keys_df, through)
        return None if candidates_df is None else matching(candidates_df, keys_df)

    def written_after(self, load_number: int) -> DataFrame:
        """Return the rows written after the given load, excluding compaction rewrites."""
        incremental_df = self._spark.sql(
            self._rows_of([load for load in self._loads if load.number > load_number])
        )
        return self._own_columns(
            incremental_df.filter(f"{LOAD} NOT LIKE '%-{COMPACT}'")
        )

    def only_grew_after(self, load_number: int) -> bool:
        """Return whether the table has been append-only since the given load."""
        return all(
            load.mode in (APPEND, COMPACT)
            for load in self._loads
            if load.number > load_number
        )

    def overwrite(self, df: DataFrame) -> None:
        """Create the table, or replace its data and schema."""
        self._write(_escape_columns(df), FULL)

    def append(self, df: DataFrame) -> None:
        """Append rows, creating the table if it does not exist."""
        self._add(_escape_columns(df), APPEND)

    def merge(self, df: DataFrame) -> None:
        """Upsert whole rows by key. `df` must contain at most one row per key."""
        self._add(_escape_columns(df), MERGE)

    def apply(self, changes_df: DataFrame) -> None:
        """Upsert rows as `merge` does, but delete the keys of rows where `DELETED` is true."""
        if not self.exists:
            self.merge(changes_df.filter(f"NOT {DELETED}").drop(DELETED))
            return
        column_names = (
            name if name == DELETED else _escape_column_name(name)
            for name in changes_df.columns
        )
        self._add(changes_df.toDF(*column_names), MERGE)

    def compact(self) -> None:
        """Rewrite the current snapshot as one load of full-sized files, unless already compacted."""
        if [load.mode for load in _get_active_loads(self._loads)] not in (
            [],
            [COMPACT],
        ):
            df = _escape_columns(self.read())
            num_files = estimated_bytes(df) // SCAN_SPLIT_BYTES + 1
            self._write(df if self._partitions else df.coalesce(num_files), COMPACT)

    def discard_own_superseded(self) -> None:
        """Delete the superseded loads that were written by this instance."""
        for load in set(self._loads).difference(_get_active_loads(self._loads)):
            self._own_folders.remove_if_own(self._folder(load))
        self._loads = _list_committed_loads(self._spark, self.path)
        self._publish(is_declared=False)

    def _folder(self, load: Load) -> str:
        return f"{self.path}/{LOAD}={load.label}"

    def _own_columns(self, stored_df: DataFrame) -> DataFrame:
        df = stored_df.drop(*RESERVED_COLUMNS, *self._partitions)
        return df.toDF(*map(_unescape_column_name, df.columns))

    def _rows_of(self, loads: list[Load], mode: str = "%") -> str:
        """Build a query for the rows of consecutive loads, optionally filtered by write mode."""
        self._enter(loads)
        first_label, last_label = (
            (loads[0].label, loads[-1].label) if loads else ("", "")
        )
        predicate = f"{LOAD} BETWEEN '{first_label}' AND '{last_label}' AND {LOAD} LIKE '%-{mode}'"
        return f"SELECT * FROM {self._catalog_name} WHERE {predicate}"

    def _add(self, stored_df: DataFrame, mode: str) -> None:
        if mode == MERGE and not self.spec.key:
            raise ValueError(f"Table {self.spec.name} has no key to merge on")
        self._write(stored_df, mode if self.exists else FULL)
        if self._compaction_is_due():
            self.compact()

    def _compaction_is_due(self) -> bool:
        base_load, *delta_loads = _get_active_loads(self._loads)
        if not COMPACT_AFTER_LOADS <= len(delta_loads) < ALWAYS_COMPACT_AFTER_LOADS:
            return len(delta_loads) >= ALWAYS_COMPACT_AFTER_LOADS
        dfs = (
            self._spark.sql(self._rows_of(loads))
            for loads in ([base_load], delta_loads)
        )
        base_bytes, delta_bytes = map(estimated_bytes, dfs)
        return delta_bytes >= COMPACTION_THRESHOLD_RATIO * (base_bytes + delta_bytes)

    def _write(self, stored_df: DataFrame, mode: str) -> None:
        schema = self._own_columns(stored_df).schema
        schema_matches = self.schema is not None and _get_column_types(
            schema
        ) == _get_column_types(self.schema)
        if mode != FULL and not schema_matches:
            raise ValueError(
                f"Rows for {self.spec.name} have the columns {_get_column_types(schema)}, "
                f"but the table has {_get_column_types(self.schema)}"
            )
        # An uncommitted write keeps its directory and load number, but is never read.
        load = Load(self.last_load + 1, mode)
        while any(glob_paths(self._spark, self._folder(Load(load.number, "*")))):
            load = Load(load.number + 1, mode)
        folder = self._own_folders.make(self._folder(load))
        if self.spec.partition:
            name, partition_expr = self.spec.partition
            if mode in (FULL, COMPACT):
                # An empty partitioned write produces no file to infer the schema from.
                stored_df.limit(0).write.parquet(f"{folder}/{name}=0")
            stored_df = stored_df.withColumn(name, F.expr(partition_expr))
            # Regular loads are written without a shuffle; compaction rebalances to combine files.
            if mode == COMPACT:
                stored_df = stored_df.hint("rebalance", name)
        writer = stored_df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(
            folder, "append", partitionBy=self._partitions, compression=PARQUET_CODEC
        )
        self._loads.append(load)
        self.schema = self.schema if schema_matches else schema
        self._publish(is_declared=schema_matches)

    def _is_declared(self) -> bool:
        """Return whether the table is registered in the catalog with its current path and schema."""
        catalog = self._spark.catalog
        name = self._catalog_name
        return (
            catalog.tableExists(name)
            and catalog.getTable(name).description == self.path
            and _get_column_types(self._own_columns(self._spark.table(name)).schema)
            == _get_column_types(self.schema)
        )

    def _publish(self, is_declared: bool) -> None:
        """Register the table if needed, and update the view to the current snapshot."""
        if not is_declared:
            columns = {
                _escape_column_name(name): data_type
                for name, data_type in _get_column_types(self.schema).items()
            }
            columns |= {DELETED: "boolean", LOAD: "string"}
            columns |= dict.fromkeys(self._partitions, "int")
            # The table is external: dropping it only drops its catalog entry.
            self._spark.sql(f"DROP TABLE IF EXISTS {self._catalog_name}")
            self._spark.sql(f"""CREATE TABLE {self._catalog_name}
                        ({", ".join(format_column_definition(*column) for column in columns.items())})
                    USING parquet PARTITIONED BY ({", ".join([LOAD, *self._partitions])})
                    LOCATION {quote_literal(self.path)} COMMENT {quote_literal(self.path)}
                    TBLPROPERTIES ('layer' = {quote_literal(self.spec.layer)})""")
            self._in_catalog = set()
        self._warehouse.publish_view(self.spec, self._view_query())

    def _enter(self, loads: list[Load]) -> None:
        """Register the partitions of the given loads in the catalog on first use."""
        partition_specs = []
        for load in set(loads) - self._in_catalog:
            partition_spec = f"{LOAD} = '{load.label}'"
            if self._partitions:
                folders = glob_paths(self._spark, f"{self._folder(load)}/*=*")
                partition_specs += [
                    f"{partition_spec}, {folder.rpartition('/')[2]}"
                    for folder in folders
                ]
            else:
                partition_specs.append(partition_spec)
        if partition_specs:
            partitions = " ".join(
                f"PARTITION ({partition_spec})" for partition_spec in partition_specs
            )
            self._spark.sql(
                f"ALTER TABLE {self._catalog_name} ADD IF NOT EXISTS {partitions}"
            )
        self._in_catalog.update(loads)

    def _view_query(self) -> str:
        """Build a query for rows in active loads that no later upsert has replaced or deleted."""
        active_loads = _get_active_loads(self._loads)
        escaped_columns = [
            name for name in self.schema.names if _escape_column_name(name) != name
        ]
        excluded_sql = ", ".join(
            [*RESERVED_COLUMNS, *(identifier(f"{name}_") for name in escaped_columns)]
        )
        aliases_sql = "".join(
            f", {identifier(name + '_')} AS {identifier(name)}"
            for name in escaped_columns
        )
        query = f"SELECT * EXCEPT ({excluded_sql}){aliases_sql} FROM ({self._rows_of(active_loads)}) AS written"
        if not _count_merges(active_loads):
            return query
        return f"""{query}
            LEFT ANTI JOIN ({self._rows_of(active_loads, MERGE)}) AS later ON {self._is_replaced()}
            WHERE written.{DELETED} IS NOT TRUE"""

    def _is_replaced(self) -> str:
        key_condition = " AND ".join(
            f"written.{name} <=> later.{name}" for name in self.spec.key
        )
        return f"{key_condition} AND written.{LOAD} < later.{LOAD}"


def _list_committed_loads(spark: SparkSession, path: str) -> list[Load]:
    return sorted(map(Load.at, glob_paths(spark, f"{path}/{LOAD}=*/_SUCCESS")))


def _get_active_loads(loads: list[Load], through: int | None = None) -> list[Load]:
    """Return the latest full or compacted load and all subsequent loads."""
    loads = [load for load in loads if through is None or load.number <= through]
    base_index = max(
        (i for i, load in enumerate(loads) if load.mode in (FULL, COMPACT)), default=0
    )
    return loads[base_index:]


def _count_merges(loads: list[Load]) -> int:
    return sum(load.mode == MERGE for load in loads)


def _escape_column_name(name: str) -> str:
    return f"{name}_" if _RESERVED_NAME_PATTERN.fullmatch(name) else name


def _unescape_column_name(stored_name: str) -> str:
    return (
        stored_name[:-1]
        if _RESERVED_NAME_PATTERN.fullmatch(stored_name)
        else stored_name
    )


def _escape_columns(df: DataFrame) -> DataFrame:
    return df.toDF(*map(_escape_column_name, df.columns))


def _get_column_types(schema: StructType) -> dict[str, str]:
    return {field.name: field.dataType.simpleString() for field in schema}
