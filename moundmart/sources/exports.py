"""Read a folder of Parquet tables: app exports, archived landing files and lookups."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from moundmart.operators.sieve import apply_to_duplicate_keys
from moundmart.operators.versions import (
    current_rows,
    filter_exported_between,
    get_latest_export,
)
from moundmart.sources.lookups import LOOKUPS, Lookups
from moundmart.sources.schemas import (
    ACCOUNTS,
    EXPORT_SCHEMAS,
    FILE_ARCHIVE,
    FILE_ARCHIVE_SCHEMA,
    SOURCE_TABLES,
)

TABLE_SCHEMAS = {
    **EXPORT_SCHEMAS,
    FILE_ARCHIVE: FILE_ARCHIVE_SCHEMA,
    **{lookup.name: lookup.schema for lookup in LOOKUPS},
}

# Metadata columns that uniquely identify a file, even if it replaced one at the same path.
FILE_IDENTITY = [
    f"_metadata.file_{field}" for field in ("path", "size", "modification_time")
]


class Exports:
    """Reader for the tables at `<folder>/<name>.parquet`, each a single file or a folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def read(self, table: str, through: datetime | None = None) -> DataFrame:
        """Read a table, optionally limited to export hours up to and including `through`."""
        reader = self.spark.read
        if table in TABLE_SCHEMAS:
            reader = reader.schema(TABLE_SCHEMAS[table])
        return filter_exported_between(
            reader.parquet(f"{self.folder}/{table}.parquet"), None, through
        )

    def files(self, table: str) -> DataFrame:
        """List the `FILE_IDENTITY` metadata of a table's files without opening them."""
        files_df = self.spark.read.load(f"{self.folder}/{table}.parquet", "binaryFile")
        return files_df.select(FILE_IDENTITY)

    def read_files(self, table: str, file_uris: Sequence[str]) -> DataFrame:
        """Read a subset of a table's files, given their URIs as returned by `files`."""
        reader = self.spark.read.schema(TABLE_SCHEMAS[table])
        paths = list(map(unquote, file_uris))
        # The table may have partition directories, so set basePath for partition discovery.
        if any(f"/{table}.parquet/" in path for path in paths):
            reader = reader.option("basePath", f"{self.folder}/{table}.parquet")
        return reader.parquet(*paths)

    def tables(self, names: Iterable[str] = SOURCE_TABLES) -> dict[str, DataFrame]:
        return {name: self.read(name) for name in names}

    def current(self, table: str, through: datetime | None = None) -> DataFrame:
        """Return the current state: the latest record per id, or the latest accounts snapshot."""
        df = self.read(table, through)
        if table == ACCOUNTS:
            return current_rows(get_latest_export(df))
        return apply_to_duplicate_keys(df, ["id"], current_rows)

    @cached_property
    def lookups(self) -> Lookups:
        return Lookups(self.spark, lambda lookup: self.read(lookup.name))

    def stream(self, table: str, files_per_batch: int = 10_000) -> DataFrame:
        """Read a table as a file stream that picks up both existing and new files."""
        # The file source requires a directory or a glob; this glob also matches a single file.
        pattern = f"{self.folder}/{{{table}.parquet}}"
        reader = self.spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        return reader.schema(TABLE_SCHEMAS[table]).parquet(pattern)
