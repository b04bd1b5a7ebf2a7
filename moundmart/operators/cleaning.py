"""Clean items and align their schemas before writing them to files and raw tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    DoubleType,
    MapType,
    StructField,
    StructType,
)

from moundmart.functions.keys import hash_email
from moundmart.functions.numbers import try_cast_value
from moundmart.functions.quoting import identifier

# App fields excluded from all raw tables: unused nested values and a storage key.
UNUSED_FIELDS = (
    "firstAttackMember",
    "secondAttackMember",
    "detailsForNextBatter",
    "pitchInfo",
    "pk",
)
EMAIL = "email"

_FLOAT_TYPES = ("float", "double")


def get_retained_fields(names: Iterable[str]) -> list[str]:
    """Return the names that are not in `UNUSED_FIELDS` (case-insensitive)."""
    unused = {name.lower() for name in UNUSED_FIELDS}
    return [name for name in names if name.lower() not in unused]


def drop_unused_fields(df: DataFrame) -> DataFrame:
    return df.drop(*set(df.columns).difference(get_retained_fields(df.columns)))


def hash_emails(df: DataFrame) -> DataFrame:
    """Hash the addresses in any column named `email` (case-insensitive)."""
    email_cols = [name for name in df.columns if name.lower() == EMAIL]
    return df.withColumns({name: hash_email(F.col(name)) for name in email_cols})


def clean_items(df: DataFrame) -> DataFrame:
    """Prepare items for a raw table by dropping unused fields and hashing email addresses."""
    return hash_emails(drop_unused_fields(df))


def align_to_schema(df: DataFrame, target_schema: StructType) -> DataFrame:
    """Select, reorder and cast columns to `target_schema`, matching names case-insensitively.

    Missing columns and values that cannot be cast become null; extra columns are dropped.
    """
    source_fields = {field.name.lower(): field for field in df.schema}

    def align_column(target: StructField) -> Column:
        if source := source_fields.get(target.name.lower()):
            return try_cast_value(
                F.col(identifier(source.name)), source.dataType, target.dataType
            )
        return F.lit(None).cast(target.dataType)

    return df.select(
        *(align_column(field).alias(field.name) for field in target_schema)
    )


def replace_decimal_types(dtype: DataType) -> DataType:
    """Recursively replace decimal types with doubles."""
    match dtype:
        case DecimalType():
            return DoubleType()
        case ArrayType():
            return ArrayType(
                replace_decimal_types(dtype.elementType), dtype.containsNull
            )
        case MapType():
            return MapType(
                dtype.keyType,
                replace_decimal_types(dtype.valueType),
                dtype.valueContainsNull,
            )
        case StructType():
            return StructType(
                [
                    StructField(f.name, replace_decimal_types(f.dataType), f.nullable)
                    for f in dtype
                ]
            )
    return dtype


def decimals_to_doubles(df: DataFrame) -> DataFrame:
    casts = {
        field.name: F.col(identifier(field.name)).cast(
            replace_decimal_types(field.dataType)
        )
        for field in df.schema
        if replace_decimal_types(field.dataType) != field.dataType
    }
    return df.withColumns(casts)


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace infinities and NaN with null in top-level floating-point columns."""
    floats = {
        name: F.col(identifier(name))
        for name, dtype in df.dtypes
        if dtype in _FLOAT_TYPES
    }
    finite = {
        name: F.when(F.abs(value) < float("inf"), value)
        for name, value in floats.items()
    }
    return df.withColumns(finite)
