"""Safe casts for numeric values that the app sends as doubles or strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, NumericType

# Plain ASCII decimals. Spark's own cast would also accept "NaN", "1d" and hexadecimal floats.
DECIMAL_PATTERN = r"^ *+[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)? *+\z"


def to_double(value: Column, source_type: DataType) -> Column:
    """Cast a numeric or string value to double, returning null for non-numeric strings."""
    if isinstance(source_type, NumericType):
        return value.cast("double")
    string_value = value.cast("string")
    return F.when(string_value.rlike(DECIMAL_PATTERN), string_value.cast("double"))


def try_cast_value(
    value: Column, source_type: DataType, target_type: DataType
) -> Column:
    """Cast a value to `target_type`, returning null if it is invalid or out of range."""
    if source_type == target_type:
        return value
    if isinstance(target_type, NumericType) and not isinstance(
        source_type, NumericType
    ):
        number = to_double(value, source_type).try_cast(target_type)
        if not isinstance(target_type, IntegralType):
            return number
        # Cast integer strings directly, since a double cannot represent every 64-bit integer.
        return F.when(value.rlike(r"^-?\d+\z"), value.try_cast(target_type)).otherwise(
            number
        )
    return value.try_cast(target_type)


def build_int_cast_sql(column_sql: str, source_type: DataType) -> str:
    """Build SQL that truncates a column to a 32-bit integer, or null if invalid or out of range.

    Returns a SQL string because it is used to define the event view in the catalog.
    """
    if not isinstance(source_type, NumericType):
        column_sql = f"CASE WHEN {column_sql} RLIKE r'{DECIMAL_PATTERN}' THEN CAST({column_sql} AS DOUBLE) END"
    return f"TRY_CAST({column_sql} AS INT)"
