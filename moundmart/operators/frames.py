"""Helpers for creating, combining and comparing DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import asdict
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer knows is empty."""
    row = F.lit(None).cast(StructType.fromDDL(schema))
    return spark.range(0).select(row.alias("row")).select("row.*").limit(0)


def from_records(spark: SparkSession, records: Iterable, schema: str) -> DataFrame:
    """Create a single-partition DataFrame from a small collection of dataclass instances."""
    spark_schema = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        list(map(asdict, records)), to_arrow_schema(spark_schema)
    )
    return spark.createDataFrame(table, spark_schema).coalesce(1)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same column names."""
    return reduce(DataFrame.unionByName, dfs)


def union_with_source(
    dfs: Mapping[str, DataFrame], source_col: str = "table_name"
) -> DataFrame:
    """Union DataFrames, prepending a column with the name of each row's source."""
    return union_all(
        df.select(F.lit(name).alias(source_col), "*") for name, df in dfs.items()
    )


def have_same_rows(left: DataFrame, right: DataFrame) -> bool:
    """Check whether two DataFrames have the same columns and rows, including duplicate counts."""
    if left.dtypes != right.dtypes:
        return False
    signed = left.withColumn("sign", F.lit(1)).unionByName(
        right.withColumn("sign", F.lit(-1))
    )
    return (
        signed.groupBy(left.columns)
        .agg(F.sum("sign").alias("gap"))
        .where("gap <> 0")
        .isEmpty()
    )


def stack_rows(rows: Iterable[Mapping[str, Column]]) -> Column:
    """Return an expression that explodes one row into several, each a name-to-column mapping."""
    structs = (
        F.struct(*(value.alias(name) for name, value in row.items())) for row in rows
    )
    return F.inline(F.array(*structs))


def sum_over_group(value_col: str, *group_cols: str) -> Column:
    """Return a windowed sum per group. Intended for aggregated data, where groups are small."""
    return F.sum(value_col).over(Window.partitionBy(*group_cols))
