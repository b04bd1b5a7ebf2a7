"""Exact medians from value counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_median(
    counts: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    weight_col: str,
    output_col: str,
) -> DataFrame:
    """Add each group's median of non-null values, using `weight_col` as each value's frequency.

    For an even count, the median is the mean of the two middle values. Callers pre-aggregate by
    value, so each window partition holds one row per distinct value.
    """
    window = Window.partitionBy(*group_cols)
    weight_sum = F.sum(F.when(F.isnotnull(value_col), F.col(weight_col)))
    midpoint_offset = 2 * weight_sum.over(window.orderBy(value_col)) - weight_sum.over(
        window
    )
    value = F.col(value_col).cast("double")
    lower = F.min(F.when(F.col("past_middle") >= 0, value)).over(window)
    upper = F.min(F.when(F.col("past_middle") > 0, value)).over(window)
    ranked = counts.withColumn("past_middle", midpoint_offset)
    return ranked.withColumn(output_col, (lower + upper) / 2).drop("past_middle")
