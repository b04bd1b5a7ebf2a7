"""Skew-tolerant lag/lead and order-dependent aggregations.

Each window partition runs in a single task. That is fine for most groups, so the few large ones
are identified first. Their rows are range-partitioned into consecutive blocks, each block is
processed independently, and only boundary rows or partial aggregates are combined.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moundmart.operators.joins import skew_join
from moundmart.sources.folders import materialize

ROWS_PER_BLOCK = 50_000
# Past this limit, blocks grow in size instead, so that all boundary rows still fit in one task.
MAX_BLOCKS = 20_000


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by the `group` column and totally ordered by the `order` columns, nulls first.

    `large` lists the groups that are too large for one task, and `blocks` is the number of range
    partitions their rows are split into.
    """

    group: str
    order: Sequence[str]
    large: DataFrame | None = None
    blocks: int = 1

    @classmethod
    def measure(
        cls,
        df: DataFrame,
        group_col: str,
        order: Sequence[str],
        block_size: int = ROWS_PER_BLOCK,
    ) -> OrderedGroups:
        """Find the large groups in `df`, which may be any superset of the rows used later."""
        group_sizes = df.filter(F.isnotnull(group_col)).groupBy(group_col).count()
        large_groups = group_sizes.filter(F.col("count") > block_size)
        large_row_count = large_groups.select(F.sum("count")).first()[0]
        if not large_row_count:
            return cls(group_col, order)
        num_blocks = min(large_row_count // block_size + 1, MAX_BLOCKS)
        return cls(
            group_col, order, materialize(large_groups.select(group_col)), num_blocks
        )

    def with_neighbours(
        self, df: DataFrame, **neighbours: tuple[str, int]
    ) -> DataFrame:
        """Add lag/lead columns given as (column, offset): -1 is the previous row, 1 the next."""

        def add_lag_lead(input_df: DataFrame, *partition_cols: str) -> DataFrame:
            window = Window.partitionBy(*partition_cols).orderBy(*self.order)
            shifted_cols = {
                name: F.lead(*spec).over(window) for name, spec in neighbours.items()
            }
            return input_df.withColumns(shifted_cols)

        if self.large is None:
            return add_lag_lead(df, self.group)
        small_groups, blocks = self._split(df)
        block_window = Window.partitionBy(self.group, "block")
        rank = F.row_number().over(block_window.orderBy(*self.order))
        blocks = blocks.withColumn(
            "depth", F.least(rank, F.count("*").over(block_window) + 1 - rank)
        )
        # A row within `max_offset` of a block boundary may have neighbours in other blocks, and all
        # its neighbours lie within twice that distance of some boundary.
        depth = F.col("depth")
        max_offset = max(abs(offset) for _, offset in neighbours.values())
        interior = add_lag_lead(blocks, self.group, "block").filter(depth > max_offset)
        boundary = add_lag_lead(
            blocks.filter(depth <= 2 * max_offset), self.group
        ).filter(depth <= max_offset)
        large_groups = interior.unionByName(boundary).drop("block", "depth")
        return add_lag_lead(small_groups, self.group).unionByName(large_groups)

    def reduce(
        self, df: DataFrame, agg_fn: Callable[[Column], list[Column]]
    ) -> DataFrame:
        """Reduce each group to one row using order-dependent aggregates.

        `agg_fn` takes a sort key and returns the aggregate expressions. Each must be associative
        and aliased to its input column's name, because per-block results are aggregated again.
        """

        def aggregate_directly(input_df: DataFrame) -> DataFrame:
            # A group's rows are scattered across partitions, so map-side aggregation would not help.
            grouped = input_df.repartition(self.group).groupBy(self.group)
            return grouped.agg(*agg_fn(F.struct(*self.order)))

        if self.large is None:
            return aggregate_directly(df)
        small_groups, blocks = self._split(df)
        partials = blocks.groupBy(self.group, "block").agg(
            *agg_fn(F.struct(*self.order))
        )
        return aggregate_directly(small_groups).unionByName(
            partials.groupBy(self.group).agg(*agg_fn(F.col("block")))
        )

    def _split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split rows into small and large groups, adding a `block` number to the latter."""
        df = materialize(df)
        small_groups = skew_join(df, self.large, [self.group], "left_anti")
        large_groups = skew_join(df, self.large, [self.group], "left_semi")
        partitioned = large_groups.repartitionByRange(
            self.blocks, self.group, *self.order
        )
        # Range boundaries are non-deterministic, so materialize to keep the block numbers stable.
        return small_groups, materialize(
            partitioned.withColumn("block", F.spark_partition_id())
        )
