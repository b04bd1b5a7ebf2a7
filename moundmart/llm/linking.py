"""Find connected components within candidate groups without materializing all pairs.

A group may be a hash bucket with anywhere from two members to a third of the corpus. Each group is
split into blocks of bounded size. A task compares the rows of a tile (one block or a pair of
blocks) and returns a spanning forest.

1. Each block is linked independently. A sample of members is replicated to a second block, which
   connects a large set of near-duplicates in linear time.
2. Members outside their group's largest component are compared with all blocks of the group.
   If there are many, a prefilter first removes those that provably have no match.

Every pair in a group is therefore compared, already connected or ruled out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moundmart.llm.batches import iter_run_bounds
from moundmart.operators.components import connected_components
from moundmart.operators.joins import skew_join
from moundmart.operators.sizes import materialize_for_join
from moundmart.sources.folders import materialize

BLOCK_ROWS = 256
ROWS_PER_BATCH = 4096
# One in this many members is replicated to a second block.
CROSS_BLOCK_ODDS = 8
# Above this many blocks of unconnected members, prefiltering is cheaper than comparing all tiles.
CROWDED_BLOCKS = 16

# A linker takes a tile and returns a predicate comparing one row against an array of other rows.
Test = Callable[[int, np.ndarray], np.ndarray]
PredicateFactory = Callable[[pa.RecordBatch], Test]
# A prefilter takes a set of nodes and returns those that cannot link to any of the others.
CandidateFilter = Callable[[DataFrame], DataFrame]


def find_candidate_buckets(keys: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Return the members of buckets with multiple nodes, given rows of `bucket` and `node`.

    Buckets with identical members are deduplicated.
    """
    aggregates = F.count("*").alias("size"), F.bit_xor(F.xxhash64("node")).alias(
        "digest"
    )
    buckets = keys.groupBy("bucket").agg(*aggregates).filter("size > 1")
    unique_buckets = buckets.groupBy("size", "digest").agg(
        F.min("bucket").alias("bucket")
    )
    block_counts = unique_buckets.select(
        "bucket", F.ceil(F.col("size") / block_rows).alias("blocks")
    )
    return skew_join(
        keys, materialize_for_join(block_counts), ["bucket"]
    ).withColumnRenamed("bucket", "group")


def link_groups(
    members: DataFrame,
    features: DataFrame,
    linker: PredicateFactory,
    prefilter: CandidateFilter | None = None,
) -> DataFrame:
    """Return each non-root `node` with the smallest node in its component as `parent`.

    `members` has `group`, `node` and `blocks` (the group's block count). `features` has `node`
    and the columns that the linker reads.
    """

    def find_edges(tiles: DataFrame) -> DataFrame:
        return map_tiles(
            tiles,
            features,
            partial(_build_spanning_forest, linker=linker),
            "node long, parent long",
        )

    members = materialize(members)
    roots = connected_components(find_edges(_assign_block_tiles(members)))
    multi_block = members.filter("blocks > 1")
    if multi_block.isEmpty():
        return roots
    multi_block = _mark_majority_members(with_root(multi_block, roots, "label"))
    remaining_tiles = materialize(
        pair_tiles(
            _prefilter_large_groups(multi_block, prefilter)
            if prefilter
            else multi_block
        )
    )
    return (
        roots
        if remaining_tiles.isEmpty()
        else connected_components(roots.unionByName(find_edges(remaining_tiles)))
    )


def with_root(df: DataFrame, roots: DataFrame, name: str) -> DataFrame:
    """Add column `name` with each node's `parent` from `roots`, defaulting to the node itself."""
    joined = skew_join(df, roots.toDF("node", name), ["node"], "left")
    return joined.withColumn(name, F.coalesce(name, "node"))


def get_component_members(roots: DataFrame) -> DataFrame:
    """Return `group` and `node` for every member of a multi-node component, including the root."""
    children = roots.selectExpr("parent AS group", "node")
    return children.unionByName(
        roots.selectExpr("parent AS group", "parent AS node").distinct()
    )


def pair_tiles(members: DataFrame) -> DataFrame:
    """Assign members to tiles so every pair in a group shares one, unless both are `settled`.

    Adds `tile`, the member's `block`, and `diagonal`, which flags a block paired with itself.
    Members with a null `settled` are excluded.
    """
    block_counts = members.groupBy("group").agg(
        _count_blocks_where(~F.col("settled")).alias("open_blocks"),
        _count_blocks_where(F.col("settled")).alias("settled_blocks"),
    )
    members = members.filter(F.isnotnull("settled"))
    open_blocks = F.col("open_blocks")
    settled_blocks = F.col("settled_blocks")
    block = F.when(
        F.col("settled"), open_blocks + _pseudo_random_index("block", settled_blocks)
    )
    blocks = skew_join(
        members, block_counts.filter(open_blocks > 0), ["group"]
    ).withColumn("block", block.otherwise(_pseudo_random_index("block", open_blocks)))
    num_partners = F.when(F.col("settled"), open_blocks).otherwise(
        open_blocks + settled_blocks
    )
    paired = blocks.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), num_partners - 1))
    )
    tile = F.xxhash64(
        "group", F.least("block", "partner"), F.greatest("block", "partner")
    )
    tiles = paired.withColumns(
        {"tile": tile, "diagonal": F.col("block") == F.col("partner")}
    )
    return tiles.drop(
        "group", "blocks", "settled", "open_blocks", "settled_blocks", "partner"
    )


def map_tiles(
    tiles: DataFrame,
    features: DataFrame,
    func: Callable[[pa.RecordBatch], dict[str, np.ndarray]],
    schema: str,
) -> DataFrame:
    """Apply `func` to each tile's rows, joined with `features` and sorted by `node`.

    Most tiles are tiny, so they are streamed in shared Arrow batches rather than individually.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results, num_rows = [], 0
        for tile in _concat_tile_batches(batches):
            results.append(pa.record_batch(func(tile)))
            if (num_rows := num_rows + len(tile)) >= ROWS_PER_BATCH:
                yield pa.concat_batches(results)
                results, num_rows = [], 0
        if results:
            yield pa.concat_batches(results)

    joined = skew_join(tiles, features, ["node"]).repartition("tile")
    return joined.sortWithinPartitions("tile", "node").mapInArrow(
        process_partition, schema
    )


def _concat_tile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts = (
        (batch["tile"][start].as_py(), batch[start:end])
        for batch in batches
        for start, end in iter_run_bounds(batch["tile"].to_numpy())
    )
    for _, tile in groupby(parts, itemgetter(0)):
        yield pa.concat_batches([part for _, part in tile])


def _pseudo_random_index(salt: str, choices: Column) -> Column:
    """Return a deterministic pseudo-random index in [0, `choices`) for each member."""
    return F.pmod(F.xxhash64(F.lit(salt), "group", "node"), choices)


def _assign_block_tiles(members: DataFrame) -> DataFrame:
    primary = _pseudo_random_index("home", F.col("blocks"))
    replica = _pseudo_random_index("visit", F.col("blocks"))
    secondary = F.when(
        _pseudo_random_index("visitor", F.lit(CROSS_BLOCK_ODDS)) == 0, replica
    ).otherwise(primary)
    blocks = members.withColumn(
        "block", F.explode(F.array_distinct(F.array(primary, secondary)))
    )
    return blocks.selectExpr("xxhash64(group, block) AS tile", "node", "node AS label")


def _mark_majority_members(members: DataFrame) -> DataFrame:
    """Flag members with their group's most common `label` as `settled`."""
    members = materialize(members)
    label_counts = members.groupBy("group", "label").count()
    top_labels = label_counts.groupBy("group").agg(
        F.max(F.struct("count", "label"))["label"].alias("common")
    )
    joined = skew_join(members, materialize_for_join(top_labels), ["group"])
    return joined.withColumn("settled", F.col("label") == F.col("common")).drop(
        "common"
    )


def _count_blocks_where(condition: Column) -> Column:
    """Return an aggregate counting the blocks needed for the members matching `condition`."""
    return F.ceil(F.max("blocks") * F.count_if(condition) / F.count("*"))


def _prefilter_large_groups(
    members: DataFrame, prefilter: CandidateFilter
) -> DataFrame:
    """Set `settled` to null for members of large groups that `prefilter` reports as isolated."""
    block_counts = members.groupBy("group").agg(
        _count_blocks_where(~F.col("settled")).alias("open")
    )
    large_groups = materialize(
        block_counts.filter(F.col("open") > CROWDED_BLOCKS).select("group")
    )
    if large_groups.isEmpty():
        return members
    large_group_members, other_members = (
        skew_join(members, large_groups, ["group"], how) for how in ("semi", "anti")
    )
    isolated_nodes = materialize(
        prefilter(large_group_members.select("node"))
    ).withColumn("is_loner", F.lit(True))
    large_group_members = skew_join(
        large_group_members, isolated_nodes, ["node"], "left"
    )
    large_group_members = large_group_members.withColumn(
        "settled", F.when(F.isnull("is_loner"), F.col("settled"))
    )
    return other_members.unionByName(large_group_members.drop("is_loner"))


def _build_spanning_forest(
    tile: pa.RecordBatch, linker: PredicateFactory
) -> dict[str, np.ndarray]:
    """Return spanning forest edges between a tile's labels, skipping already connected pairs."""
    labels = tile["label"].to_numpy()
    roots, is_linked = labels.copy(), linker(tile)
    for row in range(len(tile) - 1):
        others = row + 1 + np.flatnonzero(roots[row + 1 :] != roots[row])
        if not len(others):
            break
        roots_to_merge = np.append(roots[others[is_linked(row, others)]], roots[row])
        if len(roots_to_merge) > 1:
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    changed = roots != labels
    return {"node": labels[changed], "parent": roots[changed]}
