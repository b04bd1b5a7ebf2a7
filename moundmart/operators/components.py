"""Connected components using alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations
grows with the logarithm of a component's size, not with its diameter.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moundmart.operators.joins import skew_join
from moundmart.sources.folders import materialize

EDGES_PER_TASK = 500_000


def build_edges_by_key(
    df: DataFrame, node_col: str, key_cols: Sequence[str]
) -> DataFrame:
    """Build an edge from each node to the minimum node with the same `key_cols` values."""
    min_nodes = df.groupBy(*key_cols).agg(F.min(node_col).alias("parent"))
    edges = skew_join(df, min_nodes, key_cols).select(
        F.col(node_col).alias("node"), "parent"
    )
    return edges.where("node <> parent")


def with_component(
    df: DataFrame, node_col: str, edges: DataFrame, output_col: str
) -> DataFrame:
    """Add a component ID: the minimum node connected to `node_col` by `edges` (node, parent)."""
    roots = connected_components(edges).toDF(node_col, output_col)
    return skew_join(df, roots, [node_col], "left").withColumn(
        output_col, F.coalesce(output_col, node_col)
    )


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each non-root `node` to its component's root (the minimum node), as `parent`."""
    contract_chunks = partial(_contract_edge_chunks, chunk_edges=edges_per_task)
    while True:
        edges = materialize(edges.distinct())
        chunks = edges.coalesce(edges.count() // edges_per_task + 1)
        edges = materialize(
            chunks.mapInPandas(contract_chunks, edges.schema).distinct()
        )
        if _is_star_forest(edges):
            return edges
        edges = _small_star(_large_star(edges))


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node to the minimum node in its parent's neighbourhood."""
    joined = skew_join(
        edges, _get_min_parents(edges).toDF("parent", "least"), ["parent"], "left"
    )
    return joined.select(
        "node", F.coalesce("least", "parent").alias("parent")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its other parents to its minimum parent."""
    joined = skew_join(edges, _get_min_parents(edges), ["node"])
    return joined.selectExpr(
        "IF(parent = least, node, parent) AS node", "least AS parent"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node is either a root or a leaf with exactly one parent."""
    nodes = edges.selectExpr(
        "stack(2, node, 1, 0, parent, 0, 1) AS (node, is_child, is_parent)"
    )
    roles = nodes.groupBy("node").agg(
        (F.sum("is_child") + F.max("is_parent")).alias("roles")
    )
    return roles.where("roles > 1").isEmpty()


def _contract_edge_chunks(
    batches: Iterator[pd.DataFrame], chunk_edges: int
) -> Iterator[pd.DataFrame]:
    """Contract bounded chunks of edges into stars to save iterations, preserving connectivity."""
    chunk: list[pd.DataFrame] = []
    for batch in batches:
        chunk.append(batch)
        if sum(map(len, chunk)) >= chunk_edges:
            yield _contract_to_stars(pd.concat(chunk))
            chunk = []
    if chunk:
        yield _contract_to_stars(pd.concat(chunk))


def _contract_to_stars(edges: pd.DataFrame) -> pd.DataFrame:
    endpoints, nodes = pd.factorize(edges.to_numpy().ravel(), sort=True)
    left, right = endpoints[::2], endpoints[1::2]
    root = np.arange(len(nodes))
    while (root[left] != root[right]).any():
        min_roots, max_roots = np.sort([root[left], root[right]], axis=0)
        np.minimum.at(root, max_roots, min_roots)
        while (root != root[root]).any():
            root = root[root]
    children = np.flatnonzero(root != np.arange(len(nodes)))
    return pd.DataFrame({"node": nodes[children], "parent": nodes[root[children]]})
