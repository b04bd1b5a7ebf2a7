"""Near-duplicate detection for embeddings by cosine similarity.

Identical vectors are deduplicated first. Lattice hashing generates candidate pairs, which are
verified by cosine similarity in double precision. Links are then counted per connected component,
skipping comparisons between vectors so close to the centroid that they must be linked.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moundmart.llm import linking
from moundmart.llm.corpus import deduplicate_by_key
from moundmart.llm.lattice import LatticeHash
from moundmart.operators.joins import skew_join, filter_by_keys
from moundmart.operators.sizes import materialize_for_join
from moundmart.sources.folders import materialize

VECTORS_PER_CHUNK = 4096


@dataclass(frozen=True)
class EmbeddingDeduplicator:
    """Links vectors whose cosine similarity is at least `threshold`.

    By default, `hashing` is sized for the input. A lower threshold requires a coarser hash.
    """

    threshold: float = 0.95
    hashing: LatticeHash | None = None
    block_rows: int = linking.BLOCK_ROWS

    def components(self, embeddings: DataFrame) -> DataFrame:
        """Return each `vec_id` with `n_links`, `component_id` (minimum connected id) and `kept`.

        An `embedding` that is null, empty or zero, or contains a null or non-finite value, has no
        links. Vectors of different dimensions are never linked. Identical vectors are linked. Rows
        are deduplicated by id, keeping the vector that sorts last, and null ids are dropped. No
        other columns are read.
        """
        vector = F.col("embedding").cast("array<double>").alias("vector")
        df = embeddings.select(F.col("vec_id").cast("long"), vector)
        df = deduplicate_by_key(df, "vec_id", "vector")
        by_vector = df.filter(_is_finite_nonzero("vector")).groupBy("vector")
        nodes = materialize(
            by_vector.agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
        )
        hashing = self.hashing or LatticeHash.sized_for(nodes.count())
        keys = nodes.mapInArrow(
            partial(_compute_bucket_keys, hashing=hashing), "bucket long, node long"
        )
        buckets = materialize(
            linking.find_candidate_buckets(materialize(keys), self.block_rows)
        )
        candidates = materialize(filter_by_keys(nodes, buckets.select("node")))
        make_predicate = partial(_make_cosine_predicate, threshold=self.threshold)
        roots = linking.link_groups(buckets, candidates.drop("copies"), make_predicate)
        link_counts = linking.with_root(
            self._link_counts(candidates, roots), roots, "root"
        )
        df = skew_join(
            df, materialize_for_join(nodes.filter("copies > 1")), ["vector"], "left"
        )
        df = df.selectExpr("vec_id", "coalesce(node, vec_id) AS node", "copies")
        df = skew_join(df, link_counts, ["node"], "left")
        return df.selectExpr(
            "vec_id",
            "coalesce(copies - 1, 0) + coalesce(links, 0) AS n_links",
            "coalesce(root, node) AS component_id",
            "coalesce(root, node) = vec_id AS kept",
        )

    def _link_counts(self, nodes: DataFrame, roots: DataFrame) -> DataFrame:
        """Count the `links` from each `node` in a component to rows with a different vector."""
        members = linking.get_component_members(roots)
        members = materialize(
            filter_by_keys(nodes, members.select("node")).join(members, "node")
        )
        nodes = members.drop("group")
        mean = vector_to_array(Summarizer.mean(array_to_vector("vector")))
        centroids = members.groupBy("group").agg(mean.alias("centre"))
        # Floating-point means depend on row order, so materialize the centroids before use.
        centroids = materialize(centroids)
        # Any two vectors within half the threshold angle of the centroid must be linked.
        is_core = (
            _cosine_similarity("vector", "centre")
            > math.cos(math.acos(self.threshold) / 2) + 1e-9
        )
        members = skew_join(members, centroids, ["group"]).withColumn(
            "settled", is_core
        )
        members = materialize(members.drop("vector", "centre"))
        group_stats = members.groupBy("group").agg(
            F.ceil(F.count("*") / self.block_rows).alias("blocks"),
            F.sum(F.when(F.col("settled"), F.col("copies"))).alias("core"),
        )
        members = materialize(skew_join(members, group_stats, ["group"]))
        tiles = linking.pair_tiles(members.drop("copies", "core"))
        count_links = partial(_count_tile_links, threshold=self.threshold)
        tile_links = linking.map_tiles(
            tiles, nodes, count_links, "node long, links long"
        )
        core_links = members.filter("settled").selectExpr(
            "node", "core - copies AS links"
        )
        return (
            tile_links.unionByName(core_links)
            .groupBy("node")
            .agg(F.sum("links").alias("links"))
        )


def _compute_bucket_keys(
    batches: Iterator[pa.RecordBatch], hashing: LatticeHash
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        dims = batch["vector"].value_lengths().to_numpy()
        for dim in np.unique(dims):
            same_dim_batch = batch.filter(dims == dim)
            for start in range(0, len(same_dim_batch), VECTORS_PER_CHUNK):
                chunk = same_dim_batch[start : start + VECTORS_PER_CHUNK]
                vectors, norms = _rescale_vectors(chunk)
                keys = hashing.buckets(vectors / norms[:, None])
                nodes = np.repeat(chunk["node"].to_numpy(), keys.shape[1])
                yield pa.record_batch({"bucket": keys.ravel(), "node": nodes})


def _build_adjacency_matrix(tile: pa.RecordBatch, threshold: float) -> np.ndarray:
    vectors, norms = _rescale_vectors(tile)
    return vectors @ vectors.T / np.outer(norms, norms) >= threshold


def _make_cosine_predicate(tile: pa.RecordBatch, threshold: float) -> linking.Test:
    adjacency = _build_adjacency_matrix(tile, threshold)
    return lambda row, other_rows: adjacency[row, other_rows]


def _count_tile_links(tile: pa.RecordBatch, threshold: float) -> dict[str, np.ndarray]:
    side_ids = tile["node" if tile["diagonal"][0].as_py() else "block"].to_numpy()
    adjacency = _build_adjacency_matrix(tile, threshold) & (
        side_ids[:, None] != side_ids
    )
    return {
        "node": tile["node"].to_numpy(),
        "links": adjacency @ tile["copies"].to_numpy(),
    }


def _rescale_vectors(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return vectors and their norms, scaled by powers of two to avoid overflow when squaring."""
    vectors = batch["vector"].flatten().to_numpy().reshape(len(batch), -1)
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors, np.linalg.norm(vectors, axis=1)


def _is_finite_nonzero(vector_col: str) -> Column:
    is_finite = F.forall(vector_col, lambda value: F.abs(value) < math.inf)
    return is_finite & F.exists(vector_col, lambda value: value != 0)


def _cosine_similarity(left_col: str, right_col: str) -> Column:
    """Compute cosine similarity, returning zero where extreme magnitudes would lose precision."""

    def dot(left: str, right: str) -> Column:
        products = F.zip_with(left, right, lambda x, y: x * y)
        return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)

    sq_norms = dot(left_col, left_col), dot(right_col, right_col)
    in_range = sq_norms[0].between(1e-100, 1e100) & sq_norms[1].between(1e-100, 1e100)
    return F.when(
        in_range, dot(left_col, right_col) / F.sqrt(sq_norms[0] * sq_norms[1])
    ).otherwise(0.0)
