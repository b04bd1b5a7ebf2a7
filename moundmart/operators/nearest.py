"""Approximate k-nearest-neighbour search with a guaranteed error bound.

The vector space is partitioned into regions, which Spark distributes across tasks. Each task splits
its region into cells of a few hundred points. Searching a point's own cell gives an upper bound on
the distance to its neighbours; only cells within that radius, in any region, are then searched.
Identical vectors are searched once, so duplicates add no work and cannot skew a region.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moundmart.operators.joins import skew_join
from moundmart.sources.folders import materialize

POINTS_PER_CELL = 256
POINTS_PER_REGION = 8_000
# A region with more query points than this is salted across several tasks.
QUERY_POINTS_PER_TASK = 50_000


@dataclass(frozen=True)
class KDTree:
    """A k-d tree. Node 0 is the root; a node without an entry in `cuts` is a leaf cell."""

    cuts: dict[int, tuple[int, float, int]]

    @classmethod
    def fit(cls, vectors: np.ndarray, leaf_size: float) -> KDTree:
        """Split at the median of the highest-variance axis until no cell exceeds `leaf_size`."""
        splits, stack = {}, [(0, vectors)]
        while stack:
            node, points = stack.pop()
            if len(points) <= leaf_size:
                continue
            axis = int(points.var(axis=0).argmax())
            values = points[:, axis]
            pivot = min(np.median(values), values[values < values.max()].max())
            threshold = (pivot + values[values > pivot].min()) / 2
            left = 2 * len(splits) + 1
            splits[node] = (axis, float(threshold), left)
            stack += [
                (left, points[values <= pivot]),
                (left + 1, points[values > pivot]),
            ]
        return cls(splits)

    def reached(
        self, points: np.ndarray, radii: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each cell with the indices of points inside it or within their radius of it."""
        stack = [(0, np.arange(len(points)), np.zeros_like(points))]
        while stack:
            node, indices, offsets = stack.pop()
            if node not in self.cuts:
                yield node, indices
                continue
            axis, threshold, left = self.cuts[node]
            split_offset = points[indices, axis] - threshold
            for child, is_far_side in (
                (left, split_offset > 0),
                (left + 1, split_offset <= 0),
            ):
                child_offsets = offsets.copy()
                child_offsets[is_far_side, axis] = split_offset[is_far_side]
                in_range = ~is_far_side | (
                    np.linalg.norm(child_offsets, axis=1) < radii[indices]
                )
                if in_range.any():
                    stack.append((child, indices[in_range], child_offsets[in_range]))

    def members(self, points: np.ndarray) -> dict[int, np.ndarray]:
        """Map each cell to the indices of the points it contains."""
        return dict(self.reached(points, np.zeros(len(points))))

    def cell_of(self, vector_col: str) -> Column:
        """Return the ID of the cell containing each vector in `vector_col`."""

        @F.pandas_udf("long")
        def assign_cells(vectors: pd.Series) -> pd.Series:
            cell_ids = np.empty(len(vectors), dtype="int64")
            for cell, members in self.members(np.stack(vectors)).items():
                cell_ids[members] = cell
            return pd.Series(cell_ids)

        return assign_cells(vector_col) if self.cuts else F.lit(0).cast("long")


@dataclass(frozen=True)
class NeighbourSearch:
    """Per-task search logic. A *site* is a distinct `vector` and the `ids` of points sharing it."""

    regions: KDTree
    wanted: int
    slack: float
    cell_points: int

    def plan(self, sites: pd.DataFrame) -> pd.DataFrame:
        """Compute each site's search `radius` and emit a query for every region within it."""
        sites, vectors, tree = self._cut(sites)
        radii = np.full(len(sites), np.inf)
        for members in tree.members(vectors).values():
            _, distances = self._closest(
                vectors[members], vectors[members], sites["ids"][members]
            )
            if distances.shape[1] == self.wanted:
                radii[members] = distances.max(axis=1) - self.slack
        queries = sites[["site", "vector"]].assign(radius=radii)
        overlaps = self.regions.reached(vectors, radii)
        return pd.concat(
            queries.iloc[idx].assign(region=region) for region, idx in overlaps
        )

    def probe(self, queries: pd.DataFrame, sites: pd.DataFrame) -> pd.DataFrame:
        """Return each query's nearest points in one region, searching cells within its radius."""
        sites, vectors, tree = self._cut(sites)
        members = tree.members(vectors)
        query_vectors = np.stack(queries["vector"])
        candidates = []
        for cell, idx in tree.reached(query_vectors, queries["radius"].to_numpy()):
            site_idx = members[cell]
            ids, distances = self._closest(
                query_vectors[idx], vectors[site_idx], sites["ids"][site_idx]
            )
            candidates.append(
                (np.repeat(idx, ids.shape[1]), ids.ravel(), distances.ravel())
            )
        query_idx, neighbour, distance = map(np.concatenate, zip(*candidates))
        site = queries["site"].to_numpy()[query_idx]
        pairs = pd.DataFrame(
            {"site": site, "neighbour": neighbour, "distance": distance}
        )
        return pairs.sort_values("distance").groupby("site").head(self.wanted)

    def _cut(self, sites: pd.DataFrame) -> tuple[pd.DataFrame, np.ndarray, KDTree]:
        """Build a region's k-d tree, sorting first so that `plan` and `probe` get the same tree."""
        sites = sites.sort_values("site", ignore_index=True)
        vectors = np.stack(sites["vector"])
        return sites, vectors, KDTree.fit(vectors, self.cell_points)

    def _closest(
        self, query_vectors: np.ndarray, vectors: np.ndarray, ids: pd.Series
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the IDs and distances of a cell's nearest points to each query, unsorted."""
        vectors = np.repeat(vectors, list(map(len, ids)), axis=0)
        # Omit the query's squared norm from the squared distance; it does not affect the ranking.
        scores = (vectors**2).sum(axis=1) - 2 * query_vectors @ vectors.T
        k = min(self.wanted, len(vectors))
        top_k_idx = np.argpartition(scores, k - 1, axis=1)[:, :k]
        distances = np.linalg.norm(vectors[top_k_idx] - query_vectors[:, None], axis=2)
        return np.concatenate(ids.to_numpy())[top_k_idx], distances


def nearest_neighbours(
    points: DataFrame,
    count: int,
    slack: float = 0.0,
    region_points: int = POINTS_PER_REGION,
    cell_points: int = POINTS_PER_CELL,
    task_visitors: int = QUERY_POINTS_PER_TASK,
) -> DataFrame:
    """`count` neighbours for each of the points (id string, vector array<double>).

    Returns id, place, neighbour and their true Euclidean distance. No distance exceeds that of the
    point's true last neighbour by more than `slack`; without slack the result is exact.
    `points` is read more than once, so it should be materialized.
    """
    # Add one because each point also matches itself. No result needs more than k points per site.
    k = count + 1
    sites = materialize(
        _top_n_per_group(k, points, "vector", "id")
        .groupBy("vector")
        .agg(F.min("id").alias("site"), F.collect_list("id").alias("ids"))
    )
    search = NeighbourSearch(
        _build_region_tree(sites, region_points), k, slack, cell_points
    )
    sites = sites.withColumn("region", search.regions.cell_of("vector"))
    queries = materialize(
        sites.groupBy("region").applyInPandas(
            lambda sites_pdf: search.plan(sites_pdf),
            "site string, vector array<double>, radius double, region long",
        )
    )
    salt_counts = queries.groupBy("region").agg(
        F.ceil(F.count("*") / task_visitors).alias("shares")
    )
    queries, targets = (
        skew_join(df, salt_counts, ["region"]) for df in (queries, sites)
    )
    queries = queries.withColumn("share", F.expr("pmod(xxhash64(site), shares)"))
    targets = materialize(
        targets.withColumn("share", F.expr("explode(sequence(0, shares - 1))"))
    )
    candidates = (
        queries.groupBy("region", "share")
        .cogroup(targets.groupBy("region", "share"))
        .applyInPandas(
            lambda queries_pdf, sites_pdf: search.probe(queries_pdf, sites_pdf),
            "site string, neighbour string, distance double",
        )
    )
    top_k = (
        _top_n_per_group(k, candidates, "site", "distance", "neighbour")
        .groupBy("site")
        .agg(
            F.sort_array(F.collect_list(F.struct("distance", "neighbour"))).alias(
                "nearest"
            )
        )
    )
    results = skew_join(
        points, top_k.join(sites.select("site", "vector"), "site"), ["vector"]
    )
    neighbours = F.slice(
        F.filter("nearest", lambda x: x["neighbour"] != F.col("id")), 1, count
    )
    return results.select("id", F.posexplode(neighbours)).selectExpr(
        "id", "pos + 1 AS place", "col.neighbour", "col.distance"
    )


def _top_n_per_group(
    count: int, df: DataFrame, group_col: str, *order: str
) -> DataFrame:
    """Return each group's top `count` rows. Skew-safe, as Spark also limits before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(group_col).orderBy(*order))
    return (
        df.withColumn("place", row_number).where(F.col("place") <= count).drop("place")
    )


def _build_region_tree(sites: DataFrame, region_points: int) -> KDTree:
    """Split regions at the mean of their highest-variance axis until none exceeds `region_points`.

    Each pass adds one tree level. The driver collects only the splits, about one per region.
    """
    splits: dict[int, tuple[int, float, int]] = {}
    while True:
        assigned = sites.withColumn("region", KDTree(dict(splits)).cell_of("vector"))
        values = assigned.selectExpr("region", "posexplode(vector) AS (axis, value)")
        axis_stats = values.groupBy("region", "axis").agg(
            F.count("*").alias("sites"),
            F.expr("IF(min(value) < max(value), var_pop(value), NULL) AS spread"),
            # Rounding must not put all sites on one side of the mean.
            F.expr(
                "greatest(min(value), IF(avg(value) < max(value), avg(value), NULL)) AS level"
            ),
        )
        oversized = axis_stats.where(
            (F.col("sites") > region_points) & F.isnotnull("spread")
        )
        best_splits = (
            oversized.groupBy("region")
            .agg(F.max(F.struct("spread", "axis", "level")))
            .collect()
        )
        if not best_splits:
            return KDTree(splits)
        for region, (_, axis, threshold) in sorted(best_splits):
            splits[region] = (axis, threshold, 2 * len(splits) + 1)
