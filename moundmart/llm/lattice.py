"""Locality-sensitive hashing (LSH) of unit vectors using the E8 lattice.

E8 is the densest lattice in eight dimensions, so its Voronoi cells are more spherical than cubes
and separate fewer nearby points. Decoding follows Conway and Sloane, "Fast Quantizing and Decoding
Algorithms for Lattice Quantizers and Codes" (1982).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import product

import numpy as np

# The 240 shortest vectors of E8: the offsets from a lattice point to its adjacent cells.
NEIGHBOUR_OFFSETS = np.array(
    [offset for offset in product((-1, 0, 1), repeat=8) if offset.count(0) == 6]
    + [offset for offset in product((-0.5, 0.5), repeat=8) if sum(offset) % 2 == 0]
)
# The vector count the defaults are tuned for, and the table count multiplier per extra lattice.
VECTORS_PER_DEFAULT = 500_000
TABLES_PER_LATTICE = 2.3


def find_nearest_e8_point(points: np.ndarray) -> np.ndarray:
    """Return the nearest E8 lattice point to each point, with coordinates on the last axis."""
    integer = _find_nearest_d8_point(points)
    half_integer = _find_nearest_d8_point(points - 0.5) + 0.5
    errors = [
        ((points - candidate) ** 2).sum(axis=-1, keepdims=True)
        for candidate in (integer, half_integer)
    ]
    return np.where(errors[0] <= errors[1], integer, half_integer)


def _find_nearest_d8_point(points: np.ndarray) -> np.ndarray:
    """Return the nearest integer point with an even coordinate sum.

    If rounding gives an odd sum, the coordinate with the largest error is rounded the other way.
    """
    rounded = np.rint(points)
    errors = points - rounded
    is_max_error = np.arange(8) == np.abs(errors).argmax(axis=-1, keepdims=True)
    is_odd = rounded.sum(axis=-1, keepdims=True) % 2 != 0
    return rounded + (is_max_error & is_odd) * np.copysign(1, errors)


@dataclass(frozen=True)
class LatticeHash:
    """Multi-probe LSH with `tables` random projections, each onto `lattices` copies of E8.

    `scale` is the standard deviation of a projected coordinate in lattice units. Besides its own
    cell, a vector probes the nearest adjacent cell in the `probes` lattices where it is closest to
    a cell boundary. With the defaults, the collision probability is over 99.9% at cosine similarity
    0.95, and about 1 in 100,000 for unrelated vectors.
    """

    tables: int = 24
    lattices: int = 3
    probes: int = 2
    scale: float = 0.5
    seed: int = 0

    @classmethod
    def sized_for(cls, num_vectors: int) -> LatticeHash:
        """Choose settings that keep the default recall with few random collisions per vector.

        Each extra lattice reduces random collisions by a factor of more than 100.
        """
        extra_lattices = max(
            math.ceil(math.log(max(num_vectors, 1) / VECTORS_PER_DEFAULT, 100)), 0
        )
        return cls(
            math.ceil(cls.tables * TABLES_PER_LATTICE**extra_lattices),
            cls.lattices + extra_lattices,
        )

    def buckets(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the bucket keys of all cells each vector probes. Keys differ by dimension."""
        return np.hstack(
            [self._table_keys(unit_vectors, table) for table in range(self.tables)]
        )

    def _table_keys(self, unit_vectors: np.ndarray, table: int) -> np.ndarray:
        dim = unit_vectors.shape[1]
        shape = (self.lattices, 8)
        rng = np.random.default_rng([self.seed, table, dim])
        padded_dim = max(dim, 8 * self.lattices)
        rotation = np.linalg.qr(rng.normal(size=(padded_dim, 8 * self.lattices)))[0][
            :dim
        ]
        points = (
            (unit_vectors @ rotation).reshape(-1, *shape)
            * self.scale
            * np.sqrt(padded_dim)
        )
        points += rng.uniform(0, 2, shape)
        cells = find_nearest_e8_point(points)
        # Keys are linear in cell coordinates: neighbour key = base key + key of the offset.
        coefficients = rng.integers(1 << 62, size=shape)
        base_keys = ((2 * cells).astype(np.int64) * coefficients).sum(
            axis=(1, 2)
        ) + rng.integers(1 << 62)
        probe_scores = (points - cells) @ NEIGHBOUR_OFFSETS.T
        key_deltas = (
            (2 * NEIGHBOUR_OFFSETS[probe_scores.argmax(axis=2)]).astype(np.int64)
            * coefficients
        ).sum(axis=2)
        probe_lattices = np.argsort(-probe_scores.max(axis=2), axis=1)[:, : self.probes]
        return np.column_stack(
            [
                base_keys,
                base_keys[:, None]
                + np.take_along_axis(key_deltas, probe_lattices, axis=1),
            ]
        )
