"""SetSketch: a compact set sketch that supports merging, LSH banding and similarity estimation.

See Ertl, "SetSketch: Filling the Gap between MinHash and HyperLogLog" (2021). Each register takes
the minimum of one exponentially distributed hash over the set and stores only its logarithm to a
base close to 1, truncated to 16 bits. The probability that two sets match in a register is
approximately their Jaccard similarity.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from moundmart.llm.batches import mix_hash64

# The base and rate from the paper, which let 16 bits cover cardinalities from 1 to 10^18.
BASE = 1.001
RATE = 20.0
REGISTER_DTYPE = np.dtype("<u2")
ELEMENTS_PER_CHUNK = 1 << 16


def build_sketches(sets: Sequence[np.ndarray], size: int) -> np.ndarray:
    """Build a row of `size` registers for each set of 64-bit hashes. Empty sets get all zeros."""
    multipliers = (
        mix_hash64(np.arange(1, size + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    elements = np.concatenate(sets).astype(np.uint32) | 1
    lengths = np.array([len(members) for members in sets])
    set_indices = np.repeat(np.arange(len(sets)), lengths)
    min_hashes = np.full((size, len(sets)), np.iinfo(np.uint32).max, np.uint32)
    for offset in range(0, len(elements), ELEMENTS_PER_CHUNK):
        chunk = slice(offset, offset + ELEMENTS_PER_CHUNK)
        chunk_sets, starts = np.unique(set_indices[chunk], return_index=True)
        minima = [
            np.minimum.reduceat(elements[chunk] * multiplier, starts)
            for multiplier in multipliers
        ]
        min_hashes[:, chunk_sets] = np.minimum(min_hashes[:, chunk_sets], minima)
    exponential = -np.log1p(-min_hashes.T.astype(float) / 2**32) / RATE
    registers = np.floor(1 - np.log(exponential) / np.log(BASE))
    registers[lengths == 0] = 0
    return np.ascontiguousarray(
        registers.clip(0, np.iinfo(REGISTER_DTYPE).max), REGISTER_DTYPE
    )


def merge(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return the sketch of the union of two sets."""
    return np.maximum(first, second)


def estimate_jaccard(
    sketch: np.ndarray, size: int, other_sketches: np.ndarray, other_sizes: np.ndarray
) -> np.ndarray:
    """Estimate the Jaccard similarity of one set to each of several, given their cardinalities.

    Maximizes the joint likelihood of the counts of greater, equal and smaller registers. For a
    base close to 1, the maximum is the root of a quadratic.
    """
    frac_greater = (sketch > other_sketches).mean(axis=1)
    frac_less = (sketch < other_sketches).mean(axis=1)
    relative_size = size / (size + other_sizes)
    left_term = relative_size**2 * (1 - frac_greater)
    right_term = (1 - relative_size) ** 2 * (1 - frac_less)
    product = relative_size * (1 - relative_size)
    root = np.sqrt(
        (left_term - right_term) ** 2 + 4 * frac_greater * frac_less * product**2
    )
    return (left_term + right_term - root) / (2 * product)
