"""Exact planar polygon intersection tests (crossing, touching or containment), vectorized over Arrow batches.

An outline is a closed ring of (longitude, latitude) pairs, encoded as little-endian doubles.
"""

import sys
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Each edge chain in the bounding box hierarchy has 2 ** _CHAIN_BITS child chains.
_CHAIN_BITS = 3
_CHAIN_PAIR_BATCH_SIZE = 50_000
# Relative error bound of the double-precision orientation test (Shewchuk, "Adaptive Precision Floating-Point Arithmetic
# and Fast Robust Geometric Predicates", 1997).
_ORIENTATION_ERROR_BOUND = 3.4e-16

_ORIENTED_BOX_SCHEMA = (
    "x double, y double, cos double, sin double, along double, across double"
)


class _Outlines:
    """The edges of a batch of outlines in flat arrays. Outline i spans edges ``first[i]`` to ``last[i]`` inclusive."""

    def __init__(self, outlines: pd.Series):
        sizes = np.fromiter(map(len, outlines), np.int64, len(outlines)) // 16
        points = np.frombuffer(b"".join(outlines), "<f8").reshape(-1, 2)
        ends = np.cumsum(sizes)
        self.starts = np.delete(points, ends - 1, axis=0)
        self.stops = np.delete(points, ends - sizes, axis=0)
        self.last = np.cumsum(sizes - 1) - 1
        self.first = self.last - (sizes - 2)
        self.owners = np.repeat(np.arange(len(sizes)), sizes - 1)

    def chain_boxes(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Build a bounding box hierarchy: the min and max corners at each level, from single edges up to the root."""
        levels = [
            (np.minimum(self.starts, self.stops), np.maximum(self.starts, self.stops))
        ]
        while len(levels[-1][0]) > 1:
            low, high = levels[-1]
            chain_starts = np.arange(0, len(low), 1 << _CHAIN_BITS)
            levels.append(
                (
                    np.minimum.reduceat(low, chain_starts),
                    np.maximum.reduceat(high, chain_starts),
                )
            )
        return levels

    def sides(self, edges: np.ndarray, points: np.ndarray) -> np.ndarray:
        """Return each point's orientation relative to its edge: 1 for left, -1 for right, 0 for collinear."""
        starts = self.starts[edges]
        stops = self.stops[edges]
        edge_deltas = stops - starts
        point_deltas_yx = (points - starts)[:, ::-1]
        left, right = (edge_deltas * point_deltas_yx).T
        orientations = np.sign(left - right)
        is_uncertain = (
            np.abs(left - right)
            <= _ORIENTATION_ERROR_BOUND * (np.abs(left) + np.abs(right))
            + sys.float_info.min
        )
        # Adjacent fields share vertices and axis-aligned edges, which don't need the exact arithmetic fallback.
        is_collinear = ((edge_deltas == 0) | (point_deltas_yx == 0)).all(axis=1) | (
            points == stops
        ).all(axis=1)
        for index in np.flatnonzero(is_uncertain & ~is_collinear):
            ax, ay, bx, by, x, y = map(
                Fraction, (*starts[index], *stops[index], *points[index])
            )
            determinant = (bx - ax) * (y - ay) - (by - ay) * (x - ax)
            orientations[index] = (determinant > 0) - (determinant < 0)
        return orientations

    def straddled_by(
        self, edges: np.ndarray, other: "_Outlines", other_edges: np.ndarray
    ) -> np.ndarray:
        return (
            self.sides(edges, other.starts[other_edges])
            * self.sides(edges, other.stops[other_edges])
            <= 0
        )

    def enclose(self, points: np.ndarray) -> np.ndarray:
        """Run an even-odd point-in-polygon test on one point per outline. Not valid for points on the boundary."""
        ray_y = points[self.owners, 1]
        edges = np.flatnonzero(
            (self.starts[:, 1] > ray_y) != (self.stops[:, 1] > ray_y)
        )
        owners = self.owners[edges]
        directions = np.sign(self.stops[edges, 1] - self.starts[edges, 1])
        return (
            np.bincount(
                owners[self.sides(edges, points[owners]) == directions],
                minlength=len(points),
            )
            % 2
            == 1
        )


def _edges_intersect(a: _Outlines, b: _Outlines) -> np.ndarray:
    """Test each pair for intersecting edges, splitting chains with overlapping bounding boxes down to single edges."""
    boxes = {side: side.chain_boxes() for side in (a, b)}
    intersects = np.zeros(len(a.first), bool)
    roots = np.zeros(len(intersects), np.int64)
    stack = [
        (
            np.arange(len(intersects)),
            (a, len(boxes[a]) - 1, roots),
            (b, len(boxes[b]) - 1, roots),
        )
    ]
    while stack:
        pairs, *sides = stack.pop()
        (other, other_level, other_chains), (current, level, chains) = sorted(
            sides, key=lambda side: side[1]
        )
        (low, high), (other_low, other_high) = (
            boxes[current][level],
            boxes[other][other_level],
        )
        overlap = (low[chains] <= other_high[other_chains]) & (
            other_low[other_chains] <= high[chains]
        )
        candidates = np.flatnonzero(overlap.all(axis=1) & ~intersects[pairs])
        pairs = pairs[candidates]
        chains = chains[candidates]
        other_chains = other_chains[candidates]
        if level == 0:
            hits = current.straddled_by(
                chains, other, other_chains
            ) & other.straddled_by(other_chains, current, chains)
            intersects[pairs[hits]] = True
            continue
        children = chains[:, None] << _CHAIN_BITS | np.arange(1 << _CHAIN_BITS)
        shift = _CHAIN_BITS * (level - 1)
        in_range = (children >= current.first[pairs, None] >> shift) & (
            children <= current.last[pairs, None] >> shift
        )
        parents = np.nonzero(in_range)[0]
        children = children[in_range]
        for start in range(0, len(children), _CHAIN_PAIR_BATCH_SIZE):
            batch = slice(start, start + _CHAIN_PAIR_BATCH_SIZE)
            unsplit = (other, other_level, other_chains[parents[batch]])
            stack.append(
                (pairs[parents[batch]], (current, level - 1, children[batch]), unsplit)
            )
    return intersects


def meet(outlines_a: pd.Series, outlines_b: pd.Series) -> pd.Series:
    """Return whether each pair of outlines intersects, including touching and containment."""
    a = _Outlines(outlines_a)
    b = _Outlines(outlines_b)
    return pd.Series(
        _edges_intersect(a, b)
        | a.enclose(b.starts[b.first])
        | b.enclose(a.starts[a.first])
    )


def _compute_oriented_boxes(outlines: pd.Series) -> pd.DataFrame:
    rings = _Outlines(outlines)
    means = (
        np.add.reduceat(rings.starts, rings.first)
        / (rings.last - rings.first + 1)[:, None]
    )
    # With centered points as complex numbers, the sum of their squares has twice the angle of the principal axis.
    points = (rings.starts - means[rings.owners]) @ [1, 1j]
    axes = np.exp(0.5j * np.angle(np.add.reduceat(points**2, rings.first)))
    rotated = (points / axes[rings.owners]).view(float).reshape(-1, 2)
    low = np.minimum.reduceat(rotated, rings.first)
    high = np.maximum.reduceat(rotated, rings.first)
    centers, (along, across) = (
        means @ [1, 1j] + (low + high) @ [0.5, 0.5j] * axes,
        (high - low).T / 2,
    )
    return pd.DataFrame(
        {
            "x": centers.real,
            "y": centers.imag,
            "cos": axes.real,
            "sin": axes.imag,
            "along": along,
            "across": across,
        }
    )


def cover(outline: str) -> Column:
    """Return the outline's oriented bounding box: its center, direction, half-length and half-width."""
    return F.pandas_udf(_compute_oriented_boxes, _ORIENTED_BOX_SCHEMA)(outline)


def outlines_intersect(outline_a: str, outline_b: str) -> Column:
    return F.pandas_udf(meet, "boolean")(outline_a, outline_b)
