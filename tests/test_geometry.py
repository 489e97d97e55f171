"""Tests for boundary decoding and polygon intersection against exact brute-force reference implementations."""

import math
import random

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from grainbook.functions.outlines import meet
from grainbook.operators import boxes
from grainbook.plans.land import boundaries as land
from grainbook.plans.land.boundaries import field_overlaps
from tests.support import brute_force
from tests.support.compare import assert_same_rows, collect_tuples
from tests.support.sources import box, make_field, wkb

thorough_settings = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)


def closed_rings(
    coordinates: st.SearchStrategy, min_vertices: int = 3
) -> st.SearchStrategy:
    return st.lists(
        st.tuples(coordinates, coordinates), min_size=min_vertices, max_size=7
    ).map(lambda ring: [*ring, ring[0]])


@st.composite
def boundaries(draw) -> bytes | None:
    """Generate synthetic WKB polygons, many of them truncated, padded or with one byte mutated."""
    coordinates = (
        st.floats(-90, 90)
        if draw(st.booleans())
        else st.sampled_from([0.0, 90.0, 180.0, math.nan, math.inf])
    )
    blob = wkb(
        *draw(st.lists(closed_rings(coordinates, 2), max_size=3)),
        order=draw(st.sampled_from("<>")),
    )
    offset = draw(st.integers(0, len(blob) - 1))
    mutated = (
        blob[:offset] + draw(st.binary(min_size=1, max_size=1)) + blob[offset + 1 :]
    )
    return draw(
        st.sampled_from([blob, blob, blob, mutated, blob[:offset], blob + b"\0", None])
    )


def check_intersections(*pairs: tuple[list, list]) -> list[bool]:
    return meet(
        *(pd.Series([wkb(ring)[13:] for ring in side]) for side in zip(*pairs))
    ).tolist()


def circle(x: float, radius: float, num_vertices: int) -> list:
    angles = (
        2 * math.pi * (index % num_vertices) / num_vertices
        for index in range(num_vertices + 1)
    )
    return [
        (x + radius * math.cos(angle), radius * math.sin(angle)) for angle in angles
    ]


@thorough_settings
@given(st.data(), st.sampled_from([1.0, 0.1]))
def test_polygon_intersection_matches_brute_force(data, step):
    rings = closed_rings(st.integers(0, 5).map(lambda steps: steps * step))
    cases = data.draw(
        st.lists(st.tuples(rings, rings, st.integers(0, 3)), min_size=1, max_size=5)
    )
    pairs = [
        (first, [(x + shift * step, y) for x, y in second])
        for first, second, shift in cases
    ]
    assert check_intersections(*pairs) == [
        brute_force.rings_intersect(*pair) for pair in pairs
    ]


@pytest.mark.parametrize(
    ("x", "radius", "expected"),
    [(2.0001, 1, False), (1.9999, 1, True), (0, 0.9999, True)],
)
def test_polygon_intersection_with_many_vertices(x, radius, expected):
    assert check_intersections((circle(0, 1, 30_000), circle(x, radius, 30_000))) == [
        expected
    ]


def test_field_overlaps_handles_all_sizes_and_excludes_bbox_only_matches(spark, source):
    shapes = {
        1: [(-180, -90), (180, -90), (180, 90), (-180, -90)],
        2: box(100, 0, 100.000001, 0.000001),
        3: box(-100, 0, -99, 1),
        4: box(-99, 1, -98, 2),
        5: [(-99.5, 0.5)] * 4,
    }
    source.add(
        farm_fields=[
            make_field(field_id, gps_boundary=wkb(ring))
            for field_id, ring in shapes.items()
        ]
    )
    assert collect_tuples(field_overlaps(spark, source.path), "field_a", "field_b") == [
        (1, 2),
        (3, 4),
        (3, 5),
    ]


def test_disjoint_diagonal_strips_are_pruned_before_geometry_lookup(
    spark, source, monkeypatch
):
    def make_strip(west: float, east: float) -> bytes:
        return wkb([(west, 0), (east, 0), (east + 1, 1), (west + 1, 1), (west, 0)])

    lookup_inputs, original_lookup = [], land.lookup
    monkeypatch.setattr(
        land,
        "lookup",
        lambda pairs_df, *args: lookup_inputs.append(pairs_df)
        or original_lookup(pairs_df, *args),
    )
    fields = [
        make_field(n, gps_boundary=make_strip(n / 4096, (n + 0.5) / 4096))
        for n in range(2000)
    ]
    source.add(
        farm_fields=[
            *fields,
            make_field(-1, gps_boundary=make_strip(7.5 / 4096, 8 / 4096)),
        ]
    )
    assert collect_tuples(field_overlaps(spark, source.path), "field_a", "field_b") == [
        (-1, 7),
        (-1, 8),
    ]
    assert (
        lookup_inputs[0].count() == 2 and lookup_inputs[0].rdd.getNumPartitions() == 4
    )


@pytest.mark.parametrize("is_parallel", [False, True])
def test_sliver_polygons_in_dense_grid_cells(spark, source, monkeypatch, is_parallel):
    monkeypatch.setattr(boxes, "CROWDED_CELL", 2)
    rng = random.Random(0)

    def make_sliver() -> list:
        x, y, dx, dy = (rng.randrange(-12, 13) / 10 for _ in range(4))
        dy = -dx if is_parallel else dy
        return [
            (x, y),
            (x + dx, y + dy),
            (x + dx + rng.choice([0, 0.1]), y + dy),
            (x, y),
        ]

    source.add(
        farm_fields=[make_field(n, gps_boundary=wkb(make_sliver())) for n in range(120)]
    )
    assert_same_rows(
        field_overlaps(spark, source.path), brute_force.find_overlaps(source.path)
    )
