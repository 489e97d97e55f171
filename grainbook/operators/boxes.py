"""Spatial self-join that finds overlaps in large sets of bounding boxes of mixed sizes.

Boxes are indexed in a hierarchical grid. Each is assigned to the finest level whose cells are at least as large as the
box, so it spans at most four cells there. It probes the cells it spans at that level and at every coarser level in use.
A huge box is therefore never replicated to many cells, and a dense cluster of small boxes is never indexed in one
large cell.

Long, thin shapes can still make a cell dense without intersecting, so each also has a *cover*: an oriented bounding
box. A dense cell is split into bands parallel to its covers, and shapes are only compared within a band.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grainbook.operators.frames import summarize
from grainbook.operators.joins import lookup, salted_join
from grainbook.sources.scratch import materialize

CROWDED_CELL = 100

# Cells at level n are 4 ** n wide. Dividing by a power of two is exact, so no coordinate maps to the wrong cell.
_FINEST_LEVEL = -20
_LEVEL = f"CAST(ceil(log(4, greatest(east - west, north - south, pow(4, {_FINEST_LEVEL})))) AS int)"
_CELL_KEY = ["grid", "cell_x", "cell_y"]
# Tolerance in degrees, well above the floating-point error in a cover's position.
_MARGIN = 1e-10


def _cell_index_sql(coordinate: str) -> str:
    return f"floor({coordinate} / pow(4, grid))"


def _explode_to_cells(boxes: DataFrame, columns: list[str]) -> DataFrame:
    return (
        boxes.selectExpr(
            "*",
            f"explode(sequence({_cell_index_sql('west')}, {_cell_index_sql('east')})) AS cell_x",
        )
        .selectExpr(
            "*",
            f"explode(sequence({_cell_index_sql('south')}, {_cell_index_sql('north')})) AS cell_y",
        )
        .select(*_CELL_KEY, "level", *columns)
    )


def _projected_extent(cover: str, direction: str) -> tuple[str, str]:
    """Return SQL for the bounds of a cover projected onto the normal of ``direction``, a ``cos``/``sin`` struct."""
    midpoint = f"{cover}.y * {direction}.cos - {cover}.x * {direction}.sin"
    half_extent = f"""({cover}.along * abs({cover}.sin * {direction}.cos - {cover}.cos * {direction}.sin)
        + {cover}.across * abs({cover}.cos * {direction}.cos + {cover}.sin * {direction}.sin) + {_MARGIN})"""
    return f"({midpoint} - {half_extent})", f"({midpoint} + {half_extent})"


def _compute_bands(indexed_boxes: DataFrame) -> DataFrame:
    """For each dense cell, compute the direction across which its covers are narrowest, and their typical width."""
    moments = summarize(
        _explode_to_cells(
            indexed_boxes.select("*", "cover.*"), ["along", "across", "cos", "sin"]
        ),
        _CELL_KEY,
        "count(*) AS crowd",
        "avg(along * along + across * across) AS spread",
        "avg((along * along - across * across) * (cos * cos - sin * sin)) AS straight",
        "avg((along * along - across * across) * 2 * cos * sin) AS slanted",
    )
    angle = "atan2(slanted, straight) / 2"
    width = "greatest(sqrt(2 * abs(spread - hypot(straight, slanted))), pow(4, grid) / crowd)"
    bands_expr = f"struct(cos({angle}) AS cos, sin({angle}) AS sin, {width} + {_MARGIN} AS width) AS bands"
    return materialize(
        moments.filter(f"crowd > {CROWDED_CELL}").selectExpr(*_CELL_KEY, bands_expr)
    )


def _explode_to_bands(
    cell_entries: DataFrame, bands: DataFrame, alias: str
) -> DataFrame:
    first_band, last_band = (
        f"coalesce(floor({bound} / bands.width), 0)"
        for bound in _projected_extent("cover", "bands")
    )
    box_columns = ", ".join(
        name for name in cell_entries.columns if name not in _CELL_KEY
    )
    return lookup(cell_entries, bands, _CELL_KEY).selectExpr(
        *_CELL_KEY,
        f"explode(sequence({first_band}, {last_band})) AS band",
        f"struct({box_columns}, {first_band} AS first_band) AS {alias}",
    )


def find_overlapping_boxes(boxes: DataFrame, key: str) -> DataFrame:
    """Return each pair whose boxes and covers both overlap or touch, exactly once, as the structs ``a`` and ``b``.

    ``boxes`` must be materialized and have a unique ``key``, finite ``west``, ``south``, ``east`` and ``north`` bounds
    in degrees, and a ``cover`` struct: its centre ``x`` and ``y``, the ``cos`` and ``sin`` of its direction, and its
    half-extents ``along`` and ``across`` that direction.
    """
    boxes_with_level = boxes.selectExpr("*", f"{_LEVEL} AS level")
    # Safe to collect: coordinates in degrees allow at most 26 levels.
    (levels,) = boxes_with_level.agg(F.collect_set("level")).first()
    grids = F.explode(F.lit(levels).cast("array<int>"))
    indexed_boxes = boxes_with_level.selectExpr("*", "level AS grid")
    index_entries = _explode_to_cells(indexed_boxes, boxes.columns)
    bands = _compute_bands(indexed_boxes)
    probe_entries = _explode_to_cells(
        boxes_with_level.withColumn("grid", grids).filter("grid >= level"),
        boxes.columns,
    )
    join_sides = _explode_to_bands(probe_entries, bands, "a"), _explode_to_bands(
        index_entries, bands, "b"
    )
    pairs = (
        salted_join(*join_sides, [*_CELL_KEY, "band"], f"a.{key}", f"b.{key}")
        .filter(f"a.level < b.level OR a.{key} < b.{key}")
        .filter(
            "a.west <= b.east AND b.west <= a.east AND a.south <= b.north AND b.south <= a.north"
        )
        # Two boxes may share several cells and bands. Deduplicate by keeping only the first shared cell and band.
        .filter(
            f"cell_x = {_cell_index_sql('greatest(a.west, b.west)')} AND cell_y = {_cell_index_sql('greatest(a.south, b.south)')}"
        )
        .filter("band = greatest(a.first_band, b.first_band)")
    )
    for direction in ("a.cover", "b.cover"):
        (a_min, a_max), (b_min, b_max) = _projected_extent(
            "a.cover", direction
        ), _projected_extent("b.cover", direction)
        pairs = pairs.filter(f"{a_min} <= {b_max} AND {b_min} <= {a_max}")
    return pairs.select("a", "b")
