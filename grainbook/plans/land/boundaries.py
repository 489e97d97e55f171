"""Validate field boundaries against declared acreage and detect overlapping fields."""

from pyspark.sql import DataFrame, SparkSession

from grainbook.functions.checks import pass_or_fail
from grainbook.functions.outlines import cover, outlines_intersect
from grainbook.functions.polygons import outline, polygon
from grainbook.operators.boxes import find_overlapping_boxes
from grainbook.operators.frames import summarize, with_column_once
from grainbook.operators.joins import lookup, salted_join
from grainbook.sources.schemas import FARM_FIELDS
from grainbook.sources.scratch import materialize
from grainbook.sources.tables import Source, read_table

_BOUNDS = ["west", "south", "east", "north"]


def fields_with_valid_boundaries(fields: DataFrame) -> DataFrame:
    """Return the fields whose boundary is a valid polygon, with its measurements in the ``polygon`` column."""
    decoded = with_column_once(
        fields.filter("gps_boundary IS NOT NULL"), "polygon", polygon()
    )
    return decoded.filter("polygon.point_count IS NOT NULL")


def field_boundary_acreage(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the area of each valid boundary and check that it is within 10% of the field's declared acreage."""
    return (
        fields_with_valid_boundaries(read_table(spark, source, FARM_FIELDS))
        .selectExpr(
            "field_id",
            "acreage",
            "polygon.acres AS boundary_acres",
            "if(acreage > 0, polygon.acres / acreage, NULL) AS area_ratio",
        )
        .withColumn("status", pass_or_fail("area_ratio BETWEEN 0.9 AND 1.1"))
    )


def _find_intersecting_shapes(shapes: DataFrame) -> DataFrame:
    """Return the pairs of distinct shapes that intersect.

    Outlines are joined only to candidate pairs whose bounding boxes and covers overlap. The pairs are repartitioned
    explicitly to balance tasks by row count, since Spark would otherwise size them by the bytes of the id columns.
    """
    candidates = find_overlapping_boxes(
        shapes.select("shape_id", "cover", *_BOUNDS), "shape_id"
    )
    pairs = materialize(
        candidates.selectExpr("a.shape_id AS id_a", "b.shape_id AS id_b")
    )
    pairs = pairs.repartition(
        int(shapes.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        "id_a",
        "id_b",
    )
    for side in ("a", "b"):
        outlines = shapes.selectExpr(
            f"shape_id AS id_{side}",
            f"shape AS shape_{side}",
            f"outline AS outline_{side}",
        )
        pairs = lookup(pairs, outlines, f"id_{side}", "inner")
    return pairs.filter(outlines_intersect("outline_a", "outline_b")).select(
        "shape_a", "shape_b"
    )


def field_overlaps(spark: SparkSession, source: Source) -> DataFrame:
    """Find pairs of fields whose outlines cross, touch or contain one another, since land may be double-counted.

    Holes are ignored. Identical outlines are deduplicated into one shape for the intersection tests, and only the
    matching pairs are expanded back into individual fields.
    """
    field_shapes = materialize(
        fields_with_valid_boundaries(read_table(spark, source, FARM_FIELDS))
        .select(
            "field_id", "member_id", "polygon.*", outline("polygon").alias("outline")
        )
        .selectExpr(
            "field_id",
            "member_id",
            "unhex(sha2(outline, 256)) AS shape",
            "outline",
            *_BOUNDS,
        )
    )
    distinct_shapes = summarize(
        field_shapes,
        ["shape", "outline", *_BOUNDS],
        "min(field_id) AS shape_id",
        "count(*) AS fields",
    )
    shapes = materialize(distinct_shapes.withColumn("cover", cover("outline")))
    self_pairs = shapes.filter("fields > 1").selectExpr(
        "shape AS shape_a", "shape AS shape_b"
    )
    pairs = materialize(_find_intersecting_shapes(shapes).unionByName(self_pairs))
    for side, pair_id in (("a", "shape_b"), ("b", "field_a")):
        fields_by_shape = field_shapes.selectExpr(
            f"shape AS shape_{side}", f"struct(field_id, member_id) AS field_{side}"
        )
        pairs = salted_join(
            pairs, fields_by_shape, [f"shape_{side}"], pair_id, f"field_{side}"
        )
    return (
        pairs.filter("shape_a != shape_b OR field_a < field_b")
        .selectExpr("least(field_a, field_b) AS a", "greatest(field_a, field_b) AS b")
        .selectExpr(
            "a.field_id AS field_a",
            "b.field_id AS field_b",
            "a.member_id AS member_a",
            "b.member_id AS member_b",
            "a.member_id = b.member_id AS same_member",
        )
    )
