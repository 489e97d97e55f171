"""Validate migrated harvest values: computed columns in full, and other columns by sampling."""

from pyspark.sql import DataFrame, SparkSession

from grainbook.functions.checks import first_matching_rule, pass_or_fail
from grainbook.functions.images import values
from grainbook.functions.units import unrounded_bushels
from grainbook.operators.frames import summarize, union_all
from grainbook.operators.joins import lookup
from grainbook.operators.ordering import Ordering
from grainbook.plans.production.productivity import (
    described_fields,
    field_totals,
    with_productivity,
)
from grainbook.plans.production.yearly import CROP_YEAR_KEY
from grainbook.sources.schemas import (
    CROP_TYPES,
    FARM_FIELDS,
    HARVESTS,
    MEMBER_ACCOUNTS,
    MIGRATED_HARVESTS,
    TEXT,
    ColumnSpec,
    TableSpec,
)
from grainbook.sources.scratch import materialize
from grainbook.sources.tables import Source, read_table, read_tables

# HyperLogLog sketches with 2 ** 14 registers have a standard error of 0.8%.
_SKETCH_BITS = 14


def validate_computed_yield(spark: SparkSession, source: Source) -> DataFrame:
    """Recompute the stored yield of every migrated harvest, distinguishing errors from rounding differences.

    ``validation_status`` compares against the unrounded product, so it also fails correct rows whose product has more
    than two decimal places. ``rounded_status`` fails only on real errors.
    """
    return (
        read_table(spark, source, MIGRATED_HARVESTS)
        .select(
            "harvest_id",
            "quantity",
            "unit_type",
            "yield_bushels",
            unrounded_bushels().alias("calculated_yield"),
        )
        .withColumn(
            "validation_status", pass_or_fail("yield_bushels = calculated_yield")
        )
        .withColumn(
            "rounded_status", pass_or_fail("yield_bushels = round(calculated_yield, 2)")
        )
    )


def validate_view_sample(
    spark: SparkSession, source: Source, *, size: int = 10
) -> DataFrame:
    """Return the productivity view over migrated harvests for the first ``size`` farm fields, for manual review.

    The fields are selected before aggregating, so only their harvests are summed.
    """
    fields, members, crops, migrated = read_tables(
        spark, source, FARM_FIELDS, MEMBER_ACCOUNTS, CROP_TYPES, MIGRATED_HARVESTS
    )
    sampled_fields = materialize(
        described_fields(fields, members, crops).orderBy("field_id").limit(size)
    )
    sampled_harvests = lookup(
        migrated, sampled_fields.select("field_id"), "field_id", "inner"
    )
    return with_productivity(sampled_fields, field_totals(sampled_harvests))


def validate_sampled_rows(
    spark: SparkSession, source: Source, *, size: int = 100
) -> DataFrame:
    """Compare a systematic sample of harvests, stratified by crop and year, against the migrated table.

    The sample depends only on ID order, so it is reproducible. Strata smaller than ``size`` are included in full.
    """
    harvests, migrated = read_tables(spark, source, HARVESTS, MIGRATED_HARVESTS)
    sample_keys = Ordering.of(harvests, "harvest_id").values_at(
        harvests.selectExpr("*", "year(harvest_date) AS harvest_year"),
        CROP_YEAR_KEY,
        f"transform(sequence(0, {size - 1}), step -> step * group_rows DIV {size} + 1)",
    )
    sample_keys = materialize(
        sample_keys.selectExpr(
            "harvest_id", *CROP_YEAR_KEY, "group_rows AS stratum_rows"
        )
    )
    source_sample = lookup(
        harvests.select("harvest_id", values().alias("source")),
        sample_keys,
        "harvest_id",
        "inner",
    )
    target_sample = lookup(
        migrated, sample_keys.select("harvest_id"), "harvest_id", "inner"
    ).withColumn("target", values())
    target_summary = summarize(
        target_sample,
        ["harvest_id"],
        "count(*) AS copies",
        "any_value(target) AS target",
    )
    mismatch_rules = {
        "missing": "copies IS NULL",
        "repeated": "copies > 1",
        "changed": "source != target",
    }
    status = first_matching_rule(mismatch_rules, "equal").alias("status")
    return source_sample.join(target_summary, "harvest_id", "left").select(
        *sample_keys.columns, status
    )


def _column_profile_sql(column: ColumnSpec) -> str:
    name = column.name
    # Hash the values first because hll_sketch_agg supports few types and ignores empty strings.
    sketch_sql = (
        f"hll_sketch_agg(if({name} IS NULL, NULL, xxhash64({name})), {_SKETCH_BITS})"
    )
    return f"""named_struct(
        'column_name', '{name}',
        'row_count', count(*),
        'null_count', count(*) - count({name}),
        'max_length', {f"max(length({name}))" if column.type == TEXT else "CAST(NULL AS int)"},
        'distinct_estimate', hll_sketch_estimate({sketch_sql}))"""


def profile_columns(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Compute each column's null count, maximum string length and approximate distinct count.

    Uses a single scan and shuffles sketches rather than rows.
    """
    profiles = df.selectExpr(
        f"array({', '.join(map(_column_profile_sql, spec.columns))}) AS profiles"
    )
    return profiles.selectExpr(f"'{spec.name}' AS table_name", "inline(profiles)")


def profile_columns_approx(spark: SparkSession, source: Source) -> DataFrame:
    """Profile every column of the source and migrated harvests as a cheap initial check for data corruption."""
    return union_all(
        profile_columns(read_table(spark, source, spec), spec)
        for spec in (HARVESTS, MIGRATED_HARVESTS)
    )
