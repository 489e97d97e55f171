"""Recommend each field's next crop."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grainbook.operators.frames import summarize
from grainbook.operators.joins import lookup, materialize_for_join
from grainbook.plans.rotation.scoring import (
    ROTATION_CONTEXT_KEY,
    default_score_sql,
    get_crops_with_prices,
    rotation_score_sql,
    matching_rule_sql,
    get_field_contexts,
    total_score,
    with_rules,
)
from grainbook.sources.schemas import (
    COMMODITY_PRICES,
    CROP_TYPES,
    FARM_FIELDS,
    HARVESTS,
    ROTATION_RULES,
)
from grainbook.sources.tables import Source, read_tables


def with_highest_priced_other_crop(
    df: DataFrame, output_column: str, crops_with_prices: DataFrame, price_order: Column
) -> DataFrame:
    """Add the top crop by ``price_order`` other than the row's ``current_crop_id``, and drop rows without one.

    All candidates share the same default score, so they are ranked by price alone and only the top two are needed.
    """
    top_crops = (
        crops_with_prices.orderBy(price_order, "crop_type_id")
        .limit(2)
        .select(F.struct("crop_type_id", "crop_name", "current_price").alias("crop"))
    )
    crop_schema = top_crops.schema["crop"].dataType
    best_crop = F.lit(None).cast(crop_schema)
    for (crop,) in reversed(top_crops.collect()):
        is_other_crop = F.col("current_crop_id") != crop.crop_type_id
        best_crop = F.when(
            is_other_crop, F.struct(*map(F.lit, crop)).cast(crop_schema)
        ).otherwise(best_crop)
    return df.withColumn(output_column, best_crop).filter(
        f"{output_column} IS NOT NULL"
    )


def rotation_recommendation(
    spark: SparkSession, source: Source, *, field_ids: Sequence[int] | None = None
) -> DataFrame:
    """Recommend the next crop for all fields, or only ``field_ids``, based on the last crop and the latest prices.

    Every crop except the current one is a candidate. Crops without a price rank last, and ties are broken by lowest
    id. Fields without a current crop are excluded. The fields table is neither joined nor shuffled.
    """
    fields, crops, prices = read_tables(
        spark, source, FARM_FIELDS, CROP_TYPES, COMMODITY_PRICES
    )
    if field_ids is not None:
        fields = fields.filter(F.col("field_id").isin(list(field_ids)))
    recommendations = with_highest_priced_other_crop(
        fields,
        "advice",
        get_crops_with_prices(crops, prices),
        F.desc_nulls_last("current_price"),
    )
    score_sql = default_score_sql("current_crop_id")
    return recommendations.selectExpr(
        "field_id",
        "advice.crop_type_id",
        "advice.crop_name",
        f"{score_sql} AS rotation_score",
        "advice.current_price",
        f"{total_score(score_sql, 'advice.current_price')} AS total_score",
    )


def _rank_candidates(
    field_contexts: DataFrame, crops: DataFrame, prices: DataFrame, rules: DataFrame
) -> DataFrame:
    """Return each rotation context's ``candidates``, sorted best first. Contexts without candidates are dropped."""
    # The array is bounded by the size of the crop catalogue, which doesn't grow with data volume.
    catalogue = (
        get_crops_with_prices(crops, prices)
        .agg(F.expr("collect_list(struct(crop_type_id, current_price))"))
        .scalar()
    )
    score_sql = rotation_score_sql("crop.crop_type_id")
    candidates_sql = f"""transform(
        filter(catalogue, crop -> crop.crop_type_id != last_crop_id),
        crop -> struct(
            crop.current_price IS NULL AS is_unpriced,
            -{total_score(score_sql, "crop.current_price")} AS shortfall,
            crop.crop_type_id AS crop_type_id,
            {matching_rule_sql("crop.crop_type_id")}.rule_id AS rule_id,
            {score_sql} AS rotation_score,
            crop.current_price AS current_price))"""
    ranked = (
        with_rules(
            field_contexts.select(*ROTATION_CONTEXT_KEY).distinct(), rules, crops
        )
        .withColumn("catalogue", catalogue)
        .selectExpr(
            *ROTATION_CONTEXT_KEY, f"sort_array({candidates_sql}) AS candidates"
        )
    )
    return materialize_for_join(ranked).filter("size(candidates) > 0")


def rotation_by_soil_rules(spark: SparkSession, source: Source) -> DataFrame:
    """Recommend each field's next crop using the agronomists' scores for its last crop and soil.

    Soil-specific rules take precedence over general rules, and later rules over earlier ones. If no rule matches, the
    default score applies, so an empty rules table gives the same recommendations as ``rotation_recommendation``.
    """
    fields, crops, prices, rules = read_tables(
        spark, source, FARM_FIELDS, CROP_TYPES, COMMODITY_PRICES, ROTATION_RULES
    )
    field_contexts = get_field_contexts(fields, rules)
    recommendations = _rank_candidates(field_contexts, crops, prices, rules).selectExpr(
        *ROTATION_CONTEXT_KEY, "candidates[0] AS best"
    )
    return lookup(
        field_contexts, recommendations, ROTATION_CONTEXT_KEY, "inner"
    ).selectExpr(
        "field_id",
        "best.crop_type_id",
        "best.rule_id",
        "best.rotation_score",
        "best.current_price",
        "-best.shortfall AS total_score",
    )


def rotation_by_crop_history(
    spark: SparkSession,
    source: Source,
    *,
    year: int = 2025,
    rest_years: int = 3,
    field_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Recommend each field's crop for ``year`` using the soil rules, skipping recently grown crops.

    A crop is rested if it was not harvested on the field in the previous ``rest_years`` years. Priced crops still rank
    first; if none of them is rested, the top-ranked one is the fallback. ``passed_over_crop_id`` is the crop that
    ``rotation_by_soil_rules`` recommends, or null if the recommendation is the same.
    """
    fields, harvests, crops, prices, rules = read_tables(
        spark,
        source,
        FARM_FIELDS,
        HARVESTS,
        CROP_TYPES,
        COMMODITY_PRICES,
        ROTATION_RULES,
    )
    if field_ids is not None:
        fields, harvests = (
            df.filter(F.col("field_id").isin(list(field_ids)))
            for df in (fields, harvests)
        )
    prior_harvests = harvests.filter(f"harvest_date < DATE '{year:04d}-01-01'")
    # Exclude unknown crops so that each field's history map is bounded by the size of the catalogue.
    known_crop_harvests = lookup(
        prior_harvests, crops.select("crop_type_id"), "crop_type_id", "inner"
    )
    crop_histories = summarize(
        summarize(
            known_crop_harvests,
            ["field_id", "crop_type_id"],
            "year(max(harvest_date)) AS last_year",
        ),
        ["field_id"],
        "map_from_entries(collect_list(struct(crop_type_id, last_year))) AS history",
    )

    def is_rested_sql(crop: str) -> str:
        return f"(try_element_at(history, {crop}.crop_type_id) >= {year - rest_years:d}) IS NOT TRUE"

    rested_candidates_sql = f"filter(candidates, crop -> crop.is_unpriced = candidates[0].is_unpriced AND {is_rested_sql('crop')})"
    field_contexts = get_field_contexts(fields, rules)
    candidates = _rank_candidates(field_contexts, crops, prices, rules)
    return (
        lookup(
            field_contexts.join(crop_histories, "field_id", "left"),
            candidates,
            ROTATION_CONTEXT_KEY,
            "inner",
        )
        .selectExpr(
            "*", f"coalesce(get({rested_candidates_sql}, 0), candidates[0]) AS best"
        )
        .selectExpr(
            "field_id",
            "best.crop_type_id",
            "best.rotation_score",
            "best.current_price",
            "-best.shortfall AS total_score",
            "try_element_at(history, best.crop_type_id) AS last_grown_year",
            f"{is_rested_sql('best')} AS is_rested",
            "nullif(candidates[0].crop_type_id, best.crop_type_id) AS passed_over_crop_id",
        )
    )
