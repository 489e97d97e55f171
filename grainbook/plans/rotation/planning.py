"""Plan each field's crops several seasons ahead."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grainbook.operators.joins import lookup
from grainbook.plans.rotation.scoring import (
    ROTATION_CONTEXT_KEY,
    get_crops_with_prices,
    rotation_score_sql,
    get_field_contexts,
    total_score,
    with_rules,
)
from grainbook.sources.schemas import (
    COMMODITY_PRICES,
    CROP_TYPES,
    FARM_FIELDS,
    ROTATION_RULES,
)
from grainbook.sources.scratch import materialize
from grainbook.sources.tables import Source, read_tables

_EMPTY_STEPS = (
    "CAST(array() AS array<struct<crop_type_id: bigint, step_score: decimal(22,6)>>)"
)
_EMPTY_PLAN = f"named_struct('cost', CAST(0 AS decimal(24,6)), 'steps', {_EMPTY_STEPS})"
_STEP_SCORE = total_score(
    rotation_score_sql("offer.crop_type_id"), "offer.current_price"
)

# Per soil, collect each priced crop with its best subsequent plan. The array is bounded by the size of the catalogue.
_CANDIDATE_PLANS = "collect_list(if(plan IS NULL, NULL, struct(last_crop_id AS crop_type_id, current_price, plan)))"

# Cost is the negated score, so array_min selects the highest-scoring plan and breaks ties by lowest crop ids.
_BEST_PLAN = f"""array_min(transform(
    filter(offers, offer -> offer.crop_type_id != last_crop_id),
    offer -> named_struct(
        'cost', CAST(offer.plan.cost - {_STEP_SCORE} AS decimal(24,6)),
        'steps', array_prepend(
            offer.plan.steps, named_struct('crop_type_id', offer.crop_type_id, 'step_score', {_STEP_SCORE})))))"""


def rotation_multi_season_plan(
    spark: SparkSession, source: Source, *, seasons: int = 5
) -> DataFrame:
    """Find the sequence of priced crops with the highest total score for each field, returning one row per season.

    Steps are scored as in ``rotation_by_soil_rules``, and no crop repeats in consecutive seasons. A greedy choice may
    not be optimal, so this uses dynamic programming, working backwards from the last season: the best plan after a
    crop maximizes the next step's score plus that of the best remaining plan. This runs on one row per soil and crop.
    """
    fields, crops, prices, rules = read_tables(
        spark, source, FARM_FIELDS, CROP_TYPES, COMMODITY_PRICES, ROTATION_RULES
    )
    field_contexts = get_field_contexts(fields, rules)
    initial_contexts = field_contexts.select(*ROTATION_CONTEXT_KEY).distinct()
    priced_crops = get_crops_with_prices(crops, prices).filter(
        "current_price IS NOT NULL"
    )
    catalogue = priced_crops.agg(
        F.expr("collect_list(struct(crop_type_id AS last_crop_id, current_price))")
    ).scalar()
    subplans = (
        initial_contexts.select("soil").distinct().select("soil", F.inline(catalogue))
    )

    subplans = with_rules(subplans, rules, crops).withColumn(
        "plan", F.expr(_EMPTY_PLAN)
    )
    for _ in range(seasons - 1):
        subplans = subplans.withColumn(
            "offers", F.expr(f"{_CANDIDATE_PLANS} OVER (PARTITION BY soil)")
        )
        subplans = subplans.withColumn("plan", F.expr(_BEST_PLAN))
    first_season_candidates = subplans.groupBy("soil").agg(
        F.expr(f"{_CANDIDATE_PLANS} AS offers")
    )
    plans = (
        with_rules(initial_contexts, rules, crops)
        .join(first_season_candidates, "soil")
        .selectExpr(*ROTATION_CONTEXT_KEY, f"{_BEST_PLAN} AS plan")
    )
    return (
        lookup(field_contexts, materialize(plans), ROTATION_CONTEXT_KEY, "inner")
        .selectExpr(
            "field_id",
            "-plan.cost AS plan_score",
            "posexplode(plan.steps) AS (position, step)",
        )
        .selectExpr(
            "field_id",
            "position + 1 AS season",
            "step.crop_type_id",
            "step.step_score",
            "plan_score",
        )
    )
