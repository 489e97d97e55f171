"""Score the candidates for a field's next crop.

The total score is a weighted sum of a crop's rotation score (how well it follows the last crop) and its current price.
Recommendations depend only on a field's rotation context (its last crop and, optionally, its soil), so they are
computed once per context and then joined back to the fields.
"""

from pyspark.sql import DataFrame

from grainbook.operators.frames import summarize
from grainbook.operators.joins import lookup, materialize_for_join
from grainbook.plans.prices.quotes import get_current_prices

# Default rotation scores by last crop id, and the weights of rotation score and price in the total score.
SCORE_AFTER_CROP = {1: 10, 2: 5}
SCORE_AFTER_OTHER_CROPS = 7
ROTATION_WEIGHT = "0.6"
PRICE_WEIGHT = "0.04"

ROTATION_CONTEXT_KEY = ["last_crop_id", "soil"]


def default_score_sql(last_crop: str = "last_crop_id") -> str:
    """Build SQL for the default rotation score of any crop following ``last_crop``, used when no rule matches."""
    when_clauses = " ".join(
        f"WHEN {crop_id} THEN {score}" for crop_id, score in SCORE_AFTER_CROP.items()
    )
    return f"CASE {last_crop} {when_clauses} ELSE {SCORE_AFTER_OTHER_CROPS} END"


def total_score(rotation_score: str, price: str) -> str:
    """Build SQL for the total score as an exact decimal, which is null if the price is null."""
    return f"CAST({rotation_score} * {ROTATION_WEIGHT} + {price} * {PRICE_WEIGHT} AS decimal(22,6))"


def rotation_score_sql(next_crop: str) -> str:
    """Build SQL for a crop's rotation score. Requires the columns added by ``with_rules``."""
    return f"coalesce({matching_rule_sql(next_crop)}.score, {default_score_sql()})"


def matching_rule_sql(next_crop: str) -> str:
    """Build SQL for a crop's soil-specific rule, falling back to its general rule, or null if neither exists.

    Requires the columns added by ``with_rules``.
    """
    return f"coalesce(try_element_at(soil_rules, {next_crop}), try_element_at(general_rules, {next_crop}))"


def get_crops_with_prices(crops: DataFrame, prices: DataFrame) -> DataFrame:
    """Return the crop catalogue with each crop's current price, which is null if it was never quoted."""
    crop_names = crops.selectExpr("crop_type_id", "name AS crop_name")
    return crop_names.join(
        get_current_prices(prices).drop("price_date"), "crop_type_id", "left"
    )


def with_soil_key(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Replace ``soil_type`` with the join key ``soil``. Soil types that appear in no rule share a single key.

    This bounds the key's cardinality by the rules, however many soil type spellings the fields contain.
    """
    soil_keys = summarize(
        rules.filter("soil_type IS NOT NULL"),
        ["soil_type"],
        "min(rule_id) AS first_rule_id",
    )
    keyed_rows = lookup(df, materialize_for_join(soil_keys), "soil_type").selectExpr(
        "*", "struct(first_rule_id) AS soil"
    )
    return keyed_rows.drop("soil_type", "first_rule_id")


def get_field_contexts(fields: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the rotation context (last crop and soil key) of each field that has a current crop."""
    planted_fields = fields.filter("current_crop_id IS NOT NULL")
    return with_soil_key(
        planted_fields.selectExpr(
            "field_id", "current_crop_id AS last_crop_id", "soil_type"
        ),
        rules,
    )


def with_rules(contexts: DataFrame, rules: DataFrame, crops: DataFrame) -> DataFrame:
    """Add the latest applicable rules as maps keyed by next crop id, with at most one entry per catalogue crop."""
    known_crop_rules = rules.join(
        crops.selectExpr("crop_type_id AS next_crop_id"), "next_crop_id", "left_semi"
    )
    latest_rules = summarize(
        with_soil_key(known_crop_rules, rules),
        [*ROTATION_CONTEXT_KEY, "next_crop_id"],
        "max(struct(rule_id, score)) AS rule",
    )
    rule_maps = summarize(
        latest_rules,
        ROTATION_CONTEXT_KEY,
        "map_from_entries(collect_list(struct(next_crop_id, rule))) AS soil_rules",
    )
    general_rule_maps = rule_maps.filter("soil.first_rule_id IS NULL").selectExpr(
        "last_crop_id", "soil_rules AS general_rules"
    )
    return contexts.join(rule_maps, ROTATION_CONTEXT_KEY, "left").join(
        general_rule_maps, "last_crop_id", "left"
    )
