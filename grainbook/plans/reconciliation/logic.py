"""Compare business logic results before and after the migration."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grainbook.functions.checks import first_matching_rule, pass_or_fail
from grainbook.functions.units import bushels
from grainbook.operators.frames import summarize
from grainbook.plans.audit.entries import with_trigger_fired
from grainbook.plans.production.productivity import owned_fields
from grainbook.plans.reconciliation.pairing import union_source_and_target
from grainbook.plans.rotation.advice import with_highest_priced_other_crop
from grainbook.plans.rotation.scoring import get_crops_with_prices
from grainbook.plans.settlement.rules import (
    MEMBER_YEAR_KEY,
    aggregate_field_deliveries,
    compute_settlements,
    get_settlement_prices,
    compare_settlements,
)
from grainbook.sources.schemas import (
    COMMODITY_PRICES,
    CROP_TYPES,
    FARM_FIELDS,
    HARVEST_CHANGES,
    HARVESTS,
    MEMBER_ACCOUNTS,
    MIGRATED_HARVESTS,
)
from grainbook.sources.scratch import materialize
from grainbook.sources.tables import Source, read_table, read_tables

_SIDE_FILTERS = {"source": "is_source", "target": "NOT is_source"}


def reconcile_productivity(spark: SparkSession, source: Source) -> DataFrame:
    """List the fields whose yield, harvest count or last harvest in the productivity view differs after migration."""
    harvests, migrated, fields, members = read_tables(
        spark, source, HARVESTS, MIGRATED_HARVESTS, FARM_FIELDS, MEMBER_ACCOUNTS
    )
    agg_templates = {
        "yield": "CAST(sum(yield_bushels) FILTER (WHERE {}) AS decimal(22,2))",
        "count": "count_if({})",
        "last_date": "max(harvest_date) FILTER (WHERE {})",
    }
    comparison = summarize(
        union_source_and_target(
            harvests.withColumn("yield_bushels", bushels()), migrated
        ),
        ["field_id"],
        *(
            f"{sql.format(condition)} AS {side}_{metric}"
            for metric, sql in agg_templates.items()
            for side, condition in _SIDE_FILTERS.items()
        ),
    )
    mismatches = comparison.filter(
        " OR ".join(
            f"source_{metric} IS DISTINCT FROM target_{metric}"
            for metric in agg_templates
        )
    )
    return mismatches.join(owned_fields(fields, members).select("field_id"), "field_id")


def reconcile_settlement(spark: SparkSession, source: Source) -> DataFrame:
    """List the member-years whose payment differs after migration, with the first matching cause.

    Target payments use the stored yields and exclude rows with a null field, crop or date.
    """
    harvests, migrated, fields, prices = read_tables(
        spark, source, HARVESTS, MIGRATED_HARVESTS, FARM_FIELDS, COMMODITY_PRICES
    )
    year_end_prices = get_settlement_prices(prices)
    payable_migrated = migrated.dropna(
        subset=["field_id", "crop_type_id", "harvest_date"]
    )
    comparison = compare_settlements(
        *(
            compute_settlements(aggregate_field_deliveries(df, fields), year_end_prices)
            for df in (harvests, payable_migrated)
        )
    )
    cause_conditions = {
        "source_only": "new IS NULL",
        "target_only": "old IS NULL",
        "top_crop": "old.top_crop_id != new.top_crop_id",
        "multiplier": "old.quality_multiplier != new.quality_multiplier",
    }
    return comparison.filter(
        "old IS NULL OR new IS NULL OR old.total_payment IS DISTINCT FROM new.total_payment"
    ).select(
        *MEMBER_YEAR_KEY,
        F.expr("old.total_payment AS source_payment"),
        F.expr("new.total_payment AS target_payment"),
        "difference",
        first_matching_rule(cause_conditions, "yield").alias("cause"),
    )


def reconcile_rotation(spark: SparkSession, source: Source) -> DataFrame:
    """Report, per current crop, whether a literal port of the rotation procedure would change the recommendation.

    In descending order the source database sorts nulls last and the target sorts them first, so a crop without a
    price would rank highest in the target.
    """
    fields, crops, prices = read_tables(
        spark, source, FARM_FIELDS, CROP_TYPES, COMMODITY_PRICES
    )
    crops_with_prices = materialize(get_crops_with_prices(crops, prices))
    recommendations = summarize(fields, ["current_crop_id"], "count(*) AS field_count")
    recommendations = with_highest_priced_other_crop(
        recommendations, "source", crops_with_prices, F.desc_nulls_last("current_price")
    )
    recommendations = with_highest_priced_other_crop(
        recommendations,
        "target",
        crops_with_prices,
        F.desc_nulls_first("current_price"),
    )
    return recommendations.selectExpr(
        "current_crop_id",
        "field_count",
        "source.crop_type_id AS source_crop_id",
        "target.crop_type_id AS target_crop_id",
    ).withColumn("status", pass_or_fail("source_crop_id = target_crop_id"))


def reconcile_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Compare entry counts from the legacy audit trigger and its replacement job, per day and login.

    The trigger misses delete-only statements. ``unlogged_bushels`` is the harvest volume those statements removed
    without an audit entry.
    """
    changes = with_trigger_fired(
        read_table(spark, source, HARVEST_CHANGES)
    ).dropDuplicates(["change_id"])
    return summarize(
        changes.withColumn("removed", bushels("old_quantity", "old_unit_type")),
        ["CAST(changed_at AS date) AS change_day", "changed_by"],
        "count_if(trigger_fired) AS source_entries",
        "count(*) AS target_entries",
        """CAST(coalesce(sum(removed) FILTER (WHERE NOT trigger_fired AND old_field_id IS NOT NULL), 0)
            AS decimal(22,2)) AS unlogged_bushels""",
    ).withColumn("status", pass_or_fail("source_entries = target_entries"))
