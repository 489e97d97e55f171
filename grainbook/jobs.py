"""Registry of all jobs that run on a source directory, keyed by name."""

from grainbook.plans.audit.entries import harvest_audit, harvest_snapshot_audit
from grainbook.plans.audit.legacy import (
    audit_column_changes,
    audit_compliance_report,
    migrate_audit_log,
)
from grainbook.plans.forecasting.grades import grade_estimate
from grainbook.plans.forecasting.prices import price_forecast
from grainbook.plans.forecasting.yields import yield_forecast
from grainbook.plans.inventory.stock import reorder_alerts, stock_expiry_value
from grainbook.plans.land.boundaries import field_boundary_acreage, field_overlaps
from grainbook.plans.members.activity import active_members_approx
from grainbook.plans.members.duplicates import member_duplicate_groups
from grainbook.plans.members.enrollment import enroll_new_members
from grainbook.plans.members.history import member_status_history
from grainbook.plans.members.segments import member_segments
from grainbook.plans.members.sync import sync_member_accounts
from grainbook.plans.migration.catch_up import apply_harvest_changes
from grainbook.plans.migration.cutover import cutover_database
from grainbook.plans.migration.database import identity_reseed, migrate_database
from grainbook.plans.migration.depot_files import (
    load_harvest_export,
    load_harvest_files,
)
from grainbook.plans.migration.recovery import (
    repair_migrated_harvests,
    rollback_harvests,
)
from grainbook.plans.migration.tables import (
    migrate_commodity_prices,
    migrate_crop_types,
    migrate_fertilizer_stock,
    migrate_fields,
    migrate_harvests,
    migrate_member_accounts,
)
from grainbook.plans.prices.quotes import current_crop_prices, year_end_prices
from grainbook.plans.prices.trends import price_correlation, price_moving_average
from grainbook.plans.prices.valuation import harvest_market_value
from grainbook.plans.production.conversions import (
    collation_impact,
    convert_yield_units,
    yield_by_crop_factor,
)
from grainbook.plans.production.grading import grade_percentiles_approx
from grainbook.plans.production.plausibility import (
    duplicate_harvests,
    planting_season_check,
    yield_outliers,
)
from grainbook.plans.production.productivity import field_productivity
from grainbook.plans.production.reports import (
    field_crop_history,
    production_rollup,
    top_fields_by_crop,
)
from grainbook.plans.production.unit_names import standardize_harvest_units
from grainbook.plans.reconciliation.data import (
    reconcile_checksums,
    reconcile_columns,
    reconcile_rows,
    reconcile_totals,
)
from grainbook.plans.reconciliation.database import reconcile_database
from grainbook.plans.reconciliation.logic import (
    reconcile_audit,
    reconcile_productivity,
    reconcile_rotation,
    reconcile_settlement,
)
from grainbook.plans.rotation.advice import (
    rotation_by_crop_history,
    rotation_by_soil_rules,
    rotation_recommendation,
)
from grainbook.plans.rotation.planning import rotation_multi_season_plan
from grainbook.plans.settlement.payments import (
    member_settlement,
    settlement_adjustments,
    settlement_year_close,
)
from grainbook.plans.settlement.statements import (
    member_top_crop,
    settlement_by_crop,
    settlement_pro_rata,
)
from grainbook.plans.validation.acceptance import validate_migration
from grainbook.plans.validation.content import (
    profile_columns_approx,
    validate_computed_yield,
    validate_sampled_rows,
    validate_view_sample,
)
from grainbook.plans.validation.history import (
    validate_audit_coverage,
    validate_change_chain,
)
from grainbook.plans.validation.indexes import index_effectiveness
from grainbook.plans.validation.structure import (
    validate_constraints,
    validate_foreign_keys,
    validate_row_counts,
    validate_schema,
)
from grainbook.streaming.activity import change_activity_stream
from grainbook.streaming.harvests import (
    harvest_audit_stream,
    harvest_integrity_stream,
    replicate_harvests_stream,
)
from grainbook.streaming.members import member_audit_stream
from grainbook.streaming.prices import latest_prices_stream
from grainbook.streaming.productivity import field_productivity_stream
from grainbook.streaming.sessions import edit_sessions_stream

JOBS = {
    job.__name__: job
    for job in (
        field_productivity,
        convert_yield_units,
        yield_by_crop_factor,
        collation_impact,
        standardize_harvest_units,
        grade_percentiles_approx,
        duplicate_harvests,
        yield_outliers,
        planting_season_check,
        production_rollup,
        top_fields_by_crop,
        field_crop_history,
        member_settlement,
        settlement_year_close,
        settlement_adjustments,
        settlement_by_crop,
        settlement_pro_rata,
        member_top_crop,
        rotation_recommendation,
        rotation_by_soil_rules,
        rotation_by_crop_history,
        rotation_multi_season_plan,
        year_end_prices,
        current_crop_prices,
        price_moving_average,
        price_correlation,
        harvest_market_value,
        reorder_alerts,
        stock_expiry_value,
        field_boundary_acreage,
        field_overlaps,
        active_members_approx,
        member_duplicate_groups,
        enroll_new_members,
        member_status_history,
        member_segments,
        sync_member_accounts,
        harvest_audit,
        harvest_snapshot_audit,
        migrate_audit_log,
        audit_column_changes,
        audit_compliance_report,
        apply_harvest_changes,
        migrate_database,
        cutover_database,
        identity_reseed,
        load_harvest_export,
        load_harvest_files,
        repair_migrated_harvests,
        rollback_harvests,
        migrate_crop_types,
        migrate_fertilizer_stock,
        migrate_member_accounts,
        migrate_fields,
        migrate_harvests,
        migrate_commodity_prices,
        validate_migration,
        validate_computed_yield,
        validate_view_sample,
        validate_sampled_rows,
        profile_columns_approx,
        validate_audit_coverage,
        validate_change_chain,
        index_effectiveness,
        validate_row_counts,
        validate_foreign_keys,
        validate_constraints,
        validate_schema,
        reconcile_totals,
        reconcile_checksums,
        reconcile_rows,
        reconcile_columns,
        reconcile_productivity,
        reconcile_settlement,
        reconcile_rotation,
        reconcile_audit,
        reconcile_database,
        grade_estimate,
        price_forecast,
        yield_forecast,
        field_productivity_stream,
        change_activity_stream,
        harvest_audit_stream,
        replicate_harvests_stream,
        harvest_integrity_stream,
        member_audit_stream,
        latest_prices_stream,
        edit_sessions_stream,
    )
}
