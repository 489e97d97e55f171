"""Catalog of the tables that jobs maintain in the target directory."""

from pyspark.sql import SparkSession

from grainbook.sources.schemas import SOURCE_TABLES, TARGET_HARVESTS
from grainbook.sources.scratch import new_scratch_path
from grainbook.sources.stored import (
    KeyedTable,
    AppendOnlyTable,
    Partitioning,
    StoredTable,
    NonUniqueKeyedTable,
)

# Table name -> (table class, key columns).
TABLES: dict[str, tuple[type[StoredTable], tuple[str, ...]]] = {
    # Migrated tables and their quarantined rows.
    "crop_types": (StoredTable, ()),
    "crop_types_quarantine": (StoredTable, ()),
    "member_accounts": (KeyedTable, ("member_id",)),
    "member_accounts_quarantine": (StoredTable, ()),
    "farm_fields": (StoredTable, ()),
    "farm_fields_quarantine": (StoredTable, ()),
    "harvests": (KeyedTable, ("harvest_id",)),
    "harvests_quarantine": (StoredTable, ()),
    "commodity_prices": (AppendOnlyTable, ("price_id",)),
    "commodity_prices_quarantine": (AppendOnlyTable, ("price_id",)),
    "commodity_prices_progress": (AppendOnlyTable, ()),
    "fertilizer_stock": (StoredTable, ()),
    "fertilizer_stock_quarantine": (StoredTable, ()),
    **{f"{spec.name}_extract": (StoredTable, ()) for spec in SOURCE_TABLES},
    # Incremental sync, data repair and ingestion.
    "applied_harvest_changes": (KeyedTable, ("harvest_id",)),
    "migrated_harvests": (NonUniqueKeyedTable, ("harvest_id",)),
    "rolled_back_harvests": (StoredTable, ()),
    "unrecoverable_harvests": (StoredTable, ()),
    "harvest_export_lines": (AppendOnlyTable, ("line_id",)),
    "staged_harvests": (AppendOnlyTable, ("line_id",)),
    "staged_harvests_quarantine": (AppendOnlyTable, ("line_id",)),
    "standardized_harvests": (StoredTable, ()),
    "harvest_unit_review": (StoredTable, ()),
    "cutover_first_refusals": (StoredTable, ()),
    "cutover_member_updates": (StoredTable, ("member_id",)),
    "cutover_harvest_changes": (StoredTable, ("harvest_id",)),
    # Validation results.
    "migration_report": (StoredTable, ()),
    "database_report": (StoredTable, ()),
    "database_findings": (StoredTable, ()),
    "harvest_differences": (StoredTable, ()),
    # Members.
    "applied_member_updates": (AppendOnlyTable, ("update_id",)),
    "enrollments": (AppendOnlyTable, ("update_id",)),
    "enrollments_quarantine": (AppendOnlyTable, ("update_id",)),
    "member_status_history": (StoredTable, ()),
    # Payments.
    "settlements": (KeyedTable, ("member_id", "settlement_year")),
    "settlement_exceptions": (KeyedTable, ("member_id", "settlement_year")),
    "settlement_ledger": (AppendOnlyTable, ()),
    # Audit.
    "harvest_audit_log": (AppendOnlyTable, ("change_id",)),
    "snapshot_audit_log": (AppendOnlyTable, ()),
    "audit_history": (StoredTable, ()),
    "audit_history_quarantine": (StoredTable, ()),
    "audit_compliance_report": (StoredTable, ()),
    # Output and state tables of the streaming jobs.
    "harvest_replica": (KeyedTable, ("harvest_id",)),
    "price_board": (KeyedTable, ("crop_type_id", "market_name")),
    "field_productivity": (KeyedTable, ("field_id",)),
    "field_productivity_movements": (AppendOnlyTable, ("field_id",)),
    "field_productivity_harvests": (KeyedTable, ("harvest_id",)),
    "change_activity": (KeyedTable, ("window_start",)),
    "change_activity_changes": (AppendOnlyTable, ("change_id",)),
    "late_changes": (AppendOnlyTable, ("change_id",)),
    "edit_sessions": (KeyedTable, ("changed_by", "session_start")),
    "edit_sessions_changes": (AppendOnlyTable, ("change_id",)),
    "member_audit_log": (KeyedTable, ("update_id",)),
    "member_audit_updates": (AppendOnlyTable, ("member_id", "update_id")),
    "member_audit_latest": (KeyedTable, ("member_id",)),
    "change_verdicts": (AppendOnlyTable, ("change_id",)),
    "accepted_changes": (AppendOnlyTable, ("change_id",)),
    "accepted_changes_quarantine": (AppendOnlyTable, ("change_id",)),
    # Latest training run of each model.
    "models": (KeyedTable, ("name",)),
}

# Tracking table -> the table whose changes it records. A tracking table resets when its owner is fully reloaded.
_OWNER_TABLES = {
    "applied_harvest_changes": "harvests",
    "applied_member_updates": "member_accounts",
    "enrollments": "member_accounts",
    "enrollments_quarantine": "member_accounts",
    "commodity_prices_progress": "commodity_prices",
}

_PARTITIONINGS = {
    "harvests": Partitioning(
        "harvest_year",
        "year(harvest_date)",
        f"{TARGET_HARVESTS.ddl}, last_change_id bigint, harvest_year int",
    ),
    "settlements": Partitioning(
        "settlement_year",
        "settlement_year",
        """member_id bigint, settlement_year int, total_yield decimal(22,2), average_grade decimal(5,2),
        quality_multiplier decimal(5,3), top_crop_id bigint, price_per_bushel decimal(19,4),
        total_payment decimal(19,4), harvest_count bigint, bad_grades bigint, outcome string""",
    ),
}

# These tables are sorted by key and read with point lookups. Small Parquet pages improve data skipping.
_WRITE_OPTIONS = dict.fromkeys(
    (
        "field_productivity_movements",
        "field_productivity_harvests",
        "member_audit_updates",
        "member_audit_latest",
    ),
    {"parquet.page.row.count.limit": "256"},
)


class TableStore:
    """Catalog of the tables under a root directory, which defaults to a new scratch path for dry runs."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root or new_scratch_path(spark)).rstrip("/")
        self._opened: dict[str, StoredTable] = {}

    def __getitem__(self, name: str) -> StoredTable:
        path = f"{self.root}/{name}"
        if name in _OWNER_TABLES:
            path += f"/load-{self[_OWNER_TABLES[name]].load_number()}"
        if path not in self._opened:
            table_cls, key = TABLES[name]
            self._opened[path] = table_cls(
                self.spark,
                path,
                key,
                _PARTITIONINGS.get(name),
                **_WRITE_OPTIONS.get(name, {}),
            )
        return self._opened[path]

    def quarantine(self, name: str) -> StoredTable:
        """Return the quarantine table that holds the named table's rejected rows."""
        return self[f"{name}_quarantine"]

    def written_tables(self) -> list[StoredTable]:
        return [self[name] for name in TABLES if self[name].exists()]
