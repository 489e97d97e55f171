"""Keep the settlement, exception and ledger tables consistent.

A member-year is provisional until it is closed or adjusted. After that its payment is binding: every change to it is
recorded in the ledger. A closed year has an ``outcome`` and is revalidated against the closing rules on every change.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grainbook.functions.checks import first_matching_rule
from grainbook.operators.frames import summarize
from grainbook.plans.settlement.rules import MEMBER_YEAR_KEY, SETTLEMENT_COLUMNS
from grainbook.sources.scratch import materialize
from grainbook.sources.store import TableStore

STORED_SETTLEMENT_COLUMNS = [
    *SETTLEMENT_COLUMNS,
    "harvest_count",
    "bad_grades",
    "outcome",
]
EXCEPTION_COLUMNS = [
    *MEMBER_YEAR_KEY,
    "harvest_count",
    "bad_grades",
    "total_yield",
    "outcome",
]

_EXCEPTION_CONDITIONS = {
    "no_harvests": "harvest_count = 0",
    "overflow": "TRY_CAST(total_yield AS decimal(12,2)) IS NULL",
    "bad_grade": "bad_grades > 0",
    "no_price": "price_per_bushel IS NULL",
    "payment_overflow": "total_payment IS NULL",
}


def mark_provisional(settlements: DataFrame) -> DataFrame:
    return settlements.withColumn("outcome", F.lit(None).cast("string"))


def closed(member_years: DataFrame, settlements: DataFrame) -> DataFrame:
    """Return these member-years' settlements with an ``outcome``. Payment is set to null unless it is 'paid'."""
    return (
        member_years.select(*MEMBER_YEAR_KEY)
        .join(settlements, MEMBER_YEAR_KEY, "left")
        .fillna({"harvest_count": 0, "bad_grades": 0})
        .withColumn("outcome", first_matching_rule(_EXCEPTION_CONDITIONS, "paid"))
        .withColumn(
            "total_payment", F.expr("if(outcome = 'paid', total_payment, NULL)")
        )
    )


def _as_struct(settlements: DataFrame, alias: str) -> DataFrame:
    return settlements.select(
        *MEMBER_YEAR_KEY,
        F.struct(*STORED_SETTLEMENT_COLUMNS[len(MEMBER_YEAR_KEY) :]).alias(alias),
    )


class SettlementTables:
    """A target's settlement, ledger and exception tables. Input settlements must have ``STORED_SETTLEMENT_COLUMNS``."""

    def __init__(self, store: TableStore):
        self.settlements = store["settlements"]
        self.ledger = store["settlement_ledger"]
        self.exceptions = store["settlement_exceptions"]

    def replace_provisional(self, new_settlements: DataFrame) -> DataFrame:
        """Overwrite the provisional member-years, preserving the binding ones, and return ``new_settlements``."""
        if not self.settlements.exists():
            return self.settlements.replace(new_settlements)
        new_settlements = materialize(new_settlements)
        stored = self.settlements.read()
        ledger_keys = self.ledger.read_or_empty(stored).select(*MEMBER_YEAR_KEY)
        binding_keys = materialize(
            stored.filter("outcome IS NOT NULL")
            .select(*MEMBER_YEAR_KEY)
            .union(ledger_keys)
            .distinct()
        )
        binding_settlements = stored.join(binding_keys, MEMBER_YEAR_KEY, "left_semi")
        self.settlements.replace(
            binding_settlements.unionByName(
                new_settlements.join(binding_keys, MEMBER_YEAR_KEY, "left_anti")
            )
        )
        return new_settlements

    def close(self, closed_settlements: DataFrame, scope_filter: Column) -> None:
        """Replace all stored member-years matching ``scope_filter`` with the settlements returned by ``closed``."""
        self._post(
            self._compared(closed_settlements, scope_filter),
            scope_filter,
            "year_close",
            "old.outcome IS NOT NULL OR revision IS NOT NULL",
        )

    def adjust(self, before: DataFrame, after: DataFrame) -> None:
        """Update the stored member-years, and any others that differ between ``before`` and ``after``."""
        self.settlements.start_from(before)
        closed_settlements = self.settlements.read().filter("outcome IS NOT NULL")
        new_settlements = closed(closed_settlements, after).unionByName(
            after.join(closed_settlements, MEMBER_YEAR_KEY, "left_anti")
        )
        comparison = (
            self._compared(new_settlements, F.lit(True))
            .join(_as_struct(before, "first"), MEMBER_YEAR_KEY, "full")
            .withColumn(
                "old", F.expr("coalesce(old, if(revision IS NULL, first, NULL))")
            )
        )
        self._post(comparison, F.lit(True), "adjustment", "true")

    def _compared(self, new_settlements: DataFrame, scope_filter: Column) -> DataFrame:
        """Join each member-year's stored (``old``) and incoming (``new``) settlements with its latest ledger entry.

        The ledger entry supplies the ``revision`` and its payment (``booked``).
        """
        ledger_template = new_settlements.selectExpr(
            *MEMBER_YEAR_KEY, "0 AS revision", "total_payment AS new_payment"
        )
        latest_entries = summarize(
            self.ledger.read_or_empty(ledger_template, scope_filter),
            MEMBER_YEAR_KEY,
            "max(revision) AS revision",
            "max_by(new_payment, revision) AS booked",
        )
        stored = _as_struct(
            self.settlements.read_or_empty(new_settlements, scope_filter), "old"
        )
        return stored.join(
            _as_struct(new_settlements, "new"), MEMBER_YEAR_KEY, "full"
        ).join(latest_entries, MEMBER_YEAR_KEY, "full")

    def _post(
        self,
        comparison: DataFrame,
        scope_filter: Column,
        reason: str,
        is_binding_sql: str,
    ) -> None:
        """Append payment changes to the ledger, then upsert the settlements and refresh the exceptions.

        The ledger is written first and determines what is still outstanding, so an interrupted or repeated run cannot
        post an amount twice.
        """
        payments = comparison.selectExpr(
            "*",
            "if(revision IS NULL, old.total_payment, booked) AS old_payment",
            "new.total_payment AS new_payment",
        )
        changes = materialize(
            payments.filter(
                "old IS DISTINCT FROM new OR old_payment IS DISTINCT FROM new_payment"
            )
        )
        ledger_entries = changes.filter(
            f"old_payment IS DISTINCT FROM new_payment AND ({is_binding_sql})"
        ).selectExpr(
            *MEMBER_YEAR_KEY,
            "coalesce(revision, 0) + 1 AS revision",
            "old_payment",
            "new_payment",
            "coalesce(new_payment, 0) - coalesce(old_payment, 0) AS adjustment",
            f"'{reason}' AS reason",
            "localtimestamp() AS booked_at",
        )
        self.ledger.append(ledger_entries)
        self.settlements.upsert(
            changes.selectExpr(*MEMBER_YEAR_KEY, "new.*", "new IS NULL AS gone"),
            delete_if="gone",
        )
        unpaid = (
            self.settlements.read(scope_filter)
            .filter("outcome != 'paid'")
            .select(*EXCEPTION_COLUMNS)
        )
        self.exceptions.exchange(
            self.exceptions.read_or_empty(unpaid, scope_filter), unpaid
        )
