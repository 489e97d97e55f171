"""Validate applicants and create their member accounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grainbook.functions.checks import first_matching_rule
from grainbook.operators.frames import run_concurrently, summarize, union_all
from grainbook.operators.joins import lookup, materialize_for_join, prefilter_by_batch
from grainbook.operators.ordering import Ordering
from grainbook.plans.migration.screening import declared_faults
from grainbook.sources.schemas import ACCOUNT_COLUMNS, MEMBER_ACCOUNTS, MEMBER_UPDATES
from grainbook.sources.scratch import materialize
from grainbook.sources.store import TableStore
from grainbook.sources.tables import Source, read_tables

_IS_ENROLLED = "outcome = 'enrolled'"


def assess_applicants(
    applicants: DataFrame, accounts: DataFrame, prior_enrollments: DataFrame
) -> DataFrame:
    """Validate each applicant and add an ``outcome`` column.

    A member number is 'taken' if an existing account uses it, and a 'duplicate' if it was assigned to an earlier
    applicant, whether in this run or a previous one.
    """
    validated = applicants.withColumn(
        "fault", first_matching_rule(declared_faults(MEMBER_ACCOUNTS))
    )
    accounts = prefilter_by_batch(accounts, applicants, "member_number")
    member_numbers = union_all(
        [
            validated.filter("fault IS NULL").selectExpr(
                "member_number", "update_id", "NULL AS refusal"
            ),
            accounts.selectExpr(
                "member_number", "NULL AS update_id", "'taken' AS refusal"
            ),
            prior_enrollments.selectExpr(
                "member_number", "NULL AS update_id", "'duplicate' AS refusal"
            ),
        ]
    )
    by_number = summarize(
        member_numbers,
        ["member_number"],
        "min(update_id) AS first_id",
        "min(refusal) AS refusal",
    )
    return lookup(
        validated,
        materialize_for_join(by_number.filter("first_id IS NOT NULL")),
        "member_number",
    ).selectExpr(
        *applicants.columns,
        "coalesce(fault, refusal, if(update_id > first_id, 'duplicate', 'enrolled')) AS outcome",
    )


def _apply_intake_decisions(store: TableStore, intake_id: int) -> None:
    """Idempotently upsert an intake batch's enrolled applicants into the accounts and quarantine the rest."""
    accounts = store["member_accounts"]
    quarantine = store.quarantine("enrollments")
    decisions = store["enrollments"].read().filter(F.col("intake") == intake_id)
    timestamped = decisions.selectExpr(
        "*", "decided_at AS created_date", "decided_at AS modified_date"
    )
    label = f"intake-{accounts.load_number()}-{intake_id}"
    run_concurrently(
        store.spark,
        lambda: accounts.upsert(
            timestamped.filter(_IS_ENROLLED).select(*MEMBER_ACCOUNTS.names), label=label
        ),
        lambda: quarantine.append(
            decisions.filter(f"NOT {_IS_ENROLLED}").drop("member_id"), label
        ),
    )


def enroll_new_members(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Add applicants (extract rows without a member id) to ``member_accounts`` and return all enrollment decisions.

    Ids are assigned sequentially in ``update_id`` order, starting after the highest id in use. Applicants with missing
    or overlong values, or a member number already in use, are quarantined. Each run's decisions are logged as an
    intake batch before they are applied, so reruns keep the same ids and create no duplicate enrollments.
    """
    updates, snapshot = read_tables(spark, source, MEMBER_UPDATES, MEMBER_ACCOUNTS)
    store = TableStore(spark, target)
    store["member_accounts"].start_from(snapshot)
    enrollment_log = store["enrollments"]
    last_intake_id = enrollment_log.highest("intake")
    if last_intake_id:
        _apply_intake_decisions(store, last_intake_id)

    accounts = store["member_accounts"].read()
    enrolled = (
        enrollment_log.read().filter(_IS_ENROLLED)
        if last_intake_id
        else snapshot.limit(0)
    )
    ids_in_use = union_all(
        df.select("member_id") for df in (snapshot, updates, accounts, enrolled)
    )
    (max_member_id,) = ids_in_use.selectExpr("coalesce(max(member_id), 0)").first()

    applicants = enrollment_log.first_deliveries(
        updates.filter("member_id IS NULL AND NOT is_deleted")
    )
    applicants = applicants.select("update_id", *ACCOUNT_COLUMNS).fillna(
        MEMBER_ACCOUNTS.defaults
    )
    assessed = materialize(assess_applicants(applicants, accounts, enrolled))
    numbered = Ordering.of(assessed, "update_id").with_running_total(
        assessed, [], f"if({_IS_ENROLLED}, 1, 0)", "place"
    )
    intake_id = (last_intake_id or 0) + 1
    enrollment_log.append(
        numbered.selectExpr(
            *assessed.columns,
            f"if({_IS_ENROLLED}, {max_member_id} + place, NULL) AS member_id",
            f"{intake_id} AS intake",
            "localtimestamp() AS decided_at",
        )
    )
    if not assessed.isEmpty():
        _apply_intake_decisions(store, intake_id)
    return enrollment_log.read().select(
        "update_id", "member_number", "outcome", "member_id", "status"
    )
