"""Build the SCD Type 2 history of member statuses."""

from pyspark.sql import DataFrame, SparkSession

from grainbook.operators.latest import latest_per_key
from grainbook.operators.ordering import Ordering
from grainbook.sources.schemas import MEMBER_ACCOUNTS, MEMBER_UPDATES
from grainbook.sources.store import TableStore
from grainbook.sources.tables import Source, read_tables

_VALID_FROM = (
    "coalesce(modified_date, TIMESTAMP_NTZ '1900-01-01 00:00:00') AS valid_from"
)
_NORMALIZED_STATUS = (
    f"lower(trim(coalesce(status, '{MEMBER_ACCOUNTS.defaults['status']}')))"
)


def member_status_history(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Build each member's status periods from their account and updates, and overwrite ``member_status_history``.

    Statuses are trimmed and lowercased, and deletes get the status 'deleted'. A null ``modified_date`` defaults to
    1900-01-01. Timestamp ties are broken by the highest ``update_id``. Periods have no gaps or overlaps.
    """
    accounts, updates = read_tables(spark, source, MEMBER_ACCOUNTS, MEMBER_UPDATES)
    versions = accounts.selectExpr(
        "member_id", _VALID_FROM, "NULL AS update_id", f"{_NORMALIZED_STATUS} AS status"
    ).unionByName(
        updates.filter("member_id IS NOT NULL").selectExpr(
            "member_id",
            _VALID_FROM,
            "update_id",
            f"if(is_deleted, 'deleted', {_NORMALIZED_STATUS}) AS status",
        )
    )
    time_order = Ordering.of(versions, "valid_from")
    deduplicated = latest_per_key(
        versions, ["member_id", "valid_from"], "struct(update_id)"
    ).drop("update_id")
    status_changes = time_order.with_previous(
        deduplicated, ["member_id"], "status", "before"
    ).filter("before IS DISTINCT FROM status")
    periods = time_order.with_next(
        status_changes.drop("before"), ["member_id"], "valid_from", "valid_to"
    )
    return TableStore(spark, target)["member_status_history"].replace(
        periods.selectExpr(
            "member_id",
            "valid_from",
            "valid_to",
            "status",
            "valid_to IS NULL AS is_current",
        )
    )
