"""Detect accounts that may belong to the same person."""

from pyspark.sql import DataFrame, SparkSession

from grainbook.operators.components import connected_components
from grainbook.operators.frames import summarize
from grainbook.operators.joins import lookup, materialize_for_join
from grainbook.sources.schemas import MEMBER_ACCOUNTS
from grainbook.sources.scratch import materialize
from grainbook.sources.tables import Source, read_table

_CONTACT_KEY = ["kind", "contact"]


def build_contact_edges(accounts: DataFrame) -> DataFrame:
    """Build edges ``(a, b)`` from each account to the lowest member id with the same email or phone.

    This gives the same connected components as linking all pairs, with n - 1 edges for a contact shared by n accounts.
    """
    email_and_phone = (
        "array(lower(trim(email)), regexp_replace(phone_number, '[^0-9]', ''))"
    )
    exploded = accounts.selectExpr(
        "member_id", f"posexplode({email_and_phone}) AS (kind, contact)"
    )
    contacts = exploded.filter("contact != ''")
    contact_stats = summarize(
        contacts, _CONTACT_KEY, "min(member_id) AS lowest_id", "count(*) AS accounts"
    )
    shared_contacts = lookup(
        contacts,
        materialize_for_join(contact_stats.filter("accounts > 1")),
        _CONTACT_KEY,
        "inner",
    )
    return shared_contacts.filter("member_id != lowest_id").selectExpr(
        "member_id AS a", "lowest_id AS b"
    )


def member_duplicate_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group accounts that share an email or phone, directly or transitively, for review before migration.

    Emails are trimmed and lowercased, and phone numbers are stripped of non-digits. The group id is the lowest
    member id in the group, and an unmatched account forms its own group.
    """
    accounts = read_table(spark, source, MEMBER_ACCOUNTS)
    components = materialize(
        connected_components(build_contact_edges(accounts)).withColumnRenamed(
            "vertex", "member_id"
        )
    )
    groups = summarize(
        components,
        ["component"],
        "min(member_id) AS group_id",
        "count(*) AS group_size",
    )
    return (
        accounts.select("member_id")
        .join(
            lookup(components, materialize_for_join(groups), "component"),
            "member_id",
            "left",
        )
        .selectExpr(
            "member_id",
            "coalesce(group_id, member_id) AS group_id",
            "coalesce(group_size, 1) AS group_size",
        )
    )
