"""Tests for per-file schema validation and for reading tables from outside the source directory."""

from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from grainbook.plans.migration.tables import migrate_harvests
from grainbook.plans.production.conversions import collation_impact
from grainbook.plans.production.unit_names import standardize_harvest_units
from grainbook.plans.settlement.payments import (
    member_settlement,
    settlement_adjustments,
)
from grainbook.sources import footers
from grainbook.sources.schemas import HARVESTS
from grainbook.sources.tables import Inputs, SchemaMismatch, read_table
from grainbook.streaming.harvests import harvest_audit_stream
from tests.support.compare import collect_tuples
from tests.support.sources import (
    Source,
    to_arrow_table,
    make_change,
    crop,
    make_field,
    make_harvest,
    load,
    quote,
)
from tests.support.stops import run_with_injected_failures


@pytest.fixture
def source(tmp_path) -> Source:
    return Source(tmp_path / "a source, 100% [odd]+")


@pytest.fixture(params=["few files", "many files"])
def any_number_of_files(request, monkeypatch) -> None:
    """Cover both footer-reading paths. With many files, Spark tasks must read all the Parquet footers."""
    if request.param == "many files":
        monkeypatch.setattr(footers, "FEW_FILES", 0)
        monkeypatch.setattr(footers, "_signatures_by_session", lambda *_: {})


def add_file(source: Source, table_name: str, table: pa.Table) -> None:
    pq.write_table(table, Path(source.path, f"{table_name}.parquet", "later.parquet"))


def with_double_quantity(table: pa.Table) -> pa.Table:
    return table.set_column(4, "quantity", table["quantity"].cast(pa.float64()))


def test_stream_fails_to_start_on_schema_mismatch(spark, source):
    add_file(
        source,
        "harvest_changes",
        to_arrow_table("harvest_changes", [make_change(1, 1)]).drop_columns(
            "new_field_id"
        ),
    )
    with pytest.raises(SchemaMismatch, match="new_field_id"):
        harvest_audit_stream(spark, source.path)


def test_reads_files_with_different_column_naming_and_order(
    spark, source, any_number_of_files
):
    table = to_arrow_table("harvests", [make_harvest(2, grade_code="88")])
    pascal_case_names = [name.title().replace("_", "") for name in table.column_names]
    source.add(harvests=[make_harvest(1, grade_code="77")])
    add_file(
        source,
        "harvests",
        table.rename_columns(pascal_case_names).select(pascal_case_names[::-1]),
    )
    assert collect_tuples(
        read_table(spark, source.path, HARVESTS), "harvest_id", "grade_code"
    ) == [(1, "77"), (2, "88")]


def test_reads_hive_style_partition_columns(spark, tmp_path):
    table = to_arrow_table(
        "harvests", [make_harvest(1), make_harvest(2, crop_type_id=7)]
    )
    pq.write_to_dataset(table, tmp_path / "harvests.parquet", ["crop_type_id"])
    assert collect_tuples(
        read_table(spark, str(tmp_path), HARVESTS), "harvest_id", "crop_type_id"
    ) == [(1, 1), (2, 7)]


def test_validates_footers_on_hadoop_only_filesystem(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(footers, "FEW_FILES", 0)
    add_file(
        Source(tmp_path / "mounted"),
        "harvests",
        with_double_quantity(to_arrow_table("harvests", [])),
    )
    spark.sparkContext._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.test.link./data", tmp_path.as_uri()
    )
    with pytest.raises(SchemaMismatch, match="quantity is double"):
        read_table(spark, "viewfs://test/data/mounted", HARVESTS)


def test_nonstandard_unit_names_convert_with_loose_units_or_standardized_table(
    spark, source, target
):
    source.add(
        crop_types=[crop(1)],
        farm_fields=[make_field(1)],
        harvests=[
            make_harvest(1, quantity=10, unit_type="Tonnes  "),
            make_harvest(2, quantity=10, unit_type=" tonnes"),
        ],
        harvest_changes=[
            make_change(1, 3, new=load(quantity=10, unit_type="HUNDREDWEIGHT"))
        ],
        commodity_prices=[quote(1, 1, "2024-12-31", 2)],
    )
    report_df = run_with_injected_failures(
        lambda: standardize_harvest_units(spark, source.path, target)
    )
    assert collect_tuples(report_df, "outcome", "new_bushels") == [
        ("corrected", Decimal("367.44")),
        ("unknown", 10),
    ]
    assert collect_tuples(member_settlement(spark, source.path), "total_payment") == [
        (40,)
    ]
    loose_inputs = Inputs(source.path, loose_units=True)
    standardized_inputs = Inputs(source.path, standardized=target)
    for inputs in (loose_inputs, standardized_inputs):
        assert collect_tuples(member_settlement(spark, inputs), "total_payment") == [
            (Decimal("754.88"),)
        ]
        yields = collect_tuples(migrate_harvests(spark, inputs), "sum(yield_bushels)")
        assert yields == collect_tuples(
            collation_impact(spark, source.path), "sum(source_bushels)"
        )
    assert collect_tuples(
        settlement_adjustments(spark, loose_inputs), "adjustment"
    ) == [(Decimal("33.34"),)]
    assert collect_tuples(
        standardize_harvest_units(spark, standardized_inputs), "outcome"
    ) == [("unknown",)]
