"""Tests for scalar column functions against hand-calculated results."""

import random
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from pyspark.sql import Column
from pyspark.sql import functions as F

from grainbook.functions.decimals import payment, divide_half_up
from grainbook.functions.delimited import split_line
from grainbook.functions.grades import grade, quality_multiplier
from grainbook.functions.images import with_parsed_image
from grainbook.functions.times import truncate_to_hour, format_timestamp
from grainbook.functions.units import (
    BUSHELS_PER_UNIT,
    bushels,
    from_bushels,
    register_sql_functions,
    stored_yield,
)
from grainbook.plans.audit.entries import harvest_audit
from tests.support.compare import collect_tuples
from tests.support.sources import make_change, load


def evaluate(spark, column: Column, schema: str, rows) -> list:
    indexed_rows = [
        (index, *(row if isinstance(row, tuple) else (row,)))
        for index, row in enumerate(rows)
    ]
    return [
        value
        for _, value in collect_tuples(
            spark.createDataFrame(indexed_rows, f"n int, {schema}").select("n", column)
        )
    ]


def decimals(*values: str | None) -> list[Decimal | None]:
    return [value and Decimal(value) for value in values]


def test_bushels(spark):
    cases = {
        ("10.00", "tonnes"): "367.44",
        ("10.00", "hundredweight"): "16.67",
        ("10.00", "kilograms"): "0.37",
        ("15.00", "hundredweight"): "25.01",
        ("-15.00", "hundredweight"): "-25.01",
        ("10.00", "Tonnes"): "10.00",
        ("10.00", "tonnes "): "10.00",
        ("10.00", None): "10.00",
        ("9999999999.99", "tonnes"): "367436999999.63",
    }
    schema = "quantity decimal(12,2), unit_type string"
    rows = [(Decimal(amount), unit) for amount, unit in cases]
    assert evaluate(spark, bushels(), schema, rows) == decimals(*cases.values())
    assert evaluate(spark, stored_yield(), schema, rows) == [
        *decimals(*cases.values())[:-1],
        None,
    ]


@pytest.mark.parametrize(("unit", "factor"), BUSHELS_PER_UNIT.items())
def test_from_bushels_matches_exact_division_for_largest_amounts(spark, unit, factor):
    """The amounts cover every possible remainder for each factor, including those closest to a rounding tie."""
    hundredths_df = spark.range(10**14 - 400_000, 10**14).selectExpr(
        "explode(array(id, -id)) AS n"
    )
    amounts_df = hundredths_df.selectExpr("CAST(n * 0.01 AS decimal(14,2)) AS b")
    assert amounts_df.filter(
        from_bushels("b", f"'{unit}'") != F.expr(f"round(b / {factor}, 2)")
    ).isEmpty()


def test_conversions_in_sql(spark):
    register_sql_functions(spark)
    converted_df = spark.sql(
        "SELECT to_bushels(10, 'tonnes'), from_bushels(367.44, 'tonnes'), from_bushels(1, 'bales')"
    )
    assert list(converted_df.first()) == decimals("367.44", "10.00", "1.00")


def test_grades(spark):
    valid_codes = {
        " 91 ": "91",
        "+77": "77",
        "80.": "80",
        ".5": "0.5",
        "89.995": "90",
        "-0.005": "-0.01",
    }
    valid_codes["0" * 50 + "7"] = "7"
    invalid_codes = [
        None,
        "",
        ".",
        "B+",
        "88,5",
        "9e1",
        "1000",
        "999.995",
        "NaN",
        "91\n",
        "\t91",
        "9 1",
        "٩٠",
    ]
    actual = evaluate(
        spark, grade(), "grade_code string", [*valid_codes, *invalid_codes]
    )
    assert actual == [*decimals(*valid_codes.values()), *[None] * len(invalid_codes)]


def test_bonus_tiers(spark):
    averages = decimals("90", "89.99", "80", "70", "69.99", None)
    actual = evaluate(
        spark, quality_multiplier(), "average_grade decimal(5,2)", averages
    )
    assert actual == decimals("1.15", "1.10", "1.10", "1.05", "1", "1")


def test_payment_rounds_once_and_returns_null_on_overflow(spark):
    rows = [
        ("1.25", "5.5", "1.15"),
        ("0.45", "0.0001", "1.1"),
        ("1e19", "1e14", "1"),
        ("1e14", "9", "1.15"),
    ]
    schema = "b decimal(22,2), p decimal(19,4), m decimal(5,3)"
    actual = evaluate(
        spark, payment("b", "p", "m"), schema, [tuple(decimals(*row)) for row in rows]
    )
    assert actual == decimals("7.9063", "0.0000", None, None)


def test_divide_half_up_is_exact_at_and_near_rounding_ties(spark):
    rng, rows = random.Random(0), []
    with localcontext(prec=80):
        for _ in range(300):
            divisor = (
                Decimal(
                    rng.randrange(1, 10 ** rng.randrange(1, 15)) * rng.choice([-2, 2])
                )
                / 100
            )
            midpoint = (rng.randrange(-(10**15), 10**15) + Decimal("0.5")) / 10**4
            rows += [
                (midpoint * divisor + Decimal(offset) / 10**6, divisor)
                for offset in (-1, 0, 1)
            ]
        expected = [
            (dividend / divisor).quantize(Decimal("0.0001"), ROUND_HALF_UP)
            for dividend, divisor in rows
        ]
    assert (
        evaluate(
            spark,
            divide_half_up("a", "b", 32, 4),
            "a decimal(38,6), b decimal(22,2)",
            rows,
        )
        == expected
    )


def test_timestamp_in_session_timezone_dst_gap_is_not_shifted(spark):
    dst_gap_df = spark.sql(
        "SELECT TIMESTAMP_NTZ '2024-03-10 02:30:00.99999' AS t, TIMESTAMP_NTZ '2024-01-01' AS whole"
    )
    actual = collect_tuples(
        dst_gap_df.select(
            truncate_to_hour("t"), format_timestamp("t"), format_timestamp("whole")
        )
    )
    assert actual == [
        (datetime(2024, 3, 10, 2), "2024-03-10 02:30:00.999", "2024-01-01 00:00:00.000")
    ]


def test_split_line_handles_multi_megabyte_lines(spark):
    quoted_field = '"' + 'a,""' * 500_000 + '"'
    lines = [f"1,{quoted_field},", f"1,{quoted_field[:-1]},"]
    assert evaluate(spark, split_line("line", 3), "line string", lines) == [
        ["1", quoted_field, ""],
        None,
    ]


def test_parses_only_well_formed_row_images(spark):
    # These JSON payloads are synthetic, and the invalid ones are deliberately malformed.
    valid = [
        "[{}]",
        ' [ { "Quantity" : 1.25e1 , "GradeCode" : null , "Other" : [{"FieldId": "x"}] } ]\n',
        '[{"HarvestId":"ignored","fieldid":"another key"}]',
        '[{"CreatedDate":"2024-03-10T02:30:00.1234567","HarvestDate":"2024-02-29"}]',
    ]
    invalid = [
        "",
        "null",
        "{}",
        "[]",
        "[null]",
        "[1]",
        "[[]]",
        "[{},{}]",
        "[{}",
        "[{}]]",
        "[{}] x",
    ]
    invalid += ["[{},]", "[{}],[{}]", '[{}],[{"FieldId":1}]]']
    invalid += [
        "[{'FieldId':1}]",
        '[{"FieldId":01}]',
        '[{"UnitType":"a\tb"}]',
        '[{"Other":NaN}]',
    ]
    invalid += [
        '[{"GradeCode":"a\t}]',
        '[{"GradeCode":"a\\q}]',
        '[{"Quantity":{"a":1,"a":2}}]',
    ]
    type_mismatches = {
        "FieldId": ['"1"', "1.5", "true", "[1]", str(2**63)],
        "Quantity": ['"1"', '""', "1e10", "false", "{}"],
        "UnitType": ["1", "true", "{}"],
        "HarvestDate": [
            '"2023-02-29"',
            '"2024-2-9"',
            '"2024"',
            "20240229",
            '"2024-02-29T00:00:00"',
        ],
        "CreatedDate": [
            '"2024-02-29"',
            '"2024-02-29 10:00:00"',
            '"2024-02-29T10:00:00Z"',
            '"2024-02-29T24:00:00"',
        ],
    }
    invalid += [
        f'[{{"{key}":{value}}}]'
        for key, values in type_mismatches.items()
        for value in values
    ]
    json_df = spark.createDataFrame(
        [(text,) for text in valid + invalid], "old_value string"
    )
    parsed_df = with_parsed_image(json_df, "old").filter("old IS NOT NULL")
    assert collect_tuples(parsed_df, "old_value") == [(text,) for text in sorted(valid)]


def test_row_image_round_trips_through_json(spark, source):
    image = load(
        quantity=10,
        unit_type="tonnes",
        grade_code='"é\\/\n',
        created_date="2024-03-10 02:30:00.123999",
    )
    audit_df = harvest_audit(
        spark, source.add(harvest_changes=[make_change(1, 7, new=image)]).path
    )
    assert audit_df.first().new_value == (
        '[{"HarvestId":7,"FieldId":1,"CropTypeId":1,"HarvestDate":"2024-08-01","YieldBushels":367.44,"Quantity":10.00,'
        r'"UnitType":"tonnes","GradeCode":"\"é\\/\n","CreatedDate":"2024-03-10T02:30:00.123"}]'
    )
    assert collect_tuples(with_parsed_image(audit_df, "new"), "new.*") == [
        (
            1,
            1,
            date(2024, 8, 1),
            10,
            "tonnes",
            None,
            '"é\\/\n',
            datetime(2024, 3, 10, 2, 30, 0, 123000),
        )
    ]
