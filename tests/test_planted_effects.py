"""Models recover known effects from small synthetic datasets despite outliers and unknown keys."""

import itertools
import random
from statistics import mean, median

import pytest

from grainbook.plans.forecasting.grades import grade_estimate
from grainbook.plans.forecasting.prices import price_forecast
from grainbook.plans.forecasting.yields import yield_forecast
from grainbook.plans.members.segments import member_segments
from tests.support.compare import assert_same_rows, collect_tuples
from tests.support.sources import make_field, make_harvest, quote


def test_grade_estimate_recovers_moisture_and_member_effects(spark, source):
    def make_graded_harvest(
        harvest_id: int, field_id: int, moisture: int, **columns
    ) -> dict:
        grade = 90 - 2 * max(moisture - 13, 0) - (10 if field_id % 2 else 0)
        return make_harvest(
            harvest_id,
            field_id=field_id,
            moisture_content=moisture,
            grade_code=str(grade),
            **columns,
        )

    training_grid = itertools.product(range(1, 21), range(10, 24))
    source.add(
        farm_fields=[
            make_field(field_id, member_id=field_id % 2) for field_id in range(1, 23)
        ],
        harvests=[
            make_graded_harvest(n, *args, harvest_date="2023-09-01")
            for n, args in enumerate(training_grid)
        ],
    )
    holdout_harvests = [
        make_graded_harvest(1001, 1, 12),
        make_graded_harvest(1002, 2, 20),
        make_graded_harvest(1003, 21, 15),
        make_graded_harvest(1004, 22, 15),
    ]
    edge_cases = [
        make_harvest(1005, field_id=99, crop_type_id=99, grade_code="B+"),
        make_harvest(1006, moisture_content="999.99"),
    ]
    estimates = grade_estimate(
        spark, source.add(harvests=holdout_harvests + edge_cases).path
    )
    *holdout_rows, unknown_key_row, outlier_row = collect_tuples(
        estimates, "harvest_id", "double(actual_grade)", "estimated_grade"
    )
    assert [estimated for _, _, estimated in holdout_rows] == pytest.approx(
        [actual for _, actual, _ in holdout_rows], abs=1.5
    )
    assert 60 <= unknown_key_row[2] <= 100 and 0 <= outlier_row[2] <= 60


def test_yield_forecast_recovers_crop_and_soil_effects_despite_outliers(spark, source):
    soil_factors = {"Loam": 1.2, "Sand": 0.7, None: 1.0}
    base_yields = {1: 150, 2: 50}
    fields = [
        make_field(n, n, soil_type=soil)
        for n, soil in zip(range(30), itertools.cycle(soil_factors))
    ]
    harvests = []
    for field, year in itertools.product(fields, range(2020, 2025)):
        crop_id = 1 + (field["field_id"] + year) % 2
        error_factor = (
            {0: 100, 1: -1, 2: 0}.get(len(harvests) % 37, 1) if year < 2024 else 1
        )
        quantity = round(
            10 * base_yields[crop_id] * soil_factors[field["soil_type"]] * error_factor
        )
        columns = {
            "field_id": field["field_id"],
            "crop_type_id": crop_id,
            "harvest_date": f"{year}-09-01",
        }
        harvests.append(make_harvest(len(harvests), quantity=quantity, **columns))
    forecasts = collect_tuples(
        yield_forecast(spark, source.add(farm_fields=fields, harvests=harvests).path)
    )
    assert [row[3] for row in forecasts] == pytest.approx(
        [row[2] for row in forecasts], rel=0.02
    )
    assert len(forecasts) == 30


def test_yield_forecast_preserves_crop_effects_with_high_cardinality_soil_types(
    spark, source, target
):
    rng = random.Random(0)
    base_yields = {1: 150, 2: 50, 3: 200, 4: 40}
    rare_soil_fields = [
        make_field(n, n, soil_type=f"soil {n // 2}", irrigation_type=str(n % 2))
        for n in range(600)
    ]
    loam_fields = [make_field(n, n, soil_type="loam") for n in range(600, 1600)]
    harvests = []
    for field_id, year in itertools.product(range(1600), range(2021, 2025)):
        crop_id = (1 if field_id < 600 else 3) + (field_id + year) % 2
        quantity = round(
            10
            * base_yields[crop_id]
            * (0.9, 1, 1.1)[field_id % 3]
            * rng.uniform(0.99, 1.01)
        )
        columns = {
            "field_id": field_id,
            "crop_type_id": crop_id,
            "harvest_date": f"{year}-09-01",
        }
        harvests.append(make_harvest(len(harvests), quantity=quantity, **columns))
    forecasts = collect_tuples(
        yield_forecast(
            spark,
            source.add(
                farm_fields=rare_soil_fields + loam_fields, harvests=harvests
            ).path,
            target,
        )
    )
    baseline_error = median(
        abs(base_yields[crop_id] - actual) for _, crop_id, actual, _ in forecasts
    )
    assert (
        median(abs(predicted - actual) for *_, actual, predicted in forecasts)
        <= 0.5 * baseline_error
    )
    assert_same_rows(yield_forecast(spark, source.path, target, train=False), forecasts)


def test_grade_estimate_recovers_per_crop_grades_at_high_cardinality(spark, source):
    def make_graded_harvest(harvest_id: int, crop_id: int, year: int) -> dict:
        grade = str(50 + crop_id % 41)
        return make_harvest(
            harvest_id,
            crop_type_id=crop_id,
            harvest_date=f"{year}-09-01",
            grade_code=grade,
        )

    harvests = [
        make_graded_harvest(n, *args)
        for n, args in enumerate(itertools.product(range(600), range(2021, 2025)))
    ]
    estimates = grade_estimate(
        spark, source.add(farm_fields=[make_field(1)], harvests=harvests).path
    )
    assert (
        mean(
            error
            for (error,) in collect_tuples(
                estimates, "abs(estimated_grade - actual_grade)"
            )
        )
        < 0.01
    )


def test_price_forecast_captures_annual_seasonality(spark, source):
    months = enumerate(itertools.product(range(2015, 2025), range(1, 13)))
    seasonal_quotes = [
        quote(n, 1, f"{year}-{month:02d}-10", 8 if month == 9 else 10)
        for n, (year, month) in months
    ]
    outliers = [quote(1000, 1, "2024-08-11", 0), quote(1001, 1, "2024-08-12", 100)]
    forecasts = price_forecast(
        spark, source.add(commodity_prices=seasonal_quotes + outliers).path
    )
    assert all(
        error < 0.5
        for (error,) in collect_tuples(forecasts, "abs(predicted_price - actual_price)")
    )
    assert forecasts.count() == 12


def test_five_farm_profiles_produce_five_segments(spark, source):
    profiles = [(10, 50, 1), (10, 500, 1), (1000, 50, 1), (1000, 500, 1), (100, 150, 4)]
    fields = [make_field(900, 900, acreage=0), make_field(901, 901)]
    harvests = [make_harvest(-1, field_id=901, quantity=-5)]
    for member_id, (acres, yield_per_acre, crop_count) in zip(
        range(40), itertools.cycle(profiles)
    ):
        fields.append(make_field(member_id, member_id, acreage=acres + member_id % 3))
        for crop_id in range(crop_count):
            quantity = acres * yield_per_acre // crop_count
            harvests.append(
                make_harvest(
                    len(harvests),
                    field_id=member_id,
                    crop_type_id=crop_id,
                    quantity=quantity,
                )
            )
    segments = member_segments(
        spark, source.add(farm_fields=fields, harvests=harvests).path
    )
    assignments = collect_tuples(segments, "member_id % 5", "segment")
    assert len(assignments) == 40 and sorted(
        segment for _, segment in set(assignments)
    ) == [0, 1, 2, 3, 4]


def test_fewer_than_five_farm_profiles_produce_one_segment_each(spark, source):
    acreages = [10] * 150 + [1000] * 150 + [11, 1001]
    fields = [make_field(n, n, acreage=acreage) for n, acreage in enumerate(acreages)]
    source.add(
        farm_fields=fields,
        harvests=[make_harvest(n, field_id=n) for n in range(len(acreages))],
    )
    assignments = set(
        collect_tuples(member_segments(spark, source.path), "total_acreage", "segment")
    )
    assert len(assignments) == len({segment for _, segment in assignments}) == 4
