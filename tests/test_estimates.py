"""Tests that approximate aggregates stay within their error bounds and models beat naive baselines on held-out data."""

import math
from pathlib import Path

import numpy as np
import pytest

from grainbook.functions.duckdb_sql import BUSHELS, GRADE
from grainbook.plans.forecasting.grades import grade_estimate
from grainbook.plans.forecasting.prices import price_forecast
from grainbook.plans.forecasting.yields import yield_forecast
from grainbook.plans.members.activity import active_members_approx
from grainbook.plans.members.segments import member_segments
from grainbook.plans.prices.duckdb_sql import MONTHLY_MEDIANS
from grainbook.plans.production.duckdb_sql import MAIN_CROPS
from grainbook.plans.production.grading import grade_percentiles_approx
from grainbook.plans.validation.content import profile_columns_approx
from tests.support.compare import assert_same_rows, query, collect_tuples
from tests.support.sources import (
    SPECS,
    Source,
    make_field,
    make_harvest,
    quote,
    read_rows,
)


def is_near(estimate: int, expected: int) -> bool:
    return abs(estimate - expected) <= max(2, 0.05 * expected)


def override_2024_harvests(sample: str, output_dir: Path, **overrides) -> str:
    """Copy the sample's fields and harvests, overriding the given columns for 2024 harvests, and return the path."""
    harvests = [
        row | overrides if row["harvest_date"].year == 2024 else row
        for row in read_rows(sample, "harvests")
    ]
    return (
        Source(output_dir)
        .add(harvests=harvests, farm_fields=read_rows(sample, "farm_fields"))
        .path
    )


def test_active_members(spark, database):
    expected_rows = query(
        database,
        """WITH loads AS (
            SELECT member_id, CAST(date_trunc('month', harvest_date) AS DATE) AS month
            FROM harvests JOIN farm_fields USING (field_id))
        SELECT month, count(*), count(DISTINCT member_id),
            (SELECT count(DISTINCT member_id) FROM loads b
            WHERE b.month BETWEEN a.month - INTERVAL 11 MONTH AND a.month)
        FROM loads a GROUP BY month ORDER BY month""",
    ).fetchall()
    for actual, expected in zip(
        collect_tuples(active_members_approx(spark, database)),
        expected_rows,
        strict=True,
    ):
        assert (
            actual[:2] == expected[:2]
            and is_near(actual[2], expected[2])
            and is_near(actual[3], expected[3])
        )


def test_column_profiles(spark, database):
    profiles = {
        row[:2]: row[2:]
        for row in collect_tuples(profile_columns_approx(spark, database))
    }
    assert len(profiles) == 19
    for table in ("harvests", "migrated_harvests"):
        rows = read_rows(database, table)
        for column in SPECS[table].columns:
            non_null = [
                row[column.name] for row in rows if row[column.name] is not None
            ]
            max_length = max(map(len, non_null)) if column.type == "string" else None
            *exact_stats, distinct = profiles[table, column.name]
            assert exact_stats == [
                len(rows),
                len(rows) - len(non_null),
                max_length,
            ] and is_near(distinct, len(set(non_null)))


def test_grade_percentiles(spark, database):
    groups = query(
        database,
        f"""SELECT crop_type_id, year(harvest_date), list_sort(list(grade))
        FROM (SELECT *, {GRADE} AS grade FROM harvests) WHERE grade IS NOT NULL GROUP BY ALL""",
    ).fetchall()
    expected = [
        (
            crop_id,
            year,
            len(grades),
            *(sum(grade >= tier for grade in grades) for tier in (70, 80, 90)),
            *(grades[math.ceil(decile * len(grades) / 10) - 1] for decile in (1, 5, 9)),
        )
        for crop_id, year, grades in groups
    ]
    assert_same_rows(grade_percentiles_approx(spark, database), expected)


def test_grade_estimate_beats_mean_baseline_without_leakage(
    spark, sample, target, tmp_path
):
    estimates_df = grade_estimate(spark, sample, target)
    grades_sql = f"(SELECT *, {GRADE} AS grade FROM harvests)"
    expected = query(
        sample,
        f"SELECT harvest_id, grade FROM {grades_sql} WHERE grade IS NULL OR year(harvest_date) >= 2024",
    )
    assert_same_rows(estimates_df.drop("estimated_grade"), expected.fetchall())

    (mean,) = query(
        sample, f"SELECT avg(grade) FROM {grades_sql} WHERE year(harvest_date) < 2024"
    ).fetchone()
    actual, estimated = np.array(
        collect_tuples(estimates_df.dropna(), "double(actual_grade)", "estimated_grade")
    ).T
    assert np.abs(estimated - actual).mean() <= 0.75 * np.abs(mean - actual).mean()

    assert_same_rows(
        grade_estimate(spark, sample, target, train=False), collect_tuples(estimates_df)
    )
    regraded_df = grade_estimate(
        spark, override_2024_harvests(sample, tmp_path / "other", grade_code="1")
    )
    assert_same_rows(
        regraded_df.drop("actual_grade"),
        collect_tuples(estimates_df.drop("actual_grade")),
    )


def test_yield_forecast_beats_crop_median_baseline_without_leakage(
    spark, sample, target, tmp_path
):
    forecasts_df = yield_forecast(spark, sample, target)
    yields_sql = f"""(SELECT *, main_crop_yield / acreage AS per_acre
        FROM {MAIN_CROPS} JOIN farm_fields USING (field_id) WHERE acreage > 0)"""
    expected = query(
        sample,
        f"SELECT field_id, main_crop_id, per_acre FROM {yields_sql} WHERE harvest_year = 2024",
    )
    assert_same_rows(forecasts_df.drop("predicted_per_acre"), expected.fetchall())

    baseline = query(
        sample,
        f"SELECT main_crop_id, median(per_acre) FROM {yields_sql} WHERE harvest_year < 2024 GROUP BY 1",
    )
    medians = dict(baseline.fetchall())
    rows = collect_tuples(forecasts_df)
    baseline_error = np.median(
        [abs(medians[crop_id] - actual) for _, crop_id, actual, _ in rows]
    )
    assert (
        np.median([abs(predicted - actual) for _, _, actual, predicted in rows])
        <= 0.85 * baseline_error
    )

    assert_same_rows(yield_forecast(spark, sample, target, train=False), rows)
    modified_path = override_2024_harvests(sample, tmp_path / "other", quantity=1)
    new_predictions = {
        row[:2]: row[3] for row in collect_tuples(yield_forecast(spark, modified_path))
    }
    same_crop_rows = [row for row in rows if row[:2] in new_predictions]
    assert len(same_crop_rows) > 500 and all(
        math.isclose(row[3], new_predictions[row[:2]]) for row in same_crop_rows
    )


def test_models_return_valid_predictions_for_edge_cases(spark, awkward, at_scale):
    assert all(
        0 <= grade <= 100
        for (grade,) in collect_tuples(
            grade_estimate(spark, awkward), "estimated_grade"
        )
    )
    assert all(
        math.isfinite(value)
        for (value,) in collect_tuples(
            yield_forecast(spark, awkward), "predicted_per_acre"
        )
    )
    assert all(
        0 <= price < math.inf
        for (price,) in collect_tuples(
            price_forecast(spark, awkward), "predicted_price"
        )
    )


def test_scoring_requires_trained_model(spark, awkward, target):
    with pytest.raises(FileNotFoundError):
        grade_estimate(spark, awkward, target, train=False)


def test_price_forecast_beats_mean_and_is_comparable_to_last_price_baseline(
    spark, sample
):
    months = query(
        sample,
        f"""SELECT *, avg(monthly_price) OVER earlier, last(monthly_price) OVER earlier FROM {MONTHLY_MEDIANS}
        WINDOW earlier AS (
            PARTITION BY crop_type_id ORDER BY month_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
        QUALIFY year(month_start) = 2024 AND count(*) OVER earlier >= 12 ORDER BY ALL""",
    ).fetchall()
    forecasts_df = price_forecast(spark, sample)
    assert_same_rows(
        forecasts_df.drop("predicted_price"), [month[:3] for month in months]
    )
    actual, mean, last = np.array([month[2:] for month in months]).T
    error = np.median(
        np.abs(np.array([row[3] for row in collect_tuples(forecasts_df)]) - actual)
    )
    assert error <= 0.6 * np.median(np.abs(mean - actual)) and error <= 1.3 * np.median(
        np.abs(last - actual)
    )


def test_price_forecast_ignores_target_month_and_prior_outlier(spark, source):
    stable_quotes = [
        quote(month, 1, f"2023-{month:02d}-15", 5) for month in range(1, 13)
    ]
    source.add(
        commodity_prices=[
            *stable_quotes,
            quote(13, 1, "2024-01-15", 50),
            quote(14, 1, "2024-04-15", 0),
        ]
    )
    assert collect_tuples(
        price_forecast(spark, source.path), "month(month_start)", "predicted_price"
    ) == [(1, 5.0), (4, 5.0)]


def test_identical_farms_share_one_segment_and_predictions_match_history(spark, source):
    history = [
        make_harvest(n, field_id=n, harvest_date="2023-08-01", grade_code="80")
        for n in (1, 2)
    ]
    source.add(farm_fields=[make_field(1, 1), make_field(2, 2)], harvests=history)
    assert collect_tuples(member_segments(spark, source.path), "segment") == [
        (0,),
        (0,),
    ]
    source.add(harvests=[make_harvest(3, crop_type_id=9, quantity=1)])
    assert_same_rows(yield_forecast(spark, source.path), [(1, 9, 0.1, 10.0)])
    assert_same_rows(grade_estimate(spark, source.path), [(3, None, 80.0)])


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_segments_have_low_within_cluster_variance(spark, data_dir, size):
    source = str(data_dir / size)
    segments_df = member_segments(spark, source)
    profiles = query(
        source,
        f"""SELECT member_id, acres, sum({BUSHELS}) / acres, count(DISTINCT crop_type_id)
        FROM (SELECT *, sum(acreage) OVER (PARTITION BY member_id) AS acres FROM farm_fields WHERE acreage > 0)
        JOIN harvests USING (field_id) GROUP BY member_id, acres HAVING sum({BUSHELS}) > 0""",
    )
    assert_same_rows(segments_df.drop("segment"), profiles.fetchall())

    table = np.array(
        collect_tuples(
            segments_df,
            "ln(total_acreage)",
            "ln(yield_per_acre)",
            "crop_count",
            "segment",
        )
    )
    features = (table[:, :3] - table[:, :3].mean(0)) / table[:, :3].std(0)
    segments = table[:, 3].astype(int)
    assert set(segments) == set(range(5))
    centroids = np.array(
        [features[segments == segment].mean(0) for segment in range(5)]
    )
    assert (
        ((features[:, None] - centroids) ** 2).sum(2).argmin(1) == segments
    ).mean() >= 0.95
    assert ((features - centroids[segments]) ** 2).sum() <= 0.42 * (features**2).sum()
