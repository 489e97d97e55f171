"""Forecast each field's yield per acre for crop planning."""

from pyspark.sql import DataFrame, SparkSession

from grainbook.operators.frames import summarize
from grainbook.operators.joins import lookup, materialize_for_join
from grainbook.plans.forecasting.field_model import FieldModel
from grainbook.plans.production.productivity import per_acre
from grainbook.plans.production.yearly import get_main_crops
from grainbook.sources.schemas import FARM_FIELDS, HARVESTS
from grainbook.sources.scratch import materialize
from grainbook.sources.store import TableStore
from grainbook.sources.tables import Source, read_tables

_CATEGORICAL_FEATURES = ["crop_type_id", "soil", "irrigation"]


def _build_examples(harvests: DataFrame, fields: DataFrame) -> DataFrame:
    """Build one example per field and year, with the main crop and its yield per acre."""
    field_attrs = fields.filter("acreage > 0").select(
        "field_id", "acreage", "soil_type", "irrigation_type"
    )
    annual_yields = (
        get_main_crops(harvests)
        .join(field_attrs, "field_id")
        .withColumn("actual_per_acre", per_acre("main_crop_yield"))
    )
    return annual_yields.selectExpr(
        "field_id",
        "harvest_year",
        "main_crop_id AS crop_type_id",
        "actual_per_acre",
        "lower(trim(soil_type)) AS soil",
        "lower(trim(irrigation_type)) AS irrigation",
    )


def _label_examples(history: DataFrame, implausible_factor: float) -> DataFrame:
    """Drop outliers and add log yield as the label, since soil, irrigation and member effects are multiplicative."""
    positive_yields = history.filter("actual_per_acre > 0")
    medians = summarize(
        positive_yields,
        ["crop_type_id"],
        "approx_percentile(actual_per_acre, 0.5, 100) AS usual",
    )
    return (
        lookup(positive_yields, materialize_for_join(medians), "crop_type_id")
        .filter(
            f"abs(ln(actual_per_acre / usual)) <= ln(double('{implausible_factor}'))"
        )
        .selectExpr("*", "ln(actual_per_acre) AS label")
    )


def yield_forecast(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    year: int = 2024,
    train: bool = True,
    implausible_factor: float = 3,
) -> DataFrame:
    """Forecast the yield per acre of each field's main crop in a year, and return it with the actual yield.

    The model uses crop, soil, irrigation and the history of the field and its member. It is trained on earlier years
    and saved to ``target``; ``train=False`` loads the saved model instead. Yields that differ from the crop's median
    by more than a factor of ``implausible_factor`` are treated as quantity, unit or acreage errors and excluded from
    training.
    """
    harvests, fields = read_tables(spark, source, HARVESTS, FARM_FIELDS)
    store = TableStore(spark, target)
    examples = materialize(_build_examples(harvests, fields))
    if train:
        training = _label_examples(
            examples.filter(f"harvest_year < {year:d}"), implausible_factor
        )
        model = FieldModel.fit(training, _CATEGORICAL_FEATURES, [], fields)
        model.save(store, "yield")
    else:
        model = FieldModel.load(store, "yield")
    return model.predict(
        examples.filter(f"harvest_year = {year:d}"), fields
    ).selectExpr(
        "field_id",
        "crop_type_id",
        "actual_per_acre",
        "exp(prediction) AS predicted_per_acre",
    )
