"""Impute missing load grades, which would otherwise distort or block a settlement."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grainbook.functions.grades import grade
from grainbook.plans.forecasting.field_model import FieldModel
from grainbook.sources.schemas import FARM_FIELDS, HARVESTS
from grainbook.sources.store import TableStore
from grainbook.sources.tables import Source, read_tables

# Grade falls nonlinearly with moisture, so the model is piecewise linear with knots at these moisture percentages.
_MOISTURE_KNOTS = (8, 13, 16, 22)
_CATEGORICAL_FEATURES = ["crop_type_id"]
_NUMERIC_FEATURES = [
    *(f"moisture_above_{knot}" for knot in _MOISTURE_KNOTS),
    "is_untested",
]


def _build_examples(harvests: DataFrame, max_moisture: float) -> DataFrame:
    moisture = f"least(CAST(coalesce(moisture_content, 0) AS double), double('{max_moisture}'))"
    return harvests.withColumn("actual_grade", grade()).selectExpr(
        "harvest_id",
        "field_id",
        "harvest_date",
        "actual_grade",
        "crop_type_id",
        "double(moisture_content IS NULL) AS is_untested",
        *(
            f"greatest({moisture} - {knot}, 0) AS {name}"
            for knot, name in zip(_MOISTURE_KNOTS, _NUMERIC_FEATURES)
        ),
    )


def grade_estimate(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    from_year: int = 2024,
    train: bool = True,
    max_moisture: float = 45,
) -> DataFrame:
    """Estimate the grade of every ungraded load from its moisture, crop, member and field.

    The model is trained on graded loads before ``from_year`` and saved to ``target``; ``train=False`` loads the saved
    model instead. All loads from ``from_year`` onwards are also scored and returned with their actual grades for
    evaluation. Moisture above ``max_moisture`` percent is treated as a data entry error and capped at that value.
    """
    harvests, fields = read_tables(spark, source, HARVESTS, FARM_FIELDS)
    store = TableStore(spark, target)
    examples = _build_examples(harvests, max_moisture)
    is_training_row = F.expr(
        f"actual_grade IS NOT NULL AND harvest_date < DATE '{from_year:04d}-01-01'"
    )
    if train:
        training = examples.filter(is_training_row).selectExpr(
            "*", "least(greatest(actual_grade, 0D), 100D) AS label"
        )
        model = FieldModel.fit(
            training, _CATEGORICAL_FEATURES, _NUMERIC_FEATURES, fields
        )
        model.save(store, "grade")
    else:
        model = FieldModel.load(store, "grade")
    return model.predict(examples.filter(~is_training_row), fields).selectExpr(
        "harvest_id",
        "actual_grade",
        "least(greatest(prediction, 0D), 100D) AS estimated_grade",
    )
