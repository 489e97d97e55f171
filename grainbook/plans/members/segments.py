"""Cluster similar farms into segments for peer comparison."""

from functools import partial

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession

from grainbook.functions.units import bushels
from grainbook.operators.frames import run_concurrently, summarize
from grainbook.plans.production.productivity import per_acre
from grainbook.sources.schemas import FARM_FIELDS, HARVESTS
from grainbook.sources.scratch import materialize
from grainbook.sources.tables import Source, read_tables

_FEATURE_COLUMNS = ["log_size", "log_yield", "crop_count"]
# K-means can converge to a poor local optimum, so fit with several seeds and keep the best model.
_NUM_RESTARTS = 4


def build_farm_profiles(harvests: DataFrame, fields: DataFrame) -> DataFrame:
    """Compute total acreage, yield per acre and crop count for each member with a positive harvest total.

    Only fields with positive acreage are included.
    """
    valid_fields = fields.filter("acreage > 0").select(
        "field_id", "member_id", "acreage"
    )
    sum_bushels = "sum(bushels) AS bushels"
    by_field = summarize(
        harvests.withColumn("bushels", bushels()),
        ["field_id", "crop_type_id"],
        sum_bushels,
    )
    by_crop = summarize(
        by_field.join(valid_fields, "field_id"),
        ["member_id", "crop_type_id"],
        sum_bushels,
    )
    harvest_totals = summarize(
        by_crop, ["member_id"], sum_bushels, "count(*) AS crop_count"
    ).filter("bushels > 0")
    acreage_totals = summarize(
        valid_fields, ["member_id"], "sum(acreage) AS total_acreage"
    )
    return harvest_totals.join(acreage_totals, "member_id").select(
        "member_id",
        "total_acreage",
        per_acre("bushels", "total_acreage").alias("yield_per_acre"),
        "crop_count",
    )


def member_segments(
    spark: SparkSession, source: Source, *, segments: int = 5
) -> DataFrame:
    """Cluster the members by farm size, yield per acre and number of crops.

    Size and yield are log-transformed so that a few very large farms don't form their own segments. All three
    features are standardized to give them equal weight.
    """
    profiles = materialize(
        build_farm_profiles(*read_tables(spark, source, HARVESTS, FARM_FIELDS))
    )
    features = profiles.selectExpr(
        "*", "ln(total_acreage) AS log_size", "ln(yield_per_acre) AS log_yield"
    )
    (has_variance,) = features.selectExpr(
        " OR ".join(f"min({name}) < max({name})" for name in _FEATURE_COLUMNS)
    ).first()
    if not has_variance:
        return profiles.selectExpr("*", "0 AS segment")
    scaling_pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=_FEATURE_COLUMNS, outputCol="measures"),
            StandardScaler(inputCol="measures", outputCol="features", withMean=True),
        ]
    )
    scaled_features = scaling_pipeline.fit(features).transform(features)
    # One initialization step per segment lets k-means|| find even single-member clusters.
    k_means = partial(
        KMeans,
        k=segments,
        initSteps=segments,
        maxIter=50,
        tol=0.01,
        predictionCol="segment",
    )
    estimators = [k_means(seed=seed) for seed in range(_NUM_RESTARTS)]
    models = run_concurrently(
        spark, *(partial(estimator.fit, scaled_features) for estimator in estimators)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(scaled_features).select(*profiles.columns, "segment")
