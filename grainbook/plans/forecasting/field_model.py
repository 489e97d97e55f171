"""Hierarchical regression for field measurements: shared effects plus per-member and per-field offsets.

The shared effects are a linear model. Its residuals are averaged per member and then per field, and shrunk towards
zero where there are few observations. Members, fields and categorical features, which may be free text, all grow in
cardinality with the cooperative, so their effects are aggregated and joined as tables instead of held as coefficients.
"""

import json
import uuid
from dataclasses import dataclass, replace
from functools import partial
from itertools import product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grainbook.operators.frames import run_concurrently, summarize
from grainbook.operators.joins import lookup, materialize_for_join
from grainbook.sources.folders import as_pattern
from grainbook.sources.scratch import materialize
from grainbook.sources.store import TableStore

# Pseudo-count of zero residuals included in each offset's mean to shrink it towards zero.
_SHRINKAGE = 2
# Number of backfitting passes when there are multiple categorical features.
_SWEEPS = 3
# Ridge penalty that keeps the slopes finite when a numeric feature has zero variance.
_RIDGE = 0.001


def _fit_slopes(
    aggregated: DataFrame, group_col: str, numeric_cols: list[str]
) -> dict[str, float]:
    """Fit slopes by weighted least squares on the within-group variation of the numeric features and the label."""
    if not numeric_cols:
        return {}
    pairs = list(product(numeric_cols, [*numeric_cols, "label"]))
    moments = [
        f"sum(weight * {a} * {b}) - sum(weight * {a}) * sum(weight * {b}) / sum(weight) AS {a}_{b}"
        for a, b in pairs
    ]
    totals = summarize(aggregated, [group_col], *moments).selectExpr(
        *(f"coalesce(sum({a}_{b}), 0)" for a, b in pairs)
    )
    sums = np.reshape(totals.first(), (len(numeric_cols), -1))
    return dict(
        zip(
            numeric_cols,
            np.linalg.lstsq(
                sums[:, :-1] + _RIDGE * np.eye(len(numeric_cols)), sums[:, -1]
            )[0].tolist(),
        )
    )


@dataclass(frozen=True)
class SharedEffects:
    """A linear model with a slope per numeric feature and a ``value`` to ``effect`` table per categorical feature."""

    intercept: float
    by_number: dict[str, float]
    by_trait: dict[str, DataFrame]

    @classmethod
    def fit(
        cls, examples: DataFrame, categorical_cols: list[str], numeric_cols: list[str]
    ) -> "SharedEffects":
        """Fit on the mean ``label`` per feature combination, weighted by count, which is equivalent to using all rows.

        The first categorical feature is the primary one: it is fitted jointly with the slopes, without shrinkage.
        """
        aggregated = materialize(
            summarize(
                examples,
                [*categorical_cols, *numeric_cols],
                "avg(label) AS label",
                "count(*) AS weight",
            )
        )
        residual_sum = "sum(weight * (label - expected))"
        model = cls(0.0, _fit_slopes(aggregated, categorical_cols[0], numeric_cols), {})
        (intercept,) = (
            model.apply(aggregated)
            .selectExpr(f"coalesce({residual_sum} / sum(weight), 0)")
            .first()
        )
        model = replace(model, intercept=intercept)
        for feature in categorical_cols * (_SWEEPS if len(categorical_cols) > 1 else 1):
            other_effects = {
                name: effects
                for name, effects in model.by_trait.items()
                if name != feature
            }
            effects = summarize(
                replace(model, by_trait=other_effects).apply(aggregated),
                [f"struct({feature}) AS value"],
                f"{residual_sum} / (sum(weight) + {0 if feature == categorical_cols[0] else _SHRINKAGE}) AS effect",
            )
            model = replace(
                model, by_trait=other_effects | {feature: materialize(effects)}
            )
        return model

    def apply(self, examples: DataFrame) -> DataFrame:
        """Add the predicted label as ``expected``. Categories are wrapped in structs to make the join null-safe."""
        linear_term = sum(
            (F.col(name) * slope for name, slope in self.by_number.items()),
            F.lit(self.intercept),
        )
        scored = examples.withColumn("expected", linear_term)
        for name, effects in self.by_trait.items():
            with_effects = lookup(
                scored.withColumn("value", F.struct(name)), effects, "value"
            )
            scored = with_effects.selectExpr(
                *examples.columns, "expected + coalesce(effect, 0) AS expected"
            )
        return scored


@dataclass(frozen=True)
class FieldModel:
    """A regression model that combines shared effects with member and field offsets.

    Examples must have a ``field_id``, the ``SharedEffects`` features and, for training, a ``label``.
    """

    shared: SharedEffects
    member_offsets: DataFrame
    field_offsets: DataFrame

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        categorical_cols: list[str],
        numeric_cols: list[str],
        fields: DataFrame,
    ) -> "FieldModel":
        """Fit the model in two aggregation passes over the examples. With no examples, the model predicts zero."""
        shared = SharedEffects.fit(examples, categorical_cols, numeric_cols)
        field_stats = summarize(
            shared.apply(examples),
            ["field_id"],
            "avg(label - expected) AS residual",
            f"count(*) / (count(*) + {_SHRINKAGE}) AS trust",
        )
        residuals = materialize(
            field_stats.join(fields.select("field_id", "member_id"), "field_id", "left")
        )
        member_offsets = summarize(
            residuals.filter("member_id IS NOT NULL"),
            ["member_id"],
            f"sum(trust * residual) / (sum(trust) + {_SHRINKAGE}) AS member_offset",
        )
        field_offsets = lookup(residuals, member_offsets, "member_id").selectExpr(
            "field_id",
            "trust * (residual - coalesce(member_offset, 0)) AS field_offset",
        )
        return cls(shared, member_offsets, field_offsets)

    def predict(self, examples: DataFrame, fields: DataFrame) -> DataFrame:
        """Add a ``prediction`` column. Unseen categories, members and fields contribute zero."""
        offsets = (
            lookup(
                fields.select("field_id", "member_id"), self.member_offsets, "member_id"
            )
            .join(self.field_offsets, "field_id", "full")
            .selectExpr(
                "field_id",
                "coalesce(member_offset, 0) + coalesce(field_offset, 0) AS offset",
            )
        )
        with_offsets = lookup(
            self.shared.apply(examples), materialize_for_join(offsets), "field_id"
        )
        return with_offsets.selectExpr(
            *examples.columns, "expected + coalesce(offset, 0) AS prediction"
        )

    def save(self, store: TableStore, name: str) -> None:
        """Write the model's tables to a new directory, and only then register it as the current version of ``name``."""
        model_dir = f"model_tables/{name}-{uuid.uuid4().hex}"
        tables = {"members": self.member_offsets, "fields": self.field_offsets}
        tables |= {
            f"traits/{feature}": effects
            for feature, effects in self.shared.by_trait.items()
        }
        write_tasks = (
            partial(df.write.parquet, f"{store.root}/{model_dir}/{subdir}")
            for subdir, df in tables.items()
        )
        run_concurrently(store.spark, *write_tasks)
        metadata = store.spark.range(0, 1, numPartitions=1).select(
            F.lit(name).alias("name"),
            F.lit(self.shared.intercept).alias("intercept"),
            F.lit(json.dumps(self.shared.by_number)).alias("slopes"),
            F.lit(list(self.shared.by_trait)).alias("traits"),
            F.lit(model_dir).alias("tables_folder"),
            F.localtimestamp().alias("trained_at"),
        )
        store["models"].upsert(metadata)

    @classmethod
    def load(cls, store: TableStore, name: str) -> "FieldModel":
        metadata = store["models"].read().filter(F.col("name") == name).first()
        if metadata is None:
            raise FileNotFoundError(f"No {name} model has been trained in {store.root}")

        def read_model_table(subdir: str) -> DataFrame:
            return store.spark.read.parquet(
                as_pattern(f"{store.root}/{metadata.tables_folder}/{subdir}")
            )

        categorical_effects = {
            feature: read_model_table(f"traits/{feature}")
            for feature in metadata.traits
        }
        shared = SharedEffects(
            metadata.intercept, json.loads(metadata.slopes), categorical_effects
        )
        return cls(shared, read_model_table("members"), read_model_table("fields"))
