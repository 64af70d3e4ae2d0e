"""Models that predict delay probability and total hours for newly started deliverables.

Both models use only features available on the start date. Categorical features are hashed into a fixed-size
vector, so no vocabulary is collected and values unseen in training are neutral. Predictions are rounded well
above the floating-point noise that distributed summation order introduces into the coefficients.
"""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.measures import (
    clip_at_zero,
    coalesce_zero,
    safe_divide,
    total,
)
from martwright.learning.model import PersistedModel
from martwright.sources.staging import Staging

_FEATURES = [
    "kind_of_work",
    "project_type",
    "unit",
    "start_slip",
    "plan_length",
    "plan_size",
]

# Huber loss is quadratic up to this multiple of the median absolute residual (about 1.35 sigma), and linear beyond.
_HUBER_DELTA = 2.0
_IRLS_ITERATIONS = 3


def get_started_deliverables(staging: Staging) -> DataFrame:
    """Return started deliverables, with their project's type and business unit where available."""
    projects = staging.projects.select("project_id", "project_type", "business_unit_id")
    return staging.deliverables.filter("actual_start_date IS NOT NULL").join(
        projects, "project_id", "left"
    )


def with_actual_hours(deliverables: DataFrame, time_log: DataFrame) -> DataFrame:
    """Add ``actual_hours``, the hours logged to date, defaulting to 0."""
    logged_hours = time_log.groupBy("deliverable_id").agg(
        total("hours_worked").alias("actual_hours")
    )
    return deliverables.join(logged_hours, "deliverable_id", "left").fillna(
        0, ["actual_hours"]
    )


def split_by_cutoff(
    deliverables: DataFrame, cutoff: date
) -> tuple[DataFrame, DataFrame]:
    """Split into a training set (started and submitted before the cutoff) and a scoring set (started on or after)."""
    started_before = F.col("actual_start_date") < cutoff
    return deliverables.filter(
        started_before & (F.col("submission_date") < cutoff)
    ), deliverables.filter(~started_before)


class _DeliverableModel(PersistedModel):
    def _with_features(self, df: DataFrame) -> DataFrame:
        # Numeric features are centered on a typical deliverable, so missing values can be imputed with 0.
        # asinh is a log-like transform that accepts zero and negative values, and dampens outliers from mistyped years.
        planned_days = F.datediff(
            "due_date", F.coalesce("planned_start_date", "actual_start_date")
        )
        start_delay_weeks = F.datediff("actual_start_date", "planned_start_date") / 7
        return df.withColumns(
            {
                "kind_of_work": F.lower(
                    F.trim(F.regexp_replace("deliverable_name", r"\d+", ""))
                ),
                "unit": F.col("business_unit_id").cast("string"),
                "start_slip": F.asinh(coalesce_zero(start_delay_weeks)),
                "plan_length": coalesce_zero(F.log(planned_days / 50)),
                "plan_size": coalesce_zero(F.log(F.col("planned_hours") / 300)),
            }
        )

    @staticmethod
    def _hasher() -> FeatureHasher:
        return FeatureHasher(
            inputCols=_FEATURES, outputCol="features", numFeatures=1024
        )


class DelayModel(_DeliverableModel):
    """Logistic regression for the probability of late submission. Training data requires ``is_late``."""

    output = "late_probability"

    def _labelled(self, train_df: DataFrame) -> DataFrame:
        return train_df.select(
            *_FEATURES, F.col("is_late").cast("double").alias("label")
        )

    def _fit(self, train_df: DataFrame) -> PipelineModel:
        regression = LogisticRegression(family="binomial", regParam=0.01, tol=1e-4)
        return Pipeline(stages=[self._hasher(), regression]).fit(train_df)

    def _prediction(self, model: PipelineModel) -> Column:
        return F.round(vector_to_array(F.col("probability"))[1], 6)

    def _fallback(self) -> Column:
        return F.lit(0.5)


class EffortModel(_DeliverableModel):
    """Robust linear regression on ``asinh(actual_hours / planned_hours)``. Training data requires ``actual_hours``.

    Huber loss keeps every training row but limits the influence of outliers from mistyped or missing time entries.
    """

    output = "predicted_hours"

    def _labelled(self, train_df: DataFrame) -> DataFrame:
        return train_df.select(
            *_FEATURES,
            F.asinh(safe_divide("actual_hours", "planned_hours")).alias("label")
        )

    def _fit(self, train_df: DataFrame) -> PipelineModel:
        # Iteratively reweighted least squares (IRLS) has no line search, so unlike MLlib's Huber solver it
        # doesn't depend on row order.
        hasher = self._hasher()
        regression = LinearRegression(
            solver="normal", regParam=0.01, weightCol="weight"
        )
        hashed_df = hasher.transform(train_df)
        model = regression.fit(hashed_df.withColumn("weight", F.lit(1.0)))
        for _ in range(_IRLS_ITERATIONS):
            residuals = model.transform(hashed_df).select(
                "features", "label", F.expr("abs(label - prediction) AS size")
            )
            # Rounding reduces the number of distinct residuals, which limits the memory an exact median needs.
            threshold = (
                _HUBER_DELTA * residuals.agg(F.median(F.round("size", 3))).first()[0]
                + 1e-3
            )
            model = regression.fit(
                residuals.withColumn(
                    "weight", threshold / F.greatest("size", F.lit(threshold))
                )
            )
        return PipelineModel([hasher, model])

    def _prediction(self, model: PipelineModel) -> Column:
        return F.round(F.col("planned_hours") * clip_at_zero(F.sinh("prediction")), 2)

    def _fallback(self) -> Column:
        return F.col("planned_hours").cast("double")
