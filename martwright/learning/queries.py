"""Jobs that train on data available before a cutoff date and predict later outcomes.

Models are saved in ``<output_dir>/models``. With ``retrain`` disabled, the saved model is used for scoring.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.conventions import DEFAULT_AS_OF
from martwright.learning.deliverables import (
    DelayModel,
    EffortModel,
    split_by_cutoff,
    get_started_deliverables,
    with_actual_hours,
)
from martwright.learning.expenses import CategoryModel, split_expenses_by_cutoff
from martwright.learning.model import PersistedModel
from martwright.learning.outlook import forecast_project_outlook, get_projects_as_of
from martwright.marts.catalog import Marts
from martwright.marts.warehouse import Warehouse
from martwright.operators.lineage import materialize

DEFAULT_CUTOFF = DEFAULT_AS_OF.replace(month=1, day=1)


def _folder(spark: SparkSession, output_dir: str | None, model_name: str) -> str:
    return f"{Warehouse(spark, output_dir).folder}/models/{model_name}"


def _predict(
    model: PersistedModel, train_df: DataFrame, scoring_df: DataFrame, retrain: bool
) -> DataFrame:
    if retrain:
        model.train(train_df)
    return model.score(scoring_df)


def deliverable_delay_model(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
    retrain: bool = True,
) -> DataFrame:
    """Predict the probability that each newly started deliverable is late, alongside the actual outcome if known."""
    started_df = get_started_deliverables(Marts.open(spark, source_dir).staged)
    labeled_df = started_df.filter("due_date IS NOT NULL").withColumn(
        "is_late", F.expr("submission_date > due_date")
    )
    model = DelayModel(spark, _folder(spark, output_dir, "deliverable_delay"))
    return _predict(model, *split_by_cutoff(labeled_df, cutoff), retrain).select(
        "deliverable_id", "late_probability", "is_late"
    )


def deliverable_effort_model(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
    retrain: bool = True,
) -> DataFrame:
    """Predict total hours for each newly started deliverable, alongside planned hours and hours logged to date."""
    staging = Marts.open(spark, source_dir).staged
    labeled_df = materialize(
        with_actual_hours(
            get_started_deliverables(staging).filter("planned_hours > 0"),
            staging.time_log,
        )
    )
    model = EffortModel(spark, _folder(spark, output_dir, "deliverable_effort"))
    return _predict(model, *split_by_cutoff(labeled_df, cutoff), retrain).selectExpr(
        "deliverable_id",
        "planned_hours",
        "actual_hours",
        "submission_date IS NOT NULL AS is_submitted",
        "predicted_hours",
    )


def expense_category_model(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
    retrain: bool = True,
) -> DataFrame:
    """Predict a category for each new, undated or uncategorized expense line."""
    expenses = Marts.open(spark, source_dir).staged.all_rows("project_expense")
    model = CategoryModel(spark, _folder(spark, output_dir, "expense_category"))
    predictions = _predict(model, *split_expenses_by_cutoff(expenses, cutoff), retrain)
    return predictions.select("expense_id", "known_category", "predicted_category")


def project_outlook_forecast(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Forecast each active project's monthly revenue and cost through completion, with 80% prediction intervals.

    Plans, prices and statuses come from the latest extract on or before ``as_of``, so past forecasts can be
    reproduced and backtested against actuals.
    """
    current_marts = Marts.open(spark, source_dir, as_of=as_of)
    as_of_marts = current_marts.with_sources(
        {"project": get_projects_as_of(current_marts.sources, as_of)}
    )
    return forecast_project_outlook(
        as_of_marts.staged.projects, as_of_marts.monthly_ledger, as_of
    )
