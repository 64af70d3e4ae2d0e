"""Category prediction for expense lines. Uncategorized lines are otherwise missing from the mart's category reports."""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.learning.model import PersistedModel

# The full model is sent to every task and takes 128 kB per category.
MAX_CATEGORIES = 1000


def split_expenses_by_cutoff(
    expenses: DataFrame, cutoff: date
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate expense lines and split them into training and scoring sets.

    Categorized lines dated before the cutoff are used for training, and all others for scoring.
    ``known_category`` is the category, lowercased and trimmed to normalize manual input.
    """
    expense_lines = expenses.select(
        "expense_id",
        "description",
        "expense_amount",
        "is_billable",
        F.expr("nullif(lower(trim(category_name)), '') AS known_category"),
        (F.col("expense_date") < cutoff).alias("is_early"),
    ).distinct()
    is_training_row = F.expr("known_category IS NOT NULL AND is_early IS TRUE")
    return expense_lines.filter(is_training_row), expense_lines.filter(~is_training_row)


class CategoryModel(PersistedModel):
    """Naive Bayes classifier over description tokens, the amount's order of magnitude and the billable flag.

    Training is a single counting pass, so the model doesn't depend on row order or partitioning.
    Training data requires ``known_category``.
    """

    output = "predicted_category"

    def _with_features(self, df: DataFrame) -> DataFrame:
        # Case-fold by uppercasing first, so that 'Straße' and 'STRASSE' produce the same token.
        text = F.lower(F.upper(F.coalesce("description", F.lit(""))))
        tokens = F.regexp_extract_all(text, F.lit(r"\p{L}+"), 0)
        amount_token = F.concat_ws(
            "=", F.lit("size"), F.floor(F.log2(F.abs("expense_amount") + 1))
        )
        billable_token = F.concat_ws("=", F.lit("billable"), "is_billable")
        return df.withColumn(
            "terms", F.concat(tokens, F.array(amount_token, billable_token))
        )

    def _labelled(self, train_df: DataFrame) -> DataFrame:
        return train_df.select("terms", "known_category")

    def _fit(self, train_df: DataFrame) -> PipelineModel:
        num_categories = train_df.select("known_category").distinct().count()
        if num_categories > MAX_CATEGORIES:
            raise ValueError(
                f"The expense lines have {num_categories} categories, but a model holds {MAX_CATEGORIES}"
            )
        return Pipeline(
            stages=[
                StringIndexer(
                    inputCol="known_category",
                    outputCol="label",
                    stringOrderType="alphabetAsc",
                    handleInvalid="keep",
                ),
                HashingTF(
                    inputCol="terms",
                    outputCol="features",
                    numFeatures=1 << 14,
                    binary=True,
                ),
                NaiveBayes(smoothing=0.2),
            ]
        ).fit(train_df)

    def _prediction(self, model: PipelineModel) -> Column:
        categories = list(model.stages[0].labelsArray[0])
        return F.lit(categories)[F.col("prediction").cast("int")]

    def _fallback(self) -> Column:
        return F.lit(None).cast("string")
