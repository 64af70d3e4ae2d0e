"""Training, persistence and scoring for MLlib pipelines."""

import uuid
from abc import ABC, abstractmethod

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession

from martwright.operators.lineage import persisted
from martwright.sources.files import HadoopFolder


class PersistedModel(ABC):
    """A model persisted in ``folder``, so that one job can train it and others can score new rows later.

    Each training run is saved to its own directory and then published, so an interrupted run leaves the
    previous model in use.
    """

    #: The name of the column that ``score`` adds.
    output: str

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self._releases = HadoopFolder(spark, f"{folder}/releases")
        self._fitted: PipelineModel | None = None

    def train(self, train_df: DataFrame) -> None:
        """Fit and save the model. If the training set is empty, the model returns the fallback prediction."""
        with persisted(self._labelled(self._with_features(train_df))) as prepared_df:
            model = (
                PipelineModel([]) if prepared_df.isEmpty() else self._fit(prepared_df)
            )
        model_name = f"model-{uuid.uuid4().hex}"
        model.save(f"{self.folder}/{model_name}")
        self._releases.publish_text(f"{len(self._released()) + 1:06d}.txt", model_name)
        self._fitted = model

    def score(self, df: DataFrame) -> DataFrame:
        """Add a prediction column using the latest saved model."""
        model = self._fitted or self._load()
        prediction = self._prediction(model) if model.stages else self._fallback()
        return model.transform(self._with_features(df)).select(
            *df.columns, prediction.alias(self.output)
        )

    def _released(self) -> list[str]:
        return [name for name in self._releases.names() if name.endswith(".txt")]

    def _load(self) -> PipelineModel:
        release_files = self._released()
        if not release_files:
            raise FileNotFoundError(f"No model is stored in {self.folder}")
        return PipelineModel.load(
            f"{self.folder}/{self._releases.read_text(release_files[-1])}"
        )

    @abstractmethod
    def _with_features(self, df: DataFrame) -> DataFrame:
        """Add the pipeline's feature columns."""

    @abstractmethod
    def _labelled(self, train_df: DataFrame) -> DataFrame:
        """Select only the feature and label columns."""

    @abstractmethod
    def _fit(self, train_df: DataFrame) -> PipelineModel:
        """Fit the pipeline on a non-empty training set."""

    @abstractmethod
    def _prediction(self, model: PipelineModel) -> Column:
        """Build the prediction expression from the fitted pipeline's output columns."""

    @abstractmethod
    def _fallback(self) -> Column:
        """Return the default prediction, used when the training set was empty."""
