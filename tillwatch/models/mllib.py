"""Adapter for using any ``pyspark.ml`` classifier in a model set."""

from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.columns import VECTOR_COLUMN, quote_identifier
from tillwatch.models.base import Constants, Model, TrainingSet
from tillwatch.runtime import create_local_dataframe


def to_mllib_dataset(training: TrainingSet) -> DataFrame:
    """Convert the training set to ``features``, ``label`` and a class-balancing ``weight``."""
    training.counts.require_both()
    return training.rows.select(
        array_to_vector(VECTOR_COLUMN).alias("features"),
        F.col("is_fraud").cast("double").alias("label"),
        training.counts.balanced_weight().alias("weight"),
    )


@dataclass(frozen=True)
class MLlibModel(Model):
    """A fitted ``pyspark.ml`` classifier, saved in MLlib format alongside a table of its stages."""

    family = "mllib"

    pipeline: PipelineModel

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        features_df = df.select(
            F.struct(*map(quote_identifier, df.columns)).alias("row"),
            array_to_vector(VECTOR_COLUMN).alias("features"),
        )
        fraud_probability = vector_to_array(F.col("probability"))[1]
        return self.pipeline.transform(features_df).select(
            "row.*", fraud_probability.alias(output_col)
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        stage_names = (type(stage).__name__ for stage in self.pipeline.stages)
        return create_local_dataframe(
            spark, enumerate(stage_names), "stage_no bigint, stage string"
        )

    @classmethod
    def from_table(cls, table: DataFrame, constants: Constants) -> "MLlibModel":
        model_dir = table.inputFiles()[0].rsplit("/", 1)[0]
        return cls(PipelineModel.load(f"{unquote(model_dir)}/_stages"))

    def save_extras(self, model_dir: str) -> None:
        self.pipeline.save(f"{model_dir}/_stages")


@dataclass(frozen=True, repr=False)
class MLlibClassifier:
    """Learner that wraps any ``pyspark.ml`` estimator whose model outputs ``probability``.

    The estimator is fitted on the ``features`` and ``label`` columns. Set its ``weightCol`` to
    ``weight`` to balance the classes.
    """

    estimator: Estimator

    def fit(self, training: TrainingSet) -> MLlibModel:
        """Fit the estimator on the training split."""
        return MLlibModel(
            PipelineModel([self.estimator.fit(to_mllib_dataset(training))])
        )

    def __repr__(self) -> str:
        params = {
            param.name: value
            for param, value in self.estimator.extractParamMap().items()
        }
        return f"MLlibClassifier({type(self.estimator).__name__}, {sorted(params.items())})"
