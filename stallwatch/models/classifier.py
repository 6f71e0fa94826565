"""Logistic regression with feature hashing, so model size does not grow with the number of servers or statements."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from stallwatch.scratch import materialize_and_count
from stallwatch.sources.tables import LoadDirectories

# Regularization strength in rows: a category needs several examples before it noticeably affects the estimate.
_PENALTY_ROWS = 3.0


class NotConvergedError(RuntimeError):
    """Raised when training reaches the iteration limit without converging."""


class Classifier:
    """Binary classifier on the ``categories`` columns, each of which holds a string or an array of strings.

    Each training run saves a new version under ``path``, and scoring reloads the latest. Categories are hashed into
    ``weights`` features, regardless of the row count.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        categories: Sequence[str],
        weights: int = 2**18,
    ) -> None:
        self._versions = LoadDirectories(spark, path)
        self._categories = categories
        self._weights = weights

    def train(
        self, examples: DataFrame, label_col: str, max_iterations: int = 1_000
    ) -> None:
        """Fit and save a model for the boolean ``label_col``. Raise without saving if it does not converge.

        One featureless example per class is added so that the fit is still defined when a class is missing.
        """
        dummy_rows = examples.sparkSession.range(2, numPartitions=1).select(
            F.array(), F.col("id").cast("double")
        )
        labeled = self._with_terms(examples).select(
            "terms", F.col(label_col).cast("double").alias("label")
        )
        train_df, num_rows = materialize_and_count(labeled.union(dummy_rows))
        hasher = HashingTF(
            inputCol="terms",
            outputCol="features",
            numFeatures=self._weights,
            binary=True,
        )
        regression = LogisticRegression(
            regParam=_PENALTY_ROWS / num_rows,
            standardization=False,
            maxIter=max_iterations,
            tol=1e-4,
            family="binomial",
        )
        # Disable unused output columns, as each one would convert every row's vector again.
        regression.setRawPredictionCol("").setPredictionCol("")
        model = Pipeline(stages=[hasher, regression]).fit(train_df)
        staging_path = self._versions.draft()
        if model.stages[-1].summary.totalIterations >= max_iterations:
            raise NotConvergedError(
                f"The classifier had not settled after {max_iterations} iterations."
            )
        model.save(staging_path)
        self._versions.commit(staging_path)

    def with_probability(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the latest saved model's probability as ``output_col``. Null and unseen categories are allowed."""
        scored = PipelineModel.load(
            self._versions.folder(self._versions.last())
        ).transform(self._with_terms(df))
        return scored.select(
            *df.columns, vector_to_array(F.col("probability"))[1].alias(output_col)
        )

    def _with_terms(self, df: DataFrame) -> DataFrame:
        terms = []
        for name in self._categories:
            values = (
                F.col(name)
                if isinstance(df.schema[name].dataType, ArrayType)
                else F.array(name)
            )
            terms.append(
                F.transform(values, lambda value: F.concat(F.lit(f"{name}="), value))
            )
        return df.withColumn(
            "terms", F.array_compact(F.flatten(F.array_compact(F.array(*terms))))
        )
