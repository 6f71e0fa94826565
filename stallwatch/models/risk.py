"""Predict the probability that a request times out, using only features available before execution."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stallwatch.functions.clock import timestamp_ntz_literal
from stallwatch.functions.events import is_timeout
from stallwatch.functions.sql_text import extract_named_arguments
from stallwatch.models.classifier import Classifier
from stallwatch.operators.feed import distinct_requests
from stallwatch.scratch import materialize, new_scratch_path
from stallwatch.sources.inputs import Inputs
from stallwatch.sources.tables import Table

EVALUATION_SCHEMA = "requests bigint, timeout_share double, mean_risk double, brier_score double, area_under_roc double"


def _categories() -> dict[str, Column]:
    return {
        "server": F.col("server_id").cast("string"),
        "kind": F.col("event_name"),
        "user": F.lower(F.rtrim("username")),
        "database": F.lower(F.rtrim("database_name")),
        "procedure": F.lower(F.rtrim("object_name")),
        "query": F.nullifzero("query_hash").cast("string"),
        "plan": F.col("plan_handle"),
        "arguments": F.transform(
            extract_named_arguments("sql_text"),
            lambda argument: F.xxhash64(argument).cast("string"),
        ),
    }


def build_labeled_examples(completions: DataFrame) -> DataFrame:
    """Return the pre-execution features and ``timed_out`` label of each distinct request with a known result."""
    features = (column.alias(name) for name, column in _categories().items())
    return distinct_requests(
        completions.dropna(subset="result_code"),
        *features,
        is_timeout().alias("timed_out"),
    )


class RiskModel:
    """Timeout risk model saved under ``path``. Each evaluation appends a row to its ``quality`` table."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._classifier = Classifier(spark, f"{path}/risk/model", list(_categories()))
        self.quality = Table(spark, f"{path}/risk/quality", EVALUATION_SCHEMA)

    def train(self, completions: DataFrame) -> None:
        """Fit and save the model. Earlier versions stay on disk, and scoring uses the latest."""
        self._classifier.train(build_labeled_examples(completions), "timed_out")

    def score(self, requests: DataFrame) -> DataFrame:
        """Add a ``risk`` column using the saved model. Requests can be scored before they run."""
        return self._with_risk(requests.withColumns(_categories())).select(
            *requests.columns, "risk"
        )

    def evaluate(self, completions: DataFrame) -> DataFrame:
        """Score held-out requests, write the evaluation metrics, and return ``(event_id, timed_out, risk)``."""
        scored = materialize(
            self._with_risk(build_labeled_examples(completions)).select(
                "event_id", "timed_out", "risk"
            )
        )
        labeled = scored.withColumn("label", F.col("timed_out").cast("double"))
        auc = BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(labeled)
        self.quality.write(
            labeled.agg(
                F.count("*").alias("requests"),
                F.avg("label").alias("timeout_share"),
                F.avg("risk").alias("mean_risk"),
                F.avg((F.col("risk") - F.col("label")) ** 2).alias("brier_score"),
                F.when(F.min("label") < F.max("label"), auc).alias("area_under_roc"),
            )
        )
        return scored

    def _with_risk(self, df: DataFrame) -> DataFrame:
        return self._classifier.with_probability(df, "risk")


def timeout_risk_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = datetime(2024, 4, 8),
) -> DataFrame:
    """Train on the requests before ``cutoff`` (UTC), and return risk scores for those at or after it."""
    completions = Inputs(spark, data_dir).completions
    is_before_cutoff = F.col("event_time_utc") < timestamp_ntz_literal(cutoff)
    model = RiskModel(spark, output_dir or new_scratch_path(spark, "risk-model"))
    model.train(completions.filter(is_before_cutoff))
    return model.evaluate(completions.filter(~is_before_cutoff))
