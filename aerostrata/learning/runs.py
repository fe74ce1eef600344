"""Shared model training steps: run directories, persistence, scoring and metrics reporting."""

import json
import logging
from collections.abc import Mapping
from datetime import UTC, date, datetime
from typing import Any

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerostrata.functions.numbers import safe_divide
from aerostrata.plans.warehouse import Warehouse
from aerostrata.sinks.files import Folder
from aerostrata.sinks.scratch import materialized

log = logging.getLogger(__name__)

# Feature hashing avoids a pass to index the categories and gives unseen ones a neutral weight.
_NUM_HASHED_FEATURES = 2**14
# Train until the relative loss improvement is below `tol`, with no effective iteration limit.
_CONVERGENCE_PARAMS = {"tol": 1e-6, "maxIter": 2**31 - 1}
_SCORE_DECIMALS = 4


def is_before(timestamp_column: str, cutoff: date) -> Column:
    """Check whether the timestamp column is before the start of the cutoff date."""
    return F.col(timestamp_column) < F.lit(cutoff.isoformat()).cast("timestamp_ntz")


class ModelRun:
    """A single training run of a model, with its own directory so earlier runs are preserved."""

    def __init__(self, warehouse: Warehouse, name: str):
        self._name = name
        self._fit: dict[str, int] = {}
        run_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S.%f}"
        self.folder = Folder(warehouse.spark, warehouse.path(f"models/{name}/{run_id}"))

    def saved(self, model: PipelineModel) -> PipelineModel:
        """Save and reload the model so that scoring uses the persisted version."""
        model.save(self.folder.child("model"))
        return PipelineModel.load(self.folder.child("model"))

    def stored(self, df: DataFrame, name: str) -> DataFrame:
        """Write the DataFrame as Parquet under the run directory and read it back."""
        df.write.parquet(self.folder.child(name))
        return df.sparkSession.read.schema(df.schema).parquet(self.folder.child(name))

    def report(self, metrics: Mapping[str, Any]) -> None:
        """Log the run's evaluation metrics and save them alongside the model."""
        metrics = {**metrics, **self._fit}
        log.info("%s: %s", self._name, metrics)
        self.folder.write_text("report.json", json.dumps(metrics, indent=2))

    def classify(
        self,
        samples_df: DataFrame,
        label: Column,
        features: Mapping[str, Column],
        is_train: Column,
    ) -> DataFrame:
        """Fit a binary classifier on the `is_train` rows; return the rest with a `probability`."""
        estimator = LogisticRegression(
            regParam=0.003,
            standardization=False,
            family="binomial",
            **_CONVERGENCE_PARAMS,
        )
        probability = vector_to_array(F.col("probability"))[1]
        scored_df = self._score(
            samples_df, label, features, is_train, estimator, probability, untrained=0.5
        )
        self.report(area_under_curve(scored_df, F.col("label"), F.col("estimate")))
        return scored_df.withColumnRenamed("estimate", "probability")

    def regress(
        self,
        samples_df: DataFrame,
        label: Column,
        features: Mapping[str, Column],
        is_train: Column,
    ) -> DataFrame:
        """Fit a linear regression on the `is_train` rows; return the rest with an `estimate`."""
        estimator = LinearRegression(
            regParam=0.00005,
            standardization=False,
            solver="l-bfgs",
            **_CONVERGENCE_PARAMS,
        )
        prediction = F.col("prediction")
        return self._score(
            samples_df, label, features, is_train, estimator, prediction, untrained=0.0
        )

    def _score(
        self,
        samples_df: DataFrame,
        label: Column,
        features: Mapping[str, Column],
        is_train: Column,
        estimator: Estimator,
        prediction: Column,
        untrained: float,
    ) -> DataFrame:
        """Fit on the training rows and score the holdout rows.

        String features are categorical, numeric features are continuous, and nulls are ignored.
        If there are no training rows, every estimate defaults to `untrained`.
        """
        features_df = samples_df.withColumns(
            {**features, "label": label.cast("double"), "trains": is_train}
        )
        materialized_df = materialized(features_df, "cases")
        train_df = materialized_df.filter("trains")
        holdout_df = materialized_df.filter("NOT trains")
        if train_df.isEmpty():
            log.warning("%s has no past to learn from", self._name)
            return holdout_df.withColumn("estimate", F.lit(untrained))
        hasher = FeatureHasher(
            inputCols=list(features),
            outputCol="features",
            numFeatures=_NUM_HASHED_FEATURES,
        )
        fitted_model = Pipeline(stages=[hasher, estimator]).fit(train_df)
        self._fit = {"iterations": fitted_model.stages[-1].summary.totalIterations}
        model = self.saved(fitted_model)
        scored_df = model.transform(holdout_df).select(
            *samples_df.columns, "label", prediction.alias("estimate")
        )
        return self.stored(scored_df, "scores")


def area_under_curve(
    scored_df: DataFrame, label: Column, score: Column
) -> dict[str, Any]:
    """Return the row count and ROC AUC for a 0/1 label and a score in [0, 1].

    Scores are rounded to four decimals first, so the unpartitioned window has at most 10,001 rows.
    """
    histogram_df = scored_df.groupBy(
        F.round(score, _SCORE_DECIMALS).alias("score")
    ).agg(F.sum(label).alias("hits"), F.sum(1 - label).alias("misses"))
    positives = F.col("hits")
    negatives = F.col("misses")
    negatives_below = F.sum(negatives).over(Window.orderBy("score")) - negatives / 2
    metrics_df = histogram_df.withColumn("outranked", negatives_below).agg(
        F.zeroifnull(F.sum(positives + negatives)).cast("bigint").alias("scored"),
        safe_divide(
            F.sum(positives * F.col("outranked")), F.sum(positives) * F.sum(negatives)
        ).alias("roc_auc"),
    )
    return metrics_df.first().asDict()
