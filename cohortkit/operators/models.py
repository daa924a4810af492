"""Scoring with Spark ML: a standardized logistic regression trained on labelled rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fit_and_score(features: DataFrame, key: str, feature_cols: Sequence[str], label: str, train: Column,
                  score: str = "score", reg: float = 0.01) -> DataFrame:
    """Train on rows where ``train`` holds and score every row.

    Features are assembled, standardized and fed to a logistic regression
    (distributed L-BFGS); NULL features count as 0. ``score`` is the predicted
    probability of label 1, in [0, 1]. The same input gives the same scores.
    """
    x = features.select(key, F.col(label).cast("double").alias("_label"), train.alias("_train"),
                        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in feature_cols])
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=list(feature_cols), outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="_features", labelCol="_label", regParam=reg, maxIter=100),
    ])
    model = pipeline.fit(x.where(F.col("_train")))
    scored = model.transform(x)
    return scored.select(key, vector_to_array("probability")[1].alias(score))


def roc_auc(scored: DataFrame, score: str, label: str) -> float:
    """Area under the ROC curve of ``score`` against a 0/1 ``label``."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    x = scored.select(F.col(score).cast("double").alias("rawPrediction"), F.col(label).cast("double").alias("label"))
    return BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label",
                                         metricName="areaUnderROC").evaluate(x)
