"""Metric jobs over a stand-in score: one minus the second external score.

The applicant table carries no model output, so these jobs score applicants
by ``1 - EXT_SOURCE_2`` (higher = riskier) over rows where it is finite, and
evaluate that score against TARGET exactly as a model's output would be.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskroll.functions.expressions import finite
from riskroll.operators import metrics
from riskroll.sources.tables import read_table

DEFAULT_THRESHOLD = 0.5


def stand_in_scores(spark: SparkSession, root: str) -> DataFrame:
    """(SK_ID_CURR, label, score) with score = 1 - EXT_SOURCE_2 where finite."""
    app = read_table(spark, root, "application_train")
    return app.where(finite("EXT_SOURCE_2")).select(
        "SK_ID_CURR", F.col("TARGET").alias("label"), (F.lit(1.0) - F.col("EXT_SOURCE_2")).alias("score")
    )


def _predicted(spark, root, threshold):
    s = stand_in_scores(spark, root)
    return s.withColumn("prediction", metrics.predict(F.col("score"), threshold))


def confusion_matrix(spark: SparkSession, root: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    cm = metrics.confusion_counts(_predicted(spark, root, threshold))
    return cm.select(F.lit(float(threshold)).alias("threshold"), "tn", "fp", "fn", "tp")


def normalized_gain(spark: SparkSession, root: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    cm = metrics.confusion_counts(_predicted(spark, root, threshold))
    return cm.select(F.lit(float(threshold)).alias("threshold"), "tn", "fp", "fn", "tp",
                     metrics.gain_expr().alias("gain"))


def label_auc_and_accuracy(spark: SparkSession, root: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    cm = metrics.confusion_counts(_predicted(spark, root, threshold))
    return cm.select(F.lit(float(threshold)).alias("threshold"),
                     metrics.accuracy_expr().alias("accuracy"), metrics.label_auc_expr().alias("label_auc"))


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    return metrics.roc_auc(stand_in_scores(spark, root))


def pr_curve(spark: SparkSession, root: str) -> DataFrame:
    return metrics.pr_curve(stand_in_scores(spark, root))


def pr_auc(spark: SparkSession, root: str) -> DataFrame:
    return metrics.pr_auc(stand_in_scores(spark, root))


def brier_score(spark: SparkSession, root: str) -> DataFrame:
    return metrics.brier(stand_in_scores(spark, root))


def classification_report(spark: SparkSession, root: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    return metrics.classification_report(_predicted(spark, root, threshold))


def gain_by_threshold(spark: SparkSession, root: str) -> DataFrame:
    return metrics.gain_by_threshold(stand_in_scores(spark, root), metrics.threshold_grid(40))
