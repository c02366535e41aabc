"""Explanation jobs: tree Shapley contributions of the saved scoring model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskroll.operators import explain
from riskroll.plans.modeling import KEY, applicants, saved_model


def contributions_for(model, rows: DataFrame) -> DataFrame:
    cols = [f"_x{i}" for i in range(len(model.features))]
    return explain.shap_long(model.inputs(rows), KEY, cols, model.features, model.forest)


def tree_shap_contributions(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Each applicant's per-feature contribution to the model's log-odds, and the base value."""
    m = saved_model(spark, root, model_path)
    long = contributions_for(m, applicants(spark, root))
    return long.select(KEY, "feature", "value", "base_value")


def positive_contributions(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Features pushing each applicant toward default, largest first, ties in model order."""
    m = saved_model(spark, root, model_path)
    long = contributions_for(m, applicants(spark, root))
    return explain.rank_positive(long, KEY).select(KEY, "feature", "value", "rank")


def explain_applicant(spark: SparkSession, root: str, id: int | None = None,
                      model_path: str | None = None) -> DataFrame:
    """Contributions and positive ranks of one applicant (default: the smallest id)."""
    m = saved_model(spark, root, model_path)
    app = applicants(spark, root)
    if id is None:
        id = app.agg(F.min(KEY)).first()[0]
    one = app.where(F.col(KEY) == F.lit(int(id)))
    long = contributions_for(m, one)
    ranked = explain.rank_positive(long, KEY, "positive_rank").select(KEY, "feature", "positive_rank")
    return long.join(ranked, [KEY, "feature"], "left").select(
        KEY, "feature", "value", F.col("positive_rank").cast("int"), "base_value")


def explanation_payloads(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """One JSON explanation per applicant: values, names, positive pairs by rank."""
    m = saved_model(spark, root, model_path)
    long = contributions_for(m, applicants(spark, root))
    return explain.payloads(long, KEY)
