"""Fits of the cleaning steps on the applicant table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskroll.operators import fitting, profile
from riskroll.plans.profiles import numeric_features
from riskroll.sources.tables import read_table


def impute_medians(spark: SparkSession, root: str) -> DataFrame:
    """Median of every numeric applicant feature and the cells it fills."""
    app = read_table(spark, root, "application_train")
    return fitting.median_fit(app, numeric_features(app))


def robust_scale_params(spark: SparkSession, root: str) -> DataFrame:
    """Centre (median) and scale (interquartile range) of every numeric feature."""
    app = read_table(spark, root, "application_train")
    return fitting.robust_scale_fit(app, numeric_features(app))


def winsorize_bounds(spark: SparkSession, root: str) -> DataFrame:
    """One-percent tail clipping bounds of every numeric applicant column."""
    app = read_table(spark, root, "application_train")
    return fitting.winsor_fit(app, numeric_features(app, exclude=()))


def one_hot_levels(spark: SparkSession, root: str) -> DataFrame:
    """Sorted levels and unique feature names of every text applicant column."""
    app = read_table(spark, root, "application_train")
    cats = profile.columns_by_role(app, "categorical")
    rows = fitting.one_hot_names(fitting.category_levels(app, cats, most=None))
    return spark.createDataFrame(rows, "column string, level string, position int, feature_name string")
