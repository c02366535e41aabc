"""Splits, folds and rebalancing of the applicant table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskroll.operators import sampling
from riskroll.sources.tables import read_table

DEFAULT_SEED = 42


def train_test_split(spark: SparkSession, root: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Seeded, unstratified split with exactly ceil(n / 5) test applicants."""
    app = read_table(spark, root, "application_train").select("SK_ID_CURR")
    return sampling.split_train_test(app, "SK_ID_CURR", seed).select("SK_ID_CURR", "split")


def stratified_folds(spark: SparkSession, root: str) -> DataFrame:
    """Four unshuffled class-preserving folds in SK_ID_CURR order."""
    app = read_table(spark, root, "application_train").select("SK_ID_CURR", "TARGET")
    return sampling.stratified_folds(app, "SK_ID_CURR", "TARGET").select("SK_ID_CURR", "TARGET", "fold")


def random_undersample(spark: SparkSession, root: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Every defaulting applicant plus a seeded subset of the others at ratio 0.66."""
    app = read_table(spark, root, "application_train").select("SK_ID_CURR", "TARGET")
    return sampling.undersample(app, "SK_ID_CURR", "TARGET", seed)
