"""Pairwise statistics of the applicant table and the pruning they drive."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskroll.operators import profile, stats
from riskroll.plans.profiles import numeric_features
from riskroll.session import stored
from riskroll.sources.tables import read_table

COLLINEAR_R = 0.85
DEPENDENT_P = 0.01


def _app(spark, root):
    return read_table(spark, root, "application_train")


def _pairs_frame(spark, cols):
    return spark.createDataFrame(list(combinations(cols, 2)), "col_a string, col_b string")


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Pearson r of every pair of numeric applicant features over rows where both are finite."""
    app = _app(spark, root)
    return stats.correlation_pairs(app, numeric_features(app))


def contingency_tables(spark: SparkSession, root: str) -> DataFrame:
    """Counts of every level combination of every pair of text columns, zeros included."""
    app = _app(spark, root)
    return stats.contingency_counts(app, profile.columns_by_role(app, "categorical"))


def _chi_pairs(spark, df, cols):
    tests = stats.chi_square(stats.filled_cells(df, cols))
    return _pairs_frame(spark, cols).join(tests, ["col_a", "col_b"], "left").select(
        "col_a", "col_b",
        F.coalesce("cells", F.lit(0)).cast("long").alias("cells"),
        "min_cell",
        F.coalesce("eligible", F.lit(False)).alias("eligible"),
        "dof", "statistic", "p_value",
    )


def chi_square_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Independence test of every pair of text columns whose cells all exceed five."""
    app = _app(spark, root)
    return _chi_pairs(spark, app, profile.columns_by_role(app, "categorical"))


def kept_rows(app: DataFrame) -> DataFrame:
    """Applicants with under 30% missing cells among the columns under half missing, stored, and these columns."""
    dense = profile.dense_columns(app)
    return stored(app.where(profile.missing_in_row(app, dense) / F.lit(len(dense)) < F.lit(0.3)), "kept-rows"), dense


def _decisions(spark, cols, missing, marked):
    rows = [(c, int(missing[c]), c not in marked) for c in cols]
    return spark.createDataFrame(rows, "column string, missing bigint, kept boolean")


def prune_collinear(spark: SparkSession, root: str) -> DataFrame:
    """Drop one column of each pair with r > 0.85: the one with more missing cells."""
    app = _app(spark, root)
    rows, dense = kept_rows(app)
    cand = [c for c in numeric_features(app) if c in dense]
    miss = {r["column"]: r["missing"] for r in profile.missing_counts(rows.select(*cand), "_").collect()}
    pairs = stats.correlation_pairs(rows, cand).collect()
    hits = [(p["col_a"], p["col_b"]) for p in pairs if p["r"] is not None and p["r"] > COLLINEAR_R]
    marked = stats.mark_pairs(cand, miss, hits)
    return _decisions(spark, cand, miss, marked)


def prune_dependent(spark: SparkSession, root: str) -> DataFrame:
    """Drop one column of each dependent text pair (p < 0.01): the one with more nulls."""
    app = _app(spark, root)
    rows, dense = kept_rows(app)
    cand = [c for c in profile.columns_by_role(app, "categorical") if c in dense]
    miss = {r["column"]: r["missing"] for r in profile.missing_counts(rows.select(*cand), "_").collect()}
    tests = stats.chi_square(stats.filled_cells(rows, cand))
    hits = [(p["col_a"], p["col_b"]) for p in tests.collect()
            if p["eligible"] and p["p_value"] is not None and p["p_value"] < DEPENDENT_P]
    marked = stats.mark_pairs(cand, miss, hits)
    return _decisions(spark, cand, miss, marked)
