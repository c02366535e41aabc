"""Profiles and data-quality jobs over the source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskroll.functions.expressions import finite
from riskroll.operators import profile, ranks
from riskroll.sources.tables import KEYS, PARENTS, SOURCE_TABLES, read_table, read_tables
from riskroll.session import fresh_path

PROFILED_TABLES = SOURCE_TABLES + ("score_requests",)


def _raw(spark, root, tables):
    """Tables as stored (NaN kept), for profiles that count NaN themselves."""
    return {t: read_table(spark, root, t, nan_as_null=False) for t in tables}


def column_roles(spark: SparkSession, root: str) -> DataFrame:
    """Role of every column of every table, from the schemas."""
    return profile.column_roles(spark, _raw(spark, root, PROFILED_TABLES))


def missing_profile(spark: SparkSession, root: str) -> DataFrame:
    """Missing cells (NULL or NaN) per column of every table."""
    return profile.missing_profile(_raw(spark, root, PROFILED_TABLES))


def drop_sparse_columns(spark: SparkSession, root: str) -> DataFrame:
    """Keep a column of a source table iff under half of its cells are missing."""
    return profile.sparse_column_decisions(profile.missing_profile(_raw(spark, root, SOURCE_TABLES)))


def drop_sparse_rows(spark: SparkSession, root: str) -> DataFrame:
    """Keep an applicant iff under 30% of its cells among the dense columns are missing."""
    app = read_table(spark, root, "application_train", nan_as_null=False)
    dense = profile.dense_columns(app)
    m = profile.missing_in_row(app, dense)
    return app.select(
        "SK_ID_CURR", m.alias("missing_cells"), (m / F.lit(len(dense)) < F.lit(0.3)).alias("kept")
    )


def numeric_features(df: DataFrame, exclude=("TARGET",)) -> list[str]:
    return profile.columns_by_role(df, "numeric", exclude=exclude)


def distinct_profile(spark: SparkSession, root: str) -> DataFrame:
    """Finite values and distinct finite values of each numeric applicant column."""
    app = read_table(spark, root, "application_train")
    cols = numeric_features(app, exclude=())
    long = ranks.to_long(app, [], cols)
    per_value = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("cnt"))
    got = per_value.groupBy("column").agg(
        F.sum("cnt").cast("long").alias("n"), F.count(F.lit(1)).cast("long").alias("distinct")
    )
    names = spark.createDataFrame([(c, i) for i, c in enumerate(cols)], "column string, _pos int")
    return (
        F.broadcast(names).join(got, "column", "left")
        .select("column", F.coalesce("n", F.lit(0)).alias("n"), F.coalesce("distinct", F.lit(0)).alias("distinct"))
    )


def class_prevalence(spark: SparkSession, root: str) -> DataFrame:
    """Share of defaulting applicants."""
    app = read_table(spark, root, "application_train")
    return app.agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col("TARGET") == 1, 1)).alias("positives")
    ).select(
        F.col("rows").cast("long"), F.col("positives").cast("long"),
        (F.col("positives") / F.col("rows")).alias("prevalence"),
    )


def class_weights(spark: SparkSession, root: str) -> DataFrame:
    """Balanced weight n / (2 * class rows) per TARGET value."""
    app = read_table(spark, root, "application_train")
    counts = app.groupBy("TARGET").agg(F.count(F.lit(1)).alias("rows"))
    n = F.sum("rows").over(Window.partitionBy())
    return counts.select(
        F.col("TARGET").cast("int"), F.col("rows").cast("long"), (n / (2.0 * F.col("rows"))).alias("weight")
    )


def approx_column_medians(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median (rank error under 1%) of every measure of the instalment table."""
    inst = read_table(spark, root, "installments_payments")
    cols = [c for c in inst.columns if c not in ("SK_ID_PREV", "SK_ID_CURR")]
    long = ranks.to_long(inst, [], cols)
    got = long.groupBy("column").agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.percentile_approx("value", 0.5, 10000).alias("median_approx"),
    )
    names = spark.createDataFrame([(c,) for c in cols], "column string")
    return F.broadcast(names).join(got, "column", "left").select(
        "column", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "median_approx"
    )


# Columns whose estimate is at or below this get an exact recount.
EXACT_BELOW = 200


def approx_distinct_profile(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct non-NULL values per column of the instalment table.

    HyperLogLog++ (relative error 1%) in one pass; columns estimated at no
    more than ``EXACT_BELOW`` values are recounted exactly, which is cheap
    because they have few distinct values.  NaN is one value.
    """
    inst = read_table(spark, root, "installments_payments", nan_as_null=False)
    cols = inst.columns
    est = inst.agg(*[F.approx_count_distinct(c, 0.01).alias(f"_{i}") for i, c in enumerate(cols)]).first()
    small = [c for i, c in enumerate(cols) if est[f"_{i}"] <= EXACT_BELOW]
    exact = {}
    if small:
        row = inst.agg(*[F.count_distinct(c).alias(f"_{i}") for i, c in enumerate(small)]).first()
        exact = {c: row[f"_{i}"] for i, c in enumerate(small)}
    rows = [(c, int(exact.get(c, est[f"_{i}"]))) for i, c in enumerate(cols)]
    return spark.createDataFrame(rows, "column string, distinct_approx bigint")


def validate_source_tables(spark: SparkSession, root: str) -> DataFrame:
    """Rows, null keys, repeated keys, repeated rows and orphan rows per source table.

    Each measure is a one-row aggregate tagged (table, metric); all of them
    are unioned and pivoted in a single job.
    """
    tables = read_tables(spark, root, SOURCE_TABLES)
    unique_key = {"application_train": "SK_ID_CURR", "previous_application": "SK_ID_PREV",
                  "bureau": "SK_ID_BUREAU"}

    def tag(df, table, metric, value):
        return df.agg(value.cast("long").alias("value")).select(
            F.lit(table).alias("table"), F.lit(metric).alias("metric"), "value")

    parts = []
    for t in SOURCE_TABLES:
        df = tables[t]
        null_any = F.lit(False)
        for c in [c for c in df.columns if "SK_ID_" in c]:
            null_any = null_any | F.col(c).isNull()
        parts.append(tag(df, t, "rows", F.count(F.lit(1))))
        parts.append(tag(df, t, "null_keys", F.count(F.when(null_any, 1))))
        parts.append(tag(df.distinct(), t, "distinct_rows", F.count(F.lit(1))))
        if t in unique_key:
            k = unique_key[t]
            parts.append(tag(df.where(F.col(k).isNotNull()).select(k).distinct(), t, "distinct_keys",
                             F.count(F.lit(1))))
        if t in PARENTS:
            parent, key = PARENTS[t]
            pk = tables[parent].select(key).where(F.col(key).isNotNull()).distinct()
            parts.append(tag(df.select(key).join(pk, key, "left_anti"), t, "orphan_rows", F.count(F.lit(1))))
    long = parts[0]
    for p in parts[1:]:
        long = long.unionByName(p)

    def m(name):
        return F.max(F.when(F.col("metric") == name, F.col("value")))

    wide = long.groupBy("table").agg(
        m("rows").alias("rows"), m("null_keys").alias("null_keys"), m("distinct_rows").alias("distinct_rows"),
        m("distinct_keys").alias("distinct_keys"), m("orphan_rows").alias("orphan_rows"),
    )
    return wide.select(
        "table", "rows", "null_keys",
        F.coalesce(F.col("rows") - F.col("distinct_keys"), F.lit(0)).cast("long").alias("repeated_keys"),
        (F.col("rows") - F.col("distinct_rows")).cast("long").alias("repeated_rows"),
        F.coalesce("orphan_rows", F.lit(0)).cast("long").alias("orphan_rows"),
    )


ORPHAN_CHILDREN = ("pos_cash_balance", "installments_payments", "credit_card_balance", "bureau_balance")


def split_orphans(tables: dict[str, DataFrame], child: str) -> tuple[DataFrame, DataFrame]:
    """(kept, quarantined) rows of a history table by whether its parent key is known."""
    parent, key = PARENTS[child]
    known = tables[parent].select(key).where(F.col(key).isNotNull()).distinct()
    df = tables[child]
    return df.join(known, key, "left_semi"), df.join(known, key, "left_anti")


def quarantine_orphan_rows(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write kept and quarantined rows of each history table; count orphans per unknown key."""
    tables = read_tables(spark, root, SOURCE_TABLES)
    out_dir = out_dir or fresh_path(spark, "orphan-split")
    counts = None
    for child in ORPHAN_CHILDREN:
        _, key = PARENTS[child]
        kept, orphan = split_orphans(tables, child)
        kept.write.mode("errorifexists").parquet(f"{out_dir}/{child}/kept")
        orphan.write.mode("errorifexists").parquet(f"{out_dir}/{child}/quarantine")
        q = spark.read.parquet(f"{out_dir}/{child}/quarantine")
        part = q.groupBy(F.col(key).alias("parent_key")).agg(F.count(F.lit(1)).cast("long").alias("rows"))
        part = part.select(F.lit(child).alias("table"), "parent_key", "rows")
        counts = part if counts is None else counts.unionByName(part)
    return counts
