"""End-to-end feature jobs: clean each history table, roll it up to its
parent, attach it, and clean and roll up again, up to one row per applicant.

Each level is materialized with a reliable checkpoint into the shared
folder before the next level is fitted, so the lineage stays one level deep
and a lost executor recomputes one level, not the whole hierarchy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskroll.functions.expressions import quote
from riskroll.operators import cleaning, derive
from riskroll.operators.rollup import attach_counts, child_count, left_join_suffixed
from riskroll.session import cut_lineage, fresh_path
from riskroll.sources.tables import read_table

# History tables under previous loans: (table, derived columns, join suffixes).
LOAN_HISTORIES = (
    ("pos_cash_balance", derive.pos_cash_derived, ("_prev", "_pos")),
    ("installments_payments", derive.instalment_derived, ("_prev", "_instal")),
    ("credit_card_balance", derive.credit_card_derived, ("_prev", "_cred")),
)


def clean_and_rollup(df: DataFrame, key: str, protect=()) -> DataFrame:
    """Fit the cleaning chain on ``df`` and aggregate the cleaned rows per ``key``."""
    model = cleaning.fit_cleaner(df, protect=protect)
    return cleaning.rollup(model.transform(df), model, key)


def clean_application_table(spark: SparkSession, root: str) -> DataFrame:
    """The applicant table through the whole cleaning chain (TARGET protected from pruning)."""
    app = read_table(spark, root, "application_train")
    model = cleaning.fit_cleaner(app, protect=["TARGET"])
    return cleaning.sanitize_columns(model.transform(app))


def _long(wide: DataFrame, table: str, key: str) -> DataFrame:
    feats = [c for c in wide.columns if c != key]
    items = F.expr("explode(array(" + ", ".join(
        f"named_struct('feature', '{c}', 'value', CAST({quote(c)} AS DOUBLE))" for c in feats) + "))")
    return wide.select(F.lit(table).alias("table"), F.col(key).cast("long").alias("key"), items.alias("p")) \
        .select("table", "key", "p.feature", "p.value")


def clean_rollup_child_table(spark: SparkSession, root: str) -> DataFrame:
    """Each history table cleaned and rolled up to its parent key, in long form
    (table, key, feature, value)."""
    parts = []
    for table, fn, _ in LOAN_HISTORIES:
        parts.append(_long(clean_and_rollup(fn(read_table(spark, root, table)), "SK_ID_PREV"), table, "SK_ID_PREV"))
    bb = derive.bureau_balance_derived(read_table(spark, root, "bureau_balance"))
    parts.append(_long(clean_and_rollup(bb, "SK_ID_BUREAU"), "bureau_balance", "SK_ID_BUREAU"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def loans_with_histories(spark: SparkSession, root: str) -> DataFrame:
    prev = read_table(spark, root, "previous_application")
    for table, fn, suffixes in LOAN_HISTORIES:
        r = cut_lineage(clean_and_rollup(fn(read_table(spark, root, table)), "SK_ID_PREV"))
        prev = left_join_suffixed(prev, r, "SK_ID_PREV", suffixes)
    return cut_lineage(prev)


def previous_loan_features(spark: SparkSession, root: str) -> DataFrame:
    """Loan histories rolled up to loans, attached, then loans rolled up to applicants."""
    return clean_and_rollup(loans_with_histories(spark, root), "SK_ID_CURR")


def credits_with_history(spark: SparkSession, root: str) -> DataFrame:
    bureau = derive.bureau_derived(read_table(spark, root, "bureau"))
    bb = derive.bureau_balance_derived(read_table(spark, root, "bureau_balance"))
    r = cut_lineage(clean_and_rollup(bb, "SK_ID_BUREAU"))
    return cut_lineage(left_join_suffixed(bureau, r, "SK_ID_BUREAU", ("_bur", "_burbal")))


def bureau_credit_features(spark: SparkSession, root: str) -> DataFrame:
    """Monthly statuses rolled up to credits, attached with loan rate, then credits to applicants."""
    return clean_and_rollup(credits_with_history(spark, root), "SK_ID_CURR")


def applicant_feature_rows(spark: SparkSession, root: str) -> DataFrame:
    """Applicants with history counts, both roll-ups and derived ratios, before the final clean."""
    app = read_table(spark, root, "application_train")
    prev = read_table(spark, root, "previous_application")
    bureau = read_table(spark, root, "bureau")
    app = attach_counts(app, child_count(prev, "SK_ID_CURR", "SK_ID_PREV", "previousAppCounts"),
                        "SK_ID_CURR", ["previousAppCounts"])
    app = left_join_suffixed(app, cut_lineage(previous_loan_features(spark, root)), "SK_ID_CURR", ("_curr", "_prev"))
    app = attach_counts(app, child_count(bureau, "SK_ID_CURR", "SK_ID_BUREAU", "previousLoanCounts"),
                        "SK_ID_CURR", ["previousLoanCounts"])
    app = left_join_suffixed(app, cut_lineage(bureau_credit_features(spark, root)), "SK_ID_CURR", ("_curr", "_bureau"))
    return cut_lineage(derive.application_derived(app))


def build_applicant_features(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """One cleaned, finite feature row per applicant; writes features, features-only and label tables."""
    rows = applicant_feature_rows(spark, root)
    model = cleaning.fit_cleaner(rows, protect=["TARGET"])
    feats = cleaning.sanitize_columns(model.transform(rows))
    out = out_dir or fresh_path(spark, "applicant-features")
    feats.write.mode("errorifexists").parquet(f"{out}/features")
    stored = spark.read.parquet(f"{out}/features")
    stored.drop("TARGET").write.mode("errorifexists").parquet(f"{out}/features_x")
    stored.select("SK_ID_CURR", "TARGET").write.mode("errorifexists").parquet(f"{out}/features_y")
    return stored
