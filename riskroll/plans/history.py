"""Jobs over the loan and bureau histories: flags, counts and roll-ups.

Every per-applicant job pre-aggregates the large child table on its own key
first (partial aggregation on the map side), and only then joins the one-row-
per-key result to its parent.  A hot loan or credit therefore never meets a
join as a skewed key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskroll.functions.expressions import finite, gt, lt
from riskroll.operators import derive, ranks
from riskroll.operators.rollup import child_count, distinct_levels, level_rollup, rollup_stats
from riskroll.sources.tables import read_table


def _t(spark, root, name):
    return read_table(spark, root, name)


# ---- row-level flags -------------------------------------------------------

def pos_cash_flags(spark: SparkSession, root: str) -> DataFrame:
    """Late-payment flag and instalments paid of every POS cash month."""
    df = derive.pos_cash_derived(_t(spark, root, "pos_cash_balance"))
    return df.select(
        "SK_ID_PREV", "SK_ID_CURR", "MONTHS_BALANCE", "LATE_PAYMENT",
        F.col("INSTALLMENTS_PAID").cast("double").alias("INSTALLMENTS_PAID"),
    )


def instalment_flags(spark: SparkSession, root: str) -> DataFrame:
    """Late and underpaid flags of every instalment payment."""
    df = derive.instalment_derived(_t(spark, root, "installments_payments"))
    return df.select("SK_ID_PREV", "SK_ID_CURR", "NUM_INSTALMENT_NUMBER", "LATE", "LOW_PAYMENT")


def credit_card_flags(spark: SparkSession, root: str) -> DataFrame:
    """Over-limit, cleared, underpaid and late flags of every card month."""
    df = derive.credit_card_derived(_t(spark, root, "credit_card_balance"))
    return df.select(
        "SK_ID_PREV", "SK_ID_CURR", "MONTHS_BALANCE",
        "OVER_LIMIT", "BALANCE_CLEARED", "LOW_PAYMENT", "LATE",
    )


def bureau_loan_rate(spark: SparkSession, root: str) -> DataFrame:
    """Annuity-to-amount rate of every bureau credit."""
    df = derive.bureau_derived(_t(spark, root, "bureau"))
    return df.select("SK_ID_BUREAU", "SK_ID_CURR", "LOAN_RATE")


def bureau_balance_flags(spark: SparkSession, root: str) -> DataFrame:
    """Past-due and on-time flags of every monthly bureau status."""
    df = derive.bureau_balance_derived(_t(spark, root, "bureau_balance"))
    return df.select("SK_ID_BUREAU", "MONTHS_BALANCE", "PAST_DUE", "ON_TIME")


def application_ratios(spark: SparkSession, root: str) -> DataFrame:
    """The six derived applicant columns."""
    df = derive.application_derived(_t(spark, root, "application_train"))
    return df.select(
        "SK_ID_CURR", "LOAN_RATE", "CREDIT_INCOME_RATIO", "EMPLOYED_BIRTH_RATIO",
        "EXT_SOURCE_SUM", "EXT_SOURCE_MEAN", "AMT_REQ_SUM",
    )


# ---- child counts ----------------------------------------------------------

def previous_application_counts(spark: SparkSession, root: str) -> DataFrame:
    """Previous applications per applicant, 0 when none."""
    app = _t(spark, root, "application_train").select("SK_ID_CURR")
    counts = child_count(_t(spark, root, "previous_application"), "SK_ID_CURR", "SK_ID_PREV",
                         "previousAppCounts")
    return app.join(counts, "SK_ID_CURR", "left").select(
        "SK_ID_CURR", F.coalesce("previousAppCounts", F.lit(0)).cast("long").alias("previousAppCounts")
    )


def bureau_credit_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bureau credits per applicant, 0 when none."""
    app = _t(spark, root, "application_train").select("SK_ID_CURR")
    counts = child_count(_t(spark, root, "bureau"), "SK_ID_CURR", "SK_ID_BUREAU", "previousLoanCounts")
    return app.join(counts, "SK_ID_CURR", "left").select(
        "SK_ID_CURR", F.coalesce("previousLoanCounts", F.lit(0)).cast("long").alias("previousLoanCounts")
    )


# ---- per-loan roll-ups -------------------------------------------------------

def instalment_rollup_by_loan(spark: SparkSession, root: str) -> DataFrame:
    """Payment statistics and late/underpaid counts per previous loan."""
    df = derive.instalment_derived(_t(spark, root, "installments_payments"))
    return rollup_stats(df, "SK_ID_PREV", ["AMT_PAYMENT", "AMT_INSTALMENT", "DAYS_ENTRY_PAYMENT"],
                        ["LATE", "LOW_PAYMENT"])


def pos_cash_rollup_by_loan(spark: SparkSession, root: str) -> DataFrame:
    """Days-past-due and progress statistics and late months per loan."""
    df = derive.pos_cash_derived(_t(spark, root, "pos_cash_balance"))
    out = rollup_stats(df, "SK_ID_PREV", ["SK_DPD", "SK_DPD_DEF", "INSTALLMENTS_PAID", "MONTHS_BALANCE"],
                       ["LATE_PAYMENT"])
    return out


def credit_card_rollup_by_loan(spark: SparkSession, root: str) -> DataFrame:
    """Balance, payment and drawing statistics and flag counts per card loan."""
    df = derive.credit_card_derived(_t(spark, root, "credit_card_balance"))
    return rollup_stats(
        df, "SK_ID_PREV", ["AMT_BALANCE", "AMT_PAYMENT_CURRENT", "AMT_DRAWINGS_CURRENT"],
        ["OVER_LIMIT", "BALANCE_CLEARED", "LOW_PAYMENT", "LATE"],
    )


def previous_application_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Credit, annuity and decision-day statistics per applicant."""
    app = _t(spark, root, "application_train").select("SK_ID_CURR")
    prev = _t(spark, root, "previous_application")
    cols = ["AMT_CREDIT", "AMT_ANNUITY", "DAYS_DECISION"]
    stats = rollup_stats(prev, "SK_ID_CURR", cols, count_name=None)
    out = app.join(stats, "SK_ID_CURR", "left")
    return out.fillna(0.0, subset=[f"{c}_sum" for c in cols])


# ---- one-hot level roll-ups ----------------------------------------------------

def bureau_status_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Per bureau credit and STATUS level: months, level rows and share."""
    bb = _t(spark, root, "bureau_balance")
    return level_rollup(bb, "SK_ID_BUREAU", "STATUS", level_name="status", group_name="months")


def contract_status_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Per applicant with history and contract-status level: counts and share."""
    app = _t(spark, root, "application_train").select("SK_ID_CURR")
    prev = _t(spark, root, "previous_application")
    levels = distinct_levels(prev, "NAME_CONTRACT_STATUS")
    known = prev.join(app, "SK_ID_CURR", "left_semi")
    return level_rollup(known, "SK_ID_CURR", "NAME_CONTRACT_STATUS", levels,
                        level_name="status", group_name="group_rows")


# ---- applicant summaries ---------------------------------------------------

def bureau_status_by_applicant(spark: SparkSession, root: str) -> DataFrame:
    """Credits with history and how often they ran past due, per applicant."""
    bb = derive.bureau_balance_derived(_t(spark, root, "bureau_balance"))
    per_credit = bb.groupBy("SK_ID_BUREAU").agg(
        F.avg(F.col("PAST_DUE").cast("double")).alias("past_due_share"),
        F.avg(F.col("ON_TIME").cast("double")).alias("on_time_share"),
    )
    bureau = _t(spark, root, "bureau").select("SK_ID_BUREAU", "SK_ID_CURR")
    credits = bureau.join(per_credit, "SK_ID_BUREAU", "left")
    per_app = credits.groupBy("SK_ID_CURR").agg(
        F.count(F.lit(1)).alias("n_credits"),
        F.count("past_due_share").alias("n_with_history"),
        F.avg("past_due_share").alias("past_due_share_mean"),
        F.max("past_due_share").alias("past_due_share_max"),
        F.avg("on_time_share").alias("on_time_share_mean"),
    )
    app = _t(spark, root, "application_train").select("SK_ID_CURR")
    return app.join(per_app, "SK_ID_CURR", "left").select(
        "SK_ID_CURR",
        F.coalesce("n_credits", F.lit(0)).cast("long").alias("n_credits"),
        F.coalesce("n_with_history", F.lit(0)).cast("long").alias("n_with_history"),
        "past_due_share_mean", "past_due_share_max", "on_time_share_mean",
    )


def bureau_summary(bureau: DataFrame) -> DataFrame:
    """Per applicant: credits, active credits, debt, overdue, mean finite loan rate, latest credit."""
    rate = derive.bureau_derived(bureau).select(
        "SK_ID_CURR", "CREDIT_ACTIVE", "AMT_CREDIT_SUM_DEBT", "AMT_CREDIT_SUM_OVERDUE", "DAYS_CREDIT",
        "LOAN_RATE",
    )
    return rate.groupBy("SK_ID_CURR").agg(
        F.count(F.lit(1)).alias("n_credits"),
        F.count(F.when(F.col("CREDIT_ACTIVE") == "Active", 1)).alias("n_active"),
        F.sum("AMT_CREDIT_SUM_DEBT").alias("debt_sum"),
        F.sum("AMT_CREDIT_SUM_OVERDUE").alias("overdue_sum"),
        F.avg(F.when(finite("LOAN_RATE"), F.col("LOAN_RATE"))).alias("loan_rate_mean"),
        F.max("DAYS_CREDIT").alias("days_credit_max"),
    )


def applicant_bureau_summary(spark: SparkSession, root: str) -> DataFrame:
    """Bureau credit summary per applicant, zero counts when none."""
    app = _t(spark, root, "application_train").select("SK_ID_CURR")
    s = bureau_summary(_t(spark, root, "bureau"))
    return app.join(s, "SK_ID_CURR", "left").select(
        "SK_ID_CURR",
        F.coalesce("n_credits", F.lit(0)).cast("long").alias("n_credits"),
        F.coalesce("n_active", F.lit(0)).cast("long").alias("n_active"),
        F.coalesce("debt_sum", F.lit(0.0)).alias("debt_sum"),
        F.coalesce("overdue_sum", F.lit(0.0)).alias("overdue_sum"),
        "loan_rate_mean",
        F.col("days_credit_max").cast("long").alias("days_credit_max"),
    )


def loan_instalment_summary(inst: DataFrame) -> DataFrame:
    """Per loan: instalment rows, late rows and the exact median payment."""
    inst = derive.instalment_derived(inst)
    base = inst.groupBy("SK_ID_PREV").agg(
        F.count(F.lit(1)).alias("instalment_rows"),
        F.sum(F.col("LATE").cast("long")).alias("late_instalments"),
    )
    med = ranks.medians(ranks.to_long(inst, ["SK_ID_PREV"], ["AMT_PAYMENT"], finite_only=False),
                        ["SK_ID_PREV", "column"])
    return base.join(med.select("SK_ID_PREV", F.col("median").alias("median_payment")), "SK_ID_PREV", "left")


def history_summary(app: DataFrame, prev: DataFrame, inst: DataFrame) -> DataFrame:
    per_loan = loan_instalment_summary(inst)
    loans = prev.select("SK_ID_PREV", "SK_ID_CURR").join(per_loan, "SK_ID_PREV", "left")
    per_app = loans.groupBy("SK_ID_CURR").agg(
        F.count("SK_ID_PREV").alias("previousAppCounts"),
        F.sum("instalment_rows").alias("instalment_rows"),
        F.sum("late_instalments").alias("late_instalments"),
        F.avg("median_payment").alias("median_payment_mean"),
    )
    return app.select("SK_ID_CURR").join(per_app, "SK_ID_CURR", "left").select(
        "SK_ID_CURR",
        F.coalesce("previousAppCounts", F.lit(0)).cast("long").alias("previousAppCounts"),
        F.coalesce("instalment_rows", F.lit(0)).cast("long").alias("instalment_rows"),
        F.coalesce("late_instalments", F.lit(0)).cast("long").alias("late_instalments"),
        "median_payment_mean",
    )


def applicant_history_summary(spark: SparkSession, root: str) -> DataFrame:
    """Previous loans, their instalment rows, late rows and mean of loan median payments."""
    return history_summary(
        _t(spark, root, "application_train"),
        _t(spark, root, "previous_application"),
        _t(spark, root, "installments_payments"),
    )


def previous_loans_with_history(spark: SparkSession, root: str) -> DataFrame:
    """Sizes and trouble counts of each previous loan's three histories."""
    prev = _t(spark, root, "previous_application").select("SK_ID_PREV", "SK_ID_CURR")
    pos = _t(spark, root, "pos_cash_balance").groupBy("SK_ID_PREV").agg(
        F.count(F.lit(1)).alias("pos_months"),
        F.count(F.when(gt("SK_DPD", 0), 1)).alias("late_pos_months"),
    )
    inst = _t(spark, root, "installments_payments").groupBy("SK_ID_PREV").agg(
        F.count(F.lit(1)).alias("instalment_rows"),
        F.count(F.when(gt("DAYS_ENTRY_PAYMENT", "DAYS_INSTALMENT"), 1)).alias("late_instalments"),
        F.count(F.when(lt("AMT_PAYMENT", "AMT_INSTALMENT"), 1)).alias("underpaid_instalments"),
    )
    card = _t(spark, root, "credit_card_balance").groupBy("SK_ID_PREV").agg(
        F.count(F.lit(1)).alias("card_months"),
        F.count(F.when(gt("AMT_BALANCE", "AMT_CREDIT_LIMIT_ACTUAL"), 1)).alias("over_limit_months"),
    )
    out = prev.join(pos, "SK_ID_PREV", "left").join(inst, "SK_ID_PREV", "left").join(card, "SK_ID_PREV", "left")
    counts = ["pos_months", "late_pos_months", "instalment_rows", "late_instalments",
              "underpaid_instalments", "card_months", "over_limit_months"]
    return out.select("SK_ID_PREV", "SK_ID_CURR",
                      *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts])
