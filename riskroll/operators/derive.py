"""Derived columns of each table: payment-trouble flags and ratios.

These are the hand-made features added before a table is cleaned and rolled
up.  Every comparison with a missing operand is false, and ratios keep
division by zero as a signed infinity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskroll.functions.expressions import eq, gt, in_set, lt, row_mean, row_sum, signed_ratio

# STATUS texts of bureau_balance that mean the credit ran past due.
PAST_DUE_STATUSES = ("1", "2", "3", "4", "5")
# STATUS text of bureau_balance that means no delay.
ON_TIME_STATUS = "0"
# The external scores whose sum and mean are applicant features.
EXT_SOURCES = ("EXT_SOURCE_1", "EXT_SOURCE_2", "EXT_SOURCE_3")


def pos_cash_derived(df: DataFrame) -> DataFrame:
    """LATE_PAYMENT = SK_DPD > 0; INSTALLMENTS_PAID = term minus instalments left."""
    return df.withColumns(
        {
            "LATE_PAYMENT": gt("SK_DPD", 0),
            "INSTALLMENTS_PAID": F.col("CNT_INSTALMENT") - F.col("CNT_INSTALMENT_FUTURE"),
        }
    )


def instalment_derived(df: DataFrame) -> DataFrame:
    """LATE = paid after the due day; LOW_PAYMENT = paid less than due."""
    return df.withColumns(
        {
            "LATE": gt("DAYS_ENTRY_PAYMENT", "DAYS_INSTALMENT"),
            "LOW_PAYMENT": lt("AMT_PAYMENT", "AMT_INSTALMENT"),
        }
    )


def credit_card_derived(df: DataFrame) -> DataFrame:
    """Over-limit, cleared-balance, underpaid and late flags of a card month."""
    return df.withColumns(
        {
            "OVER_LIMIT": gt("AMT_BALANCE", "AMT_CREDIT_LIMIT_ACTUAL"),
            "BALANCE_CLEARED": eq("AMT_BALANCE", 0),
            "LOW_PAYMENT": lt("AMT_PAYMENT_CURRENT", "AMT_INST_MIN_REGULARITY"),
            "LATE": gt("SK_DPD", 0),
        }
    )


def bureau_derived(df: DataFrame) -> DataFrame:
    """LOAN_RATE = annuity over credit amount, signed infinity on zero."""
    return df.withColumn("LOAN_RATE", signed_ratio("AMT_ANNUITY", "AMT_CREDIT_SUM"))


def bureau_balance_derived(df: DataFrame) -> DataFrame:
    """PAST_DUE and ON_TIME by exact STATUS text (case and blanks matter)."""
    return df.withColumns(
        {
            "PAST_DUE": in_set("STATUS", PAST_DUE_STATUSES),
            "ON_TIME": in_set("STATUS", [ON_TIME_STATUS]),
        }
    )


def application_derived(df: DataFrame) -> DataFrame:
    """Loan rate, credit/income, employment/age, external score sum and mean,
    and the total of every bureau-enquiry column (name contains AMT_REQ_)."""
    req = [c for c in df.columns if "AMT_REQ_" in c]
    return df.withColumns(
        {
            "LOAN_RATE": signed_ratio("AMT_ANNUITY", "AMT_CREDIT"),
            "CREDIT_INCOME_RATIO": signed_ratio("AMT_CREDIT", "AMT_INCOME_TOTAL"),
            "EMPLOYED_BIRTH_RATIO": signed_ratio("DAYS_EMPLOYED", "DAYS_BIRTH"),
            "EXT_SOURCE_SUM": row_sum(EXT_SOURCES),
            "EXT_SOURCE_MEAN": row_mean(EXT_SOURCES),
            "AMT_REQ_SUM": row_sum(req),
        }
    )
