"""The source tables: declared schemas, keys, and a validating reader.

Tables are Parquet datasets named ``{root}/{table}.parquet``.  Reading checks
that every key column exists with an integral type, casts the other declared
columns to their declared types, and turns NaN in floating columns into NULL,
so that "missing" means exactly one thing downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Declared column types of the source tables, in stored order.
SCHEMAS: dict[str, str] = {
    "application_train": (
        "SK_ID_CURR bigint, TARGET int, NAME_CONTRACT_TYPE string, CODE_GENDER string, "
        "FLAG_OWN_CAR string, FLAG_OWN_REALTY string, CNT_CHILDREN bigint, "
        "AMT_INCOME_TOTAL double, AMT_CREDIT double, AMT_ANNUITY double, AMT_GOODS_PRICE double, "
        "NAME_TYPE_SUITE string, NAME_INCOME_TYPE string, NAME_EDUCATION_TYPE string, "
        "NAME_FAMILY_STATUS string, NAME_HOUSING_TYPE string, DAYS_BIRTH bigint, "
        "DAYS_EMPLOYED bigint, DAYS_REGISTRATION double, OWN_CAR_AGE double, "
        "OCCUPATION_TYPE string, CNT_FAM_MEMBERS double, ORGANIZATION_TYPE string, "
        "EXT_SOURCE_1 double, EXT_SOURCE_2 double, EXT_SOURCE_3 double, APARTMENTS_AVG double, "
        "FLAG_DOCUMENT_3 bigint, REG_CITY_NOT_WORK_CITY bigint, DAYS_LAST_PHONE_CHANGE double, "
        "AMT_REQ_CREDIT_BUREAU_HOUR double, AMT_REQ_CREDIT_BUREAU_DAY double, "
        "AMT_REQ_CREDIT_BUREAU_WEEK double, AMT_REQ_CREDIT_BUREAU_MON double, "
        "AMT_REQ_CREDIT_BUREAU_QRT double, AMT_REQ_CREDIT_BUREAU_YEAR double"
    ),
    "previous_application": (
        "SK_ID_PREV bigint, SK_ID_CURR bigint, NAME_CONTRACT_TYPE string, AMT_ANNUITY double, "
        "AMT_APPLICATION double, AMT_CREDIT double, AMT_DOWN_PAYMENT double, "
        "AMT_GOODS_PRICE double, WEEKDAY_APPR_PROCESS_START string, "
        "HOUR_APPR_PROCESS_START bigint, RATE_DOWN_PAYMENT double, NAME_CONTRACT_STATUS string, "
        "DAYS_DECISION bigint, NAME_PAYMENT_TYPE string, CODE_REJECT_REASON string, "
        "NAME_CLIENT_TYPE string, NAME_GOODS_CATEGORY string, CNT_PAYMENT double, "
        "NAME_YIELD_GROUP string, DAYS_FIRST_DUE double, DAYS_TERMINATION double, "
        "NFLAG_INSURED_ON_APPROVAL double"
    ),
    "pos_cash_balance": (
        "SK_ID_PREV bigint, SK_ID_CURR bigint, MONTHS_BALANCE bigint, CNT_INSTALMENT double, "
        "CNT_INSTALMENT_FUTURE double, NAME_CONTRACT_STATUS string, SK_DPD bigint, "
        "SK_DPD_DEF bigint"
    ),
    "installments_payments": (
        "SK_ID_PREV bigint, SK_ID_CURR bigint, NUM_INSTALMENT_VERSION double, "
        "NUM_INSTALMENT_NUMBER bigint, DAYS_INSTALMENT double, DAYS_ENTRY_PAYMENT double, "
        "AMT_INSTALMENT double, AMT_PAYMENT double"
    ),
    "credit_card_balance": (
        "SK_ID_PREV bigint, SK_ID_CURR bigint, MONTHS_BALANCE bigint, AMT_BALANCE double, "
        "AMT_CREDIT_LIMIT_ACTUAL bigint, AMT_DRAWINGS_ATM_CURRENT double, "
        "AMT_DRAWINGS_CURRENT double, AMT_INST_MIN_REGULARITY double, "
        "AMT_PAYMENT_CURRENT double, AMT_PAYMENT_TOTAL_CURRENT double, "
        "AMT_TOTAL_RECEIVABLE double, CNT_DRAWINGS_CURRENT bigint, "
        "CNT_INSTALMENT_MATURE_CUM double, NAME_CONTRACT_STATUS string, SK_DPD bigint, "
        "SK_DPD_DEF bigint"
    ),
    "bureau": (
        "SK_ID_BUREAU bigint, SK_ID_CURR bigint, CREDIT_ACTIVE string, CREDIT_CURRENCY string, "
        "DAYS_CREDIT bigint, CREDIT_DAY_OVERDUE bigint, DAYS_CREDIT_ENDDATE double, "
        "DAYS_ENDDATE_FACT double, AMT_CREDIT_MAX_OVERDUE double, CNT_CREDIT_PROLONG bigint, "
        "AMT_CREDIT_SUM double, AMT_CREDIT_SUM_DEBT double, AMT_CREDIT_SUM_LIMIT double, "
        "AMT_CREDIT_SUM_OVERDUE double, CREDIT_TYPE string, DAYS_CREDIT_UPDATE bigint, "
        "AMT_ANNUITY double"
    ),
    "bureau_balance": "SK_ID_BUREAU bigint, MONTHS_BALANCE bigint, STATUS string",
    "score_requests": (
        "request_id bigint, SK_ID_CURR bigint, sent_at timestamp, received_at timestamp, "
        "payload string"
    ),
}

# Key columns that must exist with an integral type.
KEYS: dict[str, tuple[str, ...]] = {
    "application_train": ("SK_ID_CURR",),
    "previous_application": ("SK_ID_PREV", "SK_ID_CURR"),
    "pos_cash_balance": ("SK_ID_PREV", "SK_ID_CURR"),
    "installments_payments": ("SK_ID_PREV", "SK_ID_CURR"),
    "credit_card_balance": ("SK_ID_PREV", "SK_ID_CURR"),
    "bureau": ("SK_ID_BUREAU", "SK_ID_CURR"),
    "bureau_balance": ("SK_ID_BUREAU",),
    "score_requests": ("request_id", "SK_ID_CURR"),
}

# The seven tables of the applicant hierarchy, in roll-up order.
SOURCE_TABLES = (
    "application_train",
    "previous_application",
    "pos_cash_balance",
    "installments_payments",
    "credit_card_balance",
    "bureau",
    "bureau_balance",
)

# Child table -> (parent table, key).
PARENTS: dict[str, tuple[str, str]] = {
    "previous_application": ("application_train", "SK_ID_CURR"),
    "bureau": ("application_train", "SK_ID_CURR"),
    "pos_cash_balance": ("previous_application", "SK_ID_PREV"),
    "installments_payments": ("previous_application", "SK_ID_PREV"),
    "credit_card_balance": ("previous_application", "SK_ID_PREV"),
    "bureau_balance": ("bureau", "SK_ID_BUREAU"),
}

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def declared_schema(table: str) -> T.StructType:
    return T.StructType.fromDDL(SCHEMAS[table])


def table_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.parquet"


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN by NULL in every floating column, in one projection."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            cols.append(f"nanvl({_q(f.name)}, CAST(NULL AS {f.dataType.simpleString()})) AS {_q(f.name)}")
        else:
            cols.append(_q(f.name))
    return df.selectExpr(*cols)


def read_table(spark: SparkSession, root: str, table: str, *, nan_as_null: bool = True) -> DataFrame:
    """Read one table, validate its keys and cast declared columns.

    Raises ``ValueError`` when a key column is missing or not integral.
    Columns not declared pass through with their stored types.  Every call
    lists the table's files anew, so rows added since are read.
    """
    df = spark.read.parquet(table_path(root, table))
    stored = {f.name: f.dataType for f in df.schema.fields}
    for key in KEYS.get(table, ()):
        if key not in stored:
            raise ValueError(f"{table}: key column {key} is missing")
        if not isinstance(stored[key], _INTEGRAL):
            raise ValueError(f"{table}: key column {key} has type {stored[key].simpleString()}")
    declared = {f.name: f.dataType for f in declared_schema(table).fields} if table in SCHEMAS else {}
    cols = []
    for name, dtype in stored.items():
        want = declared.get(name)
        if want is not None and want != dtype:
            cols.append(f"CAST({_q(name)} AS {want.simpleString()}) AS {_q(name)}")
        else:
            cols.append(_q(name))
    out = df.selectExpr(*cols)
    return nan_to_null(out) if nan_as_null else out


def read_tables(spark: SparkSession, root: str, tables=SOURCE_TABLES, **kw) -> dict[str, DataFrame]:
    return {t: read_table(spark, root, t, **kw) for t in tables}
