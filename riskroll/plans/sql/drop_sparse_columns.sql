-- A column of a source table is kept iff its missing share is below one half.
WITH m AS (
SELECT 'application_train' AS "table", 'SK_ID_CURR' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE SK_ID_CURR IS NULL)::BIGINT AS missing FROM application_train
UNION ALL
SELECT 'application_train' AS "table", 'TARGET' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE TARGET IS NULL)::BIGINT AS missing FROM application_train
UNION ALL
SELECT 'application_train' AS "table", 'NAME_CONTRACT_TYPE' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE NAME_CONTRACT_TYPE IS NULL)::BIGINT AS missing FROM application_train
UNION ALL
SELECT 'application_train' AS "table", 'CODE_GENDER' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE CODE_GENDER IS NULL)::BIGINT AS missing FROM application_train
UNION ALL
SELECT 'application_train' AS "table", 'FLAG_OWN_CAR' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE FLAG_OWN_CAR IS NULL)::BIGINT AS missing FROM application_train
UNION ALL
SELECT 'application_train' AS "table", 'FLAG_OWN_REALTY' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE FLAG_OWN_REALTY IS NULL)::BIGINT AS missing FROM application_train
UNION ALL
SELECT 'application_train' AS "table", 'CNT_CHILDREN' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE CNT_CHILDREN IS NULL)::BIGINT AS missing FROM application_train
UNION ALL
SELECT 'application_train' AS "table", 'AMT_INCOME_TOTAL' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE (AMT_INCOME_TOTAL IS NULL OR CAST(AMT_INCOME_TOTAL AS VARCHAR) IN ('nan', '-nan')))::BIGINT AS missing FROM application_train
UNION ALL
SELECT 'application_train' AS "table", 'AMT_CREDIT' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE (AMT_CREDIT IS NULL OR CAST(AMT_CREDIT AS VARCHAR) IN ('nan', '-nan')))::BIGINT AS missing FROM application_train
UNION ALL
SELECT 'application_train' AS "table", 'AMT_ANNUITY' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE (AMT_ANNUITY IS NULL OR CAST(AMT_ANNUITY AS VARCHAR) IN ('nan', '-nan')))::BIGINT AS missing FROM application_train
UNION ALL
SELECT 'application_train' AS "table", 'AMT_GOODS_PRICE' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE (AMT_GOODS_PRICE IS NULL OR CAST(AMT_GOODS_PRICE AS VARCHAR) IN ('nan', '-nan')))::BIGINT AS missing FROM application_train
UNION ALL
SELECT 'application_train' AS "table", 'NAME_TYPE_SUITE' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE NAME_TYPE_SUITE IS NULL)::BIGINT AS missing FROM application_train
UNION ALL
SELECT 'application_train' AS "table", 'NAME_INCOME_TYPE' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE NAME_INCOME_TYPE IS NULL)::BIGINT AS missing FROM application_train
UNION ALL
SELECT 'application_train' AS "table", 'NAME_EDUCATION_TYPE' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE NAME_EDUCATION_TYPE IS NULL)::BIGINT AS missing FROM application_train
UNION ALL
SELECT 'application_train' AS "table", 'NAME_FAMILY_STATUS' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE NAME_FAMILY_STATUS IS NULL)::BIGINT AS missing FROM application_train
UNION ALL
SELECT 'application_train' AS "table", 'NAME_HOUSING_TYPE' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE NAME_HOUSING_TYPE IS NULL)::BIGINT AS missing FROM application_train
UNION ALL
SELECT 'application_train' AS "table", 'DAYS_BIRTH' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE DAYS_BIRTH IS NULL)::BIGINT AS missing FROM application_train
UNION ALL
SELECT 'application_train' AS "table", 'DAYS_EMPLOYED' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE DAYS_EMPLOYED IS NULL)::BIGINT AS missing FROM application_train
UNION ALL
SELECT 'application_train' AS "table", 'DAYS_REGISTRATION' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE (DAYS_REGISTRATION IS NULL OR CAST(DAYS_REGISTRATION AS VARCHAR) IN ('nan', '-nan')))::BIGINT AS missing FROM application_train
UNION ALL
SELECT 'application_train' AS "table", 'OWN_CAR_AGE' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE (OWN_CAR_AGE IS NULL OR CAST(OWN_CAR_AGE AS VARCHAR) IN ('nan', '-nan')))::BIGINT AS missing FROM application_train
UNION ALL
SELECT 'application_train' AS "table", 'OCCUPATION_TYPE' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE OCCUPATION_TYPE IS NULL)::BIGINT AS missing FROM application_train
UNION ALL
SELECT 'application_train' AS "table", 'CNT_FAM_MEMBERS' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE (CNT_FAM_MEMBERS IS NULL OR CAST(CNT_FAM_MEMBERS AS VARCHAR) IN ('nan', '-nan')))::BIGINT AS missing FROM application_train
UNION ALL
SELECT 'application_train' AS "table", 'ORGANIZATION_TYPE' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE ORGANIZATION_TYPE IS NULL)::BIGINT AS missing FROM application_train
UNION ALL
SELECT 'application_train' AS "table", 'EXT_SOURCE_1' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE (EXT_SOURCE_1 IS NULL OR CAST(EXT_SOURCE_1 AS VARCHAR) IN ('nan', '-nan')))::BIGINT AS missing FROM application_train
UNION ALL
SELECT 'application_train' AS "table", 'EXT_SOURCE_2' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE (EXT_SOURCE_2 IS NULL OR CAST(EXT_SOURCE_2 AS VARCHAR) IN ('nan', '-nan')))::BIGINT AS missing FROM application_train
UNION ALL
SELECT 'application_train' AS "table", 'EXT_SOURCE_3' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE (EXT_SOURCE_3 IS NULL OR CAST(EXT_SOURCE_3 AS VARCHAR) IN ('nan', '-nan')))::BIGINT AS missing FROM application_train
UNION ALL
SELECT 'application_train' AS "table", 'APARTMENTS_AVG' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE (APARTMENTS_AVG IS NULL OR CAST(APARTMENTS_AVG AS VARCHAR) IN ('nan', '-nan')))::BIGINT AS missing FROM application_train
UNION ALL
SELECT 'application_train' AS "table", 'FLAG_DOCUMENT_3' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE FLAG_DOCUMENT_3 IS NULL)::BIGINT AS missing FROM application_train
UNION ALL
SELECT 'application_train' AS "table", 'REG_CITY_NOT_WORK_CITY' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE REG_CITY_NOT_WORK_CITY IS NULL)::BIGINT AS missing FROM application_train
UNION ALL
SELECT 'application_train' AS "table", 'DAYS_LAST_PHONE_CHANGE' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE (DAYS_LAST_PHONE_CHANGE IS NULL OR CAST(DAYS_LAST_PHONE_CHANGE AS VARCHAR) IN ('nan', '-nan')))::BIGINT AS missing FROM application_train
UNION ALL
SELECT 'application_train' AS "table", 'AMT_REQ_CREDIT_BUREAU_HOUR' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE (AMT_REQ_CREDIT_BUREAU_HOUR IS NULL OR CAST(AMT_REQ_CREDIT_BUREAU_HOUR AS VARCHAR) IN ('nan', '-nan')))::BIGINT AS missing FROM application_train
UNION ALL
SELECT 'application_train' AS "table", 'AMT_REQ_CREDIT_BUREAU_DAY' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE (AMT_REQ_CREDIT_BUREAU_DAY IS NULL OR CAST(AMT_REQ_CREDIT_BUREAU_DAY AS VARCHAR) IN ('nan', '-nan')))::BIGINT AS missing FROM application_train
UNION ALL
SELECT 'application_train' AS "table", 'AMT_REQ_CREDIT_BUREAU_WEEK' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE (AMT_REQ_CREDIT_BUREAU_WEEK IS NULL OR CAST(AMT_REQ_CREDIT_BUREAU_WEEK AS VARCHAR) IN ('nan', '-nan')))::BIGINT AS missing FROM application_train
UNION ALL
SELECT 'application_train' AS "table", 'AMT_REQ_CREDIT_BUREAU_MON' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE (AMT_REQ_CREDIT_BUREAU_MON IS NULL OR CAST(AMT_REQ_CREDIT_BUREAU_MON AS VARCHAR) IN ('nan', '-nan')))::BIGINT AS missing FROM application_train
UNION ALL
SELECT 'application_train' AS "table", 'AMT_REQ_CREDIT_BUREAU_QRT' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE (AMT_REQ_CREDIT_BUREAU_QRT IS NULL OR CAST(AMT_REQ_CREDIT_BUREAU_QRT AS VARCHAR) IN ('nan', '-nan')))::BIGINT AS missing FROM application_train
UNION ALL
SELECT 'application_train' AS "table", 'AMT_REQ_CREDIT_BUREAU_YEAR' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE (AMT_REQ_CREDIT_BUREAU_YEAR IS NULL OR CAST(AMT_REQ_CREDIT_BUREAU_YEAR AS VARCHAR) IN ('nan', '-nan')))::BIGINT AS missing FROM application_train
UNION ALL
SELECT 'previous_application' AS "table", 'SK_ID_PREV' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE SK_ID_PREV IS NULL)::BIGINT AS missing FROM previous_application
UNION ALL
SELECT 'previous_application' AS "table", 'SK_ID_CURR' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE SK_ID_CURR IS NULL)::BIGINT AS missing FROM previous_application
UNION ALL
SELECT 'previous_application' AS "table", 'NAME_CONTRACT_TYPE' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE NAME_CONTRACT_TYPE IS NULL)::BIGINT AS missing FROM previous_application
UNION ALL
SELECT 'previous_application' AS "table", 'AMT_ANNUITY' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE (AMT_ANNUITY IS NULL OR CAST(AMT_ANNUITY AS VARCHAR) IN ('nan', '-nan')))::BIGINT AS missing FROM previous_application
UNION ALL
SELECT 'previous_application' AS "table", 'AMT_APPLICATION' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE (AMT_APPLICATION IS NULL OR CAST(AMT_APPLICATION AS VARCHAR) IN ('nan', '-nan')))::BIGINT AS missing FROM previous_application
UNION ALL
SELECT 'previous_application' AS "table", 'AMT_CREDIT' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE (AMT_CREDIT IS NULL OR CAST(AMT_CREDIT AS VARCHAR) IN ('nan', '-nan')))::BIGINT AS missing FROM previous_application
UNION ALL
SELECT 'previous_application' AS "table", 'AMT_DOWN_PAYMENT' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE (AMT_DOWN_PAYMENT IS NULL OR CAST(AMT_DOWN_PAYMENT AS VARCHAR) IN ('nan', '-nan')))::BIGINT AS missing FROM previous_application
UNION ALL
SELECT 'previous_application' AS "table", 'AMT_GOODS_PRICE' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE (AMT_GOODS_PRICE IS NULL OR CAST(AMT_GOODS_PRICE AS VARCHAR) IN ('nan', '-nan')))::BIGINT AS missing FROM previous_application
UNION ALL
SELECT 'previous_application' AS "table", 'WEEKDAY_APPR_PROCESS_START' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE WEEKDAY_APPR_PROCESS_START IS NULL)::BIGINT AS missing FROM previous_application
UNION ALL
SELECT 'previous_application' AS "table", 'HOUR_APPR_PROCESS_START' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE HOUR_APPR_PROCESS_START IS NULL)::BIGINT AS missing FROM previous_application
UNION ALL
SELECT 'previous_application' AS "table", 'RATE_DOWN_PAYMENT' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE (RATE_DOWN_PAYMENT IS NULL OR CAST(RATE_DOWN_PAYMENT AS VARCHAR) IN ('nan', '-nan')))::BIGINT AS missing FROM previous_application
UNION ALL
SELECT 'previous_application' AS "table", 'NAME_CONTRACT_STATUS' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE NAME_CONTRACT_STATUS IS NULL)::BIGINT AS missing FROM previous_application
UNION ALL
SELECT 'previous_application' AS "table", 'DAYS_DECISION' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE DAYS_DECISION IS NULL)::BIGINT AS missing FROM previous_application
UNION ALL
SELECT 'previous_application' AS "table", 'NAME_PAYMENT_TYPE' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE NAME_PAYMENT_TYPE IS NULL)::BIGINT AS missing FROM previous_application
UNION ALL
SELECT 'previous_application' AS "table", 'CODE_REJECT_REASON' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE CODE_REJECT_REASON IS NULL)::BIGINT AS missing FROM previous_application
UNION ALL
SELECT 'previous_application' AS "table", 'NAME_CLIENT_TYPE' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE NAME_CLIENT_TYPE IS NULL)::BIGINT AS missing FROM previous_application
UNION ALL
SELECT 'previous_application' AS "table", 'NAME_GOODS_CATEGORY' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE NAME_GOODS_CATEGORY IS NULL)::BIGINT AS missing FROM previous_application
UNION ALL
SELECT 'previous_application' AS "table", 'CNT_PAYMENT' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE (CNT_PAYMENT IS NULL OR CAST(CNT_PAYMENT AS VARCHAR) IN ('nan', '-nan')))::BIGINT AS missing FROM previous_application
UNION ALL
SELECT 'previous_application' AS "table", 'NAME_YIELD_GROUP' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE NAME_YIELD_GROUP IS NULL)::BIGINT AS missing FROM previous_application
UNION ALL
SELECT 'previous_application' AS "table", 'DAYS_FIRST_DUE' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE (DAYS_FIRST_DUE IS NULL OR CAST(DAYS_FIRST_DUE AS VARCHAR) IN ('nan', '-nan')))::BIGINT AS missing FROM previous_application
UNION ALL
SELECT 'previous_application' AS "table", 'DAYS_TERMINATION' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE (DAYS_TERMINATION IS NULL OR CAST(DAYS_TERMINATION AS VARCHAR) IN ('nan', '-nan')))::BIGINT AS missing FROM previous_application
UNION ALL
SELECT 'previous_application' AS "table", 'NFLAG_INSURED_ON_APPROVAL' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE (NFLAG_INSURED_ON_APPROVAL IS NULL OR CAST(NFLAG_INSURED_ON_APPROVAL AS VARCHAR) IN ('nan', '-nan')))::BIGINT AS missing FROM previous_application
UNION ALL
SELECT 'pos_cash_balance' AS "table", 'SK_ID_PREV' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE SK_ID_PREV IS NULL)::BIGINT AS missing FROM pos_cash_balance
UNION ALL
SELECT 'pos_cash_balance' AS "table", 'SK_ID_CURR' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE SK_ID_CURR IS NULL)::BIGINT AS missing FROM pos_cash_balance
UNION ALL
SELECT 'pos_cash_balance' AS "table", 'MONTHS_BALANCE' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE MONTHS_BALANCE IS NULL)::BIGINT AS missing FROM pos_cash_balance
UNION ALL
SELECT 'pos_cash_balance' AS "table", 'CNT_INSTALMENT' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE (CNT_INSTALMENT IS NULL OR CAST(CNT_INSTALMENT AS VARCHAR) IN ('nan', '-nan')))::BIGINT AS missing FROM pos_cash_balance
UNION ALL
SELECT 'pos_cash_balance' AS "table", 'CNT_INSTALMENT_FUTURE' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE (CNT_INSTALMENT_FUTURE IS NULL OR CAST(CNT_INSTALMENT_FUTURE AS VARCHAR) IN ('nan', '-nan')))::BIGINT AS missing FROM pos_cash_balance
UNION ALL
SELECT 'pos_cash_balance' AS "table", 'NAME_CONTRACT_STATUS' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE NAME_CONTRACT_STATUS IS NULL)::BIGINT AS missing FROM pos_cash_balance
UNION ALL
SELECT 'pos_cash_balance' AS "table", 'SK_DPD' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE SK_DPD IS NULL)::BIGINT AS missing FROM pos_cash_balance
UNION ALL
SELECT 'pos_cash_balance' AS "table", 'SK_DPD_DEF' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE SK_DPD_DEF IS NULL)::BIGINT AS missing FROM pos_cash_balance
UNION ALL
SELECT 'installments_payments' AS "table", 'SK_ID_PREV' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE SK_ID_PREV IS NULL)::BIGINT AS missing FROM installments_payments
UNION ALL
SELECT 'installments_payments' AS "table", 'SK_ID_CURR' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE SK_ID_CURR IS NULL)::BIGINT AS missing FROM installments_payments
UNION ALL
SELECT 'installments_payments' AS "table", 'NUM_INSTALMENT_VERSION' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE (NUM_INSTALMENT_VERSION IS NULL OR CAST(NUM_INSTALMENT_VERSION AS VARCHAR) IN ('nan', '-nan')))::BIGINT AS missing FROM installments_payments
UNION ALL
SELECT 'installments_payments' AS "table", 'NUM_INSTALMENT_NUMBER' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE NUM_INSTALMENT_NUMBER IS NULL)::BIGINT AS missing FROM installments_payments
UNION ALL
SELECT 'installments_payments' AS "table", 'DAYS_INSTALMENT' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE (DAYS_INSTALMENT IS NULL OR CAST(DAYS_INSTALMENT AS VARCHAR) IN ('nan', '-nan')))::BIGINT AS missing FROM installments_payments
UNION ALL
SELECT 'installments_payments' AS "table", 'DAYS_ENTRY_PAYMENT' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE (DAYS_ENTRY_PAYMENT IS NULL OR CAST(DAYS_ENTRY_PAYMENT AS VARCHAR) IN ('nan', '-nan')))::BIGINT AS missing FROM installments_payments
UNION ALL
SELECT 'installments_payments' AS "table", 'AMT_INSTALMENT' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE (AMT_INSTALMENT IS NULL OR CAST(AMT_INSTALMENT AS VARCHAR) IN ('nan', '-nan')))::BIGINT AS missing FROM installments_payments
UNION ALL
SELECT 'installments_payments' AS "table", 'AMT_PAYMENT' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE (AMT_PAYMENT IS NULL OR CAST(AMT_PAYMENT AS VARCHAR) IN ('nan', '-nan')))::BIGINT AS missing FROM installments_payments
UNION ALL
SELECT 'credit_card_balance' AS "table", 'SK_ID_PREV' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE SK_ID_PREV IS NULL)::BIGINT AS missing FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS "table", 'SK_ID_CURR' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE SK_ID_CURR IS NULL)::BIGINT AS missing FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS "table", 'MONTHS_BALANCE' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE MONTHS_BALANCE IS NULL)::BIGINT AS missing FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS "table", 'AMT_BALANCE' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE (AMT_BALANCE IS NULL OR CAST(AMT_BALANCE AS VARCHAR) IN ('nan', '-nan')))::BIGINT AS missing FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS "table", 'AMT_CREDIT_LIMIT_ACTUAL' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE AMT_CREDIT_LIMIT_ACTUAL IS NULL)::BIGINT AS missing FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS "table", 'AMT_DRAWINGS_ATM_CURRENT' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE (AMT_DRAWINGS_ATM_CURRENT IS NULL OR CAST(AMT_DRAWINGS_ATM_CURRENT AS VARCHAR) IN ('nan', '-nan')))::BIGINT AS missing FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS "table", 'AMT_DRAWINGS_CURRENT' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE (AMT_DRAWINGS_CURRENT IS NULL OR CAST(AMT_DRAWINGS_CURRENT AS VARCHAR) IN ('nan', '-nan')))::BIGINT AS missing FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS "table", 'AMT_INST_MIN_REGULARITY' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE (AMT_INST_MIN_REGULARITY IS NULL OR CAST(AMT_INST_MIN_REGULARITY AS VARCHAR) IN ('nan', '-nan')))::BIGINT AS missing FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS "table", 'AMT_PAYMENT_CURRENT' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE (AMT_PAYMENT_CURRENT IS NULL OR CAST(AMT_PAYMENT_CURRENT AS VARCHAR) IN ('nan', '-nan')))::BIGINT AS missing FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS "table", 'AMT_PAYMENT_TOTAL_CURRENT' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE (AMT_PAYMENT_TOTAL_CURRENT IS NULL OR CAST(AMT_PAYMENT_TOTAL_CURRENT AS VARCHAR) IN ('nan', '-nan')))::BIGINT AS missing FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS "table", 'AMT_TOTAL_RECEIVABLE' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE (AMT_TOTAL_RECEIVABLE IS NULL OR CAST(AMT_TOTAL_RECEIVABLE AS VARCHAR) IN ('nan', '-nan')))::BIGINT AS missing FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS "table", 'CNT_DRAWINGS_CURRENT' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE CNT_DRAWINGS_CURRENT IS NULL)::BIGINT AS missing FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS "table", 'CNT_INSTALMENT_MATURE_CUM' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE (CNT_INSTALMENT_MATURE_CUM IS NULL OR CAST(CNT_INSTALMENT_MATURE_CUM AS VARCHAR) IN ('nan', '-nan')))::BIGINT AS missing FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS "table", 'NAME_CONTRACT_STATUS' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE NAME_CONTRACT_STATUS IS NULL)::BIGINT AS missing FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS "table", 'SK_DPD' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE SK_DPD IS NULL)::BIGINT AS missing FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS "table", 'SK_DPD_DEF' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE SK_DPD_DEF IS NULL)::BIGINT AS missing FROM credit_card_balance
UNION ALL
SELECT 'bureau' AS "table", 'SK_ID_BUREAU' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE SK_ID_BUREAU IS NULL)::BIGINT AS missing FROM bureau
UNION ALL
SELECT 'bureau' AS "table", 'SK_ID_CURR' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE SK_ID_CURR IS NULL)::BIGINT AS missing FROM bureau
UNION ALL
SELECT 'bureau' AS "table", 'CREDIT_ACTIVE' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE CREDIT_ACTIVE IS NULL)::BIGINT AS missing FROM bureau
UNION ALL
SELECT 'bureau' AS "table", 'CREDIT_CURRENCY' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE CREDIT_CURRENCY IS NULL)::BIGINT AS missing FROM bureau
UNION ALL
SELECT 'bureau' AS "table", 'DAYS_CREDIT' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE DAYS_CREDIT IS NULL)::BIGINT AS missing FROM bureau
UNION ALL
SELECT 'bureau' AS "table", 'CREDIT_DAY_OVERDUE' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE CREDIT_DAY_OVERDUE IS NULL)::BIGINT AS missing FROM bureau
UNION ALL
SELECT 'bureau' AS "table", 'DAYS_CREDIT_ENDDATE' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE (DAYS_CREDIT_ENDDATE IS NULL OR CAST(DAYS_CREDIT_ENDDATE AS VARCHAR) IN ('nan', '-nan')))::BIGINT AS missing FROM bureau
UNION ALL
SELECT 'bureau' AS "table", 'DAYS_ENDDATE_FACT' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE (DAYS_ENDDATE_FACT IS NULL OR CAST(DAYS_ENDDATE_FACT AS VARCHAR) IN ('nan', '-nan')))::BIGINT AS missing FROM bureau
UNION ALL
SELECT 'bureau' AS "table", 'AMT_CREDIT_MAX_OVERDUE' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE (AMT_CREDIT_MAX_OVERDUE IS NULL OR CAST(AMT_CREDIT_MAX_OVERDUE AS VARCHAR) IN ('nan', '-nan')))::BIGINT AS missing FROM bureau
UNION ALL
SELECT 'bureau' AS "table", 'CNT_CREDIT_PROLONG' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE CNT_CREDIT_PROLONG IS NULL)::BIGINT AS missing FROM bureau
UNION ALL
SELECT 'bureau' AS "table", 'AMT_CREDIT_SUM' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE (AMT_CREDIT_SUM IS NULL OR CAST(AMT_CREDIT_SUM AS VARCHAR) IN ('nan', '-nan')))::BIGINT AS missing FROM bureau
UNION ALL
SELECT 'bureau' AS "table", 'AMT_CREDIT_SUM_DEBT' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE (AMT_CREDIT_SUM_DEBT IS NULL OR CAST(AMT_CREDIT_SUM_DEBT AS VARCHAR) IN ('nan', '-nan')))::BIGINT AS missing FROM bureau
UNION ALL
SELECT 'bureau' AS "table", 'AMT_CREDIT_SUM_LIMIT' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE (AMT_CREDIT_SUM_LIMIT IS NULL OR CAST(AMT_CREDIT_SUM_LIMIT AS VARCHAR) IN ('nan', '-nan')))::BIGINT AS missing FROM bureau
UNION ALL
SELECT 'bureau' AS "table", 'AMT_CREDIT_SUM_OVERDUE' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE (AMT_CREDIT_SUM_OVERDUE IS NULL OR CAST(AMT_CREDIT_SUM_OVERDUE AS VARCHAR) IN ('nan', '-nan')))::BIGINT AS missing FROM bureau
UNION ALL
SELECT 'bureau' AS "table", 'CREDIT_TYPE' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE CREDIT_TYPE IS NULL)::BIGINT AS missing FROM bureau
UNION ALL
SELECT 'bureau' AS "table", 'DAYS_CREDIT_UPDATE' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE DAYS_CREDIT_UPDATE IS NULL)::BIGINT AS missing FROM bureau
UNION ALL
SELECT 'bureau' AS "table", 'AMT_ANNUITY' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE (AMT_ANNUITY IS NULL OR CAST(AMT_ANNUITY AS VARCHAR) IN ('nan', '-nan')))::BIGINT AS missing FROM bureau
UNION ALL
SELECT 'bureau_balance' AS "table", 'SK_ID_BUREAU' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE SK_ID_BUREAU IS NULL)::BIGINT AS missing FROM bureau_balance
UNION ALL
SELECT 'bureau_balance' AS "table", 'MONTHS_BALANCE' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE MONTHS_BALANCE IS NULL)::BIGINT AS missing FROM bureau_balance
UNION ALL
SELECT 'bureau_balance' AS "table", 'STATUS' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE STATUS IS NULL)::BIGINT AS missing FROM bureau_balance
)
SELECT "table", "column", missing / rows AS missing_share, missing / rows < 0.5 AS kept FROM m
