-- Finite and distinct finite values per numeric applicant column.
SELECT 'TARGET' AS "column", count(TARGET) FILTER (WHERE isfinite(TARGET::DOUBLE) AND NOT CAST(TARGET AS VARCHAR) IN ('nan', '-nan'))::BIGINT AS n, count(DISTINCT TARGET::DOUBLE) FILTER (WHERE isfinite(TARGET::DOUBLE) AND NOT CAST(TARGET AS VARCHAR) IN ('nan', '-nan'))::BIGINT AS "distinct" FROM application_train
UNION ALL
SELECT 'CNT_CHILDREN' AS "column", count(CNT_CHILDREN) FILTER (WHERE isfinite(CNT_CHILDREN::DOUBLE) AND NOT CAST(CNT_CHILDREN AS VARCHAR) IN ('nan', '-nan'))::BIGINT AS n, count(DISTINCT CNT_CHILDREN::DOUBLE) FILTER (WHERE isfinite(CNT_CHILDREN::DOUBLE) AND NOT CAST(CNT_CHILDREN AS VARCHAR) IN ('nan', '-nan'))::BIGINT AS "distinct" FROM application_train
UNION ALL
SELECT 'AMT_INCOME_TOTAL' AS "column", count(AMT_INCOME_TOTAL) FILTER (WHERE isfinite(AMT_INCOME_TOTAL::DOUBLE) AND NOT CAST(AMT_INCOME_TOTAL AS VARCHAR) IN ('nan', '-nan'))::BIGINT AS n, count(DISTINCT AMT_INCOME_TOTAL::DOUBLE) FILTER (WHERE isfinite(AMT_INCOME_TOTAL::DOUBLE) AND NOT CAST(AMT_INCOME_TOTAL AS VARCHAR) IN ('nan', '-nan'))::BIGINT AS "distinct" FROM application_train
UNION ALL
SELECT 'AMT_CREDIT' AS "column", count(AMT_CREDIT) FILTER (WHERE isfinite(AMT_CREDIT::DOUBLE) AND NOT CAST(AMT_CREDIT AS VARCHAR) IN ('nan', '-nan'))::BIGINT AS n, count(DISTINCT AMT_CREDIT::DOUBLE) FILTER (WHERE isfinite(AMT_CREDIT::DOUBLE) AND NOT CAST(AMT_CREDIT AS VARCHAR) IN ('nan', '-nan'))::BIGINT AS "distinct" FROM application_train
UNION ALL
SELECT 'AMT_ANNUITY' AS "column", count(AMT_ANNUITY) FILTER (WHERE isfinite(AMT_ANNUITY::DOUBLE) AND NOT CAST(AMT_ANNUITY AS VARCHAR) IN ('nan', '-nan'))::BIGINT AS n, count(DISTINCT AMT_ANNUITY::DOUBLE) FILTER (WHERE isfinite(AMT_ANNUITY::DOUBLE) AND NOT CAST(AMT_ANNUITY AS VARCHAR) IN ('nan', '-nan'))::BIGINT AS "distinct" FROM application_train
UNION ALL
SELECT 'AMT_GOODS_PRICE' AS "column", count(AMT_GOODS_PRICE) FILTER (WHERE isfinite(AMT_GOODS_PRICE::DOUBLE) AND NOT CAST(AMT_GOODS_PRICE AS VARCHAR) IN ('nan', '-nan'))::BIGINT AS n, count(DISTINCT AMT_GOODS_PRICE::DOUBLE) FILTER (WHERE isfinite(AMT_GOODS_PRICE::DOUBLE) AND NOT CAST(AMT_GOODS_PRICE AS VARCHAR) IN ('nan', '-nan'))::BIGINT AS "distinct" FROM application_train
UNION ALL
SELECT 'DAYS_BIRTH' AS "column", count(DAYS_BIRTH) FILTER (WHERE isfinite(DAYS_BIRTH::DOUBLE) AND NOT CAST(DAYS_BIRTH AS VARCHAR) IN ('nan', '-nan'))::BIGINT AS n, count(DISTINCT DAYS_BIRTH::DOUBLE) FILTER (WHERE isfinite(DAYS_BIRTH::DOUBLE) AND NOT CAST(DAYS_BIRTH AS VARCHAR) IN ('nan', '-nan'))::BIGINT AS "distinct" FROM application_train
UNION ALL
SELECT 'DAYS_EMPLOYED' AS "column", count(DAYS_EMPLOYED) FILTER (WHERE isfinite(DAYS_EMPLOYED::DOUBLE) AND NOT CAST(DAYS_EMPLOYED AS VARCHAR) IN ('nan', '-nan'))::BIGINT AS n, count(DISTINCT DAYS_EMPLOYED::DOUBLE) FILTER (WHERE isfinite(DAYS_EMPLOYED::DOUBLE) AND NOT CAST(DAYS_EMPLOYED AS VARCHAR) IN ('nan', '-nan'))::BIGINT AS "distinct" FROM application_train
UNION ALL
SELECT 'DAYS_REGISTRATION' AS "column", count(DAYS_REGISTRATION) FILTER (WHERE isfinite(DAYS_REGISTRATION::DOUBLE) AND NOT CAST(DAYS_REGISTRATION AS VARCHAR) IN ('nan', '-nan'))::BIGINT AS n, count(DISTINCT DAYS_REGISTRATION::DOUBLE) FILTER (WHERE isfinite(DAYS_REGISTRATION::DOUBLE) AND NOT CAST(DAYS_REGISTRATION AS VARCHAR) IN ('nan', '-nan'))::BIGINT AS "distinct" FROM application_train
UNION ALL
SELECT 'OWN_CAR_AGE' AS "column", count(OWN_CAR_AGE) FILTER (WHERE isfinite(OWN_CAR_AGE::DOUBLE) AND NOT CAST(OWN_CAR_AGE AS VARCHAR) IN ('nan', '-nan'))::BIGINT AS n, count(DISTINCT OWN_CAR_AGE::DOUBLE) FILTER (WHERE isfinite(OWN_CAR_AGE::DOUBLE) AND NOT CAST(OWN_CAR_AGE AS VARCHAR) IN ('nan', '-nan'))::BIGINT AS "distinct" FROM application_train
UNION ALL
SELECT 'CNT_FAM_MEMBERS' AS "column", count(CNT_FAM_MEMBERS) FILTER (WHERE isfinite(CNT_FAM_MEMBERS::DOUBLE) AND NOT CAST(CNT_FAM_MEMBERS AS VARCHAR) IN ('nan', '-nan'))::BIGINT AS n, count(DISTINCT CNT_FAM_MEMBERS::DOUBLE) FILTER (WHERE isfinite(CNT_FAM_MEMBERS::DOUBLE) AND NOT CAST(CNT_FAM_MEMBERS AS VARCHAR) IN ('nan', '-nan'))::BIGINT AS "distinct" FROM application_train
UNION ALL
SELECT 'EXT_SOURCE_1' AS "column", count(EXT_SOURCE_1) FILTER (WHERE isfinite(EXT_SOURCE_1::DOUBLE) AND NOT CAST(EXT_SOURCE_1 AS VARCHAR) IN ('nan', '-nan'))::BIGINT AS n, count(DISTINCT EXT_SOURCE_1::DOUBLE) FILTER (WHERE isfinite(EXT_SOURCE_1::DOUBLE) AND NOT CAST(EXT_SOURCE_1 AS VARCHAR) IN ('nan', '-nan'))::BIGINT AS "distinct" FROM application_train
UNION ALL
SELECT 'EXT_SOURCE_2' AS "column", count(EXT_SOURCE_2) FILTER (WHERE isfinite(EXT_SOURCE_2::DOUBLE) AND NOT CAST(EXT_SOURCE_2 AS VARCHAR) IN ('nan', '-nan'))::BIGINT AS n, count(DISTINCT EXT_SOURCE_2::DOUBLE) FILTER (WHERE isfinite(EXT_SOURCE_2::DOUBLE) AND NOT CAST(EXT_SOURCE_2 AS VARCHAR) IN ('nan', '-nan'))::BIGINT AS "distinct" FROM application_train
UNION ALL
SELECT 'EXT_SOURCE_3' AS "column", count(EXT_SOURCE_3) FILTER (WHERE isfinite(EXT_SOURCE_3::DOUBLE) AND NOT CAST(EXT_SOURCE_3 AS VARCHAR) IN ('nan', '-nan'))::BIGINT AS n, count(DISTINCT EXT_SOURCE_3::DOUBLE) FILTER (WHERE isfinite(EXT_SOURCE_3::DOUBLE) AND NOT CAST(EXT_SOURCE_3 AS VARCHAR) IN ('nan', '-nan'))::BIGINT AS "distinct" FROM application_train
UNION ALL
SELECT 'APARTMENTS_AVG' AS "column", count(APARTMENTS_AVG) FILTER (WHERE isfinite(APARTMENTS_AVG::DOUBLE) AND NOT CAST(APARTMENTS_AVG AS VARCHAR) IN ('nan', '-nan'))::BIGINT AS n, count(DISTINCT APARTMENTS_AVG::DOUBLE) FILTER (WHERE isfinite(APARTMENTS_AVG::DOUBLE) AND NOT CAST(APARTMENTS_AVG AS VARCHAR) IN ('nan', '-nan'))::BIGINT AS "distinct" FROM application_train
UNION ALL
SELECT 'FLAG_DOCUMENT_3' AS "column", count(FLAG_DOCUMENT_3) FILTER (WHERE isfinite(FLAG_DOCUMENT_3::DOUBLE) AND NOT CAST(FLAG_DOCUMENT_3 AS VARCHAR) IN ('nan', '-nan'))::BIGINT AS n, count(DISTINCT FLAG_DOCUMENT_3::DOUBLE) FILTER (WHERE isfinite(FLAG_DOCUMENT_3::DOUBLE) AND NOT CAST(FLAG_DOCUMENT_3 AS VARCHAR) IN ('nan', '-nan'))::BIGINT AS "distinct" FROM application_train
UNION ALL
SELECT 'REG_CITY_NOT_WORK_CITY' AS "column", count(REG_CITY_NOT_WORK_CITY) FILTER (WHERE isfinite(REG_CITY_NOT_WORK_CITY::DOUBLE) AND NOT CAST(REG_CITY_NOT_WORK_CITY AS VARCHAR) IN ('nan', '-nan'))::BIGINT AS n, count(DISTINCT REG_CITY_NOT_WORK_CITY::DOUBLE) FILTER (WHERE isfinite(REG_CITY_NOT_WORK_CITY::DOUBLE) AND NOT CAST(REG_CITY_NOT_WORK_CITY AS VARCHAR) IN ('nan', '-nan'))::BIGINT AS "distinct" FROM application_train
UNION ALL
SELECT 'DAYS_LAST_PHONE_CHANGE' AS "column", count(DAYS_LAST_PHONE_CHANGE) FILTER (WHERE isfinite(DAYS_LAST_PHONE_CHANGE::DOUBLE) AND NOT CAST(DAYS_LAST_PHONE_CHANGE AS VARCHAR) IN ('nan', '-nan'))::BIGINT AS n, count(DISTINCT DAYS_LAST_PHONE_CHANGE::DOUBLE) FILTER (WHERE isfinite(DAYS_LAST_PHONE_CHANGE::DOUBLE) AND NOT CAST(DAYS_LAST_PHONE_CHANGE AS VARCHAR) IN ('nan', '-nan'))::BIGINT AS "distinct" FROM application_train
UNION ALL
SELECT 'AMT_REQ_CREDIT_BUREAU_HOUR' AS "column", count(AMT_REQ_CREDIT_BUREAU_HOUR) FILTER (WHERE isfinite(AMT_REQ_CREDIT_BUREAU_HOUR::DOUBLE) AND NOT CAST(AMT_REQ_CREDIT_BUREAU_HOUR AS VARCHAR) IN ('nan', '-nan'))::BIGINT AS n, count(DISTINCT AMT_REQ_CREDIT_BUREAU_HOUR::DOUBLE) FILTER (WHERE isfinite(AMT_REQ_CREDIT_BUREAU_HOUR::DOUBLE) AND NOT CAST(AMT_REQ_CREDIT_BUREAU_HOUR AS VARCHAR) IN ('nan', '-nan'))::BIGINT AS "distinct" FROM application_train
UNION ALL
SELECT 'AMT_REQ_CREDIT_BUREAU_DAY' AS "column", count(AMT_REQ_CREDIT_BUREAU_DAY) FILTER (WHERE isfinite(AMT_REQ_CREDIT_BUREAU_DAY::DOUBLE) AND NOT CAST(AMT_REQ_CREDIT_BUREAU_DAY AS VARCHAR) IN ('nan', '-nan'))::BIGINT AS n, count(DISTINCT AMT_REQ_CREDIT_BUREAU_DAY::DOUBLE) FILTER (WHERE isfinite(AMT_REQ_CREDIT_BUREAU_DAY::DOUBLE) AND NOT CAST(AMT_REQ_CREDIT_BUREAU_DAY AS VARCHAR) IN ('nan', '-nan'))::BIGINT AS "distinct" FROM application_train
UNION ALL
SELECT 'AMT_REQ_CREDIT_BUREAU_WEEK' AS "column", count(AMT_REQ_CREDIT_BUREAU_WEEK) FILTER (WHERE isfinite(AMT_REQ_CREDIT_BUREAU_WEEK::DOUBLE) AND NOT CAST(AMT_REQ_CREDIT_BUREAU_WEEK AS VARCHAR) IN ('nan', '-nan'))::BIGINT AS n, count(DISTINCT AMT_REQ_CREDIT_BUREAU_WEEK::DOUBLE) FILTER (WHERE isfinite(AMT_REQ_CREDIT_BUREAU_WEEK::DOUBLE) AND NOT CAST(AMT_REQ_CREDIT_BUREAU_WEEK AS VARCHAR) IN ('nan', '-nan'))::BIGINT AS "distinct" FROM application_train
UNION ALL
SELECT 'AMT_REQ_CREDIT_BUREAU_MON' AS "column", count(AMT_REQ_CREDIT_BUREAU_MON) FILTER (WHERE isfinite(AMT_REQ_CREDIT_BUREAU_MON::DOUBLE) AND NOT CAST(AMT_REQ_CREDIT_BUREAU_MON AS VARCHAR) IN ('nan', '-nan'))::BIGINT AS n, count(DISTINCT AMT_REQ_CREDIT_BUREAU_MON::DOUBLE) FILTER (WHERE isfinite(AMT_REQ_CREDIT_BUREAU_MON::DOUBLE) AND NOT CAST(AMT_REQ_CREDIT_BUREAU_MON AS VARCHAR) IN ('nan', '-nan'))::BIGINT AS "distinct" FROM application_train
UNION ALL
SELECT 'AMT_REQ_CREDIT_BUREAU_QRT' AS "column", count(AMT_REQ_CREDIT_BUREAU_QRT) FILTER (WHERE isfinite(AMT_REQ_CREDIT_BUREAU_QRT::DOUBLE) AND NOT CAST(AMT_REQ_CREDIT_BUREAU_QRT AS VARCHAR) IN ('nan', '-nan'))::BIGINT AS n, count(DISTINCT AMT_REQ_CREDIT_BUREAU_QRT::DOUBLE) FILTER (WHERE isfinite(AMT_REQ_CREDIT_BUREAU_QRT::DOUBLE) AND NOT CAST(AMT_REQ_CREDIT_BUREAU_QRT AS VARCHAR) IN ('nan', '-nan'))::BIGINT AS "distinct" FROM application_train
UNION ALL
SELECT 'AMT_REQ_CREDIT_BUREAU_YEAR' AS "column", count(AMT_REQ_CREDIT_BUREAU_YEAR) FILTER (WHERE isfinite(AMT_REQ_CREDIT_BUREAU_YEAR::DOUBLE) AND NOT CAST(AMT_REQ_CREDIT_BUREAU_YEAR AS VARCHAR) IN ('nan', '-nan'))::BIGINT AS n, count(DISTINCT AMT_REQ_CREDIT_BUREAU_YEAR::DOUBLE) FILTER (WHERE isfinite(AMT_REQ_CREDIT_BUREAU_YEAR::DOUBLE) AND NOT CAST(AMT_REQ_CREDIT_BUREAU_YEAR AS VARCHAR) IN ('nan', '-nan'))::BIGINT AS "distinct" FROM application_train
