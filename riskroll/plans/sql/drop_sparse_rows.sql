-- Per applicant: missing cells among the columns under half missing; kept iff under 30%.
WITH s AS (SELECT
    avg(CASE WHEN SK_ID_CURR IS NULL THEN 1.0 ELSE 0.0 END) AS s_SK_ID_CURR,
    avg(CASE WHEN TARGET IS NULL THEN 1.0 ELSE 0.0 END) AS s_TARGET,
    avg(CASE WHEN NAME_CONTRACT_TYPE IS NULL THEN 1.0 ELSE 0.0 END) AS s_NAME_CONTRACT_TYPE,
    avg(CASE WHEN CODE_GENDER IS NULL THEN 1.0 ELSE 0.0 END) AS s_CODE_GENDER,
    avg(CASE WHEN FLAG_OWN_CAR IS NULL THEN 1.0 ELSE 0.0 END) AS s_FLAG_OWN_CAR,
    avg(CASE WHEN FLAG_OWN_REALTY IS NULL THEN 1.0 ELSE 0.0 END) AS s_FLAG_OWN_REALTY,
    avg(CASE WHEN CNT_CHILDREN IS NULL THEN 1.0 ELSE 0.0 END) AS s_CNT_CHILDREN,
    avg(CASE WHEN (AMT_INCOME_TOTAL IS NULL OR CAST(AMT_INCOME_TOTAL AS VARCHAR) IN ('nan', '-nan')) THEN 1.0 ELSE 0.0 END) AS s_AMT_INCOME_TOTAL,
    avg(CASE WHEN (AMT_CREDIT IS NULL OR CAST(AMT_CREDIT AS VARCHAR) IN ('nan', '-nan')) THEN 1.0 ELSE 0.0 END) AS s_AMT_CREDIT,
    avg(CASE WHEN (AMT_ANNUITY IS NULL OR CAST(AMT_ANNUITY AS VARCHAR) IN ('nan', '-nan')) THEN 1.0 ELSE 0.0 END) AS s_AMT_ANNUITY,
    avg(CASE WHEN (AMT_GOODS_PRICE IS NULL OR CAST(AMT_GOODS_PRICE AS VARCHAR) IN ('nan', '-nan')) THEN 1.0 ELSE 0.0 END) AS s_AMT_GOODS_PRICE,
    avg(CASE WHEN NAME_TYPE_SUITE IS NULL THEN 1.0 ELSE 0.0 END) AS s_NAME_TYPE_SUITE,
    avg(CASE WHEN NAME_INCOME_TYPE IS NULL THEN 1.0 ELSE 0.0 END) AS s_NAME_INCOME_TYPE,
    avg(CASE WHEN NAME_EDUCATION_TYPE IS NULL THEN 1.0 ELSE 0.0 END) AS s_NAME_EDUCATION_TYPE,
    avg(CASE WHEN NAME_FAMILY_STATUS IS NULL THEN 1.0 ELSE 0.0 END) AS s_NAME_FAMILY_STATUS,
    avg(CASE WHEN NAME_HOUSING_TYPE IS NULL THEN 1.0 ELSE 0.0 END) AS s_NAME_HOUSING_TYPE,
    avg(CASE WHEN DAYS_BIRTH IS NULL THEN 1.0 ELSE 0.0 END) AS s_DAYS_BIRTH,
    avg(CASE WHEN DAYS_EMPLOYED IS NULL THEN 1.0 ELSE 0.0 END) AS s_DAYS_EMPLOYED,
    avg(CASE WHEN (DAYS_REGISTRATION IS NULL OR CAST(DAYS_REGISTRATION AS VARCHAR) IN ('nan', '-nan')) THEN 1.0 ELSE 0.0 END) AS s_DAYS_REGISTRATION,
    avg(CASE WHEN (OWN_CAR_AGE IS NULL OR CAST(OWN_CAR_AGE AS VARCHAR) IN ('nan', '-nan')) THEN 1.0 ELSE 0.0 END) AS s_OWN_CAR_AGE,
    avg(CASE WHEN OCCUPATION_TYPE IS NULL THEN 1.0 ELSE 0.0 END) AS s_OCCUPATION_TYPE,
    avg(CASE WHEN (CNT_FAM_MEMBERS IS NULL OR CAST(CNT_FAM_MEMBERS AS VARCHAR) IN ('nan', '-nan')) THEN 1.0 ELSE 0.0 END) AS s_CNT_FAM_MEMBERS,
    avg(CASE WHEN ORGANIZATION_TYPE IS NULL THEN 1.0 ELSE 0.0 END) AS s_ORGANIZATION_TYPE,
    avg(CASE WHEN (EXT_SOURCE_1 IS NULL OR CAST(EXT_SOURCE_1 AS VARCHAR) IN ('nan', '-nan')) THEN 1.0 ELSE 0.0 END) AS s_EXT_SOURCE_1,
    avg(CASE WHEN (EXT_SOURCE_2 IS NULL OR CAST(EXT_SOURCE_2 AS VARCHAR) IN ('nan', '-nan')) THEN 1.0 ELSE 0.0 END) AS s_EXT_SOURCE_2,
    avg(CASE WHEN (EXT_SOURCE_3 IS NULL OR CAST(EXT_SOURCE_3 AS VARCHAR) IN ('nan', '-nan')) THEN 1.0 ELSE 0.0 END) AS s_EXT_SOURCE_3,
    avg(CASE WHEN (APARTMENTS_AVG IS NULL OR CAST(APARTMENTS_AVG AS VARCHAR) IN ('nan', '-nan')) THEN 1.0 ELSE 0.0 END) AS s_APARTMENTS_AVG,
    avg(CASE WHEN FLAG_DOCUMENT_3 IS NULL THEN 1.0 ELSE 0.0 END) AS s_FLAG_DOCUMENT_3,
    avg(CASE WHEN REG_CITY_NOT_WORK_CITY IS NULL THEN 1.0 ELSE 0.0 END) AS s_REG_CITY_NOT_WORK_CITY,
    avg(CASE WHEN (DAYS_LAST_PHONE_CHANGE IS NULL OR CAST(DAYS_LAST_PHONE_CHANGE AS VARCHAR) IN ('nan', '-nan')) THEN 1.0 ELSE 0.0 END) AS s_DAYS_LAST_PHONE_CHANGE,
    avg(CASE WHEN (AMT_REQ_CREDIT_BUREAU_HOUR IS NULL OR CAST(AMT_REQ_CREDIT_BUREAU_HOUR AS VARCHAR) IN ('nan', '-nan')) THEN 1.0 ELSE 0.0 END) AS s_AMT_REQ_CREDIT_BUREAU_HOUR,
    avg(CASE WHEN (AMT_REQ_CREDIT_BUREAU_DAY IS NULL OR CAST(AMT_REQ_CREDIT_BUREAU_DAY AS VARCHAR) IN ('nan', '-nan')) THEN 1.0 ELSE 0.0 END) AS s_AMT_REQ_CREDIT_BUREAU_DAY,
    avg(CASE WHEN (AMT_REQ_CREDIT_BUREAU_WEEK IS NULL OR CAST(AMT_REQ_CREDIT_BUREAU_WEEK AS VARCHAR) IN ('nan', '-nan')) THEN 1.0 ELSE 0.0 END) AS s_AMT_REQ_CREDIT_BUREAU_WEEK,
    avg(CASE WHEN (AMT_REQ_CREDIT_BUREAU_MON IS NULL OR CAST(AMT_REQ_CREDIT_BUREAU_MON AS VARCHAR) IN ('nan', '-nan')) THEN 1.0 ELSE 0.0 END) AS s_AMT_REQ_CREDIT_BUREAU_MON,
    avg(CASE WHEN (AMT_REQ_CREDIT_BUREAU_QRT IS NULL OR CAST(AMT_REQ_CREDIT_BUREAU_QRT AS VARCHAR) IN ('nan', '-nan')) THEN 1.0 ELSE 0.0 END) AS s_AMT_REQ_CREDIT_BUREAU_QRT,
    avg(CASE WHEN (AMT_REQ_CREDIT_BUREAU_YEAR IS NULL OR CAST(AMT_REQ_CREDIT_BUREAU_YEAR AS VARCHAR) IN ('nan', '-nan')) THEN 1.0 ELSE 0.0 END) AS s_AMT_REQ_CREDIT_BUREAU_YEAR
  FROM application_train),
r AS (SELECT a.SK_ID_CURR,
    (CASE WHEN s.s_SK_ID_CURR < 0.5 AND a.SK_ID_CURR IS NULL THEN 1 ELSE 0 END +
    CASE WHEN s.s_TARGET < 0.5 AND a.TARGET IS NULL THEN 1 ELSE 0 END +
    CASE WHEN s.s_NAME_CONTRACT_TYPE < 0.5 AND a.NAME_CONTRACT_TYPE IS NULL THEN 1 ELSE 0 END +
    CASE WHEN s.s_CODE_GENDER < 0.5 AND a.CODE_GENDER IS NULL THEN 1 ELSE 0 END +
    CASE WHEN s.s_FLAG_OWN_CAR < 0.5 AND a.FLAG_OWN_CAR IS NULL THEN 1 ELSE 0 END +
    CASE WHEN s.s_FLAG_OWN_REALTY < 0.5 AND a.FLAG_OWN_REALTY IS NULL THEN 1 ELSE 0 END +
    CASE WHEN s.s_CNT_CHILDREN < 0.5 AND a.CNT_CHILDREN IS NULL THEN 1 ELSE 0 END +
    CASE WHEN s.s_AMT_INCOME_TOTAL < 0.5 AND (a.AMT_INCOME_TOTAL IS NULL OR CAST(a.AMT_INCOME_TOTAL AS VARCHAR) IN ('nan', '-nan')) THEN 1 ELSE 0 END +
    CASE WHEN s.s_AMT_CREDIT < 0.5 AND (a.AMT_CREDIT IS NULL OR CAST(a.AMT_CREDIT AS VARCHAR) IN ('nan', '-nan')) THEN 1 ELSE 0 END +
    CASE WHEN s.s_AMT_ANNUITY < 0.5 AND (a.AMT_ANNUITY IS NULL OR CAST(a.AMT_ANNUITY AS VARCHAR) IN ('nan', '-nan')) THEN 1 ELSE 0 END +
    CASE WHEN s.s_AMT_GOODS_PRICE < 0.5 AND (a.AMT_GOODS_PRICE IS NULL OR CAST(a.AMT_GOODS_PRICE AS VARCHAR) IN ('nan', '-nan')) THEN 1 ELSE 0 END +
    CASE WHEN s.s_NAME_TYPE_SUITE < 0.5 AND a.NAME_TYPE_SUITE IS NULL THEN 1 ELSE 0 END +
    CASE WHEN s.s_NAME_INCOME_TYPE < 0.5 AND a.NAME_INCOME_TYPE IS NULL THEN 1 ELSE 0 END +
    CASE WHEN s.s_NAME_EDUCATION_TYPE < 0.5 AND a.NAME_EDUCATION_TYPE IS NULL THEN 1 ELSE 0 END +
    CASE WHEN s.s_NAME_FAMILY_STATUS < 0.5 AND a.NAME_FAMILY_STATUS IS NULL THEN 1 ELSE 0 END +
    CASE WHEN s.s_NAME_HOUSING_TYPE < 0.5 AND a.NAME_HOUSING_TYPE IS NULL THEN 1 ELSE 0 END +
    CASE WHEN s.s_DAYS_BIRTH < 0.5 AND a.DAYS_BIRTH IS NULL THEN 1 ELSE 0 END +
    CASE WHEN s.s_DAYS_EMPLOYED < 0.5 AND a.DAYS_EMPLOYED IS NULL THEN 1 ELSE 0 END +
    CASE WHEN s.s_DAYS_REGISTRATION < 0.5 AND (a.DAYS_REGISTRATION IS NULL OR CAST(a.DAYS_REGISTRATION AS VARCHAR) IN ('nan', '-nan')) THEN 1 ELSE 0 END +
    CASE WHEN s.s_OWN_CAR_AGE < 0.5 AND (a.OWN_CAR_AGE IS NULL OR CAST(a.OWN_CAR_AGE AS VARCHAR) IN ('nan', '-nan')) THEN 1 ELSE 0 END +
    CASE WHEN s.s_OCCUPATION_TYPE < 0.5 AND a.OCCUPATION_TYPE IS NULL THEN 1 ELSE 0 END +
    CASE WHEN s.s_CNT_FAM_MEMBERS < 0.5 AND (a.CNT_FAM_MEMBERS IS NULL OR CAST(a.CNT_FAM_MEMBERS AS VARCHAR) IN ('nan', '-nan')) THEN 1 ELSE 0 END +
    CASE WHEN s.s_ORGANIZATION_TYPE < 0.5 AND a.ORGANIZATION_TYPE IS NULL THEN 1 ELSE 0 END +
    CASE WHEN s.s_EXT_SOURCE_1 < 0.5 AND (a.EXT_SOURCE_1 IS NULL OR CAST(a.EXT_SOURCE_1 AS VARCHAR) IN ('nan', '-nan')) THEN 1 ELSE 0 END +
    CASE WHEN s.s_EXT_SOURCE_2 < 0.5 AND (a.EXT_SOURCE_2 IS NULL OR CAST(a.EXT_SOURCE_2 AS VARCHAR) IN ('nan', '-nan')) THEN 1 ELSE 0 END +
    CASE WHEN s.s_EXT_SOURCE_3 < 0.5 AND (a.EXT_SOURCE_3 IS NULL OR CAST(a.EXT_SOURCE_3 AS VARCHAR) IN ('nan', '-nan')) THEN 1 ELSE 0 END +
    CASE WHEN s.s_APARTMENTS_AVG < 0.5 AND (a.APARTMENTS_AVG IS NULL OR CAST(a.APARTMENTS_AVG AS VARCHAR) IN ('nan', '-nan')) THEN 1 ELSE 0 END +
    CASE WHEN s.s_FLAG_DOCUMENT_3 < 0.5 AND a.FLAG_DOCUMENT_3 IS NULL THEN 1 ELSE 0 END +
    CASE WHEN s.s_REG_CITY_NOT_WORK_CITY < 0.5 AND a.REG_CITY_NOT_WORK_CITY IS NULL THEN 1 ELSE 0 END +
    CASE WHEN s.s_DAYS_LAST_PHONE_CHANGE < 0.5 AND (a.DAYS_LAST_PHONE_CHANGE IS NULL OR CAST(a.DAYS_LAST_PHONE_CHANGE AS VARCHAR) IN ('nan', '-nan')) THEN 1 ELSE 0 END +
    CASE WHEN s.s_AMT_REQ_CREDIT_BUREAU_HOUR < 0.5 AND (a.AMT_REQ_CREDIT_BUREAU_HOUR IS NULL OR CAST(a.AMT_REQ_CREDIT_BUREAU_HOUR AS VARCHAR) IN ('nan', '-nan')) THEN 1 ELSE 0 END +
    CASE WHEN s.s_AMT_REQ_CREDIT_BUREAU_DAY < 0.5 AND (a.AMT_REQ_CREDIT_BUREAU_DAY IS NULL OR CAST(a.AMT_REQ_CREDIT_BUREAU_DAY AS VARCHAR) IN ('nan', '-nan')) THEN 1 ELSE 0 END +
    CASE WHEN s.s_AMT_REQ_CREDIT_BUREAU_WEEK < 0.5 AND (a.AMT_REQ_CREDIT_BUREAU_WEEK IS NULL OR CAST(a.AMT_REQ_CREDIT_BUREAU_WEEK AS VARCHAR) IN ('nan', '-nan')) THEN 1 ELSE 0 END +
    CASE WHEN s.s_AMT_REQ_CREDIT_BUREAU_MON < 0.5 AND (a.AMT_REQ_CREDIT_BUREAU_MON IS NULL OR CAST(a.AMT_REQ_CREDIT_BUREAU_MON AS VARCHAR) IN ('nan', '-nan')) THEN 1 ELSE 0 END +
    CASE WHEN s.s_AMT_REQ_CREDIT_BUREAU_QRT < 0.5 AND (a.AMT_REQ_CREDIT_BUREAU_QRT IS NULL OR CAST(a.AMT_REQ_CREDIT_BUREAU_QRT AS VARCHAR) IN ('nan', '-nan')) THEN 1 ELSE 0 END +
    CASE WHEN s.s_AMT_REQ_CREDIT_BUREAU_YEAR < 0.5 AND (a.AMT_REQ_CREDIT_BUREAU_YEAR IS NULL OR CAST(a.AMT_REQ_CREDIT_BUREAU_YEAR AS VARCHAR) IN ('nan', '-nan')) THEN 1 ELSE 0 END) AS missing_cells,
    ((s.s_SK_ID_CURR < 0.5)::INT + (s.s_TARGET < 0.5)::INT + (s.s_NAME_CONTRACT_TYPE < 0.5)::INT + (s.s_CODE_GENDER < 0.5)::INT + (s.s_FLAG_OWN_CAR < 0.5)::INT + (s.s_FLAG_OWN_REALTY < 0.5)::INT + (s.s_CNT_CHILDREN < 0.5)::INT + (s.s_AMT_INCOME_TOTAL < 0.5)::INT + (s.s_AMT_CREDIT < 0.5)::INT + (s.s_AMT_ANNUITY < 0.5)::INT + (s.s_AMT_GOODS_PRICE < 0.5)::INT + (s.s_NAME_TYPE_SUITE < 0.5)::INT + (s.s_NAME_INCOME_TYPE < 0.5)::INT + (s.s_NAME_EDUCATION_TYPE < 0.5)::INT + (s.s_NAME_FAMILY_STATUS < 0.5)::INT + (s.s_NAME_HOUSING_TYPE < 0.5)::INT + (s.s_DAYS_BIRTH < 0.5)::INT + (s.s_DAYS_EMPLOYED < 0.5)::INT + (s.s_DAYS_REGISTRATION < 0.5)::INT + (s.s_OWN_CAR_AGE < 0.5)::INT + (s.s_OCCUPATION_TYPE < 0.5)::INT + (s.s_CNT_FAM_MEMBERS < 0.5)::INT + (s.s_ORGANIZATION_TYPE < 0.5)::INT + (s.s_EXT_SOURCE_1 < 0.5)::INT + (s.s_EXT_SOURCE_2 < 0.5)::INT + (s.s_EXT_SOURCE_3 < 0.5)::INT + (s.s_APARTMENTS_AVG < 0.5)::INT + (s.s_FLAG_DOCUMENT_3 < 0.5)::INT + (s.s_REG_CITY_NOT_WORK_CITY < 0.5)::INT + (s.s_DAYS_LAST_PHONE_CHANGE < 0.5)::INT + (s.s_AMT_REQ_CREDIT_BUREAU_HOUR < 0.5)::INT + (s.s_AMT_REQ_CREDIT_BUREAU_DAY < 0.5)::INT + (s.s_AMT_REQ_CREDIT_BUREAU_WEEK < 0.5)::INT + (s.s_AMT_REQ_CREDIT_BUREAU_MON < 0.5)::INT + (s.s_AMT_REQ_CREDIT_BUREAU_QRT < 0.5)::INT + (s.s_AMT_REQ_CREDIT_BUREAU_YEAR < 0.5)::INT) AS dense
  FROM application_train a, s)
SELECT SK_ID_CURR, missing_cells::BIGINT AS missing_cells, missing_cells / dense < 0.3 AS kept FROM r
