-- Exact median of the finite values of each numeric applicant feature and the cells it fills.
WITH l AS (SELECT col, v FROM (UNPIVOT (SELECT CAST(CNT_CHILDREN AS DOUBLE) AS CNT_CHILDREN, CAST(AMT_INCOME_TOTAL AS DOUBLE) AS AMT_INCOME_TOTAL, CAST(AMT_CREDIT AS DOUBLE) AS AMT_CREDIT, CAST(AMT_ANNUITY AS DOUBLE) AS AMT_ANNUITY, CAST(AMT_GOODS_PRICE AS DOUBLE) AS AMT_GOODS_PRICE, CAST(DAYS_BIRTH AS DOUBLE) AS DAYS_BIRTH, CAST(DAYS_EMPLOYED AS DOUBLE) AS DAYS_EMPLOYED, CAST(DAYS_REGISTRATION AS DOUBLE) AS DAYS_REGISTRATION, CAST(OWN_CAR_AGE AS DOUBLE) AS OWN_CAR_AGE, CAST(CNT_FAM_MEMBERS AS DOUBLE) AS CNT_FAM_MEMBERS, CAST(EXT_SOURCE_1 AS DOUBLE) AS EXT_SOURCE_1, CAST(EXT_SOURCE_2 AS DOUBLE) AS EXT_SOURCE_2, CAST(EXT_SOURCE_3 AS DOUBLE) AS EXT_SOURCE_3, CAST(APARTMENTS_AVG AS DOUBLE) AS APARTMENTS_AVG, CAST(FLAG_DOCUMENT_3 AS DOUBLE) AS FLAG_DOCUMENT_3, CAST(REG_CITY_NOT_WORK_CITY AS DOUBLE) AS REG_CITY_NOT_WORK_CITY, CAST(DAYS_LAST_PHONE_CHANGE AS DOUBLE) AS DAYS_LAST_PHONE_CHANGE, CAST(AMT_REQ_CREDIT_BUREAU_HOUR AS DOUBLE) AS AMT_REQ_CREDIT_BUREAU_HOUR, CAST(AMT_REQ_CREDIT_BUREAU_DAY AS DOUBLE) AS AMT_REQ_CREDIT_BUREAU_DAY, CAST(AMT_REQ_CREDIT_BUREAU_WEEK AS DOUBLE) AS AMT_REQ_CREDIT_BUREAU_WEEK, CAST(AMT_REQ_CREDIT_BUREAU_MON AS DOUBLE) AS AMT_REQ_CREDIT_BUREAU_MON, CAST(AMT_REQ_CREDIT_BUREAU_QRT AS DOUBLE) AS AMT_REQ_CREDIT_BUREAU_QRT, CAST(AMT_REQ_CREDIT_BUREAU_YEAR AS DOUBLE) AS AMT_REQ_CREDIT_BUREAU_YEAR FROM application_train) ON CNT_CHILDREN, AMT_INCOME_TOTAL, AMT_CREDIT, AMT_ANNUITY, AMT_GOODS_PRICE, DAYS_BIRTH, DAYS_EMPLOYED, DAYS_REGISTRATION, OWN_CAR_AGE, CNT_FAM_MEMBERS, EXT_SOURCE_1, EXT_SOURCE_2, EXT_SOURCE_3, APARTMENTS_AVG, FLAG_DOCUMENT_3, REG_CITY_NOT_WORK_CITY, DAYS_LAST_PHONE_CHANGE, AMT_REQ_CREDIT_BUREAU_HOUR, AMT_REQ_CREDIT_BUREAU_DAY, AMT_REQ_CREDIT_BUREAU_WEEK, AMT_REQ_CREDIT_BUREAU_MON, AMT_REQ_CREDIT_BUREAU_QRT, AMT_REQ_CREDIT_BUREAU_YEAR INTO NAME col VALUE v) WHERE isfinite(v) AND CAST(v AS VARCHAR) NOT IN ('nan', '-nan')),
m AS (SELECT col, median(v) AS median, count(*) AS n FROM l GROUP BY col)
SELECT names.col AS "column", m.median::DOUBLE AS median, ((SELECT count(*) FROM application_train) - coalesce(m.n, 0))::BIGINT AS filled_cells
FROM (VALUES ('CNT_CHILDREN'), ('AMT_INCOME_TOTAL'), ('AMT_CREDIT'), ('AMT_ANNUITY'), ('AMT_GOODS_PRICE'), ('DAYS_BIRTH'), ('DAYS_EMPLOYED'), ('DAYS_REGISTRATION'), ('OWN_CAR_AGE'), ('CNT_FAM_MEMBERS'), ('EXT_SOURCE_1'), ('EXT_SOURCE_2'), ('EXT_SOURCE_3'), ('APARTMENTS_AVG'), ('FLAG_DOCUMENT_3'), ('REG_CITY_NOT_WORK_CITY'), ('DAYS_LAST_PHONE_CHANGE'), ('AMT_REQ_CREDIT_BUREAU_HOUR'), ('AMT_REQ_CREDIT_BUREAU_DAY'), ('AMT_REQ_CREDIT_BUREAU_WEEK'), ('AMT_REQ_CREDIT_BUREAU_MON'), ('AMT_REQ_CREDIT_BUREAU_QRT'), ('AMT_REQ_CREDIT_BUREAU_YEAR')) names(col) LEFT JOIN m ON m.col = names.col
