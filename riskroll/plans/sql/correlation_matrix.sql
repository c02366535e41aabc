-- Pearson r of every pair of numeric applicant features over rows where both are finite.
WITH w AS (SELECT SK_ID_CURR, CAST(CNT_CHILDREN AS DOUBLE) AS CNT_CHILDREN, CAST(AMT_INCOME_TOTAL AS DOUBLE) AS AMT_INCOME_TOTAL, CAST(AMT_CREDIT AS DOUBLE) AS AMT_CREDIT, CAST(AMT_ANNUITY AS DOUBLE) AS AMT_ANNUITY, CAST(AMT_GOODS_PRICE AS DOUBLE) AS AMT_GOODS_PRICE, CAST(DAYS_BIRTH AS DOUBLE) AS DAYS_BIRTH, CAST(DAYS_EMPLOYED AS DOUBLE) AS DAYS_EMPLOYED, CAST(DAYS_REGISTRATION AS DOUBLE) AS DAYS_REGISTRATION, CAST(OWN_CAR_AGE AS DOUBLE) AS OWN_CAR_AGE, CAST(CNT_FAM_MEMBERS AS DOUBLE) AS CNT_FAM_MEMBERS, CAST(EXT_SOURCE_1 AS DOUBLE) AS EXT_SOURCE_1, CAST(EXT_SOURCE_2 AS DOUBLE) AS EXT_SOURCE_2, CAST(EXT_SOURCE_3 AS DOUBLE) AS EXT_SOURCE_3, CAST(APARTMENTS_AVG AS DOUBLE) AS APARTMENTS_AVG, CAST(FLAG_DOCUMENT_3 AS DOUBLE) AS FLAG_DOCUMENT_3, CAST(REG_CITY_NOT_WORK_CITY AS DOUBLE) AS REG_CITY_NOT_WORK_CITY, CAST(DAYS_LAST_PHONE_CHANGE AS DOUBLE) AS DAYS_LAST_PHONE_CHANGE, CAST(AMT_REQ_CREDIT_BUREAU_HOUR AS DOUBLE) AS AMT_REQ_CREDIT_BUREAU_HOUR, CAST(AMT_REQ_CREDIT_BUREAU_DAY AS DOUBLE) AS AMT_REQ_CREDIT_BUREAU_DAY, CAST(AMT_REQ_CREDIT_BUREAU_WEEK AS DOUBLE) AS AMT_REQ_CREDIT_BUREAU_WEEK, CAST(AMT_REQ_CREDIT_BUREAU_MON AS DOUBLE) AS AMT_REQ_CREDIT_BUREAU_MON, CAST(AMT_REQ_CREDIT_BUREAU_QRT AS DOUBLE) AS AMT_REQ_CREDIT_BUREAU_QRT, CAST(AMT_REQ_CREDIT_BUREAU_YEAR AS DOUBLE) AS AMT_REQ_CREDIT_BUREAU_YEAR FROM application_train),
l AS (SELECT SK_ID_CURR, col, CASE col WHEN 'CNT_CHILDREN' THEN 0 WHEN 'AMT_INCOME_TOTAL' THEN 1 WHEN 'AMT_CREDIT' THEN 2 WHEN 'AMT_ANNUITY' THEN 3 WHEN 'AMT_GOODS_PRICE' THEN 4 WHEN 'DAYS_BIRTH' THEN 5 WHEN 'DAYS_EMPLOYED' THEN 6 WHEN 'DAYS_REGISTRATION' THEN 7 WHEN 'OWN_CAR_AGE' THEN 8 WHEN 'CNT_FAM_MEMBERS' THEN 9 WHEN 'EXT_SOURCE_1' THEN 10 WHEN 'EXT_SOURCE_2' THEN 11 WHEN 'EXT_SOURCE_3' THEN 12 WHEN 'APARTMENTS_AVG' THEN 13 WHEN 'FLAG_DOCUMENT_3' THEN 14 WHEN 'REG_CITY_NOT_WORK_CITY' THEN 15 WHEN 'DAYS_LAST_PHONE_CHANGE' THEN 16 WHEN 'AMT_REQ_CREDIT_BUREAU_HOUR' THEN 17 WHEN 'AMT_REQ_CREDIT_BUREAU_DAY' THEN 18 WHEN 'AMT_REQ_CREDIT_BUREAU_WEEK' THEN 19 WHEN 'AMT_REQ_CREDIT_BUREAU_MON' THEN 20 WHEN 'AMT_REQ_CREDIT_BUREAU_QRT' THEN 21 WHEN 'AMT_REQ_CREDIT_BUREAU_YEAR' THEN 22 END AS pos, v
      FROM (UNPIVOT w ON CNT_CHILDREN, AMT_INCOME_TOTAL, AMT_CREDIT, AMT_ANNUITY, AMT_GOODS_PRICE, DAYS_BIRTH, DAYS_EMPLOYED, DAYS_REGISTRATION, OWN_CAR_AGE, CNT_FAM_MEMBERS, EXT_SOURCE_1, EXT_SOURCE_2, EXT_SOURCE_3, APARTMENTS_AVG, FLAG_DOCUMENT_3, REG_CITY_NOT_WORK_CITY, DAYS_LAST_PHONE_CHANGE, AMT_REQ_CREDIT_BUREAU_HOUR, AMT_REQ_CREDIT_BUREAU_DAY, AMT_REQ_CREDIT_BUREAU_WEEK, AMT_REQ_CREDIT_BUREAU_MON, AMT_REQ_CREDIT_BUREAU_QRT, AMT_REQ_CREDIT_BUREAU_YEAR INTO NAME col VALUE v)
      WHERE isfinite(v) AND CAST(v AS VARCHAR) NOT IN ('nan', '-nan')),
pairs AS (SELECT a.col AS col_a, b.col AS col_b, a.pos AS pa, b.pos AS pb FROM
          (SELECT DISTINCT col, pos FROM (VALUES ('CNT_CHILDREN', 0), ('AMT_INCOME_TOTAL', 1), ('AMT_CREDIT', 2), ('AMT_ANNUITY', 3), ('AMT_GOODS_PRICE', 4), ('DAYS_BIRTH', 5), ('DAYS_EMPLOYED', 6), ('DAYS_REGISTRATION', 7), ('OWN_CAR_AGE', 8), ('CNT_FAM_MEMBERS', 9), ('EXT_SOURCE_1', 10), ('EXT_SOURCE_2', 11), ('EXT_SOURCE_3', 12), ('APARTMENTS_AVG', 13), ('FLAG_DOCUMENT_3', 14), ('REG_CITY_NOT_WORK_CITY', 15), ('DAYS_LAST_PHONE_CHANGE', 16), ('AMT_REQ_CREDIT_BUREAU_HOUR', 17), ('AMT_REQ_CREDIT_BUREAU_DAY', 18), ('AMT_REQ_CREDIT_BUREAU_WEEK', 19), ('AMT_REQ_CREDIT_BUREAU_MON', 20), ('AMT_REQ_CREDIT_BUREAU_QRT', 21), ('AMT_REQ_CREDIT_BUREAU_YEAR', 22)) t(col, pos)) a,
          (SELECT DISTINCT col, pos FROM (VALUES ('CNT_CHILDREN', 0), ('AMT_INCOME_TOTAL', 1), ('AMT_CREDIT', 2), ('AMT_ANNUITY', 3), ('AMT_GOODS_PRICE', 4), ('DAYS_BIRTH', 5), ('DAYS_EMPLOYED', 6), ('DAYS_REGISTRATION', 7), ('OWN_CAR_AGE', 8), ('CNT_FAM_MEMBERS', 9), ('EXT_SOURCE_1', 10), ('EXT_SOURCE_2', 11), ('EXT_SOURCE_3', 12), ('APARTMENTS_AVG', 13), ('FLAG_DOCUMENT_3', 14), ('REG_CITY_NOT_WORK_CITY', 15), ('DAYS_LAST_PHONE_CHANGE', 16), ('AMT_REQ_CREDIT_BUREAU_HOUR', 17), ('AMT_REQ_CREDIT_BUREAU_DAY', 18), ('AMT_REQ_CREDIT_BUREAU_WEEK', 19), ('AMT_REQ_CREDIT_BUREAU_MON', 20), ('AMT_REQ_CREDIT_BUREAU_QRT', 21), ('AMT_REQ_CREDIT_BUREAU_YEAR', 22)) t(col, pos)) b
          WHERE a.pos < b.pos),
j AS (SELECT x.col AS col_a, y.col AS col_b, x.v AS x, y.v AS y
      FROM l x JOIN l y ON x.SK_ID_CURR = y.SK_ID_CURR AND x.pos < y.pos),
s AS (SELECT col_a, col_b, count(*) AS n, var_pop(x) AS vx, var_pop(y) AS vy, corr(x, y) AS r FROM j GROUP BY col_a, col_b)
SELECT p.col_a, p.col_b, coalesce(s.n, 0)::BIGINT AS n,
       CASE WHEN s.n >= 2 AND s.vx > 0 AND s.vy > 0 THEN greatest(-1.0, least(1.0, s.r)) END AS r
FROM pairs p LEFT JOIN s ON s.col_a = p.col_a AND s.col_b = p.col_b
