-- One-percent tail clipping bounds, halving the limit until three distinct values survive.
WITH l AS (SELECT col, v FROM (UNPIVOT (SELECT CAST(TARGET AS DOUBLE) AS TARGET, CAST(CNT_CHILDREN AS DOUBLE) AS CNT_CHILDREN, CAST(AMT_INCOME_TOTAL AS DOUBLE) AS AMT_INCOME_TOTAL, CAST(AMT_CREDIT AS DOUBLE) AS AMT_CREDIT, CAST(AMT_ANNUITY AS DOUBLE) AS AMT_ANNUITY, CAST(AMT_GOODS_PRICE AS DOUBLE) AS AMT_GOODS_PRICE, CAST(DAYS_BIRTH AS DOUBLE) AS DAYS_BIRTH, CAST(DAYS_EMPLOYED AS DOUBLE) AS DAYS_EMPLOYED, CAST(DAYS_REGISTRATION AS DOUBLE) AS DAYS_REGISTRATION, CAST(OWN_CAR_AGE AS DOUBLE) AS OWN_CAR_AGE, CAST(CNT_FAM_MEMBERS AS DOUBLE) AS CNT_FAM_MEMBERS, CAST(EXT_SOURCE_1 AS DOUBLE) AS EXT_SOURCE_1, CAST(EXT_SOURCE_2 AS DOUBLE) AS EXT_SOURCE_2, CAST(EXT_SOURCE_3 AS DOUBLE) AS EXT_SOURCE_3, CAST(APARTMENTS_AVG AS DOUBLE) AS APARTMENTS_AVG, CAST(FLAG_DOCUMENT_3 AS DOUBLE) AS FLAG_DOCUMENT_3, CAST(REG_CITY_NOT_WORK_CITY AS DOUBLE) AS REG_CITY_NOT_WORK_CITY, CAST(DAYS_LAST_PHONE_CHANGE AS DOUBLE) AS DAYS_LAST_PHONE_CHANGE, CAST(AMT_REQ_CREDIT_BUREAU_HOUR AS DOUBLE) AS AMT_REQ_CREDIT_BUREAU_HOUR, CAST(AMT_REQ_CREDIT_BUREAU_DAY AS DOUBLE) AS AMT_REQ_CREDIT_BUREAU_DAY, CAST(AMT_REQ_CREDIT_BUREAU_WEEK AS DOUBLE) AS AMT_REQ_CREDIT_BUREAU_WEEK, CAST(AMT_REQ_CREDIT_BUREAU_MON AS DOUBLE) AS AMT_REQ_CREDIT_BUREAU_MON, CAST(AMT_REQ_CREDIT_BUREAU_QRT AS DOUBLE) AS AMT_REQ_CREDIT_BUREAU_QRT, CAST(AMT_REQ_CREDIT_BUREAU_YEAR AS DOUBLE) AS AMT_REQ_CREDIT_BUREAU_YEAR FROM application_train) ON TARGET, CNT_CHILDREN, AMT_INCOME_TOTAL, AMT_CREDIT, AMT_ANNUITY, AMT_GOODS_PRICE, DAYS_BIRTH, DAYS_EMPLOYED, DAYS_REGISTRATION, OWN_CAR_AGE, CNT_FAM_MEMBERS, EXT_SOURCE_1, EXT_SOURCE_2, EXT_SOURCE_3, APARTMENTS_AVG, FLAG_DOCUMENT_3, REG_CITY_NOT_WORK_CITY, DAYS_LAST_PHONE_CHANGE, AMT_REQ_CREDIT_BUREAU_HOUR, AMT_REQ_CREDIT_BUREAU_DAY, AMT_REQ_CREDIT_BUREAU_WEEK, AMT_REQ_CREDIT_BUREAU_MON, AMT_REQ_CREDIT_BUREAU_QRT, AMT_REQ_CREDIT_BUREAU_YEAR INTO NAME col VALUE v) WHERE isfinite(v) AND CAST(v AS VARCHAR) NOT IN ('nan', '-nan')),
c AS (SELECT col, list_sort(list(v)) AS vs, count(*) AS n, count(DISTINCT v) AS d FROM l GROUP BY col),
j AS (SELECT col, n, vs, g.j, 0.01 / (2.0 ^ g.j) AS lim, floor(0.01 / (2.0 ^ g.j) * n)::BIGINT AS k
      FROM c, range(0, 80) g(j) WHERE d > 3),
b AS (SELECT col, j, lim, vs[k + 1] AS lower, vs[n - k] AS upper FROM j),
e AS (SELECT b.*, len(list_distinct(list_filter(j.vs, lambda x: x >= b.lower AND x <= b.upper))) AS dist
      FROM b JOIN j USING (col, j)),
best AS (SELECT col, arg_min(lim, j) AS lim, arg_min(lower, j) AS lower, arg_min(upper, j) AS upper FROM e WHERE dist >= 3 GROUP BY col)
SELECT names.col AS "column", coalesce(c.n, 0)::BIGINT AS n, best.lim::DOUBLE AS "limit", best.lower::DOUBLE AS lower, best.upper::DOUBLE AS upper
FROM (VALUES ('TARGET'), ('CNT_CHILDREN'), ('AMT_INCOME_TOTAL'), ('AMT_CREDIT'), ('AMT_ANNUITY'), ('AMT_GOODS_PRICE'), ('DAYS_BIRTH'), ('DAYS_EMPLOYED'), ('DAYS_REGISTRATION'), ('OWN_CAR_AGE'), ('CNT_FAM_MEMBERS'), ('EXT_SOURCE_1'), ('EXT_SOURCE_2'), ('EXT_SOURCE_3'), ('APARTMENTS_AVG'), ('FLAG_DOCUMENT_3'), ('REG_CITY_NOT_WORK_CITY'), ('DAYS_LAST_PHONE_CHANGE'), ('AMT_REQ_CREDIT_BUREAU_HOUR'), ('AMT_REQ_CREDIT_BUREAU_DAY'), ('AMT_REQ_CREDIT_BUREAU_WEEK'), ('AMT_REQ_CREDIT_BUREAU_MON'), ('AMT_REQ_CREDIT_BUREAU_QRT'), ('AMT_REQ_CREDIT_BUREAU_YEAR')) names(col) LEFT JOIN c ON c.col = names.col LEFT JOIN best ON best.col = names.col
