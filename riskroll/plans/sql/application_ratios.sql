-- Derived applicant ratios, external score sum/mean and total bureau enquiries.
WITH a AS (
  SELECT SK_ID_CURR,
    CASE WHEN (CAST(AMT_ANNUITY AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE AMT_ANNUITY END AS ann,
    CASE WHEN (CAST(AMT_CREDIT AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE AMT_CREDIT END AS cred,
    CASE WHEN (CAST(AMT_INCOME_TOTAL AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE AMT_INCOME_TOTAL END AS inc,
    CAST(DAYS_EMPLOYED AS DOUBLE) AS emp, CAST(DAYS_BIRTH AS DOUBLE) AS birth,
    CASE WHEN (CAST(EXT_SOURCE_1 AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE EXT_SOURCE_1 END AS e1,
    CASE WHEN (CAST(EXT_SOURCE_2 AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE EXT_SOURCE_2 END AS e2,
    CASE WHEN (CAST(EXT_SOURCE_3 AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE EXT_SOURCE_3 END AS e3,
    [AMT_REQ_CREDIT_BUREAU_HOUR, AMT_REQ_CREDIT_BUREAU_DAY, AMT_REQ_CREDIT_BUREAU_WEEK,
     AMT_REQ_CREDIT_BUREAU_MON, AMT_REQ_CREDIT_BUREAU_QRT, AMT_REQ_CREDIT_BUREAU_YEAR] AS req
  FROM application_train)
SELECT SK_ID_CURR,
  CASE WHEN ann IS NULL OR cred IS NULL THEN NULL WHEN cred <> 0 THEN ann / cred
       WHEN ann > 0 THEN 'Infinity'::DOUBLE WHEN ann < 0 THEN '-Infinity'::DOUBLE END AS LOAN_RATE,
  CASE WHEN cred IS NULL OR inc IS NULL THEN NULL WHEN inc <> 0 THEN cred / inc
       WHEN cred > 0 THEN 'Infinity'::DOUBLE WHEN cred < 0 THEN '-Infinity'::DOUBLE END AS CREDIT_INCOME_RATIO,
  CASE WHEN emp IS NULL OR birth IS NULL THEN NULL WHEN birth <> 0 THEN emp / birth
       WHEN emp > 0 THEN 'Infinity'::DOUBLE WHEN emp < 0 THEN '-Infinity'::DOUBLE END AS EMPLOYED_BIRTH_RATIO,
  coalesce(e1, 0) + coalesce(e2, 0) + coalesce(e3, 0) AS EXT_SOURCE_SUM,
  CASE WHEN e1 IS NULL AND e2 IS NULL AND e3 IS NULL THEN NULL
       ELSE (coalesce(e1, 0) + coalesce(e2, 0) + coalesce(e3, 0))
            / ((e1 IS NOT NULL)::INT + (e2 IS NOT NULL)::INT + (e3 IS NOT NULL)::INT) END AS EXT_SOURCE_MEAN,
  coalesce(list_sum(list_filter(req, lambda x: x IS NOT NULL AND NOT (CAST(x AS VARCHAR) IN ('nan', '-nan')))), 0)::DOUBLE AS AMT_REQ_SUM
FROM a
