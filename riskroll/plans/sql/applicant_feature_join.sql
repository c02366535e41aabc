-- Fixed-schema applicant feature row joined from the derived ratio, count and summary queries.
WITH ratios AS (WITH a AS (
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
FROM a),
pac AS (SELECT a.SK_ID_CURR, CAST(count(p.SK_ID_PREV) AS BIGINT) AS previousAppCounts
FROM application_train a LEFT JOIN previous_application p ON p.SK_ID_CURR = a.SK_ID_CURR
GROUP BY a.SK_ID_CURR),
plc AS (SELECT a.SK_ID_CURR, CAST(count(b.SK_ID_BUREAU) AS BIGINT) AS previousLoanCounts
FROM application_train a LEFT JOIN bureau b ON b.SK_ID_CURR = a.SK_ID_CURR
GROUP BY a.SK_ID_CURR),
bur AS (WITH b AS (
  SELECT SK_ID_CURR, CREDIT_ACTIVE, DAYS_CREDIT,
         CASE WHEN CAST(AMT_CREDIT_SUM_DEBT AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE AMT_CREDIT_SUM_DEBT END AS debt,
         CASE WHEN CAST(AMT_CREDIT_SUM_OVERDUE AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE AMT_CREDIT_SUM_OVERDUE END AS overdue,
         CASE WHEN AMT_CREDIT_SUM <> 0 AND isfinite(AMT_ANNUITY / AMT_CREDIT_SUM)
              THEN AMT_ANNUITY / AMT_CREDIT_SUM END AS rate
  FROM bureau),
s AS (
  SELECT SK_ID_CURR, count(*) AS n_credits, count(*) FILTER (WHERE CREDIT_ACTIVE = 'Active') AS n_active,
         sum(debt) AS debt_sum, sum(overdue) AS overdue_sum, avg(rate) AS loan_rate_mean,
         max(DAYS_CREDIT) AS days_credit_max
  FROM b GROUP BY SK_ID_CURR)
SELECT a.SK_ID_CURR, coalesce(s.n_credits, 0)::BIGINT AS n_credits, coalesce(s.n_active, 0)::BIGINT AS n_active,
       coalesce(s.debt_sum, 0)::DOUBLE AS debt_sum, coalesce(s.overdue_sum, 0)::DOUBLE AS overdue_sum,
       s.loan_rate_mean::DOUBLE AS loan_rate_mean, s.days_credit_max::BIGINT AS days_credit_max
FROM application_train a LEFT JOIN s ON s.SK_ID_CURR = a.SK_ID_CURR),
hist AS (WITH i AS (
  SELECT SK_ID_PREV,
         coalesce(DAYS_ENTRY_PAYMENT > DAYS_INSTALMENT
                  AND CAST(DAYS_ENTRY_PAYMENT AS VARCHAR) NOT IN ('nan', '-nan')
                  AND CAST(DAYS_INSTALMENT AS VARCHAR) NOT IN ('nan', '-nan'), false) AS late,
         CASE WHEN CAST(AMT_PAYMENT AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE AMT_PAYMENT END AS pay
  FROM installments_payments),
per_loan AS (
  SELECT SK_ID_PREV, count(*) AS rows_, count(*) FILTER (WHERE late) AS late_, median(pay) AS med
  FROM i GROUP BY SK_ID_PREV),
loans AS (
  SELECT p.SK_ID_CURR, p.SK_ID_PREV, l.rows_, l.late_, l.med
  FROM previous_application p LEFT JOIN per_loan l ON l.SK_ID_PREV = p.SK_ID_PREV),
per_app AS (
  SELECT SK_ID_CURR, count(SK_ID_PREV) AS n_prev, sum(rows_) AS n_rows, sum(late_) AS n_late, avg(med) AS med_mean
  FROM loans GROUP BY SK_ID_CURR)
SELECT a.SK_ID_CURR, coalesce(p.n_prev, 0)::BIGINT AS previousAppCounts,
       coalesce(p.n_rows, 0)::BIGINT AS instalment_rows, coalesce(p.n_late, 0)::BIGINT AS late_instalments,
       p.med_mean::DOUBLE AS median_payment_mean
FROM application_train a LEFT JOIN per_app p ON p.SK_ID_CURR = a.SK_ID_CURR)
SELECT a.SK_ID_CURR, a.TARGET::INT AS TARGET, r.LOAN_RATE, r.CREDIT_INCOME_RATIO, r.EMPLOYED_BIRTH_RATIO, r.EXT_SOURCE_SUM,
       r.EXT_SOURCE_MEAN, r.AMT_REQ_SUM, pac.previousAppCounts, plc.previousLoanCounts, bur.n_active, bur.debt_sum,
       bur.loan_rate_mean, hist.late_instalments, hist.median_payment_mean
FROM application_train a
LEFT JOIN ratios r ON r.SK_ID_CURR = a.SK_ID_CURR
LEFT JOIN pac ON pac.SK_ID_CURR = a.SK_ID_CURR
LEFT JOIN plc ON plc.SK_ID_CURR = a.SK_ID_CURR
LEFT JOIN bur ON bur.SK_ID_CURR = a.SK_ID_CURR
LEFT JOIN hist ON hist.SK_ID_CURR = a.SK_ID_CURR
