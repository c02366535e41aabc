-- Bureau credit count, active count, debt, overdue, mean finite loan rate and latest credit per applicant.
WITH b AS (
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
FROM application_train a LEFT JOIN s ON s.SK_ID_CURR = a.SK_ID_CURR
