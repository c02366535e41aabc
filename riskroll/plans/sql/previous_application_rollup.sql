-- Credit, annuity and decision-day statistics per applicant.
WITH p AS (
  SELECT SK_ID_CURR,
         CASE WHEN (CAST(CAST(AMT_CREDIT AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(AMT_CREDIT AS DOUBLE) END AS AMT_CREDIT,
         CASE WHEN (CAST(CAST(AMT_ANNUITY AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(AMT_ANNUITY AS DOUBLE) END AS AMT_ANNUITY,
         CASE WHEN (CAST(CAST(DAYS_DECISION AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(DAYS_DECISION AS DOUBLE) END AS DAYS_DECISION
  FROM previous_application)
SELECT a.SK_ID_CURR,
       min(p.AMT_CREDIT)::DOUBLE AS AMT_CREDIT_min,
       max(p.AMT_CREDIT)::DOUBLE AS AMT_CREDIT_max,
       median(p.AMT_CREDIT)::DOUBLE AS AMT_CREDIT_median,
       avg(p.AMT_CREDIT)::DOUBLE AS AMT_CREDIT_mean,
       coalesce(sum(p.AMT_CREDIT), 0)::DOUBLE AS AMT_CREDIT_sum,
       min(p.AMT_ANNUITY)::DOUBLE AS AMT_ANNUITY_min,
       max(p.AMT_ANNUITY)::DOUBLE AS AMT_ANNUITY_max,
       median(p.AMT_ANNUITY)::DOUBLE AS AMT_ANNUITY_median,
       avg(p.AMT_ANNUITY)::DOUBLE AS AMT_ANNUITY_mean,
       coalesce(sum(p.AMT_ANNUITY), 0)::DOUBLE AS AMT_ANNUITY_sum,
       min(p.DAYS_DECISION)::DOUBLE AS DAYS_DECISION_min,
       max(p.DAYS_DECISION)::DOUBLE AS DAYS_DECISION_max,
       median(p.DAYS_DECISION)::DOUBLE AS DAYS_DECISION_median,
       avg(p.DAYS_DECISION)::DOUBLE AS DAYS_DECISION_mean,
       coalesce(sum(p.DAYS_DECISION), 0)::DOUBLE AS DAYS_DECISION_sum
FROM application_train a LEFT JOIN p ON p.SK_ID_CURR = a.SK_ID_CURR
GROUP BY a.SK_ID_CURR
