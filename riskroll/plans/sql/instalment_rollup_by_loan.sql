-- Payment statistics and late/underpaid counts per previous loan.
WITH t AS (
  SELECT SK_ID_PREV,
         CASE WHEN (CAST(CAST(AMT_PAYMENT AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(AMT_PAYMENT AS DOUBLE) END AS AMT_PAYMENT,
         CASE WHEN (CAST(CAST(AMT_INSTALMENT AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(AMT_INSTALMENT AS DOUBLE) END AS AMT_INSTALMENT,
         CASE WHEN (CAST(CAST(DAYS_ENTRY_PAYMENT AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(DAYS_ENTRY_PAYMENT AS DOUBLE) END AS DAYS_ENTRY_PAYMENT,
         coalesce(NOT (CAST(DAYS_ENTRY_PAYMENT AS VARCHAR) IN ('nan', '-nan')) AND NOT (CAST(DAYS_INSTALMENT AS VARCHAR) IN ('nan', '-nan')) AND DAYS_ENTRY_PAYMENT > DAYS_INSTALMENT, false) AS LATE,
         coalesce(NOT (CAST(AMT_PAYMENT AS VARCHAR) IN ('nan', '-nan')) AND NOT (CAST(AMT_INSTALMENT AS VARCHAR) IN ('nan', '-nan')) AND AMT_PAYMENT < AMT_INSTALMENT, false) AS LOW_PAYMENT
  FROM installments_payments)
SELECT SK_ID_PREV,
       count(*)::BIGINT AS n_rows,
       min(AMT_PAYMENT)::DOUBLE AS AMT_PAYMENT_min,
       max(AMT_PAYMENT)::DOUBLE AS AMT_PAYMENT_max,
       median(AMT_PAYMENT)::DOUBLE AS AMT_PAYMENT_median,
       avg(AMT_PAYMENT)::DOUBLE AS AMT_PAYMENT_mean,
       coalesce(sum(AMT_PAYMENT), 0)::DOUBLE AS AMT_PAYMENT_sum,
       min(AMT_INSTALMENT)::DOUBLE AS AMT_INSTALMENT_min,
       max(AMT_INSTALMENT)::DOUBLE AS AMT_INSTALMENT_max,
       median(AMT_INSTALMENT)::DOUBLE AS AMT_INSTALMENT_median,
       avg(AMT_INSTALMENT)::DOUBLE AS AMT_INSTALMENT_mean,
       coalesce(sum(AMT_INSTALMENT), 0)::DOUBLE AS AMT_INSTALMENT_sum,
       min(DAYS_ENTRY_PAYMENT)::DOUBLE AS DAYS_ENTRY_PAYMENT_min,
       max(DAYS_ENTRY_PAYMENT)::DOUBLE AS DAYS_ENTRY_PAYMENT_max,
       median(DAYS_ENTRY_PAYMENT)::DOUBLE AS DAYS_ENTRY_PAYMENT_median,
       avg(DAYS_ENTRY_PAYMENT)::DOUBLE AS DAYS_ENTRY_PAYMENT_mean,
       coalesce(sum(DAYS_ENTRY_PAYMENT), 0)::DOUBLE AS DAYS_ENTRY_PAYMENT_sum,
       sum(LATE::BIGINT)::BIGINT AS LATE_sum,
       avg(LATE::DOUBLE) AS LATE_mean,
       sum(LOW_PAYMENT::BIGINT)::BIGINT AS LOW_PAYMENT_sum,
       avg(LOW_PAYMENT::DOUBLE) AS LOW_PAYMENT_mean
FROM t
GROUP BY SK_ID_PREV
