-- Balance, payment and drawing statistics and flag counts per card loan.
WITH t AS (
  SELECT SK_ID_PREV,
         CASE WHEN (CAST(CAST(AMT_BALANCE AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(AMT_BALANCE AS DOUBLE) END AS AMT_BALANCE,
         CASE WHEN (CAST(CAST(AMT_PAYMENT_CURRENT AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(AMT_PAYMENT_CURRENT AS DOUBLE) END AS AMT_PAYMENT_CURRENT,
         CASE WHEN (CAST(CAST(AMT_DRAWINGS_CURRENT AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(AMT_DRAWINGS_CURRENT AS DOUBLE) END AS AMT_DRAWINGS_CURRENT,
         coalesce(NOT (CAST(AMT_BALANCE AS VARCHAR) IN ('nan', '-nan')) AND AMT_BALANCE > AMT_CREDIT_LIMIT_ACTUAL, false) AS OVER_LIMIT,
         coalesce(NOT (CAST(AMT_BALANCE AS VARCHAR) IN ('nan', '-nan')) AND AMT_BALANCE = 0, false) AS BALANCE_CLEARED,
         coalesce(NOT (CAST(AMT_PAYMENT_CURRENT AS VARCHAR) IN ('nan', '-nan')) AND NOT (CAST(AMT_INST_MIN_REGULARITY AS VARCHAR) IN ('nan', '-nan')) AND AMT_PAYMENT_CURRENT < AMT_INST_MIN_REGULARITY, false) AS LOW_PAYMENT,
         coalesce(SK_DPD > 0, false) AS LATE
  FROM credit_card_balance)
SELECT SK_ID_PREV,
       count(*)::BIGINT AS n_rows,
       min(AMT_BALANCE)::DOUBLE AS AMT_BALANCE_min,
       max(AMT_BALANCE)::DOUBLE AS AMT_BALANCE_max,
       median(AMT_BALANCE)::DOUBLE AS AMT_BALANCE_median,
       avg(AMT_BALANCE)::DOUBLE AS AMT_BALANCE_mean,
       coalesce(sum(AMT_BALANCE), 0)::DOUBLE AS AMT_BALANCE_sum,
       min(AMT_PAYMENT_CURRENT)::DOUBLE AS AMT_PAYMENT_CURRENT_min,
       max(AMT_PAYMENT_CURRENT)::DOUBLE AS AMT_PAYMENT_CURRENT_max,
       median(AMT_PAYMENT_CURRENT)::DOUBLE AS AMT_PAYMENT_CURRENT_median,
       avg(AMT_PAYMENT_CURRENT)::DOUBLE AS AMT_PAYMENT_CURRENT_mean,
       coalesce(sum(AMT_PAYMENT_CURRENT), 0)::DOUBLE AS AMT_PAYMENT_CURRENT_sum,
       min(AMT_DRAWINGS_CURRENT)::DOUBLE AS AMT_DRAWINGS_CURRENT_min,
       max(AMT_DRAWINGS_CURRENT)::DOUBLE AS AMT_DRAWINGS_CURRENT_max,
       median(AMT_DRAWINGS_CURRENT)::DOUBLE AS AMT_DRAWINGS_CURRENT_median,
       avg(AMT_DRAWINGS_CURRENT)::DOUBLE AS AMT_DRAWINGS_CURRENT_mean,
       coalesce(sum(AMT_DRAWINGS_CURRENT), 0)::DOUBLE AS AMT_DRAWINGS_CURRENT_sum,
       sum(OVER_LIMIT::BIGINT)::BIGINT AS OVER_LIMIT_sum,
       avg(OVER_LIMIT::DOUBLE) AS OVER_LIMIT_mean,
       sum(BALANCE_CLEARED::BIGINT)::BIGINT AS BALANCE_CLEARED_sum,
       avg(BALANCE_CLEARED::DOUBLE) AS BALANCE_CLEARED_mean,
       sum(LOW_PAYMENT::BIGINT)::BIGINT AS LOW_PAYMENT_sum,
       avg(LOW_PAYMENT::DOUBLE) AS LOW_PAYMENT_mean,
       sum(LATE::BIGINT)::BIGINT AS LATE_sum,
       avg(LATE::DOUBLE) AS LATE_mean
FROM t
GROUP BY SK_ID_PREV
