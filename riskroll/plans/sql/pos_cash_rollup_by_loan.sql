-- Days-past-due and progress statistics and late months per loan.
WITH t AS (
  SELECT SK_ID_PREV,
         CASE WHEN (CAST(CAST(SK_DPD AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(SK_DPD AS DOUBLE) END AS SK_DPD,
         CASE WHEN (CAST(CAST(SK_DPD_DEF AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(SK_DPD_DEF AS DOUBLE) END AS SK_DPD_DEF,
         CASE WHEN (CAST(CAST(MONTHS_BALANCE AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(MONTHS_BALANCE AS DOUBLE) END AS MONTHS_BALANCE,
         (CASE WHEN (CAST(CAST(CNT_INSTALMENT AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(CNT_INSTALMENT AS DOUBLE) END) - (CASE WHEN (CAST(CAST(CNT_INSTALMENT_FUTURE AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CAST(CNT_INSTALMENT_FUTURE AS DOUBLE) END) AS INSTALLMENTS_PAID,
         coalesce(SK_DPD > 0, false) AS LATE_PAYMENT
  FROM pos_cash_balance)
SELECT SK_ID_PREV,
       count(*)::BIGINT AS n_rows,
       min(SK_DPD)::DOUBLE AS SK_DPD_min,
       max(SK_DPD)::DOUBLE AS SK_DPD_max,
       median(SK_DPD)::DOUBLE AS SK_DPD_median,
       avg(SK_DPD)::DOUBLE AS SK_DPD_mean,
       coalesce(sum(SK_DPD), 0)::DOUBLE AS SK_DPD_sum,
       min(SK_DPD_DEF)::DOUBLE AS SK_DPD_DEF_min,
       max(SK_DPD_DEF)::DOUBLE AS SK_DPD_DEF_max,
       median(SK_DPD_DEF)::DOUBLE AS SK_DPD_DEF_median,
       avg(SK_DPD_DEF)::DOUBLE AS SK_DPD_DEF_mean,
       coalesce(sum(SK_DPD_DEF), 0)::DOUBLE AS SK_DPD_DEF_sum,
       min(INSTALLMENTS_PAID)::DOUBLE AS INSTALLMENTS_PAID_min,
       max(INSTALLMENTS_PAID)::DOUBLE AS INSTALLMENTS_PAID_max,
       median(INSTALLMENTS_PAID)::DOUBLE AS INSTALLMENTS_PAID_median,
       avg(INSTALLMENTS_PAID)::DOUBLE AS INSTALLMENTS_PAID_mean,
       coalesce(sum(INSTALLMENTS_PAID), 0)::DOUBLE AS INSTALLMENTS_PAID_sum,
       min(MONTHS_BALANCE)::DOUBLE AS MONTHS_BALANCE_min,
       max(MONTHS_BALANCE)::DOUBLE AS MONTHS_BALANCE_max,
       median(MONTHS_BALANCE)::DOUBLE AS MONTHS_BALANCE_median,
       avg(MONTHS_BALANCE)::DOUBLE AS MONTHS_BALANCE_mean,
       coalesce(sum(MONTHS_BALANCE), 0)::DOUBLE AS MONTHS_BALANCE_sum,
       sum(LATE_PAYMENT::BIGINT)::BIGINT AS LATE_PAYMENT_sum,
       avg(LATE_PAYMENT::DOUBLE) AS LATE_PAYMENT_mean
FROM t
GROUP BY SK_ID_PREV
