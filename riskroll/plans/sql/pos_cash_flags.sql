-- Late-payment flag and instalments paid per POS cash month.
WITH p AS (
  SELECT SK_ID_PREV, SK_ID_CURR, MONTHS_BALANCE, SK_DPD,
         CASE WHEN (CAST(CNT_INSTALMENT AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CNT_INSTALMENT END AS CNT_INSTALMENT,
         CASE WHEN (CAST(CNT_INSTALMENT_FUTURE AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE CNT_INSTALMENT_FUTURE END AS CNT_INSTALMENT_FUTURE
  FROM pos_cash_balance)
SELECT SK_ID_PREV, SK_ID_CURR, MONTHS_BALANCE,
       coalesce(SK_DPD > 0, false) AS LATE_PAYMENT,
       CAST(CNT_INSTALMENT - CNT_INSTALMENT_FUTURE AS DOUBLE) AS INSTALLMENTS_PAID
FROM p
