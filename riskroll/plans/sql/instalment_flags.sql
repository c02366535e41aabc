-- Late and underpaid flags per instalment payment.
SELECT SK_ID_PREV, SK_ID_CURR, NUM_INSTALMENT_NUMBER,
       coalesce(NOT (CAST(DAYS_ENTRY_PAYMENT AS VARCHAR) IN ('nan', '-nan')) AND NOT (CAST(DAYS_INSTALMENT AS VARCHAR) IN ('nan', '-nan'))
                AND DAYS_ENTRY_PAYMENT > DAYS_INSTALMENT, false) AS LATE,
       coalesce(NOT (CAST(AMT_PAYMENT AS VARCHAR) IN ('nan', '-nan')) AND NOT (CAST(AMT_INSTALMENT AS VARCHAR) IN ('nan', '-nan'))
                AND AMT_PAYMENT < AMT_INSTALMENT, false) AS LOW_PAYMENT
FROM installments_payments
