-- Over-limit, cleared, underpaid and late flags per card month.
SELECT SK_ID_PREV, SK_ID_CURR, MONTHS_BALANCE,
       coalesce(NOT (CAST(AMT_BALANCE AS VARCHAR) IN ('nan', '-nan')) AND AMT_BALANCE > AMT_CREDIT_LIMIT_ACTUAL, false) AS OVER_LIMIT,
       coalesce(NOT (CAST(AMT_BALANCE AS VARCHAR) IN ('nan', '-nan')) AND AMT_BALANCE = 0, false) AS BALANCE_CLEARED,
       coalesce(NOT (CAST(AMT_PAYMENT_CURRENT AS VARCHAR) IN ('nan', '-nan')) AND NOT (CAST(AMT_INST_MIN_REGULARITY AS VARCHAR) IN ('nan', '-nan'))
                AND AMT_PAYMENT_CURRENT < AMT_INST_MIN_REGULARITY, false) AS LOW_PAYMENT,
       coalesce(SK_DPD > 0, false) AS LATE
FROM credit_card_balance
