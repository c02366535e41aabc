-- Annuity over credit amount per bureau credit; x/0 is a signed infinity, 0/0 null.
SELECT SK_ID_BUREAU, SK_ID_CURR,
       CASE WHEN AMT_ANNUITY IS NULL OR AMT_CREDIT_SUM IS NULL
                 OR (CAST(AMT_ANNUITY AS VARCHAR) IN ('nan', '-nan')) OR (CAST(AMT_CREDIT_SUM AS VARCHAR) IN ('nan', '-nan')) THEN NULL
            WHEN AMT_CREDIT_SUM <> 0 THEN AMT_ANNUITY / AMT_CREDIT_SUM
            WHEN AMT_ANNUITY > 0 THEN CAST('Infinity' AS DOUBLE)
            WHEN AMT_ANNUITY < 0 THEN CAST('-Infinity' AS DOUBLE)
            ELSE NULL END AS LOAN_RATE
FROM bureau
