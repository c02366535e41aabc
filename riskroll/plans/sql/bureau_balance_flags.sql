-- Past-due and on-time flags by exact STATUS text.
SELECT SK_ID_BUREAU, MONTHS_BALANCE,
       coalesce(STATUS IN ('1', '2', '3', '4', '5'), false) AS PAST_DUE,
       coalesce(STATUS = '0', false) AS ON_TIME
FROM bureau_balance
