-- Bureau credits per applicant, 0 when none.
SELECT a.SK_ID_CURR, CAST(count(b.SK_ID_BUREAU) AS BIGINT) AS previousLoanCounts
FROM application_train a LEFT JOIN bureau b ON b.SK_ID_CURR = a.SK_ID_CURR
GROUP BY a.SK_ID_CURR
