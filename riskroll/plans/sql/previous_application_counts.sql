-- Previous applications per applicant, 0 when none.
SELECT a.SK_ID_CURR, CAST(count(p.SK_ID_PREV) AS BIGINT) AS previousAppCounts
FROM application_train a LEFT JOIN previous_application p ON p.SK_ID_CURR = a.SK_ID_CURR
GROUP BY a.SK_ID_CURR
