-- Per applicant with previous applications and contract-status level: counts and share.
WITH levels AS (SELECT DISTINCT coalesce(NAME_CONTRACT_STATUS, 'missing') AS status FROM previous_application),
p AS (SELECT p.SK_ID_CURR, coalesce(p.NAME_CONTRACT_STATUS, 'missing') AS status
      FROM previous_application p WHERE p.SK_ID_CURR IN (SELECT SK_ID_CURR FROM application_train)),
sizes AS (SELECT SK_ID_CURR, count(*) AS group_rows FROM p GROUP BY SK_ID_CURR),
cnt AS (SELECT SK_ID_CURR, status, count(*) AS level_rows FROM p GROUP BY SK_ID_CURR, status)
SELECT s.SK_ID_CURR, l.status, s.group_rows::BIGINT AS group_rows,
       coalesce(c.level_rows, 0)::BIGINT AS level_rows,
       coalesce(c.level_rows, 0) / s.group_rows AS level_share
FROM sizes s CROSS JOIN levels l
LEFT JOIN cnt c ON c.SK_ID_CURR = s.SK_ID_CURR AND c.status = l.status
