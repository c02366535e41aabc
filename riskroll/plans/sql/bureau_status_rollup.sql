-- Per bureau credit and STATUS level (NULL as 'missing'): months, level rows, share.
WITH b AS (SELECT SK_ID_BUREAU, coalesce(STATUS, 'missing') AS status FROM bureau_balance),
levels AS (SELECT DISTINCT status FROM b),
sizes AS (SELECT SK_ID_BUREAU, count(*) AS months FROM b GROUP BY SK_ID_BUREAU),
cnt AS (SELECT SK_ID_BUREAU, status, count(*) AS level_rows FROM b GROUP BY SK_ID_BUREAU, status)
SELECT s.SK_ID_BUREAU, l.status, s.months::BIGINT AS months,
       coalesce(c.level_rows, 0)::BIGINT AS level_rows,
       coalesce(c.level_rows, 0) / s.months AS level_share
FROM sizes s CROSS JOIN levels l
LEFT JOIN cnt c ON c.SK_ID_BUREAU = s.SK_ID_BUREAU AND c.status = l.status
