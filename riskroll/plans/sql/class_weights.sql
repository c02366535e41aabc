-- Balanced class weight n / (2 * class rows) per TARGET value.
SELECT TARGET::INT AS TARGET, count(*)::BIGINT AS rows,
       (SELECT count(*) FROM application_train) / (2.0 * count(*)) AS weight
FROM application_train GROUP BY TARGET
