-- Mean squared difference between the stand-in score and TARGET.
WITH s AS (SELECT TARGET AS y, 1 - EXT_SOURCE_2 AS s FROM application_train WHERE isfinite(EXT_SOURCE_2) AND CAST(EXT_SOURCE_2 AS VARCHAR) NOT IN ('nan', '-nan'))
SELECT count(*)::BIGINT AS rows, avg((s - y) * (s - y)) AS brier FROM s
