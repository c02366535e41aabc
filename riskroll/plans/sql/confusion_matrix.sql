-- Confusion counts of the stand-in score 1 - EXT_SOURCE_2 at threshold 0.5.
WITH s AS (SELECT TARGET AS y, 1 - EXT_SOURCE_2 AS s FROM application_train WHERE isfinite(EXT_SOURCE_2) AND CAST(EXT_SOURCE_2 AS VARCHAR) NOT IN ('nan', '-nan'))
SELECT 0.5::DOUBLE AS threshold,
  count(*) FILTER (WHERE y = 0 AND NOT s > 0.5)::BIGINT AS tn, count(*) FILTER (WHERE y = 0 AND s > 0.5)::BIGINT AS fp,
  count(*) FILTER (WHERE y = 1 AND NOT s > 0.5)::BIGINT AS fn, count(*) FILTER (WHERE y = 1 AND s > 0.5)::BIGINT AS tp
FROM s
