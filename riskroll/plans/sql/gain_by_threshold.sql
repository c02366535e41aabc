-- Confusion counts and normalized gain of the stand-in score at thresholds 0, 1/40, ..., 1.
WITH s AS (SELECT TARGET AS y, 1 - EXT_SOURCE_2 AS s FROM application_train WHERE isfinite(EXT_SOURCE_2) AND CAST(EXT_SOURCE_2 AS VARCHAR) NOT IN ('nan', '-nan')),
g AS (SELECT k / 40.0 AS t FROM range(0, 41) r(k)),
c AS (SELECT g.t, count(*) FILTER (WHERE s.y = 0 AND NOT s.s > g.t) AS tn, count(*) FILTER (WHERE s.y = 0 AND s.s > g.t) AS fp,
             count(*) FILTER (WHERE s.y = 1 AND NOT s.s > g.t) AS fn, count(*) FILTER (WHERE s.y = 1 AND s.s > g.t) AS tp
      FROM g, s GROUP BY g.t)
SELECT t AS threshold, tn::BIGINT AS tn, fp::BIGINT AS fp, fn::BIGINT AS fn, tp::BIGINT AS tp,
       (10 * tp + tn) / (10 * (tp + fn) + (tn + fp)) AS gain
FROM c
