-- Normalized business gain of the stand-in score at threshold 0.5.
WITH s AS (SELECT TARGET AS y, 1 - EXT_SOURCE_2 AS s FROM application_train WHERE isfinite(EXT_SOURCE_2) AND CAST(EXT_SOURCE_2 AS VARCHAR) NOT IN ('nan', '-nan')),
c AS (SELECT count(*) FILTER (WHERE y = 0 AND NOT s > 0.5) AS tn, count(*) FILTER (WHERE y = 0 AND s > 0.5) AS fp,
             count(*) FILTER (WHERE y = 1 AND NOT s > 0.5) AS fn, count(*) FILTER (WHERE y = 1 AND s > 0.5) AS tp FROM s)
SELECT 0.5::DOUBLE AS threshold, tn::BIGINT AS tn, fp::BIGINT AS fp, fn::BIGINT AS fn, tp::BIGINT AS tp,
  CASE WHEN tn + fp + fn + tp > 0 THEN ((10 * tp + tn - fp - 10 * fn) - (-(tn + fp) - 10 * (tp + fn)))
       / ((10 * (tp + fn) + (tn + fp)) - (-(tn + fp) - 10 * (tp + fn))) END AS gain
FROM c
