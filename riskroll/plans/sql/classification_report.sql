-- Per-class precision, recall, F1 and support, accuracy and averages at threshold 0.5.
WITH s AS (SELECT TARGET AS y, 1 - EXT_SOURCE_2 AS s FROM application_train WHERE isfinite(EXT_SOURCE_2) AND CAST(EXT_SOURCE_2 AS VARCHAR) NOT IN ('nan', '-nan')),
c AS (SELECT count(*) FILTER (WHERE y = 0 AND NOT s > 0.5)::DOUBLE AS tn, count(*) FILTER (WHERE y = 0 AND s > 0.5)::DOUBLE AS fp,
             count(*) FILTER (WHERE y = 1 AND NOT s > 0.5)::DOUBLE AS fn, count(*) FILTER (WHERE y = 1 AND s > 0.5)::DOUBLE AS tp FROM s),
m AS (SELECT *,
  CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS p1, CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS r1,
  CASE WHEN tn + fn > 0 THEN tn / (tn + fn) ELSE 0 END AS p0, CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0 END AS r0,
  tp + fn AS s1, tn + fp AS s0 FROM c),
f AS (SELECT *, CASE WHEN p1 + r1 > 0 THEN 2 * p1 * r1 / (p1 + r1) ELSE 0 END AS f1,
                CASE WHEN p0 + r0 > 0 THEN 2 * p0 * r0 / (p0 + r0) ELSE 0 END AS f0, s0 + s1 AS n FROM m)
SELECT '0' AS label, p0 AS precision, r0 AS recall, f0 AS f1, s0::BIGINT AS support FROM f
UNION ALL SELECT '1', p1, r1, f1, s1::BIGINT FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, CASE WHEN n > 0 THEN (tp + tn) / n ELSE 0 END, n::BIGINT FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n::BIGINT FROM f
UNION ALL SELECT 'weighted avg', CASE WHEN n > 0 THEN (p0 * s0 + p1 * s1) / n ELSE 0 END,
  CASE WHEN n > 0 THEN (r0 * s0 + r1 * s1) / n ELSE 0 END, CASE WHEN n > 0 THEN (f0 * s0 + f1 * s1) / n ELSE 0 END, n::BIGINT FROM f
