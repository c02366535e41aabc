-- ROC area of the stand-in score: share of positive-negative pairs ranked right, ties half.
WITH s AS (SELECT TARGET AS y, 1 - EXT_SOURCE_2 AS s FROM application_train WHERE isfinite(EXT_SOURCE_2) AND CAST(EXT_SOURCE_2 AS VARCHAR) NOT IN ('nan', '-nan')),
c AS (SELECT count(*) FILTER (WHERE y = 1) AS P, count(*) FILTER (WHERE y = 0) AS N FROM s),
r AS (SELECT s, avg(rk) OVER (PARTITION BY s) AS mid, y FROM (SELECT s, y, row_number() OVER (ORDER BY s) AS rk FROM s) t)
SELECT c.P::BIGINT AS positives, c.N::BIGINT AS negatives,
  CASE WHEN c.P > 0 AND c.N > 0 THEN (sum(r.mid) FILTER (WHERE r.y = 1) - c.P * (c.P + 1) / 2.0) / (c.P * c.N) END AS auc
FROM c, r GROUP BY c.P, c.N
