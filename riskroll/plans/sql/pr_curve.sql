-- Precision and recall of the stand-in score at each distinct score.
WITH s AS (SELECT TARGET AS y, 1 - EXT_SOURCE_2 AS s FROM application_train WHERE isfinite(EXT_SOURCE_2) AND CAST(EXT_SOURCE_2 AS VARCHAR) NOT IN ('nan', '-nan')),
d AS (SELECT s AS d, count(*) FILTER (WHERE y = 1) AS pos, count(*) FILTER (WHERE y = 0) AS neg FROM s GROUP BY s),
c AS (SELECT d, sum(pos) OVER (ORDER BY d DESC) AS tp, sum(neg) OVER (ORDER BY d DESC) AS fp FROM d),
t AS (SELECT count(*) FILTER (WHERE y = 1) AS P FROM s)
SELECT d AS threshold, tp::BIGINT AS tp, fp::BIGINT AS fp, tp / (tp + fp) AS precision,
       CASE WHEN t.P > 0 THEN tp / t.P END AS recall
FROM c, t
