-- Accuracy and hard-label ROC area of the stand-in score at threshold 0.5.
WITH s AS (SELECT TARGET AS y, 1 - EXT_SOURCE_2 AS s FROM application_train WHERE isfinite(EXT_SOURCE_2) AND CAST(EXT_SOURCE_2 AS VARCHAR) NOT IN ('nan', '-nan')),
c AS (SELECT count(*) FILTER (WHERE y = 0 AND NOT s > 0.5) AS tn, count(*) FILTER (WHERE y = 0 AND s > 0.5) AS fp,
             count(*) FILTER (WHERE y = 1 AND NOT s > 0.5) AS fn, count(*) FILTER (WHERE y = 1 AND s > 0.5) AS tp FROM s)
SELECT 0.5::DOUBLE AS threshold, (tp + tn) / (tn + fp + fn + tp) AS accuracy,
  CASE WHEN tp + fn > 0 AND tn + fp > 0 THEN (tp / (tp + fn) + tn / (tn + fp)) / 2 END AS label_auc
FROM c
