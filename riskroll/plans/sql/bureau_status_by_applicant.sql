-- Bureau credits with monthly history and their past-due shares, per applicant.
WITH per_credit AS (
  SELECT SK_ID_BUREAU,
         avg(CASE WHEN STATUS IN ('1', '2', '3', '4', '5') THEN 1.0 ELSE 0.0 END) AS past_due_share,
         avg(CASE WHEN STATUS = '0' THEN 1.0 ELSE 0.0 END) AS on_time_share
  FROM bureau_balance GROUP BY SK_ID_BUREAU),
credits AS (
  SELECT b.SK_ID_CURR, c.past_due_share, c.on_time_share
  FROM bureau b LEFT JOIN per_credit c ON c.SK_ID_BUREAU = b.SK_ID_BUREAU),
per_app AS (
  SELECT SK_ID_CURR, count(*) AS n_credits, count(past_due_share) AS n_with_history,
         avg(past_due_share) AS past_due_share_mean, max(past_due_share) AS past_due_share_max,
         avg(on_time_share) AS on_time_share_mean
  FROM credits GROUP BY SK_ID_CURR)
SELECT a.SK_ID_CURR, coalesce(p.n_credits, 0)::BIGINT AS n_credits,
       coalesce(p.n_with_history, 0)::BIGINT AS n_with_history,
       p.past_due_share_mean::DOUBLE AS past_due_share_mean,
       p.past_due_share_max::DOUBLE AS past_due_share_max,
       p.on_time_share_mean::DOUBLE AS on_time_share_mean
FROM application_train a LEFT JOIN per_app p ON p.SK_ID_CURR = a.SK_ID_CURR
