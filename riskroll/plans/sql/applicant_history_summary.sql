-- Previous loans, their instalment rows, late rows and mean loan median payment per applicant.
WITH i AS (
  SELECT SK_ID_PREV,
         coalesce(DAYS_ENTRY_PAYMENT > DAYS_INSTALMENT
                  AND CAST(DAYS_ENTRY_PAYMENT AS VARCHAR) NOT IN ('nan', '-nan')
                  AND CAST(DAYS_INSTALMENT AS VARCHAR) NOT IN ('nan', '-nan'), false) AS late,
         CASE WHEN CAST(AMT_PAYMENT AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE AMT_PAYMENT END AS pay
  FROM installments_payments),
per_loan AS (
  SELECT SK_ID_PREV, count(*) AS rows_, count(*) FILTER (WHERE late) AS late_, median(pay) AS med
  FROM i GROUP BY SK_ID_PREV),
loans AS (
  SELECT p.SK_ID_CURR, p.SK_ID_PREV, l.rows_, l.late_, l.med
  FROM previous_application p LEFT JOIN per_loan l ON l.SK_ID_PREV = p.SK_ID_PREV),
per_app AS (
  SELECT SK_ID_CURR, count(SK_ID_PREV) AS n_prev, sum(rows_) AS n_rows, sum(late_) AS n_late, avg(med) AS med_mean
  FROM loans GROUP BY SK_ID_CURR)
SELECT a.SK_ID_CURR, coalesce(p.n_prev, 0)::BIGINT AS previousAppCounts,
       coalesce(p.n_rows, 0)::BIGINT AS instalment_rows, coalesce(p.n_late, 0)::BIGINT AS late_instalments,
       p.med_mean::DOUBLE AS median_payment_mean
FROM application_train a LEFT JOIN per_app p ON p.SK_ID_CURR = a.SK_ID_CURR
