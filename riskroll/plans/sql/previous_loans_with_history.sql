-- Sizes and trouble counts of each previous loan's POS cash, instalment and card histories.
WITH pos AS (
  SELECT SK_ID_PREV, count(*) AS pos_months, count(*) FILTER (WHERE SK_DPD > 0) AS late_pos_months
  FROM pos_cash_balance GROUP BY SK_ID_PREV),
inst AS (
  SELECT SK_ID_PREV, count(*) AS instalment_rows,
         count(*) FILTER (WHERE DAYS_ENTRY_PAYMENT > DAYS_INSTALMENT
                          AND CAST(DAYS_ENTRY_PAYMENT AS VARCHAR) NOT IN ('nan', '-nan')
                          AND CAST(DAYS_INSTALMENT AS VARCHAR) NOT IN ('nan', '-nan')) AS late_instalments,
         count(*) FILTER (WHERE AMT_PAYMENT < AMT_INSTALMENT
                          AND CAST(AMT_PAYMENT AS VARCHAR) NOT IN ('nan', '-nan')
                          AND CAST(AMT_INSTALMENT AS VARCHAR) NOT IN ('nan', '-nan')) AS underpaid_instalments
  FROM installments_payments GROUP BY SK_ID_PREV),
card AS (
  SELECT SK_ID_PREV, count(*) AS card_months,
         count(*) FILTER (WHERE AMT_BALANCE > AMT_CREDIT_LIMIT_ACTUAL
                          AND CAST(AMT_BALANCE AS VARCHAR) NOT IN ('nan', '-nan')) AS over_limit_months
  FROM credit_card_balance GROUP BY SK_ID_PREV)
SELECT p.SK_ID_PREV, p.SK_ID_CURR,
       coalesce(pos.pos_months, 0)::BIGINT AS pos_months, coalesce(pos.late_pos_months, 0)::BIGINT AS late_pos_months,
       coalesce(inst.instalment_rows, 0)::BIGINT AS instalment_rows,
       coalesce(inst.late_instalments, 0)::BIGINT AS late_instalments,
       coalesce(inst.underpaid_instalments, 0)::BIGINT AS underpaid_instalments,
       coalesce(card.card_months, 0)::BIGINT AS card_months,
       coalesce(card.over_limit_months, 0)::BIGINT AS over_limit_months
FROM previous_application p
LEFT JOIN pos ON pos.SK_ID_PREV = p.SK_ID_PREV
LEFT JOIN inst ON inst.SK_ID_PREV = p.SK_ID_PREV
LEFT JOIN card ON card.SK_ID_PREV = p.SK_ID_PREV
