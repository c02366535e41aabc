-- Rows, null keys, repeated keys, repeated rows and orphans per source table.
SELECT 'application_train' AS "table", (SELECT count(*) FROM application_train)::BIGINT AS rows,
  (SELECT count(*) FROM application_train WHERE SK_ID_CURR IS NULL)::BIGINT AS null_keys,
  ((SELECT count(*) FROM application_train) - (SELECT count(DISTINCT SK_ID_CURR) FROM application_train))::BIGINT AS repeated_keys,
  ((SELECT count(*) FROM application_train) - (SELECT count(*) FROM (SELECT DISTINCT * FROM application_train)))::BIGINT AS repeated_rows,
  (0)::BIGINT AS orphan_rows
UNION ALL
SELECT 'previous_application' AS "table", (SELECT count(*) FROM previous_application)::BIGINT AS rows,
  (SELECT count(*) FROM previous_application WHERE SK_ID_PREV IS NULL OR SK_ID_CURR IS NULL)::BIGINT AS null_keys,
  ((SELECT count(*) FROM previous_application) - (SELECT count(DISTINCT SK_ID_PREV) FROM previous_application))::BIGINT AS repeated_keys,
  ((SELECT count(*) FROM previous_application) - (SELECT count(*) FROM (SELECT DISTINCT * FROM previous_application)))::BIGINT AS repeated_rows,
  ((SELECT count(*) FROM previous_application c WHERE c.SK_ID_CURR IS NULL OR NOT EXISTS (SELECT 1 FROM application_train q WHERE q.SK_ID_CURR = c.SK_ID_CURR)))::BIGINT AS orphan_rows
UNION ALL
SELECT 'pos_cash_balance' AS "table", (SELECT count(*) FROM pos_cash_balance)::BIGINT AS rows,
  (SELECT count(*) FROM pos_cash_balance WHERE SK_ID_PREV IS NULL OR SK_ID_CURR IS NULL)::BIGINT AS null_keys,
  (0)::BIGINT AS repeated_keys,
  ((SELECT count(*) FROM pos_cash_balance) - (SELECT count(*) FROM (SELECT DISTINCT * FROM pos_cash_balance)))::BIGINT AS repeated_rows,
  ((SELECT count(*) FROM pos_cash_balance c WHERE c.SK_ID_PREV IS NULL OR NOT EXISTS (SELECT 1 FROM previous_application q WHERE q.SK_ID_PREV = c.SK_ID_PREV)))::BIGINT AS orphan_rows
UNION ALL
SELECT 'installments_payments' AS "table", (SELECT count(*) FROM installments_payments)::BIGINT AS rows,
  (SELECT count(*) FROM installments_payments WHERE SK_ID_PREV IS NULL OR SK_ID_CURR IS NULL)::BIGINT AS null_keys,
  (0)::BIGINT AS repeated_keys,
  ((SELECT count(*) FROM installments_payments) - (SELECT count(*) FROM (SELECT DISTINCT * FROM installments_payments)))::BIGINT AS repeated_rows,
  ((SELECT count(*) FROM installments_payments c WHERE c.SK_ID_PREV IS NULL OR NOT EXISTS (SELECT 1 FROM previous_application q WHERE q.SK_ID_PREV = c.SK_ID_PREV)))::BIGINT AS orphan_rows
UNION ALL
SELECT 'credit_card_balance' AS "table", (SELECT count(*) FROM credit_card_balance)::BIGINT AS rows,
  (SELECT count(*) FROM credit_card_balance WHERE SK_ID_PREV IS NULL OR SK_ID_CURR IS NULL)::BIGINT AS null_keys,
  (0)::BIGINT AS repeated_keys,
  ((SELECT count(*) FROM credit_card_balance) - (SELECT count(*) FROM (SELECT DISTINCT * FROM credit_card_balance)))::BIGINT AS repeated_rows,
  ((SELECT count(*) FROM credit_card_balance c WHERE c.SK_ID_PREV IS NULL OR NOT EXISTS (SELECT 1 FROM previous_application q WHERE q.SK_ID_PREV = c.SK_ID_PREV)))::BIGINT AS orphan_rows
UNION ALL
SELECT 'bureau' AS "table", (SELECT count(*) FROM bureau)::BIGINT AS rows,
  (SELECT count(*) FROM bureau WHERE SK_ID_BUREAU IS NULL OR SK_ID_CURR IS NULL)::BIGINT AS null_keys,
  ((SELECT count(*) FROM bureau) - (SELECT count(DISTINCT SK_ID_BUREAU) FROM bureau))::BIGINT AS repeated_keys,
  ((SELECT count(*) FROM bureau) - (SELECT count(*) FROM (SELECT DISTINCT * FROM bureau)))::BIGINT AS repeated_rows,
  ((SELECT count(*) FROM bureau c WHERE c.SK_ID_CURR IS NULL OR NOT EXISTS (SELECT 1 FROM application_train q WHERE q.SK_ID_CURR = c.SK_ID_CURR)))::BIGINT AS orphan_rows
UNION ALL
SELECT 'bureau_balance' AS "table", (SELECT count(*) FROM bureau_balance)::BIGINT AS rows,
  (SELECT count(*) FROM bureau_balance WHERE SK_ID_BUREAU IS NULL)::BIGINT AS null_keys,
  (0)::BIGINT AS repeated_keys,
  ((SELECT count(*) FROM bureau_balance) - (SELECT count(*) FROM (SELECT DISTINCT * FROM bureau_balance)))::BIGINT AS repeated_rows,
  ((SELECT count(*) FROM bureau_balance c WHERE c.SK_ID_BUREAU IS NULL OR NOT EXISTS (SELECT 1 FROM bureau q WHERE q.SK_ID_BUREAU = c.SK_ID_BUREAU)))::BIGINT AS orphan_rows
