-- Orphan history rows per unknown parent key.
SELECT 'pos_cash_balance' AS "table", c.SK_ID_PREV AS parent_key, count(*)::BIGINT AS rows FROM pos_cash_balance c
WHERE NOT EXISTS (SELECT 1 FROM previous_application q WHERE q.SK_ID_PREV = c.SK_ID_PREV) GROUP BY c.SK_ID_PREV
UNION ALL
SELECT 'installments_payments' AS "table", c.SK_ID_PREV AS parent_key, count(*)::BIGINT AS rows FROM installments_payments c
WHERE NOT EXISTS (SELECT 1 FROM previous_application q WHERE q.SK_ID_PREV = c.SK_ID_PREV) GROUP BY c.SK_ID_PREV
UNION ALL
SELECT 'credit_card_balance' AS "table", c.SK_ID_PREV AS parent_key, count(*)::BIGINT AS rows FROM credit_card_balance c
WHERE NOT EXISTS (SELECT 1 FROM previous_application q WHERE q.SK_ID_PREV = c.SK_ID_PREV) GROUP BY c.SK_ID_PREV
UNION ALL
SELECT 'bureau_balance' AS "table", c.SK_ID_BUREAU AS parent_key, count(*)::BIGINT AS rows FROM bureau_balance c
WHERE NOT EXISTS (SELECT 1 FROM bureau q WHERE q.SK_ID_BUREAU = c.SK_ID_BUREAU) GROUP BY c.SK_ID_BUREAU
