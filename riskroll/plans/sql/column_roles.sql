-- Role of every column of the eight tables, from the stored schemas.
SELECT table_name AS "table", column_name AS "column", ordinal_position::INT AS position,
  CASE WHEN data_type IN ('BIGINT', 'INTEGER', 'SMALLINT', 'TINYINT', 'HUGEINT', 'UBIGINT', 'UINTEGER')
            AND column_name LIKE '%SK_ID%' THEN 'identifier'
       WHEN data_type IN ('BIGINT', 'INTEGER', 'SMALLINT', 'TINYINT', 'HUGEINT', 'UBIGINT', 'UINTEGER',
                          'DOUBLE', 'FLOAT', 'BOOLEAN') OR data_type LIKE 'DECIMAL%' THEN 'numeric'
       WHEN data_type = 'VARCHAR' THEN 'categorical'
       ELSE 'unsupported' END AS role
FROM information_schema.columns
WHERE table_name IN ('application_train', 'previous_application', 'pos_cash_balance', 'installments_payments',
                     'credit_card_balance', 'bureau', 'bureau_balance', 'score_requests')
