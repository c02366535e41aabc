-- Scoring requests conformed to typed fields; absent fields from the smallest-id applicant.
WITH tm AS (SELECT CASE WHEN CAST(AMT_INCOME_TOTAL AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE AMT_INCOME_TOTAL END AS AMT_INCOME_TOTAL, CASE WHEN CAST(AMT_CREDIT AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE AMT_CREDIT END AS AMT_CREDIT, CASE WHEN CAST(AMT_ANNUITY AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE AMT_ANNUITY END AS AMT_ANNUITY, CASE WHEN CAST(AMT_GOODS_PRICE AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE AMT_GOODS_PRICE END AS AMT_GOODS_PRICE, DAYS_BIRTH, DAYS_EMPLOYED, CASE WHEN CAST(EXT_SOURCE_1 AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE EXT_SOURCE_1 END AS EXT_SOURCE_1, CASE WHEN CAST(EXT_SOURCE_2 AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE EXT_SOURCE_2 END AS EXT_SOURCE_2, CASE WHEN CAST(EXT_SOURCE_3 AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE EXT_SOURCE_3 END AS EXT_SOURCE_3, CNT_CHILDREN, CODE_GENDER, NAME_FAMILY_STATUS, NAME_EDUCATION_TYPE FROM application_train WHERE SK_ID_CURR = (SELECT min(SK_ID_CURR) FROM application_train)),
r AS (SELECT request_id, received_at,
        CASE WHEN payload IS NOT NULL AND json_valid(payload) AND json_type(payload) = 'OBJECT' THEN payload END AS p
      FROM score_requests),
e AS (SELECT request_id, received_at, p,
    json_type(p, '$.AMT_INCOME_TOTAL') AS t_AMT_INCOME_TOTAL, json_extract_string(p, '$.AMT_INCOME_TOTAL') AS s_AMT_INCOME_TOTAL,
    json_type(p, '$.AMT_CREDIT') AS t_AMT_CREDIT, json_extract_string(p, '$.AMT_CREDIT') AS s_AMT_CREDIT,
    json_type(p, '$.AMT_ANNUITY') AS t_AMT_ANNUITY, json_extract_string(p, '$.AMT_ANNUITY') AS s_AMT_ANNUITY,
    json_type(p, '$.AMT_GOODS_PRICE') AS t_AMT_GOODS_PRICE, json_extract_string(p, '$.AMT_GOODS_PRICE') AS s_AMT_GOODS_PRICE,
    json_type(p, '$.DAYS_BIRTH') AS t_DAYS_BIRTH, json_extract_string(p, '$.DAYS_BIRTH') AS s_DAYS_BIRTH,
    json_type(p, '$.DAYS_EMPLOYED') AS t_DAYS_EMPLOYED, json_extract_string(p, '$.DAYS_EMPLOYED') AS s_DAYS_EMPLOYED,
    json_type(p, '$.EXT_SOURCE_1') AS t_EXT_SOURCE_1, json_extract_string(p, '$.EXT_SOURCE_1') AS s_EXT_SOURCE_1,
    json_type(p, '$.EXT_SOURCE_2') AS t_EXT_SOURCE_2, json_extract_string(p, '$.EXT_SOURCE_2') AS s_EXT_SOURCE_2,
    json_type(p, '$.EXT_SOURCE_3') AS t_EXT_SOURCE_3, json_extract_string(p, '$.EXT_SOURCE_3') AS s_EXT_SOURCE_3,
    json_type(p, '$.CNT_CHILDREN') AS t_CNT_CHILDREN, json_extract_string(p, '$.CNT_CHILDREN') AS s_CNT_CHILDREN,
    json_type(p, '$.CODE_GENDER') AS t_CODE_GENDER, json_extract_string(p, '$.CODE_GENDER') AS s_CODE_GENDER,
    json_type(p, '$.NAME_FAMILY_STATUS') AS t_NAME_FAMILY_STATUS, json_extract_string(p, '$.NAME_FAMILY_STATUS') AS s_NAME_FAMILY_STATUS,
    json_type(p, '$.NAME_EDUCATION_TYPE') AS t_NAME_EDUCATION_TYPE, json_extract_string(p, '$.NAME_EDUCATION_TYPE') AS s_NAME_EDUCATION_TYPE
  FROM r),
v AS (SELECT request_id, received_at,
    CASE WHEN p IS NULL THEN 'malformed' WHEN NOT ((t_AMT_INCOME_TOTAL IS NULL OR t_AMT_INCOME_TOTAL = 'NULL' OR t_AMT_INCOME_TOTAL IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') OR (t_AMT_INCOME_TOTAL = 'VARCHAR' AND regexp_matches(s_AMT_INCOME_TOTAL, '^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$'))) AND (t_AMT_CREDIT IS NULL OR t_AMT_CREDIT = 'NULL' OR t_AMT_CREDIT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') OR (t_AMT_CREDIT = 'VARCHAR' AND regexp_matches(s_AMT_CREDIT, '^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$'))) AND (t_AMT_ANNUITY IS NULL OR t_AMT_ANNUITY = 'NULL' OR t_AMT_ANNUITY IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') OR (t_AMT_ANNUITY = 'VARCHAR' AND regexp_matches(s_AMT_ANNUITY, '^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$'))) AND (t_AMT_GOODS_PRICE IS NULL OR t_AMT_GOODS_PRICE = 'NULL' OR t_AMT_GOODS_PRICE IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') OR (t_AMT_GOODS_PRICE = 'VARCHAR' AND regexp_matches(s_AMT_GOODS_PRICE, '^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$'))) AND (t_DAYS_BIRTH IS NULL OR t_DAYS_BIRTH = 'NULL' OR ((CASE WHEN t_DAYS_BIRTH IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') OR (t_DAYS_BIRTH = 'VARCHAR' AND regexp_matches(s_DAYS_BIRTH, '^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$')) THEN TRY_CAST(s_DAYS_BIRTH AS DOUBLE) END) IS NOT NULL AND (CASE WHEN t_DAYS_BIRTH IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') OR (t_DAYS_BIRTH = 'VARCHAR' AND regexp_matches(s_DAYS_BIRTH, '^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$')) THEN TRY_CAST(s_DAYS_BIRTH AS DOUBLE) END) = floor((CASE WHEN t_DAYS_BIRTH IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') OR (t_DAYS_BIRTH = 'VARCHAR' AND regexp_matches(s_DAYS_BIRTH, '^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$')) THEN TRY_CAST(s_DAYS_BIRTH AS DOUBLE) END)) AND abs((CASE WHEN t_DAYS_BIRTH IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') OR (t_DAYS_BIRTH = 'VARCHAR' AND regexp_matches(s_DAYS_BIRTH, '^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$')) THEN TRY_CAST(s_DAYS_BIRTH AS DOUBLE) END)) <= 9007199254740992)) AND (t_DAYS_EMPLOYED IS NULL OR t_DAYS_EMPLOYED = 'NULL' OR ((CASE WHEN t_DAYS_EMPLOYED IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') OR (t_DAYS_EMPLOYED = 'VARCHAR' AND regexp_matches(s_DAYS_EMPLOYED, '^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$')) THEN TRY_CAST(s_DAYS_EMPLOYED AS DOUBLE) END) IS NOT NULL AND (CASE WHEN t_DAYS_EMPLOYED IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') OR (t_DAYS_EMPLOYED = 'VARCHAR' AND regexp_matches(s_DAYS_EMPLOYED, '^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$')) THEN TRY_CAST(s_DAYS_EMPLOYED AS DOUBLE) END) = floor((CASE WHEN t_DAYS_EMPLOYED IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') OR (t_DAYS_EMPLOYED = 'VARCHAR' AND regexp_matches(s_DAYS_EMPLOYED, '^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$')) THEN TRY_CAST(s_DAYS_EMPLOYED AS DOUBLE) END)) AND abs((CASE WHEN t_DAYS_EMPLOYED IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') OR (t_DAYS_EMPLOYED = 'VARCHAR' AND regexp_matches(s_DAYS_EMPLOYED, '^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$')) THEN TRY_CAST(s_DAYS_EMPLOYED AS DOUBLE) END)) <= 9007199254740992)) AND (t_EXT_SOURCE_1 IS NULL OR t_EXT_SOURCE_1 = 'NULL' OR t_EXT_SOURCE_1 IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') OR (t_EXT_SOURCE_1 = 'VARCHAR' AND regexp_matches(s_EXT_SOURCE_1, '^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$'))) AND (t_EXT_SOURCE_2 IS NULL OR t_EXT_SOURCE_2 = 'NULL' OR t_EXT_SOURCE_2 IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') OR (t_EXT_SOURCE_2 = 'VARCHAR' AND regexp_matches(s_EXT_SOURCE_2, '^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$'))) AND (t_EXT_SOURCE_3 IS NULL OR t_EXT_SOURCE_3 = 'NULL' OR t_EXT_SOURCE_3 IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') OR (t_EXT_SOURCE_3 = 'VARCHAR' AND regexp_matches(s_EXT_SOURCE_3, '^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$'))) AND (t_CNT_CHILDREN IS NULL OR t_CNT_CHILDREN = 'NULL' OR ((CASE WHEN t_CNT_CHILDREN IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') OR (t_CNT_CHILDREN = 'VARCHAR' AND regexp_matches(s_CNT_CHILDREN, '^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$')) THEN TRY_CAST(s_CNT_CHILDREN AS DOUBLE) END) IS NOT NULL AND (CASE WHEN t_CNT_CHILDREN IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') OR (t_CNT_CHILDREN = 'VARCHAR' AND regexp_matches(s_CNT_CHILDREN, '^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$')) THEN TRY_CAST(s_CNT_CHILDREN AS DOUBLE) END) = floor((CASE WHEN t_CNT_CHILDREN IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') OR (t_CNT_CHILDREN = 'VARCHAR' AND regexp_matches(s_CNT_CHILDREN, '^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$')) THEN TRY_CAST(s_CNT_CHILDREN AS DOUBLE) END)) AND abs((CASE WHEN t_CNT_CHILDREN IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') OR (t_CNT_CHILDREN = 'VARCHAR' AND regexp_matches(s_CNT_CHILDREN, '^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$')) THEN TRY_CAST(s_CNT_CHILDREN AS DOUBLE) END)) <= 9007199254740992))) THEN 'bad_value' ELSE 'ok' END AS status,
    CASE WHEN t_AMT_INCOME_TOTAL IS NULL THEN tm.AMT_INCOME_TOTAL WHEN t_AMT_INCOME_TOTAL = 'NULL' THEN NULL ELSE (CASE WHEN t_AMT_INCOME_TOTAL IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') OR (t_AMT_INCOME_TOTAL = 'VARCHAR' AND regexp_matches(s_AMT_INCOME_TOTAL, '^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$')) THEN TRY_CAST(s_AMT_INCOME_TOTAL AS DOUBLE) END) END AS AMT_INCOME_TOTAL, CASE WHEN t_AMT_CREDIT IS NULL THEN tm.AMT_CREDIT WHEN t_AMT_CREDIT = 'NULL' THEN NULL ELSE (CASE WHEN t_AMT_CREDIT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') OR (t_AMT_CREDIT = 'VARCHAR' AND regexp_matches(s_AMT_CREDIT, '^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$')) THEN TRY_CAST(s_AMT_CREDIT AS DOUBLE) END) END AS AMT_CREDIT, CASE WHEN t_AMT_ANNUITY IS NULL THEN tm.AMT_ANNUITY WHEN t_AMT_ANNUITY = 'NULL' THEN NULL ELSE (CASE WHEN t_AMT_ANNUITY IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') OR (t_AMT_ANNUITY = 'VARCHAR' AND regexp_matches(s_AMT_ANNUITY, '^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$')) THEN TRY_CAST(s_AMT_ANNUITY AS DOUBLE) END) END AS AMT_ANNUITY, CASE WHEN t_AMT_GOODS_PRICE IS NULL THEN tm.AMT_GOODS_PRICE WHEN t_AMT_GOODS_PRICE = 'NULL' THEN NULL ELSE (CASE WHEN t_AMT_GOODS_PRICE IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') OR (t_AMT_GOODS_PRICE = 'VARCHAR' AND regexp_matches(s_AMT_GOODS_PRICE, '^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$')) THEN TRY_CAST(s_AMT_GOODS_PRICE AS DOUBLE) END) END AS AMT_GOODS_PRICE, CASE WHEN t_DAYS_BIRTH IS NULL THEN tm.DAYS_BIRTH WHEN t_DAYS_BIRTH = 'NULL' THEN NULL WHEN ((CASE WHEN t_DAYS_BIRTH IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') OR (t_DAYS_BIRTH = 'VARCHAR' AND regexp_matches(s_DAYS_BIRTH, '^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$')) THEN TRY_CAST(s_DAYS_BIRTH AS DOUBLE) END) IS NOT NULL AND (CASE WHEN t_DAYS_BIRTH IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') OR (t_DAYS_BIRTH = 'VARCHAR' AND regexp_matches(s_DAYS_BIRTH, '^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$')) THEN TRY_CAST(s_DAYS_BIRTH AS DOUBLE) END) = floor((CASE WHEN t_DAYS_BIRTH IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') OR (t_DAYS_BIRTH = 'VARCHAR' AND regexp_matches(s_DAYS_BIRTH, '^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$')) THEN TRY_CAST(s_DAYS_BIRTH AS DOUBLE) END)) AND abs((CASE WHEN t_DAYS_BIRTH IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') OR (t_DAYS_BIRTH = 'VARCHAR' AND regexp_matches(s_DAYS_BIRTH, '^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$')) THEN TRY_CAST(s_DAYS_BIRTH AS DOUBLE) END)) <= 9007199254740992) THEN CAST((CASE WHEN t_DAYS_BIRTH IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') OR (t_DAYS_BIRTH = 'VARCHAR' AND regexp_matches(s_DAYS_BIRTH, '^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$')) THEN TRY_CAST(s_DAYS_BIRTH AS DOUBLE) END) AS BIGINT) END AS DAYS_BIRTH, CASE WHEN t_DAYS_EMPLOYED IS NULL THEN tm.DAYS_EMPLOYED WHEN t_DAYS_EMPLOYED = 'NULL' THEN NULL WHEN ((CASE WHEN t_DAYS_EMPLOYED IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') OR (t_DAYS_EMPLOYED = 'VARCHAR' AND regexp_matches(s_DAYS_EMPLOYED, '^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$')) THEN TRY_CAST(s_DAYS_EMPLOYED AS DOUBLE) END) IS NOT NULL AND (CASE WHEN t_DAYS_EMPLOYED IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') OR (t_DAYS_EMPLOYED = 'VARCHAR' AND regexp_matches(s_DAYS_EMPLOYED, '^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$')) THEN TRY_CAST(s_DAYS_EMPLOYED AS DOUBLE) END) = floor((CASE WHEN t_DAYS_EMPLOYED IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') OR (t_DAYS_EMPLOYED = 'VARCHAR' AND regexp_matches(s_DAYS_EMPLOYED, '^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$')) THEN TRY_CAST(s_DAYS_EMPLOYED AS DOUBLE) END)) AND abs((CASE WHEN t_DAYS_EMPLOYED IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') OR (t_DAYS_EMPLOYED = 'VARCHAR' AND regexp_matches(s_DAYS_EMPLOYED, '^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$')) THEN TRY_CAST(s_DAYS_EMPLOYED AS DOUBLE) END)) <= 9007199254740992) THEN CAST((CASE WHEN t_DAYS_EMPLOYED IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') OR (t_DAYS_EMPLOYED = 'VARCHAR' AND regexp_matches(s_DAYS_EMPLOYED, '^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$')) THEN TRY_CAST(s_DAYS_EMPLOYED AS DOUBLE) END) AS BIGINT) END AS DAYS_EMPLOYED, CASE WHEN t_EXT_SOURCE_1 IS NULL THEN tm.EXT_SOURCE_1 WHEN t_EXT_SOURCE_1 = 'NULL' THEN NULL ELSE (CASE WHEN t_EXT_SOURCE_1 IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') OR (t_EXT_SOURCE_1 = 'VARCHAR' AND regexp_matches(s_EXT_SOURCE_1, '^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$')) THEN TRY_CAST(s_EXT_SOURCE_1 AS DOUBLE) END) END AS EXT_SOURCE_1, CASE WHEN t_EXT_SOURCE_2 IS NULL THEN tm.EXT_SOURCE_2 WHEN t_EXT_SOURCE_2 = 'NULL' THEN NULL ELSE (CASE WHEN t_EXT_SOURCE_2 IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') OR (t_EXT_SOURCE_2 = 'VARCHAR' AND regexp_matches(s_EXT_SOURCE_2, '^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$')) THEN TRY_CAST(s_EXT_SOURCE_2 AS DOUBLE) END) END AS EXT_SOURCE_2, CASE WHEN t_EXT_SOURCE_3 IS NULL THEN tm.EXT_SOURCE_3 WHEN t_EXT_SOURCE_3 = 'NULL' THEN NULL ELSE (CASE WHEN t_EXT_SOURCE_3 IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') OR (t_EXT_SOURCE_3 = 'VARCHAR' AND regexp_matches(s_EXT_SOURCE_3, '^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$')) THEN TRY_CAST(s_EXT_SOURCE_3 AS DOUBLE) END) END AS EXT_SOURCE_3, CASE WHEN t_CNT_CHILDREN IS NULL THEN tm.CNT_CHILDREN WHEN t_CNT_CHILDREN = 'NULL' THEN NULL WHEN ((CASE WHEN t_CNT_CHILDREN IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') OR (t_CNT_CHILDREN = 'VARCHAR' AND regexp_matches(s_CNT_CHILDREN, '^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$')) THEN TRY_CAST(s_CNT_CHILDREN AS DOUBLE) END) IS NOT NULL AND (CASE WHEN t_CNT_CHILDREN IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') OR (t_CNT_CHILDREN = 'VARCHAR' AND regexp_matches(s_CNT_CHILDREN, '^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$')) THEN TRY_CAST(s_CNT_CHILDREN AS DOUBLE) END) = floor((CASE WHEN t_CNT_CHILDREN IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') OR (t_CNT_CHILDREN = 'VARCHAR' AND regexp_matches(s_CNT_CHILDREN, '^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$')) THEN TRY_CAST(s_CNT_CHILDREN AS DOUBLE) END)) AND abs((CASE WHEN t_CNT_CHILDREN IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') OR (t_CNT_CHILDREN = 'VARCHAR' AND regexp_matches(s_CNT_CHILDREN, '^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$')) THEN TRY_CAST(s_CNT_CHILDREN AS DOUBLE) END)) <= 9007199254740992) THEN CAST((CASE WHEN t_CNT_CHILDREN IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') OR (t_CNT_CHILDREN = 'VARCHAR' AND regexp_matches(s_CNT_CHILDREN, '^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$')) THEN TRY_CAST(s_CNT_CHILDREN AS DOUBLE) END) AS BIGINT) END AS CNT_CHILDREN, CASE WHEN t_CODE_GENDER IS NULL THEN tm.CODE_GENDER WHEN t_CODE_GENDER = 'NULL' THEN NULL WHEN t_CODE_GENDER = 'VARCHAR' THEN s_CODE_GENDER ELSE json_extract(p, '$.CODE_GENDER')::VARCHAR END AS CODE_GENDER, CASE WHEN t_NAME_FAMILY_STATUS IS NULL THEN tm.NAME_FAMILY_STATUS WHEN t_NAME_FAMILY_STATUS = 'NULL' THEN NULL WHEN t_NAME_FAMILY_STATUS = 'VARCHAR' THEN s_NAME_FAMILY_STATUS ELSE json_extract(p, '$.NAME_FAMILY_STATUS')::VARCHAR END AS NAME_FAMILY_STATUS, CASE WHEN t_NAME_EDUCATION_TYPE IS NULL THEN tm.NAME_EDUCATION_TYPE WHEN t_NAME_EDUCATION_TYPE = 'NULL' THEN NULL WHEN t_NAME_EDUCATION_TYPE = 'VARCHAR' THEN s_NAME_EDUCATION_TYPE ELSE json_extract(p, '$.NAME_EDUCATION_TYPE')::VARCHAR END AS NAME_EDUCATION_TYPE
  FROM e, tm)
SELECT request_id, received_at, status, CASE WHEN status = 'ok' THEN AMT_INCOME_TOTAL END AS AMT_INCOME_TOTAL, CASE WHEN status = 'ok' THEN AMT_CREDIT END AS AMT_CREDIT, CASE WHEN status = 'ok' THEN AMT_ANNUITY END AS AMT_ANNUITY, CASE WHEN status = 'ok' THEN AMT_GOODS_PRICE END AS AMT_GOODS_PRICE, CASE WHEN status = 'ok' THEN DAYS_BIRTH END AS DAYS_BIRTH, CASE WHEN status = 'ok' THEN DAYS_EMPLOYED END AS DAYS_EMPLOYED, CASE WHEN status = 'ok' THEN EXT_SOURCE_1 END AS EXT_SOURCE_1, CASE WHEN status = 'ok' THEN EXT_SOURCE_2 END AS EXT_SOURCE_2, CASE WHEN status = 'ok' THEN EXT_SOURCE_3 END AS EXT_SOURCE_3, CASE WHEN status = 'ok' THEN CNT_CHILDREN END AS CNT_CHILDREN, CASE WHEN status = 'ok' THEN CODE_GENDER END AS CODE_GENDER, CASE WHEN status = 'ok' THEN NAME_FAMILY_STATUS END AS NAME_FAMILY_STATUS, CASE WHEN status = 'ok' THEN NAME_EDUCATION_TYPE END AS NAME_EDUCATION_TYPE FROM v
