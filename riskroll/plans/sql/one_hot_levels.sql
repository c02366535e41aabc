-- Sorted levels (NULL as 'missing') of each applicant text column with safe, unique feature names.
WITH l AS (SELECT DISTINCT col, v AS level FROM (UNPIVOT (SELECT coalesce(NAME_CONTRACT_TYPE, 'missing') AS NAME_CONTRACT_TYPE, coalesce(CODE_GENDER, 'missing') AS CODE_GENDER, coalesce(FLAG_OWN_CAR, 'missing') AS FLAG_OWN_CAR, coalesce(FLAG_OWN_REALTY, 'missing') AS FLAG_OWN_REALTY, coalesce(NAME_TYPE_SUITE, 'missing') AS NAME_TYPE_SUITE, coalesce(NAME_INCOME_TYPE, 'missing') AS NAME_INCOME_TYPE, coalesce(NAME_EDUCATION_TYPE, 'missing') AS NAME_EDUCATION_TYPE, coalesce(NAME_FAMILY_STATUS, 'missing') AS NAME_FAMILY_STATUS, coalesce(NAME_HOUSING_TYPE, 'missing') AS NAME_HOUSING_TYPE, coalesce(OCCUPATION_TYPE, 'missing') AS OCCUPATION_TYPE, coalesce(ORGANIZATION_TYPE, 'missing') AS ORGANIZATION_TYPE FROM application_train)
           ON NAME_CONTRACT_TYPE, CODE_GENDER, FLAG_OWN_CAR, FLAG_OWN_REALTY, NAME_TYPE_SUITE, NAME_INCOME_TYPE, NAME_EDUCATION_TYPE, NAME_FAMILY_STATUS, NAME_HOUSING_TYPE, OCCUPATION_TYPE, ORGANIZATION_TYPE INTO NAME col VALUE v)),
p AS (SELECT col, level, CASE col WHEN 'NAME_CONTRACT_TYPE' THEN 0 WHEN 'CODE_GENDER' THEN 1 WHEN 'FLAG_OWN_CAR' THEN 2 WHEN 'FLAG_OWN_REALTY' THEN 3 WHEN 'NAME_TYPE_SUITE' THEN 4 WHEN 'NAME_INCOME_TYPE' THEN 5 WHEN 'NAME_EDUCATION_TYPE' THEN 6 WHEN 'NAME_FAMILY_STATUS' THEN 7 WHEN 'NAME_HOUSING_TYPE' THEN 8 WHEN 'OCCUPATION_TYPE' THEN 9 WHEN 'ORGANIZATION_TYPE' THEN 10 END AS cpos, row_number() OVER (PARTITION BY col ORDER BY level) AS position FROM l),
n AS (SELECT *, regexp_replace(col || '_' || level, '[^A-Za-z0-9_]', '', 'g') AS base FROM p),
u AS (SELECT *, row_number() OVER (PARTITION BY lower(base) ORDER BY cpos, position) AS rep FROM n)
SELECT col AS "column", level, position::INT AS position,
       CASE WHEN rep = 1 THEN base ELSE base || '_' || rep END AS feature_name
FROM u
