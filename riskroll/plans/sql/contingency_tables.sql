-- Counts of every level pair of every pair of applicant text columns, zero cells included.
WITH l AS (SELECT SK_ID_CURR, col, CASE col WHEN 'NAME_CONTRACT_TYPE' THEN 0 WHEN 'CODE_GENDER' THEN 1 WHEN 'FLAG_OWN_CAR' THEN 2 WHEN 'FLAG_OWN_REALTY' THEN 3 WHEN 'NAME_TYPE_SUITE' THEN 4 WHEN 'NAME_INCOME_TYPE' THEN 5 WHEN 'NAME_EDUCATION_TYPE' THEN 6 WHEN 'NAME_FAMILY_STATUS' THEN 7 WHEN 'NAME_HOUSING_TYPE' THEN 8 WHEN 'OCCUPATION_TYPE' THEN 9 WHEN 'ORGANIZATION_TYPE' THEN 10 END AS pos, v
      FROM (UNPIVOT (SELECT SK_ID_CURR, NAME_CONTRACT_TYPE, CODE_GENDER, FLAG_OWN_CAR, FLAG_OWN_REALTY, NAME_TYPE_SUITE, NAME_INCOME_TYPE, NAME_EDUCATION_TYPE, NAME_FAMILY_STATUS, NAME_HOUSING_TYPE, OCCUPATION_TYPE, ORGANIZATION_TYPE FROM application_train) ON NAME_CONTRACT_TYPE, CODE_GENDER, FLAG_OWN_CAR, FLAG_OWN_REALTY, NAME_TYPE_SUITE, NAME_INCOME_TYPE, NAME_EDUCATION_TYPE, NAME_FAMILY_STATUS, NAME_HOUSING_TYPE, OCCUPATION_TYPE, ORGANIZATION_TYPE INTO NAME col VALUE v)
      WHERE v IS NOT NULL),
j AS (SELECT x.col AS col_a, y.col AS col_b, x.v AS level_a, y.v AS level_b
      FROM l x JOIN l y ON x.SK_ID_CURR = y.SK_ID_CURR AND x.pos < y.pos),
cnt AS (SELECT col_a, col_b, level_a, level_b, count(*) AS c FROM j GROUP BY ALL),
la AS (SELECT DISTINCT col_a, col_b, level_a FROM cnt),
lb AS (SELECT DISTINCT col_a, col_b, level_b FROM cnt),
grid AS (SELECT la.col_a, la.col_b, la.level_a, lb.level_b, coalesce(cnt.c, 0) AS count
         FROM la JOIN lb ON la.col_a = lb.col_a AND la.col_b = lb.col_b
         LEFT JOIN cnt ON cnt.col_a = la.col_a AND cnt.col_b = la.col_b AND cnt.level_a = la.level_a AND cnt.level_b = lb.level_b)
SELECT col_a, col_b, level_a, level_b, count::BIGINT AS count FROM grid
