-- Chi-square independence test (Yates when dof = 1) of every pair of applicant text columns.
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
         LEFT JOIN cnt ON cnt.col_a = la.col_a AND cnt.col_b = la.col_b AND cnt.level_a = la.level_a AND cnt.level_b = lb.level_b),
rt AS (SELECT col_a, col_b, level_a, sum(count) AS rt FROM grid GROUP BY ALL),
ct AS (SELECT col_a, col_b, level_b, sum(count) AS ct FROM grid GROUP BY ALL),
gt AS (SELECT col_a, col_b, sum(count) AS gt, count(DISTINCT level_a) AS la, count(DISTINCT level_b) AS lb FROM grid GROUP BY ALL),
e AS (SELECT g.col_a, g.col_b, g.count AS o, rt.rt * ct.ct / gt.gt AS e, (gt.la - 1) * (gt.lb - 1) AS dof
      FROM grid g JOIN rt USING (col_a, col_b, level_a) JOIN ct USING (col_a, col_b, level_b) JOIN gt USING (col_a, col_b)),
st AS (SELECT col_a, col_b, count(*) AS cells, min(o) AS min_cell, max(dof) AS dof,
              sum(CASE WHEN dof = 1 THEN greatest(abs(o - e) - 0.5, 0) ^ 2 ELSE (o - e) ^ 2 END / e) AS stat
       FROM e GROUP BY ALL),
pairs AS (SELECT a.col AS col_a, b.col AS col_b FROM (VALUES ('NAME_CONTRACT_TYPE', 0), ('CODE_GENDER', 1), ('FLAG_OWN_CAR', 2), ('FLAG_OWN_REALTY', 3), ('NAME_TYPE_SUITE', 4), ('NAME_INCOME_TYPE', 5), ('NAME_EDUCATION_TYPE', 6), ('NAME_FAMILY_STATUS', 7), ('NAME_HOUSING_TYPE', 8), ('OCCUPATION_TYPE', 9), ('ORGANIZATION_TYPE', 10)) a(col, pos), (VALUES ('NAME_CONTRACT_TYPE', 0), ('CODE_GENDER', 1), ('FLAG_OWN_CAR', 2), ('FLAG_OWN_REALTY', 3), ('NAME_TYPE_SUITE', 4), ('NAME_INCOME_TYPE', 5), ('NAME_EDUCATION_TYPE', 6), ('NAME_FAMILY_STATUS', 7), ('NAME_HOUSING_TYPE', 8), ('OCCUPATION_TYPE', 9), ('ORGANIZATION_TYPE', 10)) b(col, pos) WHERE a.pos < b.pos),
r AS (SELECT p.col_a, p.col_b, coalesce(st.cells, 0) AS cells, st.min_cell, coalesce(st.min_cell > 5, false) AS eligible,
             st.dof, st.stat FROM pairs p LEFT JOIN st USING (col_a, col_b)),
t AS (SELECT *, CASE WHEN NOT eligible THEN NULL WHEN dof = 0 THEN 0.0 ELSE stat END AS statistic FROM r)
SELECT col_a, col_b, cells::BIGINT AS cells, min_cell::BIGINT AS min_cell, eligible, dof::BIGINT AS dof, statistic,
  CASE WHEN NOT eligible THEN NULL WHEN dof = 0 OR statistic <= 0 THEN 1.0
       ELSE greatest(0.0, 1.0 - list_sum(list_transform(range(0, CAST(statistic / 2 + dof / 2 + 40 * sqrt(statistic / 2 + dof / 2) + 200 AS BIGINT)),
            lambda n: exp(-(statistic / 2) + (dof / 2 + n) * ln(statistic / 2) - lgamma(dof / 2 + n + 1))))) END AS p_value
FROM t
