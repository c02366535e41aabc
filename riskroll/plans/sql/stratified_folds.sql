-- Four unshuffled class-preserving folds: class blocks in SK_ID_CURR order sized by sorted-label positions.
WITH a AS (SELECT SK_ID_CURR, TARGET FROM application_train),
c AS (SELECT TARGET, count(*) AS n, min(SK_ID_CURR) AS first FROM a GROUP BY TARGET),
o AS (SELECT TARGET, n, coalesce(sum(n) OVER (ORDER BY first ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS st FROM c),
s AS (SELECT TARGET,
        [CASE WHEN st + n > f THEN (st + n - 1 - f) // 4 + 1 ELSE 0 END
         - CASE WHEN st > f THEN (st - 1 - f) // 4 + 1 ELSE 0 END FOR f IN range(0, 4)] AS sz
      FROM o),
r AS (SELECT a.*, row_number() OVER (PARTITION BY TARGET ORDER BY SK_ID_CURR) - 1 AS rk FROM a)
SELECT r.SK_ID_CURR, r.TARGET::INT AS TARGET,
       ((r.rk >= s.sz[1])::INT + (r.rk >= s.sz[1] + s.sz[2])::INT + (r.rk >= s.sz[1] + s.sz[2] + s.sz[3])::INT)::INT AS fold
FROM r JOIN s USING (TARGET)
