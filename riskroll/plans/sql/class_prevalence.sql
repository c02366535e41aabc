-- Share of defaulting applicants.
SELECT count(*)::BIGINT AS rows, count(*) FILTER (WHERE TARGET = 1)::BIGINT AS positives,
       count(*) FILTER (WHERE TARGET = 1) / count(*) AS prevalence
FROM application_train
