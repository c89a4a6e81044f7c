-- Sex and response codes outside their domains.
SELECT 'sex' AS column_name, sex AS value, count(*) AS n_rows, count(DISTINCT subject) AS n_subjects
FROM cell_count WHERE sex IS NOT NULL AND sex NOT IN ('M', 'F') GROUP BY sex
UNION ALL
SELECT 'response', response, count(*), count(DISTINCT subject)
FROM cell_count WHERE response IS NOT NULL AND response NOT IN ('yes', 'no') GROUP BY response
