-- Stored spellings of the cohort columns and the values they fold to.
SELECT 'condition' AS column_name, condition AS spelling, lower(condition) AS folded,
    count(*) AS n_rows, count(DISTINCT subject) AS n_subjects
FROM cell_count WHERE condition IS NOT NULL GROUP BY condition
UNION ALL
SELECT 'treatment', treatment, lower(treatment), count(*), count(DISTINCT subject)
FROM cell_count WHERE treatment IS NOT NULL GROUP BY treatment
UNION ALL
SELECT 'sample_type', sample_type, upper(sample_type), count(*), count(DISTINCT subject)
FROM cell_count WHERE sample_type IS NOT NULL GROUP BY sample_type
