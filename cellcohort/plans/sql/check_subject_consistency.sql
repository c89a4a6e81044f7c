-- Subjects whose rows show more than one attribute combination.
WITH variants AS (
    SELECT DISTINCT subject, project, condition, age, sex, treatment, response FROM cell_count
),
flagged AS (
    SELECT subject, count(*) AS n_variants,
        list_filter([
            CASE WHEN count(DISTINCT project) + max((project IS NULL)::INT) > 1 THEN 'project' END,
            CASE WHEN count(DISTINCT condition) + max((condition IS NULL)::INT) > 1 THEN 'condition' END,
            CASE WHEN count(DISTINCT age) + max((age IS NULL)::INT) > 1 THEN 'age' END,
            CASE WHEN count(DISTINCT sex) + max((sex IS NULL)::INT) > 1 THEN 'sex' END,
            CASE WHEN count(DISTINCT treatment) + max((treatment IS NULL)::INT) > 1 THEN 'treatment' END,
            CASE WHEN count(DISTINCT response) + max((response IS NULL)::INT) > 1 THEN 'response' END
        ], lambda x: x IS NOT NULL) AS columns
    FROM variants GROUP BY subject HAVING count(*) > 1
)
SELECT f.subject, f.n_variants, f.columns, count(DISTINCT c."sample") AS n_samples
FROM flagged f JOIN cell_count c ON c.subject = f.subject
GROUP BY f.subject, f.n_variants, f.columns
