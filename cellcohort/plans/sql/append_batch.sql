-- Violations of the stored plus the latest batch's rows that involve a row of that batch.
WITH rows AS (
    SELECT *, batch = (SELECT max(batch) FROM cell_count) AS _new
    FROM cell_count WHERE batch <= (SELECT max(batch) FROM cell_count)
),
subj AS (
    SELECT subject, project, condition, age, sex, treatment, response, bool_or(_new) AS _new
    FROM rows GROUP BY ALL
),
long AS (
    SELECT "sample", 'b_cell' AS population, b_cell AS "count", _new FROM rows
    UNION ALL SELECT "sample", 'cd8_t_cell', cd8_t_cell, _new FROM rows
    UNION ALL SELECT "sample", 'cd4_t_cell', cd4_t_cell, _new FROM rows
    UNION ALL SELECT "sample", 'nk_cell', nk_cell, _new FROM rows
    UNION ALL SELECT "sample", 'monocyte', monocyte, _new FROM rows
),
found AS (
    SELECT 'subjects' AS table_name, 'not_null' AS rule, 'project' AS column_name, subject AS key, count(*) AS n_rows, bool_or(_new) AS _hit
    FROM subj WHERE project IS NULL GROUP BY subject
    UNION ALL
    SELECT 'subjects' AS table_name, 'not_null' AS rule, 'condition' AS column_name, subject AS key, count(*) AS n_rows, bool_or(_new) AS _hit
    FROM subj WHERE condition IS NULL GROUP BY subject
    UNION ALL
    SELECT 'subjects' AS table_name, 'not_null' AS rule, 'age' AS column_name, subject AS key, count(*) AS n_rows, bool_or(_new) AS _hit
    FROM subj WHERE age IS NULL GROUP BY subject
    UNION ALL
    SELECT 'subjects' AS table_name, 'not_null' AS rule, 'sex' AS column_name, subject AS key, count(*) AS n_rows, bool_or(_new) AS _hit
    FROM subj WHERE sex IS NULL GROUP BY subject
    UNION ALL
    SELECT 'subjects' AS table_name, 'not_null' AS rule, 'treatment' AS column_name, subject AS key, count(*) AS n_rows, bool_or(_new) AS _hit
    FROM subj WHERE treatment IS NULL GROUP BY subject
    UNION ALL
    SELECT 'samples', 'not_null', 'sample_type', "sample", count(*), bool_or(_new)
    FROM rows WHERE sample_type IS NULL GROUP BY "sample"
    UNION ALL
    SELECT 'samples', 'not_null', 'time_from_treatment_start', "sample", count(*), bool_or(_new)
    FROM rows WHERE time_from_treatment_start IS NULL GROUP BY "sample"
    UNION ALL
    SELECT 'cell_counts', 'not_null', 'count', "sample" || '|' || population, count(*), bool_or(_new)
    FROM long WHERE "count" IS NULL GROUP BY "sample", population
    UNION ALL
    SELECT 'cell_counts', 'non_negative', 'count', "sample" || '|' || population, count(*), bool_or(_new)
    FROM long WHERE "count" < 0 GROUP BY "sample", population
    UNION ALL
    SELECT 'subjects', 'allowed_values', 'sex', subject, count(*), bool_or(_new)
    FROM subj WHERE sex IS NOT NULL AND sex NOT IN ('M', 'F') GROUP BY subject
    UNION ALL
    SELECT 'subjects', 'allowed_values', 'response', subject, count(*), bool_or(_new)
    FROM subj WHERE response IS NOT NULL AND response NOT IN ('yes', 'no') GROUP BY subject
    UNION ALL
    SELECT 'subjects', 'primary_key', NULL, subject, count(*), bool_or(_new)
    FROM subj GROUP BY subject HAVING count(*) > 1
    UNION ALL
    SELECT 'samples', 'primary_key', NULL, "sample", count(*), bool_or(_new)
    FROM rows GROUP BY "sample" HAVING count(*) > 1
    UNION ALL
    SELECT 'cell_counts', 'composite_key', NULL, "sample" || '|' || population, count(*), bool_or(_new)
    FROM long GROUP BY "sample", population HAVING count(*) > 1
)
SELECT table_name, rule, column_name, key, n_rows FROM found WHERE _hit
