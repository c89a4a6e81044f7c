-- Sample ids on more than one row, with the number of distinct study records among them.
WITH variants AS (
    SELECT "sample", count(*) AS n
    FROM cell_count
    GROUP BY "sample", project, subject, condition, age, sex, treatment, response, sample_type,
        time_from_treatment_start, b_cell, cd8_t_cell, cd4_t_cell, nk_cell, monocyte
)
SELECT "sample", CAST(sum(n) AS BIGINT) AS n_rows, count(*) AS n_distinct
FROM variants GROUP BY "sample" HAVING sum(n) > 1
