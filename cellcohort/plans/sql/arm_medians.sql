-- Exact median, mean and sizes of the cohort percentages per population and arm.
WITH cur AS (
    -- Current rows: each sample's delivery with the latest received_at (copies are identical).
    SELECT * FROM cell_count
    QUALIFY row_number() OVER (PARTITION BY "sample" ORDER BY received_at DESC) = 1
),
wide AS (
    SELECT *,
        CASE WHEN b_cell IS NULL AND cd8_t_cell IS NULL AND cd4_t_cell IS NULL AND nk_cell IS NULL AND monocyte IS NULL
             THEN NULL
             ELSE coalesce(b_cell, 0) + coalesce(cd8_t_cell, 0) + coalesce(cd4_t_cell, 0) + coalesce(nk_cell, 0) + coalesce(monocyte, 0)
        END AS total_count
    FROM cur
),
long AS (
    SELECT *, 'b_cell' AS population, b_cell AS "count" FROM wide
    UNION ALL SELECT *, 'cd8_t_cell', cd8_t_cell FROM wide
    UNION ALL SELECT *, 'cd4_t_cell', cd4_t_cell FROM wide
    UNION ALL SELECT *, 'nk_cell', nk_cell FROM wide
    UNION ALL SELECT *, 'monocyte', monocyte FROM wide
),
summary AS (
    SELECT "sample", total_count, population, "count",
        CASE WHEN "count" IS NULL OR total_count IS NULL OR total_count = 0 THEN NULL
             ELSE round(CAST(100 AS DOUBLE) * "count" / total_count, 6) END AS percentage,
        project, subject, condition, treatment, response, sex, sample_type, time_from_treatment_start
    FROM long
),
cohort AS (
    SELECT * FROM summary
    WHERE lower(condition) = 'melanoma' AND lower(treatment) = 'miraclib'
      AND upper(sample_type) = 'PBMC' AND response IN ('yes', 'no')
)
SELECT population, response, count(*) AS n, count(percentage) AS n_values,
    avg(percentage) AS mean, quantile_cont(percentage, 0.5) AS median
FROM cohort GROUP BY population, response
