-- Current samples whose core total is 0 or null.
WITH cur AS (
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
)
SELECT "sample", subject, total_count,
    coalesce(lower(condition) = 'melanoma' AND lower(treatment) = 'miraclib'
             AND upper(sample_type) = 'PBMC' AND response IN ('yes', 'no'), false) AS in_cohort
FROM wide WHERE total_count IS NULL OR total_count = 0
