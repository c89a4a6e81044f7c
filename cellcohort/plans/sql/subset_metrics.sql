-- Baseline sample count and male-responder mean B-cell count as text metric rows.
WITH cur AS (
    -- Current rows: each sample's delivery with the latest received_at (copies are identical).
    SELECT * FROM cell_count
    QUALIFY row_number() OVER (PARTITION BY "sample" ORDER BY received_at DESC) = 1
),
base AS (
    SELECT project, subject, response, sex, "sample", b_cell FROM cur
    WHERE lower(condition) = 'melanoma' AND lower(treatment) = 'miraclib'
      AND upper(sample_type) = 'PBMC' AND time_from_treatment_start = 0
)
SELECT 'baseline_sample_count' AS metric, CAST(count(*) AS VARCHAR) AS value FROM base
UNION ALL
SELECT 'average_b_cells_melanoma_males_responders_time0',
    CASE WHEN avg(b_cell) FILTER (WHERE sex = 'M' AND response = 'yes') IS NULL THEN NULL
         ELSE printf('%.2f', avg(b_cell) FILTER (WHERE sex = 'M' AND response = 'yes')) END
FROM base
