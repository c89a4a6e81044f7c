-- The first 20 baseline subset rows in saved order.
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
SELECT row_number() OVER (ORDER BY project, subject, "sample") AS position, *
FROM (SELECT * FROM base ORDER BY project, subject, "sample" LIMIT 20)
ORDER BY position
