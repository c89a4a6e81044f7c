-- Distinct baseline subjects per non-null response.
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
SELECT response, count(DISTINCT subject) AS subject_count FROM base
WHERE response IS NOT NULL GROUP BY response ORDER BY response
