-- Mean baseline B-cell count of male responders and their number of rows.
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
SELECT avg(b_cell) FILTER (WHERE sex = 'M' AND response = 'yes') AS mean_b_cell,
    count(*) FILTER (WHERE sex = 'M' AND response = 'yes') AS n_samples
FROM base
