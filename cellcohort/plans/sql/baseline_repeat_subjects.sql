-- Baseline subjects with more than one baseline sample.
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
SELECT subject, count(*) AS n_samples, list_sort(list("sample")) AS samples, min(project) AS project,
    arg_min(response, "sample") AS response, arg_min(sex, "sample") AS sex
FROM base GROUP BY subject HAVING count(*) > 1
