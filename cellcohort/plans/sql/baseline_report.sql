-- One record: baseline sample count, three breakdowns and the male-responder mean B-cell count.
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
SELECT
    (SELECT count(*) FROM base) AS baseline_sample_count,
    (SELECT coalesce(list(struct_pack(project := project, sample_count := n) ORDER BY project), [])
     FROM (SELECT project, count(*) AS n FROM base GROUP BY project)) AS project_counts,
    (SELECT coalesce(list(struct_pack(response := response, subject_count := n) ORDER BY response), [])
     FROM (SELECT response, count(DISTINCT subject) AS n FROM base WHERE response IS NOT NULL GROUP BY response)) AS response_counts,
    (SELECT coalesce(list(struct_pack(sex := sex, subject_count := n) ORDER BY sex NULLS FIRST), [])
     FROM (SELECT sex, count(DISTINCT subject) AS n FROM base GROUP BY sex)) AS sex_counts,
    (SELECT CASE WHEN avg(b_cell) IS NULL THEN NULL ELSE printf('%.2f', avg(b_cell)) END
     FROM base WHERE sex = 'M' AND response = 'yes') AS average_b_cells_melanoma_males_responders_time0
