-- One line per subject of the current rows.
WITH cur AS (
    SELECT * FROM cell_count
    QUALIFY row_number() OVER (PARTITION BY "sample" ORDER BY received_at DESC) = 1
)
SELECT subject, min(project) AS project, count(DISTINCT project) AS n_projects, count(*) AS n_samples,
    count(*) FILTER (WHERE time_from_treatment_start = 0) AS n_baseline,
    coalesce(list_sort(list(DISTINCT time_from_treatment_start) FILTER (WHERE time_from_treatment_start IS NOT NULL)),
             []) AS time_points,
    min(collected_at) AS first_collected_at, max(collected_at) AS last_collected_at
FROM cur GROUP BY subject
