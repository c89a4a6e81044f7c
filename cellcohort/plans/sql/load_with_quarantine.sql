-- Each distinct delivery's load status (loaded, superseded or rejected) and rejection reason.
WITH deliveries AS (
    SELECT "sample", received_at, count(*) AS n_copies,
        any_value(project) AS project, any_value(subject) AS subject, any_value(condition) AS condition,
        any_value(age) AS age, any_value(sex) AS sex, any_value(treatment) AS treatment,
        any_value(response) AS response, any_value(sample_type) AS sample_type,
        any_value(time_from_treatment_start) AS time_from_treatment_start,
        any_value(b_cell) AS b_cell, any_value(cd8_t_cell) AS cd8_t_cell, any_value(cd4_t_cell) AS cd4_t_cell,
        any_value(nk_cell) AS nk_cell, any_value(monocyte) AS monocyte
    FROM cell_count GROUP BY "sample", received_at
),
cur AS (
    SELECT * FROM deliveries
    QUALIFY row_number() OVER (PARTITION BY "sample" ORDER BY received_at DESC) = 1
),
inconsistent AS (
    SELECT subject FROM (SELECT DISTINCT subject, project, condition, age, sex, treatment, response FROM cur)
    GROUP BY subject HAVING count(*) > 1
),
reasons AS (
    SELECT "sample",
        CASE
            WHEN subject IN (SELECT subject FROM inconsistent) THEN 'subject_consistency'
            WHEN age IS NULL OR sex IS NULL OR condition IS NULL OR treatment IS NULL OR sample_type IS NULL
                OR time_from_treatment_start IS NULL OR b_cell IS NULL OR cd8_t_cell IS NULL
                OR cd4_t_cell IS NULL OR nk_cell IS NULL OR monocyte IS NULL THEN 'not_null'
            WHEN sex NOT IN ('M', 'F') OR (response IS NOT NULL AND response NOT IN ('yes', 'no')) THEN 'allowed_values'
            WHEN b_cell < 0 OR cd8_t_cell < 0 OR cd4_t_cell < 0 OR nk_cell < 0 OR monocyte < 0 THEN 'non_negative'
        END AS reason
    FROM cur
)
SELECT d."sample", d.received_at, d.n_copies,
    CASE WHEN r.reason IS NOT NULL THEN 'rejected'
         WHEN d.received_at = (SELECT received_at FROM cur WHERE cur."sample" = d."sample") THEN 'loaded'
         ELSE 'superseded' END AS status,
    r.reason
FROM deliveries d JOIN reasons r ON d."sample" = r."sample"
