-- Missing values per study column that storage requires.
WITH counts AS (
    SELECT count(*) FILTER (WHERE project IS NULL) AS project,
        count(*) FILTER (WHERE subject IS NULL) AS subject,
        count(*) FILTER (WHERE condition IS NULL) AS condition,
        count(*) FILTER (WHERE age IS NULL) AS age,
        count(*) FILTER (WHERE sex IS NULL) AS sex,
        count(*) FILTER (WHERE treatment IS NULL) AS treatment,
        count(*) FILTER (WHERE "sample" IS NULL) AS "sample",
        count(*) FILTER (WHERE sample_type IS NULL) AS sample_type,
        count(*) FILTER (WHERE time_from_treatment_start IS NULL) AS time_from_treatment_start,
        count(*) FILTER (WHERE b_cell IS NULL) AS b_cell,
        count(*) FILTER (WHERE cd8_t_cell IS NULL) AS cd8_t_cell,
        count(*) FILTER (WHERE cd4_t_cell IS NULL) AS cd4_t_cell,
        count(*) FILTER (WHERE nk_cell IS NULL) AS nk_cell,
        count(*) FILTER (WHERE monocyte IS NULL) AS monocyte
    FROM cell_count
)
SELECT column_name, n_null, n_null = 0 AS passed
FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME column_name VALUE n_null)
