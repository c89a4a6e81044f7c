-- One current row per sample with its delivery count and first arrival.
WITH stats AS (
    SELECT "sample" AS s, count(*) AS n_deliveries, min(received_at) AS first_received_at
    FROM cell_count GROUP BY "sample"
),
cur AS (
    SELECT * FROM cell_count
    QUALIFY row_number() OVER (PARTITION BY "sample" ORDER BY received_at DESC) = 1
)
SELECT "sample", project, subject, condition, age, sex, treatment, response, sample_type,
    time_from_treatment_start, b_cell, cd8_t_cell, cd4_t_cell, nk_cell, monocyte, batch,
    collected_at, received_at, note, n_deliveries, first_received_at
FROM cur JOIN stats ON cur."sample" = stats.s
