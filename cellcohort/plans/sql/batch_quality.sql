-- Arrivals, copies, re-sends, late and invalid rows per delivery batch.
WITH firsts AS (
    SELECT "sample" AS s, min(received_at) AS first_at FROM cell_count GROUP BY "sample"
)
SELECT batch, count(*) AS n_rows,
    count(*) - count(DISTINCT ("sample", received_at)) AS n_copies,
    count(*) FILTER (WHERE received_at > first_at) AS n_resent,
    count(*) FILTER (WHERE epoch(received_at) - epoch(collected_at) > 30 * 86400) AS n_late,
    count(*) FILTER (WHERE project IS NULL OR subject IS NULL OR condition IS NULL OR age IS NULL OR sex IS NULL
        OR treatment IS NULL OR "sample" IS NULL OR sample_type IS NULL OR time_from_treatment_start IS NULL
        OR b_cell IS NULL OR cd8_t_cell IS NULL OR cd4_t_cell IS NULL OR nk_cell IS NULL OR monocyte IS NULL
        OR sex NOT IN ('M', 'F') OR (response IS NOT NULL AND response NOT IN ('yes', 'no'))
        OR b_cell < 0 OR cd8_t_cell < 0 OR cd4_t_cell < 0 OR nk_cell < 0 OR monocyte < 0) AS n_invalid,
    min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM cell_count JOIN firsts ON cell_count."sample" = firsts.s
GROUP BY batch
