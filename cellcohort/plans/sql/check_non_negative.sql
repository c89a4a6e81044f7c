-- Negative counts in the wide sheet and the panel feed.
WITH long AS (
    SELECT 'cell_count' AS source, "sample", 'b_cell' AS population, b_cell AS "count" FROM cell_count
    UNION ALL SELECT 'cell_count', "sample", 'cd8_t_cell', cd8_t_cell FROM cell_count
    UNION ALL SELECT 'cell_count', "sample", 'cd4_t_cell', cd4_t_cell FROM cell_count
    UNION ALL SELECT 'cell_count', "sample", 'nk_cell', nk_cell FROM cell_count
    UNION ALL SELECT 'cell_count', "sample", 'monocyte', monocyte FROM cell_count
    UNION ALL SELECT 'panel_counts', "sample", population, "count" FROM panel_counts
)
SELECT source, "sample", population, count(*) AS n_rows, min("count") AS min_count
FROM long WHERE "count" < 0 GROUP BY source, "sample", population
