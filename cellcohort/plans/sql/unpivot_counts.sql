-- Five long count rows per delivered row, nulls kept.
SELECT "sample" AS sample_id, 'b_cell' AS population, b_cell AS "count" FROM cell_count
UNION ALL SELECT "sample", 'cd8_t_cell', cd8_t_cell FROM cell_count
UNION ALL SELECT "sample", 'cd4_t_cell', cd4_t_cell FROM cell_count
UNION ALL SELECT "sample", 'nk_cell', nk_cell FROM cell_count
UNION ALL SELECT "sample", 'monocyte', monocyte FROM cell_count
