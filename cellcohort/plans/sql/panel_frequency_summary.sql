-- Percentages of each current sample over its core and panel populations together.
WITH cur AS (
    SELECT * FROM cell_count
    QUALIFY row_number() OVER (PARTITION BY "sample" ORDER BY received_at DESC) = 1
),
core AS (
    SELECT "sample", 'b_cell' AS population, 'core' AS source, b_cell AS "count" FROM cur
    UNION ALL SELECT "sample", 'cd8_t_cell', 'core', cd8_t_cell FROM cur
    UNION ALL SELECT "sample", 'cd4_t_cell', 'core', cd4_t_cell FROM cur
    UNION ALL SELECT "sample", 'nk_cell', 'core', nk_cell FROM cur
    UNION ALL SELECT "sample", 'monocyte', 'core', monocyte FROM cur
),
panel AS (
    SELECT "sample", population, 'panel' AS source, "count" FROM panel_counts
    WHERE population NOT IN ('b_cell', 'cd8_t_cell', 'cd4_t_cell', 'nk_cell', 'monocyte')
      AND "sample" IN (SELECT "sample" FROM cur)
    QUALIFY row_number() OVER (PARTITION BY "sample", population ORDER BY batch DESC, "count" DESC NULLS LAST) = 1
),
open_set AS (
    SELECT *, sum("count") OVER (PARTITION BY "sample") AS total_count FROM (SELECT * FROM core UNION ALL SELECT * FROM panel)
)
SELECT "sample", population, source, "count", CAST(total_count AS BIGINT) AS total_count,
    CASE WHEN "count" IS NULL OR total_count IS NULL OR total_count = 0 THEN NULL
         ELSE round(CAST(100 AS DOUBLE) * "count" / total_count, 6) END AS percentage
FROM open_set
