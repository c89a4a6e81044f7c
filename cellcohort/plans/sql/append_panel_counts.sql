-- Rule breaks of the panel feed against the stored long counts of the current samples.
WITH cur AS (
    SELECT * FROM cell_count
    QUALIFY row_number() OVER (PARTITION BY "sample" ORDER BY received_at DESC) = 1
),
pairs AS (
    SELECT p."sample", p.population, count(*) AS n_new,
        count(*) FILTER (WHERE p."count" IS NULL) AS n_null,
        count(*) FILTER (WHERE p."count" < 0) AS n_negative,
        bool_or(c."sample" IS NOT NULL) AS is_current
    FROM panel_counts p LEFT JOIN (SELECT "sample" FROM cur) c ON p."sample" = c."sample"
    GROUP BY p."sample", p.population
)
SELECT 'composite_key' AS rule, "sample", population,
    n_new + CASE WHEN is_current AND population IN ('b_cell', 'cd8_t_cell', 'cd4_t_cell', 'nk_cell', 'monocyte') THEN 1 ELSE 0 END AS n_rows
FROM pairs
WHERE n_new + CASE WHEN is_current AND population IN ('b_cell', 'cd8_t_cell', 'cd4_t_cell', 'nk_cell', 'monocyte') THEN 1 ELSE 0 END > 1
UNION ALL SELECT 'foreign_key', "sample", population, n_new FROM pairs WHERE NOT is_current
UNION ALL SELECT 'not_null', "sample", population, n_null FROM pairs WHERE n_null > 0
UNION ALL SELECT 'non_negative', "sample", population, n_negative FROM pairs WHERE n_negative > 0
