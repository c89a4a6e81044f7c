-- Panel samples that the wide sheet never delivered.
SELECT "sample", count(*) AS n_rows, list_sort(list(DISTINCT population)) AS populations
FROM panel_counts p
WHERE NOT EXISTS (SELECT 1 FROM cell_count c WHERE c."sample" = p."sample")
GROUP BY "sample"
