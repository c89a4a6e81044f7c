-- Panel (sample, population) pairs on more than one row.
SELECT "sample", population, count(*) AS n_rows,
    count(DISTINCT "count") + max(CASE WHEN "count" IS NULL THEN 1 ELSE 0 END) AS n_values,
    min(batch) AS min_batch, max(batch) AS max_batch
FROM panel_counts GROUP BY "sample", population HAVING count(*) > 1
