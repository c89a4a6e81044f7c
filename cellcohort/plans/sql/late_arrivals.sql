-- Delivered rows that arrived more than 30 days after collection.
SELECT "sample", received_at, any_value(collected_at) AS collected_at, any_value(batch) AS batch,
    (epoch(any_value(received_at)) - epoch(any_value(collected_at))) / 86400.0 AS delay_days,
    count(*) AS n_copies
FROM cell_count
WHERE epoch(received_at) - epoch(collected_at) > 30 * 86400
GROUP BY "sample", received_at
