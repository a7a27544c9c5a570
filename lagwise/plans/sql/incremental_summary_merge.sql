-- uses: cells
SELECT batch_start, series_id, column_name, count(value) AS n, count(*) - count(value) AS n_missing,
    favg(value) AS mean, stddev_samp(value) AS std, min(value) AS min_value, max(value) AS max_value
FROM (SELECT DISTINCT series_id, date_trunc('quarter', arrived_at)::DATE AS batch_start FROM readings)
JOIN cells USING (series_id) WHERE arrived_at < batch_start + INTERVAL 3 MONTH GROUP BY ALL
