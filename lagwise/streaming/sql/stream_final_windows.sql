-- uses: column_moments, scaled_readings
SELECT series_id, n_rows, max(ts) AS last_ts, data_min, data_max,
    CASE WHEN n_rows >= 15 THEN flatten(list(vals ORDER BY row_index)) END AS features
FROM scaled_readings
JOIN (
    SELECT series_id, list(lo ORDER BY column_name) AS data_min, list(hi ORDER BY column_name) AS data_max
    FROM column_moments GROUP BY series_id) USING (series_id)
WHERE row_index >= n_rows - 15 GROUP BY series_id, n_rows, data_min, data_max
