-- uses: scaled_readings
SELECT series_id, n_rows + 1 AS next_row_index, max(ts) AS last_ts, flatten(list(vals ORDER BY row_index)) AS features
FROM scaled_readings WHERE n_rows >= 15 AND row_index >= n_rows - 15 GROUP BY ALL
