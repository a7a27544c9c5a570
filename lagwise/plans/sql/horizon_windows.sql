-- uses: ordered_readings
SELECT t.row_id AS target_row_id, t.horizon, t.series_id, t.row_index AS target_index, f.features, t.vals AS targets
FROM (SELECT *, unnest([1, 3, 7]) AS horizon FROM ordered_readings) t
JOIN (
    SELECT *, flatten(list(vals) OVER (PARTITION BY series_id ORDER BY row_index ROWS 14 PRECEDING)) AS features
    FROM ordered_readings QUALIFY row_index >= 14) f
    ON f.series_id = t.series_id AND f.row_index = t.row_index - t.horizon
