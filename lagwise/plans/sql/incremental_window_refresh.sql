-- uses: ordered_readings
WITH stored AS (
    SELECT row_id,
        list(row_id) OVER (PARTITION BY series_id ORDER BY row_index ROWS BETWEEN 15 PRECEDING AND 1 PRECEDING) AS old
    FROM ordered_readings WHERE arrived_at <= ts + INTERVAL 1 HOUR QUALIFY len(old) = 15),
rebuilt AS (
    SELECT row_id, series_id, list(row_id) OVER past AS ids, flatten(list(vals) OVER past) AS features, vals AS targets
    FROM ordered_readings
    WINDOW past AS (PARTITION BY series_id ORDER BY row_index ROWS BETWEEN 15 PRECEDING AND 1 PRECEDING)
    QUALIFY row_index >= 15)
SELECT row_id, series_id, CASE WHEN old IS NULL THEN 'inserted' ELSE 'updated' END AS change, features, targets
FROM rebuilt LEFT JOIN stored USING (row_id) WHERE old IS DISTINCT FROM ids
