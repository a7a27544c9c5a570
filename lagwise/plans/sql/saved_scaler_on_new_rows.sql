-- uses: cells
SELECT row_id, column_name, series_id, data_min, data_max,
    (value - data_min) / CASE WHEN data_max > data_min THEN data_max - data_min ELSE 1 END AS scaled,
    CASE WHEN data_min IS NOT NULL THEN value END AS restored
FROM cells
JOIN (SELECT series_id, column_name, min(value) AS data_min, max(value) AS data_max
    FROM cells WHERE in_training GROUP BY ALL)
    USING (series_id, column_name)
WHERE NOT in_training
