-- uses: scaled_readings
SELECT row_id, series_id, row_index, CASE WHEN in_training THEN 'train' ELSE 'test' END AS split,
    flatten(list(vals)
        OVER (PARTITION BY series_id ORDER BY row_index ROWS BETWEEN 15 PRECEDING AND 1 PRECEDING)) AS features,
    vals AS targets
FROM scaled_readings QUALIFY row_index >= 15
