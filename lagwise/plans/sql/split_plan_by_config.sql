-- uses: ordered_readings
WITH plans AS (
    SELECT config_id, series_id, coalesce(window_size, 15) AS w, coalesce(train_split, 0.9) AS s,
        greatest(n_rows - w, 0) AS n_windows, floor(n_windows * s)::BIGINT AS n_train
    FROM run_configs JOIN ordered_readings ON row_index = 0 WHERE w >= 1 AND s BETWEEN 0 AND 1)
SELECT config_id, plans.series_id, n_windows, 6 * w AS n_features, n_train, n_windows - n_train AS n_test,
    row_id AS first_test_row_id, ts AS first_test_ts
FROM plans LEFT JOIN ordered_readings r ON r.series_id = plans.series_id AND row_index = w + n_train
