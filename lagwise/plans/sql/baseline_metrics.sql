-- uses: cells
WITH guesses AS (
    SELECT series_id, column_name, value, in_training, lag(value) OVER (own ORDER BY row_index) AS last_value,
        avg(value) OVER (own ORDER BY row_index ROWS BETWEEN 15 PRECEDING AND 1 PRECEDING) AS window_mean,
        favg(value) FILTER (in_training AND row_index >= 15) OVER own AS train_mean
    FROM cells WINDOW own AS (PARTITION BY series_id, column_name))
SELECT series_id, column_name, method, count(*) AS n_scored, sqrt(avg(pow(value - guess, 2))) AS rmse,
    avg(abs(value - guess)) AS mae,
    CASE WHEN min(value) < max(value) THEN 1 - rmse * rmse / var_pop(value) WHEN rmse < 1e-9 THEN 1 ELSE 0 END AS r2
FROM guesses UNPIVOT (guess FOR method IN (last_value, window_mean, train_mean))
WHERE NOT in_training AND value IS NOT NULL GROUP BY series_id, column_name, method
