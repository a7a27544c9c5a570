-- uses: cells
WITH learned AS (
    SELECT series_id, column_name, count(*) AS n_train, favg(value) AS train_mean, stddev_samp(value) AS spread,
        min(value) AS lo, max(value) AS hi
    FROM cells WHERE in_training AND value IS NOT NULL GROUP BY ALL)
SELECT series_id, column_name, n_train, count(*) AS n_test, train_mean, favg(value) AS test_mean,
    spread * (lo < hi)::INT AS train_std, stddev_samp(value) AS test_std,
    (test_mean - train_mean) / nullif(train_std, 0) AS mean_shift,
    count(*) FILTER (value < lo OR value > hi) AS n_out_of_range
FROM cells JOIN learned USING (series_id, column_name) WHERE NOT in_training AND value IS NOT NULL
GROUP BY series_id, column_name, n_train, train_mean, spread, lo, hi
