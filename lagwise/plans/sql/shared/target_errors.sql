-- uses: usable_pairs
SELECT run_id, target_no, count(*) AS n, sqrt(avg(e * e)) AS rmse, avg(abs(e)) AS mae,
    CASE WHEN min(actual) < max(actual) THEN 1 - avg(e * e) / var_pop(actual)
        WHEN max(abs(e)) = 0 THEN 1 ELSE 0 END AS r2,
    100 * avg(abs(e / (actual + 1e-10))) AS mape, stddev_pop(e) AS std_error, avg(e) AS mean_error,
    max(abs(e)) AS max_error, min(abs(e)) AS min_error
FROM usable_pairs GROUP BY ALL
