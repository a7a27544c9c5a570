-- uses: usable_pairs, target_errors
SELECT run_id, n_samples, count(*)::INT AS n_targets, avg(rmse) AS mean_rmse, avg(mae) AS mean_mae, avg(r2) AS mean_r2,
    total_rmse,
    CASE WHEN mean_r2 > 0.9 THEN 'Excellent' WHEN mean_r2 > 0.7 THEN 'Good' WHEN mean_r2 > 0.5 THEN 'Moderate'
        ELSE 'Poor' END AS rating
FROM target_errors
JOIN (SELECT run_id, count(DISTINCT step_no) AS n_samples, sqrt(avg(e * e)) AS total_rmse
    FROM usable_pairs GROUP BY run_id)
    USING (run_id)
GROUP BY run_id, n_samples, total_rmse
