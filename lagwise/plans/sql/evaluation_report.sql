-- uses: target_errors
SELECT run_id, target_no,
    coalesce(CASE WHEN target_no >= 1 THEN column_names[target_no] END, 'target_' || target_no) AS column_name,
    n, rmse, mae, r2, mape, std_error, mean_error, max_error, min_error,
    CASE WHEN r2 > 0.8 THEN 'green' WHEN r2 > 0.5 THEN 'orange' ELSE 'red' END AS r2_band
FROM target_errors LEFT JOIN forecast_runs USING (run_id)
