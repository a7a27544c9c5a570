-- uses: target_errors
SELECT cell.*, CASE WHEN isfinite(next_values[target_no]) THEN next_values[target_no] END AS prediction, rmse, r2,
    CASE WHEN run_id IN (SELECT run_id FROM target_errors) THEN coalesce(rmse, 0) END AS band_rmse
FROM (SELECT *, generate_subscripts(next_values, 1)::INT AS target_no FROM forecast_runs) cell
LEFT JOIN target_errors USING (run_id, target_no)
