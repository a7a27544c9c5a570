-- uses: forecast_cells
SELECT run_id, target_no, prediction, coalesce(confidence_level, 0.95) AS confidence_level,
    CASE WHEN coalesce(confidence_level, 0.95) = 0.95 THEN 1.96 ELSE 1.645 END * band_rmse AS margin_of_error,
    prediction - margin_of_error AS lower_bound, prediction + margin_of_error AS upper_bound
FROM forecast_cells
