-- uses: forecast_cells
SELECT series_id, rows_seen + 1 AS row_index, run_id, count(*)::INT AS n_columns_predicted,
    list({
        column_name: coalesce(column_names[target_no], 'target_' || target_no), predicted_value: prediction,
        lower_bound: prediction - 1.96 * band_rmse, upper_bound: prediction + 1.96 * band_rmse,
        historical_rmse: rmse, historical_r2: r2
    } ORDER BY target_no) AS predictions
FROM forecast_cells GROUP BY series_id, rows_seen, run_id, issued_at
QUALIFY row_number() OVER (PARTITION BY series_id, rows_seen ORDER BY issued_at DESC, run_id DESC) = 1
