-- uses: forecast_cells, ordered_readings
WITH outcomes AS (
    SELECT run_id, arg_min(vals, row_index) AS outcome
    FROM forecast_runs JOIN ordered_readings USING (series_id) WHERE ts > issued_at GROUP BY run_id)
SELECT series_id, target_no, count(*) AS n_forecasts, count(miss) AS n_resolved, avg(miss) AS mae,
    count(miss + rmse) AS n_banded, count(*) FILTER (miss <= 1.96 * rmse) AS n_covered,
    n_covered / nullif(n_banded, 0) AS coverage
FROM (SELECT *, abs(outcome[target_no] - prediction) AS miss FROM forecast_cells LEFT JOIN outcomes USING (run_id))
WHERE prediction IS NOT NULL AND target_no <= 6 GROUP BY series_id, target_no
